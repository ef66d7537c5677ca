"""Tests for streaming jobs over two batches of input files, with a simulated crash and restart between them."""

from datetime import date, datetime
from pathlib import Path

import pytest
from takeup.sources.versions import SnapshotTable
from takeup.streaming import extracts, matching, monitors
from takeup.streaming.runner import StreamOutput, read_landing
from tests import brute_force

NOON = datetime(2024, 3, 20, 12)
LONG_AGO = datetime(2020, 1, 1, 23, 59)
NEXT_DAY = date(2024, 3, 21)

FEED_SCHEMA = "dummy_id long, extracted_at timestamp_ntz, branch_code string, x double"
SCORE_SCHEMA = "model_name string, dummy_id long, scored_at timestamp_ntz, score double, response long"


@pytest.fixture
def output(tmp_path):
    return StreamOutput(str(tmp_path / "output"), state_partitions=2)


def _simulate_crash_before_commit(output):
    """Clear the checkpoint commit log to simulate a crash after a batch is written but before it is committed."""
    for commit_file in Path(output.folder, "checkpoint", "commits").iterdir():
        commit_file.unlink()


@pytest.fixture
def run_waves(spark, tmp_path, output):
    def run(start_query, *inputs):
        """Pass each (schema, first batch, second batch) input to ``start_query`` as a stream, running once per batch."""
        for batch_index in (0, 1):
            streams = []
            for input_index, (schema, *batches) in enumerate(inputs):
                landing_dir = str(tmp_path / f"landing{input_index}")
                spark.createDataFrame(batches[batch_index], schema).write.parquet(
                    landing_dir, "append"
                )
                streams.append(read_landing(spark, landing_dir, schema))
            start_query(*streams).awaitTermination()
            if batch_index == 0:
                _simulate_crash_before_commit(output)

    return run


def test_late_row_adds_only_months_in_its_own_window():
    months = matching.get_months_in_window(
        [LONG_AGO.date(), NOON.date()], days_before=0, days_after=31
    )
    assert months == [
        date(2020, 1, 1),
        date(2020, 2, 1),
        date(2024, 3, 1),
        date(2024, 4, 1),
    ]


def test_running_auc_includes_all_batches(spark, run_waves, output):
    rows = [(i, (i * 37 % 101) * 1e-9, int(i * 37 % 101 > i % 211)) for i in range(600)]
    batches = [
        [
            ("m", i, NOON, score, label)
            for i, score, label in rows
            if label == batch_label
        ]
        for batch_label in (0, 1)
    ]
    run_waves(
        lambda scores_df: monitors.monitor_separation(
            scores_df, output, ["model_name"]
        ),
        (SCORE_SCHEMA, *batches),
    )
    expected = (
        "m",
        600,
        len(batches[1]),
        brute_force.auc(rows),
        brute_force.ks_statistic(rows)[0],
    )
    assert SnapshotTable(spark, output.table).read().first() == pytest.approx(
        expected, abs=0.002
    )


def test_loaded_extracts_are_readable_with_no_files_or_no_rejected_rows(
    spark, tmp_path, output
):
    assert [df.count() for df in extracts.read_loaded_extracts(spark, output)] == [0, 0]
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "clean.csv").write_text("age\n30\n")
    extracts.load_landing_extracts(spark, str(landing_dir), output).awaitTermination()
    assert [df.count() for df in extracts.read_loaded_extracts(spark, output)] == [1, 0]
