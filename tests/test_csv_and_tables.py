"""Tests for CSV round trips, external CSV ingestion, table storage and scratch directories."""

import csv
from datetime import date, datetime
from types import SimpleNamespace

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from takeup.session import session_conf
from takeup.sources import versions
from takeup.sources.csv import read_csv, read_written_csv, write_csv
from takeup.sources.lines import MalformedCsvError
from takeup.sources.scratch import scratch_folder
from takeup.sources.tables import load_table, read_input, store_table
from takeup.sources.versions import CsvSnapshotTable, SnapshotTable

# Synthetic strings that cover CSV parsing edge cases.
EDGE_CASE_TEXTS = [
    "NA",
    " 007 ",
    "   ",
    'a "b", c',
    '"',
    '""',
    "a\\",
    '\\"',
    "a\nb",
    "a\r\nb\r",
    "\n",
    "#x",
    "é",
]
LONG_TEXT = "x" * 30_000


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.none() | st.text(), st.none() | st.floats(allow_infinity=False)),
        max_size=40,
    )
)
@example(
    [(text, 5e-324) for text in EDGE_CASE_TEXTS]
    + [("", float("nan")), (None, None), (LONG_TEXT, -0.0)]
)
def test_round_trip_changes_only_nan_and_empty_strings(spark, tmp_path_factory, values):
    schema = "a string, x double, i long, z string"
    df = spark.createDataFrame(
        [(t, x, i, t) for i, (t, x) in enumerate(values)], schema
    )
    output_dir = str(tmp_path_factory.mktemp("csv") / "rows")
    write_csv(df, output_dir)
    expected = [
        (t or None, x if x == x else None, i, t or None)
        for i, (t, x) in enumerate(values)
    ]
    assert (
        read_written_csv(spark, output_dir, df.schema).orderBy("i").collect()
        == expected
    )


def test_round_trip_preserves_dates_microseconds_and_large_integers(spark, tmp_path):
    values = [(date(2024, 2, 29), datetime(2024, 3, 31, 2, 30, 0, 123456), 2**63 - 1)]
    df = spark.createDataFrame(values, "d date, t timestamp_ntz, n long")
    write_csv(df, str(tmp_path / "rows"))
    assert (
        read_written_csv(spark, str(tmp_path / "rows"), df.schema).collect() == values
    )


@pytest.fixture
def outside_csv(tmp_path):
    path = tmp_path / "customers.csv"
    path.write_bytes(
        b'ID,Pay.Net,Note,Void\r\n1,NA,"a, ""b""",\r\n2,1.5e3,NaN,null\r\n3, 7 ,12,\r\n'
    )
    return str(path)


def test_schema_inference_ignores_null_markers(spark, outside_csv):
    df = read_csv(spark, outside_csv)
    assert df.dtypes == [
        ("ID", "bigint"),
        ("Pay.Net", "double"),
        ("Note", "string"),
        ("Void", "double"),
    ]
    assert df.collect() == [
        (1, None, 'a, "b"', None),
        (2, 1500.0, None, None),
        (3, 7.0, "12", None),
    ]


def test_explicit_schema_selects_columns_by_name(spark, outside_csv):
    df = read_csv(spark, outside_csv, StructType.fromDDL("note int, id string"))
    assert df.collect() == [(None, "1"), (None, "2"), (12, "3")]


def test_large_multiline_csv_is_split_into_partitions(spark, tmp_path, many_ranges):
    notes = [
        (i, ["a, b", "a\nb", 'a\r\n\n"b",1\n', "a\rb"][i % 4]) for i in range(2_000)
    ]
    with open(tmp_path / "notes.csv", "w", newline="") as file:
        csv.writer(file).writerows([("id", "note"), *notes])
    with session_conf(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        rows = (
            read_csv(spark, str(tmp_path / "notes.csv"))
            .select("*", F.spark_partition_id())
            .collect()
        )
    assert sorted(row[:2] for row in rows) == notes
    assert len({row[2] for row in rows}) > 4


# Synthetic files with deliberately malformed lines.
@pytest.mark.parametrize(
    ("lines", "complaint"),
    [
        (['4,"open,30'], "in or before line 5 is not closed"),
        (
            ['4,"open,30', "5,fine,30", '6,"open too,30'],
            "line 5 has a quote that is not closed",
        ),
        (['4,5" disk,30"'], "line 5 has a quote that is not closed"),
        (["4,a,b,30"], "line 5 has more fields than the header"),
    ],
)
def test_malformed_line_raises_with_file_and_line_number(
    spark, tmp_path, lines, complaint
):
    (tmp_path / "broken.csv").write_text(
        "\n".join(["id,note,age", '1,"two', 'lines",30', "2,short", *lines, "9,z,30"])
    )
    with pytest.raises(MalformedCsvError, match=f"broken.csv: .*{complaint}"):
        read_csv(spark, str(tmp_path / "broken.csv"))


def test_balanced_quotes_in_unquoted_field_are_literal(spark, tmp_path):
    (tmp_path / "notes.csv").write_text(
        'id,note,more\n1,said "yes" twice,"a,b"\n2,"no" at first,"two\nlines"\n'
    )
    rows = read_csv(spark, str(tmp_path / "notes.csv")).collect()
    assert sorted(rows) == [
        (1, 'said "yes" twice', "a,b"),
        (2, '"no" at first', "two\nlines"),
    ]


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,age\n1,30\n")
    (tmp_path / "b.csv").write_text("age,id\n30,2\n")
    with pytest.raises(MalformedCsvError, match="different headers"):
        read_csv(spark, str(tmp_path))


@pytest.mark.parametrize("name", ["absent.csv", "absent.parquet"])
def test_missing_input_raises_file_not_found(spark, tmp_path, name):
    with pytest.raises(FileNotFoundError, match=name):
        read_input(spark, str(tmp_path / name))


def test_reload_overwrites_table(spark, outside_csv, tmp_path):
    for _ in range(2):
        load_table(spark, outside_csv, "loaded_customers", str(tmp_path / "tables"))
    assert spark.catalog.tableExists("loaded_customers")
    assert spark.sql("SELECT count(*) FROM loaded_customers").first()[0] == 3
    store_table(
        spark.table("loaded_customers").limit(1),
        "loaded_customers",
        str(tmp_path / "tables"),
    )
    assert read_input(spark, str(tmp_path / "tables" / "loaded_customers")).count() == 1


@pytest.mark.parametrize("kind", [SnapshotTable, CsvSnapshotTable])
def test_failed_update_preserves_previous_version(spark, tmp_path, kind):
    table = kind(spark, str(tmp_path / "table"))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            table.read().withColumn("id", F.raise_error("stopped").cast("long"))
        )
    assert table.read().count() == 3
    table.replace(table.read().union(spark.range(2)))
    assert table.read().count() == 5


def test_later_commit_fails_on_concurrent_update(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    with pytest.raises(Exception, match="already exists"), table.publish():
        table.replace(spark.range(3))
    assert table.read().count() == 3


def test_merge_writes_only_changes_and_compaction_skips_large_part(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versions, "MAX_PARTS", 3)
    table = SnapshotTable(spark, str(tmp_path))
    table.merge(spark.range(50_000).selectExpr("id", "5 AS value"), "id", ["value"])
    for value in (9, 1, 7, 3):
        table.merge(
            spark.range(value, numPartitions=1).selectExpr("id", f"{value} AS value"),
            "id",
            ["value"],
        )
    assert spark.read.parquet(f"{tmp_path}/run_*").count() < 50_050
    assert len(table.latest().facts["parts"]) <= 3
    assert dict(
        read_input(spark, str(tmp_path)).groupBy("value").count().collect()
    ) == {9: 9, 5: 49_991}


def _mock_cluster_session(conf):
    context = SimpleNamespace(
        master="yarn", applicationId="app-1", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_folder_requires_shared_directory_on_cluster():
    session = _mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert scratch_folder(session, "x").startswith("hdfs:///shared/takeup-app-1/x-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(_mock_cluster_session({}), "x")
