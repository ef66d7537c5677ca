"""Join scored offers to the responses reported later, to build labelled scores.

Either side of a pair may arrive first, and arbitrarily late. A stream-stream join would have to keep every
row in its state store indefinitely. Instead, events are appended to a Parquet table partitioned by month,
and each micro-batch is joined only to those months of the other side that overlap its join window.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from takeup.functions.classification import PROBABILITY_COL, has_label
from takeup.operators.intervals import join_within_window
from takeup.plans.score import Scorer
from takeup.session import run_concurrently
from takeup.streaming.runner import BATCH_ID, StreamOutput

_OFFER, _REPORT = "offer", "report"


def _prepare_events(
    df: DataFrame, side: str, id_column: str, time_column: str, value_column: str
) -> DataFrame:
    events = df.select(
        F.lit(side).alias("side"),
        id_column,
        F.col(time_column).alias("time"),
        value_column,
    )
    return events.filter("time IS NOT NULL").withColumn(
        "month", F.expr("trunc(DATE(time), 'month')")
    )


def get_months_in_window(
    days: Iterable[date], days_before: int, days_after: int
) -> list[date]:
    """Return the first day of each month that overlaps the window around any of ``days``."""
    ordinals = {
        day.toordinal() + offset
        for day in days
        for offset in range(-days_before, days_after + 1)
    }
    return sorted(
        {
            date.fromordinal(n).replace(day=1)
            for n in ordinals
            if 1 <= n <= date.max.toordinal()
        }
    )


def match_responses(
    feed: DataFrame,
    outcomes: DataFrame,
    scorer: Scorer,
    output: StreamOutput,
    window: timedelta = timedelta(days=30),
) -> StreamingQuery:
    """Join each scored feed row to the customer's responses reported within ``window`` of it, and write the pairs.

    Each pair is written exactly once, by the micro-batch in which the later of its two rows arrives.
    """
    settings = scorer.settings
    id_column = settings.id_column
    offered_at = settings.extracted_at
    reported_at = settings.reported_at
    columns_by_side = {
        _OFFER: (offered_at, PROBABILITY_COL),
        _REPORT: (reported_at, settings.label),
    }

    def select_side(events: DataFrame, side: str) -> DataFrame:
        time_column, value_column = columns_by_side[side]
        return events.filter(F.col("side") == side).select(
            id_column, F.col("time").alias(time_column), value_column
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        history = output.batches(spark, "arrivals")
        history.add(
            batch_df.withColumn(BATCH_ID, F.lit(batch_id)),
            [batch_id],
            partition_further=["side", "month"],
        )
        all_events = history.read()
        new_events = all_events.filter(F.col(BATCH_ID) == batch_id)
        # Safe to collect: there is at most one row per side and calendar day.
        event_days = new_events.selectExpr("side", "DATE(time)").distinct().collect()

        def prune_history(
            new_side: str, days_before: int, days_after: int
        ) -> DataFrame:
            months = get_months_in_window(
                [day for side, day in event_days if side == new_side],
                days_before,
                days_after,
            )
            return all_events.filter(F.col("month").isin(months))

        window_days = window.days + 1
        join_args = (id_column, (offered_at, reported_at), window)
        known_reports = select_side(
            prune_history(_OFFER, 0, window_days).filter(F.col(BATCH_ID) <= batch_id),
            _REPORT,
        )
        prior_offers = select_side(
            prune_history(_REPORT, window_days, 0).filter(F.col(BATCH_ID) < batch_id),
            _OFFER,
        )
        new_offer_pairs, new_report_pairs = run_concurrently(
            spark,
            [
                lambda: join_within_window(
                    select_side(new_events, _OFFER),
                    known_reports,
                    *join_args,
                    few_starts=True,
                ),
                lambda: join_within_window(
                    prior_offers,
                    select_side(new_events, _REPORT),
                    *join_args,
                    few_starts=False,
                ),
            ],
        )
        pairs = new_offer_pairs.unionByName(new_report_pairs)
        labelled_df = pairs.select(
            id_column, offered_at, reported_at, PROBABILITY_COL, settings.label
        )
        output.batches(spark).add(
            labelled_df.withColumn(BATCH_ID, F.lit(batch_id)), [batch_id]
        )

    offers = _prepare_events(
        scorer.score(feed), _OFFER, id_column, *columns_by_side[_OFFER]
    )
    reports = _prepare_events(
        outcomes.filter(has_label(settings.label)),
        _REPORT,
        id_column,
        *columns_by_side[_REPORT],
    )
    return output.each_batch(
        offers.unionByName(reports, allowMissingColumns=True), process_batch
    )


def read_pairs(spark: SparkSession, output: StreamOutput) -> DataFrame:
    """Read the offer-response pairs written so far by :func:`match_responses`."""
    return output.batches(spark).read().drop(BATCH_ID)
