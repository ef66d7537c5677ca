"""Resumable scoring of a backlog of daily deliveries, with one output partition per delivery date."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from takeup.plans.score import Scorer
from takeup.sources.versions import PartitionedTable


class BacklogScorer:
    """Scores a feed into a table partitioned by delivery date.

    Completed partitions are skipped. Partially written partitions are never read and are rescored in full.
    """

    def __init__(self, feed: DataFrame, scorer: Scorer, folder: str):
        self._scorer = scorer
        self._day = scorer.settings.delivered_on
        self._feed = feed.withColumn(self._day, F.col(self._day).cast("date"))
        self._table = PartitionedTable(feed.sparkSession, folder, self._day)

    def pending(self) -> list[date]:
        """Return the incomplete delivery dates, oldest first. At most one row per calendar day is collected."""
        days = {day for (day,) in self._feed.select(self._day).distinct().collect()}
        finished = self._table.finished()
        if None in days:
            raise ValueError(f"rows without a {self._day} belong to no delivery")
        return sorted(day for day in days if str(day) not in finished)

    def score(self, days: Sequence[date] | None = None) -> list[date]:
        """Score ``days`` (default: all pending dates) in one pass over the feed and return the dates scored."""
        days = self.pending() if days is None else list(days)
        self._table.add(
            self._scorer.score(self._feed.filter(F.col(self._day).isin(days))), days
        )
        return days

    def scores(self) -> DataFrame:
        """Read the scores from all completed partitions."""
        return self._table.read(self._scorer.score(self._feed).schema)
