"""Probability calibration: compare scores with response rates and correct them with isotonic regression."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from takeup.functions.values import double_literal
from takeup.operators.joins import LookupTable
from takeup.operators.ranking import RANGE, assign_ranges
from takeup.sources.versions import SnapshotTable

BANDS = 10

# Number of equal-width buckets over [0, 1], used as the join key between scores and interpolation segments.
_CELLS = 1_024


def calibration_table(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compare mean score with response rate in ten equal-width bands of labelled scores, including empty bands.

    A score on a boundary falls in the higher band. ``gap`` is positive where the model overestimates the probability.
    """
    band_expr = " + ".join(
        f"INT(score >= {double_literal(i / BANDS)})" for i in range(1, BANDS)
    )
    observed = scores.groupBy(*keys, F.expr(f"1 + {band_expr} AS band_no")).agg(
        F.expr(
            "struct(count(*) AS cnt, sum(label) AS responders, avg(score) AS avg_score) AS figures"
        )
    )
    by_group = observed.groupBy(*keys).agg(
        F.expr("map_from_entries(collect_list(struct(band_no, figures))) AS bands")
    )
    bands = by_group.selectExpr("*", f"explode(sequence(1, {BANDS})) AS band_no")
    band_stats = bands.selectExpr(*keys, "band_no", "bands[band_no] AS figures").select(
        *keys, "band_no", "figures.*"
    )
    rates = band_stats.selectExpr(
        "*", "responders / cnt AS response_rate", "avg_score - responders / cnt AS gap"
    )
    return rates.fillna(0, ["cnt", "responders"])


def _pool_adjacent_violators(blocks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge adjacent score blocks until response rates strictly increase. Comparisons use integer arithmetic."""

    def pool_blocks(table: pa.Table) -> pa.Table:
        block_cols = ["low", "high", "n", "pos"]
        pooled = []
        for low, high, n, pos in zip(
            *table.select(block_cols).sort_by("low").to_pydict().values()
        ):
            while pooled and pooled[-1][3] * n >= pos * pooled[-1][2]:
                low, _, prev_n, prev_pos = pooled.pop()
                n, pos = n + prev_n, pos + prev_pos
            pooled.append((low, high, n, pos))
        key_table = table.drop_columns(block_cols)[: len(pooled)]
        return pa.table(
            {
                **dict(zip(key_table.column_names, key_table.columns)),
                **dict(zip(block_cols, zip(*pooled))),
            }
        )

    return blocks.groupBy(*keys).applyInArrow(pool_blocks, blocks.schema.simpleString())


@dataclass(frozen=True)
class Recalibration:
    """A piecewise-linear calibration curve for each group, defined by (``score``, ``rate``) points."""

    points: DataFrame

    @classmethod
    def fit(cls, scores: DataFrame, keys: Sequence[str], path: str) -> Recalibration:
        """Fit a non-decreasing least-squares curve (isotonic regression) and save it to ``path``.

        Score ranges are pooled in parallel, then a second pass pools the results. Pooled blocks have distinct rates,
        so n rows produce at most about n^(2/3) blocks.
        """
        counts = scores.groupBy(*keys, "score").agg(
            F.expr("count(*) AS n"), F.expr("sum(label) AS pos")
        )
        ranged = assign_ranges(
            counts,
            keys,
            "score",
            scores.count(),
            lambda fraction: scores.sample(fraction, seed=0),
        )
        blocks = ranged.selectExpr(
            *keys, RANGE, "score AS low", "score AS high", "n", "pos"
        )
        blocks = _pool_adjacent_violators(
            _pool_adjacent_violators(blocks, [*keys, RANGE]), keys
        )
        points = blocks.selectExpr(
            *keys,
            "explode(array_distinct(array(low, high))) AS score",
            "pos / n AS rate",
        )
        return cls(SnapshotTable(scores.sparkSession, path).replace(points))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Recalibration:
        """Load saved calibration curves."""
        return cls(SnapshotTable(spark, path).read())

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``calibrated_proba`` for each row's ``score``. Out-of-range scores get the nearest endpoint's rate.

        The result is null if the score is missing or the group has no calibration curve.
        """
        keys = self.points.drop("score", "rate").columns
        window = Window.partitionBy(*keys).orderBy("score")
        point = F.struct("score", "rate")
        next_point = F.lead(point).over(window)
        is_first = F.row_number().over(window) == 1
        pairs = self.points.select(
            *keys,
            point.alias("own"),
            next_point.alias("next"),
            is_first.alias("is_first"),
        )
        # Each segment runs from point a to point b. The first and last segments are unbounded on one side.
        right = "struct(own AS a, next AS b)"
        left = "struct(NULL AS a, own AS b)"
        segments = pairs.selectExpr(
            *keys, f"inline(IF(is_first, array({right}, {left}), array({right})))"
        )

        def bucketize(score: str) -> str:
            return f"INT(greatest(0, least({score}, 1)) * {_CELLS})"

        buckets = f"explode(sequence({bucketize('coalesce(a.score, 0)')}, {bucketize('coalesce(b.score, 1)')})) AS _cell"
        lookup = (
            segments.selectExpr("*", buckets)
            .groupBy(*keys, "_cell")
            .agg(F.expr("collect_list((a, b)) AS _pieces"))
        )
        joined = LookupTable.of(lookup).attach(
            df.selectExpr("*", f"{bucketize('score')} AS _cell"),
            [*keys, "_cell"],
            "left",
        )
        segment = "get(filter(_pieces, p -> (score < p.a.score OR score >= p.b.score) IS NOT TRUE), 0)"
        matched = joined.selectExpr(
            "* EXCEPT (_cell, _pieces)",
            f"IF(nanvl(score, NULL) IS NULL, NULL, {segment}) AS _p",
        )
        interpolated = "_p.a.rate + (_p.b.rate - _p.a.rate) * ((score - _p.a.score) / (_p.b.score - _p.a.score))"
        return matched.selectExpr(
            "* EXCEPT (_p)",
            f"coalesce(least({interpolated}, _p.b.rate), _p.a.rate) AS calibrated_proba",
        )
