"""Join and union helpers that handle large lookup tables and skewed join keys."""

from __future__ import annotations

import functools
import operator
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from takeup.functions.names import quoted
from takeup.sources.scratch import materialize, materialize_with_metrics

BROADCAST_BYTES = 64 << 20

# Any key outside the 10,000 most frequent accounts for less than 0.01% of the rows.
MAX_HOT_KEYS = 10_000

# When joining two large tables, a key gets one extra salt bucket per this many rows on either side.
ROWS_PER_SALT = 50_000


def estimate_size_bytes() -> Column:
    """Return an aggregate that conservatively estimates uncompressed table size from the rows' JSON length."""
    return F.expr(
        "coalesce(sum(octet_length(to_json(struct(*), map('ignoreNullFields', 'false')))), 0)"
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``keys``, treating nulls as equal like ``groupBy``. Each join key appears once in the output."""
    aliases = {key: f"_right_key_{i}" for i, key in enumerate(keys)}
    conditions = [
        F.col(quoted(key)).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    joined = left.join(
        right.withColumnsRenamed(aliases),
        functools.reduce(operator.and_, conditions),
        how,
    )
    return joined.drop(*aliases.values())


def union_with_shuffle_reuse(first: DataFrame, second: DataFrame) -> DataFrame:
    """Union two branches of the same shuffled DataFrame by name, letting Spark reuse the exchange.

    The optimiser keeps the aliases of a union's first input and strips those of the second, after which it
    no longer recognises the two shuffles as equal. Re-aliasing the first input's columns prevents that.
    """
    missing_fields = [
        field for field in second.schema if field.name not in first.columns
    ]
    first = first.withColumns(
        {field.name: F.lit(None).cast(field.dataType) for field in missing_fields}
    )
    aliases = {name: f"_branch_column_{i}" for i, name in enumerate(first.columns)}
    unioned = first.toDF(*aliases.values()).unionByName(
        second.withColumnsRenamed(aliases), allowMissingColumns=True
    )
    return unioned.toDF(*aliases)


@dataclass(frozen=True)
class LookupTable:
    """A materialized table with one row per key, and an upper bound on its size."""

    table: DataFrame
    n_bytes: int

    @classmethod
    def of(cls, df: DataFrame) -> LookupTable:
        """Materialize ``df`` and estimate its size."""
        materialized_df, metrics = materialize_with_metrics(
            df, n_bytes=estimate_size_bytes()
        )
        return cls(materialized_df, metrics["n_bytes"])

    def attach(
        self, df: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Add the lookup columns to ``df`` with an inner or left join on ``keys``.

        A small lookup is broadcast in full. For a large one, only the hot keys' entries are broadcast, so
        their rows avoid the shuffle and the remaining rows are shuffled without skew.
        """
        if not keys:
            lookup_row = self.table.first()
            return df.withColumns(
                {
                    f.name: F.lit(lookup_row[f.name]).cast(f.dataType)
                    for f in self.table.schema
                }
            )
        if self.n_bytes <= BROADCAST_BYTES:
            return null_safe_join(df, F.broadcast(self.table), keys, how)

        key_counts = df.groupBy(*map(quoted, keys)).agg(
            F.count("*").alias("_frequency")
        )
        hot_keys = F.broadcast(
            materialize(key_counts.orderBy(F.desc("_frequency")).limit(MAX_HOT_KEYS))
        )
        hot_lookup = LookupTable.of(null_safe_join(self.table, hot_keys, keys, "semi"))
        hot_lookup_df = (
            F.broadcast(hot_lookup.table)
            if hot_lookup.n_bytes <= BROADCAST_BYTES
            else hot_lookup.table
        )
        hot_joined = null_safe_join(
            null_safe_join(df, hot_keys, keys, "semi"), hot_lookup_df, keys, how
        )
        cold_joined = null_safe_join(
            null_safe_join(df, hot_keys, keys, "anti"),
            self.table.hint("merge"),
            keys,
            how,
        )
        return hot_joined.unionByName(cold_joined)


def join_many_to_many(
    left: DataFrame, right: DataFrame, right_bytes: float, key: str
) -> DataFrame:
    """Inner-join two materialized tables whose join key may be skewed on either or both sides.

    ``right`` is broadcast if its size bound allows. Otherwise hot keys are salted on both sides, and each
    salt bucket is replicated once for every bucket on the other side.
    """
    if right_bytes <= BROADCAST_BYTES:
        return left.join(F.broadcast(right), key)

    tagged_keys = left.select(key, F.lit(True).alias("_is_left")).union(
        right.select(key, F.lit(False))
    )
    salt_counts = tagged_keys.groupBy(key).agg(
        F.expr(f"count_if(_is_left) div {ROWS_PER_SALT} + 1 AS _left_slices"),
        F.expr(f"count_if(NOT _is_left) div {ROWS_PER_SALT} + 1 AS _right_slices"),
    )
    skewed = salt_counts.filter("_left_slices + _right_slices > 2").orderBy(
        F.expr("_left_slices + _right_slices").desc()
    )
    hot_keys = F.broadcast(materialize(skewed.limit(MAX_HOT_KEYS)))

    def add_salts(df: DataFrame, side: str, other_side: str) -> DataFrame:
        # Hashing the partition ID spreads duplicate rows across salts and is stable when a task rereads its files.
        hash_expr = (
            f"xxhash64({', '.join(map(quoted, df.columns))}, spark_partition_id())"
        )
        salted = df.join(hot_keys, key, "left").selectExpr(
            *map(quoted, df.columns),
            f"pmod({hash_expr}, coalesce(_{side}_slices, 1)) AS _{side}_salt",
            f"coalesce(_{other_side}_slices, 1) AS _partners",
        )
        return salted.selectExpr(
            "* EXCEPT (_partners)",
            f"explode(sequence(0, _partners - 1)) AS _{other_side}_salt",
        )

    salt_cols = ["_left_salt", "_right_salt"]
    return (
        add_salts(left, "left", "right")
        .join(add_salts(right, "right", "left"), [key, *salt_cols])
        .drop(*salt_cols)
    )
