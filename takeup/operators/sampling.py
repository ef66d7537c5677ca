"""Seeded, exact-size random splits and samples that depend on row content but not on row order."""

from __future__ import annotations

import math
from collections.abc import Mapping
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from takeup.functions.classification import has_label
from takeup.functions.names import find_field, quoted
from takeup.operators.copies import COPY_NO, expand_copies, number_copies
from takeup.operators.joins import LookupTable, estimate_size_bytes
from takeup.operators.ranking import running_totals
from takeup.settings import DEFAULTS, Settings
from takeup.sources.scratch import (
    ensure_checkpoint_dir,
    materialize,
    materialize_with_metrics,
)

CLASSES = (0, 1)
SUBSET = "subset"
RANDOM_KEY = "_draw"

# Random keys are uniform on [0, 2 ** _RANDOM_KEY_BITS). Each search pass resolves _BITS_PER_PASS bits of a cutoff.
_RANDOM_KEY_BITS = 63
_BITS_PER_PASS = 12

# Fitting runs hundreds of short jobs, so each task needs enough rows to amortize its scheduling overhead. The task
# count therefore grows with the square root of the row count, until tasks reach MAX_ROWS_PER_TASK.
MIN_ROWS_PER_TASK = 5_000
MAX_ROWS_PER_TASK = 1_000_000

# Skew threshold: a customer with more rows than this in one class is spread across all partitions.
MAX_ROWS_TOGETHER = 10_000


def row_fingerprint(df: DataFrame) -> Column:
    """Hash the whole row. Null flags are included, so the same value in a different column gives a different hash."""
    return F.expr(
        f"xxhash64({', '.join(f'{c}, isnull({c})' for c in map(quoted, df.columns))})"
    )


def _draw(seed: int, *key_columns: Column | str) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), *key_columns), 64 - _RANDOM_KEY_BITS
    )


def with_random_key(df: DataFrame, seed: int) -> DataFrame:
    """Add a ``RANDOM_KEY`` column with a separate pseudo-random number for every row, including duplicates."""
    return (
        number_copies(df)
        .withColumn(RANDOM_KEY, _draw(seed, row_fingerprint(df), COPY_NO))
        .drop(COPY_NO)
    )


def exact_sample(df: DataFrame, n_rows: int, size: int, seed: int) -> DataFrame:
    """Sample exactly ``size`` of the ``n_rows`` rows without replacement, or return all rows if ``n_rows <= size``."""
    if n_rows <= size:
        return df
    # Oversample by twelve standard deviations, so enough rows pass the filter while the final sort stays small.
    fraction = min(1.0, (size + 12 * math.sqrt(size) + 150) / n_rows)
    candidates = with_random_key(df, seed).filter(
        F.col(RANDOM_KEY) <= fraction * 2.0**_RANDOM_KEY_BITS
    )
    return candidates.orderBy(RANDOM_KEY).limit(size).drop(RANDOM_KEY)


def _class_count_exprs(label: str) -> dict[str, Column]:
    return {
        f"class_{value}": F.count_if(F.col(quoted(label)) == value) for value in CLASSES
    }


def _nonzero_class_counts(counts: Mapping[str, int]) -> dict[int, int]:
    return {
        value: counts[f"class_{value}"] for value in CLASSES if counts[f"class_{value}"]
    }


def class_sizes(df: DataFrame, label: str) -> dict[int, int]:
    """Return the row count of each non-empty class."""
    counts = df.agg(
        *[count.alias(name) for name, count in _class_count_exprs(label).items()]
    )
    return _nonzero_class_counts(counts.first().asDict())


def validation_quotas(sizes: Mapping[int, int], fraction: float) -> dict[int, int]:
    """Allocate ``ceil(fraction * n)`` rows across classes by largest remainder. Ties go to the lower class."""
    total = sum(sizes.values())
    n_validation = math.ceil(Fraction(str(fraction)) * total)
    quotas = {value: n_validation * size // total for value, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda value: (-(n_validation * sizes[value] % total), value)
    )
    for value in by_remainder[: n_validation - sum(quotas.values())]:
        quotas[value] += 1
    return quotas


def balanced_weights(sizes: Mapping[int, int]) -> dict[int, float]:
    """Return per-class sample weights that give every non-empty class the same total weight."""
    non_empty = {value: size for value, size in sizes.items() if size}
    return {
        value: sum(non_empty.values()) / (len(non_empty) * size)
        for value, size in non_empty.items()
    }


def lookup_by_class(label: str, values: Mapping[int, float]) -> Column:
    """Look up each row's class in ``values``, returning null if it has no entry."""
    return F.when(F.col(quoted(label)) == 1, F.lit(values.get(1))).otherwise(
        F.lit(values.get(0))
    )


def _find_random_key_cutoffs(
    df: DataFrame, label: str, quotas: Mapping[int, int]
) -> dict[int, int]:
    """Find the inclusive random key cutoff that selects exactly each class's quota of rows.

    Each pass counts keys in a few thousand buckets and narrows the search to the bucket in which the quota
    is reached. The rows are never sorted, and a trillion of them take four passes over two columns.
    """
    cutoffs = dict.fromkeys(quotas, -1)
    searches = {value: (0, quota) for value, quota in quotas.items() if quota}
    remaining_bits = _RANDOM_KEY_BITS
    while searches:
        prefixes = lookup_by_class(
            label, {value: prefix for value, (prefix, _) in searches.items()}
        )
        candidates = df.filter(F.shiftright(RANDOM_KEY, remaining_bits) == prefixes)
        remaining_bits = max(0, remaining_bits - _BITS_PER_PASS)
        buckets = (
            candidates.groupBy(quoted(label), F.shiftright(RANDOM_KEY, remaining_bits))
            .count()
            .collect()
        )

        remaining_quotas = {value: quota for value, (_, quota) in searches.items()}
        searches = {}
        for value, bucket, count in sorted(buckets):
            if 0 < remaining_quotas[value] <= count:
                cutoffs[value] = ((bucket + 1) << remaining_bits) - 1
                if remaining_quotas[value] < count and remaining_bits:
                    searches[value] = (bucket, remaining_quotas[value])
            remaining_quotas[value] -= count
    return cutoffs


class PartitionedDataset(NamedTuple):
    """Checkpointed labelled rows with a ``RANDOM_KEY`` column, and the row count of each non-empty class."""

    rows: DataFrame
    sizes: dict[int, int]


def _assign_unique_owner_ids(df: DataFrame) -> DataFrame:
    """Make ``_owner`` unique per row by salting it with the row number within each original ``_owner``."""
    packed = df.selectExpr("_owner", "_fingerprint", "struct(*) AS row")
    distinct = packed.groupBy(*packed.columns).agg(F.count("*").alias("n"))
    row_counts = materialize(
        distinct.withColumn("place", F.col("_fingerprint").cast("double"))
    )
    ranked = running_totals(
        row_counts, ["_owner"], ["place", "_fingerprint", "row"], ["n"]
    )
    numbered = expand_copies(ranked.selectExpr("row", "cum_n - n AS before", "n"), "n")
    salted_key = F.xxhash64("row._owner", F.col("before") + F.col(COPY_NO))
    return numbered.select(
        F.col("row").withField("_owner", salted_key).alias("row")
    ).select("row.*")


def repartition_deterministically(
    df: DataFrame, settings: Settings = DEFAULTS
) -> PartitionedDataset:
    """Shuffle the labelled rows once, so that their partitioning and order depend only on their content.

    MLlib samples split points and bootstraps per partition. This layout makes a seeded model reproducible,
    regardless of the input files and cluster size.

    A row's random key is derived from the seed, its id and label, and its row number within that (id, label) group,
    so raw and prepared rows get the same keys. Without an id column, the row fingerprint is used as the id.
    """
    label = quoted(settings.label)
    df = df.filter(has_label(settings.label))
    fingerprint = row_fingerprint(df)
    row_id = (
        F.col(quoted(settings.id_column)).cast("string")
        if find_field(df, settings.id_column)
        else fingerprint
    )
    keyed = df.withColumns(
        {
            "_owner": F.xxhash64(row_id, F.col(label).cast("int")),
            "_fingerprint": fingerprint,
        }
    )

    counts = keyed.groupBy("_owner", F.col(label).alias("class")).agg(
        F.count("*").alias("n")
    )
    skewed_key = F.when(F.col("n") > MAX_ROWS_TOGETHER, F.col("_owner")).alias("_owner")
    key_counts, metrics = materialize_with_metrics(
        counts.groupBy(skewed_key, "class").agg(F.sum("n").alias("n")),
        n_crowded=F.count("_owner"),
        n_bytes=estimate_size_bytes(),
        **{
            f"class_{value}": F.expr(f"sum(n) FILTER (WHERE class = {value})")
            for value in CLASSES
        },
    )
    if metrics["n_crowded"]:
        skew_lookup = LookupTable(
            key_counts.selectExpr("_owner", "true AS _is_crowded").dropna(),
            metrics["n_bytes"],
        )
        flagged = skew_lookup.attach(keyed, ["_owner"], "left")
        keyed = flagged.filter("_is_crowded IS NULL").unionByName(
            _assign_unique_owner_ids(flagged.filter("_is_crowded"))
        )

    sizes = _nonzero_class_counts(metrics)
    n_rows = sum(sizes.values())
    n_partitions = max(
        1,
        math.ceil(math.sqrt(n_rows / MIN_ROWS_PER_TASK)),
        math.ceil(n_rows / MAX_ROWS_PER_TASK),
    )
    row_number = F.row_number().over(
        Window.partitionBy("_owner").orderBy("_fingerprint")
    )
    random_key = _draw(settings.seed, "_owner", row_number).alias(RANDOM_KEY)
    ensure_checkpoint_dir(df.sparkSession)
    return PartitionedDataset(
        keyed.repartition(n_partitions, "_owner")
        .select(*map(quoted, df.columns), random_key)
        .checkpoint(),
        sizes,
    )


def stratified_split(df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Apply :func:`repartition_deterministically` and add a ``SUBSET`` column of 'train' or 'validation'.

    Each class contributes exactly its quota of validation rows: those with the lowest random keys.
    """
    label, (keyed, sizes) = settings.label, repartition_deterministically(df, settings)
    cutoffs = _find_random_key_cutoffs(
        keyed, label, validation_quotas(sizes, settings.validation_share)
    )
    return keyed.withColumn(
        SUBSET,
        F.when(
            F.col(RANDOM_KEY) <= lookup_by_class(label, cutoffs), "validation"
        ).otherwise("train"),
    )
