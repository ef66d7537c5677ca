"""Weighted source mixing that allocates a token budget over a hierarchy such as domain, language, source."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from takeup.functions.names import quoted
from takeup.functions.values import pushdown_barrier
from takeup.llm.documents import doc_id, doc_key, text_or_empty, row_struct, split_words
from takeup.sources.scratch import materialize

Path = tuple[str | None, ...]

# The tree is planned on the driver and one row per leaf is broadcast, so larger trees are rejected.
MAX_LEAVES = 200_000

_HASH_RANGE = 2**62


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the mixture tree: the column that identifies its nodes and their weights relative to siblings.

    ``weights`` is keyed by node name, or by full path to override the weight under a specific parent.
    ``groups`` maps several column values to a single node, with unlisted values assigned to ``other``.
    Without ``groups``, null is treated as a regular node named None.
    """

    column: str
    weights: Mapping[str | None | Path, float] = field(default_factory=dict)
    default_weight: float = 1.0
    groups: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < math.inf
            for weight in (self.default_weight, *self.weights.values())
        ):
            raise ValueError(
                f"the weights of {self.column!r} must be finite and not negative"
            )

    def node(self) -> Column:
        """Return an expression for each row's node name at this level."""
        value = F.col(quoted(self.column)).cast("string")
        group_cases = [
            F.when(value.isin(list(members)), name)
            for name, members in self.groups.items()
        ]
        return F.coalesce(*group_cases, F.lit("other")) if group_cases else value

    def weight(self, path: Path) -> Fraction:
        """Return the weight of the node at ``path``."""
        return Fraction(
            str(self.weights.get(path, self.weights.get(path[-1], self.default_weight)))
        )


@dataclass(frozen=True)
class MixtureConfig:
    """The tree levels (top down) and the target size: ``total_tokens`` if set, otherwise ``corpus_share``.

    Each leaf contributes at most ``max_epochs`` times its token count. Word counts are used as token counts
    unless ``token_column`` names a column of counts from a tokenizer.
    """

    levels: Sequence[MixtureLevel]
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: float = 1.0
    token_column: str | None = None
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not self.levels
            or min(self.total_tokens or 0, self.corpus_share, self.max_epochs) < 0
        ):
            raise ValueError("a recipe needs a level, and sizes that are not negative")


def _split_budget(
    budget: int, weights: Sequence[Fraction], capacities: Sequence[int]
) -> list[int]:
    """Split a budget by positive weights, redistributing any excess over capacity proportionally."""
    shares, remaining_weight = list(capacities), sum(weights)
    uncapped = sorted(
        range(len(weights)), key=lambda i: capacities[i] / weights[i], reverse=True
    )
    while (
        uncapped
        and capacities[uncapped[-1]] * remaining_weight
        <= budget * weights[uncapped[-1]]
    ):
        capped_idx = uncapped.pop()
        budget, remaining_weight = (
            budget - capacities[capped_idx],
            remaining_weight - weights[capped_idx],
        )

    exact_shares = {i: budget * weights[i] / remaining_weight for i in sorted(uncapped)}
    remainder = budget - sum(map(math.floor, exact_shares.values()))
    for rank, i in enumerate(
        sorted(exact_shares, key=lambda i: -(exact_shares[i] % 1))
    ):
        shares[i] = math.floor(exact_shares[i]) + (rank < remainder)
    return shares


def allocate_budgets(
    available_tokens: Mapping[Path, int], config: MixtureConfig
) -> dict[Path, int]:
    """Return the token budget for each leaf, given its available tokens.

    A node's capacity is the total capacity of its leaves. A shortfall is redistributed to siblings with spare
    capacity first, and only then further up the tree. Nodes with weight 0 get no budget. If the whole tree lacks
    capacity, the mixture is smaller than requested.
    """
    budgets = dict.fromkeys(available_tokens, 0)
    levels = config.levels
    leaf_capacities = {
        leaf: math.floor(tokens * Fraction(str(config.max_epochs)))
        for leaf, tokens in available_tokens.items()
        if all(level.weight(leaf[: depth + 1]) for depth, level in enumerate(levels))
    }

    def allocate_subtree(budget: int, leaves: Sequence[Path], depth: int) -> None:
        if depth == len(levels):
            budgets[leaves[0]] = budget
            return
        children = defaultdict(list)
        for leaf in leaves:
            children[leaf[: depth + 1]].append(leaf)
        weights = [levels[depth].weight(child) for child in children]
        capacities = [
            sum(leaf_capacities[leaf] for leaf in child_leaves)
            for child_leaves in children.values()
        ]
        for share, child_leaves in zip(
            _split_budget(budget, weights, capacities), children.values()
        ):
            allocate_subtree(share, child_leaves, depth + 1)

    default = math.floor(
        sum(available_tokens.values()) * Fraction(str(config.corpus_share))
    )
    allocate_subtree(
        default if config.total_tokens is None else config.total_tokens,
        sorted(leaf_capacities, key=repr),
        0,
    )
    return budgets


def _assign_leaves(
    docs: DataFrame, config: MixtureConfig, carried: Column
) -> DataFrame:
    """Return documents that have tokens, with their path, path hash (``leaf``) and document hash (``identity``)."""
    n_tokens = (
        F.col(quoted(config.token_column))
        if config.token_column
        else F.size(split_words(text_or_empty()))
    )
    path = F.array(*[level.node() for level in config.levels])
    return docs.select(
        carried,
        path.alias("path"),
        F.xxhash64(F.to_json(path)).alias("leaf"),
        F.xxhash64(doc_key()).alias("identity"),
        pushdown_barrier(n_tokens.cast("long")).alias("n_tokens"),
    ).filter("n_tokens > 0")


def _draw(config: MixtureConfig, epoch_column: str) -> Column:
    """Return a document's seeded pseudorandom sort key within an epoch."""
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(config.seed), F.col(epoch_column), "identity"), 2
    )


def _find_token_cutoffs(df: DataFrame, order_by: str) -> DataFrame:
    """Find the ``order_by`` value where each leaf reaches ``wanted`` tokens, and the tokens still needed there."""
    totals = df.groupBy("leaf", "wanted", order_by).agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    preceding_tokens = F.sum("n_tokens").over(
        Window.partitionBy("leaf").orderBy(order_by)
    ) - F.col("n_tokens")
    remaining = totals.withColumn("wanted", F.col("wanted") - preceding_tokens)
    return remaining.filter("wanted BETWEEN 1 AND n_tokens").drop("n_tokens")


@dataclass(frozen=True)
class Mixture:
    """A mixture plan. ``supplies`` and ``budgets`` hold the available and allocated token counts per leaf."""

    recipe: MixtureConfig
    supplies: Mapping[Path, int]
    budgets: Mapping[Path, int]
    _docs: DataFrame
    _sizes: DataFrame
    _cuts: DataFrame

    def _repeated(self, leaf_docs: DataFrame) -> DataFrame:
        in_partial_epoch = F.coalesce(
            _draw(self.recipe, "full_epochs") <= F.col("last_draw"), F.lit(False)
        )
        n_copies = F.col("full_epochs") + in_partial_epoch.cast("long")
        epochs = F.when(n_copies > 0, F.sequence(F.lit(0), n_copies - 1))
        return leaf_docs.join(F.broadcast(self._cuts), "leaf").withColumn(
            "epoch", F.explode(epochs)
        )

    def selection(self) -> DataFrame:
        """Return one row per sampled copy of a document: ``doc_id``, ``path``, ``n_tokens``, ``epoch`` and ``draw``.

        ``epoch`` is zero-based, and ``draw`` is the seeded sort key within that epoch.
        """
        sort_key = _draw(self.recipe, "epoch").alias("draw")
        return self._repeated(self._sizes).select(
            "doc_id", "path", "n_tokens", "epoch", sort_key
        )

    def documents(self) -> DataFrame:
        """Return one row per sampled copy of a document, with the original columns. No text is shuffled."""
        return self._repeated(
            _assign_leaves(self._docs, self.recipe, row_struct(self._docs))
        ).select("row.*")


def plan_mixture(docs: DataFrame, config: MixtureConfig) -> Mixture:
    """Compute leaf budgets with :func:`allocate_budgets` and fill them by sampling successive epochs.

    Each epoch has its own seeded ordering of a leaf's documents. Documents are never truncated, so the last one
    may exceed the budget. That cutoff document is found without sorting the leaf, by first locating its hash
    bucket (one of about sqrt(n)) and then its position in the bucket.

    Documents without tokens, such as those with null text, are never selected. Null ids are allowed. Rows with
    the same id and text are each counted, and are selected or skipped together. The result is independent of
    partitioning and row order.
    """
    spark = docs.sparkSession
    doc_sizes = materialize(_assign_leaves(docs, config, doc_id().alias("doc_id")))
    leaves = (
        doc_sizes.groupBy("leaf", "path")
        .agg(F.sum("n_tokens"), F.count("*"))
        .limit(MAX_LEAVES + 1)
        .collect()
    )
    if len(leaves) > MAX_LEAVES:
        raise ValueError(
            f"the tree has more than {MAX_LEAVES} leaves; put small sources into groups"
        )
    available_tokens = {tuple(path): tokens for _, path, tokens, _ in leaves}
    budgets = allocate_budgets(available_tokens, config)

    schema = pa.schema(
        dict.fromkeys(["leaf", "full_epochs", "wanted", "bucket_width"], pa.int64())
    )
    plan_rows = [
        dict(
            zip(
                schema.names,
                (
                    leaf,
                    *divmod(budgets[tuple(path)], tokens),
                    _HASH_RANGE // math.isqrt(n_docs),
                ),
            )
        )
        for leaf, path, tokens, n_docs in leaves
    ]
    plan = spark.createDataFrame(pa.Table.from_pylist(plan_rows, schema))
    keyed_docs = doc_sizes.join(F.broadcast(plan), "leaf").withColumn(
        "last_draw", _draw(config, "full_epochs")
    )
    keyed_docs = keyed_docs.withColumn("bucket", F.expr("last_draw div bucket_width"))
    last_buckets = _find_token_cutoffs(keyed_docs, "bucket")
    last_bucket_docs = keyed_docs.drop("wanted").join(
        F.broadcast(last_buckets), ["leaf", "bucket"]
    )
    last_docs = _find_token_cutoffs(last_bucket_docs, "last_draw")
    cutoffs = plan.join(F.broadcast(last_docs.drop("wanted")), "leaf", "left").select(
        "leaf", "full_epochs", "last_draw"
    )
    return Mixture(
        config, available_tokens, budgets, docs, doc_sizes, materialize(cutoffs)
    )
