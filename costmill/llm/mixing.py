"""Mix data sources to target weights using hierarchical token budget allocation.

The token budget is allocated top-down over a hierarchy such as domain, language, source. Each node
splits its budget among its children by weight. A child's shortfall is redistributed to its siblings,
and goes to the parent's siblings only when the whole subtree is exhausted. Each leaf then samples its
documents epoch by epoch, in a seeded shuffle order, until its budget is met.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costmill.frames import add_columns, over, project, aggregate_by
from costmill.llm.corpus import (
    deduplicate_by_key,
    store,
    materialize_join_keys,
    add_shuffled_prefix_sum,
)
from costmill.skew import lookup

# Weights are scaled to integer millionths so that budget allocation is exact.
_WEIGHT_UNITS = 10**6


@dataclass(frozen=True)
class MixLevel:
    """One hierarchy level: the column or SQL expression that gives a document's node, and the sibling weights.

    A weight key is either a node name or a full path tuple, which takes precedence. Unlisted nodes,
    including those with a null name, default to weight 1. A weight of 0 excludes the subtree.
    """

    node: str
    weights: Mapping[str | None | tuple, float] = field(default_factory=dict)


@dataclass(frozen=True)
class MixConfig:
    """Token budget to split across ``levels``: ``tokens`` if set, otherwise ``fraction`` of the corpus tokens.

    Each document is sampled at most ``max_epochs`` times.
    """

    levels: Sequence[MixLevel]
    tokens: int | None = None
    fraction: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self):
        weights = [weight for level in self.levels for weight in level.weights.values()]
        if (
            not self.levels
            or self.max_epochs < 1
            or min(self.tokens or 0, self.fraction, *weights) < 0
        ):
            raise ValueError(
                "a recipe needs a level, an epoch, and no negative weight or budget"
            )


def mix_sources(
    documents: DataFrame, config: MixConfig, token_count: Column
) -> DataFrame:
    """Return one row per sampled document and epoch: ``doc_id``, ``path``, ``epoch``, ``tokens``, ``tokens_taken``.

    ``token_count`` computes a document's length, and ``path`` identifies its leaf in the hierarchy.
    ``tokens_taken`` is less than that length for at most one row per leaf. It sums to exactly the budget,
    or to all available tokens if the corpus cannot meet the budget.

    Documents with a null or zero token count are skipped. Rows are deduplicated with ``deduplicate_by_key``,
    and rounding remainders are assigned in node name order. Empty input returns no rows.
    """
    path = F.array(*(F.expr(level.node).cast("string") for level in config.levels))
    doc_tokens = deduplicate_by_key(documents).select(
        "doc_id", path.alias("path"), token_count.cast("bigint").alias("tokens")
    )
    doc_tokens = store(doc_tokens).filter("tokens > 0")
    budgets = allocate_leaf_budgets(
        aggregate_by(doc_tokens, ["path"], supply="sum(tokens)"), config
    )

    # Full epochs include every document, so only the final partial epoch needs to be ordered.
    epochs = project(
        budgets, "path", whole_epochs="int(budget div supply)", rest="budget % supply"
    )
    with_offsets = add_shuffled_prefix_sum(
        lookup(doc_tokens, epochs, ["path"], "inner"),
        ["path"],
        f"xxhash64({config.seed:d}L, whole_epochs, doc_id)",
        "tokens",
        "before",
    )
    samples = add_columns(
        with_offsets, readings="whole_epochs + int(before < rest)"
    ).filter("readings > 0")
    return project(
        add_columns(samples, epoch="explode(sequence(0, readings - 1))"),
        "doc_id",
        "path",
        "epoch",
        "tokens",
        tokens_taken="if(epoch < whole_epochs, tokens, least(tokens, rest - before))",
    )


def get_mixed_documents(
    documents: DataFrame, config: MixConfig, token_count: Column
) -> DataFrame:
    """Return the documents sampled by ``mix_sources``, once per sample, with all columns and untruncated text."""
    samples = materialize_join_keys(mix_sources(documents, config, token_count))
    return (
        deduplicate_by_key(documents)
        .alias("document")
        .join(samples, "doc_id")
        .select("document.*")
    )


def allocate_leaf_budgets(leaves: DataFrame, config: MixConfig) -> DataFrame:
    """Add a token ``budget`` to each leaf, given its ``path`` and ``supply`` (tokens per epoch)."""
    leaves = store(leaves)
    total_budget = config.tokens
    if total_budget is None:
        total_budget = round(
            config.fraction
            * aggregate_by(leaves, [], supply="coalesce(sum(supply), 0)").first().supply
        )
    weights = F.array(
        *(
            _build_weight_column(level, depth)
            for depth, level in enumerate(config.levels)
        )
    )
    leaves = leaves.withColumn("weights", weights).filter("array_min(weights) > 0")

    parents = None
    for depth in range(len(config.levels)):
        nodes = aggregate_by(
            add_columns(
                leaves,
                parent=f"slice(path, 1, {depth})",
                node=f"slice(path, 1, {depth + 1})",
            ),
            ["parent", "node"],
            weight=f"max(weights[{depth}])",
            capacity=f"sum(supply) * {config.max_epochs:d}",
        )
        nodes = (
            lookup(nodes, parents, ["parent"], "inner")
            if depth
            else add_columns(nodes, available=f"{total_budget:d}L")
        )
        parents = project(
            _allocate_sibling_budgets(nodes), parent="node", available="budget"
        )
    return store(
        leaves.select("path", "supply").join(
            project(parents, path="parent", budget="available"), "path"
        )
    )


def _build_weight_column(level: MixLevel, depth: int) -> Column:
    weight = F.lit(_WEIGHT_UNITS)
    for key, value in sorted(
        level.weights.items(), key=lambda item: isinstance(item[0], tuple)
    ):
        names = key if isinstance(key, tuple) else (key,)
        path_suffix = F.slice("path", depth + 2 - len(names), len(names))
        matches = path_suffix == F.array(
            *(F.lit(name).cast("string") for name in names)
        )
        weight = F.when(matches, round(value * _WEIGHT_UNITS)).otherwise(weight)
    return weight.cast("bigint")


def _allocate_sibling_budgets(nodes: DataFrame) -> DataFrame:
    """Split the ``available`` budget among siblings by ``weight``, capping each node at its ``capacity``.

    Sorting by capacity per weight puts the capped nodes first. They are allocated their full capacity,
    and the other nodes share the remainder, with rounding that preserves the total.
    """
    sibling_window = over(["parent"])
    order_by = "capacity / weight, node"
    cumulative_window = over(["parent"], order_by, "ROWS UNBOUNDED PRECEDING")
    nodes = add_columns(
        nodes,
        unspent=f"available - sum(capacity) {cumulative_window} + capacity",
        unserved=f"sum(weight) {sibling_window} - sum(weight) {cumulative_window} + weight",
    )
    nodes = add_columns(
        nodes,
        short=f"{_multiply_as_decimal('capacity', 'unserved')} <= {_multiply_as_decimal('unspent', 'weight')}",
    )
    nodes = add_columns(
        nodes,
        rest=f"available - sum(if(short, capacity, 0)) {sibling_window}",
        reached=f"sum(if(short, 0, weight)) {cumulative_window}",
        sharing=f"sum(if(short, 0, weight)) {sibling_window}",
    )
    share_expr = f"{_multiply_as_decimal('rest', 'reached')} div sharing - {_multiply_as_decimal('rest', 'reached - weight')} div sharing"
    return add_columns(nodes, budget=f"if(short, capacity, {share_expr})")


def _multiply_as_decimal(tokens_expr: str, weight_expr: str) -> str:
    return f"(CAST({tokens_expr} AS decimal(19, 0)) * CAST({weight_expr} AS decimal(18, 0)))"
