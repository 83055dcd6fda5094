"""Mix sources to target weights using whole documents, treating each source's budget as a subset-sum problem.

Each source is first repeated in full as many times as its target allows. For the remaining budget, documents of equal
length are interchangeable, so only the length histogram matters: a source of T tokens has fewer than sqrt(2 T) + 1
distinct lengths, regardless of its document count. One task per source computes a document quota for each length.
Most of the budget is allocated proportionally to preserve the length distribution; the remainder is fitted at token
granularity by bounded-knapsack dynamic programming. Each quota is then filled by the documents with the lowest seeded
random draws.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from settlemill.functions.sql import with_columns, to_aliased_columns
from settlemill.llm.columns import (
    wrap_input_columns,
    column,
    create_literal_df,
    deterministic_uniform,
    unwrap_input_columns,
)
from settlemill.llm.skew import KeySalter
from settlemill.storage import Scratch, materialize


def mix_to_weights(
    docs: DataFrame,
    weights: DataFrame | Mapping[str | None, float],
    size: Column,
    budget: int | None = None,
    max_repeats: int = 3,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
    fitted_tokens: int = 1 << 16,
) -> DataFrame:
    """Return ``docs`` with ``size``, ``source_size``, ``target`` (per source), ``copies`` and ``taken`` (in tokens).

    ``weights`` is a source-to-weight mapping or a DataFrame with ``source`` and ``weight`` columns. ``budget`` is split
    across sources and defaults to the total size of all documents. Each target is capped at ``max_repeats`` times the
    source size, and the excess is redistributed by weight. Roughly the last ``fitted_tokens`` of each target are
    allocated by the knapsack solver.

    The new columns replace existing columns of the same name. A null source is treated as its own source, and sources
    without a positive weight contribute nothing. Null or negative sizes are treated as 0; these documents are included
    only when their source is repeated in full. Duplicate rows are each counted, and rows with the same source, size
    and ID (including null) are interchangeable. The result is otherwise deterministic for a given ``seed``. Empty
    input returns no rows.
    """
    spark = docs.sparkSession
    if isinstance(weights, Mapping):
        weight_rows = (
            {"source": source, "weight": weight} for source, weight in weights.items()
        )
        weights = create_literal_df(spark, weight_rows, "source string, weight double")
    weights = weights.groupBy(_null_safe_join_key("source").alias("source")).agg(
        *to_aliased_columns(weight="double(sum(weight))")
    )
    wrapped_df = wrap_input_columns(
        docs,
        source=_null_safe_join_key(source_column),
        size=F.greatest(size.cast("long"), F.lit(0)),
        draw=deterministic_uniform(seed, column(id_column)),
    )

    def plan_source(length_counts: pa.Table) -> pa.Table:
        length_counts = length_counts.sort_by([("size", "descending")])
        full_passes, remaining_budget = divmod(
            round(length_counts["target"][0].as_py()),
            length_counts["source_size"][0].as_py() or 1,
        )
        quotas = allocate_length_quotas(
            *(length_counts[name].to_numpy() for name in ("size", "rows", "draw")),
            remaining_budget,
            fitted_tokens
        )
        plan_columns = {
            "passes": np.full(len(length_counts), full_passes),
            "quota": quotas,
        }
        return pa.table(
            {
                name: length_counts[name]
                for name in ("source", "size", "rows", "source_size", "target")
            }
            | plan_columns
        )

    with Scratch(spark) as scratch:
        length_counts = scratch.keep(
            wrapped_df.groupBy("source", "size").agg(
                *to_aliased_columns(rows="count(*)")
            )
        )
        sources = (
            length_counts.groupBy("source")
            .agg(*to_aliased_columns(source_size="sum(size * rows)"))
            .join(weights, "source", "left")
        )
        targets = _with_targets(
            scratch.keep(with_columns(sources, weight="greatest(weight, 0)")),
            budget,
            max_repeats,
        )
        sampling_plan = materialize(
            length_counts.join(targets, "source")
            .withColumn("draw", deterministic_uniform(seed, "source", "size"))
            .groupBy("source")
            .applyInArrow(
                plan_source,
                "source struct<name string>, size long, rows long, source_size long, target double, "
                "passes long, quota long",
            )
        )
    mix_df = with_columns(
        _with_ranks(wrapped_df, KeySalter(sampling_plan, "source", "size")),
        copies="passes + int(rank <= quota)",
    )
    return unwrap_input_columns(
        with_columns(mix_df, taken="copies * size"),
        "size",
        "source_size",
        "target",
        "taken",
        "copies",
    )


def repeat_copies(mix_df: DataFrame) -> DataFrame:
    """Build the mixed corpus by repeating each row of the ``mix_to_weights`` output ``copies`` times."""
    copies = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return unwrap_input_columns(wrap_input_columns(mix_df, copy=copies))


def allocate_length_quotas(
    sizes: np.ndarray, counts: np.ndarray, draws: np.ndarray, budget: int, fitted: int
) -> np.ndarray:
    """Return the number of documents to sample per size to fill ``budget`` tokens.

    ``sizes`` must be in descending order. Proportional quotas are rounded stochastically using ``draws``, and the
    rounding error is carried over to the next shorter length.
    """
    proportional_budget = max(budget - fitted, 0)
    cumulative_targets = np.cumsum(sizes * counts) * (
        proportional_budget / max(int(sizes @ counts), 1)
    )
    quotas = np.zeros(len(sizes), np.int64)
    allocated = 0
    for i in np.flatnonzero(sizes):
        quotas[i] = max(
            0,
            min(
                int((cumulative_targets[i] - allocated) / sizes[i] + draws[i]),
                counts[i],
                (proportional_budget - allocated) // sizes[i],
            ),
        )
        allocated += quotas[i] * sizes[i]
    permutation = np.argsort(draws, kind="stable")
    quotas[permutation] += nearest_subset_sum(
        sizes[permutation], (counts - quotas)[permutation], budget - int(allocated)
    )
    return quotas


def nearest_subset_sum(
    sizes: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Return the item count per size, bounded by ``counts``, that brings the total size closest to ``budget``.

    Ties go to the lower sum. Counts are split into bundles of 1, 2, 4, ... items (binary splitting). The DP table
    stores the bundle that first reached each sum, which is enough for backtracking. Sums of twice the budget or more
    are never closer than the empty selection.
    """
    backpointers = np.full(2 * budget + 1, -1, np.int32)
    backpointers[0] = 0
    bundles = []
    for i in np.flatnonzero(sizes):
        remaining = min(counts[i], 2 * budget // sizes[i])
        num_items = 1
        while remaining and backpointers[budget] < 0:
            num_items = min(num_items, remaining)
            weight = num_items * sizes[i]
            backpointers[weight:][
                (backpointers[:-weight] >= 0) & (backpointers[weight:] < 0)
            ] = len(bundles)
            bundles.append((i, num_items))
            remaining = remaining - num_items
            num_items = 2 * num_items
    reachable_sums = np.flatnonzero(backpointers >= 0)
    total = reachable_sums[np.abs(reachable_sums - budget).argmin()]
    selected_counts = np.zeros(len(sizes), np.int64)
    while total:
        i, num_items = bundles[backpointers[total]]
        selected_counts[i] += num_items
        total -= num_items * sizes[i]
    return selected_counts


def _null_safe_join_key(source_column: str) -> Column:
    """Wrap the source in a struct so that null sources match each other in joins."""
    return F.struct(column(source_column).cast("string").alias("name")).cast(
        "struct<name: string>"
    )


def _with_targets(
    sources: DataFrame, budget: int | None, max_repeats: int
) -> DataFrame:
    """Add each source's ``target``, redistributing the excess from capped sources by weight.

    A capped source stays capped, so the loop ends once no further sources reach their cap.
    """
    total_size, uncapped_weight = sources.selectExpr(
        "coalesce(sum(source_size), 0)", "sum(weight)"
    ).first()
    budget = total_size if budget is None else budget
    cap = F.col("source_size") * max_repeats
    allocation = F.col("weight") * budget / (uncapped_weight or 1)
    prev_num_capped = 0
    while True:
        is_capped = allocation > cap
        num_capped, capped_tokens, uncapped_weight = sources.select(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(allocation, cap))
        allocation = F.col("weight") * (budget - capped_tokens) / uncapped_weight
        prev_num_capped = num_capped


def _with_ranks(df: DataFrame, salter: KeySalter) -> DataFrame:
    """Join the sampling plan and add each row's ``rank`` by draw within its source and size.

    The rank is the row number within the salt bucket (``lane``) plus the row count of all preceding buckets.
    """
    df = salter.deal(df, F.col("draw"))
    salted_keys = ["source", "size", "lane"]
    counts_df = df.groupBy(salted_keys).count()
    offsets_df = counts_df.selectExpr(
        *salted_keys,
        "sum(count) OVER (PARTITION BY source, size ORDER BY lane) - count AS earlier"
    )
    numbered_df = df.withColumn(
        "place", F.row_number().over(Window.partitionBy(salted_keys).orderBy("draw"))
    )
    return with_columns(
        numbered_df.join(offsets_df.join(salter.copies(), salted_keys), salted_keys),
        rank="earlier + place",
    )
