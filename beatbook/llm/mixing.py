"""Mixing the sources of a corpus to target weights, by repeating or thinning their documents.

Only built-in functions are used. Documents are summed per source before any shuffle, and copies are drawn from a
hash, so a rerun or a retried task makes the same mix.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    explode_outer,
    floor,
    get,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from beatbook.llm.corpus import temp_column_name, text_or_empty
from beatbook.llm.spans import extract_words
from beatbook.operators.joins import join_lookup
from beatbook.operators.keys import with_dense_keys
from beatbook.runtime.scratch import ScratchSpace, materialise

# Adds a ``weight`` to a table with one row per ``source``.
Weighting = Callable[[DataFrame, ScratchSpace], DataFrame]

_SHARE = temp_column_name("share")


def named_weights(
    weights: Mapping[str | None, float], others: float = 0.0
) -> Weighting:
    """Weigh sources by name."""

    def weigh(sources: DataFrame, _: ScratchSpace) -> DataFrame:
        named = [
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", coalesce(*named, lit(float(others))))

    return weigh


def cyclic_weights(cycle: Sequence[float]) -> Weighting:
    """Deal the weights out in turn to the sources, in order of code point and with null last."""

    def weigh(sources: DataFrame, scratch: ScratchSpace) -> DataFrame:
        numbered = with_dense_keys(
            sources.orderBy(asc_nulls_last("source")), "number", scratch, after=-1
        )
        weights = array(*[lit(float(weight)) for weight in cycle])
        return numbered.withColumn(
            "weight", get(weights, (col("number") % len(cycle)).cast("int"))
        )

    return weigh


def compute_source_targets(
    sizes: DataFrame, weighting: Weighting, budget: float, max_repeats: int
) -> DataFrame:
    """Share out words among the sources of ``source, size`` rows, as ``source, source_size, target``.

    The targets add up to ``budget`` times all sizes, in proportion to the weights. No target exceeds
    ``max_repeats`` times its source's size: the excess goes to the other sources, by weight, for as long as any can
    take more.
    """
    with ScratchSpace(sizes.sparkSession) as scratch:
        totals = scratch.materialise(
            sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        )
        sources = weighting(totals, scratch).withColumn(
            "limit", col("source_size") * float(max_repeats)
        )
        target = least(
            "limit", col("weight") * _solve_words_per_weight(sources, budget)
        )
        return materialise(
            sources.select("source", "source_size", target.alias("target"))
        )


def allocate_copies(
    docs: DataFrame,
    weighting: Weighting,
    *,
    budget: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Decide how often the mix takes each document. Adds ``size``, ``source_size``, ``target`` and ``copies``.

    A source's rate is its target over its size, in words. A document is taken ``floor(rate)`` times, and once more
    with a probability equal to the rate's fraction.

    A null source is a source like any other. A null or empty text has size 0, and is drawn like the other documents
    of its source; a source without any words has no copies. Repeated rows each count, and get the same draw. An
    empty table gives an empty result.
    """
    joined, allotted = _build_allocation(docs, weighting, budget, max_repeats, seed)
    return joined.withColumns(allotted).drop(_SHARE)


def explode_copies(allotted: DataFrame, *, keep_unused: bool = False) -> DataFrame:
    """One row for each of a document's ``copies``, numbered from 0 as ``copy``.

    With ``keep_unused``, a document without copies has one row too, whose ``copy`` is null.
    """
    numbers = _copy_numbers(col("copies"))
    return allotted.withColumn(
        "copy", explode_outer(numbers) if keep_unused else explode(numbers)
    )


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    *,
    budget: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as :func:`allot_copies` decides, numbered as ``copy``."""
    joined, allotted = _build_allocation(docs, weighting, budget, max_repeats, seed)
    return joined.withColumn("copy", explode(_copy_numbers(allotted["copies"]))).drop(
        _SHARE
    )


def _build_allocation(
    docs: DataFrame, weighting: Weighting, budget: float, max_repeats: int, seed: int
) -> tuple[DataFrame, dict[str, Column]]:
    """The documents joined to their source's share, and the expressions for what follows from that share."""
    size = F.size(extract_words(text_or_empty())).cast("bigint")
    share = col(_SHARE)
    targets = compute_source_targets(
        docs.select("source", size.alias("size")), weighting, budget, max_repeats
    )
    shares = targets.select("source", struct("source_size", "target").alias(_SHARE))
    rate = coalesce(try_divide(share.target, share.source_size), lit(0.0))
    copies = floor(rate) + (_seeded_uniform(seed) < rate - floor(rate)).cast("bigint")
    allotted = {
        "size": size,
        "source_size": share.source_size,
        "target": share.target,
        "copies": copies,
    }
    return join_lookup(docs, shares, ["source"], nullable=["source"]), allotted


def _copy_numbers(copies: Column) -> Column:
    return when(copies > 0, sequence(lit(0), copies.cast("int") - 1))


def _solve_words_per_weight(sources: DataFrame, budget: float) -> float:
    """The share of one unit of weight. Each pass fixes the sources that are over their limit, and shares again."""
    level = 0.0
    while True:
        is_full = col("limit") <= col("weight") * level
        words_left = F.sum(
            col("source_size") * float(budget)
            - when(is_full, col("limit")).otherwise(0.0)
        )
        raised = sources.agg(
            try_divide(words_left, F.sum(when(~is_full, col("weight"))))
        ).first()[0]
        if raised is None or raised <= level:
            return level
        level = raised


def _seeded_uniform(seed: int) -> Column:
    """A number from 0 up to 1 that depends only on the document and the seed."""
    return shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 11) / float(
        1 << 53
    )
