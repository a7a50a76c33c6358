"""Mixing sources to target weights.

Tokens are summed per source, each source's target gives a repetition rate,
and a document is taken ``floor(rate)`` times plus once more with probability
equal to the fraction.  The draw is a hash of the document and a seed, so a
rerun takes the same copies.

Only per-source sums are shuffled (partially aggregated before), and the small
source table is joined back, so a source of any size is spread over all tasks.

Defined results: a NULL text has size 0; NULL is a source of its own, sorted
last; empty documents are taken like others but add no words; repeated rows
draw alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtrace.functions.sizing import broadcast_if_small
from gridtrace.llm.native import words
from gridtrace.session import ensure_checkpoint_dir

MAX_REPEATS = 3
WEIGHTS = (1.0, 2.0, 3.0)


def token_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """(source, source_size) -> the same with ``target``.

    Sources in code-point order take the weights in turn and share the total
    of all sizes by weight.  A target stops at ``max_repeats`` times its
    source's size; what is left over is shared again by weight among the
    others, until no target is above its limit.

    Sorted by limit per weight, the sources that stop form a prefix.  Running
    sums therefore give the final level in one pass over the source table,
    which has one row per source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    weighed = (sizes.withColumn("_weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn))
                    .withColumn("_limit", F.col("source_size") * F.lit(float(max_repeats))))
    by_ratio = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    total = F.sum("source_size").over(everything).cast("double")
    stopped = F.coalesce(F.sum("_limit").over(before), F.lit(0.0))
    open_weight = F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))
    # The level a source would see if exactly those before it had stopped.
    leveled = (weighed.withColumn("_level", (total - stopped) / open_weight)
                      .withColumn("_place", F.row_number().over(by_ratio)))
    free = F.col("_level") * F.col("_weight") <= F.col("_limit")
    first_free = F.min(F.when(free, F.struct("_place", "_level"))).over(everything)
    return leveled.withColumn("_final", first_free["_level"]).select(
        "source", "source_size",
        F.least(F.coalesce(F.col("_final") * F.col("_weight"), F.col("_limit")), F.col("_limit")).alias("target"))


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = 17) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` (how often the mix takes the document)."""
    ensure_checkpoint_dir(docs.sparkSession)
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sized = (docs.drop("size", "source_size", "target", "copies")
                 .withColumns({"size": token_count(F.col("text")), "_draw": draw}))
    sources = source_targets(docs.select("source", token_count(F.col("text")).alias("_n"))
                                 .groupBy("source").agg(F.sum("_n").alias("source_size")), weights, max_repeats)
    # Kept as a table of one row per source, so that checking its size does not read the texts again.
    sources = broadcast_if_small(sources.withColumnRenamed("source", "_source").checkpoint())
    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(max_repeats)))
                  ).otherwise(F.lit(1.0))
    joined = sized.join(sources, F.col("source").eqNullSafe(F.col("_source")), "left")
    return (joined.withColumn("copies", (F.floor(rate) + F.when(F.col("_draw") < rate - F.floor(rate), 1).otherwise(0)).cast("int"))
                  .drop("_source", "_draw"))


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """One row per copy that the mix takes."""
    return (mixed.where(F.col("copies") > 0)
                 .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).drop("_copy"))
