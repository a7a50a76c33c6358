"""Skew-safe "previous rows" within a key, ordered by an integer position.

A per-run window (``partitionBy(run_id).orderBy(tour)``) sends every turn of a
run to one task.  One endurance run may hold a large share of all turns, so
instead rows are partitioned by ``(key, bucket)`` where ``bucket`` is a block
of consecutive positions.  Inside a bucket a plain window sees its own
previous rows; the first rows of a bucket get the tail of the preceding
non-empty buckets from a small per-bucket summary (at most one row per
bucket, a tail of at most ``k`` values), joined back on ``(key, bucket)``.
Every task therefore handles at most ``bucket_size`` positions of one key.

Which keys are long is best found on the raw input, where only the key and
position columns are read and ``position >= bucket_size`` reaches the
parquet scan (row groups of short runs are skipped).  :func:`flag_long_keys`
stores that answer in a column; the helpers below use it when present
instead of deriving the set again from their (possibly windowed) input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtrace.functions.sizing import broadcast_if_small

DEFAULT_BUCKET_SIZE = 1024
BUCKET = "_bucket"
# Row flag: the row's key has positions beyond the first block (default block size).
LONG = "_long"


def with_bucket(df: DataFrame, order: str, bucket_size: int = DEFAULT_BUCKET_SIZE) -> DataFrame:
    """Add the position block column used to partition ordered work."""
    return df.withColumn(BUCKET, F.floor(F.col(order) / F.lit(bucket_size)).cast("long"))


def keep_first_per_position(df: DataFrame, key: str, order: str, tiebreak: Sequence[Column],
                            bucket_size: int = DEFAULT_BUCKET_SIZE) -> DataFrame:
    """One row per (key, order): the first by ``tiebreak``; adds the bucket column.

    Rows are hash-partitioned by (key, bucket), so a later
    :func:`with_preceding` on the result reuses the same exchange and sort.
    """
    if BUCKET not in df.columns:
        df = with_bucket(df, order, bucket_size)
    w = Window.partitionBy(key, BUCKET).orderBy(F.col(order), *tiebreak)
    previous = F.lag(F.col(order)).over(w)
    return (df.withColumn("_previous_position", previous)
              .where(F.col("_previous_position").isNull()
                     | (F.col("_previous_position") != F.col(order)))
              .drop("_previous_position"))


def block_columns(df: DataFrame) -> list[str]:
    """The bucket column, plus the long-key flag when ``df`` carries it."""
    return [BUCKET, *([LONG] if LONG in df.columns else [])]


def long_keys(raw: DataFrame, key: str, order: str,
              bucket_size: int = DEFAULT_BUCKET_SIZE) -> DataFrame:
    """Distinct keys with a position beyond the first block, from raw rows.

    Reads only ``key`` and ``order``; the position predicate is pushed to
    the scan.
    """
    return (raw.where(F.col(key).isNotNull() & (F.col(order) >= F.lit(bucket_size)))
               .select(key).distinct())


def long_key_blocks(raw: DataFrame, key: str, order: str,
                    bucket_size: int = DEFAULT_BUCKET_SIZE) -> DataFrame:
    """Every (key, block) of keys with positions outside the first block, that block included."""
    block = F.floor(F.col(order) / F.lit(bucket_size)).cast("long")
    outside = (F.col(order) >= F.lit(bucket_size)) | (F.col(order) < 0)
    return (raw.where(F.col(key).isNotNull() & outside)
               .select(key, F.explode(F.array(F.lit(0).cast("long"), block)).alias(BUCKET)).distinct())


def join_per_key(rows: DataFrame, per_key: DataFrame, key: str, blocks: DataFrame | None = None,
                 how: str = "inner") -> DataFrame:
    """Join positioned rows with one row per key; ``how="left"`` keeps rows whose key has none.

    With ``blocks`` (:func:`long_key_blocks`) the one row is repeated for each
    block of a long key and both sides meet on (key, block): no task gets a
    whole long key, and rows already placed by block are not shuffled again.
    """
    if blocks is None:
        return rows.join(per_key, key, how)
    spread = per_key.join(blocks, key, "left").withColumn(BUCKET, F.coalesce(F.col(BUCKET), F.lit(0).cast("long")))
    return rows.join(spread, [key, BUCKET], how)


def flag_long_keys(df: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """Add the :data:`LONG` flag from a set of long keys.

    The set is small (long runs are rare) and broadcast only after a bounded
    count proves it; the broadcast join keeps the rows' partitioning, so
    later windows on ``(key, bucket)`` reuse the same exchange.  A key set
    that is a superset of the truly long keys is safe: an extra key only
    gets a summary it does not need.
    """
    marked = keys.select(key, F.lit(True).alias(LONG))
    return (df.join(broadcast_if_small(marked), key, "left")
              .withColumn(LONG, F.coalesce(F.col(LONG), F.lit(False))))


def long_keys_only(rows: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Rows of keys that span more than one block.

    Only those keys need a summary across blocks.  With the :data:`LONG`
    flag this is a plain filter.  Without it the set of such keys is
    derived from ``source``, checked before it is broadcast, and applied as
    a semi join on the window partition key.
    """
    if LONG in rows.columns:
        return rows.where(F.col(LONG))
    keys = source.where(F.col(BUCKET) >= 1).select(key).distinct()
    return rows.join(broadcast_if_small(keys), key, "left_semi")


def _last(arr: Column, k: int) -> Column:
    """The last ``k`` elements of an array (all of them when shorter)."""
    return F.slice(arr, F.greatest(F.size(arr) - F.lit(k - 1), F.lit(1)), k)


def with_preceding(df: DataFrame, key: str, order: str, values: Sequence[str], k: int,
                   out: str = "_prev", bucket_size: int = DEFAULT_BUCKET_SIZE) -> DataFrame:
    """Add ``out``: up to ``k`` structs of ``values`` of the preceding rows, oldest first.

    ``(key, order)`` must be unique.  Rows keep the bucket column.
    """
    if BUCKET not in df.columns:
        df = with_bucket(df, order, bucket_size)
    item = F.struct(*[F.col(v) for v in values])
    w = Window.partitionBy(key, BUCKET).orderBy(order)
    local = (df.withColumn("_local", F.collect_list(item).over(w.rowsBetween(-k, -1)))
               .withColumn("_pos_in_bucket", F.row_number().over(w)))

    # Tail (last k rows) of every bucket: bounded by bucket_size rows per group.
    tails = (long_keys_only(local, df, key).groupBy(key, BUCKET)
                  .agg(F.sort_array(F.collect_list(F.struct(F.col(order).alias("_o"), item.alias("_v"))))
                        .alias("_all")))
    tails = tails.select(key, BUCKET, F.transform(_last(F.col("_all"), k), lambda x: x["_v"]).alias("_tail"))
    wb = Window.partitionBy(key).orderBy(BUCKET).rowsBetween(-k, -1)
    carry = tails.select(key, BUCKET,
                         _last(F.flatten(F.collect_list("_tail").over(wb)), k).alias("_carry"))

    joined = local.join(carry, [key, BUCKET], "left")
    prev = (F.when(F.col("_carry").isNull() | (F.size("_local") >= k), F.col("_local"))
             .otherwise(_last(F.concat(F.col("_carry"), F.col("_local")), k)))
    return joined.withColumn(out, prev).drop("_local", "_carry", "_pos_in_bucket")


def with_preceding_values(df: DataFrame, key: str, order: str, value: str, k: int, out: str) -> DataFrame:
    """Add ``out``: the last ``k`` non-NULL values of ``value`` among the preceding rows, oldest first.

    ``(key, order)`` must be unique.  Rows stay partitioned by (key, bucket), so
    windows and joins on these columns need no further shuffle.
    """
    block = Window.partitionBy(key, BUCKET)
    seen = F.count(value).over(block.orderBy(order).rowsBetween(Window.unboundedPreceding, -1))
    # Each number of values seen belongs to one row with a value, however many rows without lie between.
    local = df.withColumn("_seen", seen).withColumn("_local", F.collect_list(value).over(block.orderBy("_seen").rangeBetween(-k, -1)))
    item = F.when(F.col(value).isNotNull(), F.struct(F.col(order).alias("_o"), F.col(value).alias("_v")))
    tails = long_keys_only(df, df, key).groupBy(key, BUCKET).agg(F.sort_array(F.collect_list(item)).alias("_all"))
    tails = tails.select(key, BUCKET, F.transform(_last(F.col("_all"), k), lambda x: x["_v"]).alias("_tail"))
    filled = Window.partitionBy(key, F.size("_tail") == 0).orderBy(BUCKET).rowsBetween(1 - k, 0)
    upto = F.when(F.size("_tail") > 0, _last(F.flatten(F.collect_list("_tail").over(filled)), k))
    earlier = Window.partitionBy(key).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = tails.withColumn("_upto", upto).select(key, BUCKET, F.last("_upto", ignorenulls=True).over(earlier).alias("_carry"))
    found = F.when(F.col("_carry").isNull(), F.col("_local")).otherwise(_last(F.concat("_carry", "_local"), k))
    return local.join(carry, [key, BUCKET], "left").withColumn(out, found).drop("_seen", "_local", "_carry")


def with_running_count(df: DataFrame, key: str, order: str, flag: Column, out: str,
                       bucket_size: int = DEFAULT_BUCKET_SIZE) -> DataFrame:
    """Add ``out``: rows up to and including this one (by ``order``) where ``flag`` holds.

    The count is a within-block running sum plus the totals of all earlier
    blocks of the same key, taken from a one-row-per-block summary.
    """
    if BUCKET not in df.columns:
        df = with_bucket(df, order, bucket_size)
    hit = F.when(flag, F.lit(1)).otherwise(F.lit(0)).cast("long")
    w = Window.partitionBy(key, BUCKET).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    local = df.withColumn("_local_count", F.sum(hit).over(w))
    totals = long_keys_only(df, df, key).groupBy(key, BUCKET).agg(F.sum(hit).alias("_block_total"))
    wb = Window.partitionBy(key).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(key, BUCKET,
                           F.coalesce(F.sum("_block_total").over(wb), F.lit(0)).alias("_before"))
    return (local.join(before, [key, BUCKET], "left")
                 .withColumn(out, F.col("_local_count") + F.coalesce(F.col("_before"), F.lit(0)))
                 .drop("_local_count", "_before"))


def with_last_before(df: DataFrame, key: str, order: str, value: Column, out: str,
                     bucket_size: int = DEFAULT_BUCKET_SIZE) -> DataFrame:
    """Add ``out``: the last non-NULL ``value`` among rows strictly before this one."""
    if BUCKET not in df.columns:
        df = with_bucket(df, order, bucket_size)
    df = df.withColumn("_value", value)
    w = Window.partitionBy(key, BUCKET).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = df.withColumn("_local_last", F.last("_value", ignorenulls=True).over(w))
    block_last = long_keys_only(df, df, key).groupBy(key, BUCKET).agg(
        F.max_by(F.col("_value"), F.when(F.col("_value").isNotNull(), F.col(order)))
         .alias("_block_last"))
    wb = Window.partitionBy(key).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = block_last.select(key, BUCKET,
                              F.last("_block_last", ignorenulls=True).over(wb).alias("_carry"))
    return (local.join(carry, [key, BUCKET], "left")
                 .withColumn(out, F.coalesce(F.col("_local_last"), F.col("_carry")))
                 .drop("_value", "_local_last", "_carry"))
