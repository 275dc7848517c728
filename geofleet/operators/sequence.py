"""Ordered per-key neighbours that stay balanced when one key is huge.

A window partitioned by key sends every row of a key to one task. The default
vehicle id that unconfigured devices report can hold a large share of all
records, so the window is instead partitioned by (key, bucket), where the
bucket is a slice of the ordering's leading time column.

Only hot keys, those with more rows than a target, are cut into slices of about
that many rows each (``time_buckets``). They are found with one partially
aggregated count. Any other key has a single bucket and needs nothing from
elsewhere. What a slice must know of the ones before it is a small summary. It
enters the window as one more row of the slice, so the rows themselves are
shuffled once and joined with nothing.

The ordering must start with a timestamp column that the bucket is monotone in.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The bucket of a key that isn't split. Where no key is, the column's metadata says so.
WHOLE = -(2**63)
_NONE_SPLIT = "no_key_is_split"
# Rows a bucket of a hot key should hold on average, and the most hot keys
# whose bucket widths are broadcast; beyond that every key gets fine buckets.
TARGET_BUCKET_ROWS = 100_000
MAX_HOT_KEYS = 10_000
FINE_BUCKET_MICROS = 1_000_000


def time_buckets(
    df: DataFrame,
    keys: list[str],
    ts: str,
    target_rows: int = TARGET_BUCKET_ROWS,
    max_hot_keys: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Add ``_bucket`` (a long, monotone in ``ts`` within each key).

    Keys with at most ``target_rows`` rows have one bucket, ``WHOLE``. A hotter key's
    span is divided into about rows/target_rows equal slices. When more than
    ``max_hot_keys`` keys are hot, every key uses one-second buckets instead.
    """
    micros = F.unix_micros(F.col(ts))
    stats = (
        df.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.min(micros).alias("_t0"),
            F.max(micros).alias("_t1"),
        )
        .where(F.col("_n") > target_rows)
    )
    hot = stats.select(
        *[F.col(k).alias("_h_" + k) for k in keys],
        "_t0",
        F.greatest(
            F.lit(1),
            ((F.col("_t1") - F.col("_t0") + 1) * F.lit(target_rows) / F.col("_n")).cast("long"),
        ).alias("_w"),
    )
    found = hot.limit(max_hot_keys + 1).collect()
    if not found:
        return df.withColumn("_bucket", F.lit(WHOLE).alias("_bucket", metadata={_NONE_SPLIT: True}))
    if len(found) > max_hot_keys:
        return df.withColumn("_bucket", F.floor(micros / F.lit(FINE_BUCKET_MICROS)).cast("long"))
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col("_h_" + k))
        cond = c if cond is None else cond & c
    # The hot-key list holds at most max_hot_keys rows (checked above).
    joined = df.join(F.broadcast(df.sparkSession.createDataFrame(found, hot.schema)), cond, "left")
    bucket = F.when(
        F.col("_w").isNotNull(),
        F.floor((micros - F.col("_t0")) / F.col("_w")).cast("long"),
    ).otherwise(F.lit(WHOLE))
    return joined.withColumn("_bucket", bucket).drop(*["_h_" + k for k in keys], "_t0", "_w")


def _bucketed(
    df: DataFrame, keys: list[str], bucket: Column | None, order: list[str], target_rows: int
) -> DataFrame:
    if bucket is None:
        return time_buckets(df, keys, order[0], target_rows=target_rows)
    return df.withColumn("_bucket", bucket)


def _any_split(rows: DataFrame) -> bool:
    return not rows.schema["_bucket"].metadata.get(_NONE_SPLIT, False)


def _slices(rows: DataFrame) -> DataFrame:
    """The rows of split keys. A row without a time has a null bucket, which comes first."""
    return rows.where(~F.col("_bucket").eqNullSafe(F.lit(WHOLE)))


def _carried(rows: DataFrame, keys: list[str], order: list[str], forward: bool) -> DataFrame:
    """For each slice, the last row of the slice before it (or the first of the one after it)."""
    pick = F.max_by if forward else F.min_by
    row = F.struct(*[c for c in rows.columns if c not in (*keys, "_bucket")])
    ends = _slices(rows).groupBy(*keys, "_bucket").agg(pick(row, F.struct(*order)).alias("_end"))
    by = F.col("_bucket").asc() if forward else F.col("_bucket").desc()
    # In a struct, so that a null bucket differs from none.
    target = F.lead(F.struct("_bucket")).over(Window.partitionBy(*keys).orderBy(by))
    moved = ends.select(*keys, target.alias("_to"), "_end").where(F.col("_to").isNotNull())
    return moved.select(*keys, "_to._bucket", "_end.*")


def neighbour(
    df: DataFrame,
    keys: list[str],
    bucket: Column | None,
    order: list[str],
    value: str,
    out: str,
    direction: str = "previous",
    target_rows: int = TARGET_BUCKET_ROWS,
    derive: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add ``out``: ``value`` of the previous (or next) row of the same key in ``order``.

    Rows that tie on the whole ordering must be identical copies; any of them
    may be taken. The first (or last) row of a key gets null. The input is
    shuffled once, by (key, bucket). ``bucket`` None picks buckets with ``time_buckets``.
    ``derive`` adds costly columns, such as ``value``, row by row; finding the
    buckets and their ends then does without them.
    """
    forward = direction == "previous"
    sort = [F.col(c).asc() if forward else F.col(c).desc() for c in order]
    own = _bucketed(df, keys, bucket, order, target_rows)
    rows = own.withColumn("_carried", F.lit(False))
    if _any_split(own):
        rows = rows.unionByName(_carried(own, keys, order, forward).withColumn("_carried", F.lit(True)))
    if derive:
        rows = derive(rows)
    w = Window.partitionBy(*keys, "_bucket").orderBy(*sort)
    return rows.withColumn(out, F.lag(value).over(w)).where(~F.col("_carried")).drop("_carried", "_bucket")


def _heads(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """For each slice, how many order values its key has ``_before`` it and in ``_all``.

    A head has the place of its slice's first row, so it takes no rank of its own.
    """
    sizes = (
        _slices(rows).select(*keys, "_bucket", *order).distinct()
        .groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"), F.min(F.struct(*order)).alias("_first"))
    )
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select(
        *keys,
        "_bucket",
        "_first.*",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
        F.sum("_n").over(Window.partitionBy(*keys)).alias("_all"),
    )


def dense_position(
    df: DataFrame,
    keys: list[str],
    bucket: Column | None,
    order: list[str],
    out: str,
    total_out: str | None = None,
    target_rows: int = TARGET_BUCKET_ROWS,
) -> DataFrame:
    """Add ``out``: 1-based rank of each row's order value among the key's distinct values.

    Copies that tie on the whole ordering share a rank. Computed per (key,
    bucket) and shifted by the distinct counts of earlier buckets, so no task
    ranks a whole hot key. With ``total_out``, also add the key's number of
    distinct order values.
    """
    rows = _bucketed(df, keys, bucket, order, target_rows)
    part = Window.partitionBy(*keys, "_bucket")
    base, total, split = F.lit(0), F.max("_rk").over(part), _any_split(rows)
    if split:
        rows = rows.unionByName(_heads(rows, keys, order), allowMissingColumns=True)
        base, total = F.coalesce(F.max("_before").over(part), base), F.coalesce(F.max("_all").over(part), total)
    result = rows.withColumn("_rk", F.dense_rank().over(part.orderBy(*order))).withColumn(out, (F.col("_rk") + base).cast("bigint"))
    if total_out:
        result = result.withColumn(total_out, total.cast("bigint"))
    if split:
        result = result.where(F.col("_before").isNull())
    return result.drop("_rk", "_before", "_all", "_bucket")
