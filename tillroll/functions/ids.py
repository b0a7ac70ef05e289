"""Dense, gap-free numbering at scale.

A plain ``row_number().over(Window.orderBy(...))`` moves every row into one
task, and ``monotonically_increasing_id`` leaves gaps. Here each task sorts
one range of the keys and saves its rows with their place in it. A row's id is
that place plus the sizes of all earlier ranges, which are a short list. The
input runs once, and what is returned only adds a column to a saved table.
Running totals work alike, with a window in each range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.joins import materialize

_BUCKET = "_range_no"
_KEY = "_range_key"


def range_buckets(df: DataFrame, key: str, buckets: int | None = None,
                  sample_from: DataFrame | None = None) -> DataFrame:
    """Add ``_range_no``: the index of the equi-depth range of numeric ``key``.

    The index never decreases as ``key`` grows, so ordering by (range, key) is
    ordering by key; null keys get range -1, first, as in Spark's ascending
    order. Boundaries come from ``approxQuantile`` over ``sample_from``
    (default ``df``), which may be any cheaper frame with the same key spread.
    """
    spark = df.sparkSession
    if buckets is None:
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    source = sample_from if sample_from is not None else df
    bounds: list[float] = []
    if buckets > 1:
        probs = [i / buckets for i in range(1, buckets)]
        bounds = source.select(F.col(key).cast("double").alias(_KEY)).approxQuantile(
            _KEY, probs, 1.0 / (4 * buckets))
    inner = sorted({b for b in bounds if b == b})
    if not inner:
        return df.withColumn(_BUCKET, F.lit(0))
    splits = [float("-inf")] + inner + [float("inf")]
    bucketizer = Bucketizer(splits=splits, inputCol=_KEY, outputCol=_BUCKET, handleInvalid="keep")
    out = bucketizer.transform(df.withColumn(_KEY, F.col(key).cast("double")))
    bucket = F.when(F.col(key).isNull(), F.lit(-1)).otherwise(F.col(_BUCKET).cast("int"))
    return out.withColumn(_BUCKET, bucket).drop(_KEY)


def _one_range_per_task(bucketed: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Spread ranges over tasks by a range exchange on the range number.

    Hashing a handful of small integers collides often and leaves some tasks
    with two ranges and others idle; range partitioning keeps every range
    whole (so the per-range window needs no further exchange) and gives each
    task about one range.
    """
    spark = bucketed.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return bucketed.repartitionByRange(tasks, *within, _BUCKET)


def _range_offsets(counted: DataFrame, weight: str, within: Sequence[str] = ()) -> DataFrame:
    """Per range: the total weight of all earlier ranges (one row per range)."""
    w = Window.partitionBy(*within).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    return counted.select(
        *within, _BUCKET, F.coalesce(F.sum(weight).over(w), F.lit(0)).cast("long").alias("_offset"))


def _numbered(sorted_ranges: DataFrame, id_col: str, start: int) -> DataFrame:
    """Save rows that are sorted within and across tasks, and number them ``start, start+1, ...``."""
    placed = materialize(sorted_ranges.withColumn("_place", F.monotonically_increasing_id()))
    task, row = F.shiftright("_place", 33), F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    sizes = dict(placed.groupBy(task).count().collect())
    before, offsets = start, []
    for number in range(max(sizes, default=-1) + 1):
        offsets.append(F.lit(before).cast("long"))
        before += sizes.get(number, 0)
    offset = F.get(F.array(*offsets).cast("array<long>"), task.cast("int"))
    return placed.withColumn(id_col, offset + row).drop("_place")


def dense_ids(df: DataFrame, order_cols: Sequence[str], id_col: str, start: int = 1,
              buckets: int | None = None, sample_from: DataFrame | None = None) -> DataFrame:
    """Number rows ``start, start+1, ...`` in ascending order of ``order_cols``.

    ``order_cols[0]`` must be numeric; the full list must order rows uniquely for
    the numbering to be reproducible. No gaps and no repeats. ``sample_from`` may
    name a cheaper frame with the same spread of keys, from which ranges are chosen.
    """
    buckets = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = range_buckets(df, order_cols[0], buckets, sample_from)
    placed = ranges.repartitionById(buckets + 1, F.col(_BUCKET) + 1).drop(_BUCKET)
    return _numbered(placed.sortWithinPartitions(*order_cols), id_col, start)


def running_totals(df: DataFrame, order_col: str, weight: str, out_col: str,
                   buckets: int | None = None, within: Sequence[str] = ()) -> DataFrame:
    """Add ``out_col``: the sum of ``weight`` over all rows up to and including this one
    in ascending, unique order of numeric ``order_col``, separately for each group of
    ``within`` columns; distributed like ``dense_ids``."""
    bucketed = range_buckets(df, order_col, buckets)
    keys = [*within, _BUCKET]
    totals = bucketed.groupBy(*keys).agg(F.sum(weight).alias("_w"))
    offsets = _range_offsets(totals, "_w", within)
    w = (Window.partitionBy(*keys).orderBy(order_col)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = _one_range_per_task(bucketed, within).withColumn("_run", F.sum(weight).over(w))
    return (running.join(F.broadcast(offsets), keys)
            .withColumn(out_col, (F.col("_offset") + F.col("_run")).cast("long"))
            .drop(_BUCKET, "_offset", "_run"))


def key_ids(keys: DataFrame, order_cols: Sequence[str], id_col: str, start: int = 1) -> DataFrame:
    """Number the distinct rows of a dimension in ascending binary order of text keys.

    The keys are saved first, as choosing their ranges reads them once more.
    """
    ordering = [F.col(c).asc_nulls_first() for c in order_cols]
    tasks = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return _numbered(materialize(keys).repartitionByRange(tasks, *ordering).sortWithinPartitions(*ordering), id_col, start)
