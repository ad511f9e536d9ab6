"""Consecutive 0-based row numbers in a global order, without funnelling rows into one task.

A window with an ``orderBy`` and no ``partitionBy`` runs in a single task.  Instead the rows are range
partitioned on the order keys (Spark samples the keys to balance the ranges, so a heavily repeated first
key is split on the later keys), sorted within each range and written once to the checkpoint folder so
the range assignment is fixed.  Each range's row count reaches the driver (one number per range), and a
row's number is its range's offset plus its position inside the range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railbands.operators.joins import join_null_safe
from railbands.session import ensure_checkpoint_dir

# monotonically_increasing_id puts the partition index above bit 33.
_PARTITION_SHIFT = 1 << 33
_BROADCAST_GROUPS = 10_000


def row_index(
    df: DataFrame,
    order_by: Sequence[Column],
    name: str = "row_num",
    partition_by: Sequence[str] = (),
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... in ``order_by`` order, restarting for each ``partition_by`` group.

    Rows that tie on every order key take consecutive numbers in an unspecified order.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    keys = [*[F.col(c).asc_nulls_first() for c in partition_by], *order_by]
    ranged = df.repartitionByRange(n_parts, *keys).sortWithinPartitions(*keys).checkpoint(eager=True)

    sizes = dict(ranged.groupBy(F.spark_partition_id().alias("p")).count().collect())
    offsets, total = [], 0
    for p in range(ranged.rdd.getNumPartitions()):
        offsets.append(total)
        total += sizes.get(p, 0)
    pid = F.spark_partition_id()
    local = F.monotonically_increasing_id() - pid.cast("long") * F.lit(_PARTITION_SHIFT)
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), pid + 1)
    numbered = ranged.withColumn(name, offset + local)
    if not partition_by:
        return numbered
    starts = numbered.groupBy(*partition_by).agg(F.min(name).alias("_start")).checkpoint()
    # A few groups hold very many rows each, so their first numbers go to the rows; many groups are joined.
    if starts.count() <= _BROADCAST_GROUPS:
        starts = F.broadcast(starts)
    joined = join_null_safe(numbered, starts, list(partition_by))
    return joined.withColumn(name, F.col(name) - F.col("_start")).drop("_start")
