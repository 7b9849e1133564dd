"""Previous-row lookups that stay distributed when one group is very large.

``lag`` over a window partitioned by a group sends the whole group to one
task, and over a global order it sends everything to one task.  Here the
ordering key (an id) is cut into fixed-size blocks: each (group, block)
takes the lag of its own rows, and the first row of a block receives the
last row of the group's nearest earlier block from a small per-block table.
Task size is then bounded by the block size, whatever the group sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from advisor.session import new_run_dir


def with_previous(df: DataFrame, group: list[str], order: str, carry: list[str],
                  block_size: int = 1 << 16, prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<order>`` and ``prev_<c>`` for each ``c`` in ``carry``.

    The previous row is the one with the next smaller ``order`` value within
    the same ``group`` (``order`` must be unique within a group).  Rows with
    no earlier row get NULLs.
    """
    cols = [order, *carry]
    blk = F.floor(F.col(order) / F.lit(block_size))
    data = df.withColumn("_blk", blk)
    in_block = Window.partitionBy(*group, "_blk").orderBy(order)
    packed = F.struct(*[F.col(c).alias(c) for c in cols])
    data = data.withColumn("_prev", F.lag(packed).over(in_block))
    # Last row of every (group, block) and, per block, the last row of the nearest earlier block.
    last = (data.groupBy(*group, "_blk").agg(F.max_by(packed, F.col(order)).alias("_last")))
    earlier = Window.partitionBy(*group).orderBy("_blk")
    carry_tbl = (last.withColumn("_carry", F.lag("_last").over(earlier))
                 .select(*[F.col(g).alias(f"_g_{g}") for g in group], F.col("_blk").alias("_cblk"), "_carry"))
    cond = [F.col("_blk") == F.col("_cblk")] + [F.col(g).eqNullSafe(F.col(f"_g_{g}")) for g in group]
    joined = data.join(carry_tbl, cond, "left")
    prev = F.coalesce(F.col("_prev"), F.col("_carry"))
    out = joined.withColumn("_p", prev)
    for c in cols:
        out = out.withColumn(f"{prefix}{c}", F.col(f"_p.{c}"))
    return out.drop("_blk", "_prev", "_cblk", "_carry", "_p", *[f"_g_{g}" for g in group])


def consecutive_ids(df: DataFrame, order: list[str], start: int, output: str = "id",
                    partitions: int | None = None) -> DataFrame:
    """Number the rows ``start, start + 1, ...`` in ``order`` without gaps and without a single-task sort.

    ``order`` must be a total order (unique within ``df``).  The rows are
    range-partitioned on the full order, so even one value shared by many
    rows is split across tasks; each task records its partition and the
    position of every row inside it, and this is written once to a table
    in the session's shared folder, so the counting pass and the numbering
    pass see the same partitions even if tasks are recomputed.  A running
    sum of the partition sizes (one row per partition) gives each
    partition's offset.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    staging = new_run_dir(spark, "consecutive-ids")
    (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
     .withColumn("_part", F.spark_partition_id())
     .withColumn("_pos", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)))
     .write.parquet(staging))
    staged = spark.read.parquet(staging)
    sizes = staged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                              F.lit(0))).select("_part", "_offset")
    numbered = staged.join(F.broadcast(offsets), "_part")
    return (numbered.withColumn(output, (F.lit(start) + F.col("_offset") + F.col("_pos")).cast("long"))
            .drop("_part", "_pos", "_offset"))
