"""Consecutive row ids in a global order, without a single-partition window.

New rows get ids that continue after a table's largest id, numbered in
(archive_path, member_path, entry_pos) order.  A plain ``row_number()`` over an
unpartitioned window would pull every row into one task.  Instead:

1. count the rows of each block (one document);
2. range-partition the block counts, tag each with its partition number and cut the
   lineage with a reliable checkpoint, so the assignment stays fixed even if tasks
   are re-run after an executor loss;
3. sum the counts per partition (one row per partition, a bounded table), turn those
   sums into partition offsets, and add running sums within each partition;
4. join the block offsets back and number rows within each block.

Only the block counts are range-partitioned; rows move once, by block key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayline.streaming.common import shared_work_dir

_PART = "_block_part"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the session's checkpoint folder (``spark.checkpoint.dir``)."""
    spark: SparkSession = df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            raise RuntimeError(
                "a checkpoint folder is required: set spark.checkpoint.dir to a "
                "folder shared by the cluster")
        sc.setCheckpointDir(folder)
    return df.checkpoint(eager=True)


def written_copy(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a table in a fresh folder below the session's checkpoint
    folder and read it back: later jobs reuse the rows instead of recomputing them,
    and the lineage ends there."""
    folder = shared_work_dir(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def block_offsets(
    block_counts: DataFrame,
    block_cols: list[str],
    count_col: str = "n",
    num_partitions: int | None = None,
) -> DataFrame:
    """For each block, the number of rows in all blocks ordered before it."""
    spark = block_counts.sparkSession
    if num_partitions is None:
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        block_counts.repartitionByRange(num_partitions, *block_cols)
        .withColumn(_PART, F.spark_partition_id())
    )
    ranged = reliable_checkpoint(ranged)
    part_sums = ranged.groupBy(_PART).agg(F.sum(count_col).alias("_part_rows"))
    # One row per partition: a table bounded by the partition count, safe to broadcast.
    part_offsets = part_sums.select(
        _PART,
        (F.sum("_part_rows").over(Window.orderBy(_PART)) - F.col("_part_rows"))
        .alias("_part_offset"),
    )
    within = Window.partitionBy(_PART).orderBy(*block_cols)
    return (
        ranged.join(F.broadcast(part_offsets), _PART)
        .withColumn(
            "block_offset",
            F.col("_part_offset") + F.sum(count_col).over(within) - F.col(count_col),
        )
        .select(*block_cols, "block_offset")
    )


def assign_consecutive_ids(
    rows: DataFrame,
    block_cols: list[str],
    pos_col: str,
    start: Column | int,
    id_col: str = "id",
    save_rows: bool = False,
) -> DataFrame:
    """Number ``rows`` from ``start`` in (block_cols..., pos_col) order.

    The rows are read twice, once for the block counts and once for numbering.  With
    ``save_rows`` they are written once below the checkpoint folder first, for inputs
    that are costly to recompute (parsed documents) and not already persisted.
    """
    if save_rows:
        rows = written_copy(rows, "numbered-rows")
    counts = rows.groupBy(*block_cols).agg(F.count("*").alias("n"))
    offsets = block_offsets(counts, block_cols)
    in_block = Window.partitionBy(*block_cols).orderBy(pos_col)
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (
        rows.join(offsets, block_cols)
        .withColumn(
            id_col,
            (start_col + F.col("block_offset") + F.row_number().over(in_block) - 1)
            .cast("long"),
        )
        .drop("block_offset")
    )


def next_id(table: DataFrame, id_col: str = "id") -> Column:
    """Scalar subquery-free start id: the largest id plus one (1 for an empty table).

    Evaluated once on the driver; it is one number.
    """
    top = table.agg(F.max(id_col)).first()[0]
    return F.lit((top or 0) + 1).cast("long")
