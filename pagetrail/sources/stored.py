"""Intermediate tables in the cluster's shared folder, and orders over whole
tables: numbering rows, and each row's predecessor."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagetrail.session import run_dir

#: Rows that one task puts in order to find each one's predecessor.
BLOCK_ROWS = 1 << 20


def keep(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and read it back, so
    that later uses neither recompute it nor depend on the executors that
    computed it. The files go when the application ends."""
    spark = df.sparkSession
    path = run_dir(spark, job)
    df.write.parquet(path)
    written = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    written.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(written)
    return spark.read.schema(df.schema).parquet(path)


def number_rows(df: DataFrame, *order: Column | str, column: str = "position") -> DataFrame:
    """Add each row's 0-based, gapless position in the order of ``order``.

    Spark range-partitions and sorts the rows; a position is the row's place
    in its partition plus the rows of the partitions before it. Only the
    partition sizes (one row per partition) meet in one task and are
    broadcast. The sort samples its input, so pass columns that are cheap
    to compute or already stored."""
    stamped = keep(df.orderBy(*order).withColumn("_stamp", F.monotonically_increasing_id()), "numbered")
    # A stamp holds the partition above bit 33 and the place in it below.
    part = F.shiftright("_stamp", 33)
    before = F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = (stamped.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
               .select("_part", F.coalesce(before, F.lit(0)).alias("_before")))
    place = F.col("_stamp").bitwiseAND(F.lit((1 << 33) - 1))
    return (stamped.join(F.broadcast(offsets), part == F.col("_part"))
            .select(*df.columns, (F.col("_before") + place).alias(column)))


def rank_rows(df: DataFrame, groups: list[str], order: list[str], column: str) -> DataFrame:
    """Add each row's 0-based place in its group, in the order of ``order``. Nulls in
    ``groups`` form groups like any value. No task gathers a group: the rows are
    numbered as a whole, and a group's first number is taken off."""
    numbered = keep(number_rows(df, *groups, *order, column="_at"), "numbered-groups")
    first = numbered.groupBy(*[F.col(g).alias(f"_{g}") for g in groups]).agg(F.min("_at").alias("_first"))
    same = reduce(Column.__and__, [F.col(g).eqNullSafe(F.col(f"_{g}")) for g in groups])
    return numbered.join(first, same).select(*df.columns, (F.col("_at") - F.col("_first")).alias(column))


def add_previous(df: DataFrame, group: str, order: list[str], columns: list[str]) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` of the row before in the same
    ``group``, null for the group's first row.

    A window over the group would put the busiest group in one task. Instead all
    rows are numbered by group and order and cut into blocks of equal size; the last
    row of a block is also shown to the next one. ``order`` must be unique within a
    group."""
    values = F.struct(F.col(group).alias("group"), *columns)
    block, last = F.floor(F.col("position") / BLOCK_ROWS), F.col("position") % BLOCK_ROWS == BLOCK_ROWS - 1
    shown = F.when(last, F.array(block, block + 1)).otherwise(F.array(block))
    rows = number_rows(df, group, *order).withColumn("_own", block).withColumn("_block", F.explode(shown))
    before = F.lag(values).over(Window.partitionBy("_block").orderBy("position"))
    found = rows.withColumn("_before", before).where("_block = _own")
    return found.select(*df.columns, F.when(F.col("_before.group") == F.col(group), F.struct(
        *[F.col(f"_before.{c}").alias(c) for c in columns])).alias("previous"))
