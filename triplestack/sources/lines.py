"""Line tables: one row per line of a landed text file.

A line table has at least ``source_file``, ``line_no`` (1-based) and ``line``.
Landed files may be delivered more than once; rows with the same
``(source_file, line_no)`` are copies, and :func:`distinct_lines` keeps one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triplestack.session import stored

LINE_KEY = ["source_file", "line_no"]


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """Open a stored line table (Parquet)."""
    return spark.read.parquet(path)


#: Blocks of files whose offsets are broadcast; each takes about 200 bytes.
BROADCAST_BLOCKS = 100_000


def read_text_files(spark: SparkSession, path: str, **options) -> DataFrame:
    """Read text files into a line table ``(source_file, line_no, line)``.

    Spark reads large files in blocks, many at once (``spark.sql.files.maxPartitionBytes``),
    and gives a line to the block where it starts.  A first pass counts the lines of
    every block; their running totals within a file make the line numbers exact,
    whatever the blocks.  Only ``\\n`` ends a line: carriage returns and blanks stay.  A
    byte-order mark at the start of a file is left out.  Columns that partitioned
    folders give are kept; ``options`` are those of Spark's text reader.
    """
    text = spark.read.options(lineSep="\n", **options).text(path)
    block = ["source_file", "_start"]
    placed = text.withColumns(
        {
            "source_file": F.col("_metadata.file_path"),
            "_start": F.col("_metadata.file_block_start"),
            "_row": F.monotonically_increasing_id(),  # consecutive within a block
        }
    )
    counts = stored(placed.groupBy(block).agg(F.min("_row").alias("_first"), F.count("*").alias("_n")), "file-blocks")
    before = Window.partitionBy("source_file").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*block, (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    if counts.count() <= BROADCAST_BLOCKS:
        offsets = F.broadcast(offsets)
    others = [c for c in text.columns if c != "value"]
    return placed.join(offsets, block).select(
        "source_file", (F.col("_row") + F.col("_shift")).alias("line_no"), F.col("value").alias("line"), *others
    )


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Keep one row per ``(source_file, line_no)``.

    Planned as an aggregate with a map-side partial step, so a run of copies
    collapses before the shuffle.  Copies are exact: filter and project first,
    so that only the rows in question are shuffled.
    """
    return lines.dropDuplicates(LINE_KEY)


def in_folder(lines: DataFrame, folder: str) -> DataFrame:
    """Rows of the files under ``folder`` (a path prefix such as ``csv/stops/``)."""
    prefix = folder if folder.endswith("/") else folder + "/"
    return lines.where(F.col("source_file").startswith(prefix))


def running_total(df: DataFrame, value: str, out: str, block_size: int = 100_000) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the earlier lines of the same file.

    Computed in two levels so that no task holds a whole file: lines are cut
    into blocks of ``block_size`` line numbers, block totals are summed per
    file (one small row per block), and each line adds its in-block prefix.
    The result excludes the line's own value.
    """
    blocked = df.withColumn("_block", F.floor(F.col("line_no") / F.lit(block_size)))
    block_totals = blocked.groupBy("source_file", "_block").agg(F.sum(value).alias("_bt"))
    by_file = Window.partitionBy("source_file").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_offsets = block_totals.select(
        "source_file",
        "_block",
        F.coalesce(F.sum("_bt").over(by_file), F.lit(0)).alias("_offset"),
    )
    in_block = Window.partitionBy("source_file", "_block").orderBy("line_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        blocked.withColumn("_local", F.coalesce(F.sum(value).over(in_block), F.lit(0)))
        .join(block_offsets, ["source_file", "_block"])
        .withColumn(out, F.col("_offset") + F.col("_local"))
        .drop("_block", "_local", "_offset")
    )


def running_max(
    df: DataFrame, value: str, out: str, block_size: int = 100_000, with_own: bool = True
) -> DataFrame:
    """Add ``out``: the greatest non-null ``value`` over the earlier lines and, ``with_own``, this one.

    Two-level like :func:`running_total`.
    """
    blocked = df.withColumn("_block", F.floor(F.col("line_no") / F.lit(block_size)))
    block_max = blocked.groupBy("source_file", "_block").agg(F.max(value).alias("_bm"))
    by_file = Window.partitionBy("source_file").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_prev = block_max.select(
        "source_file", "_block", F.max("_bm").over(by_file).alias("_prev")
    )
    in_block = Window.partitionBy("source_file", "_block").orderBy("line_no").rowsBetween(
        Window.unboundedPreceding, 0 if with_own else -1
    )
    return (
        blocked.withColumn("_local", F.max(value).over(in_block))
        .join(block_prev, ["source_file", "_block"])
        .withColumn(out, F.greatest(F.col("_local"), F.col("_prev")))
        .drop("_block", "_local", "_prev")
    )
