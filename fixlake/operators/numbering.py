"""Assign per-file row numbers without processing a whole file in a single task.

Both strategies split a file into bounded chunks, number the rows in each, and offset them by the
row count of the preceding chunks. Only that cumulative sum (one small row per chunk) runs per file.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lead,
    monotonically_increasing_id,
    row_number,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from fixlake.runtime.scratch import Scratch, StagedResult

# The path alone identifies a file. The other columns allow predicate pushdown below the numbering.
FILE_KEY = ["exchange_name", "file_path", "landed_at"]
BLOCK_BITS = 12
SECTION_BITS = 24

_RANGE_BITS = 44


def number_by_line_id(
    records: DataFrame, block_bits: int = BLOCK_BITS, section_bits: int = SECTION_BITS
) -> DataFrame:
    """Add ``row_num``, ordered by the unique ``line_id``, which may have gaps of any size.

    Each chunk is a block of ``2 ** block_bits`` ids, so it has at most that many rows. Rows are
    shuffled once, by block, and the join reuses that partitioning.
    """
    block_key = [*FILE_KEY, "block"]
    with_block = records.withColumn("block", shiftright("line_id", block_bits))
    offsets = _block_offsets(with_block.groupBy(block_key).count(), section_bits)
    block_row_num = row_number().over(Window.partitionBy(block_key).orderBy("line_id"))
    return (
        with_block.withColumn("in_block", block_row_num)
        .join(offsets, block_key, "left")
        .selectExpr(
            "* EXCEPT (block, offset, in_block)", "offset + in_block AS row_num"
        )
    )


def with_positions(records: DataFrame) -> DataFrame:
    """Add a monotonically increasing ``position``. Records must still be in file scan order."""
    return records.withColumn("position", monotonically_increasing_id())


def number_by_split(
    records: DataFrame, scratch: Scratch, across_files: bool = False
) -> StagedResult:
    """Convert the positions from :func:`with_positions` to ``row_num`` without a shuffle.

    Each chunk is an input split, identified by ``split_start``. Records are staged first, so files
    are read once and row numbers stay stable across retries. With ``across_files``, numbers are
    unique across files and can serve as line ids; otherwise ``facts["files"]`` is the file count.
    """
    split_key = [*(name for name in FILE_KEY if name in records.columns), "split_start"]
    staged = scratch.stage(records)
    split_stats = staged.rows.groupBy(split_key).agg(
        count("*").alias("count"), F.min("position").alias("first_position")
    )
    offsets = split_stats.withColumn(
        "before", _row_offset(split_key, across_files)
    ).drop("count")
    offset_lookup = scratch.stage_lookup(offsets, "count_if(before = 0) AS files")
    numbered = staged.rows.join(offset_lookup.rows, split_key, "left").selectExpr(
        "* EXCEPT (split_start, position, first_position, before)",
        "position - first_position + before + 1 AS row_num",
    )
    return StagedResult(numbered, offset_lookup.facts | staged.facts)


def limit_rows_per_file(records: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` records per file, numbered. Each task drops excess rows early."""
    file_window = Window.partitionBy("file_path").orderBy("line_id")
    return records.withColumn("row_num", row_number().over(file_window)).filter(
        f"row_num <= {limit}"
    )


def _block_offsets(block_counts: DataFrame, section_bits: int) -> DataFrame:
    """Compute each block's row offset within its file using a two-level cumulative sum.

    Sparse ids produce nearly as many blocks as rows, so counts are first summed by section. Only
    each section's last block, which holds the section total, enters the file-level window.
    """
    section_window = Window.partitionBy(*FILE_KEY, "section")
    running_window = section_window.orderBy("block")
    passthrough_key = expr("IF(total IS NULL, section, NULL)")
    totals_window = Window.partitionBy(*FILE_KEY, passthrough_key).orderBy("section")
    return (
        block_counts.withColumn("section", shiftright("block", section_bits))
        .withColumn("so_far", F.sum("count").over(running_window))
        .withColumn(
            "total", when(lead("block").over(running_window).isNull(), col("so_far"))
        )
        .withColumn("start", F.sum("total").over(totals_window) - col("total"))
        .withColumn(
            "offset", F.max("start").over(section_window) + col("so_far") - col("count")
        )
        .select(*FILE_KEY, "block", "offset")
    )


def _row_offset(split_key: list[str], across_files: bool) -> Column:
    *file_cols, order_col = split_key
    if not across_files:
        return F.sum("count").over(
            Window.partitionBy(file_cols).orderBy(order_col)
        ) - col("count")
    # Hash files into disjoint id ranges so that no single task processes every file's splits.
    bucket = shiftrightunsigned(xxhash64(*file_cols), _RANGE_BITS + 1)
    offset_in_bucket = F.sum("count").over(
        Window.partitionBy(bucket).orderBy(split_key)
    ) - col("count")
    return shiftleft(bucket, _RANGE_BITS) + offset_in_bucket
