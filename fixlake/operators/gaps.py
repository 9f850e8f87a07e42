"""Gap detection for integer sequences."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, expr, lag, lead, lit, shiftright

# Each level processes buckets of 2 ** bits numbers and leaves only their endpoints to the next, so
# no window partition exceeds 2 ** 25 rows, regardless of a key's row count or distribution.
_RANGE_BITS = (16, 40)


def find_gaps(
    df: DataFrame, key_cols: Sequence[str], range_bits: Sequence[int] = _RANGE_BITS
) -> DataFrame:
    """Return the maximal ranges of missing numbers per key, from ``gap_start`` to ``gap_end``.

    ``df`` must have one row per key and ``number``, and a ``note`` column. Each gap includes the
    ``note`` of the number immediately before it.
    """
    candidates = df.selectExpr(
        *key_cols, "number", "note", "bigint(NULL) AS following", "TRUE AS opens_range"
    )
    for bits in (*range_bits, None):
        bucket = lit(0) if bits is None else shiftright("number", bits)
        # Rows with a resolved gap that do not start a bucket need no further comparison, so each
        # gets its own window partition.
        passthrough_key = expr("IF(following IS NULL OR opens_range, NULL, number)")
        bucket_window = Window.partitionBy(*key_cols, bucket, passthrough_key).orderBy(
            "number"
        )
        candidates = candidates.withColumns(
            {
                "following": coalesce("following", lead("number").over(bucket_window)),
                "opens_range": col("opens_range")
                & lag("number").over(bucket_window).isNull(),
            }
        ).filter("following IS NULL OR opens_range OR following > number + 1")
    return candidates.filter("following > number + 1").selectExpr(
        *key_cols, "number + 1 AS gap_start", "following - 1 AS gap_end", "note"
    )
