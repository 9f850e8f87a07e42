"""Removing lines that many documents share, with built-in functions only.

Only hashes of lines are shuffled. What comes back is a compressed bitmap per document: an array of
``(word, bits)`` in which bit ``i`` says whether line ``64 * word + i`` stays. Words in which every
line stays are left out, and so are documents in which every line stays.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    flatten,
    get,
    getbit,
    ifnull,
    isnotnull,
    isnull,
    lag,
    length,
    lit,
    lower,
    octet_length,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from fixlake.llm.joins import null_safe_join, wrap_rows_in_struct
from fixlake.runtime.scratch import Scratch, materialize_lookup

WHITE_SPACE = " \t\n\v\f\r"

_WORD_BITS = 64
_HASH_COLUMNS = ("hash_high", "hash_low")
_DOCUMENT_KEY = ("doc_id", "text_hash")


def build_keep_bitmaps(
    documents: DataFrame,
    min_documents: int = 10,
    min_length: int = 1,
    keep_first: bool = False,
) -> DataFrame:
    """``doc_id``, ``text_hash`` and the ``keep`` bitmap of each document that loses lines.

    Lines end at LF. A line's key is the line without ASCII white space at its ends, with A-Z in
    lower case. A key of ``min_length`` characters or more that occurs in ``min_documents`` or more
    documents loses all its lines, or with ``keep_first`` all but the first by id and position.

    A null or empty text is one empty line. Rows that share an id, null included, count as one
    document, but each distinct text among them gets its own bitmap.
    """
    with Scratch(documents.sparkSession) as scratch:
        lines = scratch.stage(_hash_lines(documents, min_length)).rows
        repeated = scratch.stage_lookup(
            _find_repeated_hashes(lines, min_documents)
        ).rows
        dropped = lines.join(repeated, list(_HASH_COLUMNS))
        if keep_first:
            dropped = dropped.filter(struct("doc_id", "position") != col("first"))
        return materialize_lookup(_bitmaps_from_dropped_lines(dropped), "line-bitmaps")


def apply_bitmaps(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """``doc_id``, ``n_lines``, ``n_dropped`` and the remaining ``text`` of each row.

    A null text stays null, and one that loses all its lines becomes empty.
    """
    return _filter_lines(documents, bitmaps).select(
        "doc_id", "n_lines", "n_dropped", "text"
    )


def drop_repeated_lines(documents: DataFrame, **options) -> DataFrame:
    """All rows and columns of ``documents``, without the lines that :func:`keep_bitmaps` drops."""
    applied = _filter_lines(documents, build_keep_bitmaps(documents, **options))
    return applied.withColumn("row", col("row").withField("text", col("text"))).select(
        "row.*"
    )


def _hash_lines(documents: DataFrame, min_length: int) -> DataFrame:
    split = documents.select("doc_id", _text_hash(), _lines().alias("lines"))
    lines = split.select(
        *_DOCUMENT_KEY, posexplode_outer("lines").alias("position", "line")
    )
    stripped = lines.withColumn("line", btrim("line", lit(WHITE_SPACE)))
    # lower() is much faster than translate(), but would also change letters beyond ASCII.
    key = when(octet_length("line") == length("line"), lower("line")).otherwise(
        translate("line", ascii_uppercase, ascii_lowercase)
    )
    keyed = stripped.filter(length("line") >= min_length).withColumn("key", key)
    halves = (xxhash64(lit(name), "key").alias(name) for name in _HASH_COLUMNS)
    return keyed.select(*halves, *_DOCUMENT_KEY, "position")


def _find_repeated_hashes(lines: DataFrame, min_documents: int) -> DataFrame:
    """The hashes that enough documents hold, each with its ``first`` line.

    The ranges are cut by hash and document, so a line of a third of all documents spans many
    tasks. Each streams its sorted rows and passes on one count per hash.
    """
    in_document = Window.partitionBy(*_HASH_COLUMNS, "doc_id").orderBy("position")
    first_occurrences = (
        lines.repartitionByRange(*_HASH_COLUMNS, "doc_id")
        .sortWithinPartitions(*_HASH_COLUMNS, "doc_id", "position")
        .withColumn("earlier", lag("position").over(in_document))
        .filter(isnull("earlier"))
    )
    counted = first_occurrences.groupBy(*_HASH_COLUMNS).agg(
        count("*").alias("documents"),
        F.min(struct("doc_id", "position")).alias("first"),
    )
    return counted.filter(col("documents") >= min_documents).drop("documents")


def _bitmaps_from_dropped_lines(dropped: DataFrame) -> DataFrame:
    word = expr(f"int(position DIV {_WORD_BITS}) AS word")
    bits = expr(f"~bit_or(shiftleft(1L, position % {_WORD_BITS})) AS bits")
    words = dropped.groupBy(*_DOCUMENT_KEY, word).agg(bits)
    keep = sort_array(collect_list(struct("word", "bits")))
    return words.groupBy(*_DOCUMENT_KEY).agg(keep.alias("keep"))


def _filter_lines(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    rows = wrap_rows_in_struct(documents, "doc_id", _text_hash())
    joined = null_safe_join(rows, bitmaps, *_DOCUMENT_KEY, how="left").withColumn(
        "text", col("row.text")
    )
    split = joined.withColumn("lines", _lines())
    kept = split.withColumn("kept", when(isnotnull("keep"), _kept_lines()))
    return kept.select(
        "row",
        "doc_id",
        array_size("lines").cast("long").alias("n_lines"),
        zeroifnull(array_size("lines") - array_size("kept"))
        .cast("long")
        .alias("n_dropped"),
        when(isnotnull("text"), coalesce(array_join("kept", "\n"), "text")).alias(
            "text"
        ),
    )


def _kept_lines() -> Column:
    """Decompress ``keep`` over ``lines``, in time linear in their number."""

    def end_of(entry: Column) -> Column:
        return zeroifnull((get("keep", entry)["word"] + 1) * _WORD_BITS)

    def up_to_end_of(word: Column, entry: Column) -> Column:
        start = word["word"] * _WORD_BITS
        gap = end_of(entry - 1)
        own = F.slice("lines", start + 1, _WORD_BITS)
        staying = F.filter(own, lambda _, bit: getbit(word["bits"], bit) == 1)
        return concat(F.slice("lines", gap + 1, start - gap), staying)

    rest = F.slice("lines", end_of(array_size("keep") - 1) + 1, array_size("lines"))
    return concat(flatten(transform("keep", up_to_end_of)), rest)


def _lines() -> Column:
    return F.split(ifnull("text", lit("")), "\n")


def _text_hash() -> Column:
    return xxhash64("text").alias("text_hash")
