"""Match file paths against glob patterns without a cross join."""

from pyspark.sql import DataFrame

from fixlake.functions.text import matches_pattern
from fixlake.runtime.scratch import materialize_lookup


def join_patterns(files: DataFrame, patterns: DataFrame) -> DataFrame:
    """Join each distinct ``pattern`` to the files whose ``file_path`` it matches.

    Each pattern has a fixed slash count and a literal prefix and suffix around its wildcards.
    Extracting these from each path, at the lengths found in the patterns, turns the search into
    an equi-join. The full pattern is evaluated only on the resulting candidate pairs.
    """
    pattern_keys = (
        patterns.select("pattern")
        .distinct()
        .selectExpr(
            "pattern",
            "regexp_count(pattern, '/') AS slashes",
            "regexp_extract(pattern, '^[^*?]*', 0) AS head",
            "substring_index(substring_index(pattern, '*', -1), '?', -1) AS tail",
        )
    )
    key_lengths = pattern_keys.selectExpr(
        "slashes", "length(head) AS heads", "length(tail) AS tails"
    )
    file_keys = (
        files.selectExpr("*", "regexp_count(file_path, '/') AS slashes")
        .join(materialize_lookup(key_lengths.distinct(), "pattern-shapes"), "slashes")
        .filter("length(file_path) >= greatest(heads, tails)")
        .selectExpr(
            "*", "left(file_path, heads) AS head", "right(file_path, tails) AS tail"
        )
    )
    return (
        file_keys.join(pattern_keys, ["slashes", "head", "tail"])
        .filter(matches_pattern("file_path", "pattern"))
        .select("pattern", *files.columns)
    )
