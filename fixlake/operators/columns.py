"""Helpers for adding expensive columns that are evaluated only once per row."""

from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame

from fixlake.functions import documents, wire
from fixlake.functions.sql import is_in
from fixlake.functions.values import ValueFormat


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name. All must have the same columns."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def expand_struct_once(rows: DataFrame, struct_expr: str) -> DataFrame:
    """Add the fields of a struct expression as columns.

    Catalyst inlines a column's expression into every filter that references it and pushes that
    filter down to the scan. Passing the struct through a generator blocks both optimizations.
    """
    packed = rows.selectExpr("*", f"{struct_expr} AS packed")
    return packed.selectExpr("* EXCEPT (packed)", "inline(array(packed))")


def compute_once(rows: DataFrame, **expressions: str) -> DataFrame:
    """Add named expressions as columns, preventing re-evaluation in downstream filters."""
    fields = ", ".join(
        f"'{name}', {expression}" for name, expression in expressions.items()
    )
    return expand_struct_once(rows, f"named_struct({fields})")


def read_tags(
    records: DataFrame, **columns: int | tuple[int, ValueFormat]
) -> DataFrame:
    """Extract ``fix_message`` tags: ``sender=49`` (string), ``seq_num=(34, INTEGER)`` (typed)."""
    return _extract_columns(
        records, columns, lambda tag: wire.tag_value("fix_message", tag)
    )


def read_members(
    messages: DataFrame, **columns: str | tuple[str, ValueFormat]
) -> DataFrame:
    """Extract ``document`` members: ``side="Side"`` (string), ``px=("Price", DECIMAL)`` (typed)."""
    return _extract_columns(
        messages, columns, lambda path: documents.get_string("document", path)
    )


def with_documents(messages: DataFrame) -> DataFrame:
    """Parse ``json_data`` into a VARIANT ``document`` column, null for malformed JSON."""
    return compute_once(messages, document=documents.parse_document("json_data"))


def documents_of_type(messages: DataFrame, *msg_types: str) -> DataFrame:
    """Filter parsed messages by MsgType and add their ``document`` column."""
    candidates = messages.filter(documents.may_contain("json_data", msg_types))
    msg_type = documents.get_string("document", "MsgType")
    return with_documents(candidates).filter(is_in(msg_type, msg_types))


def _extract_columns(
    rows: DataFrame, columns: Mapping, extract: Callable[..., str]
) -> DataFrame:
    specs = {
        name: spec if isinstance(spec, tuple) else (spec, None)
        for name, spec in columns.items()
    }
    text_exprs = [
        f"{extract(source)} AS {name}_text" for name, (source, _) in specs.items()
    ]
    typed_exprs = {
        name: fmt.read(f"{name}_text") if fmt else f"{name}_text"
        for name, (_, fmt) in specs.items()
    }
    return compute_once(rows.selectExpr("*", *text_exprs), **typed_exprs).drop(
        *(f"{n}_text" for n in specs)
    )
