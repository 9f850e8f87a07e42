"""Validate FIX dictionary files and expand their message definitions into members."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, replace

from fixlake.dictionary.listing import parse_dictionary_xml
from fixlake.functions.sql import error_code, error_detail, min_duplicate, let, literal
from fixlake.functions.text import strip_byte_order_mark
from fixlake.operators.columns import compute_once, expand_struct_once

OK = "OK"

_DECLARED_ENCODING = literal(r"""^<\?xml\s[^>]*?encoding\s*=\s*["']([^"']*)["']""")

# Find components that lead to a circular reference by repeatedly pruning every component that
# references none of the remaining ones.
_CYCLIC_COMPONENTS = """aggregate(
    components,
    transform(components, component -> struct(
        component.name, filter(component.listed, item -> item.kind = 'component').name AS parts)),
    (remaining, step) -> filter(remaining, component ->
        arrays_overlap(component.parts, remaining.name))).name"""

# Expand the items in ``block``, inlining one level of components per iteration.
# Nesting depth is bounded by the number of components, and extra iterations are no-ops.
_EXPANDED_ITEMS = """aggregate(
    map_keys(contents),
    transform(block.listed, item -> struct(
        item.kind, item.name, item.required, item.groups,
        CAST(array() AS array<string>) AS components)),
    (items, step) -> IF(
        array_contains(items.kind, 'component'),
        flatten(transform(items, item -> IF(
            item.kind = 'component',
            transform(contents[item.name], part -> struct(
                part.kind,
                part.name,
                item.required AND part.required AS required,
                concat(item.groups, part.groups) AS groups,
                array_append(item.components, item.name) AS components)),
            array(item)))),
        items))"""

_MEMBERS = f"""transform({_EXPANDED_ITEMS}, item -> struct(
    block.scope,
    definitions[item.name] AS field,
    item.components,
    transform(item.groups, name -> definitions[name]) AS groups,
    item.required AND size(item.groups) = 0 AS required,
    item.kind = 'group' AS is_count))"""


def validate_dictionary_files(files_df: DataFrame) -> DataFrame:
    """Add each file's ``status``: OK or its first validation error, described in ``detail``.

    ``version``, ``fields`` and ``blocks`` are populated only for valid files.
    """
    text_expr = f"try_validate_utf8(string({strip_byte_order_mark('file_bytes')}))"
    # Replace NUL characters, or the XML parser would detect the text as UTF-16 and accept it.
    sanitized_text = replace(coalesce("text", lit("")), lit("\x00"), lit("\x01"))
    parsed_df = files_df.selectExpr("*", f"{text_expr} AS text").withColumn(
        "xml", parse_dictionary_xml(sanitized_text)
    )
    version_expr = """concat_ws('.',
        coalesce(attributes.type, 'FIX'), attributes.major, coalesce(attributes.minor, '0'))"""
    return compute_once(
        expand_struct_once(parsed_df, "xml"), defect=_first_validation_error()
    ).selectExpr(
        *files_df.columns,
        f"coalesce({error_code('defect')}, '{OK}') AS status",
        f"{error_detail('defect')} AS detail",
        f"IF(defect IS NULL, {version_expr}, NULL) AS version",
        "IF(defect IS NULL, fields, NULL) AS fields",
        "IF(defect IS NULL, blocks, NULL) AS blocks",
    )


def expand_dictionary_files(files_df: DataFrame) -> DataFrame:
    """Run :func:`validate_dictionary_files`, then recursively inline all components.

    ``blocks`` is replaced by ``messages``, each with its members, and ``envelope``, the header and
    trailer members. A *member* is one occurrence of a ``field``, with its enclosing ``components``
    and ``groups``. A count field immediately precedes the members of its repeating group.
    """
    definition_expr = (
        "struct(named.tag, named.name, named.fix_type, size(named.codes) > 0 AS coded)"
    )
    expanded_expr = let(
        definitions=_map_by_name("fields", definition_expr),
        contents=_map_by_name(_filter_blocks("component"), "named.listed"),
        result=f"""transform(filter(blocks, block -> block.scope != 'component'), block -> struct(
            block.scope, block.msg_type, block.name, block.category, {_MEMBERS} AS members))""",
    )
    message_filter = "block.scope = 'message' AND block.msg_type IS NOT NULL"
    return compute_once(
        validate_dictionary_files(files_df), expanded=expanded_expr
    ).selectExpr(
        "* EXCEPT (file_bytes, blocks, expanded)",
        "flatten(filter(expanded, block -> block.scope != 'message').members) AS envelope",
        f"filter(expanded, block -> {message_filter}) AS messages",
    )


def _first_validation_error() -> str:
    encoding_expr = f"regexp_extract(text, {_DECLARED_ENCODING})"
    return f"""CASE
        WHEN text IS NULL THEN 'BAD_ENCODING: the bytes are not UTF-8'
        WHEN text RLIKE {_DECLARED_ENCODING} AND upper({encoding_expr}) != 'UTF-8'
            THEN concat('BAD_ENCODING: the file declares ', {encoding_expr}, ', not UTF-8')
        WHEN xml_error IS NOT NULL THEN concat('MALFORMED_XML: ', xml_error)
        WHEN root != 'fix' THEN concat('BAD_ROOT: the root element is <', root, '>, not <fix>')
        WHEN attributes.major IS NULL THEN 'NO_MAJOR: the root element has no major attribute'
        ELSE concat('BAD_DEFINITION: ', {_definition_error()}) END"""


def _definition_error() -> str:
    def duplicate_error(label: str, values: str) -> str:
        return f"concat('{label} ', {min_duplicate(values)}, ' is defined twice')"

    def undefined_error(label: str, kinds: str, defined_names: str) -> str:
        referenced_names = (
            f"filter(flatten(blocks.listed), item -> item.kind IN ({kinds})).name"
        )
        undefined_names = (
            f"array_except({referenced_names}, array_compact({defined_names}))"
        )
        return f"IF(size({undefined_names}) > 0, concat_ws(' ', 'undefined {label}:', {undefined_names}), NULL)"

    return let(
        components=_filter_blocks("component"),
        result=f"""coalesce(
            {duplicate_error("tag", "fields.tag")},
            {duplicate_error("field", "fields.name")},
            {duplicate_error("component", "components.name")},
            {duplicate_error("message type", _filter_blocks("message") + ".msg_type")},
            {undefined_error("fields", "'field', 'group'", "fields.name")},
            {undefined_error("components", "'component'", "components.name")},
            concat(get({_CYCLIC_COMPONENTS}, 0), ' leads to a component that contains itself'))""",
    )


def _filter_blocks(scope: str) -> str:
    return f"filter(blocks, block -> block.scope = '{scope}')"


def _map_by_name(elements: str, value_expr: str) -> str:
    named_elements = f"filter({elements}, named -> named.name IS NOT NULL)"
    return f"map_from_entries(transform({named_elements}, named -> struct(named.name, {value_expr})))"
