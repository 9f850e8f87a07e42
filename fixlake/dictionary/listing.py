"""Parse FIX dictionary XML without validating its definitions.

This step uses a Python UDF because Spark's XML reader requires a fixed nesting depth and loses the
order of differently named siblings, which determines the first field of a repeating group.
"""

from xml.etree import ElementTree
from xml.etree.ElementTree import Element

from pyspark.sql import Column
from pyspark.sql.functions import udf

_ITEMS_SCHEMA = "array<struct<kind: string, name: string, required: boolean, groups: array<string>>>"
_DICTIONARY_SCHEMA = f"""
    xml_error string,
    root string,
    attributes map<string, string>,
    fields array<struct<tag: string, name: string, fix_type: string,
        codes: array<struct<code: string, description: string>>>>,
    blocks array<struct<scope: string, name: string, msg_type: string, category: string,
        listed: {_ITEMS_SCHEMA}>>"""

_BLOCK_PATHS = ("header", "trailer", "messages/message", "components/component")


def parse_dictionary_xml(text: Column) -> Column:
    """Parse XML into its root element, field definitions and *blocks*, or ``xml_error`` on failure.

    A block is the header, the trailer, a message or a component. It lists its fields, components
    and groups in document order, each with the names of its enclosing groups.
    """
    return udf(_parse_xml, _DICTIONARY_SCHEMA, useArrow=False)(text)


def _parse_xml(text: str) -> dict:
    try:
        root = ElementTree.fromstring(text)
    except ElementTree.ParseError as error:
        return {"xml_error": str(error)}
    fields = [
        (*map(field.get, ("number", "name", "type")), _parse_enum_values(field))
        for field in root.iterfind("fields/field")
    ]
    blocks = [
        (
            block.tag,
            *map(block.get, ("name", "msgtype", "msgcat")),
            _parse_block_items(block),
        )
        for path in _BLOCK_PATHS
        for block in root.iterfind(path)
    ]
    return {
        "root": root.tag,
        "attributes": root.attrib,
        "fields": fields,
        "blocks": blocks,
    }


def _parse_enum_values(field: Element) -> list[tuple]:
    return [
        (value.get("enum"), value.get("description"))
        for value in field.iterfind("value")
    ]


def _parse_block_items(block: Element) -> list[tuple]:
    items = []
    stack = [(element, []) for element in reversed(block)]
    while stack:
        element, groups = stack.pop()
        name = element.get("name")
        if element.tag in ("field", "component", "group"):
            items.append((element.tag, name, element.get("required") == "Y", groups))
        if element.tag == "group":
            stack += [(child, [*groups, name]) for child in reversed(element)]
    return items
