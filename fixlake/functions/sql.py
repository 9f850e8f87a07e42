"""General SQL expression builders: literals, lookups, local bindings and percentages."""

import re
from collections.abc import Iterable, Mapping

# Control characters, and the "$" of "${...}", which would trigger Spark's variable substitution.
_UNPRINTABLE = re.compile(r"[\x00-\x1f]|\$(?=\{)")


def literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return (
        "'" + _UNPRINTABLE.sub(lambda match: f"\\u{ord(match[0]):04x}", escaped) + "'"
    )


def identifier(name: str) -> str:
    """Quote ``name`` as a single SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def is_in(value: str, choices: Iterable[str]) -> str:
    """Check whether ``value`` is one of the given strings; false if ``choices`` is empty."""
    in_list = ", ".join(map(literal, choices))
    return f"({value} IN ({in_list}))" if in_list else "FALSE"


def switch(key: str, branches: Mapping[str, str], default: str = "NULL") -> str:
    """Build a CASE expression that selects from ``branches`` by the string ``key``."""
    cases = " ".join(
        f"WHEN {literal(name)} THEN {result}" for name, result in branches.items()
    )
    return f"(CASE {key} {cases} ELSE {default} END)" if cases else default


def matches(text: str, pattern: str) -> str:
    """Check whether ``text`` fully matches a regular expression."""
    anchored = literal(rf"^(?:{pattern})\z")
    return f"({text} RLIKE {anchored})"


def let(*, result: str, **bindings: str) -> str:
    """Evaluate each binding once, in order, and then ``result`` with their names in scope.

    SQL expressions have no local variables, but ``aggregate`` over an empty array passes its
    initial value to the finish lambda.
    """
    for name, value in reversed(bindings.items()):
        result = (
            f"aggregate(array(), {value}, (bound, unused) -> bound, {name} -> {result})"
        )
    return result


def percent(part: str, total: str) -> str:
    """Return ``100 * part / total`` rounded half up to one decimal, or null if ``total`` is 0."""
    tenths = f"(2000 * ({part}) + ({total})) DIV (2 * ({total}))"
    return f"CAST(IF(({total}) > 0, ({tenths}) * 0.1, NULL) AS DECIMAL(4, 1))"


def min_duplicate(values: str) -> str:
    """Return the smallest duplicated element of an array, or null if there are no duplicates."""
    return let(
        ordered=f"sort_array({values})",
        result="get(filter(ordered, (element, at) -> element = get(ordered, at + 1)), 0)",
    )


def error_code(error: str) -> str:
    """Extract the code from a ``CODE: explanation`` string."""
    return f"substring_index({error}, ':', 1)"


def error_detail(error: str) -> str:
    """Extract the explanation from a ``CODE: explanation`` string."""
    return f"substr({error}, instr({error}, ':') + 2)"
