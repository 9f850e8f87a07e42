"""FIX value formats and their conversions to Spark types."""

from dataclasses import dataclass

from fixlake.functions.sql import matches


@dataclass(frozen=True)
class ValueFormat:
    """A value format shared by the dictionary types in ``fix_types``."""

    fix_types: tuple[str, ...]
    pattern: str
    conversion: str

    def fits(self, text: str) -> str:
        """Check whether ``text`` matches this format."""
        return matches(text, self.pattern)

    def read(self, text: str) -> str:
        """Parse ``text`` into a typed value. Malformed input gives null, never an error."""
        return f"IF({self.fits(text)}, {self.conversion.format(text)}, NULL)"


_INTEGER_PATTERN = r"-?\d{1,18}"
_COMMON_DAY = r"(?:0[1-9]|1[0-2])(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])(?:29|30)|(?:0[13578]|1[02])31"
_YEAR = r"[1-9]\d{3}|0[1-9]\d\d|00[1-9]\d|000[1-9]"
_MULTIPLE_OF_FOUR = "(?:0[48]|[2468][048]|[13579][26])"
_LEAP_YEAR = rf"\d\d{_MULTIPLE_OF_FOUR}|{_MULTIPLE_OF_FOUR}00"
_DAY = f"(?:(?:{_YEAR})(?:{_COMMON_DAY})|(?:{_LEAP_YEAR})0229)"
_TIME = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{3}(?:\d{3})?)?"
_ISO_DAY = "substr({0}, 1, 4), '-', substr({0}, 5, 2), '-', substr({0}, 7, 2)"

INTEGER = ValueFormat(
    ("INT", "LENGTH", "SEQNUM", "NUMINGROUP"),
    _INTEGER_PATTERN,
    "try_cast({0} AS BIGINT)",
)
DECIMAL = ValueFormat(
    ("FLOAT", "PRICE", "QTY", "AMT", "PERCENTAGE"),
    rf"{_INTEGER_PATTERN}(?:\.\d{{1,8}})?",
    "try_cast({0} AS DECIMAL(38, 8))",
)
TIMESTAMP = ValueFormat(
    ("UTCTIMESTAMP",),
    f"{_DAY}-{_TIME}",
    f"try_cast(concat({_ISO_DAY}, ' ', substr({{0}}, 10)) AS TIMESTAMP_NTZ)",
)
DATE = ValueFormat(
    ("LOCALMKTDATE", "UTCDATEONLY"), _DAY, f"try_cast(concat({_ISO_DAY}) AS DATE)"
)
BOOLEAN = ValueFormat(("BOOLEAN",), "[YN]", "{0} = 'Y'")

FORMS = (INTEGER, DECIMAL, TIMESTAMP, DATE, BOOLEAN)
