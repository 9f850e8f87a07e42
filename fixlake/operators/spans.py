"""Build data-skipping predicates that limit a scan to the time ranges relevant to a batch."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, collect_set, expr, flatten, ntile

from fixlake.functions.sql import is_in
from fixlake.functions.times import SECONDS_PER_DAY

MAX_SPANS = 64


@dataclass(frozen=True)
class Spans:
    """Integer ranges from ``low`` to ``high``, each with the ``exchanges`` that have rows in it."""

    ranges: list[Row]

    @classmethod
    def covering(cls, df: DataFrame, value_expr: str, step: int) -> "Spans":
        """Build one range per non-empty bucket of width ``step``, ignoring null values.

        Above ``MAX_SPANS``, adjacent ranges are merged, which widens them but never excludes rows.
        """
        buckets = (
            df.filter(f"{value_expr} IS NOT NULL")
            .groupBy(expr(f"{value_expr} DIV {step} AS step"))
            .agg(
                expr(f"min({value_expr}) AS low"),
                expr(f"max({value_expr}) AS high"),
                collect_set("exchange_name").alias("exchanges"),
            )
        )
        spans = buckets.withColumn(
            "span", ntile(MAX_SPANS).over(Window.orderBy("step"))
        )
        exchanges = array_distinct(flatten(collect_set("exchanges")))
        return cls(
            spans.groupBy("span").agg(F.min("low"), F.max("high"), exchanges).collect()
        )

    def bridged(self, max_gap: int) -> "Spans":
        """Merge ranges at most ``max_gap`` apart so a scan evaluates fewer predicates per row."""
        merged = []
        for span, low, high, exchanges in sorted(self.ranges):
            if merged and low - merged[-1][2] <= max_gap:
                span, low, _, previous_exchanges = merged.pop()
                exchanges = sorted({*previous_exchanges, *exchanges})
            merged.append(Row(span, low, high, exchanges))
        return Spans(merged)

    def condition(self, build_range_predicate: Callable[[int, int], str]) -> str:
        """Build a SQL predicate for rows that match any range's exchanges and bounds."""
        predicates = [
            f"({is_in('exchange_name', exchanges)} AND {build_range_predicate(low, high)})"
            for _, low, high, exchanges in self.ranges
        ]
        return f"({' OR '.join(predicates) or 'FALSE'})"

    def seconds_within(self, margin: int) -> str:
        """Build a predicate on ``day`` and ``second`` for epoch-second ranges +/- ``margin``."""

        def build_range_predicate(low: int, high: int) -> str:
            first, last = low - margin, high + margin
            day_predicate = days_between(
                "day", first // SECONDS_PER_DAY, last // SECONDS_PER_DAY
            )
            return f"{day_predicate} AND second BETWEEN {first} AND {last}"

        return self.condition(build_range_predicate)


def days_between(column: str, first: int, last: int) -> str:
    """Build a SQL predicate for dates in an inclusive range of days since the Unix epoch."""
    return (
        f"{column} BETWEEN date_from_unix_date({first}) AND date_from_unix_date({last})"
    )
