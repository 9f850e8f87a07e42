"""Daily run schedules for exchanges. Triggering the runs is left to an external scheduler."""

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from fixlake.functions.sql import literal, switch

_DAILY_CRON_PATTERN = re.compile(
    r"([0-5]?\d)\s+([01]?\d|2[0-3])\s+\*\s+\*\s+\*", re.ASCII
)


@dataclass(frozen=True)
class Schedule:
    """A daily schedule whose local run time is given by ``cron`` as ``MINUTE HOUR * * *``.

    A time in a daylight saving gap is shifted forward by the length of the gap. An ambiguous time
    resolves to its first occurrence.
    """

    cron: str = "0 6 * * *"
    time_zone: str = "America/Chicago"

    def run_at(self, run_date: str) -> str:
        """Return a SQL expression for the UTC timestamp of the run on a local date."""
        if not (cron_match := _DAILY_CRON_PATTERN.fullmatch(self.cron)):
            raise ValueError(
                f"the schedule {self.cron!r} is not of the form 'MINUTE HOUR * * *'"
            )
        minutes = int(cron_match[1]) + 60 * int(cron_match[2])
        local_time = f"CAST({run_date} AS TIMESTAMP_NTZ) + INTERVAL {minutes} MINUTES"
        return f"convert_timezone({literal(self.time_zone)}, 'UTC', {local_time})"

    def run_date(self, landed_at: str) -> str:
        """Return a SQL expression for the local date of the first run at or after a UTC time."""
        local_date = (
            f"date(convert_timezone('UTC', {literal(self.time_zone)}, {landed_at}))"
        )
        candidate_dates = (
            f"transform(array(-1, 0, 1), ahead -> date_add({local_date}, ahead))"
        )
        return f"get(filter({candidate_dates}, each -> {self.run_at('each')} >= {landed_at}), 0)"


def schedule_expr_by_exchange(
    schedules: Mapping[str, Schedule], build_expr: Callable[[Schedule], str]
) -> str:
    """Build a SQL expression using each row's exchange schedule, falling back to the default."""
    overrides = {
        name: build_expr(schedule)
        for name, schedule in schedules.items()
        if schedule != Schedule()
    }
    return switch("exchange_name", overrides, build_expr(Schedule()))
