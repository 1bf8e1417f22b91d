"""Job parameters with the defaults the forecasting process was tuned with."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Segment attributes, in priority order: country outranks age group, which
# outranks gender, when two segments are equally specific.
DIMENSIONS = ("country", "age_group", "gender")

# The one payment status that counts as revenue, compared exactly.
COMPLETED_STATUS = "completed"

# The cohort of KPI month K registered in [K - 5 months, K - 3 months).
COHORT_START_MONTHS = 5
COHORT_END_MONTHS = 3

# Inclusive day offsets since registration of the two revenue windows.
FIRST_MONTH_DAYS = (0, 30)
THREE_MONTH_DAYS = (0, 89)


@dataclass(frozen=True)
class Params:
    """Thresholds of the scoring and of the quality gate.

    ``now`` is the run time as a wall-clock UTC value; it stamps upserted rows
    and is the point the freshness check measures from, so every caller names it.
    """

    now: dt.datetime
    min_buyers: int = 100
    max_usd: float = 100_000.0
    stale_hours: float = 26.0
    min_rows: int = 1

    def with_(self, **changes) -> "Params":
        """A copy with the given fields changed."""
        values = {f: getattr(self, f) for f in self.__dataclass_fields__}
        values.update(changes)
        return Params(**values)


def as_datetime(value) -> dt.datetime:
    """Accepts a datetime, a date or ISO text and returns a naive datetime."""
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None) if value.tzinfo is None else (
            value.astimezone(dt.timezone.utc).replace(tzinfo=None))
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value).replace("T", " "))


def month_start(value) -> dt.date:
    """First day of the month that contains ``value`` (a date, datetime or text)."""
    d = as_datetime(value)
    return dt.date(d.year, d.month, 1)
