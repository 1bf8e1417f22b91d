"""Column expressions: wall-clock parsing, month arithmetic, exact rounding
and segment scoring. Everything here is a built-in Spark expression, so the
plans stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortcast.settings import DIMENSIONS, as_datetime, month_start


#: A date, or a date and a time to the second or microsecond.
WALLCLOCK_FORMS = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?$"


def wallclock(name: str) -> Column:
    """Parses text such as ``2026-01-05 13:04:59``, ``2026-01-05T13:04:59``,
    ``2026-01-05 13:04:59.000000`` or ``2026-01-05`` (midnight) into a
    ``TIMESTAMP_NTZ`` with no zone shift. NULL stays NULL; any other text
    raises, whatever the session's ANSI setting.
    """
    raw = F.col(name)
    parsed = F.when(raw.rlike(WALLCLOCK_FORMS), raw.try_cast("timestamp_ntz"))
    return (F.when(raw.isNotNull() & parsed.isNull(),
                   F.raise_error(F.concat(F.lit(f"unparseable {name}: "), raw)))
            .otherwise(parsed))


def month_lit(value) -> Column:
    """A DATE literal of the first day of ``value``'s month."""
    return F.lit(month_start(value).isoformat()).cast("date")


def ntz_lit(value) -> Column:
    """A wall-clock TIMESTAMP_NTZ literal."""
    return F.lit(as_datetime(value).isoformat(sep=" ")).cast("timestamp_ntz")


def utc_lit(value) -> Column:
    """A TIMESTAMP literal of the instant that ``value`` names in UTC."""
    naive = as_datetime(value)
    return F.lit(naive.replace(tzinfo=dt.timezone.utc)).cast("timestamp")


def month_of(c: Column) -> Column:
    """First day of the month, as a DATE (``trunc``, not ``date_trunc``)."""
    return F.trunc(c.cast("date"), "month")


def hour_of(c: Column) -> Column:
    """Start of the clock hour of a wall-clock time. ``date_trunc`` would pass through the
    session's time zone, where an hour that daylight saving skips turns into the next one."""
    return c.cast("date").cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(c))


def _micros_of_day(c: Column) -> Column:
    whole = (F.hour(c) * 3600 + F.minute(c) * 60).cast("bigint") * F.lit(1_000_000)
    return whole + (F.extract(F.lit("SECOND"), c) * F.lit(1_000_000)).cast("bigint")


def micros_between(later: Column, earlier: Column) -> Column:
    """Exact microseconds from ``earlier`` to ``later``, two wall-clock
    (``TIMESTAMP_NTZ``) values. Computed from calendar days and time of day,
    so no session time zone or daylight-saving shift can enter."""
    days = F.datediff(later.cast("date"), earlier.cast("date")).cast("bigint")
    return days * F.lit(86_400_000_000) + _micros_of_day(later) - _micros_of_day(earlier)


def hours_between(later: Column, earlier: Column) -> Column:
    """Exact hours with fractions between two wall-clock timestamps."""
    return micros_between(later, earlier) / F.lit(3_600_000_000.0)


def round_money(c: Column, places: int, precision: int) -> Column:
    """Rounds a decimal with halves away from zero, then stores it."""
    return F.round(c, places).cast(f"decimal({precision},{places})")


def growth_coefficient(rev_3m_sum: Column, rev_1m_sum: Column) -> Column:
    """``sum(rev_3m) / sum(rev_1m) - 1`` rounded to 4 places, halves away
    from zero. Computed in whole cents with an integer division, because a
    quotient of two ``decimal(38,2)`` keeps only 6 places and would round twice.
    """
    start, end = ((c * F.lit(100)).cast("decimal(38,0)") for c in (rev_1m_sum, rev_3m_sum))
    gain = end - start
    size = F.call_function("div", F.abs(gain) * F.lit(20_000) + start, start * F.lit(2))
    signed = F.when(gain < 0, -size).otherwise(size).cast("decimal(19,0)")
    return (signed * F.lit(Decimal("0.0001"))).cast("decimal(12,4)")


def specificity(prefix: str = "") -> Column:
    """Number of concrete (non-'') attributes of a segment, 0 to 3."""
    return sum((F.col(prefix + d) != F.lit("")).cast("int") for d in DIMENSIONS)


def priority_weight(prefix: str = "") -> Column:
    """4 for a concrete country, plus 2 for age group, plus 1 for gender."""
    weights = (4, 2, 1)
    return sum(F.lit(w) * (F.col(prefix + d) != F.lit("")).cast("int")
               for w, d in zip(weights, DIMENSIONS))


def rank_of_weight(weight: Column) -> Column:
    """Fallback rank 1 (all three attributes) to 8 (all users) of a weight.
    Age with gender (weight 3) outranks country alone (weight 4).
    """
    # weight -> rank: 7->1, 6->2, 5->3, 3->4, 4->5, 2->6, 1->7, 0->8
    ranks = {7: 1, 6: 2, 5: 3, 3: 4, 4: 5, 2: 6, 1: 7, 0: 8}
    expr = None
    for w, r in ranks.items():
        expr = F.when(weight == w, F.lit(r)) if expr is None else expr.when(weight == w, F.lit(r))
    return expr.cast("int")


def literal_table(spark, name: str, values, type_name: str):
    """A one-column table of constant values, built in the JVM (no Python
    worker is needed to scan it)."""
    items = [F.lit(v).cast(type_name) for v in values]
    return spark.range(1).select(F.explode(F.array(*items)).alias(name))
