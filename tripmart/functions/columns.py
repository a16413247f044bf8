"""Built-in column expressions for trips.

Everything here returns a ``Column`` made of ``pyspark.sql.functions``, so it
stays inside whole-stage code generation. Times follow the session time zone;
run with ``spark.sql.session.timeZone=UTC`` for wall-clock semantics.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Day parts by hour of day: [6, 12) morning, [12, 18) afternoon, [18, 22)
# evening, every other hour (and a null hour) night.
TIME_OF_DAY_BANDS: tuple[tuple[float | None, float | None, str], ...] = (
    (6, 12, "morning"),
    (12, 18, "afternoon"),
    (18, 22, "evening"),
)
TIME_OF_DAY_OTHERWISE = "night"

# Distance bands in miles: below 1 Very Short, [1, 3) Short, [3, 5) Medium,
# [5, 10) Long, anything else (10 and more, NaN, null) Very Long.
DISTANCE_BANDS: tuple[tuple[float | None, float | None, str], ...] = (
    (None, 1, "Very Short"),
    (1, 3, "Short"),
    (3, 5, "Medium"),
    (5, 10, "Long"),
)
DISTANCE_OTHERWISE = "Very Long"

# Day types. Spark numbers weekdays 1 (Sunday) to 7 (Saturday), so the
# default weekend (6, 7) is Friday and Saturday; pass (1, 7) for Saturday and
# Sunday.
WEEKEND_DAYS: tuple[int, ...] = (6, 7)
DAY_TYPE_LABELS: tuple[str, str] = ("weekend", "weekday")

# Text times accepted from older trip files: yyyy-mm-dd, a space or 'T',
# hh:mm:ss, an optional fraction of up to six digits.
TRIP_TIME_TEXT = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def range_label(
    value: Column | str,
    bands: Sequence[tuple[float | None, float | None, str]],
    otherwise: str,
) -> Column:
    """Label ``value`` by the first band ``[low, high)`` containing it.

    A ``None`` bound is open. Values in no band -- including null and, since
    NaN sorts above every number in Spark, NaN -- get ``otherwise``.
    """
    v = _col(value)
    expr = None
    for low, high, label in bands:
        conds = []
        if low is not None:
            conds.append(v >= F.lit(low))
        if high is not None:
            conds.append(v < F.lit(high))
        cond = conds[0]
        for c in conds[1:]:
            cond = cond & c
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(otherwise)
    return expr.otherwise(F.lit(otherwise))


def parse_trip_time(text: Column | str) -> Column:
    """Text time to a timestamp in the session zone; unreadable text is null.

    Surrounding white space is ignored. Anything that is not a real calendar
    time of the accepted form (empty text, 'N/A', month 0, 30 February,
    day-first dates) gives null instead of raising.
    """
    t = F.regexp_replace(_col(text), r"^\s+|\s+$", "")
    parsed = F.try_to_timestamp(F.regexp_replace(t, "T", " "), F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]"))
    return F.when(t.rlike(TRIP_TIME_TEXT), parsed)


def to_trip_timestamp(c: Column | str, data_type: T.DataType) -> Column:
    """A raw pickup or drop-off column as a session-zone ``timestamp``.

    ``timestamp`` passes through, zone-less ``timestamp_ntz`` is read as wall
    clock in the session zone, and text is parsed by :func:`parse_trip_time`.
    """
    col = _col(c)
    if isinstance(data_type, T.TimestampType):
        return col
    if isinstance(data_type, T.StringType):
        return parse_trip_time(col)
    return col.cast(T.TimestampType())


def pickup_date(pickup: Column | str) -> Column:
    """Calendar date of the pickup in the session zone."""
    return F.to_date(_col(pickup))


def trip_duration_minutes(pickup: Column | str, dropoff: Column | str) -> Column:
    """Whole epoch seconds of drop-off minus pickup, over 60, to 2 places.

    Each time is cut to whole seconds before subtracting; negative durations
    stay, and a null time gives null. ``round`` is half-up on the shortest
    decimal form of the double.
    """
    seconds = F.unix_timestamp(_col(dropoff)) - F.unix_timestamp(_col(pickup))
    return F.round(seconds / F.lit(60), 2)


def cost_per_mile(fare: Column | str, distance: Column | str) -> Column:
    """Fare over distance to 2 places when distance > 0, else 0.0.

    A zero or negative distance gives 0.0 rather than null; a NaN distance
    counts as positive and gives NaN.
    """
    d = _col(distance)
    return F.when(d > F.lit(0), F.round(_col(fare) / d, 2)).otherwise(F.lit(0.0))


def valid_trip(distance: Column | str, fare: Column | str) -> Column:
    """Distance and fare both zero or more; null in either is not valid."""
    return (_col(distance) >= F.lit(0)) & (_col(fare) >= F.lit(0))


def calendar_parts(ts: Column | str) -> dict[str, Column]:
    """hour_of_day 0-23, day_of_week 1 (Sunday)-7, month 1-12 and year."""
    t = _col(ts)
    return {
        "hour_of_day": F.hour(t),
        "day_of_week": F.dayofweek(t),
        "month": F.month(t),
        "year": F.year(t),
    }


def time_of_day(ts: Column | str, bands=TIME_OF_DAY_BANDS, otherwise: str = TIME_OF_DAY_OTHERWISE) -> Column:
    """Day part of the pickup hour; a null time is ``otherwise``."""
    return range_label(F.hour(_col(ts)), bands, otherwise)


def day_type(
    ts: Column | str,
    weekend_days: Sequence[int] = WEEKEND_DAYS,
    labels: tuple[str, str] = DAY_TYPE_LABELS,
) -> Column:
    """``labels[0]`` when the Spark weekday number is in ``weekend_days``."""
    return F.when(F.dayofweek(_col(ts)).isin(*weekend_days), F.lit(labels[0])).otherwise(F.lit(labels[1]))


def distance_category(distance: Column | str, bands=DISTANCE_BANDS, otherwise: str = DISTANCE_OTHERWISE) -> Column:
    """Distance band label; NaN and null fall in ``otherwise``."""
    return range_label(distance, bands, otherwise)


def trip_id() -> Column:
    """Unique, non-consecutive 64-bit id per row of one evaluation.

    Apply it directly over a file scan: row order there is fixed by the
    files, so a recomputed task gives every row the same id again.
    """
    return F.monotonically_increasing_id()
