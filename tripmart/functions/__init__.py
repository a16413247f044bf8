"""Column expressions for trip cleaning and the star schema dimensions."""

from tripmart.functions.columns import (
    DAY_TYPE_LABELS,
    DISTANCE_BANDS,
    DISTANCE_OTHERWISE,
    TIME_OF_DAY_BANDS,
    TIME_OF_DAY_OTHERWISE,
    WEEKEND_DAYS,
    calendar_parts,
    cost_per_mile,
    day_type,
    distance_category,
    parse_trip_time,
    pickup_date,
    range_label,
    time_of_day,
    to_trip_timestamp,
    trip_duration_minutes,
    trip_id,
    valid_trip,
)

__all__ = [
    "DAY_TYPE_LABELS",
    "DISTANCE_BANDS",
    "DISTANCE_OTHERWISE",
    "TIME_OF_DAY_BANDS",
    "TIME_OF_DAY_OTHERWISE",
    "WEEKEND_DAYS",
    "calendar_parts",
    "cost_per_mile",
    "day_type",
    "distance_category",
    "parse_trip_time",
    "pickup_date",
    "range_label",
    "time_of_day",
    "to_trip_timestamp",
    "trip_duration_minutes",
    "trip_id",
    "valid_trip",
]
