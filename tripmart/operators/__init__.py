"""DataFrame-to-DataFrame operators: trip cleaning, surrogate keys, star schema."""

from tripmart.operators.keys import dense_ordered_key
from tripmart.operators.star import (
    clustered_fact_table,
    distance_dimension,
    distinct_keys,
    fact_table,
    keyed_dimensions,
    lookup_distance_key,
    lookup_time_key,
    single_shuffle_fact_table,
    star_schema,
    time_dimension,
)
from tripmart.operators.trips import clean_trips, filter_valid_trips, normalize_timestamps, sample_trips

__all__ = [
    "clean_trips",
    "clustered_fact_table",
    "dense_ordered_key",
    "distance_dimension",
    "distinct_keys",
    "fact_table",
    "filter_valid_trips",
    "keyed_dimensions",
    "lookup_distance_key",
    "lookup_time_key",
    "normalize_timestamps",
    "sample_trips",
    "single_shuffle_fact_table",
    "star_schema",
    "time_dimension",
]
