"""Time and distance dimensions and the trip fact table.

Both dimensions are built from the distinct key values only: one scan of the
trips computes the distinct pickup times and the distinct distances together
(grouping sets, partially aggregated before the shuffle), the values are
ranked by :func:`dense_ordered_key`, and the labels are derived afterwards
from the key alone. The fact table joins every trip to both dimensions on the
exact key; the join strategy is left to Spark, whose adaptive execution turns
the small distance join into a broadcast once the real size is known and
splits skewed pickup keys.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions import columns as C
from tripmart.operators.keys import dense_ordered_key
from tripmart.session import materialize

TIME_DIMENSION_COLUMNS = (
    "pickup_datetime",
    "pickup_date",
    "hour_of_day",
    "day_of_week",
    "month",
    "year",
    "time_of_day",
    "day_type",
    "time_id",
)
DISTANCE_DIMENSION_COLUMNS = ("trip_distance", "distance_category", "distance_id")
FACT_COLUMNS = (
    "time_id",
    "distance_id",
    "trip_distance",
    "trip_duration_minutes",
    "fare_amount",
    "cost_per_mile",
    "trip_id",
)


@dataclass(frozen=True)
class DimensionKeys:
    """Distinct pickup times and distinct distances of a set of trips."""

    pickup_times: DataFrame
    distances: DataFrame


def distinct_keys(trips: DataFrame) -> DimensionKeys:
    """Distinct ``pickup_datetime`` (with its trip count) and ``trip_distance`` in one scan.

    Nulls form one group each; 0.0 and -0.0 are one distance (shown as 0.0)
    and all NaN are one. The result is stored under the checkpoint folder,
    so both dimensions read it without scanning the trips again.
    """
    both = (
        trips.groupingSets([["pickup_datetime"], ["trip_distance"]], "pickup_datetime", "trip_distance")
        .agg(F.grouping_id().alias("_set"), F.count(F.lit(1)).alias("trips"))
    )
    both = materialize(both, "dimension-keys")
    return DimensionKeys(
        pickup_times=both.filter(F.col("_set") == 1).select("pickup_datetime", "trips"),
        distances=both.filter(F.col("_set") == 2).select("trip_distance"),
    )


def distinct_times(trips: DataFrame) -> DataFrame:
    """Distinct pickup times (nulls one group)."""
    return trips.select("pickup_datetime").distinct()


def distinct_distances(trips: DataFrame) -> DataFrame:
    """Distinct distances; -0.0 folds into 0.0 and NaN is one value."""
    return trips.select("trip_distance").distinct()


def time_surrogate_key(pickup_times: DataFrame) -> DataFrame:
    """``(pickup_datetime, time_id)``: 1..N ascending, null first.

    When ``pickup_times`` carries a ``trips`` count, the result also has
    ``trips_before``, the trips of all earlier pickup times.
    """
    weight = "trips" if "trips" in pickup_times.columns else None
    return dense_ordered_key(pickup_times, "pickup_datetime", "time_id", weight_col=weight)


def distance_surrogate_key(distances: DataFrame) -> DataFrame:
    """``(trip_distance, distance_id)``: 1..N ascending, NaN last."""
    return dense_ordered_key(distances, "trip_distance", "distance_id")


def time_dimension_from_keys(keyed_times: DataFrame, weekend_days=C.WEEKEND_DAYS) -> DataFrame:
    """Calendar parts and labels for keyed pickup times."""
    ts = F.col("pickup_datetime")
    parts = C.calendar_parts(ts)
    return keyed_times.select(
        ts,
        C.pickup_date(ts).alias("pickup_date"),
        *[parts[k].alias(k) for k in ("hour_of_day", "day_of_week", "month", "year")],
        C.time_of_day(ts).alias("time_of_day"),
        C.day_type(ts, weekend_days).alias("day_type"),
        F.col("time_id"),
    )


def distance_dimension_from_keys(keyed_distances: DataFrame) -> DataFrame:
    """Distance band for keyed distances."""
    return keyed_distances.select(
        "trip_distance",
        C.distance_category("trip_distance").alias("distance_category"),
        "distance_id",
    )


def time_dimension(trips: DataFrame, weekend_days=C.WEEKEND_DAYS) -> DataFrame:
    """One row per distinct pickup time, with parts, labels and ``time_id``."""
    return time_dimension_from_keys(time_surrogate_key(distinct_times(trips)), weekend_days)


def distance_dimension(trips: DataFrame) -> DataFrame:
    """One row per distinct distance, with band and ``distance_id``."""
    return distance_dimension_from_keys(distance_surrogate_key(distinct_distances(trips)))


def dimensions(trips: DataFrame, weekend_days=C.WEEKEND_DAYS) -> tuple[DataFrame, DataFrame]:
    """Both dimensions from one scan of ``trips``."""
    keys = distinct_keys(trips)
    time_dim = time_dimension_from_keys(time_surrogate_key(keys.pickup_times.select("pickup_datetime")), weekend_days)
    distance_dim = distance_dimension_from_keys(distance_surrogate_key(keys.distances))
    return time_dim, distance_dim


def keyed_dimensions(trips: DataFrame, weekend_days=C.WEEKEND_DAYS) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(time_keys, time_dimension, distance_dimension)`` from one scan of ``trips``.

    ``time_keys`` is ``(pickup_datetime, trips, time_id, trips_before)``: the
    time key with how many trips each pickup time has and how many come
    before it, which :func:`clustered_fact_table` uses to lay out files.
    """
    keys = distinct_keys(trips)
    # Stored once: the time dimension, the layout totals and the fact join all read it.
    time_keys = materialize(time_surrogate_key(keys.pickup_times), "time-keys")
    time_dim = time_dimension_from_keys(time_keys, weekend_days)
    distance_dim = distance_dimension_from_keys(distance_surrogate_key(keys.distances))
    return time_keys, time_dim, distance_dim


def lookup_time_key(trips: DataFrame, time_dim: DataFrame) -> DataFrame:
    """Add ``time_id`` of the equal pickup time; a null pickup matches nothing."""
    return trips.join(time_dim.select("pickup_datetime", "time_id"), "pickup_datetime", "left")


def lookup_distance_key(trips: DataFrame, distance_dim: DataFrame) -> DataFrame:
    """Add ``distance_id`` and ``distance_category`` of the equal distance.

    The distance is never rounded; NaN finds the NaN row and -0.0 the 0.0 row.
    """
    return trips.join(
        distance_dim.select("trip_distance", "distance_id", "distance_category"), "trip_distance", "left"
    )


def with_trip_id(trips: DataFrame) -> DataFrame:
    """Add ``trip_id``. Call it on trips read from files, before any shuffle."""
    return trips.withColumn("trip_id", C.trip_id())


def fact_table(trips: DataFrame, time_dim: DataFrame, distance_dim: DataFrame) -> DataFrame:
    """One row per trip with both keys, four measures and a unique ``trip_id``.

    Row count equals the input's. ``trip_id`` is assigned before the joins,
    where row order is fixed by the input files.
    """
    measures = ("pickup_datetime", "trip_distance", "trip_duration_minutes", "fare_amount", "cost_per_mile")
    facts = with_trip_id(trips.select(*measures))
    facts = lookup_distance_key(lookup_time_key(facts, time_dim), distance_dim)
    return facts.select(*FACT_COLUMNS)


# One task sorts, numbers and writes each file, so this also bounds its work: about 50-100 MB.
DEFAULT_FACT_ROWS_PER_FILE = 2_000_000


def _require_weighted(time_keys: DataFrame) -> None:
    missing = {"pickup_datetime", "time_id", "trips", "trips_before"} - set(time_keys.columns)
    if missing:
        raise ValueError(f"time_keys needs the trip counts from keyed_dimensions; missing {sorted(missing)}")


def clustered_fact_table(
    trips: DataFrame,
    time_keys: DataFrame,
    distance_dim: DataFrame,
    rows_per_file: int = DEFAULT_FACT_ROWS_PER_FILE,
) -> DataFrame:
    """The fact table laid out for writing: each partition a contiguous ``time_id`` range.

    ``time_keys`` comes from :func:`keyed_dimensions`. Every pickup time owns
    the slice ``[trips_before, trips_before + trips)`` of all trips in key
    order; cutting that line into ``ceil(total / rows_per_file)`` equal parts
    gives each row its partition directly (``repartitionById``), so there is
    no sampling pass over the joined facts. Each row takes a hashed place
    within its pickup time's slice, so a pickup time holding more trips than
    one file spans several partitions and no file grows with a hot key. Rows are sorted by ``(time_id, trip_id)``
    within each partition. Null pickups (no ``time_id``) sort first.
    """
    _require_weighted(time_keys)
    stats = time_keys.agg(
        F.sum("trips").alias("total"),
        F.sum(F.when(F.col("pickup_datetime").isNull(), F.col("trips"))).alias("null_pickups"),
    ).first()
    total, null_pickups = int(stats["total"] or 0), int(stats["null_pickups"] or 0)
    files = max(1, -(-total // rows_per_file))
    measures = ("pickup_datetime", "trip_distance", "trip_duration_minutes", "fare_amount", "cost_per_mile")
    facts = with_trip_id(trips.select(*measures))
    facts = facts.join(time_keys.select("pickup_datetime", "time_id", "trips", "trips_before"), "pickup_datetime", "left")
    facts = lookup_distance_key(facts, distance_dim)
    facts = facts.withColumns(
        {
            "_before": F.coalesce(F.col("trips_before"), F.lit(0)).cast("long"),
            "_weight": F.coalesce(F.col("trips"), F.lit(null_pickups)).cast("long"),
        }
    )
    if total == 0:
        part = F.lit(0)
    else:
        # Each row takes a hashed place inside its pickup time's slice of the
        # line; the part holding that place is exact integer arithmetic.
        facts = facts.withColumn("_place", F.col("_before") + F.pmod(F.xxhash64("trip_id"), F.col("_weight")))
        part = F.expr(f"(_place * {files}) div {total}")
    laid_out = facts.repartitionById(files, part.cast("int")).sortWithinPartitions("time_id", "trip_id")
    return laid_out.select(*FACT_COLUMNS)


def star_schema(trips: DataFrame, weekend_days=C.WEEKEND_DAYS) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(time_dimension, distance_dimension, fact_table)`` of ``trips``."""
    time_dim, distance_dim = dimensions(trips, weekend_days)
    return time_dim, distance_dim, fact_table(trips, time_dim, distance_dim)


def single_shuffle_fact_table(
    trips: DataFrame,
    time_keys: DataFrame,
    distance_dim: DataFrame,
    rows_per_file: int = DEFAULT_FACT_ROWS_PER_FILE,
) -> DataFrame:
    """The laid-out fact table with one shuffle of the trips and no time-key join.

    Same layout as :func:`clustered_fact_table`, but each trip's part comes
    from its pickup value alone. Non-hot pickup times belong wholly to the
    part where their slice of the trip line starts, and a binary search over
    the first pickup time of each part (one cut per part, JVM-side) finds it.
    Hot pickup times, whose slice covers several parts, are spread by a
    hashed place within the slice; only they are looked up, in a table of at
    most one row per part. After the single shuffle onto parts, ``time_id``
    is the key of the part's first pickup time present plus the dense rank of
    the pickup within the part. That first key is one of at most two
    candidates per part, looked up in a table of at most two rows per part.
    """
    from pyspark.ml.feature import Bucketizer

    _require_weighted(time_keys)
    total = int(time_keys.agg(F.sum("trips")).first()[0] or 0)
    if total == 0:
        return fact_table(trips, time_keys, distance_dim)
    files = -(-total // rows_per_file)
    measures = ("pickup_datetime", "trip_distance", "trip_duration_minutes", "fare_amount", "cost_per_mile")
    facts = with_trip_id(trips.select(*measures))

    spans = time_keys.select(
        "pickup_datetime",
        "time_id",
        "trips_before",
        "trips",
        F.expr(f"(trips_before * {files}) div {total}").alias("first_part"),
        F.expr(f"((trips_before + trips - 1) * {files}) div {total}").alias("last_part"),
    )
    micros = F.unix_micros(F.col("pickup_datetime")).cast("double")
    # First pickup of every part that some key starts in: the binary-search cuts (one per part at most).
    starts = spans.groupBy("first_part").agg(
        F.min_by("pickup_datetime", "time_id").alias("pickup_datetime"), F.min("time_id").alias("time_id")
    )
    cut_rows = starts.select("first_part", F.unix_micros("pickup_datetime").alias("m")).collect()
    cuts = sorted((r["first_part"], r["m"]) for r in cut_rows)
    parts_by_bucket = [cuts[0][0]] + [p for p, _ in cuts[1:]]
    splits = [float("-inf")] + [float(m) for _, m in cuts[1:]] + [float("inf")]
    # Keys whose slice covers more than one part: at most one per part.
    hot = spans.filter(F.col("last_part") > F.col("first_part")).select(
        F.col("pickup_datetime").alias("_hot_pickup"),
        F.col("trips_before").alias("_hot_before"),
        F.col("trips").alias("_hot_trips"),
    )
    facts = facts.join(F.broadcast(hot), facts["pickup_datetime"].eqNullSafe(hot["_hot_pickup"]), "left")
    if len(splits) > 2:
        facts = facts.withColumn("_v", F.coalesce(micros, F.lit(float("-inf"))))
        facts = Bucketizer(splits=splits, inputCol="_v", outputCol="_bucket", handleInvalid="keep").transform(facts)
        # One row per part: few numbers beside the trips of each, so Spark broadcasts it.
        parts = trips.sparkSession.createDataFrame([(float(i), p) for i, p in enumerate(parts_by_bucket)], "_bucket double, _bucket_part long")
        facts = facts.join(F.broadcast(parts), "_bucket", "left")
        bucket_part = F.col("_bucket_part")
    else:
        bucket_part = F.lit(parts_by_bucket[0])
    place = F.col("_hot_before") + F.pmod(F.xxhash64("trip_id"), F.col("_hot_trips"))
    facts = facts.withColumn("_place", place)
    part = F.when(F.col("_hot_trips").isNotNull(), F.expr(f"(_place * {files}) div {total}")).otherwise(bucket_part)
    part = part.cast("int")
    facts = facts.withColumn("_part", part).repartitionById(files, "_part")

    # Candidates for the first key present in each part: the first key starting there,
    # and a hot key reaching into it from an earlier part.
    first_starting = starts.select(F.col("first_part").alias("_part"), F.col("pickup_datetime").alias("_first"), "time_id")
    reaching = spans.filter(F.col("last_part") > F.col("first_part")).select(
        F.explode(F.sequence(F.col("first_part") + 1, F.col("last_part"))).alias("_part"),
        F.col("pickup_datetime").alias("_first"),
        "time_id",
    )
    candidates = first_starting.unionByName(reaching).withColumnRenamed("time_id", "_first_id")

    in_part = Window.partitionBy("_part")
    ordered = Window.partitionBy("_part").orderBy(F.col("pickup_datetime").asc_nulls_first())
    facts = facts.withColumns(
        {
            "_first": F.when(
                F.max(F.col("pickup_datetime").isNull().cast("int")).over(in_part) == 1, F.lit(None)
            ).otherwise(F.min("pickup_datetime").over(in_part)),
            "_rank": F.dense_rank().over(ordered),
        }
    )
    facts = facts.join(
        F.broadcast(candidates),
        (facts["_part"] == candidates["_part"]) & facts["_first"].eqNullSafe(candidates["_first"]),
        "left",
    ).drop(candidates["_part"], candidates["_first"])
    facts = facts.withColumn(
        "time_id",
        F.when(F.col("pickup_datetime").isNull(), F.lit(None)).otherwise(F.col("_first_id") + F.col("_rank") - 1).cast("int"),
    )
    facts = lookup_distance_key(facts, distance_dim)
    return facts.sortWithinPartitions("time_id", "trip_id").select(*FACT_COLUMNS)


def trip_report(fact: DataFrame, time_dim: DataFrame, distance_dim: DataFrame) -> DataFrame:
    """Trips, fares, mean duration and mean cost per mile by month, day type, time of day and distance band.

    Facts are first summed up by their keys, so that what meets the time
    dimension is at most a row for each pickup time and band, not every trip.
    Facts without a ``time_id`` have nulls in the time columns. Means leave nulls
    out; a NaN makes its sum or mean NaN.
    """
    banded = fact.join(distance_dim.select("distance_id", "distance_category"), "distance_id", "left")
    measures = {"total_fare": "fare_amount", "duration": "trip_duration_minutes", "cost": "cost_per_mile"}
    by_key = banded.groupBy("time_id", "distance_category").agg(
        F.count("*").alias("trips"),
        *[F.sum(c).alias(n) for n, c in measures.items()],
        *[F.count(c).alias(f"{n}_count") for n, c in measures.items()],
    )
    times = time_dim.select("time_id", "year", "month", "day_type", "time_of_day")
    mean = lambda n: F.try_divide(F.sum(n), F.sum(f"{n}_count"))
    return (
        by_key.join(times, "time_id", "left")
        .groupBy("year", "month", "day_type", "time_of_day", "distance_category")
        .agg(
            F.sum("trips").alias("trips"),
            F.sum("total_fare").alias("total_fare"),
            mean("duration").alias("avg_duration_minutes"),
            mean("cost").alias("avg_cost_per_mile"),
        )
    )
