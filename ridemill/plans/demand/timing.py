"""Reports that depend on the exact event-time order of trips: peaks, gaps and wait times."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemill.functions.clock import (
    DAY,
    HOUR,
    SECOND,
    is_before,
    floor_to,
    from_micros,
    in_year,
    midnight_micros,
    to_micros,
)
from ridemill.operators.frames import build_grid, explode_variants, repeat_rows
from ridemill.operators.timeline import (
    count_by_instant,
    count_events_in_ranges,
    daily_peaks,
    earliest_peak,
    asof_join_next,
    summarise_gaps,
)
from ridemill.operators.trips import explode_trip_ends
from ridemill.schemas import ROUTE_COLUMNS, TIME_COLUMNS
from ridemill.services import DEFAULT_YEAR, METERED_SERVICES, SERVICE_NAMES
from ridemill.sources.warehouse import read_trips

_PICKUP_COLUMNS = ["pickup_location_id", "pickup_time"]
_LOCATION_KEY = ["location_id"]


def _count_pickups_by_timestamp(trips: DataFrame) -> DataFrame:
    pickups = trips.withColumnRenamed("pickup_location_id", "location_id")
    return count_by_instant(pickups, _LOCATION_KEY, "pickup_time")


def peak_concurrent_trips(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Find the peak number of concurrent trips per service and day, a proxy for fleet size needed.

    A trip is active from pickup (inclusive) to dropoff (exclusive) and may span several days. Each
    trip produces two rows regardless of its duration: +1 at pickup and -1 at dropoff.
    """
    first_day = date(year, 1, 1)
    next_year = date(year + 1, 1, 1)
    start = midnight_micros(first_day)
    end = midnight_micros(next_year)
    changes = (
        read_trips(spark, data_dir, TIME_COLUMNS)
        .filter("dropoff_time > pickup_time")
        .filter(
            is_before("pickup_time", next_year) & ~is_before("dropoff_time", first_day)
        )
        .select(
            "service",
            explode_variants(
                {
                    "instant": F.greatest(to_micros("pickup_time"), F.lit(start)),
                    "change": F.lit(1),
                },
                {"instant": to_micros("dropoff_time"), "change": F.lit(-1)},
            ),
        )
        .filter(F.col("instant") < end)
    )
    day_boundaries = build_grid(
        spark,
        service=F.lit(list(SERVICE_NAMES)),
        instant=F.sequence(F.lit(start), F.lit(end - DAY), F.lit(DAY)),
    ).withColumn("change", F.lit(0))
    return daily_peaks(changes.unionByName(day_boundaries), ["service"]).select(
        "service",
        F.to_date(from_micros(F.col("day"))).alias("trip_date"),
        "peak",
        from_micros(F.col("instant")).alias("peak_time"),
    )


def zone_pickup_gaps(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Measure gaps between pickups per location, to detect underserved areas and missing data.

    A gap is the interval between consecutive distinct pickup times in the year, across all
    services. If several gaps tie for longest, ``longest_from`` is the start of the earliest.
    """
    trips = read_trips(spark, data_dir, _PICKUP_COLUMNS).filter(
        in_year("pickup_time", year)
    )
    return summarise_gaps(_count_pickups_by_timestamp(trips), _LOCATION_KEY).select(
        "location_id",
        F.col("events").alias("pickups"),
        "gaps",
        "gaps_over_hour",
        (F.col("longest.height") / SECOND).alias("longest_seconds"),
        from_micros(F.col("longest.instant")).alias("longest_from"),
    )


def wait_for_next_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each metered dropoff, find the service's next pickup at that location and the wait time.

    This is a proxy for vehicle idle time between fares. The pickup must be strictly later, with no
    upper bound; ``next_pickup_time`` and ``wait_seconds`` are null if there is none.
    """
    trips = read_trips(
        spark, data_dir, [*TIME_COLUMNS, *ROUTE_COLUMNS], METERED_SERVICES
    )
    trip_ends = explode_trip_ends(trips).withColumn("instant", to_micros("time"))
    wait_times = asof_join_next(
        trip_ends, ["service", "location_id"], "is_pickup"
    ).select(
        "service",
        "location_id",
        from_micros(F.col("instant")).alias("dropoff_time"),
        from_micros(F.col("next_instant")).alias("next_pickup_time"),
        ((F.col("next_instant") - F.col("instant")) / SECOND).alias("wait_seconds"),
        "events",
    )
    return repeat_rows(wait_times, "events")


def busiest_hour_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each location's busiest 60-minute sliding window and its peak clock-hour count.

    Windows can start at any pickup. Clock-hour buckets split a spike that crosses an hour boundary,
    so ``clock_hour_pickups`` can be well below ``pickups``. Ties go to the earliest window.
    """
    instants = _count_pickups_by_timestamp(read_trips(spark, data_dir, _PICKUP_COLUMNS))
    rolling_counts = count_events_in_ranges(
        instants, _LOCATION_KEY, pickups=(0, HOUR - 1)
    )
    hourly_stats = rolling_counts.groupBy(
        "location_id", floor_to(F.col("instant"), HOUR)
    ).agg(
        F.max(earliest_peak(F.col("pickups"), F.col("instant"))).alias("busiest"),
        F.sum("events").alias("events"),
    )
    return hourly_stats.groupBy("location_id").agg(
        from_micros(F.max("busiest")["instant"]).alias("window_start"),
        F.max("busiest")["height"].alias("pickups"),
        F.max("events").alias("clock_hour_pickups"),
    )
