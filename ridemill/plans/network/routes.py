"""Reports on routes: ordered pairs of pickup and dropoff location."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridemill.functions.clock import SECOND, trip_duration_seconds
from ridemill.functions.money import sum_or_zero
from ridemill.operators.frames import shared
from ridemill.operators.quantiles import exact_quantiles
from ridemill.operators.timeline import count_by_instant, count_events_in_ranges
from ridemill.operators.trips import count_per_service, has_route
from ridemill.operators.zones import join_zones
from ridemill.schemas import ROUTE_COLUMNS, TIME_COLUMNS
from ridemill.services import FHV, SERVICE_NAMES
from ridemill.sources.warehouse import read_trips, read_zones
from ridemill.sources.workspace import checkpoint

_ENDPOINTS = ("pickup", "dropoff")
_CHECKPOINT_INTERVAL = 10


def route_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trip count, exact duration percentiles, mean distance and mean fare per route.

    Percentiles cover only ``timed_trips``, those whose dropoff is after their pickup. Means cover
    only metered trips.
    """
    trips = shared(
        read_trips(spark, data_dir, [*ROUTE_COLUMNS, *TIME_COLUMNS, "distance", "fare"])
        .filter(has_route())
        .select(
            *ROUTE_COLUMNS,
            F.when(
                F.col("dropoff_time") > F.col("pickup_time"), trip_duration_seconds()
            ).alias("seconds"),
            "distance",
            "fare",
        )
    )
    route_aggregates = trips.groupBy(*ROUTE_COLUMNS).agg(
        F.count("*").alias("trips"),
        F.count("seconds").alias("timed_trips"),
        F.avg("distance").alias("mean_distance"),
        F.avg("fare").alias("mean_fare"),
    )
    duration_quantiles = exact_quantiles(
        trips,
        ROUTE_COLUMNS,
        "seconds",
        median_seconds=Fraction(1, 2),
        p90_seconds=Fraction(9, 10),
    )
    return route_aggregates.join(
        duration_quantiles, list(ROUTE_COLUMNS), "left"
    ).select(
        *ROUTE_COLUMNS,
        "trips",
        "timed_trips",
        "median_seconds",
        "p90_seconds",
        "mean_distance",
        "mean_fare",
    )


def borough_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rides per service for each borough pair, along with the total in the reverse direction.

    Includes only trips between known zones. ``share`` is the pair's fraction of all such trips from
    the pickup borough.
    """
    count_columns = (*SERVICE_NAMES, "rides")
    routes = read_trips(spark, data_dir, ROUTE_COLUMNS).groupBy(*ROUTE_COLUMNS)
    routes = routes.agg(*count_per_service(), F.count("*").alias("rides"))
    origin = F.col("pickup_borough")
    destination = F.col("dropoff_borough")
    bidirectional_rides = F.sum("rides").over(
        Window.partitionBy(F.sort_array(F.array(origin, destination)))
    )
    outbound_rides = F.when(origin.eqNullSafe(destination), 0).otherwise(F.col("rides"))
    return (
        join_zones(routes, read_zones(spark, data_dir), *_ENDPOINTS, how="inner")
        .groupBy(origin, destination)
        .agg(*(F.sum(name).alias(name) for name in count_columns))
        .withColumn(
            "share", F.col("rides") / F.sum("rides").over(Window.partitionBy(origin))
        )
        .withColumn("return_rides", bidirectional_rides - outbound_rides)
    )


def poolable_trips(
    spark: SparkSession, data_dir: str, max_gap_seconds: int = 300
) -> DataFrame:
    """Count poolable trips: those starting within ``max_gap_seconds`` of another on the same route.

    Pair counts are derived from running sums, without materialising the pairs.
    """
    max_gap = max_gap_seconds * SECOND
    trips = read_trips(spark, data_dir, [*ROUTE_COLUMNS, "pickup_time"])
    pickup_counts = count_by_instant(trips, ROUTE_COLUMNS, "pickup_time")
    range_counts = count_events_in_ranges(
        pickup_counts, ROUTE_COLUMNS, later=(1, max_gap), around=(-max_gap, max_gap)
    )
    return range_counts.groupBy(*ROUTE_COLUMNS).agg(
        F.sum("events").alias("trips"),
        F.sum(F.expr("events * (events - 1) div 2 + events * later")).alias("pairs"),
        sum_or_zero(F.when(F.col("around") > 1, F.col("events"))).alias("poolable"),
    )


def _with_allocation_rate(routes: DataFrame, endpoint: str) -> DataFrame:
    """Add the ratio of partially observed trips to estimated trips at each route's ``endpoint``."""
    estimated_total = F.sum("estimated").over(
        Window.partitionBy(f"{endpoint}_location_id")
    )
    return routes.withColumn(
        f"{endpoint}_rate", F.col(f"{endpoint}_only") / estimated_total
    )


def estimate_fhv_flows(
    spark: SparkSession, data_dir: str, passes: int = 20
) -> DataFrame:
    """Estimate for-hire trips per route by allocating trips with only one endpoint in a known zone.

    Uses expectation-maximisation: each iteration distributes a location's partially observed trips
    across its observed routes in proportion to their previous estimates. Trips are read once; the
    iterations operate on one row per route.
    """
    trips = read_trips(spark, data_dir, ROUTE_COLUMNS, [FHV])
    route_counts = trips.groupBy(*ROUTE_COLUMNS).agg(F.count("*").alias("observed"))
    routes = join_zones(route_counts, read_zones(spark, data_dir), *_ENDPOINTS)
    for endpoint, other_endpoint in (_ENDPOINTS, _ENDPOINTS[::-1]):
        partially_observed = F.when(
            F.isnull(f"{other_endpoint}_listed"), F.col("observed")
        ).otherwise(0)
        location_window = Window.partitionBy(f"{endpoint}_location_id")
        routes = routes.withColumn(
            f"{endpoint}_only", F.sum(partially_observed).over(location_window)
        )
    routes = routes.filter("pickup_listed AND dropoff_listed").selectExpr(
        *ROUTE_COLUMNS,
        "observed",
        "pickup_only",
        "dropoff_only",
        "double(observed) AS estimated",
    )
    for iteration in range(passes):
        if iteration % _CHECKPOINT_INTERVAL == 0:
            routes = checkpoint(routes)
        # Alternate the endpoint order to reuse the previous partitioning, halving shuffles and sorts.
        first, second = _ENDPOINTS if iteration % 2 else _ENDPOINTS[::-1]
        routes = _with_allocation_rate(
            _with_allocation_rate(routes, first), second
        ).withColumn(
            "estimated", F.expr("observed + estimated * (pickup_rate + dropoff_rate)")
        )
    return routes.select(*ROUTE_COLUMNS, "observed", "estimated")
