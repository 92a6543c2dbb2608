"""Anomaly detection for metered trips, based on deviation from their peer groups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemill.functions.clock import trip_duration_seconds
from ridemill.functions.labels import day_period
from ridemill.functions.money import CHARGES, from_cents, unexplained_cents
from ridemill.operators.deviations import Signal, add_deviations
from ridemill.operators.zones import join_zones
from ridemill.schemas import ROUTE_COLUMNS, TIME_COLUMNS
from ridemill.services import METERED_SERVICES
from ridemill.sources.warehouse import read_trips, read_zone_lookup
from ridemill.sources.workspace import stage

# Anomaly signals. Values are compared on a log scale, so that twice and half the typical value
# are equally anomalous. Peer groups are listed from most to least specific.
SIGNALS = {
    "distance": Signal(
        value="ln(distance + 0.5)",
        peers=(ROUTE_COLUMNS, ("pickup_borough", "dropoff_borough")),
        min_spread=0.25,
    ),
    "duration": Signal(
        value="ln(if(seconds < 0, 0, seconds) + 30)",
        peers=(("length", "period"), ("period",)),
        min_spread=0.25,
    ),
    "fare": Signal(
        value="ln(fare)",
        peers=(("length", "rate_code_id"), ("length",)),
        min_spread=0.15,
    ),
    "tip": Signal(
        value="asinh(tip / fare)", peers=(("payment_type",),), min_spread=0.15
    ),
    "total": Signal(
        value="asinh(unexplained / fare)", peers=(("service",),), min_spread=0.15
    ),
}
_OUTPUT_COLUMNS = (
    "vendor_id",
    *TIME_COLUMNS,
    *ROUTE_COLUMNS,
    "rate_code_id",
    "payment_type",
    "distance",
    "total_amount",
)
# ehail_fee exists only in the raw green taxi files; it is not stored in the warehouse.
_CHARGE_COLUMNS = (*CHARGES, "ehail_fee")


def detect_anomalous_trips(
    spark: SparkSession, data_dir: str, threshold: float = 6.0
) -> DataFrame:
    """Compute an anomaly score for each metered trip to flag faulty meters or overcharging.

    Computes five robust z-scores within peer groups: distance given the route, duration and fare
    given the distance, tip relative to fare, and the part of the total not covered by itemised
    charges. ``anomaly_score`` is their Euclidean norm, so several small deviations accumulate;
    ``main_reason`` names the largest, and ``needs_review`` is true above ``threshold``. A deviation
    that cannot be computed is null and does not contribute to the score.
    """
    trips = read_trips(
        spark, data_dir, [*_OUTPUT_COLUMNS, *_CHARGE_COLUMNS], METERED_SERVICES
    )
    charge_columns = (name for name in _CHARGE_COLUMNS if name in trips.columns)
    unexplained_amount = from_cents(unexplained_cents(*charge_columns)).alias(
        "unexplained"
    )
    trips = trips.withColumn("rate_code_id", F.col("rate_code_id").try_cast("long"))
    trips = stage(
        trips.select("service", *_OUTPUT_COLUMNS, "fare", "tip", unexplained_amount),
        "metered-trips",
    )
    zones = read_zone_lookup(spark, data_dir)
    enriched_trips = join_zones(trips, zones, "pickup", "dropoff").withColumns(
        {
            "seconds": trip_duration_seconds(),
            "period": day_period("pickup_time"),
            "length": F.expr("rint(2 * log2(distance))"),
        }
    )
    deviation_columns = {name: f"{name}_deviation" for name in SIGNALS}
    abs_deviations = {
        name: F.coalesce(F.abs(column), F.lit(0.0))
        for name, column in deviation_columns.items()
    }
    score = F.sqrt(sum(deviation * deviation for deviation in abs_deviations.values()))
    max_deviation = F.greatest(*abs_deviations.values())
    reason = F.coalesce(
        *(
            F.when(deviation == max_deviation, name)
            for name, deviation in abs_deviations.items()
        )
    )
    return add_deviations(enriched_trips, SIGNALS).select(
        *trips.columns,
        *deviation_columns.values(),
        score.alias("anomaly_score"),
        reason.alias("main_reason"),
        (score > threshold).alias("needs_review"),
    )
