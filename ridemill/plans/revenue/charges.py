"""Charge-level checks: reconciliation of totals, reversals and fare outliers."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemill.functions.money import (
    CHARGES,
    to_cents,
    from_cents,
    sum_or_zero,
    unexplained_cents,
    to_rounded_cents,
)
from ridemill.operators.cleaning import normalise
from ridemill.operators.frames import broadcast_if_small
from ridemill.operators.quantiles import exact_quantiles
from ridemill.operators.repeats import deduplicate_records
from ridemill.schemas import ROUTE_COLUMNS, TIME_COLUMNS
from ridemill.services import METERED_SERVICES, Service
from ridemill.sources.raw import read_services
from ridemill.sources.warehouse import read_raw_trips, read_trips
from ridemill.sources.workspace import checkpoint, stage

# Non-monetary columns on which a reversal matches the original charge.
_TRIP_KEY = ("vendor_id", *TIME_COLUMNS, *ROUTE_COLUMNS, "distance")


def reconcile_fare_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile trip totals with the sum of their charges, to the cent, for each vendor.

    A trip is ``overpaid`` if its total exceeds its charges and ``underpaid`` if it is lower;
    ``absolute_gap`` is the sum of the absolute differences.
    """
    charge_columns = (*CHARGES, "ehail_fee")
    gap = F.col("gap")
    return (
        read_raw_trips(
            spark,
            data_dir,
            ["vendor_id", "total_amount", *charge_columns],
            METERED_SERVICES,
        )
        .withColumn("gap", unexplained_cents(*charge_columns))
        .groupBy("service", "vendor_id")
        .agg(
            F.count("*").alias("trips"),
            F.count_if(gap.isNull()).alias("no_total"),
            F.count_if(gap == 0).alias("balanced"),
            F.count_if(gap > 0).alias("overpaid"),
            F.count_if(gap < 0).alias("underpaid"),
            from_cents(sum_or_zero(F.abs(gap))).alias("absolute_gap"),
        )
    )


def _get_charges_and_reversals(raw: DataFrame, service: Service) -> DataFrame:
    records_df = normalise(raw, service).filter("distance > 0 AND fare != 0")
    return deduplicate_records(records_df, [*_TRIP_KEY, "fare", "total_amount"])


def paid_net_of_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per location net of reversals, since the loads keep the original charges.

    A reversal is a copy of a trip with negated amounts. Normalising the sign groups it with the
    charges that it may cancel, so they can be netted by count without pairwise matching.
    """
    sign = F.signum("fare")
    charge_counts_df = (
        read_services(spark, data_dir, _get_charges_and_reversals, METERED_SERVICES)
        .withColumns({"amount": sign * F.col("total_amount"), "price": F.abs("fare")})
        .groupBy("service", *_TRIP_KEY, "price", "amount")
        .agg(
            F.count_if(sign > 0).alias("charges"),
            F.count_if(sign < 0).alias("reversals"),
        )
    )
    charge_count = F.col("charges")
    cancelled_count = F.least("charges", "reversals")
    return charge_counts_df.groupBy(
        F.col("pickup_location_id").alias("location_id")
    ).agg(
        F.sum(charge_count).alias("charges"),
        F.sum(cancelled_count).alias("cancelled"),
        F.sum(F.col("reversals") - cancelled_count).alias("open_reversals"),
        from_cents(sum_or_zero(charge_count * to_cents("amount"))).alias("gross_paid"),
        from_cents(
            sum_or_zero((charge_count - cancelled_count) * to_cents("amount"))
        ).alias("net_paid"),
    )


def route_fare_outliers(
    spark: SparkSession, data_dir: str, min_trips: int = 5, spreads: int = 3
) -> DataFrame:
    """Find trips whose fare is an outlier for their route, using the interquartile range (IQR).

    An outlier is more than ``spreads`` times the IQR below Q1 or above Q3, using exact quartiles
    and comparing in whole cents. Routes with fewer than ``min_trips`` trips are skipped.
    """
    trips_df = stage(
        read_trips(
            spark, data_dir, ["pickup_time", *ROUTE_COLUMNS, "fare"], METERED_SERVICES
        ),
        "fares",
    )
    quartiles_df = exact_quantiles(
        trips_df, ROUTE_COLUMNS, "fare", q1=Fraction(1, 4), q3=Fraction(3, 4)
    )
    routes_df = checkpoint(quartiles_df.filter(F.col("size") >= min_trips))
    fare, q1, q3 = (to_rounded_cents(F.col(name)) for name in ("fare", "q1", "q3"))
    iqr_margin = spreads * (q3 - q1)
    side = F.when(fare < q1 - iqr_margin, "low").when(fare > q3 + iqr_margin, "high")
    return (
        trips_df.join(
            broadcast_if_small(routes_df, routes_df.count()), list(ROUTE_COLUMNS)
        )
        .select(*trips_df.columns, "q1", "q3", side.alias("side"))
        .filter("side IS NOT NULL")
    )
