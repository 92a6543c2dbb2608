"""Dataset-level monitoring: daily volume outages and distribution drift between files."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridemill.operators.cleaning import normalise
from ridemill.plans.demand.by_calendar import count_daily_rides
from ridemill.services import DEFAULT_YEAR, Service
from ridemill.sources.raw import read_services

_BASELINE_RADIUS_WEEKS = 4
# A shortfall must exceed this many Poisson standard deviations to be significant.
_MIN_DEVIATIONS = 3
# Features used to measure drift. Amounts are binned on a log2 scale to keep cardinality low.
_FEATURES = {
    "pickup_hour": "hour(pickup_time)",
    "known_ends": "int(isnotnull(pickup_location_id)) + int(isnotnull(dropoff_location_id))",
}
_METER_FEATURES = {
    "vendor_id": "vendor_id",
    "rate_code_id": "rate_code_id",
    "payment_type": "payment_type",
    "distance_class": "floor(log2(distance))",
    "fare_class": "floor(log2(fare))",
    "congestion_charged": "signum(congestion_surcharge)",
}


def find_volume_outages(
    spark: SparkSession, data_dir: str, max_share: float = 0.5, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Find runs of days when a service's ride volume is far below baseline, suggesting data loss.

    A day is healthy if it reaches ``max_share`` of the annual median for its weekday. The baseline
    is the median of healthy days on the same weekday within four weeks either side, falling back
    to the annual median if a long outage leaves none. A run of days below ``max_share`` of the
    baseline is reported if its shortfall is statistically significant. Weekdays on which the
    service does not operate do not break a run.

    ``others_share`` is the other services' volume relative to their baseline on those days. A value
    near 1 suggests data loss; a much lower one suggests an event such as a storm or holiday.
    """

    def sum_other_services(name: str) -> Column:
        return F.sum(name).over(Window.partitionBy("pickup_date")) - F.col(name)

    rides = F.col("rides")
    weekday_window = Window.partitionBy("service", F.dayofweek("pickup_date"))
    baseline_window = weekday_window.orderBy("pickup_date").rowsBetween(
        -_BASELINE_RADIUS_WEEKS, _BASELINE_RADIUS_WEEKS
    )
    healthy_rides = F.when(rides >= max_share * F.col("typical"), rides)
    cumulative_window = Window.partitionBy("service").orderBy("pickup_date")
    return (
        count_daily_rides(spark, data_dir, year)
        .withColumn("typical", F.percentile(rides, 0.5).over(weekday_window))
        .withColumn(
            "usual",
            F.coalesce(
                F.percentile(healthy_rides, 0.5).over(baseline_window), "typical"
            ),
        )
        .withColumns(
            {
                "other_rides": sum_other_services("rides"),
                "other_usual": sum_other_services("usual"),
            }
        )
        .filter("usual > 0")
        .withColumn("is_short", rides < max_share * F.col("usual"))
        .withColumn("run", F.count_if(~F.col("is_short")).over(cumulative_window))
        .filter("is_short")
        .groupBy("service", "run")
        .agg(
            F.min("pickup_date").alias("first_date"),
            F.max("pickup_date").alias("last_date"),
            F.sum("rides").alias("rides"),
            F.sum("usual").alias("usual_rides"),
            F.try_divide(F.sum("other_rides"), F.sum("other_usual")).alias(
                "others_share"
            ),
        )
        .filter(f"usual_rides - rides > {_MIN_DEVIATIONS} * sqrt(usual_rides)")
        .drop("run")
    )


def _count_feature_values(raw: DataFrame, service: Service) -> DataFrame:
    features = _FEATURES | _METER_FEATURES if service.metered else _FEATURES
    feature_exprs = (
        f"try_cast({expr} AS BIGINT) AS {name}" for name, expr in features.items()
    )
    return (
        normalise(raw, service)
        .selectExpr("source_file", *feature_exprs)
        .unpivot("source_file", None, "trait", "value")
        .groupBy("source_file", "trait", "value")
        .agg(F.count("*").alias("rows"))
    )


def measure_file_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift between each raw file and the service's other files.

    For each feature (``trait``), such as vendor or fare bin, ``drift`` is the total variation
    distance: the share of the file's rows that would have to change to match the other files.
    ``excess_value`` is the file's most overrepresented value and ``excess_share`` is the difference
    in its share. Null counts as a value. A service with only one file produces no rows.
    """

    def sum_rows_by(*keys: str) -> Column:
        return F.sum("rows").over(Window.partitionBy("service", "trait", *keys))

    row_count = F.col("rows")
    file_total = sum_rows_by("source_file")
    excess = row_count / file_total - F.try_divide(
        sum_rows_by("value") - row_count, sum_rows_by() - file_total
    )
    return (
        read_services(spark, data_dir, _count_feature_values)
        .withColumn("excess", excess)
        .filter("excess IS NOT NULL")
        .groupBy("service", "source_file", "trait")
        .agg(
            F.sum("rows").alias("raw_rows"),
            F.sum(F.greatest("excess", F.lit(0.0))).alias("drift"),
            F.min_by("value", F.struct(-F.col("excess"), "value")).alias(
                "excess_value"
            ),
            F.max("excess").alias("excess_share"),
        )
    )
