"""Audits with one row per delivered file."""

import logging
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridemill.functions.clock import MINUTE, in_year, to_micros, trip_duration_seconds
from ridemill.functions.conversion import quoted
from ridemill.functions.money import sum_or_zero
from ridemill.operators.cleaning import is_valid_trip, normalise
from ridemill.operators.frames import broadcast_if_small, literal_frame, union_all
from ridemill.operators.repeats import count_copies, digest_records, deduplicate_records
from ridemill.operators.sampling import sample_bottom_k
from ridemill.schemas import SOURCE_FILE_SCHEMA, INT, STRING, TIME_COLUMNS, build_schema
from ridemill.services import DEFAULT_YEAR, METERED_SERVICES, SERVICES, Service
from ridemill.session import run_concurrently
from ridemill.sources.landing import list_objects, open_objects, read_delivered_files
from ridemill.sources.raw import get_input_path, read_bucket_listing, read_services
from ridemill.sources.tables import read_table, write_table
from ridemill.sources.warehouse import read_raw_trips
from ridemill.sources.workspace import checkpoint, make_unique_path

log = logging.getLogger(__name__)

PREVIEW_SCHEMA = build_schema(
    service=STRING, source_file=STRING, column_names=STRING, position=INT, record=STRING
)
PREVIEW_ROWS = 5
_FILE_MONTH_PATTERN = r"\d{4}-(0[1-9]|1[0-2])"


def format_preview(rows: DataFrame, service: Service) -> DataFrame:
    """Convert delivered rows, numbered by ``_position``, to ``PREVIEW_SCHEMA``."""
    columns = rows.drop("source_file", "_position").columns
    return rows.select(
        F.lit(service.name),
        "source_file",
        F.lit(", ".join(columns)),
        "_position",
        F.to_json(F.struct(*map(quoted, columns)), {"ignoreNullFields": "false"}),
    ).toDF(*PREVIEW_SCHEMA.names)


def preview_raw_files(
    spark: SparkSession, data_dir: str, rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return each raw file's original column names and a random sample of its records as JSON."""

    def preview_group(group_df: DataFrame, service: Service) -> DataFrame:
        counts_df = checkpoint(
            group_df.groupBy("source_file").agg(F.count("*").alias("raw_rows"))
        )
        nested_df = group_df.select(
            "source_file", F.struct("*").alias("row"), F.rand(0).alias("lot")
        )
        joined_df = nested_df.join(
            broadcast_if_small(counts_df, counts_df.count()), "source_file"
        )
        sample_df = sample_bottom_k(
            joined_df, SOURCE_FILE_SCHEMA.names, "raw_rows", rows
        )
        return format_preview(
            sample_df.selectExpr("row.*", "position AS _position"), service
        )

    def preview_service(service: Service) -> list[DataFrame]:
        objects = list_objects(
            spark, get_input_path(data_dir, service.raw_table), service
        )
        return [
            preview_group(group_df, service)
            for group_df in open_objects(spark, objects).kinds
        ]

    service_previews = run_concurrently(
        spark, (partial(preview_service, service) for service in SERVICES)
    )
    return union_all(
        [literal_frame(spark, [], PREVIEW_SCHEMA), *chain(*service_previews)]
    )


def log_previews(previews_df: DataFrame) -> None:
    """Log each file's column names and preview records."""
    if log.isEnabledFor(logging.INFO):
        for row in previews_df.orderBy(
            "service", "source_file", "position"
        ).toLocalIterator():
            if row.position == 1:
                log.info("%s has the columns %s", row.source_file, row.column_names)
            log.info("  %s", row.record)


def audit_load_by_file(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Break down each file's raw row count into duplicate, filtered and loaded rows.

    ``table_rows`` is the running total of rows loaded into the service table, in file name order.
    Each file's column names and preview records are logged and written to ``target``.
    """
    target = target or make_unique_path(spark, "previews")
    log_previews(write_table(preview_raw_files(spark, data_dir), target))

    def audit_service(service: Service) -> DataFrame:
        group_dfs = read_delivered_files(
            spark, get_input_path(data_dir, service.raw_table), service
        ).kinds
        flagged_dfs = (
            normalise(raw, service).withColumn("is_trip", is_valid_trip(service))
            for raw in group_dfs
        )
        digests_df = union_all(
            digest_records(df, ["source_file", "is_trip"]) for df in flagged_dfs
        )
        return (
            count_copies(digests_df)
            .groupBy(F.lit(service.name).alias("service"), "source_file")
            .agg(
                F.sum("copies").alias("raw_rows"),
                F.sum(F.col("copies") - 1).alias("repeated_rows"),
                F.count_if(~F.col("is_trip")).alias("filtered_rows"),
                F.count_if("is_trip").alias("loaded_rows"),
                F.lit(len(service.table_schema)).alias("table_columns"),
            )
        )

    cumulative_window = Window.partitionBy("service").orderBy("source_file")
    return union_all(map(audit_service, SERVICES)).select(
        "service",
        "source_file",
        "raw_rows",
        "repeated_rows",
        "filtered_rows",
        "loaded_rows",
        F.sum("loaded_rows").over(cumulative_window).alias("table_rows"),
        "table_columns",
    )


def audit_trip_times(
    spark: SparkSession, data_dir: str, max_hours: int = 6, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Count each file's trips with suspect timestamps. The loads do not filter these out.

    Checks for a missing timestamp, a duration that is non-positive or exceeds ``max_hours``, a
    pickup outside ``year``, and both timestamps being truncated to the minute.
    A trip is counted under every check that it fails.
    """
    duration_seconds = trip_duration_seconds()
    pickup_is_truncated, dropoff_is_truncated = (
        to_micros(column) % MINUTE == 0 for column in TIME_COLUMNS
    )
    anomaly_conditions = {
        "missing_time": duration_seconds.isNull(),
        "no_duration": duration_seconds <= 0,
        "too_long": duration_seconds > max_hours * 3600,
        "other_year": ~in_year("pickup_time", year),
        "whole_minutes": pickup_is_truncated & dropoff_is_truncated,
    }
    count_exprs = (
        F.count_if(condition).alias(name)
        for name, condition in anomaly_conditions.items()
    )
    return (
        read_raw_trips(spark, data_dir, ["source_file", *TIME_COLUMNS])
        .groupBy("service", "source_file")
        .agg(F.count("*").alias("trips"), *count_exprs)
    )


def reconcile_bucket_listing(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Reconcile the objects listed under the year's prefixes with the raw tables' source files.

    ``status`` is ``ok``, ``no_rows`` (an expected object that produced no rows) or ``unexpected``.
    """
    tables = [*(service.raw_table for service in SERVICES), "yellow_retyped"]
    file_counts_df = (
        union_all(
            read_table(spark, get_input_path(data_dir, name), SOURCE_FILE_SCHEMA)
            for name in tables
        )
        .groupBy("source_file")
        .agg(F.count("*").alias("raw_rows"))
    )
    prefixes = "|".join(service.prefix(year) for service in SERVICES)
    is_expected = F.isnotnull("arrived_at") & F.col("source_file").rlike(
        rf"\A({prefixes})"
    )
    has_rows = F.col("raw_rows") > 0
    status = (
        F.when(~is_expected, "unexpected").when(has_rows, "ok").otherwise("no_rows")
    )
    return (
        read_bucket_listing(spark, data_dir)
        .join(file_counts_df, "source_file", "full")
        .fillna(0, ["raw_rows"])
        .filter(is_expected | has_rows)
        .withColumn("status", status)
    )


def late_rows_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's rows dated before, in and after its month, and report the maximum delay.

    The month is parsed from the file name. Delay is measured from pickup to file arrival.
    """
    daily_counts_df = (
        read_services(spark, data_dir, normalise)
        .groupBy(
            "service", "source_file", F.to_date("pickup_time").alias("pickup_date")
        )
        .agg(F.count("*").alias("rows"))
    )
    file_month = F.concat(
        F.regexp_extract("source_file", _FILE_MONTH_PATTERN, 0), F.lit("-01")
    )
    offset = F.datediff(F.trunc("pickup_date", "month"), "file_month")
    conditions = {
        "earlier": offset < 0,
        "in_month": offset == 0,
        "later": offset > 0,
        "undated": offset.isNull(),
    }
    count_exprs = (
        sum_or_zero(F.when(condition, F.col("rows"))).alias(name)
        for name, condition in conditions.items()
    )
    file_counts_df = (
        daily_counts_df.withColumn("file_month", file_month.try_cast("date"))
        .groupBy("service", "source_file", "file_month")
        .agg(*count_exprs, F.min("pickup_date").alias("first_date"))
    )
    return file_counts_df.join(
        read_bucket_listing(spark, data_dir), "source_file", "left"
    ).select(
        "service",
        "source_file",
        "file_month",
        *conditions,
        F.datediff(F.to_date("arrived_at"), "first_date").alias("max_delay_days"),
    )


def rate_code_fill_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mode used to impute each file's null rate codes, its frequency and its impact.

    ``fill_code_rows`` counts the file's distinct rows that already have the code, and
    ``tied_codes`` exceeds 1 if several codes tie for the mode. ``filled_trips`` counts the imputed
    rows that the load keeps.
    """

    def count_rate_codes(raw: DataFrame, service: Service) -> DataFrame:
        records_df = normalise(raw, service).withColumn(
            "is_trip", is_valid_trip(service)
        )
        return (
            deduplicate_records(records_df, ["source_file", "rate_code_id", "is_trip"])
            .groupBy("source_file", "rate_code_id")
            .agg(F.count("*").alias("rows"), F.count_if("is_trip").alias("trips"))
        )

    is_missing = F.isnull("rate_code_id")
    code_frequency = F.when(~is_missing, F.col("rows"))
    is_mode = code_frequency == F.col("most_rows")
    fill_code = F.min(F.when(is_mode, F.col("rate_code_id")))
    file_window = Window.partitionBy("service", "source_file")
    return (
        read_services(spark, data_dir, count_rate_codes, METERED_SERVICES)
        .withColumn("most_rows", F.max(code_frequency).over(file_window))
        .groupBy("service", "source_file")
        .agg(
            F.sum("rows").alias("distinct_rows"),
            sum_or_zero(F.when(is_missing, F.col("rows"))).alias("missing_codes"),
            fill_code.cast("long").alias("fill_code"),
            F.coalesce(F.max("most_rows"), F.lit(0)).alias("fill_code_rows"),
            F.count_if(is_mode).alias("tied_codes"),
            sum_or_zero(
                F.when(is_missing & F.isnotnull("most_rows"), F.col("trips"))
            ).alias("filled_trips"),
        )
    )
