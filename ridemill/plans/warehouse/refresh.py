"""Build a warehouse from raw files: the service tables, zone table and combined table."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemill import schemas
from ridemill.operators.frames import union_all
from ridemill.operators.zones import parse_zone_lines
from ridemill.plans.warehouse.service_tables import load_service
from ridemill.plans.warehouse.zone_table import read_zone_file
from ridemill.services import DEFAULT_YEAR, SERVICES, Service
from ridemill.session import run_concurrently
from ridemill.sources.landing import build_bucket_glob
from ridemill.sources.raw import get_input_path
from ridemill.sources.tables import require_tables_absent, write_table
from ridemill.sources.warehouse import (
    TABLE_SCHEMAS,
    Warehouse,
    read_labelled_trips,
    read_zones,
)
from ridemill.sources.workspace import make_unique_path


def combine_service_tables(spark: SparkSession, warehouse: str) -> DataFrame:
    """Union the yellow, green and fhv tables into the warehouse's combined table.

    The table holds each trip's pickup time and three stored labels, and can be rebuilt after more
    files are loaded. Fails if it is already up to date or a service table's load is incomplete.
    """
    tables = Warehouse(spark, warehouse)
    if tables.is_combined():
        raise FileExistsError(f"table already exists: {tables.path('combined')}")
    trips_df = tables.trips().select(*schemas.COMBINED_SCHEMA.names)
    tables.versions("combined").write(trips_df, tables.committed_loads())
    combined_df = tables.read("combined")
    expected_count, written_count = run_concurrently(
        spark, [trips_df.count, combined_df.count]
    )
    if written_count != expected_count:
        raise RuntimeError(
            f"combined table has {written_count} rows, the service tables {expected_count}"
        )
    return combined_df


def build_warehouse(
    spark: SparkSession,
    source_paths: Mapping[Service, str],
    zones_df: DataFrame | None,
    target: str,
    year: int = DEFAULT_YEAR,
) -> Warehouse:
    """Load each service's source files, write the zones if given, and build the combined table.

    Fails without writing if any of the tables exists. The loads run concurrently, and the combined
    table is built only after all of them have succeeded.
    """
    warehouse = Warehouse(spark, target)
    require_tables_absent(spark, *map(warehouse.path, TABLE_SCHEMAS))
    load_actions = [
        partial(
            load_service,
            spark,
            service,
            source_path,
            warehouse.path(service.name),
            year,
        )
        for service, source_path in source_paths.items()
    ]
    if zones_df is not None:
        load_actions.append(partial(warehouse.versions("zones").write, zones_df, 0))
    run_concurrently(spark, load_actions)
    combine_service_tables(spark, target)
    return warehouse


def audit_warehouse(warehouse: Warehouse) -> DataFrame:
    """Return each table's row count, column count, and earliest and latest pickup time."""

    def get_table_stats(table_name: str) -> DataFrame:
        df = warehouse.read(table_name)
        pickup_col = (
            "pickup_time"
            if "pickup_time" in df.columns
            else F.lit(None).cast(schemas.TIMESTAMP_NTZ)
        )
        return df.agg(
            F.lit(table_name).alias("table_name"),
            F.count("*").alias("num_rows"),
            F.lit(len(df.columns)).alias("num_columns"),
            F.min(pickup_col).alias("first_pickup"),
            F.max(pickup_col).alias("last_pickup"),
        )

    return union_all(map(get_table_stats, TABLE_SCHEMAS))


def load_bucket(
    spark: SparkSession,
    bucket: str,
    zone_file: str,
    target: str,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Build a new warehouse from the files in a landing bucket and the zone CSV, and audit it.

    Each service is loaded from the objects with the prefix ``<service>/<year>``; non-Parquet
    objects are logged and recorded alongside its trips. Invalid lines in the zone file, including
    its header, are written to the ``invalid_lines`` table.
    """
    source_paths = {
        service: build_bucket_glob(bucket, service, year) for service in SERVICES
    }
    zones_df, invalid_df = parse_zone_lines(read_zone_file(spark, zone_file))
    warehouse = build_warehouse(spark, source_paths, zones_df, target, year)
    warehouse.versions("invalid_lines").write(invalid_df, 0)
    return audit_warehouse(warehouse)


def get_raw_table_paths(data_dir: str) -> dict[Service, str]:
    """Return the path of each service's raw table in ``data_dir``."""
    return {
        service: get_input_path(data_dir, service.raw_table) for service in SERVICES
    }


def refresh_warehouse(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Build a new warehouse from ``data_dir`` and audit its five tables.

    Returns each table's row count, column count and pickup time range, based on the written data.
    """
    target = target or make_unique_path(spark, "warehouse")
    zones_df = read_zones(spark, data_dir)
    return audit_warehouse(
        build_warehouse(spark, get_raw_table_paths(data_dir), zones_df, target, year)
    )


def build_combined_trips(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Load the three services and return the combined table that the question reports query.

    It has one row per trip, with the pickup time and the service-specific season, period and
    weekday labels. The service tables are also stored under ``target``.
    """
    target = target or make_unique_path(spark, "warehouse")
    return build_warehouse(
        spark, get_raw_table_paths(data_dir), None, target, year
    ).read("combined")


def get_or_create_combined_table(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Read the combined table if ``data_dir`` is a warehouse; otherwise build it from raw data.

    When building it, the wide service tables are not materialised, since nothing would read them.
    """
    warehouse = Warehouse(spark, data_dir)
    if warehouse.exists():
        return warehouse.read("combined")
    trips_df = read_labelled_trips(spark, data_dir, year)
    return write_table(
        trips_df.select(*schemas.COMBINED_SCHEMA.names),
        make_unique_path(spark, "combined"),
    )
