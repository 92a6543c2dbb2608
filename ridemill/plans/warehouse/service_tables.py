"""Load a service's raw files into its warehouse table."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ridemill.schemas import DELIVERY_SCHEMA
from ridemill.services import DEFAULT_YEAR, FHV, GREEN, YELLOW, Service, get_service
from ridemill.sources.landing import read_delivered_files
from ridemill.sources.raw import get_input_path
from ridemill.sources.tables import save_rows
from ridemill.sources.tracked import TrackedTable
from ridemill.sources.workspace import make_unique_path

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Row and column counts of a table after a load."""

    table: str
    rows: int
    columns: int


def load_service(
    spark: SparkSession,
    service: Service,
    source: str,
    target: str,
    year: int = DEFAULT_YEAR,
) -> LoadReport:
    """Create the service's table at ``target`` and append the cleaned files found at ``source``.

    Fails before writing if the table exists, or a file is corrupt or lacks a required column. All
    files are committed atomically: if a value cannot be cast to its declared type, the table stays
    unreadable. Non-Parquet objects are logged and recorded alongside the trips.
    """
    landing = read_delivered_files(spark, source, service)
    table = TrackedTable(spark, target, service, year)
    table.create()
    deliveries = table.pending(*landing.kinds, stamps=landing.stamps)
    load_id = table.write(deliveries, *landing.kinds)
    if landing.unreadable:
        save_rows(landing.unreadable_objects(spark), table.part(load_id, "unreadable"))
    table.commit(load_id, deliveries)
    loaded_df = table.read().drop(*DELIVERY_SCHEMA.names)
    report = LoadReport(target, loaded_df.count(), len(loaded_df.columns))
    log.info(
        "table %s has %d rows and %d columns", report.table, report.rows, report.columns
    )
    return report


def load_service_files(
    spark: SparkSession,
    service: str,
    source: str,
    target: str,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Load Parquet files from a path or glob pattern into a new yellow, green or fhv table."""
    service_config = get_service(service)
    load_service(spark, service_config, source, target, year)
    return (
        TrackedTable(spark, target, service_config).read().drop(*DELIVERY_SCHEMA.names)
    )


def _load_from_data_folder(
    spark: SparkSession, service: Service, data_dir: str, target: str | None, year: int
) -> DataFrame:
    source = get_input_path(data_dir, service.raw_table)
    target = target or make_unique_path(spark, service.name)
    return load_service_files(spark, service.name, source, target, year)


def load_yellow_trips(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Clean each yellow file, add labels, and load the trips into a new 22-column table.

    Fails if ``target`` exists. Logs the row and column counts and returns the loaded rows.
    """
    return _load_from_data_folder(spark, YELLOW, data_dir, target, year)


def load_green_trips(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Clean each green file, add labels, and load the trips into a new 22-column table.

    ``ehail_fee`` and ``trip_type`` are part of the deduplication key but are not stored.
    """
    return _load_from_data_folder(spark, GREEN, data_dir, target, year)


def load_fhv_trips(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Deduplicate the for-hire trips, add fhv labels, and load them into a new 8-column table.

    The base number columns are part of the deduplication key but are not stored. No other rows
    are dropped, since for-hire records have no distance or fare to validate.
    """
    return _load_from_data_folder(spark, FHV, data_dir, target, year)
