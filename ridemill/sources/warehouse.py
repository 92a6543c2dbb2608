"""Warehouse layout and readers for the trip and zone data used by reports.

Most reports accept either a data directory or a fully loaded warehouse. With a data directory, they
must first read every column and shuffle every record to deduplicate. A warehouse is already
deduplicated, so reports scan only the columns they need. At scale, it is cheaper to load once and
report from the warehouse.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ridemill import schemas
from ridemill.functions.labels import stored_labels
from ridemill.operators.cleaning import trip_records
from ridemill.operators.frames import union_all
from ridemill.operators.repeats import deduplicate_records
from ridemill.services import (
    DEFAULT_YEAR,
    SERVICES,
    SERVICE_NAMES,
    Service,
    get_service,
)
from ridemill.sources.files import join_path
from ridemill.sources.raw import get_input_path, read_services
from ridemill.sources.tables import broadcast_if_stored_small, read_table
from ridemill.sources.tracked import TrackedTable
from ridemill.sources.versioned import VersionedTable

TABLE_SCHEMAS = {
    **{service.name: service.table_schema for service in SERVICES},
    "combined": schemas.COMBINED_SCHEMA,
    "zones": schemas.ZONES_SCHEMA,
}


@dataclass(frozen=True)
class Warehouse:
    """A directory with one subdirectory per table in ``TABLE_SCHEMAS``.

    The combined table is versioned by the number of service loads it includes. Once another load is
    committed, readers derive it from the service tables until it is materialized again, so reads
    are never stale.
    """

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return the path of a table."""
        return join_path(self.folder, table)

    def service_table(self, service: Service, year: int = DEFAULT_YEAR) -> TrackedTable:
        """Return a service's table. ``year`` is only used when loading."""
        return TrackedTable(self.spark, self.path(service.name), service, year)

    def service_tables(self, year: int = DEFAULT_YEAR) -> list[TrackedTable]:
        """Return the tables of all services."""
        return [self.service_table(service, year) for service in SERVICES]

    def versions(self, table: str) -> VersionedTable:
        """Return a versioned table: ``combined``, ``zones`` or the zone file's ``invalid_lines``."""
        schema = (
            schemas.TEXT_LINES_SCHEMA
            if table == "invalid_lines"
            else TABLE_SCHEMAS[table]
        )
        return VersionedTable(self.spark, self.path(table), schema)

    def exists(self) -> bool:
        """Return whether this is a warehouse, even if incomplete, rather than a data directory."""
        return any(table.exists() for table in self.service_tables())

    def committed_loads(self) -> int:
        """Count the committed loads across all service tables."""
        return sum(len(table.loads()) for table in self.service_tables())

    def is_combined(self) -> bool:
        """Return whether the materialized combined table includes every committed load."""
        return self.versions("combined").next_version() > self.committed_loads()

    def read(self, table: str) -> DataFrame:
        """Read a table with its declared schema, raising ``FileNotFoundError`` if never loaded."""
        columns = TABLE_SCHEMAS[table].names
        if table in SERVICE_NAMES:
            return self.service_table(get_service(table)).read().select(*columns)
        if table == "combined" and not self.is_combined():
            return self.trips().select(*columns)
        if not self.versions(table).next_version():
            raise FileNotFoundError(f"no {table} were loaded into {self.folder}")
        return self.versions(table).latest()

    def trips(self, services: Iterable[Service] = SERVICES) -> DataFrame:
        """Union the service tables, adding a ``service`` column."""
        return union_all(
            self.read(service.name).selectExpr(f"'{service.name}' AS service", "*")
            for service in services
        )

    def create_views(self) -> None:
        """Register each table as a temporary view with the same name."""
        for table in TABLE_SCHEMAS:
            self.read(table).createOrReplaceTempView(table)


def read_raw_trips(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str],
    services: Iterable[Service] = SERVICES,
) -> DataFrame:
    """Read deduplicated trips from a data directory, with ``service`` and the raw ``columns``.

    A column that a service does not report is null for its trips.
    """

    def deduplicate_trips(raw_df: DataFrame, service: Service) -> DataFrame:
        return deduplicate_records(trip_records(raw_df, service), columns)

    return read_services(spark, data_dir, deduplicate_trips, services)


def read_trips(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str],
    services: Iterable[Service] = SERVICES,
) -> DataFrame:
    """Like ``read_raw_trips``, but read the service tables if ``data_dir`` is a warehouse.

    In that case, columns that the service tables do not store are omitted.
    """
    warehouse = Warehouse(spark, data_dir)
    if warehouse.exists():
        trips_df = warehouse.trips(services)
        return trips_df.select(
            "service", *(name for name in columns if name in trips_df.columns)
        )
    return read_raw_trips(spark, data_dir, columns, services)


def read_labelled_trips(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Read each trip's ``service``, its timestamps and the labels assigned at load time."""
    warehouse = Warehouse(spark, data_dir)
    if warehouse.exists():
        return warehouse.trips().select(
            "service", *schemas.TIME_COLUMNS, *schemas.LABELS_SCHEMA.names
        )

    def label_trips(raw_df: DataFrame, service: Service) -> DataFrame:
        trips_df = deduplicate_records(
            trip_records(raw_df, service), schemas.TIME_COLUMNS
        )
        return trips_df.withColumns(stored_labels(service.labels, year))

    return read_services(spark, data_dir, label_trips)


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the zone table from a warehouse or data directory."""
    warehouse = Warehouse(spark, data_dir)
    if warehouse.exists():
        return warehouse.read("zones")
    return read_table(
        spark, get_input_path(data_dir, "zone_lookup"), schemas.ZONES_SCHEMA
    )


def read_zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the zone table for trip-level joins, with a broadcast hint if it is small on disk."""
    zone_paths = Warehouse(spark, data_dir).path("zones"), get_input_path(
        data_dir, "zone_lookup"
    )
    return broadcast_if_stored_small(read_zones(spark, data_dir), *zone_paths)
