"""Read raw trip records.

A *data directory* holds one Parquet table per input dataset, such as ``yellow_trips.parquet``. Each
trip table combines rows from many delivered files, identified by its ``source_file`` column. This
module reads those tables with their declared schemas; ``landing`` infers schemas from the files.
"""

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ridemill import schemas
from ridemill.operators.frames import union_all
from ridemill.services import SERVICES, Service
from ridemill.session import run_concurrently
from ridemill.sources.files import join_path
from ridemill.sources.tables import read_table, require_tables_absent


def get_input_path(data_dir: str, table: str) -> str:
    """Return a table's path in a data directory. It may be a single file or a directory."""
    return join_path(data_dir, f"{table}.parquet")


def read_raw(spark: SparkSession, data_dir: str, service: Service) -> DataFrame:
    """Read a service's raw table exactly as delivered."""
    return read_table(
        spark, get_input_path(data_dir, service.raw_table), service.raw_schema
    )


def read_services(
    spark: SparkSession,
    data_dir: str,
    transform: Callable[[DataFrame, Service], DataFrame],
    services: Iterable[Service] = SERVICES,
) -> DataFrame:
    """Apply ``transform`` to each service's raw table and union them with a ``service`` column."""
    return union_all(
        transform(read_raw(spark, data_dir, service), service).selectExpr(
            f"'{service.name}' AS service", "*"
        )
        for service in services
    )


def write_per_service(
    spark: SparkSession,
    data_dir: str,
    target: str,
    write: Callable[[DataFrame, Service, str], DataFrame],
    services: Iterable[Service] = SERVICES,
) -> DataFrame:
    """Run ``write(raw_df, service, output_dir)`` concurrently per service and union the results."""
    output_dirs = {service: join_path(target, service.name) for service in services}
    require_tables_absent(spark, *output_dirs.values())

    def write_service(service: Service) -> DataFrame:
        result_df = write(
            read_raw(spark, data_dir, service), service, output_dirs[service]
        )
        return result_df.selectExpr(f"'{service.name}' AS service", "*")

    return union_all(
        run_concurrently(
            spark, (partial(write_service, service) for service in output_dirs)
        )
    )


def read_resent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read redelivered yellow trip files, with the ``delivered_at`` of each delivery."""
    return read_table(
        spark,
        get_input_path(data_dir, "yellow_resent"),
        schemas.RAW_YELLOW_RESENT_SCHEMA,
    )


def read_bucket_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the name and first arrival time of each object in the landing bucket."""
    return read_table(
        spark, get_input_path(data_dir, "bucket_files"), schemas.BUCKET_LISTING_SCHEMA
    )
