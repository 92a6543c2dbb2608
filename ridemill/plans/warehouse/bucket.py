"""Incrementally load a warehouse's service tables from a landing bucket."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemill.operators.frames import literal_frame, union_all
from ridemill.plans.warehouse.restart import file_totals
from ridemill.schemas import SOURCE_FILE_SCHEMA, STRING, build_schema
from ridemill.services import DEFAULT_YEAR
from ridemill.session import run_concurrently
from ridemill.sources.landing import build_bucket_glob, list_objects, open_objects
from ridemill.sources.tracked import TrackedTable
from ridemill.sources.warehouse import Warehouse


def _sync_from_bucket(table: TrackedTable, bucket: str) -> DataFrame:
    spark, service = table.spark, table.service
    objects = list_objects(
        spark, build_bucket_glob(bucket, service, table.year), service
    )
    loaded_stamps = table.stamps()
    landing = open_objects(
        spark, [obj for obj in objects if loaded_stamps.get(obj.name) != obj.stamp]
    )
    if corrupted_files := sorted(loaded_stamps.keys() & landing.unreadable.keys()):
        raise ValueError(
            f"loaded files can no longer be read: {', '.join(corrupted_files)}"
        )
    table.load(
        *landing.require_columns(service).kinds, stamps=landing.stamps, quarantine=True
    )

    statuses = (
        (obj.name, "unreadable" if obj.name in landing.unreadable else "loaded")
        for obj in objects
    )
    rejected_counts_df = (
        table.rejected().groupBy("source_file").agg(F.count("*").alias("rejected_rows"))
    )
    return (
        literal_frame(spark, statuses, build_schema(SOURCE_FILE_SCHEMA, status=STRING))
        .join(
            file_totals(table).join(rejected_counts_df, "source_file", "left"),
            "source_file",
            "left",
        )
        .selectExpr(
            f"'{service.name}' AS service",
            *(
                "source_file",
                "status",
                "raw_rows",
                "rejected_rows",
                "loaded_rows",
                "paid",
            ),
        )
        .fillna(0)
    )


def load_new_bucket_files(
    spark: SparkSession, bucket: str, warehouse: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Load a bucket's new files into a new or existing warehouse and report on every object.

    Each file under ``<service>/<year>`` is read with its own schema and loaded exactly once. Rows
    that fail type conversion are quarantined. A loaded file is only reread if its size or
    modification time has changed; if its content has also changed, the run fails.

    Returns each object's ``status`` (``loaded`` or ``unreadable``), its raw, rejected and loaded
    row counts, and the revenue of its loaded rows.
    """
    tables = Warehouse(spark, warehouse).service_tables(year)
    return union_all(
        run_concurrently(
            spark, (partial(_sync_from_bucket, table, bucket) for table in tables)
        )
    )
