"""Pre-load schema checks and previews of the files delivered to a landing bucket."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

from ridemill.operators.frames import literal_frame, union_all
from ridemill.plans.quality.files import (
    PREVIEW_SCHEMA,
    PREVIEW_ROWS,
    format_preview,
    log_previews,
)
from ridemill.schemas import SOURCE_FILE_SCHEMA, LONG, STRING, build_schema
from ridemill.services import DEFAULT_YEAR, SERVICES, Service
from ridemill.session import run_concurrently
from ridemill.sources.files import join_path
from ridemill.sources.landing import build_bucket_glob, list_objects, open_objects
from ridemill.sources.tables import write_table
from ridemill.sources.workspace import make_unique_path

_COMPARISON_SCHEMA = build_schema(
    column_name=STRING,
    delivered_name=STRING,
    delivered_type=STRING,
    declared_type=STRING,
    verdict=STRING,
)
_REPORT_SCHEMA = build_schema(
    build_schema(service=STRING),
    SOURCE_FILE_SCHEMA,
    _COMPARISON_SCHEMA,
    filled_rows=LONG,
)


def _compare_schema(fields: Sequence[StructField], service: Service) -> list[tuple]:
    """Return a ``_COMPARISON_SCHEMA`` row for each delivered column in order, then each missing one."""
    trip_types = {
        field.name: field.dataType.simpleString() for field in service.trip_schema
    }
    declared_types = {
        name: trip_types.get(service.column_name(name))
        for name in service.raw_schema.names
    }
    rows = []
    for field in fields:
        actual_type = field.dataType.simpleString()
        expected_type = declared_types.pop(field.name.lower(), None)
        verdict = (
            "extra"
            if expected_type is None
            else "ok" if actual_type == expected_type else "retyped"
        )
        rows.append(
            (field.name.lower(), field.name, actual_type, expected_type, verdict)
        )
    return rows + [
        (name, None, None, data_type, "missing")
        for name, data_type in declared_types.items()
        if data_type
    ]


def _check_schema_group(
    group_df: DataFrame, file_names: Sequence[str], service: Service
) -> DataFrame:
    def count_populated(index: int, field: StructField) -> Column:
        is_floating_point = isinstance(field.dataType, DoubleType | FloatType)
        return F.expr(
            f"count(nanvl(_{index}, NULL))" if is_floating_point else f"count(_{index})"
        )

    fields = group_df.drop("source_file").schema.fields
    renamed_df = group_df.withColumnsRenamed(
        {field.name: f"_{i}" for i, field in enumerate(fields)}
    )
    counts = F.array(
        *(count_populated(index, field) for index, field in enumerate(fields))
    )
    # Left join from the file names so that empty files stay in the report.
    rows = [
        (name, *row, i)
        for i, row in enumerate(_compare_schema(fields, service))
        for name in file_names
    ]
    return (
        literal_frame(
            group_df.sparkSession,
            rows,
            build_schema(SOURCE_FILE_SCHEMA, _COMPARISON_SCHEMA, number=LONG),
        )
        .join(
            renamed_df.groupBy("source_file").agg(counts.alias("counts")),
            "source_file",
            "left",
        )
        .selectExpr(
            f"'{service.name}' AS service",
            "source_file",
            *_COMPARISON_SCHEMA.names,
            "coalesce(get(counts, int(number)), 0) AS filled_rows",
        )
    )


def _preview_schema_group(group_df: DataFrame, service: Service) -> DataFrame:
    numbered_df = group_df.withColumn(
        "_position", F.expr("int(_metadata.row_index) + 1")
    )
    return format_preview(
        numbered_df.filter(F.col("_position") <= PREVIEW_ROWS), service
    )


def check_delivered_schemas(
    spark: SparkSession,
    bucket: str,
    target: str | None = None,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Compare each delivered file's column names and types with its service table's schema.

    Returns one row per file and column, marked ``ok``, ``retyped``, ``extra`` or ``missing``, with
    the count of non-null, non-NaN values. Writes two tables under ``target``: ``previews`` (each
    file's column names and first rows) and ``unreadable`` (unreadable objects). Both are also logged.
    """
    target = target or make_unique_path(spark, "schemas")
    report_dfs = [literal_frame(spark, [], _REPORT_SCHEMA)]
    preview_dfs = [literal_frame(spark, [], PREVIEW_SCHEMA)]
    unreadable_dfs = []
    for service in SERVICES:
        objects = list_objects(spark, build_bucket_glob(bucket, service, year), service)
        landing = open_objects(spark, objects)
        unreadable_dfs.append(landing.unreadable_objects(spark))
        for group_df, file_names in zip(landing.kinds, landing.names, strict=True):
            report_dfs.append(_check_schema_group(group_df, file_names, service))
            preview_dfs.append(_preview_schema_group(group_df, service))
    tables = {
        "previews": union_all(preview_dfs),
        "unreadable": union_all(unreadable_dfs),
    }
    write_tasks = (
        partial(write_table, df, join_path(target, name)) for name, df in tables.items()
    )
    log_previews(run_concurrently(spark, write_tasks)[0])
    return union_all(report_dfs)
