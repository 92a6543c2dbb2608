"""Cleaning rules that turn raw records into trips.

Each source file is cleaned independently by including ``source_file`` in every key, so all files
are processed in one job and a large file is distributed across the whole cluster.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from ridemill import schemas
from ridemill.functions.conversion import quoted
from ridemill.functions.labels import stored_labels
from ridemill.operators.conforming import conform_to_schema, first_unconvertible_column
from ridemill.operators.frames import broadcast_if_small, shared
from ridemill.services import DEFAULT_YEAR, Service

REJECTED_SCHEMA = schemas.build_schema(
    schemas.SOURCE_FILE_SCHEMA, failing_column=schemas.STRING, raw_values=schemas.STRING
)


def normalise(raw: DataFrame, service: Service) -> DataFrame:
    """Rename the raw columns and normalise floats: NaN becomes null, and -0.0 becomes 0.0."""
    columns = []
    for field in raw.schema:
        expr = quoted(field.name)
        name = quoted(service.column_name(field.name))
        if isinstance(field.dataType, DoubleType | FloatType):
            expr = f"nanvl({expr}, NULL) + 0D"
        columns.append(name if expr == name else f"{expr} AS {name}")
    return raw.selectExpr(*columns)


def mark_unconvertible(raw: DataFrame, service: Service) -> DataFrame:
    """Normalise records and flag conversion failures using the ``REJECTED_SCHEMA`` columns.

    ``failing_column`` names the first column that fails to convert, and ``raw_values`` holds the
    whole row as JSON, so that rows of any physical schema fit in one quarantine table. Both are
    null if all values convert.
    """
    records = normalise(raw.withColumn("raw_values", F.struct("*")), service)
    raw_json = F.to_json("raw_values", {"ignoreNullFields": "false"})
    marked = records.withColumn(
        "failing_column", first_unconvertible_column(records, service.trip_schema)
    )
    return marked.withColumn(
        "raw_values", F.when(F.isnotnull("failing_column"), raw_json)
    )


def restore_raw_names(records: DataFrame, service: Service) -> DataFrame:
    """Rename normalised columns back to the names used in the service's raw files."""
    return records.withColumnsRenamed(
        {name: raw for raw, name in service.renames.items()}
    )


def is_positive(col_name: str) -> Column:
    """Check whether a normalised column is above zero. Null values yield false."""
    return F.expr(f"coalesce({col_name} > 0, false)")


def is_valid_trip(service: Service) -> Column:
    """Check whether to load a normalised record: metered trips need positive distance and fare."""
    return (
        is_positive("distance") & is_positive("fare")
        if service.metered
        else F.lit(True)
    )


def trip_records(raw: DataFrame, service: Service) -> DataFrame:
    """Return the normalised records that pass ``is_valid_trip``, including duplicates.

    The filter is applied to the raw columns so that it is pushed down to the Parquet scan.
    """
    if service.metered:
        raw = raw.filter(
            "trip_distance > 0 AND fare_amount > 0"
            " AND NOT isnan(trip_distance) AND NOT isnan(fare_amount)"
        )
    return normalise(raw, service)


def fill_rate_codes(
    records: DataFrame, code_counts: DataFrame, num_files: int
) -> DataFrame:
    """Impute missing rate codes with their file's mode, using the smallest code on ties.

    ``code_counts`` has the ``distinct_rows`` per ``source_file`` and ``rate_code_id``, and
    ``num_files`` is an upper bound on the number of files in it.
    """
    mode = F.min_by("rate_code_id", F.struct(-F.col("distinct_rows"), "rate_code_id"))
    file_modes = (
        code_counts.filter("rate_code_id IS NOT NULL")
        .groupBy("source_file")
        .agg(mode.alias("_favourite"))
    )
    return (
        records.join(broadcast_if_small(file_modes, num_files), "source_file", "left")
        .withColumn("rate_code_id", F.coalesce("rate_code_id", "_favourite"))
        .drop("_favourite")
    )


def clean_files(
    raw: DataFrame,
    service: Service,
    year: int = DEFAULT_YEAR,
    num_files: int | None = None,
) -> DataFrame:
    """Clean raw files into rows of the service table, with ``source_file`` as the first column.

    Deduplicates, imputes rate codes, drops invalid trips, casts to the declared types, and adds the
    service's labels. The order matters: invalid trips still count towards their file's most
    frequent rate code. Pass ``num_files`` to avoid counting the files.
    """
    trips = normalise(raw, service).distinct()
    if service.metered:
        num_files = (
            raw.select("source_file").distinct().count()
            if num_files is None
            else num_files
        )
        trips = shared(trips)
        counts = trips.groupBy("source_file", "rate_code_id").agg(
            F.expr("count(*) distinct_rows")
        )
        trips = fill_rate_codes(trips, counts, num_files).filter(is_valid_trip(service))
    typed = conform_to_schema(
        trips, schemas.build_schema(schemas.SOURCE_FILE_SCHEMA, service.trip_schema)
    )
    return typed.withColumns(stored_labels(service.labels, year))
