"""Quarantine for rows that the loads reject, and a funnel report for stricter cleaning rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemill import schemas
from ridemill.operators.cleaning import (
    fill_rate_codes,
    is_positive,
    normalise,
    restore_raw_names,
)
from ridemill.operators.conforming import conform_to_schema
from ridemill.operators.frames import repeat_rows, shared
from ridemill.operators.repeats import count_copies, digest_records
from ridemill.services import METERED_SERVICES, Service
from ridemill.sources.raw import write_per_service
from ridemill.sources.tables import write_table
from ridemill.sources.workspace import checkpoint, make_unique_path

# Strict rules in evaluation order, keyed by the output column that counts the remaining rows. The
# last rule skips the rate code, which is imputed afterwards if the file has any non-null codes.
_STRICT_RULES = {
    "with_distance": "distance > 0",
    "with_fare": "fare > 0",
    "with_total": "total_amount > 0",
    "with_surcharge": "improvement_surcharge > 0",
    "complete_rows": " AND ".join(
        f"{name} IS NOT NULL"
        for name in schemas.METERED_TRIP_SCHEMA.names
        if name != "rate_code_id"
    ),
}


def with_reject_reason(raw: DataFrame, service: Service) -> DataFrame:
    """Normalise all raw rows and add a reject ``reason``, which is null for accepted rows.

    Among identical rows in a file, all but one are marked ``repeat``. The remaining row may still
    be rejected for a missing or non-positive ``distance`` or ``fare``.
    """
    reject_reason = F.lit(None).cast("string")
    if service.metered:
        reject_reason = F.when(~is_positive("distance"), "distance").when(
            ~is_positive("fare"), "fare"
        )
    records_df = shared(count_copies(normalise(raw, service)))
    duplicates_df = repeat_rows(
        records_df.withColumn("copies", F.col("copies") - 1), "copies"
    )
    distinct_df = records_df.drop("copies").withColumn("reason", reject_reason)
    return distinct_df.unionByName(duplicates_df.withColumn("reason", F.lit("repeat")))


def _write_quarantine(raw: DataFrame, service: Service, folder: str) -> DataFrame:
    flagged_df = restore_raw_names(with_reject_reason(raw, service), service)
    written_df = write_table(
        flagged_df.withColumn("accepted", F.isnull("reason")), folder, "accepted"
    )
    return normalise(written_df.filter("NOT accepted"), service)


def quarantine_rejected_trips(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine every raw row that the loads reject, with its reason, so none is silently dropped.

    A single scan writes the ``<service>/accepted=false`` and ``<service>/accepted=true``
    partitions, both with all raw columns. Returns the main columns of the rejected rows.
    """
    target = target or make_unique_path(spark, "quarantine")
    return write_per_service(spark, data_dir, target, _write_quarantine).select(
        "service",
        "source_file",
        "reason",
        "pickup_time",
        "dropoff_time",
        "pickup_location_id",
        "distance",
        "fare",
        "total_amount",
    )


def _count_by_rate_code(records_df: DataFrame) -> DataFrame:
    """Count raw rows, distinct rows and rows remaining after each rule, per file and rate code."""
    failed_rule_indexes = (
        F.expr(f"if({rule}, NULL, {i})")
        for i, rule in enumerate(_STRICT_RULES.values())
    )
    flagged_df = records_df.withColumn(
        "passed", F.coalesce(*failed_rule_indexes, F.lit(len(_STRICT_RULES)))
    )
    return (
        count_copies(
            digest_records(flagged_df, ["source_file", "rate_code_id", "passed"])
        )
        .groupBy("source_file", "rate_code_id")
        .agg(
            F.sum("copies").alias("raw_rows"),
            F.count("*").alias("distinct_rows"),
            *(
                F.count_if(F.col("passed") > i).alias(name)
                for i, name in enumerate(_STRICT_RULES)
            ),
        )
    )


def _write_strict_table(raw: DataFrame, service: Service, folder: str) -> DataFrame:
    records_df = normalise(raw, service)
    counts_df = checkpoint(_count_by_rate_code(records_df))
    valid_df = records_df.filter(" AND ".join(_STRICT_RULES.values())).distinct()
    complete_df = fill_rate_codes(valid_df, counts_df, counts_df.count()).filter(
        "rate_code_id IS NOT NULL"
    )
    write_table(
        conform_to_schema(
            complete_df,
            schemas.build_schema(schemas.SOURCE_FILE_SCHEMA, service.trip_schema),
        ),
        folder,
    )
    totals = {
        name: F.sum(name) for name in ("raw_rows", "distinct_rows", *_STRICT_RULES)
    }
    totals["complete_rows"] = F.expr(
        "if(count(rate_code_id) > 0, sum(complete_rows), 0)"
    )
    return counts_df.groupBy("source_file").agg(
        *(total.alias(name) for name, total in totals.items())
    )


def strict_cleaning_funnel(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Apply strict cleaning rules to the metered files and count the rows remaining after each.

    On top of the load rules, a trip needs a positive total and improvement surcharge, and no nulls
    after rate code imputation. Valid trips are written to one table per service under ``target``.
    """
    target = target or make_unique_path(spark, "strict")
    return write_per_service(
        spark, data_dir, target, _write_strict_table, METERED_SERVICES
    )
