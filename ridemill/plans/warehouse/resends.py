"""Reload resent files and diff each delivery against the previous version."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridemill import schemas
from ridemill.operators.cleaning import normalise
from ridemill.operators.frames import broadcast_if_small, explode_variants
from ridemill.services import DEFAULT_YEAR, YELLOW
from ridemill.sources.deliveries import with_delivery_time
from ridemill.sources.landing import read_delivered_files
from ridemill.sources.raw import get_input_path, read_raw, read_resent
from ridemill.sources.tracked import TrackedTable
from ridemill.sources.workspace import checkpoint, make_unique_path


def replace_resent_files(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Load the yellow files, then replace all rows of each resent file with its latest delivery.

    A rerun on the same target rewrites only files that have since had a newer delivery.
    """
    table = TrackedTable(
        spark, target or make_unique_path(spark, "tracked"), YELLOW, year
    )
    table.load(
        *read_delivered_files(
            spark, get_input_path(data_dir, YELLOW.raw_table), YELLOW
        ).kinds
    )
    table.load(read_resent(spark, data_dir))
    return table.read().drop(*schemas.LABELS_SCHEMA.names)


def diff_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unchanged, removed and added rows in each new delivery of a file.

    Each delivery is compared with the previous one, or with the original file if there is none.
    Rows are compared before cleaning and as multisets, so a dropped duplicate counts as removed.
    """
    resent_df = read_resent(spark, data_dir)
    deliveries_df = checkpoint(
        resent_df.select(*schemas.DELIVERY_SCHEMA.names).distinct()
    )
    previous_delivered_at = F.lag("delivered_at").over(
        Window.partitionBy("source_file").orderBy("delivered_at")
    )
    # Each diff needs a before and an after version of its file; a null version is the original.
    diff_keys_df = deliveries_df.withColumn("previous", previous_delivered_at).select(
        F.col("source_file").alias("file"),
        "delivered_at",
        explode_variants(
            {"wanted": F.col("previous"), "is_after": F.lit(False)},
            {"wanted": F.col("delivered_at"), "is_after": F.lit(True)},
        ),
    )
    versions_df = normalise(
        with_delivery_time(read_raw(spark, data_dir, YELLOW)).unionByName(resent_df),
        YELLOW,
    ).withColumnRenamed("delivered_at", "version")
    row_counts_df = (
        versions_df.join(
            broadcast_if_small(diff_keys_df, 2 * deliveries_df.count()),
            F.expr("source_file = file AND version <=> wanted"),
        )
        .groupBy(*schemas.DELIVERY_SCHEMA.names, *schemas.METERED_TRIP_SCHEMA.names)
        .agg(
            F.count_if(~F.col("is_after")).alias("before"),
            F.count_if("is_after").alias("after"),
        )
    )
    return (
        row_counts_df.groupBy(*schemas.DELIVERY_SCHEMA.names)
        .agg(
            F.sum("before").alias("rows_before"),
            F.sum("after").alias("rows_after"),
            F.sum(F.least("before", "after")).alias("unchanged"),
        )
        .selectExpr(
            "*", "rows_before - unchanged AS removed", "rows_after - unchanged AS added"
        )
    )
