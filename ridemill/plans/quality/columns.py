"""Column-level profiling of the raw tables, for review before a load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemill.functions.money import sum_or_zero
from ridemill.operators.frames import literal_frame, union_all
from ridemill.schemas import DOUBLE, INT, LONG, STRING, TIMESTAMP_NTZ, build_schema
from ridemill.services import SERVICES
from ridemill.sources.raw import read_raw

# Use one value column per type: casting large integers and timestamps to double loses precision.
_VALUE_COLUMN_TYPES = {
    "whole": LONG,
    "fraction": DOUBLE,
    "time": TIMESTAMP_NTZ,
    "text": STRING,
}


def _unpivot_cells(df: DataFrame, start_id: int) -> DataFrame:
    """Unpivot to one row per cell, with its ``column_id`` and its value in the column for its type."""
    stack_args = []
    for column_id, field in enumerate(df.schema, start=start_id):
        stack_args.append(str(column_id))
        stack_args.extend(
            (
                field.name
                if data_type == field.dataType
                else f"CAST(NULL AS {data_type.simpleString()})"
            )
            for data_type in _VALUE_COLUMN_TYPES.values()
        )
    aliases = ", ".join(["column_id", *_VALUE_COLUMN_TYPES])
    return df.selectExpr(
        f"stack({len(df.columns)}, {', '.join(stack_args)}) AS ({aliases})"
    )


def profile_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw trip column: null, NaN and exact distinct counts, and value range.

    Each table is scanned once. Value counts are partially aggregated before the shuffle, and all
    statistics are derived from those counts.
    """
    column_metadata, cell_dfs = [], []
    for service in SERVICES:
        start_id = len(column_metadata)
        cell_dfs.append(_unpivot_cells(read_raw(spark, data_dir, service), start_id))
        indexed_names = enumerate(service.raw_schema.names, start=start_id)
        column_metadata.extend(
            (column_id, service.name, name) for column_id, name in indexed_names
        )

    row_count = F.col("count")
    is_null = F.expr(
        " AND ".join(f"{value_column} IS NULL" for value_column in _VALUE_COLUMN_TYPES)
    )
    is_nan = F.isnan("fraction")
    numeric_value = F.when(
        ~is_nan, F.coalesce("fraction", F.col("whole").cast("double"))
    )
    count_exprs = {
        "num_rows": F.sum(row_count),
        "null_count": sum_or_zero(F.when(is_null, row_count)),
        "nan_count": sum_or_zero(F.when(is_nan, row_count)),
        "distinct_values": F.count_if(~is_null & ~is_nan),
    }
    profiles_df = (
        union_all(cell_dfs)
        .groupBy("column_id", *_VALUE_COLUMN_TYPES)
        .count()
        .groupBy("column_id")
        .agg(
            *(expr.alias(name) for name, expr in count_exprs.items()),
            F.min(numeric_value).alias("min_number"),
            F.max(numeric_value).alias("max_number"),
            F.min("time").alias("min_time"),
            F.max("time").alias("max_time"),
            F.max(F.length("text")).alias("max_length"),
        )
    )
    columns_df = literal_frame(
        spark,
        column_metadata,
        build_schema(column_id=INT, service=STRING, column_name=STRING),
    )
    return (
        columns_df.join(profiles_df, "column_id", "left")
        .drop("column_id")
        .fillna(0, list(count_exprs))
    )
