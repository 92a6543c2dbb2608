"""Conform DataFrames to a declared schema, either strictly or by flagging failed conversions."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ridemill.functions.conversion import try_convert


def _conversions(
    df: DataFrame, schema: StructType
) -> Iterator[tuple[StructField, Column, Column | None]]:
    """Yield (field, converted value, failure condition) for each missing or mistyped column."""
    source_types = {field.name: field.dataType for field in df.schema}
    for field in schema:
        if field.name not in source_types:
            yield field, F.lit(None).cast(field.dataType), None
        elif source_types[field.name] != field.dataType:
            value = F.col(field.name)
            converted = try_convert(value, source_types[field.name], field.dataType)
            yield field, converted, value.isNotNull() & converted.isNull()


def conform_to_schema(
    df: DataFrame, schema: StructType, strict: bool = True
) -> DataFrame:
    """Select exactly the columns in ``schema``, converted to their declared types.

    A value that cannot be converted fails the job or, if not ``strict``, becomes null.
    """
    converted_cols = {}
    for field, converted, failed in _conversions(df, schema):
        if strict and failed is not None:
            error_message = F.concat(
                F.lit(f"{field.name} does not fit {field.dataType.simpleString()}: "),
                F.col(field.name).cast("string"),
            )
            converted = F.when(failed, F.raise_error(error_message)).otherwise(
                converted
            )
        converted_cols[field.name] = converted
    return df.withColumns(converted_cols).selectExpr(*schema.names)


def first_unconvertible_column(df: DataFrame, schema: StructType) -> Column:
    """Return the name of each row's first column that fails to convert, or null if none fails."""
    conversions = _conversions(df, schema)
    failures = [
        F.when(failed, field.name)
        for field, _, failed in conversions
        if failed is not None
    ]
    return F.coalesce(*failures, F.lit(None).cast("string"))
