"""Declared schemas of the raw files and of the warehouse tables. Every column is nullable."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
STRING = StringType()
TIMESTAMP_NTZ = TimestampNTZType()


def build_schema(*base_schemas: StructType, **column_types: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by those in ``column_types``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in column_types.items()]
    )


ROUTE_COLUMNS = ("pickup_location_id", "dropoff_location_id")
TIME_COLUMNS = ("pickup_time", "dropoff_time")

SOURCE_FILE_SCHEMA = build_schema(source_file=STRING)
DELIVERY_SCHEMA = build_schema(SOURCE_FILE_SCHEMA, delivered_at=TIMESTAMP_NTZ)

_RAW_METER_READINGS_SCHEMA = build_schema(
    passenger_count=DOUBLE,
    trip_distance=DOUBLE,
    ratecodeid=DOUBLE,
    store_and_fwd_flag=STRING,
    pulocationid=LONG,
    dolocationid=LONG,
    payment_type=LONG,
    fare_amount=DOUBLE,
    extra=DOUBLE,
    mta_tax=DOUBLE,
    tip_amount=DOUBLE,
    tolls_amount=DOUBLE,
    improvement_surcharge=DOUBLE,
    total_amount=DOUBLE,
    congestion_surcharge=DOUBLE,
)
_RAW_YELLOW_RECORD_SCHEMA = build_schema(
    build_schema(
        vendorid=LONG,
        tpep_pickup_datetime=TIMESTAMP_NTZ,
        tpep_dropoff_datetime=TIMESTAMP_NTZ,
    ),
    _RAW_METER_READINGS_SCHEMA,
)

RAW_YELLOW_SCHEMA = build_schema(SOURCE_FILE_SCHEMA, _RAW_YELLOW_RECORD_SCHEMA)
RAW_YELLOW_RESENT_SCHEMA = build_schema(DELIVERY_SCHEMA, _RAW_YELLOW_RECORD_SCHEMA)
RAW_GREEN_SCHEMA = build_schema(
    build_schema(
        SOURCE_FILE_SCHEMA,
        vendorid=LONG,
        lpep_pickup_datetime=TIMESTAMP_NTZ,
        lpep_dropoff_datetime=TIMESTAMP_NTZ,
    ),
    _RAW_METER_READINGS_SCHEMA,
    ehail_fee=DOUBLE,
    trip_type=DOUBLE,
)
RAW_FHV_SCHEMA = build_schema(
    SOURCE_FILE_SCHEMA,
    dispatching_base_num=STRING,
    pickup_datetime=TIMESTAMP_NTZ,
    dropoff_datetime=TIMESTAMP_NTZ,
    pulocationid=LONG,
    dolocationid=LONG,
    sr_flag=DOUBLE,
    affiliated_base_number=STRING,
)
BUCKET_LISTING_SCHEMA = build_schema(SOURCE_FILE_SCHEMA, arrived_at=TIMESTAMP_NTZ)
TEXT_LINES_SCHEMA = build_schema(line_no=LONG, line_text=STRING)

METERED_TRIP_SCHEMA = build_schema(
    vendor_id=LONG,
    pickup_time=TIMESTAMP_NTZ,
    dropoff_time=TIMESTAMP_NTZ,
    passengers=LONG,
    distance=DOUBLE,
    rate_code_id=LONG,
    store_and_fwd_flag=STRING,
    pickup_location_id=LONG,
    dropoff_location_id=LONG,
    payment_type=LONG,
    fare=DOUBLE,
    extra=DOUBLE,
    mta_tax=DOUBLE,
    tip=DOUBLE,
    tolls_amount=DOUBLE,
    improvement_surcharge=DOUBLE,
    total_amount=DOUBLE,
    congestion_surcharge=DOUBLE,
)
FHV_TRIP_SCHEMA = build_schema(
    pickup_time=TIMESTAMP_NTZ,
    dropoff_time=TIMESTAMP_NTZ,
    pickup_location_id=LONG,
    dropoff_location_id=LONG,
)
LABELS_SCHEMA = build_schema(
    season=STRING, pickup_period=STRING, dropoff_period=STRING, day_of_week=STRING
)
COMBINED_SCHEMA = build_schema(
    pickup_time=TIMESTAMP_NTZ, season=STRING, pickup_period=STRING, day_of_week=STRING
)
ZONES_SCHEMA = build_schema(
    locationid=LONG, borough=STRING, zone_name=STRING, service_zone=STRING
)
