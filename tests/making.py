"""Builders for small raw test tables. All records, names and data errors are synthetic."""

import math
import random
import uuid
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from ridemill import schemas
from ridemill.services import FHV, GREEN, YELLOW, Service

_RETYPED_COLUMN_TYPES = {
    field.name: field.dataType for field in schemas.RAW_YELLOW_SCHEMA[:-1]
} | {
    "tpep_pickup_datetime": schemas.STRING,
    "tpep_dropoff_datetime": schemas.STRING,
    "passenger_count": schemas.INT,
    "ratecodeid": schemas.INT,
    "payment_type": schemas.DOUBLE,
    "airport_fee": schemas.DOUBLE,
}
TABLE_SCHEMAS = {
    "yellow_trips": schemas.RAW_YELLOW_SCHEMA,
    "green_trips": schemas.RAW_GREEN_SCHEMA,
    "fhv_trips": schemas.RAW_FHV_SCHEMA,
    "yellow_resent": schemas.RAW_YELLOW_RESENT_SCHEMA,
    "yellow_retyped": schemas.build_schema(**_RETYPED_COLUMN_TYPES),
    "zone_lookup": schemas.ZONES_SCHEMA,
    "zone_csv_lines": schemas.TEXT_LINES_SCHEMA,
    "bucket_files": schemas.BUCKET_LISTING_SCHEMA,
}
NOON = datetime(2019, 3, 5, 12)
_DEFAULT_TRIP = {
    "source_file": "march",
    "vendor_id": 1,
    "pickup_time": NOON,
    "dropoff_time": NOON + timedelta(minutes=10),
    "passengers": 1,
    "distance": 2.0,
    "rate_code_id": 1,
    "store_and_fwd_flag": "N",
    "pickup_location_id": 1,
    "dropoff_location_id": 2,
    "payment_type": 1,
    "fare": 10.0,
    "extra": 0.5,
    "mta_tax": 0.5,
    "tip": 2.0,
    "tolls_amount": 0.0,
    "improvement_surcharge": 0.3,
    "total_amount": 13.3,
    "congestion_surcharge": 0.0,
    "trip_type": 1,
    "dispatching_base_num": "B1",
}


def record(service: Service, **overrides: object) -> dict:
    """Build a default raw record, applying overrides keyed by normalized column name."""
    values = _DEFAULT_TRIP | overrides
    column_names = [*service.raw_schema.names, "delivered_at"]
    return {name: values.get(service.column_name(name)) for name in column_names}


def as_arrow(table_name: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Convert dict or tuple rows to an Arrow table using its schema in ``TABLE_SCHEMAS``."""
    schema = TABLE_SCHEMAS[table_name]
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def append_to_tables(data_dir: Path, **tables: Iterable[dict | tuple]) -> str:
    """Append one Parquet file to each of the given tables in ``data_dir``."""
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(as_arrow(name, rows), table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(data_dir)


def write_file(path: Path, rows: list[dict]) -> None:
    """Write a source Parquet file with an inferred schema and no ingestion metadata columns."""
    path.parent.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(rows)
    metadata_columns = {"source_file", "delivered_at"} & set(table.column_names)
    pq.write_table(table.drop_columns(list(metadata_columns)), path)


def make_data_dir(data_dir: Path, **tables: Iterable[dict | tuple]) -> str:
    """Create a data directory with all tables, leaving unspecified tables empty."""
    return append_to_tables(data_dir, **(dict.fromkeys(TABLE_SCHEMAS, ()) | tables))


ZONES = [
    (1, "North", "Harbour", "Inner"),
    (2, "North", "harbour", "Inner"),
    (3, "South", "Harbour", "Outer"),
    (4, "South", 'Écluse, "Old" 🚕', None),
    (5, None, "NULL", "Outer"),
    (6, "South", None, "Outer"),
    (7, None, None, None),
    (8, "East", "Nobody starts here", "Inner"),
]
ZONE_LINES = [
    '"LocationID","Borough","Zone","service_zone"\r',
    '1,"North","Harbour","Inner"\r',
    '2,"North","First try","Inner"\r',
    '"002",North,"Quay, ""New"" ",\r',
    '3,"South","Unclosed,"Outer"\r',
    '4,"South","Too few"\r',
    '5,"","NULL","Outer"\r',
    '6,"South","Too","many","fields"\r',
    "\r",
    ',"East","No id","Inner"\r',
    '-7,"East","Negative","Inner"\r',
    '٧,"East","Other digits","Inner"\r',
    '8,Ea"st,"Stray quote","Inner"\r',
    '1234567890123456789,"East","Id too long","Inner"\r',
    f'9,#N/A,"{"long " * 5000}",""""',
]
# Timestamps at rule boundaries: season, year and period ends, and both DST transitions.
_EDGE_CASE_TIMESTAMPS = [
    datetime.fromisoformat(text)
    for text in (
        "1969-12-31 23:45",
        "2018-12-31 23:55",
        "2019-02-28 00:00",
        "2019-03-10 01:55",
        "2019-05-31 00:00",
        "2019-07-14 15:59",
        "2019-08-20 05:55",
        "2019-10-31 23:59",
        "2019-11-03 00:59",
        "2019-12-09 10:55",
        "2019-12-31 23:00",
        "2088-01-16 17:45",
    )
]
_OFFSET_SECONDS = (
    -600,
    0,
    0,
    0,
    0.000001,
    60,
    60.5,
    120,
    300,
    301,
    900,
    1800.5,
    3600,
    7201,
)
_TRIP_SECONDS = (
    -60,
    0,
    0.5,
    59.9,
    60,
    300,
    600,
    600,
    600,
    900,
    1500,
    10_800,
    86_400,
    9_000_000,
)


def _make_edge_case_records(
    service: Service, rng: random.Random, count: int
) -> list[dict]:
    """Generate low-cardinality records with many ties, nulls, duplicates, retries and reversals."""
    file_stems = (
        "trips_2019-02",
        "trips_2019-03",
        "trips_2019-13_2019-11",
        "ü%=:*",
        "no_codes",
    )
    files = [f"{service.name}/2019/{stem}.parquet" for stem in file_stems]
    rows = []
    while len(rows) < count:
        pickup = rng.choice(_EDGE_CASE_TIMESTAMPS) + timedelta(
            seconds=rng.choice(_OFFSET_SECONDS)
        )
        fare = rng.choice([0, 0.01, 7.5, 10, 10, 10, 10.1, 12, 900])
        tip = rng.choice([0, -0.0, 2])
        trip = {
            "source_file": rng.choice(files),
            "vendor_id": rng.choice([1, 2]),
            "pickup_time": pickup,
            "dropoff_time": pickup + timedelta(seconds=rng.choice(_TRIP_SECONDS)),
            "distance": rng.choice([-1, 0, 0.3, 2, 2, 2, 3.7, 5.5, 100, 4000]),
            "rate_code_id": rng.choice([1, 1, 1, 2, 2, 2, 99]),
            "store_and_fwd_flag": rng.choice(["N", "n", "Y ", ""]),
            "pickup_location_id": rng.choice([1, 1, 1, 1, 2, 3, 4, 5, 6, 7, 999]),
            "dropoff_location_id": rng.choice([1, 2, 2, 2, 3, 4, 5, 6, 7, 8, -1]),
            "payment_type": rng.choice([1, 1, 2]),
            "fare": fare,
            "tip": tip,
            "total_amount": round(fare + tip + rng.choice([1.3, 1.3, 1.31, -20]), 2),
            "ehail_fee": rng.choice([None, None, 1.95]),
            "sr_flag": rng.choice([None, 1, math.nan]),
            "dispatching_base_num": rng.choice(["B1", " b1 ", "B2", "\tB2", " ", None]),
            "affiliated_base_number": rng.choice(
                ["B1", "b2", "", "via é " * 400, None]
            ),
        }
        variants = [
            {},
            {"source_file": rng.choice(files)},
            {"trip_type": 2, "dispatching_base_num": "B3"},
            {"pickup_time": pickup + timedelta(seconds=rng.choice([30, 60, 61]))},
            {
                "fare": -fare,
                "total_amount": -trip["total_amount"],
                "source_file": files[1],
            },
            {"fare": -fare, "total_amount": -trip["total_amount"], "payment_type": 4},
        ]
        missing_fields = [
            field for field in service.raw_schema[1:] if rng.random() < 0.05
        ]
        for variant in [{}, *rng.sample(variants, rng.choice([0, 0, 1, 3]))]:
            row = record(service, **(trip | variant))
            for field in missing_fields:
                is_double = field.dataType == schemas.DOUBLE
                row[field.name] = rng.choice([None, math.nan]) if is_double else None
            if row["source_file"] == files[-1]:
                row["ratecodeid"] = None
            rows.append(row)
    return rows + [record(service, source_file=files[0])] * (count // 2)


def _retype(row: dict, rng: random.Random) -> dict:
    invalid_timestamps = (
        "",
        "2019-02-30 10:00:00",
        "2019-03-05 24:00:00",
        "0000-01-01 00:00:00",
        "2019-03-05",
    )
    overrides = {
        "source_file": "yellow/2019/export.parquet",
        "passenger_count": 1,
        "ratecodeid": 2,
    }
    overrides["payment_type"] = rng.choice(
        [1, 1, 2, 2, None, math.nan, 1.5, 2.0**63, math.inf]
    )
    for name in ("tpep_pickup_datetime", "tpep_dropoff_datetime"):
        text = row[name] and row[name].isoformat(rng.choice(" T"), "seconds")
        padded = text and rng.choice([f"  {text} ", f"\t{text}", f"{text}\n"])
        overrides[name] = rng.choice(
            [text] * 6 + [padded, rng.choice(invalid_timestamps)]
        )
    return row | overrides


def make_edge_case_tables(seed: int = 0) -> dict[str, list]:
    """Generate all tables with edge cases. Duplicates of one row are a third of each trip table."""
    rng = random.Random(seed)
    yellow_rows = _make_edge_case_records(YELLOW, rng, 900)
    february_rows = [row for row in yellow_rows if "2019-02" in row["source_file"]]
    deliveries = [
        (
            "yellow/2019/trips_2019-02.parquet",
            datetime(2020, 1, 1),
            february_rows[20:-9] + yellow_rows[:30],
        ),
        (
            "yellow/2019/trips_2019-02.parquet",
            datetime(2020, 2, 1),
            february_rows[:90] + yellow_rows[:40],
        ),
        ("yellow/2019/ü%=:*.parquet", datetime(2020, 1, 1), [record(YELLOW, fare=0.0)]),
        ("yellow/2019/new.parquet", datetime(2020, 1, 1), yellow_rows[50:90]),
    ]
    return {
        "yellow_trips": yellow_rows,
        "green_trips": _make_edge_case_records(GREEN, rng, 500),
        "fhv_trips": _make_edge_case_records(FHV, rng, 500),
        "yellow_retyped": [_retype(row, rng) for row in yellow_rows[:200]],
        "yellow_resent": [
            row | {"source_file": source_file, "delivered_at": delivered_at}
            for source_file, delivered_at, rows in deliveries
            for row in rows
        ],
        "zone_lookup": ZONES,
        "zone_csv_lines": list(enumerate(ZONE_LINES, start=1)),
        "bucket_files": [
            ("yellow/2019/", datetime(2019, 1, 1)),
            ("yellow/2019/trips_2019-02.parquet", datetime(2019, 3, 10, 2, 10)),
            ("yellow/2019/trips_2019-03.parquet", datetime(2019, 11, 3, 1, 30)),
            ("yellow/2019/ü%=:*.parquet", datetime(2019, 11, 3, 1, 30)),
            ("yellow/2019/trips_2019-13_2019-11.parquet", datetime(2020, 1, 5)),
            ("green/2019/trips_2019-03.parquet", datetime(1960, 1, 1)),
            ("Green/2019/trips_2019-02.parquet", datetime(2019, 3, 1)),
            ("fhv/2019_old/read me.txt", datetime(2019, 3, 1)),
            ("fhv/2018/trips_2018-12.parquet", datetime(2019, 1, 8)),
        ],
    }
