"""The three trip services and their load configuration."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql.types import StructType

from ridemill import schemas
from ridemill.functions.labels import FHV_LABELS, METERED_LABELS, LabelScheme

# Default year for season date ranges and single-year reports.
DEFAULT_YEAR = 2019


@dataclass(frozen=True, eq=False)
class Service:
    """Schemas and load configuration for one trip service.

    ``renames`` maps lower-case raw column names to the canonical names used downstream.
    ``required`` lists the canonical columns that a file must have to be loaded; any other
    declared column missing from a file is loaded as null. Only ``metered`` services report
    distances and monetary amounts.
    """

    name: str
    metered: bool
    raw_schema: StructType
    renames: Mapping[str, str]
    required: tuple[str, ...]
    trip_schema: StructType
    labels: LabelScheme

    @property
    def raw_table(self) -> str:
        """Name of the service's raw table in a data directory."""
        return f"{self.name}_trips"

    @property
    def table_schema(self) -> StructType:
        """Schema of the service's warehouse table."""
        return schemas.build_schema(self.trip_schema, schemas.LABELS_SCHEMA)

    def prefix(self, year: int) -> str:
        """Return the object key prefix for a year's files in the landing bucket."""
        return f"{self.name}/{year}"

    def column_name(self, raw_name: str) -> str:
        """Return the canonical name for a raw column, matched case-insensitively."""
        return self.renames.get(raw_name.lower(), raw_name.lower())


# Mappings from raw column names to canonical column names.
_LOCATION_RENAMES = {
    "pulocationid": "pickup_location_id",
    "dolocationid": "dropoff_location_id",
}
_METER_RENAMES = {
    "vendorid": "vendor_id",
    "passenger_count": "passengers",
    "trip_distance": "distance",
    "ratecodeid": "rate_code_id",
    **_LOCATION_RENAMES,
    "fare_amount": "fare",
    "tip_amount": "tip",
}
_METER_REQUIRED_COLUMNS = (
    "pickup_time",
    "dropoff_time",
    "distance",
    "rate_code_id",
    "fare",
)

YELLOW = Service(
    name="yellow",
    metered=True,
    raw_schema=schemas.RAW_YELLOW_SCHEMA,
    renames={
        "tpep_pickup_datetime": "pickup_time",
        "tpep_dropoff_datetime": "dropoff_time",
        **_METER_RENAMES,
    },
    required=_METER_REQUIRED_COLUMNS,
    trip_schema=schemas.METERED_TRIP_SCHEMA,
    labels=METERED_LABELS,
)
GREEN = Service(
    name="green",
    metered=True,
    raw_schema=schemas.RAW_GREEN_SCHEMA,
    renames={
        "lpep_pickup_datetime": "pickup_time",
        "lpep_dropoff_datetime": "dropoff_time",
        **_METER_RENAMES,
    },
    required=(*_METER_REQUIRED_COLUMNS, "ehail_fee", "trip_type"),
    trip_schema=schemas.METERED_TRIP_SCHEMA,
    labels=METERED_LABELS,
)
FHV = Service(
    name="fhv",
    metered=False,
    raw_schema=schemas.RAW_FHV_SCHEMA,
    renames={
        "pickup_datetime": "pickup_time",
        "dropoff_datetime": "dropoff_time",
        **_LOCATION_RENAMES,
    },
    required=("pickup_time", "dropoff_time"),
    trip_schema=schemas.FHV_TRIP_SCHEMA,
    labels=FHV_LABELS,
)

METERED_SERVICES = (YELLOW, GREEN)
SERVICES = (YELLOW, GREEN, FHV)
SERVICE_NAMES = tuple(service.name for service in SERVICES)


def get_service(name: str) -> Service:
    """Look up a service by name, raising ``ValueError`` if it is unknown."""
    if name not in SERVICE_NAMES:
        raise ValueError(
            f"there is no service {name!r}; choose from {', '.join(SERVICE_NAMES)}"
        )
    return SERVICES[SERVICE_NAMES.index(name)]
