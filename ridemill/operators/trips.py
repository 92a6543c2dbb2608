"""Trip filters, aggregates and transformations shared by several reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridemill.operators.frames import explode_variants
from ridemill.services import SERVICE_NAMES


def has_route() -> Column:
    """Check whether a trip has both a pickup and a dropoff location."""
    return F.expr("pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL")


def count_per_service() -> list[Column]:
    """Return one row-count aggregate per service, aliased to the service name."""
    return [F.expr(f"count_if(service = '{name}') AS {name}") for name in SERVICE_NAMES]


def explode_trip_ends(trips: DataFrame) -> DataFrame:
    """Explode each trip into two rows of ``service``, ``location_id``, ``time`` and ``is_pickup``.

    A pickup or dropoff with a null location or time is dropped; the trip's other row is kept.
    """
    ends = (
        {
            "location_id": F.col(f"{end}_location_id"),
            "time": F.col(f"{end}_time"),
            "is_pickup": F.lit(end == "pickup"),
        }
        for end in ("pickup", "dropoff")
    )
    return trips.select("service", explode_variants(*ends)).dropna()
