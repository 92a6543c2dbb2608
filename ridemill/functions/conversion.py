"""Safe casts from a file's physical types to the declared schema types, without silent data loss.

A plain cast would truncate 1.5 to 1 and parse ``2019-08`` as a timestamp. Here both become null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, TimestampType

from ridemill.functions.clock import from_micros
from ridemill.schemas import LONG, STRING, TIMESTAMP_NTZ

# YYYY-MM-DD HH:MM:SS from year 1 onwards; allows a T separator and leading or trailing spaces.
_TIMESTAMP_PATTERN = (
    r"\A *(?!0000)\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d *\z"
)
_LONG_LIMIT = 2.0**63


def quoted(name: str) -> str:
    """Quote and escape a source column name so it is safe to use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def try_convert(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Cast ``value`` to ``target_type``, returning null where it cannot be converted."""
    if source_type == target_type:
        return value
    if target_type == TIMESTAMP_NTZ and source_type == STRING:
        return F.when(value.rlike(_TIMESTAMP_PATTERN), value.try_cast(TIMESTAMP_NTZ))
    if target_type == TIMESTAMP_NTZ and isinstance(source_type, TimestampType):
        # Writers without a timezone-naive type store wall-clock time as if it were UTC.
        return from_micros(F.unix_micros(value))
    if target_type == LONG and isinstance(source_type, FractionalType):
        return F.when((value % 1 == 0) & (value < _LONG_LIMIT), value.try_cast(LONG))
    return value.try_cast(target_type)
