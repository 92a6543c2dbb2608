"""Joining zones to trips, and parsing and upserting versions of the zone file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ZONE_ATTRIBUTES = ("borough", "zone_name", "service_zone")

# A field is either quoted, with inner quotes doubled, or contains no quotes. The quantifiers are
# possessive to avoid backtracking on long fields.
_CSV_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_ZONE_LINE_PATTERN = rf'\A(\d{{1,18}}|"\d{{1,18}}"),{_CSV_FIELD_PATTERN},{_CSV_FIELD_PATTERN},{_CSV_FIELD_PATTERN}\z'


def join_zones(
    df: DataFrame, zones: DataFrame, *ends: str, how: str = "left"
) -> DataFrame:
    """Join the zone lookup on each row's ``pickup`` and/or ``dropoff`` location.

    Adds ``<end>_listed``, ``<end>_borough``, ``<end>_zone`` and ``<end>_service_zone``. All four
    are null for a null or unmatched location; ``how="inner"`` drops such rows instead.
    """
    for end in ends:
        prefixed_zones = zones.selectExpr(
            f"locationid AS {end}_location_id",
            f"true AS {end}_listed",
            f"borough AS {end}_borough",
            f"zone_name AS {end}_zone",
            f"service_zone AS {end}_service_zone",
        )
        df = df.join(prefixed_zones, f"{end}_location_id", how)
    return df


def _extract_csv_field(line: Column, group_index: int) -> Column:
    field = F.regexp_extract(line, _ZONE_LINE_PATTERN, group_index)
    unquoted = F.replace(
        F.regexp_replace(field, r'\A"|"\z', ""), F.lit('""'), F.lit('"')
    )
    return F.nullif(unquoted, F.lit(""))


def parse_zone_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse the numbered lines of a zone file; return the zones and the invalid lines.

    A valid line has exactly four well-formed fields, the first an unsigned integer; the header is
    therefore invalid too. Spark's CSV reader would repair stray quotes heuristically, so the lines
    are matched against a regex instead. Only empty fields are null, and duplicate ids are resolved
    by keeping the last line.
    """
    line = F.regexp_replace("line_text", r"\r\z", "")
    is_valid = line.rlike(_ZONE_LINE_PATTERN)
    attributes = F.struct(
        *(
            _extract_csv_field(line, i).alias(name)
            for i, name in enumerate(ZONE_ATTRIBUTES, start=2)
        )
    )
    zones = (
        lines.filter(is_valid)
        .groupBy(_extract_csv_field(line, 1).try_cast("long").alias("locationid"))
        .agg(F.max_by(attributes, "line_no").alias("zone"))
        .select("locationid", "zone.*")
    )
    return zones, lines.filter(~is_valid)


def merge_zones(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert incoming zones into the current ones, adding ``action`` and ``previous_name``.

    The action is ``inserted``, ``updated``, ``unchanged``, or ``retained`` for a zone that is
    missing from ``incoming``.
    """
    old = current.select("locationid", F.struct(*ZONE_ATTRIBUTES).alias("old"))
    new = incoming.select("locationid", F.struct(*ZONE_ATTRIBUTES).alias("new"))
    action = (
        F.when(F.isnull("old"), "inserted")
        .when(F.isnull("new"), "retained")
        .when(F.col("old").eqNullSafe(F.col("new")), "unchanged")
        .otherwise("updated")
    )
    return old.join(new, "locationid", "full").select(
        "locationid",
        *(F.coalesce("new", "old")[name].alias(name) for name in ZONE_ATTRIBUTES),
        action.alias("action"),
        F.col("old.zone_name").alias("previous_name"),
    )
