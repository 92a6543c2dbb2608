"""Incrementally update totals per pickup location when files are resent."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemill.functions.money import from_cents, sum_cents
from ridemill.operators.cleaning import trip_records
from ridemill.operators.frames import literal_frame, union_all
from ridemill.operators.repeats import deduplicate_records
from ridemill.schemas import DELIVERY_SCHEMA, DOUBLE, LONG, build_schema
from ridemill.services import YELLOW, Service
from ridemill.sources.deliveries import (
    LEDGER_SCHEMA,
    Delivery,
    build_delivery_lookup,
    find_pending_deliveries,
    filter_by_deliveries,
)
from ridemill.sources.files import join_path
from ridemill.sources.raw import read_raw, read_resent
from ridemill.sources.versioned import VersionedTable
from ridemill.sources.workspace import make_unique_path

_TOTALS_SCHEMA = build_schema(location_id=LONG, trips=LONG, cents=DOUBLE)


def _sum_journal_entries(entries_df: DataFrame, *group_cols: str) -> DataFrame:
    totals_df = entries_df.groupBy(*group_cols, "location_id").agg(
        F.sum("trips").alias("trips"), F.sum("cents").alias("cents")
    )
    return totals_df.filter("trips > 0")


class ZoneTotals:
    """Stored trip counts and revenue per pickup location, backed by a journal of per-file deltas.

    Applying deliveries first writes a journal version that reverses the files' previous
    contributions and adds their new ones. It then writes a totals version by adding those entries
    to the previous totals. Only rows from new deliveries are cleaned. If a run is interrupted
    between the two writes, the next run applies the outstanding journal entries.
    """

    def __init__(self, spark: SparkSession, path: str, service: Service = YELLOW):
        self.service = service
        self._journal = VersionedTable(
            spark,
            join_path(path, "journal"),
            build_schema(LEDGER_SCHEMA, _TOTALS_SCHEMA),
        )
        self._totals = VersionedTable(spark, join_path(path, "totals"), _TOTALS_SCHEMA)

    def read(self) -> DataFrame:
        """Return the current totals as ``location_id``, ``trips`` and ``cents``."""
        return self._totals.latest()

    def original(self) -> DataFrame:
        """Return the totals of the original files, ignoring later deliveries."""
        return _sum_journal_entries(self._journal.read().filter("delivered_at IS NULL"))

    def apply(self, raw_df: DataFrame) -> None:
        """Apply the deliveries in ``raw_df`` that are newer than those already in the journal."""
        if pending := find_pending_deliveries(
            [raw_df], self._journal.read().filter("raw_rows IS NOT NULL")
        ):
            self._journal.write(
                self._entries(raw_df, pending), self._journal.next_version()
            )
        next_totals_version = self._totals.next_version()
        next_journal_version = self._journal.next_version()
        if next_totals_version < next_journal_version:
            changes_df = self._journal.read(start=next_totals_version)
            self._totals.write(
                _sum_journal_entries(union_all([self.read(), changes_df])),
                next_journal_version - 1,
            )

    def _entries(self, raw_df: DataFrame, deliveries: Sequence[Delivery]) -> DataFrame:
        lookup_df = build_delivery_lookup(raw_df.sparkSession, deliveries)
        records_df = trip_records(filter_by_deliveries(raw_df, lookup_df), self.service)
        additions_df = (
            deduplicate_records(
                records_df,
                [*DELIVERY_SCHEMA.names, "pickup_location_id", "total_amount"],
            )
            .groupBy(
                *DELIVERY_SCHEMA.names, F.col("pickup_location_id").alias("location_id")
            )
            .agg(F.count("*").alias("trips"), sum_cents("total_amount").alias("cents"))
        )
        superseded_df = (
            self._journal.read().drop("delivered_at").join(lookup_df, "source_file")
        )
        reversals_df = _sum_journal_entries(
            superseded_df, *DELIVERY_SCHEMA.names
        ).withColumns({"trips": -F.col("trips"), "cents": -F.col("cents")})
        # Add a ledger entry per delivery so that deliveries with no trips are also recorded.
        return union_all(
            [
                additions_df,
                reversals_df,
                literal_frame(raw_df.sparkSession, deliveries, LEDGER_SCHEMA),
            ]
        )


def maintain_zone_totals(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store yellow totals per pickup location and return them before and after applying resends.

    The updated totals match a full rebuild, but the update processes only the resent files.
    """
    totals = ZoneTotals(spark, target or make_unique_path(spark, "zone-totals"))
    totals.apply(read_raw(spark, data_dir, YELLOW))
    before_df = totals.original().toDF("location_id", "trips_before", "cents_before")
    totals.apply(read_resent(spark, data_dir))
    after_df = totals.read().toDF("location_after", "trips_after", "cents_after")
    return (
        before_df.join(after_df, F.expr("location_id <=> location_after"), "full")
        .fillna(0, ["trips_before", "trips_after", "cents_before", "cents_after"])
        .select(
            F.coalesce("location_id", "location_after").alias("location_id"),
            "trips_before",
            "trips_after",
            from_cents("cents_before").alias("paid_before"),
            from_cents("cents_after").alias("paid_after"),
        )
    )
