"""A service table that tracks which file deliveries it contains. All load jobs write to it.

Each load writes a new directory under ``loads``: first the cleaned ``trips``, then a ``ledger`` of
their source deliveries. Completing the ledger write commits the load, and readers see the latest
committed delivery of each file. Data is never moved or overwritten, so a file remains readable
while it is being replaced.

Initial loads, restarts, redelivered files and replayed micro-batches all follow the same rule: load
only deliveries newer than those in the ledgers. Concurrent writers are not supported.
"""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridemill import schemas
from ridemill.operators.cleaning import REJECTED_SCHEMA, clean_files, mark_unconvertible
from ridemill.operators.frames import literal_frame, union_all
from ridemill.services import DEFAULT_YEAR, Service
from ridemill.session import run_concurrently
from ridemill.sources.deliveries import (
    LEDGER_SCHEMA,
    Delivery,
    build_delivery_lookup,
    find_pending_deliveries,
    filter_by_deliveries,
)
from ridemill.sources.files import join_path, glob
from ridemill.sources.tables import (
    broadcast_if_stored_small,
    create_table,
    read_table_from_paths,
    require_tables_absent,
    save_rows,
)

# Commit once a batch reaches this many rows, to limit the work lost on failure. Each commit may
# need a full scan of the raw input, so very large loads use bigger batches to cap the commit count.
ROWS_PER_COMMIT = 200_000_000
MAX_COMMITS = 16
# Entries allowed in a table directory. A stream writing to the table keeps its checkpoint there.
_TABLE_DIR_ENTRIES = {"schema", "loads", "checkpoint"}


def _batch_into_commits(pending: Sequence[Delivery]) -> Iterator[list[Delivery]]:
    target_rows = max(
        ROWS_PER_COMMIT, sum(delivery.raw_rows for delivery in pending) / MAX_COMMITS
    )
    batch, row_count = [], 0
    for delivery in pending:
        batch.append(delivery)
        row_count += delivery.raw_rows
        if row_count >= target_rows or delivery is pending[-1]:
            yield batch
            batch, row_count = [], 0


class TrackedTable:
    """A service's cleaned trips, containing the latest delivery of each file exactly once."""

    def __init__(
        self, spark: SparkSession, path: str, service: Service, year: int = DEFAULT_YEAR
    ):
        self.spark = spark
        self.path = path
        self.service = service
        self.year = year
        self.schema = schemas.build_schema(
            schemas.DELIVERY_SCHEMA, service.table_schema
        )

    def exists(self) -> bool:
        """Return whether the table was created or a load was started, even one that failed."""
        return bool(glob(self.spark, join_path(self.path, "{schema,loads}")))

    def loads(self) -> list[str]:
        """Return the IDs of the committed loads."""
        success_markers = glob(
            self.spark, join_path(self.path, "loads/*/ledger/_SUCCESS")
        )
        return [marker.split("/")[-3] for marker in success_markers]

    def part(self, load: str, name: str) -> str:
        """Return the path of a load's ``trips``, ``ledger`` or auxiliary table."""
        return join_path(self.path, f"loads/{load}/{name}")

    def _ledger(self, load_ids: Sequence[str]) -> DataFrame:
        paths = [self.part(load, "ledger") for load in load_ids]
        return read_table_from_paths(
            self.spark, paths, schemas.build_schema(LEDGER_SCHEMA, load=schemas.STRING)
        )

    def _history(self, load_ids: Sequence[str]) -> DataFrame:
        latest_time = F.max("delivered_at").over(Window.partitionBy("source_file"))
        return self._ledger(load_ids).withColumn(
            "is_held", latest_time.eqNullSafe(F.col("delivered_at"))
        )

    def deliveries(self) -> DataFrame:
        """Return the current delivery of each file, with the ``LEDGER_SCHEMA`` columns."""
        return (
            self._history(self.loads()).filter("is_held").select(*LEDGER_SCHEMA.names)
        )

    def stamps(self) -> dict[str, str | None]:
        """Map each loaded file to the stamp of the object it was first loaded from."""
        return dict(
            self._ledger(self.loads())
            .groupBy("source_file")
            .agg(F.max("stamp"))
            .collect()
        )

    def read(self) -> DataFrame:
        """Read the current trips, with ``source_file`` and ``delivered_at`` as the first columns.

        Raises ``FileNotFoundError`` if no load is committed, rather than returning an empty table.
        """

        def read_loads(load_ids: Sequence[str]) -> DataFrame:
            return read_table_from_paths(
                self.spark, [self.part(load, "trips") for load in load_ids], self.schema
            )

        load_ids = self.loads()
        if not load_ids:
            raise FileNotFoundError(
                f"no {self.service.name} load has finished in {self.path}"
            )
        if len(load_ids) == 1:
            return read_loads(load_ids)
        history_df = self._history(load_ids)
        load_states = (
            history_df.groupBy("load")
            .agg(F.every("is_held"), F.some("is_held"))
            .collect()
        )
        fully_current_df = read_loads(
            [load for load, all_current, _ in load_states if all_current]
        )
        partly_superseded = [
            load
            for load, all_current, any_current in load_states
            if any_current and not all_current
        ]
        ledger_paths = (self.part(load, "ledger") for load in load_ids)
        current_deliveries_df = broadcast_if_stored_small(
            history_df.filter("is_held"), *ledger_paths
        )
        return fully_current_df.unionByName(
            filter_by_deliveries(read_loads(partly_superseded), current_deliveries_df)
        )

    def rejected(self) -> DataFrame:
        """Return the raw rows quarantined by committed loads."""
        load_ids = set(self.loads())
        rejected_paths = glob(self.spark, self.part("*", "rejected"))
        committed_paths = [
            path for path in rejected_paths if path.split("/")[-2] in load_ids
        ]
        return read_table_from_paths(self.spark, committed_paths, REJECTED_SCHEMA)

    def create(self) -> None:
        """Create the table's schema, failing if the table exists. Reads need a committed load."""
        require_tables_absent(self.spark, self.path)
        create_table(
            self.spark, join_path(self.path, "schema"), self.service.table_schema
        )

    def pending(
        self, *kinds: DataFrame, stamps: Mapping[str, str] | None = None
    ) -> list[Delivery]:
        """Return the pending deliveries in the raw input, one per file, sorted by file name."""
        dir_entries = {
            path.split("/")[-1] for path in glob(self.spark, join_path(self.path, "*"))
        }
        if dir_entries - _TABLE_DIR_ENTRIES:
            raise ValueError(f"{self.path} holds something other than a service table")
        pending = find_pending_deliveries(kinds, self._ledger(self.loads()))
        return [
            delivery._replace(stamp=(stamps or {}).get(delivery.source_file))
            for delivery in pending
        ]

    def write(
        self,
        deliveries: Sequence[Delivery],
        *kinds: DataFrame,
        quarantine: bool = False,
    ) -> str:
        """Write the deliveries' trips as a new, uncommitted load and return its ID.

        Readers cannot see the load until it is committed. A value that cannot be cast to its
        declared type fails the load, unless ``quarantine`` is set to quarantine the row instead.
        """
        load = uuid.uuid4().hex
        lookup_df = build_delivery_lookup(self.spark, deliveries)
        # Filter on file name so that predicate pushdown can skip other files and row groups.
        file_filter = F.col("source_file").isin(
            [delivery.source_file for delivery in deliveries]
        )
        input_dfs = [
            (
                filter_by_deliveries(df, lookup_df).drop("delivered_at")
                if "delivered_at" in df.columns
                else df
            )
            for df in (raw_df.filter(file_filter) for raw_df in kinds)
        ]
        outputs = {}
        if quarantine and input_dfs:
            flagged_dfs = [mark_unconvertible(df, self.service) for df in input_dfs]
            validation_df = union_all(
                df.select(*REJECTED_SCHEMA.names) for df in flagged_dfs
            )
            outputs["rejected"] = validation_df.filter("failing_column IS NOT NULL")
            error_cols = REJECTED_SCHEMA.names[1:]
            input_dfs = [
                df.filter("failing_column IS NULL").drop(*error_cols)
                for df in flagged_dfs
            ]
        cleaned_dfs = [
            clean_files(df, self.service, self.year, len(deliveries))
            for df in input_dfs
        ]
        if any(delivery.delivered_at for delivery in deliveries):
            cleaned_dfs = [df.join(lookup_df, "source_file") for df in cleaned_dfs]
        outputs["trips"] = union_all(
            [literal_frame(self.spark, [], self.schema), *cleaned_dfs]
        )
        writes = (
            partial(save_rows, df, self.part(load, name))
            for name, df in outputs.items()
        )
        run_concurrently(self.spark, writes)
        return load

    def commit(self, load: str, deliveries: Sequence[Delivery]) -> None:
        """Write a load's ledger, atomically making all of its deliveries visible to readers."""
        ledger_df = literal_frame(self.spark, deliveries, LEDGER_SCHEMA).withColumn(
            "load", F.lit(load)
        )
        save_rows(ledger_df.coalesce(1), self.part(load, "ledger"))

    def load(
        self,
        *kinds: DataFrame,
        stamps: Mapping[str, str] | None = None,
        quarantine: bool = False,
    ) -> list[Delivery]:
        """Load and return the pending deliveries. Each delivery in the input must be complete."""
        pending = self.pending(*kinds, stamps=stamps)
        # Commit the initial load even if it is empty, so that the table becomes readable.
        for batch in _batch_into_commits(pending) if pending or self.loads() else [[]]:
            self.commit(self.write(batch, *kinds, quarantine=quarantine), batch)
        return pending
