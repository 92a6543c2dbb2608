"""Tables with numbered versions, such as one per streaming micro-batch.

Overwriting a Parquet directory in place loses data if the job fails midway. Instead, each write
attempt uses its own directory, which is committed once Spark adds the ``_SUCCESS`` marker. Nothing
is overwritten, readers never see a partial version, and writes are idempotent. Concurrent writers
are not supported.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridemill.operators.frames import union_all
from ridemill.sources.files import join_path, glob
from ridemill.sources.tables import read_table_from_paths, save_rows

# A keyed table writes a full snapshot at every version that is a multiple of this interval.
SNAPSHOT_INTERVAL = 16


class VersionedTable:
    """A table with one directory per version. Versions are either snapshots or appends to a log."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema

    def _folders(self) -> dict[int, str]:
        success_markers = glob(self.spark, join_path(self.path, "v*/_SUCCESS"))
        dir_names = (marker.split("/")[-2] for marker in success_markers)
        return {
            int(name[1:].split("-")[0]): join_path(self.path, name)
            for name in dir_names
        }

    def _read(self, paths: Sequence[str]) -> DataFrame:
        return read_table_from_paths(self.spark, paths, self.schema)

    def _save(self, df: DataFrame, version_dir: str) -> None:
        save_rows(df, version_dir)

    def next_version(self) -> int:
        """Return the next version number, or 0 for a new table."""
        return max(self._folders(), default=-1) + 1

    def write(self, df: DataFrame, version: int) -> None:
        """Write ``df`` as the given version, unless that version is already committed."""
        if version in self._folders():
            # A streaming query commits its state only if the replayed batch is fully consumed.
            df.write.format("noop").mode("append").save()
            return
        version_dir = join_path(self.path, f"v{version:010d}-{uuid.uuid4().hex}")
        self._save(df.selectExpr(*self.schema.names), version_dir)

    def read(self, start: int = 0, stop: float = float("inf")) -> DataFrame:
        """Read all versions from ``start`` (inclusive) to ``stop`` (exclusive)."""
        return self._read(
            [path for n, path in self._folders().items() if start <= n < stop]
        )

    def latest(self) -> DataFrame:
        """Read the latest version, or return an empty DataFrame if there is none."""
        return self._read(list(self._folders().values())[-1:])


class ScopedLog(VersionedTable):
    """An append-only log optimized for reads that filter on a single column.

    That column, ``scope``, must have low cardinality, like a date or file name. Each version is
    partitioned by ``partition_expr``, a number derived from the scope column, such as the month.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        scope: str,
        partition_expr: Column,
    ):
        super().__init__(spark, path, schema)
        self.scope = scope
        self._part = F.coalesce(partition_expr.cast("string"), F.lit("none")).alias(
            "part"
        )

    def _parts(self, paths: Sequence[str]) -> list[str]:
        return [
            partition
            for path in paths
            for partition in glob(self.spark, join_path(path, "part=*"))
        ]

    def _read(self, paths: Sequence[str]) -> DataFrame:
        return super()._read(self._parts(paths))

    def _save(self, df: DataFrame, version_dir: str) -> None:
        rebalanced_df = df.select("*", self._part).hint("rebalance", "part")
        save_rows(
            rebalanced_df.sortWithinPartitions("part", self.scope), version_dir, "part"
        )

    def read_for(self, batch_df: DataFrame, stop: float = float("inf")) -> DataFrame:
        """Read rows before version ``stop`` whose scope value appears in ``batch_df`` (null-safe).

        Collects the distinct scope values to the driver for partition pruning.
        """
        version_dirs = [path for n, path in self._folders().items() if n < stop]
        scope_rows = (
            batch_df.select(self.scope, self._part).distinct().collect()
            if version_dirs
            else []
        )
        partitions = {f"part={partition}" for _, partition in scope_rows}
        pruned_df = super()._read(
            [
                path
                for path in self._parts(version_dirs)
                if path.split("/")[-1] in partitions
            ]
        )
        values = [value for value, _ in scope_rows]
        in_scope = F.col(self.scope).isin(
            [value for value in values if value is not None]
        )
        return pruned_df.filter(
            in_scope | F.isnull(self.scope) if None in values else in_scope
        )


class KeyedTable(VersionedTable):
    """A merge-on-read table with one row per key. Versions between snapshots hold only changes."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
    ):
        super().__init__(spark, path, schema)
        self.keys = keys

    def _newest(self, version_dfs: Sequence[DataFrame]) -> DataFrame:
        if len(version_dfs) == 1:
            return version_dfs[0]
        combined_df = union_all(
            df.withColumn("_layer", F.lit(n)) for n, df in enumerate(version_dfs)
        )
        row_num = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(F.desc("_layer"))
        )
        return (
            combined_df.withColumn("_age", row_num)
            .filter("_age = 1")
            .drop("_age", "_layer")
        )

    def _layers(self) -> list[DataFrame]:
        version_dirs = self._folders()
        snapshot_version = max(
            (n for n in version_dirs if n % SNAPSHOT_INTERVAL == 0), default=0
        )
        return [
            self._read([path])
            for n, path in version_dirs.items()
            if n >= snapshot_version
        ]

    def upsert(self, updates_df: DataFrame, version: int) -> None:
        """Upsert ``updates_df`` by key, writing the result as the given version."""
        if version % SNAPSHOT_INTERVAL == 0:
            updates_df = self._newest([*self._layers(), updates_df])
        self.write(updates_df, version)

    def latest(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._newest(self._layers() or [self._read([])])
