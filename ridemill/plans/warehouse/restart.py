"""Service table loads that can resume after an interruption at any point."""

from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemill.functions.money import to_cents, from_cents
from ridemill.operators.frames import literal_frame, union_all
from ridemill.schemas import STRING, build_schema
from ridemill.services import DEFAULT_YEAR
from ridemill.session import run_concurrently
from ridemill.sources.deliveries import LEDGER_SCHEMA
from ridemill.sources.landing import read_delivered_files
from ridemill.sources.raw import get_input_path
from ridemill.sources.tracked import TrackedTable
from ridemill.sources.warehouse import Warehouse
from ridemill.sources.workspace import make_unique_path


def file_totals(table: TrackedTable) -> DataFrame:
    """Return ``raw_rows``, ``loaded_rows`` and the total ``paid`` for each loaded file."""
    total_paid = (
        from_cents(F.sum(to_cents("total_amount")))
        if table.service.metered
        else F.lit(None)
    )
    loaded_totals_df = (
        table.read()
        .groupBy("source_file")
        .agg(F.count("*").alias("loaded_rows"), total_paid.cast("double").alias("paid"))
    )
    return (
        table.deliveries()
        .join(loaded_totals_df, "source_file", "left")
        .selectExpr(
            f"'{table.service.name}' AS service",
            "source_file",
            "raw_rows",
            "coalesce(loaded_rows, 0) AS loaded_rows",
            "paid",
        )
    )


def load_unfinished_files(
    spark: SparkSession, data_dir: str, target: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Load pending files into the three service tables under ``target``; return one row per file.

    Unlike the initial loads, this is safe to rerun after an interruption or when new files arrive.
    """

    def load_pending_files(table: TrackedTable) -> list[tuple]:
        loaded_deliveries = table.load(*_read_raw_files(table, data_dir))
        return [(table.service.name, *delivery[:3]) for delivery in loaded_deliveries]

    tables = Warehouse(spark, target).service_tables(year)
    load_results = run_concurrently(
        spark, (partial(load_pending_files, table) for table in tables)
    )
    return literal_frame(
        spark,
        chain(*load_results),
        build_schema(build_schema(service=STRING), LEDGER_SCHEMA[:3]),
    )


def _read_raw_files(table: TrackedTable, data_dir: str) -> list[DataFrame]:
    source_path = get_input_path(data_dir, table.service.raw_table)
    return read_delivered_files(table.spark, source_path, table.service).kinds


def _simulate_interrupted_load(table: TrackedTable, data_dir: str) -> None:
    """Simulate a crash: commit half of the pending files and write one more without committing."""
    raw_dfs = _read_raw_files(table, data_dir)
    pending = table.pending(*raw_dfs)
    midpoint = len(pending) // 2
    batches = [
        batch
        for batch in (pending[:midpoint], pending[midpoint : midpoint + 1])
        if batch
    ]
    load_ids = run_concurrently(
        table.spark, (partial(table.write, batch, *raw_dfs) for batch in batches)
    )
    if midpoint:
        table.commit(load_ids[0], batches[0])


def resume_interrupted_load(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Simulate crash recovery by interrupting the loads halfway and restarting them.

    Fails if another run after the restart still finds files to load. Returns each file's raw row
    count, loaded row count, and the revenue of its loaded rows.
    """
    target = target or make_unique_path(spark, "tracked")
    tables = Warehouse(spark, target).service_tables(year)
    run_concurrently(
        spark,
        (partial(_simulate_interrupted_load, table, data_dir) for table in tables),
    )
    load_unfinished_files(spark, data_dir, target, year)
    if not load_unfinished_files(spark, data_dir, target, year).isEmpty():
        raise RuntimeError(f"the restart left files unfinished in {target}")
    return union_all(
        run_concurrently(spark, (partial(file_totals, table) for table in tables))
    )
