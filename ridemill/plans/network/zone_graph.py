"""Graph analysis with known zones as nodes and trips between distinct zones as edges."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemill.functions.clock import trip_duration_seconds
from ridemill.functions.money import sum_or_zero
from ridemill.operators.graph import label_pointer_components, page_rank, shortest_paths
from ridemill.operators.quantiles import exact_quantiles
from ridemill.operators.zones import join_zones
from ridemill.schemas import ROUTE_COLUMNS, TIME_COLUMNS
from ridemill.sources.warehouse import read_trips, read_zones
from ridemill.sources.workspace import checkpoint


def _read_interzone_trips(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    trips = read_trips(spark, data_dir, [*ROUTE_COLUMNS, *columns])
    return trips.filter("pickup_location_id != dropoff_location_id")


def _build_known_zone_edges(
    routes: DataFrame, zones: DataFrame, weight_column: str
) -> DataFrame:
    """Return checkpointed edges between known zones: ``src``, ``dst`` and the weight column."""
    matched_routes = join_zones(routes, zones, "pickup", "dropoff", how="inner")
    return checkpoint(
        matched_routes.selectExpr(
            "pickup_location_id AS src", "dropoff_location_id AS dst", weight_column
        )
    )


def _build_flow_graph(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the nodes and edges, with each edge's trip count as its ``weight``."""
    zones = read_zones(spark, data_dir)
    routes = (
        _read_interzone_trips(spark, data_dir)
        .groupBy(*ROUTE_COLUMNS)
        .agg(F.count("*").alias("weight"))
    )
    return zones.selectExpr("locationid AS id"), _build_known_zone_edges(
        routes, zones, "weight"
    )


def zone_flow_rank(
    spark: SparkSession, data_dir: str, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank of each zone, with edges weighted by trip count.

    At each step the random walk follows an outgoing trip with probability ``damping``, and
    otherwise teleports to a random zone. The scores sum to 1.
    """
    nodes, edges = _build_flow_graph(spark, data_dir)
    ranks = page_rank(nodes, edges, damping)
    for endpoint, count_column in (("src", "trips_out"), ("dst", "trips_in")):
        trip_counts = edges.groupBy(F.col(endpoint).alias("id")).agg(
            F.sum("weight").alias(count_column)
        )
        ranks = ranks.join(trip_counts, "id", "left").fillna(0, [count_column])
    return ranks.withColumnRenamed("id", "locationid")


def zone_fastest_paths(
    spark: SparkSession, data_dir: str, min_trips: int = 3, min_seconds: int = 60
) -> DataFrame:
    """Estimate travel times between zones as all-pairs shortest paths over median route durations.

    A route becomes an edge if it has at least ``min_trips`` trips lasting ``min_seconds`` or more.
    """
    trip_durations = (
        _read_interzone_trips(spark, data_dir, *TIME_COLUMNS)
        .withColumn("seconds", F.floor(trip_duration_seconds()))
        .filter(F.col("seconds") >= min_seconds)
    )
    medians = exact_quantiles(
        trip_durations, ROUTE_COLUMNS, "seconds", cost=Fraction(1, 2)
    )
    edges = _build_known_zone_edges(
        medians.filter(F.col("size") >= min_trips), read_zones(spark, data_dir), "cost"
    )
    return (
        shortest_paths(edges)
        .join(edges.withColumnRenamed("cost", "direct_seconds"), ["src", "dst"], "left")
        .selectExpr(
            "src AS from_location_id",
            "dst AS to_location_id",
            "cost AS path_seconds",
            "int(hops) AS links",
            "direct_seconds",
        )
    )


def zone_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into catchment areas by linking each to its most frequent destination.

    Each weakly connected component is one catchment, identified by its smallest location ID.
    ``catchment_trips`` counts the trips from any of its zones to a different known zone.
    """
    nodes, edges = _build_flow_graph(spark, data_dir)
    departures = edges.groupBy(F.col("src").alias("id")).agg(
        F.min_by("dst", F.struct(-F.col("weight"), "dst")).alias("top_destination"),
        F.sum("weight").alias("trips"),
    )
    locations = nodes.join(departures, "id", "left")
    pointers = locations.select("id", F.coalesce("top_destination", "id").alias("next"))
    members = locations.join(label_pointer_components(pointers), "id")
    catchments = members.groupBy("component").agg(
        F.min("id").alias("catchment_id"),
        F.count("*").cast("int").alias("catchment_size"),
        sum_or_zero("trips").alias("catchment_trips"),
    )
    return members.join(catchments, "component").select(
        F.col("id").alias("locationid"),
        "top_destination",
        "catchment_id",
        "catchment_size",
        "catchment_trips",
    )
