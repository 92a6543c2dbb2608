"""Three reports on the top season, period, weekday and zone.

The two sheets preserve legacy behaviour so that figures stay comparable with earlier reports: they
count stored labels, which differ between services, and zone table rows instead of trips.
Use ``answer_questions_as_asked`` for new work.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridemill.functions.labels import (
    calendar_labels,
    calendar_season,
    canonical_period,
    weekday_name,
)
from ridemill.functions.money import to_cents, from_cents
from ridemill.operators.frames import explode_variants, union_all
from ridemill.operators.ranking import count_labels, rank_by, get_top_per_question
from ridemill.operators.zones import join_zones
from ridemill.plans.warehouse.refresh import get_or_create_combined_table
from ridemill.services import DEFAULT_YEAR, FHV, YELLOW
from ridemill.sources.warehouse import read_labelled_trips, read_trips, read_zones

# Legacy behaviour: the stored-label sheet double-counts yellow revenue and excludes green.
_YELLOW_PAYMENT_WEIGHT = 2


def _count_stored_labels(combined_df: DataFrame) -> DataFrame:
    label_columns = {
        "season": "season",
        "period": "pickup_period",
        "weekday": "day_of_week",
    }
    return count_labels(
        combined_df,
        {question: F.col(column) for question, column in label_columns.items()},
    )


def rides_by_stored_label(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return the ride count, share and rank of every stored season, period and weekday label.

    Shows the margin behind the sheet's top answers, and how inconsistent spellings split the counts.
    """
    counts_df = _count_stored_labels(read_labelled_trips(spark, data_dir, year))
    share = F.col("rides") / F.sum("rides").over(Window.partitionBy("question"))
    return counts_df.withColumnRenamed("amount", "rides").withColumns(
        {"share": share, "rides_rank": rank_by("rides", "question")}
    )


def answer_stored_label_sheet(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Answer the five-question sheet: top stored season, period, weekday, zone and zone by revenue.

    ``zone`` is the name shared by the most locations; ``paid`` is twice a zone's yellow revenue.
    """
    zones_df = read_zones(spark, data_dir)
    ride_counts_df = _count_stored_labels(
        get_or_create_combined_table(spark, data_dir, year)
    )
    location_revenue_df = (
        read_trips(spark, data_dir, ["pickup_location_id", "total_amount"], [YELLOW])
        .filter("total_amount IS NOT NULL")
        .groupBy("pickup_location_id")
        .agg(F.sum(to_cents("total_amount")).alias("cents"))
    )
    zone_revenue_df = (
        join_zones(location_revenue_df, zones_df, "pickup", how="inner")
        .groupBy(F.lit("paid").alias("question"), F.col("pickup_zone").alias("label"))
        .agg(from_cents(F.sum("cents") * _YELLOW_PAYMENT_WEIGHT).alias("amount"))
    )
    return get_top_per_question(
        union_all(
            [
                ride_counts_df,
                count_labels(zones_df, {"zone": F.col("zone_name")}),
                zone_revenue_df,
            ]
        )
    )


def answer_calendar_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer the seven-statement sheet: top season by month, period, weekday, zone and service zone.

    ``period_with_ties`` lists all top-ranked stored periods, normalising labels only after counting.
    """
    ride_counts_df = count_labels(
        get_or_create_combined_table(spark, data_dir),
        {
            "season": calendar_season("pickup_time"),
            "period": F.col("pickup_period"),
            "weekday_number": F.dayofweek("pickup_time"),
            "weekday_name": weekday_name("pickup_time"),
        },
    )
    location_counts_df = count_labels(
        read_zones(spark, data_dir),
        {name: F.col(name) for name in ("zone_name", "service_zone")},
    )
    top_periods_df = (
        ride_counts_df.filter("question = 'period' AND label IS NOT NULL")
        .withColumn("place", rank_by("amount", "question"))
        .filter("place = 1")
        .select(
            F.lit("period_with_ties").alias("question"),
            canonical_period(F.col("label")).alias("label"),
            "amount",
        )
    )
    answers_df = get_top_per_question(
        ride_counts_df.unionByName(location_counts_df)
    ).unionByName(top_periods_df)
    return answers_df.withColumnRenamed("amount", "group_size")


def aggregate_question_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ``amount`` by ``question`` and ``label``: revenue for ``paid``, otherwise ride count.

    Each service is counted once, using the same calendar. One scan of the trips covers all five
    questions. Revenue is null for a zone whose metered trips all have a null total.
    """
    labels = calendar_labels("pickup_time")
    totals_df = (
        read_trips(
            spark, data_dir, ["pickup_time", "pickup_location_id", "total_amount"]
        )
        .groupBy(
            "pickup_location_id", *(label.alias(name) for name, label in labels.items())
        )
        .agg(
            F.count("*").cast("double").alias("rides"),
            F.sum(to_cents("total_amount")).alias("cents"),
            F.some(F.col("service") != FHV.name).alias("is_metered"),
        )
    )
    measures = {question: (question, "rides") for question in labels}
    measures["zone"] = ("pickup_zone", "rides")
    measures["paid"] = ("if(is_metered, pickup_zone, NULL)", "cents")
    exploded_measures = explode_variants(
        *(
            {
                "question": F.lit(question),
                "label": F.expr(label),
                "amount": F.col(amount),
            }
            for question, (label, amount) in measures.items()
        )
    )
    amount = F.when(F.col("question") == "paid", from_cents("amount")).otherwise(
        F.col("amount")
    )
    return (
        join_zones(totals_df, read_zones(spark, data_dir), "pickup")
        .select(exploded_measures)
        .filter("label IS NOT NULL")
        .groupBy("question", "label")
        .agg(F.sum("amount").alias("amount"))
        .withColumn("amount", amount)
    )


def answer_questions_as_asked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top season, period, weekday and zone by pickups, and the top zone by revenue.

    Each service is counted once, using the same calendar.
    """
    return get_top_per_question(
        aggregate_question_amounts(spark, data_dir).filter("amount IS NOT NULL")
    )
