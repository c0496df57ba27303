"""Payment type analysis and refund reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermill.functions.numbers import money_sum, percent, rounded_mean
from tiermill.functions.predicates import all_positive
from tiermill.functions.times import month_label
from tiermill.operators.series import percent_of_group
from tiermill.plans.taxi.data import (
    DROPOFF_ZONE_COL,
    DROPOFF_TIME_COL,
    PICKUP_TIME_COL,
    PICKUP_ZONE_COL,
    read_trips,
)
from tiermill.plans.taxi.measures import billed, trips_and_revenue


def payment_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize billed trips, revenue and recorded tips by payment type.

    The result shows why tip statistics must be restricted to card payments.
    """
    summary = (
        read_trips(spark, data_dir)
        .where(billed())
        .groupBy("payment_type")
        .agg(
            *trips_and_revenue(),
            rounded_mean("tip_amount").alias("mean_tip"),
            percent(F.count_if(all_positive("tip_amount")), F.count("*")).alias(
                "tipped_pct"
            ),
        )
    )
    return summary.withColumn("share_pct", percent_of_group("trips"))


def refund_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate total and unmatched refunds per pickup month.

    A refund is a row with a negative total. It matches a charge with the same timestamps, zones and
    absolute amount in any file. Duplicates count once. Matching uses a group-by instead of a join
    to avoid row explosion on heavily duplicated trips.
    """
    total = F.col("total_amount")
    amount = F.col("amount")
    refunds = (
        read_trips(spark, data_dir)
        .groupBy(
            PICKUP_TIME_COL,
            DROPOFF_TIME_COL,
            PICKUP_ZONE_COL,
            DROPOFF_ZONE_COL,
            F.abs(total).alias("amount"),
        )
        .agg(
            F.bool_or(total < 0).alias("refunded"),
            F.bool_and(total < 0).alias("unmatched"),
        )
        .where("refunded")
    )
    return refunds.groupBy(month_label(PICKUP_TIME_COL).alias("pickup_month")).agg(
        F.count("*").alias("refunds"),
        money_sum(amount).alias("refunded_amount"),
        F.count_if("unmatched").alias("unmatched_refunds"),
        money_sum(F.when(F.col("unmatched"), amount).otherwise(0)).alias(
            "unmatched_amount"
        ),
    )
