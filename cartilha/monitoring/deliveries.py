"""Delivery health metrics for the rate update queue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.functions.times import parse_instant, seconds_between
from cartilha.plans.catalog import read_tables
from cartilha.sources.names import BRONZE_EVENTS

LATE_AFTER_SECONDS = 3600
DELAY_PERCENTILES = (50, 95, 99)

# Accuracy for percentile_approx. The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def summarise_delivery_health(events: DataFrame) -> DataFrame:
    """Compute exact counts of malformed and late messages, and delay quantiles, by delivery day."""
    delay = seconds_between(parse_instant(F.col("timestamp_evento")), "_consumido_ts")
    probabilities = [percentile / 100 for percentile in DELAY_PERCENTILES]
    daily_metrics = (
        events.select(F.col("dt").alias("dia"), "legivel", delay.alias("delay"))
        .groupBy("dia")
        .agg(
            F.count("*").alias("entregas"),
            F.count_if(~F.col("legivel")).alias("ilegiveis"),
            F.count("delay").alias("com_horario"),
            F.count_if(F.col("delay") > LATE_AFTER_SECONDS).alias("atrasadas"),
            F.percentile_approx("delay", probabilities, _QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
    )
    quantile_cols = {
        f"atraso_p{percentile}_s": F.col("quantiles")[index]
        for index, percentile in enumerate(DELAY_PERCENTILES)
    }
    return daily_metrics.withColumns(quantile_cols).drop("quantiles")


def event_delivery_health(spark: SparkSession, location: str) -> DataFrame:
    """Report the queue's daily volume, malformed message count and delivery delay."""
    return summarise_delivery_health(*read_tables(spark, location, BRONZE_EVENTS))
