"""How long stock was out, from the stock change feed."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import MICROS_PER_HOUR
from ..policy import Policy

UNKNOWN, IN_STOCK, OUT = 0, 1, 2
KEY = ["product_id", "location_id"]


def stockout_hours(updates: DataFrame, policy: Policy, days: int = 7) -> DataFrame:
    """Per product and location, observed hours, hours without stock and the number of stockouts
    in the ``days`` before as_of.

    An update holds until the next one's time, the last one until as_of. Inactive rows and rows
    without a count are not observed, and end a stockout. Of several updates at one instant only
    the one with the highest id has an effect; repeated deliveries fall away with them, in an
    aggregate that starts inside each scan task.
    """
    micros = lambda moment: F.unix_micros(F.lit(moment))
    start, end = micros(policy.as_of - timedelta(days=days)), micros(policy.as_of)
    state = F.when(
        F.col("is_active") & F.col("quantity_available").isNotNull(),
        F.when(F.col("quantity_available") <= 0, F.lit(OUT)).otherwise(F.lit(IN_STOCK)),
    ).otherwise(F.lit(UNKNOWN))
    instants = (
        updates.filter(F.col("last_updated") <= F.lit(policy.as_of))
        .groupBy(*KEY, F.unix_micros("last_updated").alias("since"))
        .agg(F.max_by(state, "update_id").alias("state"))
    )
    in_order = Window.partitionBy(*KEY).orderBy("since")
    until = F.coalesce(F.lead("since").over(in_order), end)
    held = instants.withColumn("held", until - F.greatest("since", start)).filter("held > 0")
    before = F.coalesce(F.lag("state").over(in_order), F.lit(UNKNOWN))
    out = F.col("state") == OUT
    hours = lambda c: F.coalesce(F.sum(c), F.lit(0)) / F.lit(float(MICROS_PER_HOUR))
    return (
        held.withColumn("begins", out & (before != OUT))
        .filter(F.col("state") != UNKNOWN)
        .groupBy(*KEY)
        .agg(
            hours(F.col("held")).alias("observed_hours"),
            hours(F.when(out, F.col("held"))).alias("stockout_hours"),
            F.count_if("begins").alias("stockouts"),
        )
        .select(
            *KEY, "observed_hours", "stockout_hours",
            (F.col("stockout_hours") / F.col("observed_hours")).alias("stockout_share"), "stockouts",
        )
    )
