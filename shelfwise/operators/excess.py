"""Money tied up in stock that the network will not sell soon."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..policy import Policy
from ..sources.store import checkpoint_dir


def excess_stock(snapshot: DataFrame, daily: DataFrame, policy: Policy) -> DataFrame:
    """Per product, fresh stock beyond ``target_days_of_supply`` days of the demand of the history window.

    Products without sales count with all their stock.
    """
    sold = daily.filter(F.col("transaction_date") < F.lit(policy.run_date)).groupBy("product_id").agg(
        F.sum("daily_demand").alias("sold"))
    stock = snapshot.groupBy("product_id").agg(
        F.sum("quantity_available").alias("available_units"), F.max("unit_cost").alias("unit_cost"))
    needed = F.col("units_sold") * F.lit(policy.target_days_of_supply) / F.lit(float(policy.history_days))
    return (
        stock.join(sold, "product_id", "left")
        .withColumn("units_sold", F.greatest(F.coalesce("sold", F.lit(0)), F.lit(0)))
        .withColumn("excess_units", F.col("available_units") - needed)
        .filter("excess_units > 0.000001")
        .select("product_id", "available_units", "units_sold", "excess_units",
                (F.col("excess_units") * F.col("unit_cost")).alias("excess_value"))
    )


def with_cumulative_share(rows: DataFrame, value: str, key: str) -> DataFrame:
    """``rows``, largest ``value`` first, with the share of the whole sum that they hold up to each row.

    Rows are dealt by range of value and stored, so that each task adds up its own range and only one sum per
    range is put in order by a single task. Rows without a value come last and have no share.
    """
    largest_first = [F.desc_nulls_last(value), F.col(key)]
    checkpoint_dir(rows.sparkSession)
    dealt = rows.repartitionByRange(*largest_first).withColumn("_range", F.spark_partition_id()).checkpoint()
    ranges = dealt.groupBy("_range").agg(F.coalesce(F.sum(value), F.lit(0.0)).alias("_sum"))
    everything = Window.partitionBy(F.lit(0))
    before = ranges.select(
        "_range", F.sum("_sum").over(everything).alias("_all"),
        (F.sum("_sum").over(everything.orderBy("_range")) - F.col("_sum")).alias("_before"),
    )
    within = F.sum(value).over(Window.partitionBy("_range").orderBy(*largest_first).rowsBetween(
        Window.unboundedPreceding, Window.currentRow))
    share = F.when(F.col(value).isNotNull(), F.try_divide(F.col("_before") + within, F.col("_all")))
    return (
        dealt.join(F.broadcast(before), "_range")
        .select(*rows.columns, share.alias("cumulative_share"))
        .orderBy(*largest_first)
    )


def excess_stock_report(snapshot: DataFrame, daily: DataFrame, policy: Policy) -> DataFrame:
    """Excess stock by value, largest first, with the share of all tied-up money up to each product."""
    return with_cumulative_share(excess_stock(snapshot, daily, policy), "excess_value", "product_id")
