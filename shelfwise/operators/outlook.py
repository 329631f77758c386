"""Looking ahead and back: forecast demand, projected stock, weekly patterns, and a replay against the reorder policy."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..policy import Policy
from .purchasing import expected_arrivals

HELD_OUT_DAYS = 14
PROJECTED_DAYS = 28
PROFILE_WEEKS = 12
#: Stock and demand below this count as none
NOTHING = 1e-6


def demand_forecast(daily: DataFrame, policy: Policy, days: int = HELD_OUT_DAYS) -> DataFrame:
    """Expected daily demand per analysed product, for the past ``days`` dates and the next ones.

    A date's forecast is the mean over all dates of the history before its period, days without
    sales included. The past period is held out, so its forecasts can be compared with the
    demand that came. One aggregate per product gives both; what it collects is at most one
    value per held-out date.
    """
    today = policy.run_date
    first_held_out = today - timedelta(days=days)
    date, units = F.col("transaction_date"), F.coalesce("daily_demand", F.lit(0))

    def mean_before(day):
        total = F.sum(F.when(date < F.lit(day), units))
        n = (day - policy.history_start.date()).days
        return F.greatest(F.coalesce(total, F.lit(0)) / F.lit(float(n)), F.lit(0.0))

    held_out = (date >= F.lit(first_held_out)) & (date < F.lit(today))
    per_product = daily.groupBy("product_id").agg(
        mean_before(first_held_out).alias("past_level"),
        mean_before(today).alias("level"),
        F.map_from_entries(F.collect_list(F.when(held_out, F.struct(date, units)))).alias("actual"),
        F.count(F.lit(1)).alias("days_of_history"),
    ).filter(F.col("days_of_history") >= F.lit(policy.min_history_days))
    dates = F.sequence(F.lit(first_held_out), F.lit(today + timedelta(days=days - 1)))
    past = F.col("forecast_date") < F.lit(today)
    return per_product.select("*", F.explode(dates).alias("forecast_date")).select(
        "product_id", "forecast_date",
        F.when(past, F.col("past_level")).otherwise(F.col("level")).alias("forecast_demand"),
        F.when(past, F.coalesce(F.col("actual")[F.col("forecast_date")], F.lit(0))).cast("long").alias(
            "actual_demand"
        ),
    )


def policy_backtest(daily: DataFrame, points: DataFrame, policy: Policy) -> DataFrame:
    """Per product, how the reorder policy would have served the demand of the history window.

    Stock starts at the reorder point. Each date, due orders arrive, demand is served while stock
    lasts, and if stock and orders on their way are below the reorder point, an order for the
    shortage and another reorder point's worth is placed, due a planning lead time later. The
    dates are folded in order over one array per product, of one value per date.
    """
    first, lead = policy.history_start.date(), policy.planning_lead_time_days
    in_window = (F.col("transaction_date") >= F.lit(first)) & (F.col("transaction_date") < F.lit(policy.run_date))
    history = daily.filter(in_window & (F.col("daily_demand") > 0)).groupBy("product_id").agg(
        F.map_from_entries(F.collect_list(F.struct("transaction_date", "daily_demand"))).alias("by_date")
    )
    zero = F.lit(0).cast("long")
    dates = F.sequence(F.lit(first), F.lit(policy.run_date - timedelta(days=1)))
    demand = F.transform(dates, lambda d: F.coalesce(F.col("by_date")[d], zero))
    counters = ("served", "stockout_days", "orders", "ordered")

    def state(stock, due, values):
        """Stock, the orders due on each of the next dates, and the running counters."""
        named = [v.cast("long").alias(n) for n, v in zip(counters, values)]
        return F.struct(stock.cast("long").alias("stock"), due.alias("due"), *named)

    def replay(s, d):
        # let-bindings: a one-element array computes each step's values once
        served = F.transform(F.array(s["stock"] + s["due"][0]), lambda have: F.struct(
            have.alias("have"), F.least(have, d).alias("served")))
        coming = F.slice(s["due"], 2, lead - 1)

        def close(x):
            stock = x["have"] - x["served"]
            position = stock + F.aggregate(coming, zero, lambda a, b: a + b)
            order = F.when(position < F.col("r"), F.col("r") - position + F.col("r")).otherwise(zero)
            return F.transform(F.array(order), lambda o: state(
                stock, F.concat(coming, F.array(o)), (
                    s["served"] + x["served"], s["stockout_days"] + (x["served"] < d).cast("long"),
                    s["orders"] + (o > 0).cast("long"), s["ordered"] + o)))[0]

        return F.transform(served, close)[0]

    start = state(F.greatest("r", zero), F.array_repeat(zero, lead), (zero,) * len(counters))
    total = F.aggregate("demand", zero, lambda a, b: a + b)
    return (
        points.filter(F.col("reorder_point").isNotNull())
        .select("product_id", F.col("reorder_point").cast("long").alias("r"))
        .join(history, "product_id", "left")
        .select("product_id", "r", demand.alias("demand"))
        .select("product_id", total.alias("demand_units"), F.aggregate("demand", start, replay).alias("s"))
        .select(
            "product_id", "demand_units", F.col("s.served").alias("served_units"),
            F.try_divide(F.col("s.served").cast("double"), F.col("demand_units").cast("double")).alias("fill_rate"),
            "s.stockout_days", F.col("s.orders").alias("orders_placed"),
            F.col("s.ordered").alias("units_ordered"), F.col("s.stock").alias("closing_stock"),
        )
    )


def stock_projection(availability: DataFrame, orders: DataFrame, policy: Policy, days: int = PROJECTED_DAYS) -> DataFrame:
    """Each product's stock on the next ``days`` dates, the run's date first.

    Orders arrive on their promised day, before the day's mean demand is served; demand that
    finds no stock is lost. Overdue orders and those without a promised day never arrive. The
    dates are folded in order over one row per product.
    """
    first, last = policy.run_date, policy.run_date + timedelta(days=days - 1)
    arrivals = expected_arrivals(orders, first, last).groupBy("product_id").agg(
        F.map_from_entries(F.collect_list(F.struct("expected_delivery", "arriving_units"))).alias("arriving")
    )
    none = F.lit(0.0)
    demand = F.greatest("avg_daily_demand", none)

    def amount(units):
        return F.when(units < NOTHING, none).otherwise(units)

    def next_date(past, date):
        units = F.coalesce(F.col("arriving")[date], F.lit(0).cast("long"))
        stock = F.coalesce(F.try_element_at(past, F.lit(-1))["closing_stock"], F.greatest("total_available", F.lit(0)))
        return F.concat(past, F.array(F.struct(
            date.alias("projection_date"), units.alias("arriving_units"),
            amount(stock + units - demand).alias("closing_stock"), amount(demand - stock - units).alias("unmet_demand"),
        )))

    no_dates = F.array().cast(
        "array<struct<projection_date: date, arriving_units: bigint, closing_stock: double, unmet_demand: double>>")
    return (
        availability.filter(F.col("avg_daily_demand").isNotNull())
        .select("product_id", "total_available", "avg_daily_demand")
        .join(arrivals, "product_id", "left")
        .select("product_id", F.inline(F.aggregate(F.sequence(F.lit(first), F.lit(last)), no_dates, next_date)))
    )


def seasonal_demand_profile(daily: DataFrame, policy: Policy, weeks: int = PROFILE_WEEKS) -> DataFrame:
    """Per analysed product and weekday (Monday is 1), mean demand, its ratio to the overall mean, and the share
    of the variation between dates that weekdays explain.

    It looks at the last ``weeks`` whole weeks before the run's date; dates without sales count 0. With the sums
    per weekday and the sum of squares both variances are whole numbers over the same divisor, so they are
    exact and one aggregate per product is enough.
    """
    date, units = F.col("transaction_date"), F.coalesce("daily_demand", F.lit(0))
    first = policy.run_date - timedelta(days=7 * weeks)
    inside = (date >= F.lit(first)) & (date < F.lit(policy.run_date))

    def square(c):
        return c.cast("decimal(18,0)") * c.cast("decimal(18,0)")

    def weekday_sum(k):
        return F.coalesce(F.sum(F.when(inside & (F.weekday(date) == k), units)), F.lit(0))

    sums = F.col("sums")
    total = F.aggregate(sums, F.lit(0).cast("long"), lambda a, b: a + b)
    per_product = daily.groupBy("product_id").agg(
        F.array(*[weekday_sum(k) for k in range(7)]).alias("sums"),
        F.coalesce(F.sum(F.when(inside, square(units))), F.lit(0)).alias("squares"),
        F.count(F.lit(1)).alias("days_of_history"),
    ).filter(F.col("days_of_history") >= F.lit(policy.min_history_days)).select("*", total.alias("total"))
    of_weekdays = sum((square(sums[k]) for k in range(1, 7)), square(sums[0]))
    explained = 7 * of_weekdays - square(F.col("total"))
    variation = 7 * weeks * F.col("squares") - square(F.col("total"))
    mean = F.col("units") / F.lit(float(weeks))
    return per_product.select(
        "product_id", "total", F.try_divide(explained.cast("double"), variation.cast("double")).alias("explained_share"),
        F.posexplode("sums").alias("day", "units"),
    ).select(
        "product_id", (F.col("day") + 1).cast("int").alias("weekday"), mean.alias("mean_demand"),
        F.when(F.col("total") > 0, mean / (F.col("total") / F.lit(7.0 * weeks))).alias("seasonal_index"), "explained_share",
    )
