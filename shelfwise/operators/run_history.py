"""What consecutive runs recommended again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LINE = ["approval_type", "product_id", "from_location"]


def reorder_history_diff(history: DataFrame) -> DataFrame:
    """Lines that a run holds and the run directly before it held too.

    Runs follow each other in the order of their ids. Rows of one run with the same type, product
    and source are one line with their summed quantity. ``runs_in_a_row`` counts the runs, up to
    this one, that hold the line without a gap; ``approved_earlier`` tells whether one of those
    before this one had it approved.
    """
    # one row per run: a year of runs every 15 minutes is some 35,000 rows
    runs = history.select("submission_id").distinct().select(
        "submission_id",
        F.row_number().over(Window.partitionBy(F.lit(0)).orderBy("submission_id")).alias("run"),
    )
    lines = history.groupBy("submission_id", *LINE).agg(
        F.sum("quantity").alias("quantity"),
        F.bool_or(F.col("approved_at").isNotNull()).alias("approved"),
    )
    in_order = Window.partitionBy(*LINE).orderBy("run")
    stretch = Window.partitionBy(*LINE, "stretch").orderBy("run")
    return (
        lines.join(runs, "submission_id")
        .withColumn("stretch", F.col("run") - F.row_number().over(in_order))
        .select(
            "submission_id", *LINE,
            F.lag("submission_id").over(stretch).alias("previous_submission_id"),
            "quantity",
            F.lag("quantity").over(stretch).alias("previous_quantity"),
            F.row_number().over(stretch).cast("long").alias("runs_in_a_row"),
            F.bool_or("approved").over(
                stretch.rowsBetween(Window.unboundedPreceding, -1)
            ).alias("approved_earlier"),
        )
        .filter("runs_in_a_row > 1")
        .select(
            "submission_id", *LINE, "previous_submission_id", "quantity", "previous_quantity",
            (F.col("quantity") - F.col("previous_quantity")).alias("quantity_change"),
            "runs_in_a_row", "approved_earlier",
        )
    )
