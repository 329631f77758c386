"""Input readers: declared schemas, catalog tables, type mismatches."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import normalise
from conftest import TABLES, data_dir
from shelfwise.plans.replenishment import ReplenishmentPlan
from shelfwise.sources import schemas
from shelfwise.sources.tables import InputTables, conform, read_table


def test_catalog_tables_give_the_same_plan_results(spark):
    root = data_dir("sf0.001")
    for name in TABLES:
        df = read_table(spark, root, name)
        if name == "products":
            # a catalogue that stores money as decimals is conformed to doubles
            df = df.withColumn("unit_cost", F.col("unit_cost").cast("decimal(12,4)"))
        df.createOrReplaceTempView(name)
    from_catalog = ReplenishmentPlan(InputTables.from_catalog(spark)).stock_status.collect()
    from_files = ReplenishmentPlan(InputTables.load(spark, root)).stock_status.collect()
    assert normalise(from_catalog) == normalise(from_files)


def test_conform_rejects_missing_columns(spark):
    df = spark.createDataFrame([(1,)], "product_id long")
    with pytest.raises(Exception):
        conform(df, "products").collect()


def test_declared_schema_is_kept_on_read(spark):
    df = read_table(spark, data_dir("sf0.001"), "inventory_current")
    assert df.schema == schemas.INVENTORY_CURRENT


def test_feed_load_fails_on_a_type_mismatch(spark, store_dir, tmp_path):
    from shelfwise.sources import feeds

    # made-up stock file whose quantities arrive as text
    bad = str(tmp_path / "inventory_current.parquet")
    spark.createDataFrame(
        [(1, "SKU-1", "Item", "wh_01", "warehouse", "12", "0", "12", None, True)],
        "product_id long, sku string, product_name string, location_id string, "
        "location_type string, quantity_on_hand string, quantity_reserved string, "
        "quantity_available string, last_updated timestamp, is_active boolean",
    ).write.parquet(bad)
    with pytest.raises(Exception):
        feeds.load_inventory_feed(spark, bad, str(tmp_path / "ok"), str(tmp_path / "bad")).collect()


def test_quarantine_keeps_every_copy_with_a_reason(spark, store_dir, tmp_path):
    from builders import stock
    from shelfwise.sources import feeds

    rows = [stock(1, "wh_01", "warehouse", 5)] * 3 + [stock(2, "wh_01", "warehouse", 5)]
    rows.append((None, "s", "n", "wh_02", "warehouse", 1, 0, 1, None, True))
    src = str(tmp_path / "inventory_current.parquet")
    spark.createDataFrame(rows, schemas.INVENTORY_CURRENT).write.parquet(src)
    valid = feeds.load_inventory_feed(spark, src, str(tmp_path / "ok"), str(tmp_path / "q"))
    assert [r["product_id"] for r in valid.collect()] == [2]
    from shelfwise.sources import store

    quarantined = store.read_latest(
        spark, str(tmp_path / "q"), schemas.INVENTORY_QUARANTINE).collect()
    assert sorted((r["product_id"] or 0, r["reason"]) for r in quarantined) == [
        (0, "null key"), (1, "repeated key"), (1, "repeated key"), (1, "repeated key")]
