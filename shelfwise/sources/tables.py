"""Reading the input tables under their declared schemas.

A dataset folder holds one Parquet file or folder per table
(``<root>/<name>.parquet``). Reading with an explicit schema skips inference,
lets Catalyst prune columns and push filters into the Parquet scan, and fails
when a file's physical type does not fit the declared one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from . import schemas, store


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_declared(spark: SparkSession, schema: T.StructType, *paths: str) -> DataFrame:
    """Parquet files typed by a declared schema. Spark would read a column that the files
    lack as null, so such a column is an error here."""
    for path in paths:
        missing = sorted(set(schema.fieldNames()) - set(spark.read.parquet(path).columns))
        if missing:
            raise ValueError(f"{path} lacks the column(s) {', '.join(missing)}")
    return spark.read.schema(schema).parquet(*paths)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table of a dataset folder, typed by its declared schema."""
    return read_declared(spark, schemas.INPUTS[name], table_path(root, name))


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select and cast a table's declared columns (decimal costs become double,
    integer widths are aligned); a missing column fails here, not later."""
    schema = schemas.INPUTS[name]
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_catalog_table(spark: SparkSession, name: str, database: str | None = None) -> DataFrame:
    """An input table registered in the session catalog (Hive, Unity, Glue ...)."""
    qualified = f"{database}.{name}" if database else name
    return conform(spark.table(qualified), name)


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    name: str,
    properties: dict[str, str],
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """An input table read over JDBC, in parallel ranges of ``partition_column``
    when given (e.g. product_id), then conformed to the declared schema."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", name)
    for key, value in properties.items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    return conform(reader.load(), name)


@dataclass(frozen=True)
class InputTables:
    """The five tables one replenishment run reads."""

    inventory_current: DataFrame
    products: DataFrame
    suppliers: DataFrame
    locations: DataFrame
    sales_transactions: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "InputTables":
        return cls(
            inventory_current=read_table(spark, root, "inventory_current"),
            products=read_table(spark, root, "products"),
            suppliers=read_table(spark, root, "suppliers"),
            locations=read_table(spark, root, "locations"),
            sales_transactions=read_table(spark, root, "sales_transactions"),
        )

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str | None = None) -> "InputTables":
        return cls(
            **{n: read_catalog_table(spark, n, database) for n in (
                "inventory_current", "products", "suppliers", "locations", "sales_transactions"
            )}
        )

    def with_inventory(self, inventory_current: DataFrame) -> "InputTables":
        return InputTables(
            inventory_current=inventory_current,
            products=self.products,
            suppliers=self.suppliers,
            locations=self.locations,
            sales_transactions=self.sales_transactions,
        )


def read_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None):
    """A table read as a stream of files. A folder (or a glob pattern) streams
    the files landing in it; a single file streams from its folder, restricted
    to that file name."""
    reader = spark.readStream.schema(schemas.INPUTS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = path.rstrip("/")
    if any(ch in path for ch in "*?[") or store.is_dir(spark, path):
        return reader.parquet(path)
    folder, _, file_name = path.rpartition("/")
    return reader.option("pathGlobFilter", file_name).parquet(folder or ".")
