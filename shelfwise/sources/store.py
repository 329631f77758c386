"""Where the job keeps what it writes, and how it writes it repeatably.

Without a table format, a rerun must not duplicate rows and a crash must not
leave half a table behind. Stored outputs therefore use commit folders: every
write goes to a new ``commit-NNNNNNNNNNNN`` folder (under a key folder for
keyed tables such as one approval submission), and readers take the newest
commit that Spark finished (the one holding ``_SUCCESS``). Nothing is ever
deleted or overwritten in place, so a rerun replaces a submission's lines by
superseding them, and a failed write is simply never read.

The store lives in the shared folder the cluster names in
``spark.checkpoint.dir`` (or ``shelfwise.store.dir`` when set). Only a local
session without either gets a fresh temporary folder, as in tests.
"""

from __future__ import annotations

import hashlib
import re
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

STORE_CONF = "shelfwise.store.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"
_COMMIT = re.compile(r"^commit-(\d{12})$")


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    return spark.sparkContext.getConf().get(key, None) or None


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; a local session without one gets
    a fresh temporary folder so that ``DataFrame.checkpoint`` works in tests."""
    named = _conf(spark, CHECKPOINT_CONF)
    current = spark.sparkContext.getCheckpointDir()
    if named:
        if not current:
            spark.sparkContext.setCheckpointDir(named)
        return named
    if current:
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="shelfwise-")
    spark.conf.set(CHECKPOINT_CONF, folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def store_root(spark: SparkSession) -> str:
    """Folder holding every stored output of the job."""
    explicit = _conf(spark, STORE_CONF)
    if explicit:
        return explicit.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/shelfwise-store"


def dataset_store(spark: SparkSession, dataset_root: str) -> str:
    """Store folder of one input dataset, so that outputs computed from
    different datasets never mix."""
    digest = hashlib.sha1(dataset_root.rstrip("/").encode()).hexdigest()[:12]
    return f"{store_root(spark)}/dataset-{digest}"


# file system access ------------------------------------------------------


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isDirectory())


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())


def _commits(spark: SparkSession, folder: str) -> list[int]:
    found = []
    for name in list_dirs(spark, folder):
        m = _COMMIT.match(name)
        if m:
            found.append(int(m.group(1)))
    return sorted(found)


def finished_commits(spark: SparkSession, folder: str) -> list[int]:
    """Numbers of the commits below ``folder`` that Spark finished."""
    return [n for n in _commits(spark, folder) if exists(spark, f"{folder}/commit-{n:012d}/_SUCCESS")]


def next_commit(spark: SparkSession, folder: str) -> int:
    """The number that the next commit of ``folder`` gets."""
    return max([0, *_commits(spark, folder)]) + 1


def latest_commit(spark: SparkSession, folder: str) -> str | None:
    """Newest finished commit folder under ``folder``, or None."""
    for n in reversed(_commits(spark, folder)):
        path = f"{folder}/commit-{n:012d}"
        if exists(spark, path + "/_SUCCESS"):
            return path
    return None


def commit(df: DataFrame, folder: str) -> str:
    """Write ``df`` as the next commit of ``folder`` and return its path."""
    spark = df.sparkSession
    path = f"{folder}/commit-{next_commit(spark, folder):012d}"
    df.write.mode("errorifexists").parquet(path)
    return path


def key_folder(table: str, key: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9_.\-]+", key):
        raise ValueError(f"unsafe key for a folder name: {key!r}")
    return f"{table}/{key}"


def commit_keyed(df: DataFrame, table: str, key: str) -> str:
    return commit(df, key_folder(table, key))


def read_latest(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Newest commit of an unkeyed table; an empty typed frame before the first."""
    path = latest_commit(spark, folder)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def read_keyed(
    spark: SparkSession, table: str, schema: T.StructType, keys: list[str] | None = None
) -> DataFrame:
    """Newest commit of each key (or of the given keys) of a keyed table."""
    names = list_dirs(spark, table) if keys is None else keys
    paths = [p for p in (latest_commit(spark, f"{table}/{k}") for k in names) if p]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)
