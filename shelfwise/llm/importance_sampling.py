"""Importance resampling: draw the documents that look most like a target set.

The tokenizers library splits lower-cased text at a pattern, without any training, and tells each word's
offsets. Windows of one to three consecutive words are hashed by CRC into buckets. What a bucket gains is
the log ratio of its shares in the target and in the corpus; a document weighs the sum of its features'
gains, and random noise makes the highest scores a weighted draw.
"""

from __future__ import annotations

import hashlib
import math
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .pieces import PieceValues
from .shared_folder import stored
from .texts import per_text, slices

BUCKETS = 10_000
LONGEST = 3
#: What stands between words: ASCII other than digits and lower-case letters
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
ROW_BITS = 33


def _zeros_after(length: int) -> np.ndarray:
    """Tables (one per byte of a checksum) of what it becomes once `length` zero bytes follow, by linearity."""
    zeros = bytes(length)
    bits = np.array([crc32(zeros, 1 << k) ^ crc32(zeros) for k in range(32)], np.uint32).reshape(4, 8)
    out = np.zeros((4, 256), np.uint32)
    for k in range(8):
        out[:, 1 << k:2 << k] = out[:, :1 << k] ^ bits[:, k:k + 1]
    return out


class WordWindows:
    """Buckets of the word windows of texts, from the checksums of their words."""

    def __init__(self):
        from tokenizers import Regex, pre_tokenizers

        self.splitter = pre_tokenizers.Split(Regex(SEPARATORS), "removed")
        self.pieces = PieceValues(self._words)
        self.lengths: dict[int, int] = {}
        self.tables = np.empty((0, 4, 256), np.uint32)

    def _words(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Per word its checksum, that of a blank and the word, and the row of its length in the tables. A
        word belongs to the piece that its offsets lie in."""
        line = " ".join(pieces).encode("utf-8", "surrogatepass").translate(LOWER).decode("utf-8", "surrogatepass")
        found = self.splitter.pre_tokenize_str(line)
        ends = np.cumsum([len(p) + 1 for p in pieces])
        owner = np.searchsorted(ends, np.array([start for _, (start, _) in found], np.int64), side="right")
        words = [word.encode("utf-8", "surrogatepass") for word, _ in found]
        fresh = set(map(len, words)).difference(self.lengths)
        if fresh:
            self.tables = np.concatenate([self.tables, [_zeros_after(n + 1) for n in fresh]])
            self.lengths.update(zip(fresh, range(len(self.lengths), len(self.tables))))
        values = np.array([(crc32(w), crc32(b" " + w), self.lengths[len(w)]) for w in words], np.uint32).reshape(-1, 3)
        return np.bincount(owner, minlength=len(pieces)), values

    def buckets(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(words per text, bucket of each window, index of the text that it is in)."""
        values, ends = self.pieces.of(texts)
        counts = np.diff(ends, prepend=0)
        text = np.repeat(np.arange(len(texts)), counts)
        sums, found, owners = values[:, 0], [values[:, 0]], [text]
        for k in range(1, LONGEST):
            # checksum of a window: that of the window one word shorter, carried over the next word
            table, spaced = values[k:, 2], values[k:, 1]
            sums = sums[:len(table)]
            sums = (self.tables[table, 0, sums & 255] ^ self.tables[table, 1, sums >> 8 & 255]
                    ^ self.tables[table, 2, sums >> 16 & 255] ^ self.tables[table, 3, sums >> 24] ^ spaced)
            inside = text[k:] == text[:max(0, len(text) - k)]
            found.append(sums[inside])
            owners.append(text[k:][inside])
        return counts, np.concatenate(found) % BUCKETS, np.concatenate(owners)


@lru_cache(maxsize=1)
def word_windows() -> WordWindows:
    """One for all tasks that a Python worker runs, so that they share the words it knows."""
    return WordWindows()


def feature_histogram(texts: DataFrame, text_col: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket. A task sends one row per bucket at most."""

    def run(batches):
        windows, total = word_windows(), np.zeros(BUCKETS, np.int64)
        for _, some in slices(batches):
            total += np.bincount(windows.buckets(some)[1], minlength=BUCKETS)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(held, pa.int32()), "n": pa.array(total[held], pa.int64())})

    counts = texts.select(F.lit(0), text_col).mapInArrow(run, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(BUCKETS, np.int64)
    for bucket, n in counts.collect():
        out[bucket] = n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target and in the corpus."""
    s_all, t_all = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def noise(seed: int, key: object) -> int:
    """Thousandths of a Gumbel variate that depends on the seed and a row's id alone."""
    place = int(hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((place + 0.5) / 4294967296)))


def resample(documents: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42,
             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document n_words, n_features, weight, score and its rank in the draw (null: not drawn).

    Of the N documents with min_words or more, floor(percent * N / 100) with the highest scores are drawn; equal
    scores go to the smaller id. A null or empty text has no features and weight 0. Repeated rows are
    judged each, and count each in the corpus. An empty target or corpus is smoothed like any other. Other
    columns are ignored.
    """
    gains = bucket_gains(feature_histogram(documents, text_col), feature_histogram(target, text_col))

    def make():
        windows = word_windows()

        def handle(ids, texts):
            counts, found, text = windows.buckets(texts)
            in_order = np.argsort(text, kind="stable")
            sums = np.concatenate([[0], np.cumsum(gains[found][in_order])])
            sizes = np.bincount(text, minlength=len(texts))
            weights = np.diff(sums[np.concatenate([[0], np.cumsum(sizes)])])
            return {id_col: ids, "n_words": counts, "n_features": sizes, "weight": weights,
                    "score": [w + noise(seed, i) for w, i in zip(weights.tolist(), ids)]}
        return handle

    kind = documents.schema[id_col].dataType.simpleString()
    scored = stored(per_text(documents, id_col, text_col,
                             f"`{id_col}` {kind}, n_words bigint, n_features bigint, weight bigint, score bigint", make), "scored")
    # sorted by ranges over many tasks; a row's rank is its place in its task after the rows of the tasks before
    fits = F.col("n_words") >= min_words
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    ordered = stored(scored.orderBy(fits.desc(), F.desc("score"), id_col).select(
        "*", F.spark_partition_id().alias("_task"), place.alias("_place")), "ranked")
    tasks = ordered.groupBy("_task").agg(F.count("*").alias("_rows"), F.count_if(fits).alias("_fit"))
    drawn = (tasks.agg(F.sum("_fit")).first()[0] or 0) * percent // 100
    before = Window.partitionBy(F.lit(0)).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = tasks.select("_task", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    rank = F.col("_before") + F.col("_place") + 1
    return ordered.join(offsets, "_task").select(
        id_col, "n_words", "n_features", "weight", "score", F.when(rank <= drawn, rank).alias("rank"))


def benchmark_like_documents(spark, sf_dir: str) -> DataFrame:
    """The twentieth of all documents drawn for their likeness to the benchmark texts, with all documents' scores."""
    out = resample(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return out.select("doc_id", "n_features", "weight", "score", "rank")
