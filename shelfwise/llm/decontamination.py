"""Benchmark decontamination by winnowed fingerprints.

Documents and benchmark items are cut into k-grams of words; in every window of
consecutive k-grams the smallest hash is kept (winnowing), so two texts that share
a run of `span` words always share a kept k-gram inside it. Each such hit is
extended to the span-word windows around it, and those are joined exactly with the
windows of the items.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import ALNUM, WordRuns, per_text

SPAN_WORDS = 10
GRAM_WORDS = 5
FILTER_BITS = 22


def winnow(at: np.ndarray, values: np.ndarray, text_of: np.ndarray, window: int) -> np.ndarray:
    """Which k-grams (word index, hash) hold the smallest hash of some window of that many
    consecutive k-grams of their text. Ties are all kept, so equal runs keep equal k-grams."""
    n = len(at) - window + 1
    if n <= 0:
        return np.zeros(len(at), bool)
    least = np.lib.stride_tricks.sliding_window_view(values, window).min(axis=1)
    whole = (at[window - 1:] - at[:n] == window - 1) & (text_of[at[:n]] == text_of[at[window - 1:]])
    kept = np.zeros(len(at), bool)
    for k in range(window):
        kept[k:k + n] |= whole & (values[k:k + n] == least)
    return kept


def _slot(values: np.ndarray) -> np.ndarray:
    return (values >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def item_windows(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text",
                 span: int = SPAN_WORDS, gram: int = GRAM_WORDS) -> DataFrame:
    """(item, words, window, grams): every window of an item by its hash. An item shorter than
    the span, but not empty, is one window as a whole. `grams` has the filter slots of the
    k-grams winnowed from the item, on its first window only."""

    def make():
        def handle(ids, texts):
            runs = WordRuns(texts, ALNUM)
            out = {"item": [], "words": [], "window": [], "grams": []}
            at, hashes = runs.hashes(span)
            grams_at, grams = runs.hashes(gram)
            kept = winnow(grams_at, grams, runs.text_of, span - gram + 1)
            for row, count in enumerate(runs.counts):
                if not count:
                    continue
                a, b = runs.first[row], runs.first[row + 1]
                if count < span:
                    own, slots = [runs.whole(row)], []
                else:
                    own = hashes[(at >= a) & (at < b)]
                    slots = np.unique(_slot(grams[kept & (grams_at >= a) & (grams_at < b)])).tolist()
                own = np.unique(np.array(own, np.uint64)).view(np.int64).tolist()
                out["item"] += [str(ids[row])] * len(own)
                out["words"] += [min(int(count), span)] * len(own)
                out["window"] += own
                out["grams"] += [slots] + [[]] * (len(own) - 1)
            return out
        return handle

    return per_text(benchmark, id_col, text_col,
                    "item string, words int, window bigint, grams array<int>", make)


def contamination(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text", span: int = SPAN_WORDS, gram: int = GRAM_WORDS) -> DataFrame:
    """Per document, its words and how many lie inside a window of a benchmark item.

    Returns id_col, n_words, n_hit, n_items, items (sorted item ids as strings) and
    contaminated. A window is `span` consecutive words of an item; a shorter item is one
    window. Words are lower-cased runs of letters, digits and non-ASCII characters.
    A null or empty document has no words and no hits; an item without words matches
    nothing; repeated items count once; repeated document rows with one id are reported
    once each as long as their ids differ. Other columns are ignored.

    What is sent to the tasks is a bitmap of fixed size, whatever the benchmark's size: a
    fuller bitmap lets more windows through to the exact join.
    """
    windows = item_windows(benchmark, span=span, gram=gram)
    slots = windows.select(F.explode("grams").alias("slot")).distinct().toPandas()["slot"].to_numpy(np.int64)
    seen = windows.select(F.shiftrightunsigned("window", 64 - FILTER_BITS).alias("slot"), "words").distinct()
    seen = seen.toPandas()
    grams = np.zeros(1 << FILTER_BITS, bool)
    grams[slots] = True
    whole = np.zeros(1 << FILTER_BITS, bool)
    whole[seen["slot"].to_numpy(np.int64)] = True
    short = sorted({int(w) for w in seen["words"]} - {span})
    session = documents.sparkSession
    filters = session.sparkContext.broadcast((np.packbits(grams), np.packbits(whole)))

    def make():
        gram_filter, window_filter = (np.unpackbits(x).view(bool) for x in filters.value)

        def handle(ids, texts):
            runs = WordRuns(texts, ALNUM)
            found = []
            grams_at, hashes = runs.hashes(gram)
            hit = winnow(grams_at, hashes, runs.text_of, span - gram + 1) & gram_filter[_slot(hashes)]
            around = grams_at[hit][:, None] - np.arange(span - gram + 1)
            at, hashes = runs.hashes(span)
            near = np.isin(at, np.unique(around)) if around.size else np.zeros(len(at), bool)
            found.append((at[near], hashes[near], span))
            for words in short:
                found.append((*runs.hashes(words), words))
            hits: list[list[dict]] = [[] for _ in ids]
            for at, hashes, words in found:
                passed = window_filter[_slot(hashes)]
                at, hashes = at[passed], hashes[passed].view(np.int64)
                rows = runs.text_of[at]
                for row, start, value in zip(rows.tolist(), (at - runs.first[rows]).tolist(), hashes.tolist()):
                    hits[row].append({"start": start, "words": words, "window": value})
            return {id_col: ids, "n_words": runs.counts, "hits": hits}
        return handle

    id_type = documents.schema[id_col].dataType.simpleString()
    scanned = per_text(documents, id_col, text_col,
                       f"`{id_col}` {id_type}, n_words bigint, hits array<struct<start:bigint,words:int,window:bigint>>",
                       make)
    # a document without hits gets a window of its own that no item has, so such rows spread over the join
    hits = scanned.select(id_col, "n_words", F.explode_outer("hits").alias("hit")).select(
        id_col, "n_words", "hit.start", F.coalesce("hit.words", F.lit(0)).alias("words"),
        F.coalesce("hit.window", F.xxhash64(id_col)).alias("window"))
    found = hits.join(windows.select("item", "words", "window"), ["words", "window"], "left")
    spans = F.array_sort(F.collect_set(F.when(
        F.col("item").isNotNull(), F.struct(F.col("start"), (F.col("start") + F.col("words")).alias("stop")))))
    per_doc = found.groupBy(id_col).agg(
        F.max("n_words").alias("n_words"), spans.alias("spans"),
        F.array_sort(F.collect_set("item")).alias("items"))
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("upto")),
        lambda acc, x: F.struct(
            (acc["n"] + F.greatest(F.lit(0).cast("long"), x["stop"] - F.greatest(acc["upto"], x["start"]))).alias("n"),
            F.greatest(acc["upto"], x["stop"]).alias("upto")), lambda acc: acc["n"])
    return per_doc.select(
        id_col, "n_words", covered.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        "items", (F.size("spans") > 0).alias("contaminated"))


def contaminated_documents(spark, sf_dir: str) -> DataFrame:
    """How much of every document repeats a benchmark item, with a digest of the items found."""
    out = contamination(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                        spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return out.select("doc_id", "n_words", "n_hit", "n_items",
                      F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
