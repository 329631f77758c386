"""Phrases that are more common than their parts let expect, counted over a prefix-free parse.

Each text is parsed into chunks that end where a window of words has a hash of a certain form, and begin
with the window that ended the one before. Equal passages so give equal chunks wherever they stand, and the
corpus becomes a dictionary of distinct chunks with frequencies. Word runs are counted inside each distinct
chunk once, weighted by its frequency. A run that lies in the overlap of two chunks belongs to the later one.

A run of words is frequent only if the runs inside it are. So pairs, then triples, are first counted by hash;
bitmaps of fixed size keep the frequent ones, and only runs that pass them are counted by their words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .shared_folder import stored
from .texts import mix, per_text

LONGEST = 4
#: Words in the window that ends a chunk, one less than the longest run; one window in EVERY ends one
WINDOW, EVERY = LONGEST - 1, 32
FILTER_BITS = 25
BLOCK_BYTES = 1 << 23
HASHES_SENT = 1 << 21
#: Parts into which the rows of a single word are dealt when phrases look up their words
SALTS = 16
#: Stands for the end of a run of words; no word holds one
BREAK = b"."
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _letters() -> bytes:
    table = bytearray(c + 32 if 65 <= c <= 90 else c for c in range(256))
    for c in b".,;:!?\n\v\f\r":
        table[c] = BREAK[0]
    table[9] = 32
    return bytes(table)


LETTERS = _letters()


def word_hashes(words: np.ndarray) -> np.ndarray:
    return pd.util.hash_array(words, categorize=False)


def run_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """Hash of the k words from each place on; the last places have none."""
    n = max(0, len(words) - k + 1)
    total = np.full(n, k, np.uint64)
    for j in range(k):
        total = total * _MULTIPLIER + words[j:j + n]
    return mix(total)


def chunks(documents: DataFrame, text_col: str, group_col: str) -> DataFrame:
    """(group, chunk, n): the distinct chunks of each group's texts with their frequencies. A chunk is its words
    joined by blanks, with BREAK between runs. One that ends in BREAK ends its text."""

    def make():
        def handle(groups, texts):
            found: Counter = Counter()
            lines = [t.encode("utf-8", "surrogatepass").translate(LETTERS).replace(BREAK, b" . ") + b" ." for t in texts]
            split = [line.split() for line in lines]
            words = pa.array([w for words in split for w in words], pa.binary()).dictionary_encode()
            codes = words.indices.to_numpy()
            names = words.dictionary.to_numpy(zero_copy_only=False)
            hashes = run_hashes(word_hashes(names)[codes], WINDOW)
            at_end = codes == int(np.flatnonzero(names == BREAK)[0]) if len(names) else codes == 0
            inside = np.cumsum(at_end)
            starts = np.arange(len(hashes))
            ends_chunk = (hashes % np.uint64(EVERY) == 0) & (inside[starts + WINDOW - 1] == inside[starts]) & ~at_end[starts]
            triggers = np.flatnonzero(ends_chunk)
            first = 0
            for group, own in zip(groups, split):
                a, b = np.searchsorted(triggers, [first, first + len(own)])
                cuts = (triggers[a:b] - first).tolist()
                found.update((group, b" ".join(own[x:y])) for x, y in zip([0, *cuts], [*(c + WINDOW for c in cuts), len(own)]))
                first += len(own)
            return {"group": [g for g, _ in found], "chunk": [c for _, c in found], "n": list(found.values())}
        return handle

    parsed = per_text(documents, group_col, text_col, "group string, chunk string, n bigint", make)
    return parsed.groupBy("group", "chunk").agg(F.sum("n").alias("n"))


class Block:
    """The words of some chunks in a row, their weights, and where a run may start."""

    def __init__(self, rows: pa.Table):
        cut = pc.split_pattern(rows.column("chunk").combine_chunks().cast(pa.large_string()), " ")
        words = cut.flatten().dictionary_encode()
        self.names, self.codes = words.dictionary, words.indices.to_numpy()
        ends = cut.offsets.to_numpy()[1:]
        counts = np.diff(ends, prepend=0)
        self.chunk = np.repeat(np.arange(len(counts)), counts)
        self.weight = rows.column("n").to_numpy()[self.chunk]
        names = self.names.to_numpy(zero_copy_only=False)
        stop = np.flatnonzero(names == BREAK.decode())
        self.breaks = np.cumsum(self.codes == (stop[0] if len(stop) else -1))
        # the window that ends a chunk belongs to the next one, unless the text ends there
        last = np.repeat(ends, counts) - WINDOW * (self.codes[ends - 1] != (stop[0] if len(stop) else -1)).repeat(counts)
        self.may_start = (np.arange(len(self.codes)) < last) & (self.codes != (stop[0] if len(stop) else -1))
        seeds = rows.column("seed").to_numpy().view(np.uint64)[self.chunk]
        self.words = word_hashes(names)[self.codes] ^ seeds
        self.groups = rows.column("group").combine_chunks()

    def runs(self, k: int, frequent: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """(places, hashes) of the runs of k words whose runs of one word less are frequent, as far as bitmaps tell."""
        hashes = run_hashes(self.words, k)
        n = len(hashes)
        fits = self.may_start[:n] & (self.breaks[k - 1:] == self.breaks[:n])
        if k > 2:
            shorter = _held(frequent[k - 3], run_hashes(self.words, k - 1))
            fits &= shorter[:n] & shorter[1:]
        at = np.flatnonzero(fits)
        return at, hashes[at]


def _held(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slot = (hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
    return (bitmap[slot >> 3] >> (slot & 7) & 1).astype(bool)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    """Some megabytes of chunks at a time, however many rows a batch holds."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= BLOCK_BYTES:
            yield Block(pa.Table.from_batches(held))
            held, size = [], 0
    if sum(b.num_rows for b in held):
        yield Block(pa.Table.from_batches(held))


def _summed(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, where each first stands, and its summed weight."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
    return keys[starts], order[starts], np.add.reduceat(weights[order], starts) if len(starts) else weights[:0]


def _frequent_runs(dictionary: DataFrame, k: int, least: int, known: list) -> np.ndarray:
    """Bitmap of the hashes of all runs of k words that occur `least` times or more."""

    def run(batches):
        keys, weights, size = [], [], 0

        def sent():
            found, _, n = _summed(np.concatenate(keys), np.concatenate(weights))
            return pa.RecordBatch.from_pydict({"hash": pa.array(found.view(np.int64)), "n": pa.array(n, pa.int64())})

        for block in _blocks(batches):
            at, hashes = block.runs(k, [b.value for b in known])
            keys.append(hashes)
            weights.append(block.weight[at])
            size += len(at)
            if size >= HASHES_SENT:
                yield sent()
                keys, weights, size = [], [], 0
        if keys:
            yield sent()

    counts = dictionary.mapInArrow(run, "hash bigint, n bigint").groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    slot = F.shiftrightunsigned("hash", 64 - FILTER_BITS)
    words = counts.groupBy(F.shiftright(slot, 6).cast("int").alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(hash, {64 - FILTER_BITS}) & 63 as int))")).alias("bits"))
    found = words.toPandas()
    out = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    out[found["word"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    return out.view(np.uint8)


def frequent_phrases(dictionary: DataFrame, least: int) -> DataFrame:
    """(group, phrase, size, a): every run of up to LONGEST words that occurs `least` times or more in its group,
    and a row of size 0 with the number of all words."""
    session = dictionary.sparkSession
    known: list = []
    for k in range(2, LONGEST):
        known.append(session.sparkContext.broadcast(_frequent_runs(dictionary, k, least, known)))

    def run(batches):
        for block in _blocks(batches):
            bitmaps = [b.value for b in known]
            groups = block.groups.dictionary_encode()
            group = groups.indices.to_numpy()[block.chunk]
            words = np.bincount(group[block.may_start], block.weight[block.may_start], len(groups.dictionary))
            yield pa.RecordBatch.from_pydict({
                "group": groups.dictionary.cast(pa.string()), "phrase": pa.array([""] * len(words)), "size": pa.array([0] * len(words), pa.int32()),
                "n": pa.array(words.astype(np.int64))})
            for k in range(1, LONGEST + 1):
                at, hashes = block.runs(k, bitmaps)
                if 1 < k < LONGEST:
                    kept = _held(bitmaps[k - 2], hashes)
                    at, hashes = at[kept], hashes[kept]
                _, first, n = _summed(hashes, block.weight[at])
                at = at[first]
                phrase = block.names.take(pa.array(block.codes[at]))
                for j in range(1, k):
                    phrase = pc.binary_join_element_wise(phrase, block.names.take(pa.array(block.codes[at + j])), pa.scalar(" ", pa.large_string()))
                yield pa.RecordBatch.from_pydict({
                    "group": groups.dictionary.cast(pa.string()).take(pa.array(group[at])), "phrase": phrase.cast(pa.string()),
                    "size": pa.array(np.full(len(at), k, np.int32)), "n": pa.array(n, pa.int64())})

    counted = dictionary.mapInArrow(run, "group string, phrase string, size int, n bigint")
    return counted.groupBy("group", "phrase", "size").agg(F.sum("n").alias("a")).where((F.col("a") >= least) | (F.col("size") == 0))


def _wide(value: str | Column) -> Column:
    """A count as an exact number whose products do not overflow."""
    return F.col(value).cast("decimal(38,0)") if isinstance(value, str) else value.cast("decimal(38,0)")


def _scored(phrases: DataFrame) -> DataFrame:
    """(group, phrase, a, l, r, score) of the phrases of two words or more, by their lowest-scoring cut."""
    cut = phrases.where("size > 1").withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cut = cut.withColumns({"left": F.expr("substring_index(phrase, ' ', k)"), "right": F.expr("substring_index(phrase, ' ', k - size)")})
    # a very common word is part of very many phrases, so the rows that look it up are dealt over SALTS keys
    dealt = lambda part, size: F.when(size == 1, F.pmod(F.xxhash64("phrase"), F.lit(SALTS)).cast("int")).otherwise(F.lit(0))
    cut = cut.withColumns({"left_salt": dealt("left", F.col("k")), "right_salt": dealt("right", F.col("size") - F.col("k"))})
    salts = F.when(F.col("size") == 1, F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))
    parts = phrases.where(f"size between 1 and {LONGEST - 1}").select("group", F.col("phrase").alias("part"), F.col("a").alias("f"), F.explode(salts).alias("salt"))
    for side, name in (("left", "l"), ("right", "r")):
        cut = cut.join(parts.select("group", F.col("part").alias(side), F.col("salt").alias(f"{side}_salt"), F.col("f").alias(name)),
                       ["group", side, f"{side}_salt"])
    score = F.expr("cast(cast(a as decimal(38,0)) * 2000000 div (cast(l as decimal(38,0)) + r) as bigint)")
    best = cut.groupBy("group", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    return best.select("group", "phrase", "a", "cut.l", "cut.r", "cut.score")


def _contained(phrases: DataFrame) -> DataFrame:
    """(group, phrase, longer): per shorter phrase the count of the most frequent longer one around it."""
    words = phrases.where("size > 2").withColumn("w", F.split("phrase", " "))
    inner = words.select("group", "a", F.explode(F.expr(
        "flatten(transform(sequence(2, size - 1), k -> transform(sequence(1, size - k + 1), i -> array_join(slice(w, i, k), ' '))))")).alias("phrase"))
    return inner.groupBy("group", "phrase").agg(F.max("a").alias("longer"))


def collocations(documents: DataFrame, least: int = 30, most: int = 2000, text_col: str = "text", group_col: str = "lang",
                 no_group: str = "und") -> DataFrame:
    """Each group's `most` best phrases of two to four words: group, rank, phrase, a, l, r, n and score.

    Text is lower-cased (A-Z) and cut at punctuation and line ends; a phrase lies between two cuts. It occurs
    a >= least times; cut where that scores lowest, its parts occur l and r times, and its score is the
    whole part of 2,000,000 * a / (l + r). n is the number of the group's words. A phrase inside a longer one
    that makes up four fifths of its occurrences is left out. Equal scores are ordered by a, then by the
    phrase's bytes. Null texts have no words, a null group is no_group, and repeated rows count each.
    Other columns are ignored.
    """
    rows = documents.select(F.coalesce(F.col(group_col), F.lit(no_group)).alias("group"), F.col(text_col).alias("text"))
    dictionary = stored(chunks(rows, "text", "group").withColumn("seed", F.xxhash64("group")), "chunks")
    phrases = stored(frequent_phrases(dictionary, least), "phrases")
    whole = phrases.where("size = 0").select("group", F.col("a").alias("n"))
    kept = _scored(phrases).join(_contained(phrases), ["group", "phrase"], "left").where(
        F.col("longer").isNull() | (_wide("longer") * 5 < _wide("a") * 4))
    order = Window.partitionBy("group").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return best.join(whole, "group").select(F.col("group").alias(group_col), F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def common_phrases(spark, sf_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations(spark.read.parquet(f"{sf_dir}/documents.parquet"))
