"""Token ids on disk in patched frame-of-reference blocks.

Documents are encoded in ascending order of their ids and stored as Parquet rows, each a
segment with a run of whole documents. A segment's ids are cut into blocks. A block stores
its smallest id, the differences to it packed at the width that fits a given share of them,
and the positions and values of the others in an exception list. An index of block starts
lets a reader decode any range of ids without the blocks before it.
"""

from __future__ import annotations

import os
import re
import struct
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .pieces import PieceValues, runs
from .texts import slices

BLOCK = 1024
SEGMENT_TOKENS = 1 << 18
FITTING = 95
HEADER = struct.Struct("<IBHH")
#: Marks the piece that starts a text
HEAD = "\0"
#: How byte-level vocabularies write a blank
BLANK_SYMBOL = "Ġ"
JOINED_WORDS = 2000
BLANK_RUN = re.compile(r" \s")


def pack_block(values: np.ndarray) -> bytes:
    """A block of ids as header (least id, width, count, exceptions), packed differences and exceptions."""
    least = int(values.min())
    over = (values - np.uint32(least)).astype(np.uint32)
    fitting = -(-(len(over) - 1) * FITTING // 100)
    width = int(np.partition(over, fitting)[fitting]).bit_length()
    out = np.flatnonzero(over >> np.uint32(width)) if width < 32 else np.empty(0, np.int64)
    size = 2 if width <= 16 else 4
    bits = np.unpackbits(over.astype(f">u{size}").view(np.uint8)).reshape(-1, 8 * size)[:, 8 * size - width:]
    return b"".join([HEADER.pack(least, width, len(values), len(out)), np.packbits(bits).tobytes(),
                     out.astype("<u2").tobytes(), over[out].astype("<u4").tobytes()])


def unpack_block(data: bytes, start: int) -> np.ndarray:
    least, width, count, exceptions = HEADER.unpack_from(data, start)
    at, size = start + HEADER.size, (width * count + 7) // 8
    wide = 2 if width <= 16 else 4
    full = np.zeros((count, 8 * wide), np.uint8)
    full[:, 8 * wide - width:] = np.unpackbits(np.frombuffer(data, np.uint8, size, at), count=width * count).reshape(count, width)
    over = np.packbits(full).view(f">u{wide}").astype(np.uint32)
    at += size
    if exceptions:
        over[np.frombuffer(data, "<u2", exceptions, at)] = np.frombuffer(data, "<u4", exceptions, at + 2 * exceptions)
    return over + np.uint32(least)


def pack(values: np.ndarray) -> tuple[list[int], bytes]:
    """(start of each block, all blocks) of a run of ids."""
    blocks = [pack_block(values[k:k + BLOCK]) for k in range(0, len(values), BLOCK)]
    return np.cumsum([0, *map(len, blocks)])[:-1].astype(int).tolist(), b"".join(blocks)


def unpack(starts: list[int], data: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids from position first up to last, reading only the blocks that hold them."""
    stop = len(starts) if last is None else -(-last // BLOCK)
    blocks = [unpack_block(data, s) for s in starts[first // BLOCK:stop]]
    skipped = first // BLOCK * BLOCK
    return np.concatenate(blocks)[first - skipped:None if last is None else last - skipped] if blocks else np.empty(0, np.uint32)


class WordEncoder:
    """The tokenizers library, asked once for each distinct piece of text between blanks.

    A byte-level split never crosses the start of a blank that stands before a visible
    character, so the pieces' ids in a row are those of the whole text. Texts with runs of
    blanks or special tokens go to the library whole.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()
        self.pieces = PieceValues(self._learn)
        vocabulary = self.library.get_vocab()
        self.after_blank = np.zeros(max(vocabulary.values()) + 1, bool)
        self.after_blank[[i for t, i in vocabulary.items() if t.startswith(BLANK_SYMBOL)]] = True

    def _ask(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each piece, and all ids. A piece that starts a text is marked and asked for alone. The
        others follow a blank, which only a piece's first id has, and so can be told apart when joined."""
        heads = [k for k, p in enumerate(pieces) if p[:1] in ("", HEAD)]
        words = [k for k, p in enumerate(pieces) if p[:1] not in ("", HEAD)]
        parts = self._ask([pieces[k][1:] for k in heads])
        joined = self._ask([" " + " ".join(pieces[k] for k in words[n:n + JOINED_WORDS]) for n in range(0, len(words), JOINED_WORDS)])
        ids = np.concatenate([np.empty(0, "<u4"), *joined])
        starts = np.flatnonzero(self.after_blank[ids])
        counts = np.concatenate([np.array([len(p) for p in parts], np.int64), np.diff(starts, append=len(ids))])
        order = np.argsort(np.array(heads + words, np.int64))
        values = np.concatenate([np.empty(0, "<u4"), *parts, ids])
        return counts[order], runs(values, (np.cumsum(counts) - counts)[order], counts[order])

    def encode(self, texts: list[str]) -> list[bytes]:
        odd = [k for k, t in enumerate(texts) if "<|" in t or HEAD in t or t[-1:] == " " or BLANK_RUN.search(t)]
        marked = [HEAD + t for t in texts]
        for k in odd:
            marked[k] = HEAD
        ids, ends = self.pieces.of(marked)
        data, ends = ids.tobytes(), (ends * 4).tolist()
        out = list(map(data.__getitem__, map(slice, [0, *ends], ends)))
        for k, found in zip(odd, self._ask([texts[k] for k in odd])):
            out[k] = found.tobytes()
        return out


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """One encoder for all tasks that a Python worker runs, so that they share the words it knows."""
    return WordEncoder(definition)


def write_token_shards(documents: DataFrame, definition: str, path: str, end_id: int = 0,
                       id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode all texts in order of their ids and write them as shards below `path`.

    Each document's ids are followed by end_id; a null or empty text is that id alone.
    Shards follow each other in order of ids; documents with equal ids stay next to each other.
    """
    session = documents.sparkSession
    shared = session.sparkContext.broadcast(definition)
    kind = documents.schema[id_col].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()

    def run(batches):
        encoder, shard, segment = word_encoder(shared.value), TaskContext.get().partitionId(), 0
        ids, coded, size = [], [], 0

        def row():
            values = np.frombuffer(b"".join(coded), "<u4")
            starts, data = pack(values)
            return pa.RecordBatch.from_pydict({
                "shard": pa.array([shard], pa.int32()), "segment": pa.array([segment], pa.int32()),
                "ids": [ids], "lengths": pa.array([[len(c) // 4 for c in coded]], pa.list_(pa.int64())),
                "n_tokens": pa.array([len(values)], pa.int64()),
                "block_starts": pa.array([starts], pa.list_(pa.int64())), "blocks": pa.array([data], pa.binary())})

        for some, texts in slices(batches):
            for doc, tokens in zip(some, encoder.encode(texts)):
                ids.append(doc)
                coded.append(tokens + end)
                size += len(tokens) // 4 + 1
                if size >= SEGMENT_TOKENS:
                    yield row()
                    ids, coded, size, segment = [], [], 0, segment + 1
        if ids:
            yield row()

    parts = int(session.conf.get("spark.sql.shuffle.partitions"))
    documents.select(id_col, text_col).repartitionByRange(parts, id_col).sortWithinPartitions(id_col).mapInArrow(
        run, f"shard int, segment int, ids array<{kind}>, lengths array<bigint>, n_tokens bigint, "
             "block_starts array<bigint>, blocks binary").write.parquet(path)


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """(id, start, tokens) of every stored document: tokens as little-endian unsigned 32-bit
    integers, start counting the ids of all documents before it."""
    stored = spark.read.parquet(path)
    kind = stored.schema["ids"].dataType.elementType.simpleString()
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    # one row per shard, then one shard's segments at a time: no window holds the whole corpus
    shards = stored.groupBy("shard").agg(F.sum("n_tokens").alias("n")).select(
        "shard", F.coalesce(F.sum("n").over(before.orderBy("shard").partitionBy(F.lit(0))), F.lit(0)).alias("base"))
    offsets = stored.select("shard", "segment", "n_tokens").join(shards, "shard").select("shard", "segment", (
        F.col("base") + F.coalesce(F.sum("n_tokens").over(before.partitionBy("shard").orderBy("segment")), F.lit(0))
    ).alias("start"))

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                values, at, out = unpack(row["block_starts"], row["blocks"]), 0, []
                for n in row["lengths"]:
                    out.append(values[at:at + n].astype("<u4").tobytes())
                    at += n
                yield pa.RecordBatch.from_pydict({
                    "id": pa.array(row["ids"], batch.schema.field("ids").type.value_type),
                    "start": pa.array(row["start"] + np.cumsum([0, *row["lengths"]])[:-1], pa.int64()),
                    "tokens": pa.array(out, pa.binary())})

    # offsets have one short row per segment, so the ids themselves need not be shuffled
    return stored.join(F.broadcast(offsets), ["shard", "segment"]).select("ids", "lengths", "start", "block_starts", "blocks").mapInArrow(
        run, f"id {kind}, start bigint, tokens binary")


def stored_documents(spark: SparkSession, sf_dir: str, definition: str | None = None) -> DataFrame:
    """All documents written as token shards and read back: position, length and checksum of each."""
    from .pair_index_bpe import read_definition
    from .shared_folder import new_folder

    path = new_folder(spark, "token-shards")
    write_token_shards(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                       definition or read_definition(name="byte_bpe_50k.json"), path)
    return read_token_shards(spark, path).select(
        F.col("id").alias("doc_id"), "start", (F.length("tokens") / 4).cast("long").alias("n_tokens"),
        F.crc32("tokens").alias("ids_crc32"))
