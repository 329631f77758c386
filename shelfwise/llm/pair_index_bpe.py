"""BPE encoding through an index of pair occurrences, and decoding.

The distinct words of a block of documents are laid out in one array of symbols. An
index maps each mergeable pair to all its positions; the active ranks are applied in
ascending order, each to all its positions at once, and the pairs that a merge creates
join the lists of their own ranks.
"""

from __future__ import annotations

import heapq
import json
import os
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import slices

BLOCK_CHARS = 1 << 20
#: Chunks of text whose ids are kept from block to block
KEPT_CHUNKS = 300_000
WORD_GAP, CHUNK_END = 10, 13
NONE = np.iinfo(np.int32).max
WORD_END = "</w>"
#: Words as the tokenizer file's split pattern defines them, and the mark between chunks
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+|\r")
#: Characters that need no Unicode normalisation and whose class is the same in all Unicode versions
PLAIN = regex.compile(r"[\x21-\x7E¡-ɏ]*")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return [chr(b) if b in set(shown) else chr(256 + hidden.index(b)) for b in range(256)]


class PairIndexBpe:
    """Encodes with a word-end BPE tokenizer file as its own library does, special tokens included."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        model = json.loads(definition)
        vocab, merges = model["model"]["vocab"], model["model"]["merges"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in merges]
        self.library = Tokenizer.from_str(definition)
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        names = {i: t for t, i in chain(vocab.items(), self.special.items())}
        self.names = [names.get(i, "") for i in range(max(names) + 1)]
        symbols = byte_symbols()
        self.byte_of = {c: b for b, c in enumerate(symbols)}
        self.inner = np.array([vocab[c] for c in symbols], np.int32)
        self.final = np.array([vocab[c + WORD_END] for c in symbols], np.int32)
        self.pairs = np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in merges], np.int64)
        keys = (self.pairs[:, 0] << 32) | self.pairs[:, 1]
        self.rank_at = np.argsort(keys).astype(np.int32)
        self.keys = keys[self.rank_at]
        self.known = {"": b""} | {t: i.to_bytes(4, "little") for t, i in self.special.items()}
        self.coded = dict(self.known)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (left.astype(np.int64) << 32) | (right.astype(np.int64) & 0xFFFFFFFF)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.rank_at[at], NONE)

    def words(self, chunk: str) -> list[bytes]:
        """The words of a piece of text without blanks or line ends, as normalised UTF-8."""
        if PLAIN.fullmatch(chunk):
            return [w.encode() for w in WORDS.findall(chunk.lower())]
        pieces = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(chunk))
        return [bytes(map(self.byte_of.__getitem__, w)) for w, _ in pieces if w]

    def merge(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge all words of a byte array, in which line ends stand between words and returns end a chunk.
        Gives the token ids in a row and where each chunk's tokens end."""
        gap = (data == WORD_GAP) | (data == CHUNK_END)
        ends = np.flatnonzero(~gap[:-1] & gap[1:])
        symbol = self.inner[data]
        symbol[ends] = self.final[data[ends]]
        symbol[gap] = -1
        following = np.arange(1, len(data) + 1)
        following[-1] = len(data) - 1
        previous = np.arange(-1, len(data) - 1)
        previous[0] = len(data) - 1
        rank = self.ranks(symbol[:-1], symbol[1:])
        at = np.flatnonzero(rank != NONE)
        at = at[np.argsort(rank[at], kind="stable")]
        active, starts = np.unique(rank[at], return_index=True)
        index: dict[int, list] = {r: [part] for r, part in zip(active.tolist(), np.split(at, starts[1:]))}
        queue = active.tolist()
        while queue:
            r = heapq.heappop(queue)
            places = index.pop(r)
            at = np.concatenate([np.atleast_1d(places[0]), np.array(places[1:], np.int64)]) if len(places) > 1 else np.atleast_1d(places[0])
            left, right, joined = self.pairs[r].tolist()
            after = following[at]
            at = at[(symbol[at] == left) & (symbol[after] == right)]
            if left == right and len(at) > 1:
                at = self._apart(np.unique(at), following)
            if not len(at):
                continue
            after = following[at]
            symbol[at] = joined
            symbol[after] = -2
            after = following[after]
            following[at] = after
            previous[after] = at
            before = previous[at]
            starts = np.concatenate([before, at])
            made = self.ranks(symbol[starts], np.concatenate([symbol[at], symbol[after]]))
            fits = made != NONE
            for r, place in zip(made[fits].tolist(), starts[fits].tolist()):
                if r in index:
                    index[r].append(place)
                else:
                    index[r] = [place]
                    heapq.heappush(queue, r)
        live = symbol >= 0
        return symbol[live].astype(np.uint32), np.cumsum(live)[data == CHUNK_END]

    @staticmethod
    def _apart(at: np.ndarray, following: np.ndarray) -> np.ndarray:
        """Of overlapping occurrences (a symbol repeated), every second one from the left."""
        kept, blocked = [], -1
        for place, after in zip(at.tolist(), following[at].tolist()):
            if place != blocked:
                kept.append(place)
                blocked = after
            else:
                blocked = -1
        return np.array(kept, np.int64)

    def _lines(self, chunks: list[str]) -> bytes:
        """All words of the chunks, as merge() takes them."""
        joined = "\r".join(chunks)
        odd = [c for c in set(joined) if c != "\r" and not PLAIN.fullmatch(c)]
        if not odd:
            return "\n".join(WORDS.findall(joined.lower())).encode() + b"\n\r"
        unusual = regex.compile("[" + regex.escape("".join(odd), special_only=False, literal_spaces=False) + "]")
        return b"".join(
            (b"\n".join(self.words(c)) if unusual.search(c) else "\n".join(WORDS.findall(c.lower())).encode()) + b"\n\r"
            for c in chunks)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        split = [t.replace("\n", " ").replace("\r", " ").split(" ") for t in texts]
        chunks = dict.fromkeys(chain.from_iterable(split))
        mixed = {c: self.special_pattern.split(c) for c in chunks if "<|" in c and self.special_pattern.search(c)}
        for chunk, pieces in mixed.items():
            del chunks[chunk]
            chunks.update(dict.fromkeys(p for p in pieces if p not in self.special))
        if len(self.coded) > KEPT_CHUNKS:
            self.coded = dict(self.known)
        coded = self.coded
        chunks = [c for c in chunks if c not in coded]
        if chunks:
            ids, ends = self.merge(np.frombuffer(self._lines(chunks), np.uint8))
            data, ends = ids.tobytes(), (ends * 4).tolist()
            coded.update(zip(chunks, map(data.__getitem__, map(slice, [0, *ends], ends))))
        for chunk, pieces in mixed.items():
            coded[chunk] = b"".join(map(coded.__getitem__, pieces))
        return [b"".join(map(coded.__getitem__, words)) for words in split]

    def decode(self, ids: bytes) -> str:
        """The tokens' own strings with a space between: what a tokenizer file without a decoder gives."""
        return " ".join(map(self.names.__getitem__, np.frombuffer(ids, np.uint32).tolist()))


def read_definition(path: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file's content, from a path or from the folder in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def bpe_round_trip(documents: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its token ids (little-endian unsigned 32-bit integers) and the text they decode to.

    A null or empty text has no ids and decodes to an empty text; repeated rows are encoded
    each. Whole texts are encoded, in blocks of about a million characters that share one
    index of pairs. Other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(definition)
    kind = documents.schema[id_col].dataType.simpleString()

    def run(batches):
        bpe = PairIndexBpe(shared.value)
        ids, texts, size = [], [], 0

        def block():
            coded = bpe.encode(texts)
            for first in range(0, len(ids), 500):
                part = coded[first:first + 500]
                yield pa.RecordBatch.from_pydict({
                    id_col: ids[first:first + 500], "ids": pa.array(part, pa.binary()),
                    "decoded": pa.array([bpe.decode(x) for x in part], pa.string())})

        for more_ids, more in slices(batches):
            ids, texts, size = ids + more_ids, texts + more, size + sum(map(len, more))
            if size >= BLOCK_CHARS:
                yield from block()
                ids, texts, size = [], [], 0
        if ids:
            yield from block()

    return documents.select(F.col(id_col), F.col(text_col)).mapInArrow(
        run, f"`{id_col}` {kind}, ids binary, decoded string")


def encoded_documents(spark, sf_dir: str, definition: str | None = None) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the decoded text."""
    out = bpe_round_trip(spark.read.parquet(f"{sf_dir}/documents.parquet"), definition or read_definition())
    return out.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                      F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
