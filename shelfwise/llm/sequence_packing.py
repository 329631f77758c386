"""Packing of whole documents into as few training sequences as possible.

A piece goes to the fullest sequence that has room for it, longest pieces first. A local search then works
on the sequences that are not full: the emptiest one gives pieces away, or exchanges one or two of its
pieces for a shorter one, so that another sequence fills up. Each such step raises the sum of squared
fills, until sequences run empty and vanish.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shared_folder import new_folder
from .texts import slices
from .token_shards import word_encoder

CAPACITY = 1024
#: Text that is encoded at once; the more, the fewer lookups of common words
SLICE_BYTES = 1 << 22
#: Pieces that are packed together, in one task; more are dealt out evenly by a hash
PACKED_TOGETHER = 100_000


class OpenSequences:
    """Sequences with room left. They are found by their room and by the length of a piece they hold, so a
    step costs the same however many there are."""

    def __init__(self, sequences: list[list[tuple[int, int]]], capacity: int):
        self.items, self.capacity = sequences, capacity
        self.room = [capacity - sum(n for n, _ in items) for items in sequences]
        self.holders: dict[tuple[int, int], set[int]] = defaultdict(set)
        #: per room, the lengths of pieces held by sequences with that room, as bits; bit 0 stands for none
        self.lengths: dict[int, int] = defaultdict(int)
        for k in range(len(sequences)):
            self._enter(k)

    def _enter(self, k: int) -> None:
        if self.items[k] and self.room[k]:
            for n in {0, *(n for n, _ in self.items[k])}:
                self.holders[self.room[k], n].add(k)
                self.lengths[self.room[k]] |= 1 << n

    def _leave(self, k: int) -> None:
        room = self.room[k]
        for n in {0, *(n for n, _ in self.items[k])}:
            held = self.holders.get((room, n))
            if held and k in held:
                held.remove(k)
                if not held:
                    del self.holders[room, n]
                    self.lengths[room] &= ~(1 << n)
                    if not self.lengths[room]:
                        del self.lengths[room]

    def _best(self, given: int, fill: int) -> tuple[int, int, int] | None:
        """(room left, room, length taken back) of the best exchange for pieces of `given` tokens in all: it leaves the
        least room and raises the sum of squared fills."""
        best = None
        for room, lengths in self.lengths.items():
            # taking back y tokens leaves room - given + y, which must not be below 0
            least = max(0, given - room)
            fits = (lengths >> least) & ((1 << max(0, given - least)) - 1)
            if fits:
                taken = least + (fits & -fits).bit_length() - 1
                left = room - given + taken
                if self.capacity - left > fill and (best is None or left < best[0]):
                    best = left, room, taken
                    if not left:
                        break
        return best

    def _improve(self, k: int) -> bool:
        """One exchange that makes sequence k emptier, if there is any."""
        own, fill = self.items[k], self.capacity - self.room[k]
        offers = {n: (at,) for at, (n, _) in enumerate(own)}
        for (a, (n, _)), (b, (m, _)) in combinations(enumerate(own), 2):
            offers.setdefault(n + m, (a, b))
        found = [(*best, offer) for offer in offers for best in [self._best(offer, fill)] if best]
        if not found:
            return False
        _, room, taken, offer = min(found, key=lambda f: (f[0], -f[3] + f[2]))
        other = min(self.holders[room, taken])
        self._leave(other)
        moved = [own[at] for at in offers[offer]]
        back = next(([item] for item in self.items[other] if item[0] == taken), [])
        self.items[k] = [item for at, item in enumerate(own) if at not in offers[offer]] + back
        self.items[other] = [item for item in self.items[other] if item not in back] + moved
        self.room[k] += offer - taken
        self.room[other] -= offer - taken
        self._enter(other)
        return True

    def search(self) -> list[list[tuple[int, int]]]:
        """Empty one sequence after the other, emptiest first, as far as exchanges go."""
        stuck: set[tuple[int, ...]] = set()
        for k in sorted(range(len(self.items)), key=lambda k: -self.room[k]):
            self._leave(k)
            while self.items[k]:
                lengths = tuple(sorted(n for n, _ in self.items[k]))
                if lengths in stuck:
                    break
                if self._improve(k):
                    stuck.clear()
                else:
                    stuck.add(lengths)
            self._enter(k)
        return [items for items in self.items if items]


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[tuple[int, int]]]:
    """Sequences of (length, row), from the longest piece to the shortest, each to the fullest one with room."""
    open_by_room: dict[int, list[int]] = defaultdict(list)
    rooms, sequences = 0, []  # rooms: bit r is set if a sequence has room for exactly r tokens
    for row in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[row])
        fits = rooms >> n
        if fits:
            room = n + (fits & -fits).bit_length() - 1
            k = open_by_room[room].pop()
            if not open_by_room[room]:
                rooms &= ~(1 << room)
        else:
            room, k = capacity, len(sequences)
            sequences.append([])
        sequences[k].append((n, row))
        if room > n:
            open_by_room[room - n].append(k)
            rooms |= 1 << (room - n)
    return sequences


def pack_lengths(lengths: np.ndarray, capacity: int = CAPACITY) -> list[list[tuple[int, int]]]:
    """Sequences of (length, row) that hold every row once and at most `capacity` tokens each."""
    sequences = best_fit(lengths, capacity)
    full = [s for s in sequences if sum(n for n, _ in s) == capacity]
    return full + OpenSequences([s for s in sequences if sum(n for n, _ in s) < capacity], capacity).search()


def token_pieces(documents: DataFrame, definition: str, path: str, capacity: int = CAPACITY, end_id: int = 2,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write all texts' token ids below `path`, cut into pieces, and read them back.

    Returns id_col, piece (from 0), start (the document's ids before it), length, key (unique to a row)
    and tokens (little-endian unsigned 32-bit integers). A document ends with end_id. Only one of more than
    `capacity` tokens is cut, from its end, so that its first piece may be shorter than the others.
    """
    session = documents.sparkSession
    shared = session.sparkContext.broadcast(definition)
    kind = documents.schema[id_col].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()

    def run(batches):
        encoder = word_encoder(shared.value)
        for ids, texts in slices(batches, SLICE_BYTES):
            rows = []
            for doc, tokens in zip(ids, encoder.encode(texts)):
                tokens += end
                size = len(tokens) // 4
                cuts = [0, *range(size % capacity or capacity, size + 1, capacity)] if size > capacity else [0, size]
                rows += [(doc, k, a, b - a, tokens[4 * a:4 * b]) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            columns = list(zip(*rows))
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], batch_type), *(pa.array(c, t) for c, t in zip(columns[1:], types))],
                names=[id_col, "piece", "start", "length", "tokens"])

    from pyspark.sql.pandas.types import to_arrow_type
    batch_type, types = to_arrow_type(documents.schema[id_col].dataType), [pa.int32(), pa.int64(), pa.int64(), pa.binary()]
    documents.select(id_col, text_col).mapInArrow(
        run, f"`{id_col}` {kind}, piece int, start bigint, length bigint, tokens binary").withColumn(
        "key", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    return session.read.parquet(path)


def place(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """(key, sequence_id, offset) of every piece (key, length); a sequence is named by one of its keys.

    A piece that fills a sequence needs no search. The others are packed in groups of about
    PACKED_TOGETHER, which lose less than a sequence or so each against packing all at once.
    """
    full = pieces.where(F.col("length") >= capacity).select("key", F.col("key").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    rest = pieces.where(F.col("length") < capacity).select("key", "length")
    groups = max(1, ceil(rest.count() / PACKED_TOGETHER))

    def pack(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("key")
        keys, out = part["key"].to_numpy(), []
        for sequence in pack_lengths(part["length"].to_numpy(), capacity):
            rows = np.array([row for _, row in sequence])
            sizes = np.array([n for n, _ in sequence])
            out.append(np.stack([keys[rows], np.full(len(rows), keys[rows].min()), np.cumsum(sizes) - sizes], axis=1))
        return pd.DataFrame(np.concatenate(out), columns=["key", "sequence_id", "offset"])

    packed = rest.groupBy(F.pmod(F.xxhash64("key"), F.lit(groups))).applyInPandas(
        pack, "key bigint, sequence_id bigint, offset bigint")
    return full.union(packed)


def sequences(pieces: DataFrame, places: DataFrame) -> DataFrame:
    """(sequence_id, tokens, lengths): the packed sequences, each with the lengths of its pieces in order."""
    part = F.struct("offset", "length", "tokens")
    held = pieces.select("key", "length", "tokens").join(places, "key").groupBy("sequence_id").agg(
        F.array_sort(F.collect_list(part)).alias("parts"))
    return held.select("sequence_id", F.expr("aggregate(parts, X'', (a, p) -> a || p.tokens)").alias("tokens"),
                       F.col("parts.length").alias("lengths"))


def packed_documents(spark, sf_dir: str, definition: str | None = None) -> DataFrame:
    """Where each piece of all documents stands in the packed sequences, with a checksum of its ids."""
    from .pair_index_bpe import read_definition

    pieces = token_pieces(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                          definition or read_definition(name="byte_bpe_50k.json"), new_folder(spark, "token-pieces"))
    sums = pieces.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"), "key")
    return sums.join(place(pieces), "key").drop("key")
