"""Words of texts and hashes of word runs, computed in bulk inside tasks.

Texts reach Python in Arrow batches and are handled in slices of about a
megabyte, so a task's memory does not depend on how many rows a batch holds; a
longer text makes a slice of its own. Hashes of word runs come from one running
sum over a slice, so a run costs the same whatever its length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE_CHARS = 1 << 20
#: Slices whose word runs are hashed, which takes about 50 times their size
HASHED_CHARS = 1 << 18
SPACE, LINE_END = 32, 10


def _lower_letters(keep_other: bool) -> bytes:
    """Byte table that lower-cases A-Z and makes white space a space, and unless keep_other all ASCII
    other than letters and digits."""
    table = bytearray(range(256))
    for code in range(128):
        char = chr(code)
        if "A" <= char <= "Z":
            table[code] = code + 32
        elif 9 <= code <= 13 or not keep_other and not char.isalnum():
            table[code] = SPACE
    return bytes(table)


ALNUM = _lower_letters(keep_other=False)
SPACED = _lower_letters(keep_other=True)


def alnum_words(text: str | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters, as UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").translate(ALNUM).split()


def spaced_words(text: str | None) -> list[bytes]:
    """Runs without ASCII white space, A-Z lower-cased, as UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").translate(SPACED).split()


def slices(batches: Iterable[pa.RecordBatch], limit: int = SLICE_CHARS) -> Iterator[tuple[list, list[str]]]:
    """Ids and texts (null: empty) of two-column batches, about `limit` bytes of text at a time. Only one slice
    exists as Python strings at once."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        first = 0
        while first < len(ends):
            before = ends[first - 1] if first else 0
            last = min(len(ends), int(np.searchsorted(ends, before + limit)) + 1)
            part = batch.slice(first, last - first)
            yield part.column(0).to_pylist(), pc.fill_null(part.column(1), "").to_numpy(zero_copy_only=False).tolist()
            first = last


def per_text(df: DataFrame, id_col: str, text_col: str, schema: str,
             make: Callable[[], Callable[[list, list[str]], dict[str, Sequence]]], limit: int = SLICE_CHARS,
             chosen: tuple[Column, Callable[[np.ndarray], np.ndarray]] | None = None) -> DataFrame:
    """Rows that a function makes from slices of (ids, texts); `make` builds it once per task. With `chosen`, a number
    per row and a test of it, only rows that pass the test in the task are read."""
    from pyspark.sql.types import _parse_datatype_string
    from pyspark.sql.pandas.types import to_arrow_schema

    out = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches):
        handle = make()
        if passes:
            batches = (b.filter(pa.array(passes(b.column(2).to_numpy()))) for b in batches)
        for ids, texts in slices(batches, limit):
            columns = handle(ids, texts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[f.name], type=f.type) for f in out], schema=out)

    number, passes = chosen or (None, None)
    columns = [F.col(id_col), F.col(text_col)] + ([number.alias("_number")] if chosen else [])
    return df.select(*columns).mapInArrow(run, schema)


_STEP = np.uint64(0x9E3779B97F4A7C15 | 1)
_BACK = np.uint64(pow(int(_STEP), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    x ^= x >> np.uint64(31)
    return x


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """base ** 0, 1, ..., n - 1; kept for the next slice unless a very long text asks for them."""
    kept = _POWERS.get(int(base), np.empty(0, np.uint64))
    if len(kept) < n:
        kept = np.full(n, base, np.uint64)
        kept[:1] = 1
        kept = np.cumprod(kept, dtype=np.uint64)
        if n <= 2 * SLICE_CHARS:
            _POWERS[int(base)] = kept
    return kept[:n]


class WordRuns:
    """The words of several texts, for hashing every run of k consecutive words.

    `letters` is the byte table ALNUM or SPACED, which tells words from blanks. `counts` holds
    the number of words per text; `first` the index of each text's first word among all words
    of the slice.
    """

    def __init__(self, texts: list[str], letters: bytes):
        data = np.frombuffer(b"".join(
            t.encode("utf-8", "surrogatepass").translate(letters) + b"\n" for t in texts), np.uint8)
        blank = (data == SPACE) | (data == LINE_END)
        after_word = blank.copy()
        after_word[:1] = False
        after_word[1:] &= ~blank[:-1]
        last = np.searchsorted(np.flatnonzero(after_word), np.flatnonzero(data == LINE_END), side="right")
        self.first = np.concatenate([[0], last])
        self.counts = np.diff(self.first)
        self.text_of = np.repeat(np.arange(len(texts)), self.counts)
        # one blank stays after each word
        kept = ~blank | after_word
        data, self.end = data[kept], np.flatnonzero(blank[kept])
        self.start = np.concatenate([[0], self.end[:-1] + 1])[:len(self.end)]
        before = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE[data] * _powers(_STEP, len(data)), dtype=np.uint64, out=before[1:])
        self._at_start, self._at_end = before[self.start], before[self.end]
        self._scale = _powers(_BACK, len(data))[self.start]

    def hashes(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(word index, hash) of each run of k words inside one text."""
        n = len(self.text_of) - k + 1
        if n <= 0:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        at = np.flatnonzero(self.text_of[:n] == self.text_of[k - 1:])
        return at, mix((self._at_end[at + k - 1] - self._at_start[at]) * self._scale[at] + np.uint64(k))

    def whole(self, text: int) -> np.uint64:
        """Hash of all words of one text as a single run."""
        a, b = self.first[text], self.first[text + 1] - 1
        value = (self._at_end[b:b + 1] - self._at_start[a:a + 1]) * self._scale[a:a + 1]
        return mix(value + np.uint64(b - a + 1))[0]
