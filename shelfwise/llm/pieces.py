"""Values of the pieces of text between blanks, worked out once for each distinct piece.

Most pieces of a corpus repeat. A slice of texts is therefore cut into pieces and numbered by Arrow, only
pieces not met before are worked out, and the runs of values are then put in text order by numpy.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MOST_PIECES = 2_000_000


def runs(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The runs of values that start at `starts`, one after the other."""
    before = np.cumsum(counts) - counts
    return values[np.repeat(starts - before, counts) + np.arange(counts.sum())]


def extended(array: np.ndarray | None, used: int, more: np.ndarray) -> np.ndarray:
    """The array with `more` after its first `used` entries. Its room doubles when it runs out, so that entries are
    not copied for every addition."""
    if array is None or used + len(more) > len(array):
        larger = np.empty((max(2 * used, used + len(more)), *more.shape[1:]), more.dtype)
        if used:
            larger[:used] = array[:used]
        array = larger
    array[used:used + len(more)] = more
    return array


class PieceValues:
    """Runs of values of distinct pieces. `learn` gives, for a list of pieces, the number of values of each and
    all values in a row (any type or width). What is known is dropped beyond MOST_PIECES."""

    def __init__(self, learn: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self.learn = learn
        self._clear()

    def _clear(self) -> None:
        self.place: dict[str, int] = {}
        self.counts, self.starts, self.values, self.held = None, None, None, 0

    def _places(self, pieces: list[str]) -> np.ndarray:
        """Where each of these distinct pieces is kept."""
        at = np.fromiter(map(self.place.get, pieces, repeat(-1)), np.int64, len(pieces))
        new = np.flatnonzero(at < 0)
        if len(new):
            if len(self.place) > MOST_PIECES:
                self._clear()
                new = np.arange(len(pieces))
            fresh, known = [pieces[k] for k in new.tolist()], len(self.place)
            counts, values = self.learn(fresh)
            self.place.update(zip(fresh, range(known, known + len(fresh))))
            self.counts = extended(self.counts, known, counts)
            self.starts = extended(self.starts, known, self.held + np.cumsum(counts) - counts)
            self.values = extended(self.values, self.held, values)
            self.held += len(values)
            at[new] = np.arange(known, known + len(fresh))
        return at

    def of(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All values of the texts in a row, and where each text's end."""
        cut = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        coded = cut.flatten().dictionary_encode()
        at = self._places(coded.dictionary.to_numpy(zero_copy_only=False).tolist())[coded.indices.to_numpy()]
        counts = self.counts[at]
        ends = np.concatenate([[0], np.cumsum(counts)])
        return runs(self.values, self.starts[at], counts), ends[cut.offsets.to_numpy()[1:]]
