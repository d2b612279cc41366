"""Hash the words of many texts at once with NumPy.

Spark tasks hand over Arrow batches; the functions here work on the UTF-8 bytes
of a whole batch, so no Python code runs per word. Words are maximal runs of
bytes other than space and 0x09 to 0x0D unless other breaks are given.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PART_BYTES = 1 << 20  # text handled at once; temporary arrays take about 30 times as much
WHITE_SPACE = b" \t\n\x0b\x0c\r"

_LOWER = np.arange(256)
_LOWER[65:91] += 32
_STEP = np.uint64(0x9E3779B97F4A7C15)


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def byte_set(members: bytes) -> np.ndarray:
    """One flag for each byte value: whether it is among ``members``."""
    flags = np.zeros(256, dtype=bool)
    flags[list(members)] = True
    return flags


def _byte_values(seed: int, lower: bool, breaks: np.ndarray) -> np.ndarray:
    values = scramble((np.arange(256, dtype=np.uint64) + np.uint64(1 + 256 * seed)) * _STEP) | np.uint64(1)
    if lower:
        values = values[_LOWER]
    values[breaks] = 0
    return values


@dataclass
class Words:
    """The words of some texts: ``hashes[i]`` belongs to text ``text_of[i]``, which starts at word
    ``first[text_of[i]]``. Word i starts at ``data[starts[i]]``; text t at ``data[offsets[t]]``."""

    hashes: np.ndarray
    text_of: np.ndarray
    first: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    offsets: np.ndarray

    def count_in_words(self, chosen: np.ndarray) -> np.ndarray:
        """Per word: how many bytes from its start to the next word's start are among the ``chosen`` 256 flags."""
        if not len(self.starts):
            return np.zeros(0, np.int64)
        return np.add.reduceat(chosen[self.data], self.starts, dtype=np.int64)

    def count_in_texts(self, chosen: np.ndarray) -> np.ndarray:
        """Per text: how many of its bytes are among the ``chosen`` 256 flags."""
        return np.diff(np.append(0, np.cumsum(chosen[self.data]))[self.offsets])


def parts(batch: pa.RecordBatch, text_column: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows holding about ``PART_BYTES`` of text (one row at least)."""
    lengths = pc.fill_null(pc.binary_length(batch.column(text_column)), 0).to_numpy(zero_copy_only=False)
    part = (np.cumsum(lengths) - lengths) // PART_BYTES
    cuts = np.flatnonzero(np.diff(part)) + 1
    for start, stop in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
        if stop > start:
            yield batch.slice(start, stop - start)


def read_words(texts: pa.Array, seed: int = 0, lower: bool = False, breaks: bytes = WHITE_SPACE) -> Words:
    """Hash every word of ``texts`` (null counts as empty), a run of bytes other than ``breaks``.

    ``lower`` folds A-Z first."""
    is_break = byte_set(breaks)
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    size = int(offsets[-1] - offsets[0])
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]] if size else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    begins = ~is_break[data]
    ends_before = np.ones(size, dtype=bool)
    ends_before[1:] = ~begins[:-1]
    ends_before[offsets[:-1][offsets[:-1] < size]] = True
    starts = np.flatnonzero(begins & ends_before)
    first = np.searchsorted(starts, offsets)
    text_of = np.repeat(np.arange(len(texts)), np.diff(first))
    if not len(starts):
        return Words(np.zeros(0, np.uint64), text_of, first, data, starts, offsets)
    reach = np.diff(np.append(starts, size))
    place = np.arange(size - starts[0]) - np.repeat(starts - starts[0], reach)
    powers = np.cumprod(np.full(int(reach.max()), _STEP))
    hashes = np.add.reduceat(_byte_values(seed, lower, is_break)[data[starts[0]:]] * powers[place], starts - starts[0])
    return Words(scramble(hashes), text_of, first, data, starts, offsets)


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every run of ``length`` consecutive items; entry i is the run that starts at i.

    Runs double in length until the binary digits of ``length`` make up the whole.
    """
    total = len(hashes) - length + 1
    if total <= 0:
        return np.zeros(0, np.uint64)
    whole, done, piece, size = None, 0, hashes, 1
    while True:
        if length & size:
            tail = piece[done:done + total]
            whole = tail if whole is None else scramble(whole * _STEP + tail)
            done += size
        if done == length:
            return whole
        piece = scramble(piece[:-size] * _STEP + piece[size:])
        size *= 2
