"""Whole batches of texts as one byte array, for vectorised word and n-gram work.

An Arrow string column is one UTF-8 buffer with row offsets.  Splitting and
hashing run over that buffer for all rows of a batch at once, so Python
touches no single word.  Words are maximal runs of bytes other than the six
ASCII white-space characters (space, tab to carriage return); UTF-8 keeps those
bytes out of longer characters, so splitting bytes equals splitting text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes of all texts end to end, row offsets into them); null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    texts = texts.cast(pa.large_string())
    n = len(texts)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + n + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def lower_ascii(raw: np.ndarray) -> np.ndarray:
    """A-Z in lower case, every other byte as it is."""
    return _LOWER[raw]


def word_spans(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first byte, byte after the last, row) of every word, in text order."""
    inside = np.zeros(len(raw) + 1, bool)
    np.logical_not(_SPACE[raw], out=inside[:-1])
    before = np.empty_like(inside)
    before[0] = False
    before[1:] = inside[:-1]
    row_starts = offsets[:-1][np.diff(offsets) > 0]
    opens = inside & ~before
    closes = before & ~inside
    cut = row_starts[inside[row_starts] & before[row_starts]]  # a word at a row's start, after one that ended a row
    opens[cut] = True
    closes[cut] = True
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes)
    rows = np.searchsorted(offsets, starts, side="right") - 1
    return starts, ends, rows


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every other."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_POWERS: dict[str, np.ndarray] = {}


def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2^64."""
    if len(_POWERS.get("up", ())) < count:
        size = max(count, 1 << 21)
        for name, base in (("up", int(_BASE)), ("down", pow(int(_BASE), -1, 1 << 64))):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _POWERS[name] = np.cumprod(factors)
    return _POWERS["up"], _POWERS["down"]


def span_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes of each span.

    A running sum of byte values times powers gives every span's polynomial as a
    difference; the inverse power moves it to the origin, so equal spans agree.
    """
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = _powers(len(raw) + 1)
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[raw] * up[: len(raw)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Order-dependent hash of each ``width`` successive words; windows may cross rows."""
    count = len(words) - width + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = words[:count].copy()
    for step in range(1, width):
        total = mix(total) + words[step : step + count]
    return mix(total)


def small_slices(batches, text: str = "text", most_bytes: int = 1 << 21):
    """Cut record batches so that each holds about ``most_bytes`` of text, or one longer text.

    Arrays over all bytes of a slice then stay small, whatever the batch size.
    """
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(text))
        if not len(batch):
            continue
        sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        pieces = (np.cumsum(sizes) - sizes) // most_bytes
        starts = np.flatnonzero(np.concatenate([[True], pieces[1:] != pieces[:-1]]))
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)
