"""Words of an Arrow text column as NumPy arrays.

The texts of an Arrow batch lie one after another in a single buffer, so a
whole batch is cut into words and hashed with array operations.  Work goes
in small blocks, which bounds memory for batches and texts of any length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 16
WHITE = b"\t\n\x0b\x0c\r "


def _mask(separators: bytes) -> np.ndarray:
    mask = np.ones(256, bool)
    mask[list(separators)] = False
    return mask


#: Bytes of words that white space separates.
NOT_WHITE = _mask(WHITE)
#: Bytes of words made of ASCII letters and digits and all non-ASCII characters.
ALNUM = _mask(bytes(b for b in range(128) if not chr(b).isalnum()))
#: Bytes of ASCII letters and of characters from U+00C0 to U+00FF, if no others have continuation bytes.
LATIN = _mask(bytes(b for b in range(256) if not (b < 128 and chr(b).isalpha() or b == 0xC3 or 0x80 <= b < 0xC0)))

_random = np.random.default_rng(20)
_CODES = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED = _CODES.copy()
_FOLDED[65:91] = _CODES[97:123]
_BASE = 0x9E3779B97F4A7C15  # odd and 5 modulo 8, so its powers repeat late


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_BASE, BLOCK)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), BLOCK)


def mix(keys: np.ndarray) -> np.ndarray:
    """Scramble 64-bit keys one to one, so that every bit depends on all."""
    keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return keys ^ (keys >> np.uint64(32))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and where each starts, with the end; null is empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    if not len(offsets) or column.buffers()[2] is None:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


@dataclass
class Words:
    """Words in order: hash keys, byte spans, and each text's first word with the end."""

    keys: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def texts(self) -> np.ndarray:
        """The number of the text that holds each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def split_words(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray,
                fold_case: bool = False) -> Words:
    """Cut texts into maximal runs of word bytes and hash each to 64 bits.

    ``fold_case`` gives A-Z the same hash as a-z.  Equal words have equal
    keys; different words share one with a chance below 2^-55.
    """
    opens = np.zeros(len(data) + 1, bool)
    opens[offsets] = True
    inside = is_word[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1] | opens[1:-1]
    last[:-1] &= ~inside[1:] | opens[1:-1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(span_keys(data, starts, ends, fold_case), starts, ends,
                 np.searchsorted(starts, offsets))


def span_keys(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
              fold_case: bool = False) -> np.ndarray:
    """64-bit hashes of byte spans that are in order and don't overlap."""
    codes = _FOLDED if fold_case else _CODES
    keys = np.empty(len(starts), np.uint64)
    low = 0
    while low < len(starts):
        origin = int(starts[low])
        high = max(low + 1, int(np.searchsorted(ends, origin + BLOCK, "right")))
        block = data[origin:int(ends[high - 1])]
        up, down = _UP, _DOWN
        if len(block) > len(up):  # one span longer than a block
            up, down = _powers(_BASE, len(block)), _powers(pow(_BASE, -1, 1 << 64), len(block))
        total = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(codes[block] * up[:len(block)], out=total[1:])
        a, b = starts[low:high] - origin, ends[low:high] - origin
        keys[low:high] = mix((total[b] - total[a]) * down[a])
        low = high
    return keys


def per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive bounds."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all runs of ``size`` words, and each text's first run with the end.

    A text of fewer words gives its whole sequence as one run; one without
    words gives none.
    """
    counts = words.counts
    keys = words.keys
    runs = np.zeros(len(keys), np.uint64)
    for step in range(size):  # a run that leaves its text is dropped, or replaced below
        runs[:max(0, len(keys) - step)] += keys[step:] * _DOWN[step + 1]
    wanted = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(wanted)])
    out = runs[np.arange(bounds[-1]) + np.repeat(words.bounds[:-1] - bounds[:-1], wanted)]
    for text in np.flatnonzero((counts > 0) & (counts < size)):
        own = keys[words.bounds[text]:words.bounds[text + 1]]
        out[bounds[text]] = (own * _UP[1:len(own) + 1]).sum() + np.uint64(len(own))
    return mix(out), bounds


def slices(batch: pa.RecordBatch, column: str, most: int = 1 << 23):
    """Cut a batch into row ranges of about ``most`` bytes of text each.

    Yields (rows, text bytes, offsets); every row comes in exactly one range.
    """
    data, offsets = text_bytes(batch.column(column))
    low = 0
    while low < batch.num_rows:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + most, "right")) - 1)
        high = min(high, batch.num_rows)
        yield (batch.slice(low, high - low), data[offsets[low]:offsets[high]],
               offsets[low:high + 1] - offsets[low])
        low = high
