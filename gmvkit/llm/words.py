"""Word hashes of whole Arrow text columns, computed on the UTF-8 bytes.

Working on the byte buffer avoids one Python object per word: a 64-bit
polynomial hash of every word comes from prefix sums over the bytes.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes hashed at once; bounds the memory of one step, not the text length.
BLOCK_BYTES = 1 << 20
#: Bytes of the texts that are looked at together.
PART_BYTES = 1 << 21

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def _lower_table(separators: bytes) -> np.ndarray:
    """Byte -> lower-case byte, 0 for separators (NUL becomes 255, which UTF-8 never uses)."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[0] = 255
    table[np.frombuffer(separators, np.uint8)] = 0
    return table


#: Words are runs of anything but space, tab, line feed, vertical tab, form feed, return.
SPACED = _lower_table(b" \t\n\x0b\x0c\r")
#: Words are runs of ASCII letters and digits and of all non-ASCII characters.
ALPHANUMERIC = _lower_table(bytes(c for c in range(1, 128) if not chr(c).isalnum()))


@functools.cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    def row(base: int) -> np.ndarray:
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        return np.cumprod(factors)

    return row(_BASE), row(pow(_BASE, -1, 1 << 64))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return values ^ (values >> np.uint64(33))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each text's offset in them (nulls are empty)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1] \
        if len(texts) else np.zeros(1, np.int64)
    data = texts.buffers()[2]
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), offsets


def text_parts(batch: pa.RecordBatch, column: int = 1) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in slices whose texts fit ``PART_BYTES``; a longer text has a slice of its own."""
    offsets, low = text_bytes(batch[column])[1], 0
    while low < len(batch):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + PART_BYTES, "right")) - 1)
        yield batch.slice(low, high - low)
        low = high


def word_hashes(texts: pa.Array, table: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every word, each text's first word (one more entry at the end), word start bytes.

    Words are compared after lower-casing A-Z.
    """
    data, offsets = text_bytes(texts)
    hashes, starts = [], []
    low, end = int(offsets[0]), int(offsets[-1])
    while low < end:
        high, step = low, 0
        while high < end:  # a block ends behind a separator or a text's end
            step += BLOCK_BYTES
            high = min(low + step, end)
            if high == end:
                break
            gaps = np.flatnonzero(table[data[low:high]] == 0)
            bound = int(offsets[np.searchsorted(offsets, high, "right") - 1])
            cut = max(low + int(gaps[-1]) + 1 if len(gaps) else low, bound)
            if cut > low:
                high = cut
                break
        found, at = _block_hashes(table[data[low:high]], offsets[(offsets > low) & (offsets < high)] - low)
        hashes.append(found)
        starts.append(at + low)
        low = high
    all_starts = np.concatenate(starts) if starts else np.zeros(0, np.int64)
    return (np.concatenate(hashes) if hashes else np.zeros(0, np.uint64),
            np.searchsorted(all_starts, offsets), all_starts)


def _block_hashes(codes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inside = np.zeros(len(codes) + 2, bool)
    inside[1:-1] = codes != 0
    opens = inside[1:-1] & ~inside[:-2]
    closes = inside[1:-1] & ~inside[2:]
    opens[bounds] |= inside[bounds + 1]  # a new text starts a new word
    closes[bounds - 1] |= inside[bounds]
    first, last = np.flatnonzero(opens), np.flatnonzero(closes)
    size = max(BLOCK_BYTES, 1 << int(len(codes)).bit_length())
    powers, inverse = _powers(size)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers[:len(codes)], out=sums[1:])
    return mix((sums[last + 1] - sums[first]) * inverse[first]), first


def shingle_hashes(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words within a text, and each text's first one.

    A text with fewer words, but at least one, has its whole word sequence as
    its only shingle.
    """
    counts = np.diff(first)
    runs = words[:max(len(words) - width + 1, 0)]
    for step in range(1, width):
        runs = mix(runs * np.uint64(3) + words[step:step + len(runs)])
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    starts = np.concatenate([[0], np.cumsum(sizes)])
    out = np.empty(starts[-1], np.uint64)
    whole = np.flatnonzero(counts >= width)
    if len(whole):
        keep = np.zeros(len(words) + 1, np.int8)
        np.add.at(keep, first[whole], 1)
        np.add.at(keep, first[whole] + sizes[whole], -1)
        target = np.zeros(len(out) + 1, np.int8)
        np.add.at(target, starts[whole], 1)
        np.add.at(target, starts[whole + 1], -1)
        out[np.cumsum(target[:-1]).astype(bool)] = runs[np.cumsum(keep[:-1]).astype(bool)[:len(runs)]]
    for text in np.flatnonzero((counts > 0) & (counts < width)):
        value = words[first[text]:first[text] + 1]
        for other in words[first[text] + 1:first[text + 1]]:
            value = mix(value * np.uint64(3) + other)
        out[starts[text]] = value[0] ^ np.uint64(counts[text])
    return out, starts
