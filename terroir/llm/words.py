"""Words and word shingles of whole Arrow batches, hashed with numpy.

A word is a run of bytes other than the ASCII white space characters. Words
get 64-bit hashes, shingles (runs of consecutive words) a 64-bit mix of their
words' hashes. All work is on byte arrays, a block at a time, so the cost per
text is small and the memory does not follow the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 16
#: Text whose shingles are held at one time, unless a single text is longer.
HELD_BYTES = 1 << 23
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets (one more than rows) and UTF-8 bytes of a string array; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return offsets, np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)


def slices(batches: Iterator[pa.RecordBatch], column: int = 0) -> Iterator[pa.RecordBatch]:
    """Batches cut into parts with a bounded amount of text in a column, so that memory doesn't follow the batch size."""
    for batch in batches:
        offsets, _ = text_bytes(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + HELD_BYTES, side="right")) - 1)
            yield batch.slice(start, end - start)
            start = end


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


@cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random value per byte (A-Z as a-z), and powers of an odd base and of its inverse."""
    of_byte = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
    of_byte[65:91] = of_byte[97:123]
    base = 0x9E3779B97F4A7C15
    powers = []
    for b in (base, pow(base, -1, 1 << 64)):
        p = np.full(BLOCK_BYTES + 1, b, dtype=np.uint64)
        p[0] = 1
        powers.append(np.cumprod(p, dtype=np.uint64))
    return of_byte, powers[0], powers[1]


def _hash_block(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the words at ``starts:ends`` of one block."""
    of_byte, power, inverse = _tables()
    if len(data) >= len(power):  # a single word longer than a block
        total = np.zeros(1, np.uint64)
        for i in range(0, len(data), BLOCK_BYTES):
            part = of_byte[data[i : i + BLOCK_BYTES]] * power[: len(data[i : i + BLOCK_BYTES])]
            total = mix(total + part.sum(dtype=np.uint64))
        return total
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(of_byte[data] * power[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def _word_blocks(offsets: np.ndarray, data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of the words of consecutive texts (A-Z count as a-z), and where each text's words begin."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, side="right")) - 1)
        begin = offsets[row]
        block = data[begin : offsets[last]]
        if len(block) > BLOCK_BYTES:
            hashes = _long_text(block)
            yield hashes, np.array([0, len(hashes)])
        else:
            cuts = offsets[row : last + 1] - begin
            starts, ends = _bounds(block, cuts)
            yield _hash_block(block, starts, ends), np.searchsorted(starts, cuts)
        row = last


def _bounds(block: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words start and end in a block; ``cuts`` are text boundaries, which end words too."""
    word = np.zeros(len(block) + 2, dtype=bool)
    word[1:-1] = ~_SPACE[block]
    start = word[1:] & ~word[:-1]
    end = word[:-1] & ~word[1:]
    inner = cuts[(cuts > 0) & (cuts < len(block))]
    joined = inner[word[inner] & word[inner + 1]]
    start[joined] = True
    end[joined] = True
    return np.flatnonzero(start), np.flatnonzero(end)


def _long_text(data: np.ndarray) -> np.ndarray:
    """Word hashes of one text, read in blocks that are cut at white space."""
    out, i = [], 0
    while i < len(data):
        j = min(len(data), i + BLOCK_BYTES)
        if j < len(data):
            spaces = np.flatnonzero(_SPACE[data[i:j]])
            while not len(spaces) and j < len(data):  # one word fills the block
                ahead = np.flatnonzero(_SPACE[data[j : j + BLOCK_BYTES]])
                j = j + int(ahead[0]) if len(ahead) else min(len(data), j + BLOCK_BYTES)
                if len(ahead):
                    break
            if len(spaces):
                j = i + int(spaces[-1]) + 1
        block = data[i:j]
        starts, ends = _bounds(block, np.zeros(0, np.int64))
        if len(starts) == 1 and len(block) > BLOCK_BYTES:
            block = block[starts[0] : ends[0]]
        if len(starts):
            out.append(_hash_block(block, starts, ends))
        i = j
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def _shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each word on, up to the last full run."""
    runs = len(words) - size + 1
    total = np.full(runs, size, dtype=np.uint64)
    for k, factor in enumerate(mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)):
        total += words[k : k + runs] * factor
    return mix(total)


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    new = np.empty(len(values), dtype=bool)
    new[:1] = True
    np.not_equal(values[1:], values[:-1], out=new[1:])
    return values[new]


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its shingles of ``size`` words.

    A text with fewer words has one shingle, its whole sequence; a null text
    or one without words has none.
    """
    for words, at in _word_blocks(*text_bytes(texts)):
        runs = _shingles(words, size) if len(words) >= size else words
        for begin, end in zip(at[:-1].tolist(), at[1:].tolist()):
            if end - begin >= size:
                yield _distinct(runs[begin : end - size + 1])
            else:
                yield _shingles(words[begin:end], end - begin) if end > begin else words[:0]
