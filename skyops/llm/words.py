"""Words of many texts at once: numpy over the UTF-8 bytes of an Arrow batch.

Operators that read every word of a corpus (near duplicates, contamination,
language, quality, tokenizer front ends) share these helpers. A batch is cut
into blocks of bounded size, words are found by byte class, and each word gets
a 64-bit hash, so no Python object is made per word. Byte classes are safe for
UTF-8 because every byte of a multi-byte character is 0x80 or above.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; working memory is about ten times this.
BLOCK_BYTES = 1 << 20

#: Byte -> byte, with A-Z lower-cased.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: 1 for the bytes of words parted by ASCII white space.
NOT_SPACE = bytes(b not in b"\t\n\x0b\x0c\r " for b in range(256))
#: 1 for the bytes of words made of digits, letters and all characters beyond ASCII.
ALPHANUMERIC = bytes(b >= 128 or chr(b).isalnum() for b in range(256))

_RADIX = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser: spreads every input bit over all output bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def mapped(data: np.ndarray, table: bytes) -> np.ndarray:
    """Each byte replaced by its entry in ``table``."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


@dataclass
class Block:
    """Some consecutive texts of a batch: their bytes, where each text starts, and their rows."""

    rows: slice
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def blocks(texts: pa.Array | pa.ChunkedArray, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """The texts (null: empty) in blocks of at most ``limit`` bytes, or one text if it is longer."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, where, values = texts.buffers()
    offsets = np.frombuffer(where, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(values, np.uint8) if values else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        last = min(last, len(texts))
        part = offsets[first:last + 1]
        yield Block(slice(first, last), data[part[0]:part[-1]], part - part[0])
        first = last


@dataclass
class Words:
    """The words of a block: byte ranges, 64-bit hashes, and the first word of each text."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    firsts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.firsts)


def find_words(data: np.ndarray, offsets: np.ndarray, member: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of ``member`` bytes; no run crosses from one text into the next."""
    inside = np.zeros(len(data) + 2, np.uint8)
    inside[1:-1] = mapped(data, member)
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    cuts = np.unique(offsets[(offsets > 0) & (offsets < len(data))])
    cuts = np.repeat(cuts[(inside[cuts] & inside[cuts + 1]) == 1], 2)
    if len(cuts):
        edges = np.insert(edges, np.searchsorted(edges, cuts), cuts)
    return edges[::2], edges[1::2]


def split_words(block: Block, member: bytes = NOT_SPACE, fold: bytes | None = LOWER) -> Words:
    """Find and hash the runs of ``member`` bytes in each text; ``fold`` maps bytes first."""
    data = block.data if fold is None else mapped(block.data, fold)
    starts, ends = find_words(data, block.offsets, member)
    return Words(starts, ends, hash_ranges(data, starts, ends), np.searchsorted(starts, block.offsets))


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range, taken in steps of eight bytes."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray(len(data) + 1, np.dtype("<u8"), padded, strides=(1,))
    left = ends - starts
    out = left.astype(np.uint64)
    rows, at = np.arange(len(starts)), starts
    while len(rows):
        keep = _KEEP[np.minimum(left, 8)]
        out[rows] = mix((out[rows] ^ (eights[at] & keep)) * _RADIX)
        more = left > 8
        rows, at, left = rows[more], at[more] + 8, left[more] - 8
    return out


#: Masks that keep the first n bytes of eight.
_KEEP = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words and the first run of each text.

    A text with fewer words, but not none, has its whole sequence as one run.
    """
    counts = words.counts
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    firsts = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(firsts[-1]) + np.repeat(words.firsts[:-1] - firsts[:-1], runs)
    ends = np.repeat(words.firsts[1:], runs)
    out = np.zeros(len(at), np.uint64)
    padded = np.concatenate([words.hashes, np.zeros(size, np.uint64)])
    for k in range(size):
        step = padded[at + k]
        if k:
            step = np.where(at + k < ends, step, np.uint64(0))
        out = out * _RADIX + step
    return mix(out), firsts


def in_blocks(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, Block]]:
    """Each block of texts together with the rows that it stems from."""
    for batch in batches:
        for block in blocks(batch.column(column)):
            yield batch.slice(block.rows.start, block.rows.stop - block.rows.start), block
