"""Benchmark passages in training documents, found with suffix arrays.

The words of a shard of documents are sorted as a suffix array, and every
window of the benchmark is looked up in it by binary search. Each occurrence
covers its words, and occurrences that continue each other form the longest
verbatim match, with its place in the document. Benchmarks of any size work:
they lie in the shared folder in blocks, of which a task holds one at a time.
"""

from __future__ import annotations

import functools
import io
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyops.llm.store import file_system, write_file
from skyops.llm.units import ragged
from skyops.llm.words import ALPHANUMERIC, Block, Words, in_blocks, shingles, split_words
from skyops.session import run_dir

#: Words of a window. Four words make one sort key, and four keys are compared.
WINDOW = 13
KEYS = 4


def _codes(hashes: np.ndarray) -> np.ndarray:
    """Sixteen bits a word that sort suffixes; zero is left for the end."""
    return np.maximum(hashes >> np.uint64(48), np.uint64(1))


def _packed(codes: np.ndarray) -> np.ndarray:
    return (codes[..., 0] << np.uint64(48) | codes[..., 1] << np.uint64(32)
            | codes[..., 2] << np.uint64(16) | codes[..., 3])


class SuffixArray:
    """All suffixes of a shard's words, sorted by their first sixteen words."""

    def __init__(self, words: Words):
        self.words, n = words, len(words.hashes)
        codes = np.concatenate([_codes(words.hashes), np.zeros(4 * KEYS + 4, np.uint64)])
        self.keys = _packed(np.stack([codes[k:len(codes) - 3 + k] for k in range(4)], axis=-1))
        self.order = np.argsort(self.keys[:n])
        first = self.keys[self.order]
        same = np.zeros(n + 1, bool)
        same[1:-1] = first[1:] == first[:-1]
        tied = np.flatnonzero(same[1:] | same[:-1])
        at = self.order[tied]
        by = [self.keys[at + 4 * k] for k in range(KEYS - 1, 0, -1)]
        self.order[tied] = at[np.lexsort((*by, np.cumsum(~same[:-1])[tied]))]

    def _bisect(self, level: int, low, high, key, after: bool):
        while True:
            open_ = np.flatnonzero(low < high)
            if not len(open_):
                return low
            middle = (low[open_] + high[open_]) // 2
            found = self.keys[self.order[middle] + 4 * level]
            right = found <= key[open_] if after else found < key[open_]
            low[open_[right]] = middle[right] + 1
            high[open_[~right]] = middle[~right]

    def find(self, block: BenchmarkBlock) -> tuple[np.ndarray, np.ndarray]:
        """Each place where a window of the benchmark occurs: its first word, and the window."""
        rows = np.arange(len(block.hashes))
        low, high = np.zeros(len(rows), np.int64), np.full(len(rows), len(self.order))
        for level in range(KEYS):
            ends = self._bisect(level, low.copy(), high.copy(), block.above[rows, level], True)
            low = self._bisect(level, low, high.copy(), block.below[rows, level], False)
            left = low < ends
            rows, low, high = rows[left], low[left], ends[left]
        at, window = self.order[ragged(low, high - low)], np.repeat(rows, high - low)
        true = self._hashes(at, block.lengths[window]) == block.hashes[window]
        last = self.words.firsts[np.searchsorted(self.words.firsts, at, "right")]
        true &= at + block.lengths[window] <= last
        order = np.argsort(at[true], kind="stable")
        return at[true][order], window[true][order]

    def _hashes(self, at: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        padded = np.concatenate([self.words.hashes, np.zeros(WINDOW, np.uint64)])
        out = np.empty(len(at), np.uint64)
        for length in np.unique(lengths):
            own = np.flatnonzero(lengths == length)
            runs = padded[at[own][:, None] + np.arange(length)].reshape(-1)
            whole = Words(runs, runs, runs, np.arange(len(own) + 1) * length)
            out[own] = shingles(whole, WINDOW)[0]
        return out


class BenchmarkBlock:
    """Distinct windows of some benchmark items: hash, length, search keys, items, successors."""

    FIELDS = ("hashes", "lengths", "below", "above", "item_of", "items_from", "items", "follows")

    def __init__(self, **fields: np.ndarray):
        self.__dict__.update(fields)

    @staticmethod
    def build(words: Words, items: list[str]) -> BenchmarkBlock:
        hashes, firsts = shingles(words, WINDOW)
        hashes, seen_at, window = np.unique(hashes, return_index=True, return_inverse=True)
        item = np.repeat(np.arange(len(items)), np.diff(firsts))
        starts = (np.arange(len(window)) - firsts[item] + words.firsts[item])[seen_at]
        lengths = np.minimum(WINDOW, words.firsts[item + 1][seen_at] - starts)
        codes = np.concatenate([_codes(words.hashes), np.zeros(4 * KEYS, np.uint64)])
        codes = codes[starts[:, None] + np.arange(4 * KEYS)]
        inside = np.arange(4 * KEYS) < lengths[:, None]
        below, above = (_packed(np.where(inside, codes, np.uint64(pad)).reshape(-1, KEYS, 4)) for pad in (0, 0xFFFF))
        pairs = np.unique(np.stack([window, item]), axis=1)
        next_ = np.flatnonzero(item[1:] == item[:-1])
        return BenchmarkBlock(
            hashes=hashes, lengths=lengths, below=below, above=above, item_of=pairs[1],
            items_from=np.searchsorted(pairs[0], np.arange(len(hashes) + 1)), items=np.array(items, dtype=str),
            follows=np.unique(window[next_] * len(hashes) + window[next_ + 1]))


@functools.lru_cache(maxsize=8)  # about 100 MB
def _load(file: str) -> BenchmarkBlock:
    system, path = file_system(file)
    with system.open_input_file(path) as source, np.load(io.BytesIO(source.read())) as fields:
        return BenchmarkBlock(**{f: fields[f] for f in BenchmarkBlock.FIELDS})


def write_benchmark(items: DataFrame, item_id: str = "item_id", text: str = "text") -> list[str]:
    """Write the windows of all items in blocks of a few megabytes of text; return the files."""
    folder = run_dir(items.sparkSession, "benchmark")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, files = TaskContext.get().partitionId(), []
        for rows, block in in_blocks(batches, "text"):
            words = split_words(block, ALPHANUMERIC)
            if not len(words.hashes):
                continue
            built = BenchmarkBlock.build(words, rows.column("item_id").to_pylist())
            files.append(f"{folder}/{part:06d}-{len(files):06d}.npz")
            write_file(files[-1], lambda out: np.savez(out, **{f: getattr(built, f) for f in built.FIELDS}))
        yield pa.RecordBatch.from_arrays([pa.array(files, pa.string())], ["file"])

    named = items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("item_id"),
                         F.col(text).alias("text"))
    return sorted(r.file for r in named.mapInArrow(write, "file string").collect())


def _outermost(matches: set[tuple[int, int]]) -> list[dict[str, int]]:
    """The matches, as first word and number of words, that lie in no other."""
    out, reached = [], 0
    for first, n in sorted(matches, key=lambda m: (m[0], -m[1])):
        if first + n > reached:
            out.append({"first_word": first, "n_words": n})
            reached = first + n
    return out


class Passages:
    """What a block of documents shares with the benchmark."""

    def __init__(self, block: Block, files: list[str]):
        words = split_words(block, ALPHANUMERIC)
        self.n_words = words.counts
        suffixes = SuffixArray(words) if len(words.hashes) and files else None
        marks = np.zeros(len(words.hashes) + 1, np.int64)
        self.items: list[set[str]] = [set() for _ in range(len(block))]
        matches: list[set[tuple[int, int]]] = [set() for _ in range(len(block))]
        for file in files if suffixes else []:
            benchmark = _load(file)
            at, window = suffixes.find(benchmark)
            if not len(at):
                continue
            ends = at + benchmark.lengths[window]
            np.add.at(marks, at, 1)
            np.add.at(marks, ends, -1)
            doc = np.searchsorted(words.firsts, at, "right") - 1
            pairs = np.unique(np.stack([doc, window]), axis=1)
            sizes = np.diff(benchmark.items_from)[pairs[1]]
            names = benchmark.items[benchmark.item_of[ragged(benchmark.items_from[pairs[1]], sizes)]]
            for row, name in zip(np.repeat(pairs[0], sizes).tolist(), names.tolist()):
                self.items[row].add(name)
            # Only whole windows continue each other, and at each word at most one of them starts.
            whole = benchmark.lengths[window] == WINDOW
            for row, a, b in zip(*(x[~whole].tolist() for x in (doc, at - words.firsts[doc], ends - at))):
                matches[row].add((a, b))
            at, window, ends, doc = (x[whole] for x in (at, window, ends, doc))
            if not len(at):
                continue
            step = window[:-1] * len(benchmark.hashes) + window[1:]
            joined = (at[1:] == at[:-1] + 1) & (doc[1:] == doc[:-1]) & np.isin(step, benchmark.follows)
            opens = np.flatnonzero(np.concatenate([[True], ~joined]))
            closes = np.append(opens[1:], len(at)) - 1
            for row, a, b in zip(doc[opens].tolist(), (at[opens] - words.firsts[doc[opens]]).tolist(),
                                 (ends[closes] - at[opens]).tolist()):
                matches[row].add((a, b))
        self.matches = [_outermost(own) for own in matches]
        covered = np.concatenate([[0], np.cumsum(np.cumsum(marks[:-1]) > 0)])
        self.n_hit = np.diff(covered[words.firsts])


def find_passages(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """What each document shares with the benchmark items, whole texts against whole texts.

    Words are runs of ASCII letters (in lower case), digits and characters
    beyond ASCII. A window is 13 consecutive words of an item, or all of a
    shorter one. Columns: ``doc_id``, ``n_words``, ``n_hit`` (words inside any
    occurrence of a window), ``items`` (ids, as strings, of items with occurring
    windows; a null id is the empty string) and ``matches`` (longest verbatim
    matches by first word and number of words, those inside a longer one left out). A null or empty text has no
    words; repeated rows all stay; other columns are left out.
    """
    files = write_benchmark(items, item_id, item_text)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in in_blocks(batches, text):
            found = Passages(block, files)
            yield pa.RecordBatch.from_arrays([
                rows.column(doc_id), pa.array(found.n_words, pa.int64()), pa.array(found.n_hit, pa.int64()),
                pa.array([sorted(i) for i in found.items], pa.list_(pa.string())),
                pa.array(found.matches, pa.list_(pa.struct([("first_word", pa.int64()), ("n_words", pa.int64())]))),
            ], ["doc_id", "n_words", "n_hit", "items", "matches"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(search, (
        f"doc_id {kind}, n_words long, n_hit long, items array<string>, "
        "matches array<struct<first_word: long, n_words: long>>"))


def is_contaminated(n_hit: Column, n_words: Column, share: int = 20) -> Column:
    """Whether at least one word in ``share`` belongs to the benchmark."""
    return (n_hit > 0) & (share * n_hit >= n_words)


def remove_contaminated(docs: DataFrame, items: DataFrame, text: str = "text", share: int = 20) -> DataFrame:
    """The documents of which less than one word in ``share`` lies in a benchmark passage, as they are."""
    files = write_benchmark(items)

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in in_blocks(batches, text):
            found = Passages(block, files)
            yield rows.filter(pa.array((found.n_hit == 0) | (share * found.n_hit < found.n_words)))

    return docs.mapInArrow(keep, docs.schema)
