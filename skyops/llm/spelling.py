"""Spelling variants of words: rarer words grouped under the near word that they may stand for.

Two words that differ in one letter agree in a whole half. So each word is
looked up twice: one search matches its last part exactly and extends leftward
with one error allowed, the other its first part and extends rightward. Both
narrow intervals of suffix ranks in an FM-index of the vocabulary, in which a
mark closes every word. Words that agree in a half are indexed together, so an
index holds a bounded part of the vocabulary and no word meets all others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyops.llm.store import stage
from skyops.llm.units import ragged

LETTERS = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Words and searches that one task holds in memory at once.
CELL = 1 << 16


class SuffixRanks:
    """An FM-index of distinct words, sorted by code point: ranks of all suffixes, found letter by letter from the end."""

    def __init__(self, words: list[str]):
        self.n = len(words)
        text = np.frombuffer("".join(w + "\0" for w in words).encode("utf-32-le"), "<u4").astype(np.int64)
        self.size = len(text)
        marks = np.flatnonzero(text == 0)
        rank = text + self.n
        rank[marks] = (np.arange(self.n) + 1) % self.n  # a mark ranks as the word after it
        step, longest = 1, int(np.diff(marks, prepend=-1).max())
        while step < longest:  # ranks by twice as many letters each time
            rank = np.unique(rank * (rank.max() + 1) + np.roll(rank, -step), return_inverse=True)[1]
            step *= 2
        if step == 1:
            rank = np.unique(rank, return_inverse=True)[1]
        self.before = np.empty(self.size, np.int64)  # the letter before each suffix, by rank
        self.before[rank] = np.roll(text, 1)
        self.keys = np.sort(self.before * self.size + np.arange(self.size))

    def extend(self, letter: np.ndarray | int, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ranks of the suffixes that have ``letter`` before those ranked from ``low`` to ``high``."""
        return np.searchsorted(self.keys, letter * self.size + low), np.searchsorted(self.keys, letter * self.size + high)

    def letters(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All letters that occur before the suffixes of each interval: the interval's place and the letter."""
        spans, which = np.unique(low * (self.size + 1) + high, return_inverse=True)
        first, last = np.divmod(spans, self.size + 1)
        base = int(self.before.max()) + 1
        seen = np.unique(np.repeat(np.arange(len(spans)), last - first) * base + self.before[ragged(first, last - first)])
        span, letter = np.divmod(seen[seen % base > 0], base)
        counts = np.bincount(span, minlength=len(spans))
        firsts = np.cumsum(counts) - counts
        return np.repeat(np.arange(len(low)), counts[which]), letter[ragged(firsts[which], counts[which])]

    def search(self, codes: np.ndarray, exact: int, longer: bool) -> tuple[np.ndarray, np.ndarray]:
        """Words that equal a query in its last ``exact`` letters and differ once before them.

        ``codes`` holds one query of equal length in each row. The words found
        have one letter more (``longer``) or another letter in one place.
        """
        def step(state: np.ndarray, letter: np.ndarray | int) -> np.ndarray:
            low, high = self.extend(letter, state[1], state[2])
            return np.stack([state[0], low, high])[:, low < high]

        def err(state: np.ndarray, but: np.ndarray | None = None) -> np.ndarray:
            place, letter = self.letters(state[1], state[2])
            if but is not None:
                place, letter = (x[letter != but[place]] for x in (place, letter))
            return step(state[:, place], letter)

        length = codes.shape[1]
        right = np.stack([np.arange(len(codes)), np.zeros(len(codes), np.int64), np.full(len(codes), self.n)])
        for at in range(length - 1, length - 1 - exact, -1):
            right = step(right, codes[right[0], at])
        wrong = right[:, :0]
        for at in range(length - 1 - exact, -1, -1):
            if longer:
                wrong = np.concatenate([wrong, err(right)], axis=1)
            wrong = step(wrong, codes[wrong[0], at])
            if not longer:
                wrong = np.concatenate([wrong, err(right, codes[right[0], at])], axis=1)
            right = step(right, codes[right[0], at])
        if longer:
            wrong = np.concatenate([wrong, err(right)], axis=1)
        query, word, _ = step(wrong, 0)
        return query, word


def _parts(words: DataFrame) -> DataFrame:
    """Each word once for every half that it is indexed by or looked up with.

    A word of ``size`` letters is indexed by its first ``(size - 1) div 2``
    letters and by the others. Words of ``size`` letters and of one letter less
    are looked up there.
    """
    length = F.char_length("word")
    rows = []
    for first in (True, False):
        for indexed, longer in ((True, False), (False, False), (False, True)):
            size = length + int(longer)
            half = F.floor((size - 1) / 2).cast("int")
            part = F.col("word").substr(F.lit(1), half) if first else F.col("word").substr(half + int(not longer), length)
            row = F.struct(F.lit(first).alias("first"), F.lit(indexed).alias("indexed"), F.lit(longer).alias("longer"),
                           size.alias("size"), part.alias("part"))
            rows.append(row if first or not longer else F.when(half > 0, row))
    return words.select("word", "n", F.explode(F.array_compact(F.array(*rows))).alias("_r")).select("word", "n", "_r.*")


def _search_cell(cell: pa.Table) -> pa.Table:
    first = cell.column("first")[0].as_py()
    words, n = cell.column("word").to_pylist(), cell.column("n").to_numpy()
    if first:  # both searches run from the end of a word, so this one reads words backward
        words = [w[::-1] for w in words]
    indexed = cell.column("indexed").to_numpy()
    targets = sorted((words[i], n[i]) for i in np.flatnonzero(indexed))
    out: list[tuple[list, list, list, list]] = []
    if targets:
        ranks = SuffixRanks([w for w, _ in targets])
        longer, size = cell.column("longer").to_numpy(), cell.column("size").to_numpy()
        kinds = np.where(indexed, -1, size * 2 + longer)
        for kind in np.unique(kinds[kinds >= 0]).tolist():
            rows = np.flatnonzero(kinds == kind)
            size, more = divmod(kind, 2)
            text = "".join(words[i] for i in rows)
            codes = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64).reshape(len(rows), size - more)
            half = (size - 1) // 2
            query, word = ranks.search(codes, half if first else size - half, bool(more))
            pairs = [(words[rows[q]], n[rows[q]], *targets[w]) for q, w in zip(query.tolist(), word.tolist())]
            out += pairs
            if more:  # shorter words are found from here only
                out += [(b, m, a, k) for a, k, b, m in pairs]
    turn = slice(None, None, -1 if first else 1)
    return pa.table({"word": pa.array([r[0][turn] for r in out], pa.string()), "n": pa.array([r[1] for r in out], pa.int64()),
                     "near": pa.array([r[2][turn] for r in out], pa.string()), "near_n": pa.array([r[3] for r in out], pa.int64())})


def near_words(words: DataFrame) -> DataFrame:
    """All ordered pairs of words (``word``, ``n``) with one letter inserted, deleted or replaced.

    Columns ``word``, ``n``, ``near``, ``near_n``. The words are distinct, not
    null and not empty. Where very many share a half, they are dealt out in
    cells, and each search goes to all cells of its half.
    """
    parts, half = _parts(words), ["first", "size", "part"]
    crowds = parts.groupBy(half).agg(F.count_if("indexed").alias("words"), F.count_if(~F.col("indexed")).alias("searches"))
    buckets = max(1, -(-words.count() * 6 // CELL))
    own: dict[str, Column] = {}
    for name, here in (("words", F.col("indexed")), ("searches", ~F.col("indexed"))):
        cells = F.coalesce(F.ceil(F.col(name) / CELL), F.lit(1)).cast("int")
        own[name] = F.when(here, F.array(F.pmod(F.xxhash64("word"), cells).cast("int"))).otherwise(F.sequence(F.lit(0), cells - 1))
    dealt = (parts.join(crowds.where((F.col("words") > CELL) | (F.col("searches") > CELL)), half, "left")
             .withColumn("row", F.explode(own["words"])).withColumn("column", F.explode(own["searches"]))
             .withColumn("bucket", F.pmod(F.xxhash64(*half), F.lit(buckets)))
             .select("bucket", "row", "column", "first", "indexed", "longer", "size", "word", "n"))
    return dealt.groupBy("bucket", "row", "column", "first").applyInArrow(
        _search_cell, "word string, n long, near string, near_n long").distinct()


def find_words(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every run of Latin letters in every text (null: none), A-Z lower-cased: ``doc_id``, ``word``."""
    return docs.select(F.col(doc_id).alias("doc_id"), F.explode(F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0))).alias("word")
                       ).select("doc_id", F.translate("word", UPPER, LOWER).alias("word"))


def _last_forms(forms: DataFrame) -> DataFrame:
    """Where each word's chain of forms ends. Every pass doubles the links followed; counts double on each, so chains are short."""
    roots = stage(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        after = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stage(roots.join(after, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        if roots.where("moved").isEmpty():
            return roots.select("word", "root")
        roots = roots.drop("moved")


def spelling_variants(words: DataFrame, word: str = "word", least_letters: int = 5, least_count: int = 3,
                      ratio: int = 2) -> DataFrame:
    """The accepted form of each distinct word among occurrences of words, one in each row.

    Words take part if they have at least ``least_letters`` code points and
    occur ``least_count`` times. Two are near if one code point inserted,
    deleted or replaced turns one into the other. A word's ``form`` is its near
    word of the largest count (ties: first in code-point order) if that is at
    least ``ratio`` (2 or more) times its own; else null. ``root`` is where the
    chain of forms ends, the word itself if it has none. Also ``n`` (count),
    ``n_near`` (near words) and ``form_n``. Null words are left out, as are
    other columns.
    """
    counts = words.groupBy(F.col(word).alias("word")).agg(F.count("*").alias("n"))
    known = stage(counts.where((F.char_length("word") >= max(1, least_letters)) & (F.col("n") >= least_count)), "words")
    best = near_words(known).groupBy("word", "n").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    is_form = -F.col("best.rank") >= F.col("n") * ratio
    near = stage(best.select("word", "n_near", F.when(is_form, F.col("best.near")).alias("form"),
                             F.when(is_form, -F.col("best.rank")).alias("form_n")), "near")
    return known.join(near, "word", "left").join(_last_forms(near.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
