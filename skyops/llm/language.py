"""The language of texts, word by word, with a linear-chain conditional random field.

Every word is labelled with a language. Its features are its first and last
characters, its character n-grams and the word itself, as a learned lexicon;
learned transitions between neighbouring words carry the label over words
that could be of several languages, and change it where a text switches. A
text's language is the one with the largest share of its words' posterior
probabilities, which forward-backward computes for many texts at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyops.llm.units import ragged
from skyops.llm.words import LOWER, Block, in_blocks, mapped, mix, find_words, hash_ranges

UNKNOWN = "und"
#: Words of a chain; longer texts are labelled in several chains.
CHAIN = 64
FEATURES = 1 << 16
#: Bytes of words: ASCII letters and all characters beyond ASCII.
LETTERS = bytes(b >= 128 or chr(b).isalpha() for b in range(256))
_KEEP = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


@dataclass
class WordTable:
    """The words of a block: which distinct word each is, and the features of the distinct ones."""

    codes: np.ndarray
    counts: np.ndarray
    features: np.ndarray
    firsts: np.ndarray


def word_table(block: Block) -> WordTable:
    data = mapped(block.data, LOWER)
    starts, ends = find_words(data, block.offsets, LETTERS)
    hashes = hash_ranges(data, starts, ends)
    codes, distinct = pd.factorize(hashes)
    seen_at = np.empty(len(distinct), np.int64)
    seen_at[codes[::-1]] = np.arange(len(codes))[::-1]
    a, b = starts[seen_at], ends[seen_at]
    eights = np.ndarray(len(data) + 1, np.dtype("<u8"), np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,))
    parts = [distinct]
    for n in (1, 2, 3, 4):
        size = np.minimum(n, b - a)
        parts += [eights[a] & _KEEP[size] | np.uint64(n << 56), eights[b - size] & _KEEP[size] | np.uint64(n + 8 << 56)]
    fixed = mix(np.stack(parts, axis=1))
    grams = np.maximum(b - a - 2, 0)
    inner = mix(eights[ragged(a, grams)] & _KEEP[3] | np.uint64(17 << 56))
    lengths = grams + fixed.shape[1]
    firsts = np.cumsum(lengths) - lengths
    features = np.empty(int(lengths.sum()), np.uint64)
    features[firsts[:, None] + np.arange(fixed.shape[1])] = fixed
    features[ragged(firsts + fixed.shape[1], grams)] = inner
    return WordTable(codes, np.diff(np.searchsorted(starts, block.offsets)), (features % np.uint64(FEATURES)).astype(np.int64), firsts)


@dataclass
class LanguageModel:
    """Weights of each feature and of each transition for the learned languages."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, table: WordTable) -> np.ndarray:
        """Scores of the languages for each distinct word."""
        if not len(table.firsts):
            return np.empty((0, len(self.languages)), np.float32)
        return np.add.reduceat(self.weights[table.features], table.firsts, axis=0)

    def posteriors(self, emitted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward-backward over chains: label probabilities of words, and the sum of those of transitions."""
        step = np.exp(self.transitions)
        own = np.exp(emitted - emitted.max(axis=2, keepdims=True))
        forward, backward = np.empty_like(own), np.ones_like(own)
        forward[:, 0] = own[:, 0] / own[:, 0].sum(axis=1, keepdims=True)
        for t in range(1, own.shape[1]):
            now = forward[:, t - 1] @ step * own[:, t]
            forward[:, t] = now / now.sum(axis=1, keepdims=True)
        between = np.zeros_like(step)
        for t in range(own.shape[1] - 2, -1, -1):
            ahead = own[:, t + 1] * backward[:, t + 1]
            now = ahead @ step.T
            scale = (forward[:, t] * now).sum(axis=1, keepdims=True)
            between += step * (forward[:, t].T @ (ahead / scale))
            backward[:, t] = now / now.sum(axis=1, keepdims=True)
        both = forward * backward
        return both / both.sum(axis=2, keepdims=True), between

    def predict(self, block: Block) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The language of each text, its share of the words, and how certain single words are of theirs, on average."""
        table = word_table(block)
        chains = -(-table.counts // CHAIN)
        size = len(self.languages)
        emitted = np.zeros((int(chains.sum()) * CHAIN, size), np.float32)
        first = (np.cumsum(chains) - chains) * CHAIN
        at = ragged(first, table.counts)
        emitted[at] = self.scores(table)[table.codes]
        total, certain = np.zeros((len(block), size)), np.zeros(len(block))
        if len(at):
            known, _ = self.posteriors(emitted.reshape(-1, CHAIN, size))
            known = known.reshape(-1, size)[at]
            sums = np.concatenate([np.zeros((1, size)), np.cumsum(known, axis=0, dtype=np.float64)])
            highest = np.concatenate([[0], np.cumsum(known.max(axis=1), dtype=np.float64)])
            ends = np.cumsum(table.counts)
            total = (sums[ends] - sums[ends - table.counts]) / np.maximum(table.counts, 1)[:, None]
            certain = (highest[ends] - highest[ends - table.counts]) / np.maximum(table.counts, 1)
        best = total.argmax(axis=1)
        share = np.clip(total[np.arange(len(block)), best], 0, 1)
        named = [self.languages[k] for k in best.tolist()]
        ascii_letters = mapped(block.data, bytes(b < 128 and chr(b).isalpha() for b in range(256)))
        has = np.diff(np.concatenate([[0], np.cumsum(ascii_letters, dtype=np.int64)])[block.offsets]) > 0
        for i in np.flatnonzero(~has).tolist():  # few texts: letters beyond ASCII are told from other characters
            text = block.data[block.offsets[i]:block.offsets[i + 1]].tobytes().decode("utf-8", "replace")
            if not any(c.isalpha() for c in text):
                named[i], share[i], certain[i] = UNKNOWN, 0.0, 0.0
        return named, share, certain


def fit(texts: list[str], labels: list[str], epochs: int = 6, chains: int = 1500, rate: float = 0.2) -> LanguageModel:
    """Learn from texts in one language each; chains spliced from two texts teach where a language changes.

    At most ``chains`` chains of each language are used.
    """
    languages = sorted(set(labels)) or [UNKNOWN]
    model = LanguageModel(languages, np.zeros((FEATURES, len(languages)), np.float32),
                          np.zeros((len(languages),) * 2, np.float32))
    if len(languages) < 2:
        return model
    encoded = [t.encode("utf-8", "replace") for t in texts]
    block = Block(slice(0, len(texts)), np.frombuffer(b"".join(encoded), np.uint8),
                  np.cumsum([0, *map(len, encoded)]))
    table, random = word_table(block), np.random.default_rng(7)
    label = np.repeat([languages.index(x) for x in labels], table.counts)
    starts = np.concatenate([np.arange(a, b, CHAIN) for a, b in zip(np.cumsum(table.counts) - table.counts, np.cumsum(table.counts))])
    starts = starts[starts + CHAIN <= len(label)]
    starts = np.concatenate([random.permutation(starts[label[starts] == k])[:chains] for k in range(len(languages))])
    sizes = np.diff(np.append(table.firsts, len(table.features)))
    seen, seen_between = np.full(model.weights.shape, 1e-2, np.float32), np.full(model.transitions.shape, 1.0, np.float32)
    for _ in range(epochs):
        order = random.permutation(starts)
        for first in range(0, len(order), 128):
            part = order[first:first + 128]
            words = part[:, None] + np.arange(CHAIN)
            other, cut = random.permutation(part), random.integers(1, 2 * CHAIN, len(part))
            words = np.where(np.arange(CHAIN) < cut[:, None], words, other[:, None] + np.arange(CHAIN))
            true, codes = label[words], table.codes[words]
            distinct, back = np.unique(codes, return_inverse=True)
            at = ragged(table.firsts[distinct], sizes[distinct])
            emitted = np.add.reduceat(model.weights[table.features[at]], np.cumsum(sizes[distinct]) - sizes[distinct], axis=0)
            known, between = model.posteriors(emitted[back.reshape(codes.shape)])
            wrong = np.eye(len(languages), dtype=np.float32)[true] - known
            by_word = np.stack([np.bincount(back.reshape(-1), wrong[..., k].reshape(-1), len(distinct)) for k in range(len(languages))], axis=1)
            spread = np.repeat(by_word, sizes[distinct], axis=0)
            slope = np.stack([np.bincount(table.features[at], spread[:, k], FEATURES) for k in range(len(languages))], axis=1) / len(part)
            seen += slope ** 2
            model.weights += (rate * slope / np.sqrt(seen)).astype(np.float32)
            pairs = np.zeros_like(model.transitions)
            np.add.at(pairs, (true[:, :-1], true[:, 1:]), 1)
            slope = (pairs - between) / len(part)
            seen_between += slope ** 2
            model.transitions += (rate * slope / np.sqrt(seen_between)).astype(np.float32)
    return model


def learn_languages(docs: DataFrame, per_language: int = 150, longest: int = 100_000,
                    doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageModel:
    """Fit on at most ``per_language`` documents of each language, texts over ``longest`` characters left out.

    Documents without text or language do not count. Which ones are taken
    depends only on a hash of their ids.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    usable = rows.where(F.col("lang").isNotNull() & F.char_length("text").between(1, longest))
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (usable.select("doc_id", "lang").withColumn("n", F.row_number().over(by_hash))
              .where(F.col("n") <= per_language).select("doc_id").distinct())
    sample = usable.join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "text").collect()
    return fit([r.text for r in sample], [r.lang for r in sample])


def predict_languages(docs: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The language of every whole text: ``doc_id``, ``lang_pred`` and ``score`` (its share of the words, 0 to 1).

    A text that is null or has no letter is ``und`` with score 0. Repeated rows
    all stay; other columns are left out.
    """
    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in in_blocks(batches, text):
            named, share, _ = model.predict(block)
            yield pa.RecordBatch.from_arrays([rows.column(doc_id), pa.array(named), pa.array(share)],
                                             ["doc_id", "lang_pred", "score"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")


def keep_known_languages(docs: DataFrame, model: LanguageModel, least: float = 0.5, text: str = "text") -> DataFrame:
    """The documents, as they are, whose words are on average certain of a learned language to at least ``least``.

    Each word counts with the language it most likely is in, so a text mixed
    from several stays. If no language or only one was learned, all texts with
    letters stay.
    """
    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in in_blocks(batches, text):
            _, _, certain = model.predict(block)
            yield rows.filter(pa.array((certain > 0) & (certain >= least)))

    return docs.mapInArrow(keep, docs.schema)
