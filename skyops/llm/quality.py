"""Document quality: a classifier's evidence weighed with what is known of a document's site.

A logistic classifier judges each text by its shape. Its scores are then
summed by host and by path in grouped aggregations, and every site gets a
posterior share of good documents: a path is shrunk towards its host and a host
towards all documents, the more so the fewer documents it has. A document's
final score joins its own evidence with the prior of its site, from which its
own share was taken out.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyops.llm.store import stage
from skyops.llm.words import NOT_SPACE, Block, blocks, shingles, split_words

#: What the classifier sees of a text.
MEASURES = ("log_words", "word_length", "upper", "digits", "marks", "repeated_marks", "line_ends", "beyond_ascii",
            "distinct_words", "distinct_runs", "wordless", "marks_in_words")
#: Strength of the classifier's regularisation, and bounds of single scores.
RIDGE, LEAST = 1.0, 1e-4
_CLASSES = (bytes(65 <= b <= 90 for b in range(256)), bytes(48 <= b <= 57 for b in range(256)),
            bytes(32 < b < 127 and not chr(b).isalnum() for b in range(256)), bytes(b == 10 for b in range(256)),
            bytes(b >= 128 for b in range(256)), bytes(b >= 128 or chr(b).isalpha() for b in range(256)))


def measure(block: Block) -> np.ndarray:
    """One row of ``MEASURES`` for each text; all are zero for a text without words."""
    data, offsets = block.data, block.offsets
    words, sizes = split_words(block, NOT_SPACE), np.maximum(np.diff(offsets), 1)
    flags = [np.frombuffer(data.tobytes().translate(c), np.uint8) for c in _CLASSES]
    sums = [np.concatenate([[0], np.cumsum(f, dtype=np.int64)]) for f in flags]
    upper, digits, marks, lines, beyond, letters = (np.diff(s[offsets]) for s in sums)
    twice = np.concatenate([[0, 0], np.cumsum((flags[2][1:] & (data[1:] == data[:-1])), dtype=np.int64)])[:len(data) + 1]
    n = np.maximum(words.counts, 1)
    owner = np.repeat(np.arange(len(block), dtype=np.uint64), words.counts)
    runs, firsts = shingles(words, 3)
    run_owner = np.repeat(np.arange(len(block), dtype=np.uint64), np.diff(firsts))
    by_word = sums[5][words.ends] - sums[5][words.starts]
    count = lambda keep: np.bincount(owner[keep].astype(np.int64), minlength=len(block))
    mixed = (by_word > 0) & (sums[2][words.ends] - sums[2][words.starts] > 1)
    out = np.stack([
        np.log1p(words.counts), np.bincount(owner.astype(np.int64), words.ends - words.starts, len(block)) / n / 10,
        upper / np.maximum(letters, 1), digits / sizes, marks / sizes, np.diff(twice[offsets]) / sizes, lines / sizes,
        beyond / sizes, _distinct(words.hashes, owner, len(block)) / n,
        _distinct(runs, run_owner, len(block)) / np.maximum(np.diff(firsts), 1), count(by_word == 0) / n, count(mixed) / n,
    ], axis=1)
    return np.where(words.counts[:, None] > 0, out, 0.0)


def _distinct(hashes: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """How many different hashes each text has."""
    bits = np.uint64(max(1, int(n).bit_length()))
    keys = np.sort(owner << np.uint64(64) - bits | hashes >> bits)
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
    return np.bincount((keys >> np.uint64(64) - bits).astype(np.int64), minlength=n)


def fit(rows: np.ndarray, good: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and constant of a logistic regression, by Newton's method."""
    mean, spread = rows.mean(axis=0), np.maximum(rows.std(axis=0), 1e-6)
    x = np.column_stack([(rows - mean) / spread, np.ones(len(rows))])
    w, ridge = np.zeros(x.shape[1]), np.diag([RIDGE] * rows.shape[1] + [1e-3])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (good - p) - ridge @ w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w[:-1] / spread, float(w[-1] - (w[:-1] / spread * mean).sum())


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def _strength(mean: Column, whole: Column, groups: Column) -> Column:
    """How many documents the prior of a site counts for: fewer, the more sites differ from the mean they are drawn to.

    ``whole`` is the number of documents behind that mean, ``groups`` how many such means there are.
    """
    share = F.col("good") / F.col("n")
    within = F.sum(F.col("squares") - F.col("good") * share) / F.greatest(F.sum("n") - F.count("*"), F.lit(1))
    between = F.sum(F.col("n") * (share - mean) ** 2) - (F.count("*") - groups) * within
    room = F.sum(F.col("n") - F.col("n") * F.col("n") / whole)
    return F.least(F.greatest(within / F.greatest(between / F.greatest(room, F.lit(1.0)), F.lit(1e-6)), F.lit(1.0)), F.lit(1e4))


def score_documents(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang",
                    sample: int = 20_000, doc_id: str = "doc_id", text: str = "text", good: str = "quality",
                    row_key: str | None = None) -> DataFrame:
    """The quality of every whole text: ``doc_id``, ``evidence``, ``site_prior``, ``score`` and ``kept``.

    ``labels`` says by ``doc_id`` which documents are good (1) or not (0); the
    classifier is fitted on ``sample`` of them at most, chosen by a hash of their
    ids. ``evidence`` is its probability, ``site_prior`` the share of good
    documents at the same ``host`` and ``path`` (null is a site like any other),
    and documents with a ``score`` of at least one half are kept. Texts that are
    null or without words have score 0. Without labels of both kinds, all other
    texts are alike good. Repeated rows all stay; other columns are left out,
    but for a ``row_key`` (a long) that is named: it tells rows with equal or null ids apart.
    """
    plain = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
                        F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"),
                        F.coalesce(F.col(path).cast("string"), F.lit("")).alias("path"),
                        (F.col(row_key) if row_key else F.lit(None)).cast("long").alias("row_key"))

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                own = [pa.array(c) for c in measure(block).T]
                yield pa.RecordBatch.from_arrays([*(batch.column(k)[block.rows] for k in (0, 2, 3, 4)), *own],
                                                 ["doc_id", "host", "path", "row_key", *MEASURES])

    kind = docs.schema[doc_id].dataType.simpleString()
    measured = stage(plain.mapInArrow(build, f"doc_id {kind}, host string, path string, row_key long, "
                                      + ", ".join(f"{m} double" for m in MEASURES)), "measures")
    known = labels.select(F.col("doc_id"), F.col(good).cast("double").alias("good")).where("good is not null")
    rows = (measured.join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
            .select("good", *MEASURES).collect())
    fitted = np.array([tuple(r) for r in rows], float).reshape(-1, len(MEASURES) + 1)
    if len(np.unique(fitted[:, 0])) > 1:
        weights, constant = fit(fitted[:, 1:], fitted[:, 0])
    else:
        weights, constant = np.zeros(len(MEASURES)), 4.0
    line = sum((F.col(m) * float(w) for m, w in zip(MEASURES, weights)), F.lit(constant))
    chance = F.greatest(F.least(1 / (1 + F.exp(-line)), F.lit(1 - LEAST)), F.lit(LEAST))
    judged = measured.select("doc_id", "host", "path", "row_key", F.when(F.col("log_words") > 0, chance).alias("evidence"))

    totals = (F.count("evidence").alias("n"), F.sum("evidence").alias("good"),
              F.sum(F.col("evidence") ** 2).alias("squares"))
    paths = stage(judged.where("evidence is not null").groupBy("host", "path").agg(*totals), "sites")
    hosts = stage(paths.groupBy("host").agg(*(F.sum(c).alias(c) for c in ("n", "good", "squares"))), "sites")
    overall, documents = hosts.agg(F.sum("good") / F.sum("n"), F.sum("n")).first()
    mean = F.lit(float(overall if overall is not None else 0.5))
    sites = stage(paths.join(hosts.select("host", F.col("n").alias("host_n"), F.col("good").alias("host_good")), "host"), "sites")
    # Hosts differ from the overall mean, paths from that of their own host.
    of_host = hosts.agg(_strength(mean, F.lit(documents or 1), F.lit(1))).first()[0] or 1.0
    of_path = sites.agg(_strength(F.col("host_good") / F.col("host_n"), F.col("host_n"), F.count_distinct("host"))).first()[0] or 1.0

    own = F.col("evidence")
    at_host = (F.col("host_good") - own + float(of_host) * mean) / (F.col("host_n") - 1 + of_host)
    prior = F.greatest(F.least((F.col("good") - own + float(of_path) * at_host) / (F.col("n") - 1 + of_path),
                               F.lit(1 - LEAST)), F.lit(LEAST))
    joined = judged.join(sites, ["host", "path"], "left").withColumn("site_prior", prior)
    # The classifier's own prior is that of all documents; the site's takes its place.
    total = _logit(own) - _logit(F.greatest(F.least(mean, F.lit(1 - LEAST)), F.lit(LEAST))) + _logit(F.col("site_prior"))
    return (joined.withColumn("score", F.coalesce(1 / (1 + F.exp(-total)), F.lit(0.0)))
            .select("doc_id", *([F.col("row_key").alias(row_key)] if row_key else []), F.coalesce("evidence", F.lit(0.0)).alias("evidence"),
                    F.coalesce("site_prior", mean).alias("site_prior"), "score", (F.col("score") >= 0.5).alias("kept")))
