"""Groups of near-duplicate documents by an LSH forest with exact confirmation.

Each document is a set of word shingles with a MinHash signature. Documents
with equal sets are one class from the start. The forest holds the signatures
in several sorted orders; each order starts at another hash. Documents that
agree in an order's first hashes are a region, and inside it those with the
longest common prefix lie next to each other, however deep a crowded region
needs to be followed. Neighbours are compared first, on their full sets. What
is still apart then is compared across whole regions, between groups only, so
the pairs inside large groups of copies are never listed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyops.llm.graphs import components
from skyops.llm.sets import binaries, chooser, confirmed, distinct, runs, slot
from skyops.llm.store import stage
from skyops.llm.words import NOT_SPACE, blocks, mix, shingles, split_words

#: Sorted orders and hashes that a region shares: a pair at similarity 0.8 misses all with probability 3e-6.
ORDERS, DEPTH = 24, 4
HASHES = ORDERS * DEPTH
#: Documents of a region compared in one step.
CELL = 512
#: Hashes of the longer signatures that regions are compared by, and the standard deviations by which
#: their agreement may fall short of the similarity asked for.
LONG, DEVIATIONS = 512, 4

_ODD = mix(np.arange(1, LONG + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
_ADD = mix(np.arange(1001, 1001 + LONG, dtype=np.uint64)).astype(np.uint32)


def _signatures(hashes: np.ndarray, firsts: np.ndarray, n: int = HASHES) -> np.ndarray:
    """The smallest value of each hash function over each document's shingles; documents must have some."""
    values = (hashes >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(firsts) - 1, n), np.uint32)
    for k in range(n):
        out[:, k] = np.minimum.reduceat(values * _ODD[k] + _ADD[k], firsts[:-1])
    return out


def _regions(signatures: np.ndarray) -> np.ndarray:
    """Each document's region in every sorted order: a hash of the order and its first hashes."""
    out = np.zeros((len(signatures), ORDERS), np.uint64)
    for k in range(HASHES):
        out[:, k // DEPTH] = mix(out[:, k // DEPTH] ^ signatures[:, k] ^ np.uint64(k << 32))
    return out


def sketch(docs: DataFrame, size: int, doc_id: str, text: str) -> DataFrame:
    """Of each document: its number of distinct shingles, a digest of their set, signature and regions."""
    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                hashes, firsts = shingles(split_words(block, NOT_SPACE), size)
                counts = np.zeros(len(block), np.int64)
                digests = np.zeros((len(block), 2), np.uint64)
                for i, (a, b) in enumerate(zip(firsts[:-1].tolist(), firsts[1:].tolist())):
                    if b > a:
                        own = distinct(hashes[a:b])
                        counts[i], digests[i] = len(own), (own.sum(), mix(own).sum())
                signatures = np.zeros((len(block), HASHES), np.uint32)
                regions = np.zeros((len(block), ORDERS), np.uint64)
                full = np.flatnonzero(counts)
                if len(full):
                    signatures[full] = own = _signatures(hashes, np.append(firsts[:-1][full], firsts[-1]))
                    regions[full] = _regions(own)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0)[block.rows], pa.array(counts), binaries(digests),
                    binaries(signatures.astype(">u2")),
                    pa.ListArray.from_arrays(np.arange(0, regions.size + 1, ORDERS, dtype=np.int32),
                                             pa.array(regions.reshape(-1).view(np.int64))),
                ], ["doc_id", "n_shingles", "digest", "signature", "regions"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(build, (
        f"doc_id {kind}, n_shingles long, digest binary, signature binary, regions array<long>"))


def _sets(docs: DataFrame, members: DataFrame, size: int) -> DataFrame:
    """Full shingle sets (sorted 64-bit hashes), long signatures and regions of the documents in ``members``."""
    choose = chooser(members)

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = choose(batch, 2)
            for block in blocks(batch.column(1)):
                hashes, firsts = shingles(split_words(block, NOT_SPACE), size)
                full = np.flatnonzero(np.diff(firsts))
                if not len(full):
                    continue
                own = [distinct(hashes[a:b]).tobytes() for a, b in zip(firsts[full].tolist(), firsts[full + 1].tolist())]
                signatures = _signatures(hashes, np.append(firsts[full], firsts[-1]), LONG)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0)[block.rows].take(pa.array(full)), pa.array(own, pa.binary()),
                    binaries(mix(signatures.astype(np.uint64)).astype(np.uint8)), binaries(_regions(signatures))],
                    ["id", "set", "signature", "regions"])

    return docs.where("id is not null").select("id", "text", slot("id").alias("slot")).mapInArrow(
        build, "id long, set binary, signature binary, regions binary")


def _neighbours(members: DataFrame) -> DataFrame:
    """For each document, its neighbour with the longest common prefix over all sorted orders."""
    def pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            if last is not None:
                batch = pa.concat_batches([last, batch])
            last = batch.slice(len(batch) - 1)
            region, id_ = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            keys = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint8).reshape(len(batch), -1)
            same = np.flatnonzero((region[1:] == region[:-1]) & (id_[1:] != id_[:-1]))
            depth = (keys[same] == keys[same + 1]).cumprod(axis=1).sum(axis=1)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([id_[same], id_[same + 1]])), pa.array(np.concatenate([id_[same + 1], id_[same]])),
                pa.array(np.concatenate([depth, depth]))], ["a", "b", "depth"])

    ordered = members.select("region", "id", "rest").repartitionByRange("region", "rest").sortWithinPartitions("region", "rest")
    best = ordered.mapInArrow(pairs, "a long, b long, depth long").groupBy("a").agg(F.max(F.struct("depth", "b")).alias("best"))
    return best.select(F.greatest("a", "best.b").alias("a"), F.least("a", "best.b").alias("b")).distinct()


def _between_groups(members: DataFrame, groups: DataFrame, sets: DataFrame, percent: int, best: bool) -> DataFrame:
    """Pairs of a region whose signatures agree well enough and whose groups differ.

    Documents outside a region's largest group look for partners among all of
    the region; with ``best``, only for the most alike. A crowded region is dealt
    out in cells of bounded size. A pair that shares several regions is taken in
    the first of them, and sets of too different sizes are no pair.
    """
    share = percent / 100
    least = share - DEVIATIONS * (share * (1 - share) / LONG) ** 0.5
    sizes = groups.groupBy("component").agg(F.count("*").alias("size"))
    named = stage(members.join(groups.join(sizes, "component"), "id", "left").select(
        "region", "id", F.coalesce("component", "id").alias("component"), F.coalesce("size", F.lit(1)).alias("size")),
        "regions")
    mixed = (named.groupBy("region").agg(
        F.max(F.struct("size", "component"))["component"].alias("main"), F.count("*").alias("n"),
        F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").drop("low", "high"))
    mixed = stage(mixed, "regions")
    rows = named.join(mixed, "region").withColumn("seeks", F.col("component") != F.col("main"))
    seeking = stage(rows.where("seeks").groupBy("region").agg(F.count("*").alias("seekers")), "regions")
    cells = lambda n: F.ceil(F.col(n) / CELL).cast("int")
    own = lambda n: F.array(F.pmod(F.xxhash64("id"), cells(n)).cast("int"))
    every = lambda n: F.sequence(F.lit(0), cells(n) - 1)
    rows = (rows.join(seeking, "region")
            .withColumn("role", F.explode(F.when(F.col("seeks"), F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))))
            .withColumn("row", F.explode(F.when(F.col("role"), every("n")).otherwise(own("n"))))
            .withColumn("column", F.explode(F.when(F.col("role"), own("seekers")).otherwise(every("seekers"))))
            .join(sets.select("id", "signature", "regions", F.octet_length("set").alias("length")), "id")
            .select("region", "row", "column", "role", "id", "component", "length", "signature", "regions"))

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, waiting = [], 0
        for run in runs(batches, 3):
            role, id_, group, length = (run.column(k).to_numpy(zero_copy_only=False) for k in (3, 4, 5, 6))
            signature = np.frombuffer(b"".join(run.column(7).to_pylist()), np.uint8).reshape(len(run), -1)
            regions = np.frombuffer(b"".join(run.column(8).to_pylist()), np.int64).reshape(len(run), -1)
            there, here = np.flatnonzero(~role), run.column(0)[0].as_py()
            for seeker in np.flatnonzero(role):
                agreement = (signature[there] == signature[seeker]).mean(axis=1)
                found = np.flatnonzero((agreement >= least) & (group[there] != group[seeker]))
                shorter, longer = (f(length[there[found]], length[seeker]) for f in (np.minimum, np.maximum))
                first = (regions[there[found]] == regions[seeker]).argmax(axis=1)
                found = found[(shorter * 100.0 >= longer * float(percent)) & (regions[seeker][first] == here)]
                if len(found):
                    if best:
                        found = found[agreement[found].argmax()][None]
                    out.append((np.full(len(found), id_[seeker]), id_[there[found]], agreement[found]))
                    waiting += len(found)
            if waiting > 1 << 16:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["a", "b", "agreement"])
                out, waiting = [], 0
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["a", "b", "agreement"])

    pairs = (rows.repartition("region", "row", "column").sortWithinPartitions("region", "row", "column")
             .mapInArrow(compare, "a long, b long, agreement double"))
    if best:
        pairs = pairs.groupBy("a").agg(F.max(F.struct("agreement", "b"))["b"].alias("b"))
    return pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The group of near duplicates that each document belongs to.

    Words are parted by ASCII white space and A-Z is lower-cased. A document is
    the set of its distinct runs of ``size`` words; one with fewer words is its
    whole sequence; one without words is linked with nothing. Documents are
    linked if their sets share at least ``percent`` per cent of their union.

    Columns: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id
    reachable over links, itself included) and ``kept`` (whether it is that
    document). Ids are whole numbers; rows that share an id count as one
    document with the links of all, and a null id has no links. Other columns
    are left out.
    """
    plain = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    sketches = stage(sketch(plain, size, "id", "text"), "sketches")
    linked = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = stage(linked.groupBy("digest").agg(
        F.min(F.struct("doc_id", "signature", "regions")).alias("first"), F.count("*").alias("copies"))
        .select("digest", "copies", F.col("first.doc_id").alias("id"), "first.signature", "first.regions"), "classes")

    placed = stage(classes.select("id", F.posexplode("regions").alias("order", "region")), "regions")
    shared = stage(placed.groupBy("region").agg(F.count("*").alias("n")).where("n > 1").select("region"), "regions")
    after = F.col("order") * (2 * DEPTH) + 2 * DEPTH
    turned = F.concat("signature", "signature")
    members = stage(placed.join(shared, "region").join(classes.select("id", "signature"), "id")
                    .select("region", "id", turned.substr(after + 1, F.lit(4 * DEPTH)).alias("rest")), "regions")
    sets = stage(_sets(plain, members, size), "sets")

    groups = stage(components(confirmed(_neighbours(members), sets, percent)), "groups")
    for best in (True, False):
        more = stage(confirmed(_between_groups(members, groups, sets, percent, best), sets, percent), "links")
        groups = stage(components(
            groups.select(F.col("id").alias("a"), F.col("component").alias("b")).union(more)), "groups")

    moved = (classes.join(groups, "id", "left").select("digest", "id", "copies", F.coalesce("component", "id").alias("component_id"))
             .where("copies > 1 or component_id != id").select("digest", "component_id"))
    return (sketches.select("doc_id", "n_shingles", "digest").join(stage(moved, "groups"), "digest", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
