"""Documents whose word runs overlap strongly, joined through trees of count vectors.

A document is the set of its word runs. Hashing the runs into groups and
counting each group makes it a point, and two sets share at most the sum of
the smaller coordinates of their points. Points are kept in trees whose nodes
hold the largest coordinates below them, so that one comparison rules out a
whole node. What no bound rules out is compared on the full sets.

No point meets all others. Sets that are alike enough differ in few runs, so of
somewhat more sections of runs than that, some are equal in both. Trees are
therefore searched only where two documents share a section.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyops.llm.graphs import components
from skyops.llm.sets import binaries, chooser, confirmed, distinct, slot
from skyops.llm.store import stage
from skyops.llm.units import ragged
from skyops.llm.words import NOT_SPACE, blocks, mix, shingles, split_words

#: Coordinates of a point, one byte each. A set with more runs in a group has all coordinates at their largest.
GROUPS, LARGEST = 256, 255
#: Sections looked at. At 80 per cent, sets of up to 116 runs have no more, so none of their links can be missed. Longer
#: sets at the very threshold still share some twenty of them on average: less than one link in a billion is missed.
SECTIONS = 64
#: Points below one node, and points and searches that a task holds of one tree.
FAN, CELL = 16, 4096
#: Comparisons made at once.
STEP = 1 << 15


class Bands:
    """Ranges of set sizes, each with a number of sections that suits it."""

    def __init__(self, percent: int):
        self.percent = percent
        grow = lambda size: max(size * 100 // percent, size * 5 // 4) + 1
        low = [1]
        while low[-1] < 1 << 40:
            low.append(grow(grow(low[-1])))
        self.low = np.array(low[:-1], np.int64)
        self.high = np.array(low[1:], np.int64) - 1
        apart = self.apart(self.high, self.high)
        self.sections = apart + 1 + (apart + 1) // 2

    def apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The most runs that linked sets of these sizes have in one of them only."""
        return (a + b) * (100 - self.percent) // (100 + self.percent)

    def keys(self, hashes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of sets and hashes of their sections; any two linked sets have one in common.

        A set goes by the sections of its own band and, if a larger set may be
        linked with it, of the next. Sections with fewer than two runs are left
        out if enough others must be equal too.
        """
        own = np.searchsorted(self.low, sizes, "right") - 1
        partner = sizes * 100 // self.percent
        ends = np.cumsum(sizes)
        out = []
        for band, sets in ((own, np.flatnonzero(sizes)), (own + 1, np.flatnonzero((sizes > 0) & (partner > self.high[own])))):
            size, band = sizes[sets], band[sets]
            sections = self.sections[band]
            runs = hashes[ragged(ends[sets] - size, size)]
            section = (runs >> np.uint64(32)).astype(np.int64) % np.repeat(sections, size)
            near = section < SECTIONS
            at = (np.repeat(np.arange(len(sets)), size) * SECTIONS + section)[near]
            counts = np.bincount(at, minlength=len(sets) * SECTIONS).reshape(-1, SECTIONS)
            content = np.zeros(len(sets) * SECTIONS, np.uint64)
            np.add.at(content, at, mix(runs[near]))
            real = np.arange(SECTIONS) < sections[:, None]
            spare = sections - self.apart(size, np.minimum(partner[sets], self.high[band])) - 1
            spare = spare * np.minimum(sections, SECTIONS) // sections
            least = np.where((real & (counts < 2)).sum(axis=1) <= spare, 2,
                             (sections > SECTIONS) | ((real & (counts < 1)).sum(axis=1) <= spare))
            kept = np.flatnonzero(real & (counts >= least[:, None]))
            name = band[kept // SECTIONS] * SECTIONS + kept % SECTIONS
            out.append((sets[kept // SECTIONS], mix(content[kept] ^ mix(name.astype(np.uint64)))))
        places, keys = (np.concatenate(c) for c in zip(*out))
        return places, keys


def sketch(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Of each document (``id``, ``text``): its number of distinct runs, a digest of their set, its point and section keys."""
    bands = Bands(percent)

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                hashes, firsts = shingles(split_words(block, NOT_SPACE), size)
                sets = [distinct(hashes[a:b]) for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist())]
                sizes = np.array([len(s) for s in sets], np.int64)
                hashes = np.concatenate(sets)
                digests = np.array([(s.sum(), mix(s).sum()) for s in sets], np.uint64)
                group = np.repeat(np.arange(len(sets)) * GROUPS, sizes) + (hashes % np.uint64(GROUPS)).astype(np.int64)
                points = np.bincount(group, minlength=len(sets) * GROUPS).reshape(-1, GROUPS)
                points[points.max(axis=1) > LARGEST] = LARGEST
                places, keys = bands.keys(hashes, sizes)
                keys = keys[np.argsort(places, kind="stable")].view(np.int64)
                ends = np.append(0, np.cumsum(np.bincount(places, minlength=len(sets)))).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0)[block.rows], pa.array(sizes), binaries(digests), binaries(points.astype(np.uint8)),
                    pa.ListArray.from_arrays(ends, pa.array(keys))], ["id", "n", "digest", "point", "keys"])

    return docs.mapInArrow(build, "id long, n long, digest binary, point binary, keys array<long>")


def _sets(docs: DataFrame, members: DataFrame, size: int) -> DataFrame:
    """Full sets (sorted 64-bit hashes) of the documents in ``members``."""
    choose = chooser(members)

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = choose(batch, 2)
            for block in blocks(batch.column(1)):
                hashes, firsts = shingles(split_words(block, NOT_SPACE), size)
                sets = [distinct(hashes[a:b]).tobytes() for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist())]
                yield pa.RecordBatch.from_arrays([batch.column(0)[block.rows], pa.array(sets, pa.binary())], ["id", "set"])

    return docs.where("id is not null").select("id", "text", slot("id").alias("slot")).mapInArrow(
        build, "id long, set binary").where(F.octet_length("set") > 0)


def _whole_trees(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches that hold all rows of their trees, which the first four columns name, and each row's tree."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        held.append(batch)
        batch = pa.concat_batches(held)
        names = [batch.column(k).to_numpy(zero_copy_only=False) for k in range(4)]
        new = np.append(True, np.any([v[1:] != v[:-1] for v in names], axis=0))
        last = int(np.flatnonzero(new)[-1])
        if last:
            yield batch.slice(0, last), np.cumsum(new[:last]) - 1
        held = [batch.slice(last)]
    if held:
        batch = pa.concat_batches(held)
        yield batch, np.zeros(len(batch), np.int64)


def _search(percent: int, best: bool):
    """Searches of trees: pairs that no bound rules out, or only each searcher's most promising one."""
    def passes(points: np.ndarray, sizes: np.ndarray, left: np.ndarray, right: np.ndarray,
               boxes: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The pairs of a point and a box whose smaller coordinates add up to enough, and their sum's share of that."""
        out = []
        for first in range(0, max(1, len(left)), STEP):
            a, b = left[first:first + STEP], right[first:first + STEP]
            both = np.minimum(points[a], boxes[b]).sum(axis=1, dtype=np.int64)
            needed = np.minimum(-(-(sizes[a] + least[b]) * percent // (100 + percent)), GROUPS * LARGEST)
            keep = (both >= needed) & (np.minimum(sizes[a], least[b]) > 0)
            out.append((a[keep], b[keep], both[keep] / needed[keep]))
        return tuple(np.concatenate(c) for c in zip(*out))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, tree in _whole_trees(batches):
            seeks, sizes, ids, group = (batch.column(k).to_numpy(zero_copy_only=False) for k in (4, 5, 6, 7))
            points = np.frombuffer(b"".join(batch.column(8).to_pylist()), np.uint8).reshape(-1, GROUPS)
            held, searchers = np.flatnonzero(~seeks), np.flatnonzero(seeks)
            if not len(held) or not len(searchers):
                continue
            # Points of a tree lie side by side, by size; every FAN of them form a node.
            place = np.arange(len(held)) - np.searchsorted(tree[held], tree[held])
            starts = np.flatnonzero(place % FAN == 0)
            boxes, least = np.maximum.reduceat(points[held], starts), np.minimum.reduceat(sizes[held], starts)
            below = np.diff(np.append(starts, len(held)))
            first, last = (np.searchsorted(tree[held][starts], tree[searchers], side) for side in ("left", "right"))
            for part in np.array_split(np.arange(len(searchers)), 1 + int((last - first).sum()) // (1 << 20)):
                count = last[part] - first[part]
                left, node, _ = passes(points, sizes, np.repeat(searchers[part], count), ragged(first[part], count), boxes, least)
                right = held[ragged(starts[node], below[node])]
                left = np.repeat(left, below[node])
                apart = (group[left] != group[right]) & ((100 * np.minimum(sizes[left], sizes[right]))
                                                         >= percent * np.maximum(sizes[left], sizes[right]))
                left, right, share = passes(points, sizes, left[apart], right[apart], points, sizes)
                if best and len(left):
                    order = np.lexsort((share, left))
                    order = order[np.append(left[order][1:] != left[order][:-1], True)]
                    left, right, share = left[order], right[order], share[order]
                yield pa.RecordBatch.from_arrays([pa.array(ids[left]), pa.array(ids[right]), pa.array(share)], ["a", "b", "share"])

    return search


def _candidates(members: DataFrame, groups: DataFrame, points: DataFrame, percent: int, best: bool) -> DataFrame:
    """Pairs of documents in different groups that share a section and that no bound rules out.

    Of the groups that meet in a section, the largest is a tree of its own,
    searched once by each document of the others. The others are a tree among
    themselves. Crowded trees are dealt out in cells that every search visits.
    """
    sizes = groups.groupBy("component").agg(F.count("*").alias("size"))
    named = stage(members.join(groups.join(sizes, "component"), "id", "left").select(
        "key", "id", F.coalesce("component", "id").alias("component"), F.coalesce("size", F.lit(1)).alias("size")), "sections")
    mixed = (named.groupBy("key").agg(F.max(F.struct("size", "component"))["component"].alias("main"),
                                      F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low != high").select("key", "main"))
    others = stage(named.join(mixed, "key").where("component != main").select("key", "main", "id", "component"), "sections")
    searches = others.select(F.lit(False).alias("among"), F.col("main").alias("tree"), "id", "component").distinct()
    held = named.select("id", "component").distinct().join(
        searches.select(F.col("tree").alias("component")).distinct(), "component").select(
        F.lit(False).alias("among"), F.col("component").alias("tree"), "id", "component")
    several = others.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    among = others.join(several, "key").select(F.lit(True).alias("among"), F.col("key").alias("tree"), "id", "component")
    rows = stage(searches.withColumn("seeks", F.lit(True)).union(held.withColumn("seeks", F.lit(False)))
                 .union(among.withColumn("seeks", F.explode(F.array(F.lit(True), F.lit(False))))), "trees")

    crowds = rows.groupBy("among", "tree").agg(F.count_if(~F.col("seeks")).alias("held"), F.count_if("seeks").alias("searches"))
    crowds = crowds.where((F.col("held") > CELL) | (F.col("searches") > CELL))

    def cells(number: str, dealt: Column) -> Column:
        n = F.coalesce(F.ceil(F.col(number) / CELL), F.lit(1)).cast("int")
        return F.explode(F.when(dealt, F.array(F.pmod(F.xxhash64("id"), n).cast("int"))).otherwise(F.sequence(F.lit(0), n - 1)))

    dealt = (rows.join(crowds, ["among", "tree"], "left")
             .withColumn("row", cells("held", ~F.col("seeks"))).withColumn("column", cells("searches", F.col("seeks")))
             .join(points, "id").select("among", "tree", "row", "column", "seeks", "n", "id", "component", "point"))
    where = ["among", "tree", "row", "column"]
    pairs = dealt.repartition(*where).sortWithinPartitions(*where, "seeks", "n").mapInArrow(
        _search(percent, best), "a long, b long, share double")
    if best:
        pairs = pairs.groupBy("a").agg(F.max(F.struct("share", "b"))["b"].alias("b"))
    return pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def join_overlapping(docs: DataFrame, size: int = 5, percent: int = 80,
                     doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The group that each document belongs to by links between overlapping sets of word runs.

    Words are parted by ASCII white space and A-Z is lower-cased. A document is
    the set of its distinct runs of ``size`` words; one with fewer words is its
    whole sequence; one without words is linked with nothing. Two documents are
    linked if their sets share at least ``percent`` per cent of their union.

    Columns: ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id
    reachable over links, itself included). Ids are whole numbers; rows that
    share an id count as one document with the links of all, and a null id has
    no links. Other columns are left out.
    """
    plain = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    sketches = stage(sketch(plain, size, percent), "sketches")
    linked = sketches.where("n > 0 and id is not null")
    classes = stage(linked.groupBy("digest").agg(
        F.min(F.struct("id", "n", "point", "keys")).alias("first"), F.count("*").alias("copies"))
        .select("digest", "copies", "first.*"), "classes")

    placed = classes.select("id", F.explode("keys").alias("key"))
    shared = placed.groupBy("key").agg(F.count("*").alias("n"), F.min("id").alias("first")).where("n > 1").drop("n")
    members = stage(placed.join(shared, "key"), "sections")
    sets = stage(_sets(plain, members, size), "sets")

    # First the document that each shares most sections with, of those with the smallest id in one.
    often = members.where("id != first").groupBy("id", "first").agg(F.count("*").alias("n"))
    likely = often.groupBy(F.col("id").alias("a")).agg(F.max(F.struct("n", "first"))["first"].alias("b"))
    # An id that several different sets share links their classes.
    repeated = linked.groupBy("id").agg(F.min("digest").alias("low"), F.max("digest").alias("high")).where("low != high").select("id")
    same = linked.join(repeated, "id").select("digest", F.col("id").alias("b")).join(
        classes.select("digest", F.col("id").alias("a")), "digest").select("a", "b")
    groups = stage(components(confirmed(likely, sets, percent).union(same)), "groups")
    for best in (True, False):
        pairs = _candidates(members.select("key", "id"), groups, classes.select("id", "n", "point"), percent, best)
        links = groups.select(F.col("id").alias("a"), F.col("component").alias("b")).union(confirmed(pairs, sets, percent))
        groups = stage(components(stage(links, "links")), "groups")

    moved = (classes.join(groups, "id", "left").select("digest", "id", "copies", F.coalesce("component", "id").alias("component_id"))
             .where("copies > 1 or component_id != id").select("digest", "component_id"))
    return (sketches.select("id", "n", "digest").join(stage(moved, "groups"), "digest", "left")
            .select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")))
