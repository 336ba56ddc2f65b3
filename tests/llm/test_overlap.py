"""Joins of overlapping texts against comparing all pairs. All texts are made up for the tests."""

import random

import numpy as np
import pytest

from skyops.llm import overlap
from skyops.llm.overlap import Bands, join_overlapping


def linked(a, b, percent):
    both = len(a & b)
    return both > 0 and 100 * both >= percent * (len(a) + len(b) - both)


def components(sets, percent):
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for k, i in enumerate(ids):
        for j in ids[:k]:
            if linked(sets[i], sets[j], percent):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in ids}


def shingle_set(text, size):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    if not words:
        return set()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))}


@pytest.mark.parametrize("percent", [50, 80, 95])
def test_linked_sets_share_a_section(percent):
    random_ = np.random.default_rng(percent)
    bands = Bands(percent)
    for _ in range(60):
        sets = []
        for _ in range(40):  # pairs as far apart as linked sets of their sizes can be
            a = int(np.exp(random_.uniform(0, 8)))
            b = int(random_.integers(a, a * 100 // percent + 1))
            both = -(-(a + b) * percent // (100 + percent))
            values = random_.integers(0, 1 << 64, a + b - both, np.uint64)
            sets += [values[:a], values[a - both:]]
        places, keys = bands.keys(np.concatenate(sets), np.array([len(s) for s in sets]))
        own = [set(keys[places == i].tolist()) for i in range(len(sets))]
        assert all(own[i] & own[i + 1] for i in range(0, len(sets), 2))


def made_up(seed):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(3000)]
    rows, passage = [], " ".join(rng.choices(words, k=12))
    for _ in range(60):
        base = rng.choices(words, k=rng.choice([3, 5, 9, 20, 60, 150, 400]))
        for _ in range(rng.choice([1, 2, 3, 12])):
            text = list(base)
            for _ in range(rng.randint(0, 1 + len(base) // 40)):
                text[rng.randrange(len(text))] = rng.choice(words)
            rows.append(" ".join(text) + (f" {passage}" if rng.random() < 0.3 else ""))
    rng.shuffle(rows)
    return [(i * 3 + 1, t) for i, t in enumerate(rows)]


@pytest.mark.parametrize("size,percent,cell", [(5, 80, 4096), (2, 60, 8)])
def test_groups_equal_brute_force(spark, monkeypatch, size, percent, cell):
    monkeypatch.setattr(overlap, "CELL", cell)  # crowded trees are dealt out on the driver
    rows = made_up(size) + [(5000, None), (5001, ""), (5002, " \n "), (5003, "One TWO"), (5004, "one\ntwo"), (5005, "é É")]
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], "doc_id long, text string, key string, n int").repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in join_overlapping(docs, size, percent).collect()}
    sets = {i: shingle_set(t, size) for i, t in rows}
    want = components(sets, percent)
    assert got == {i: (len(sets[i]), want[i]) for i in sets}
    assert len(set(want.values())) < len(want) * 0.75


def test_rows_without_or_with_repeated_ids(spark):
    texts = [" ".join(f"{name}{i}" for i in range(40)) for name in "abc"]
    rows = [(None, texts[0]), (4, texts[0]), (9, texts[0]), (9, texts[1]), (11, texts[1]), (3, texts[2]), (3, texts[2])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id) for r in join_overlapping(docs).where("doc_id is not null").collect())
    assert got == [(3, 3), (3, 3), (4, 4), (9, 4), (9, 4), (11, 4)]
    assert join_overlapping(docs.limit(0)).count() == 0
