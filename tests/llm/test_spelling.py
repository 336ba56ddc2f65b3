"""Spelling variants against comparing all pairs of words. All words are made up for the tests."""

import random

from skyops.llm.spelling import find_words, near_words, spelling_variants
from skyops.llm import spelling


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i:] == b[i + 1:] if len(a) < len(b) else a[i + 1:] == b[i + 1:]


def made_up(seed=1, n=700):
    rng = random.Random(seed)
    words = {"".join(rng.choices("abcé", k=rng.randint(1, 7))) for _ in range(n)}
    return sorted(words | {"a" * k for k in (20, 21, 22, 300, 301)} | {"a" * 10 + "b" + "a" * 10, "\U0001F600ab", "\U0001F600a", "ÿÿ"})


def test_near_words_equal_brute_force(spark):
    words = made_up()
    table = spark.createDataFrame([(w, len(w)) for w in words], "word string, n long").repartition(4)
    got = [tuple(r) for r in near_words(table).collect()]
    assert sorted(got) == sorted((a, len(a), b, len(b)) for a in words for b in words if near(a, b))


def test_crowded_halves_are_dealt_out_in_cells(spark, monkeypatch):
    monkeypatch.setattr(spelling, "CELL", 16)  # on the driver, which deals the words out
    words = made_up(2, 200)
    table = spark.createDataFrame([(w, 1) for w in words], "word string, n long")
    got = [(r.word, r.near) for r in near_words(table).collect()]
    assert sorted(got) == sorted((a, b) for a in words for b in words if near(a, b))


def test_forms_and_roots(spark):
    counts = {"colour": 40, "color": 10, "colr": 5, "colours": 20, "colore": 4, "gray": 9, "grey": 9, "greys": 4, "lone": 5, "rare": 1,
              "bbbb": 8, "bbbc": 16, "bbcc": 32, "bccc": 64, "cccc": 128, "abbb": 16}
    rows = [(w, "clash") for w, n in counts.items() for _ in range(n)] + [(None, "clash")] * 9
    table = spark.createDataFrame(rows, "word string, form string").repartition(3)
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(table, least_letters=4).collect()}
    kept = {w: n for w, n in counts.items() if n >= 3}
    want = {}
    for w, n in kept.items():
        others = sorted((-m, v) for v, m in kept.items() if near(v, w))
        form = others[0][1] if others and -others[0][0] >= 2 * n else None
        want[w] = (form, n, len(others), kept.get(form))
    for w, (form, n, count, form_n) in want.items():
        root = w
        while want[root][0]:
            root = want[root][0]
        assert got.pop(w) == (form, root, n, count, form_n)
    assert not got
    assert want["bbbb"][0] == "abbb" and want["colr"][0] == "color"


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "École, MÜNCHEN a1b×÷ Ж"), (1, ""), (None, "x" * 50000), (3, None)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.word) for r in find_words(docs).collect())
    assert got == [(0, "x" * 50000), (1, "a"), (1, "b×÷"), (1, "mÜnchen"), (1, "École".replace("C", "c"))]
    assert spelling_variants(find_words(docs.limit(0))).count() == 0
