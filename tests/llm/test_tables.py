"""Operators on conversations, pages and vectors against brute force. All rows are made up for the tests."""

import gzip
import hashlib
import io
import zipfile

import numpy as np
from pyspark.sql import functions as F

from skyops.llm import archive, chat, graphs, nearest


def test_conversations_read_back(spark):
    marks = "a\\<|end|> <|end|> <\\|next|> </s>[INST] [\\/INST] <<SYS>> <|role|>"
    turns = [(1, 0, "system", "Be brief."), (1, 1, "user", marks), (1, 2, "user", None), (1, 3, "assistant", marks),
             (1, 4, "assistant", "\n"), (2, 1, "assistant", ""), (2, 1, "assistant", ""), (2, None, "user", "é\n"),
             (3, 0, None, "x"), (None, 5, "user<|text|>", "y")]
    rows = spark.createDataFrame([(*t, "clash") for t in turns], "conv_id long, turn long, role string, text string, segments string")
    formatted = chat.format_conversations(rows)
    got = {r.conv_id: r for r in chat.conversation_digests(formatted).collect()}
    assert set(got) == {1, 2, 3, None}
    for conv, row in got.items():
        own = sorted(((t[1] is not None, t[1] or 0, t[2] or "", t[3] or "") for t in turns if t[0] == conv))
        digest = hashlib.sha256("".join(f"{r}\n{t}\n" for _, _, r, t in own).encode()).hexdigest()
        loss = "".join(t for _, _, r, t in own if r == "assistant")
        assert (row.n_turns, row.turns_sha256) == (len(own), digest)
        assert (row.loss_chars, row.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    text = formatted.where("conv_id = 1").select(chat.formatted_text(F.col("segments"))).first()[0]
    assert text.count("<|role|>") == 3 and text.count("<|next|>") == 2
    assert chat.format_conversations(rows.limit(0)).count() == 0


def test_pages_read_back_from_archives(spark):
    long = "<p>é</p>" * 40
    pages = [(5, "http://a/\r\nX: 1", long), (2, None, long), (9, "http://b", long), (3, "u", "short"), (4, "u", "short"),
             (6, "u", None), (7, "u", ""), (8, "u", "x\r\n\r\nWARC/1.1\r\n" * 20)]
    rows = spark.createDataFrame([(*p, "clash") for p in pages], "page_id long, url string, html string, payload string")
    got = {r.page_id: r for r in archive.read_archives(archive.write_archives(rows.repartition(3))).collect()}
    assert len(got) == len(pages)
    for page, _, html in pages:
        payload = (html or "").encode()
        assert (got[page].payload_bytes, got[page].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        revisit = html == long and page != 2
        assert (got[page].record_type, got[page].refers_to) == (("revisit", 2) if revisit else ("response", None))
        assert got[page].payload == (None if revisit else payload)
    assert archive.read_archives(archive.write_archives(rows.limit(0))).count() == 0


def test_pages_without_an_id_read_back_from_archives(spark):
    shared, own = "<p>shared</p>" * 20, "<p>own</p>" * 20
    pages = [(None, "a", shared), (4, "b", shared), (None, "c", own), (None, "d", own), (None, "e", "short"), (None, "e", "short")]
    rows = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)
    packages = archive.write_archives(rows)
    got = [(r.page_id, r.url, r.record_type, r.refers_to, r.payload and r.payload.decode()) for r in archive.read_archives(packages).collect()]
    assert sorted(got, key=lambda r: r[1]) == [
        (None, "a", "revisit", 4, None), (4, "b", "response", None, shared), (None, "c", "response", None, own),
        (None, "d", "response", None, own), (None, "e", "response", None, "short"), (None, "e", "response", None, "short")]
    names = {gzip.decompress(archive.record(None, "e", b"", "", None, place)).split(b"\r\n")[2] for place in ("x#0", "x#9")}
    assert len(names) == 2


class Bytes:
    def __init__(self, raw):
        self.raw = raw

    def size(self):
        return len(self.raw)

    def read_at(self, size, offset):
        return self.raw[offset:offset + size]


def test_members_of_a_package_with_many_files_are_found():
    raw = io.BytesIO()
    with zipfile.ZipFile(raw, "w") as package:  # more files than the short form of the directory can count
        for i in range(65600):
            package.writestr(f"f{i}", str(i))
        package.comment = b"PK\x05 a comment"
    found = archive.members(Bytes(raw.getvalue()))
    offset, size = found["f65599"]
    assert len(found) == 65600 and raw.getvalue()[offset:offset + size] == b"65599"


def test_top_k_equals_brute_force(spark):
    random = np.random.default_rng(5)
    rows = [(i, (random.normal(size=8) / 3).tolist()) for i in range(300)]
    rows += [(300 + i, rows[0][1]) for i in range(15)]
    rows += [(400, None), (401, [None] * 8), (402, [float("nan")] * 8), (403, [float("inf")] * 8), (500, [0.5, 0.5]), (501, [1.0, 0.25]),
             (600, []), (None, rows[0][1])]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, score int").repartition(4)
    got = sorted(tuple(r) for r in nearest.top_k(table, F.col("vec_id") % 100 == 0).collect())
    usable = {i: [int(np.floor(1024 * x)) for x in v] for i, v in rows
              if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)}
    want = []
    for q in (i for i in usable if i % 100 == 0):
        scores = sorted((-sum(a * b for a, b in zip(usable[q], v)), i) for i, v in usable.items() if i != q and len(v) == len(usable[q]))
        want += [(q, rank + 1, i, -score) for rank, (score, i) in enumerate(scores[:10])]
    assert got == sorted(want)


def test_an_unusable_vector_does_not_hide_a_usable_one_of_its_id(spark):
    unusable = [None, [None, 1.0], [float("nan"), 1.0], [float("-inf"), 1.0]]
    rows = [(100 * i, v, 1) for i, bad in enumerate(unusable) for v in (bad, [1.0, 2.0], bad)] + [(1, [1.0, 1.0], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score int").coalesce(1)
    got = nearest.top_k(table, F.col("vec_id") % 100 == 0).where("vec_id = 1").collect()
    assert sorted((r.query_id, r.score) for r in got) == [(100 * i, 3 * 1024 ** 2) for i in range(4)]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 900), (7, 7)], "a long, b long")
    got = {r.id: r.component for r in graphs.components(links).collect()}
    assert got == {i: 0 for i in range(201)} | {500: 500, 900: 500}
