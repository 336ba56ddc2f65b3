"""Result columns of the ready-made queries against plain Python. All rows are made up for the tests."""

import hashlib
import os
import re
import zlib

import numpy as np
import pytest

from skyops.llm import queries
from skyops.llm.neardup import near_duplicates
from skyops.llm.overlap import join_overlapping

PASSAGE = " ".join(f"Item{k}" for k in range(20))
TEXTS = {7: None, 3: "", 12: "Some words, not many.", 5: PASSAGE + " " + " ".join(f"w{k}" for k in range(300)),
         9: PASSAGE + " " + " ".join(f"w{k}" for k in range(500)), 20: "ünïcode 漢字 " * 400}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("tables")
    spark.createDataFrame(list(TEXTS.items()), "doc_id long, text string").repartition(3).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(2, PASSAGE), (10, "NOT many"), (4, "absent")], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    random = np.random.default_rng(1)
    spark.createDataFrame([(i, random.normal(size=40).tolist()) for i in range(200)], "vec_id long, embedding array<float>").write.parquet(
        f"{root}/embeddings.parquet")
    return str(root)


def test_piece_digests(spark, folder):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    got = {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in queries.encoded_pieces(spark, folder).collect()}
    for i, text in TEXTS.items():
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        assert got.pop(i) == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                              hashlib.sha256(library.decode(ids).encode()).hexdigest())
    assert not got


def test_token_positions_and_checksums(spark, folder):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in queries.stored_tokens(spark, folder).collect()}
    start = 0
    for i in sorted(TEXTS):
        ids = [*library.encode(TEXTS[i] or "", add_special_tokens=False).ids, 2]
        assert got.pop(i) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert not got


def test_contamination_figures(spark, folder):
    got = {r.doc_id: r for r in queries.contaminated_documents(spark, folder).collect()}
    items = {12: ["10"], 5: ["2"], 9: ["2"]}
    hits = {12: 2, 5: 20, 9: 20}
    for i, text in TEXTS.items():
        n = len(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower()))
        digest = hashlib.sha256(",".join(items.get(i, [])).encode()).hexdigest()
        hit = hits.get(i, 0)
        assert (got[i].n_words, got[i].n_hit, got[i].n_items, got[i].items_sha256) == (n, hit, len(items.get(i, [])), digest)
        assert got[i].contaminated == (i in (12, 5)) and got[i].longest_match == hit


def test_whitened_vectors(spark, folder):
    got = queries.whitened_vectors(spark, folder).toPandas()
    assert len(got) == 200 * 32 and got.deviation.dtype == np.int64
    assert got.identity_error.max() <= 1e-4 and sorted(got.component.unique()) == list(range(1, 33))


def test_near_duplicates_miss_no_link_that_the_exact_join_finds(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "documents.parquet"))
    exact = {(r.doc_id, r.component_id) for r in join_overlapping(docs).collect()}
    assert {(r.doc_id, r.component_id) for r in near_duplicates(docs, size=5).select("doc_id", "component_id").collect()} == exact
    assert len({c for _, c in exact}) < len(exact)
