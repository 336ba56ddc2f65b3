"""Stages of the corpus pipeline. All texts are made up for the tests."""

import corpus_pipeline
from skyops.llm.sets import may_be_among
from skyops.llm.store import stage

SCHEMA = "doc_id long, text string, source string, lang string"
GOOD = "plain words number {} make a calm sentence about place {} here."
BAD = "BUY!! NOW!! $$$ {} 2 3 ### !! {}"


def test_rows_with_null_or_repeated_ids_are_judged_by_themselves(spark, tmp_path):
    rows = [(i, (BAD if i % 2 else GOOD).format(i, i * 7), "a", "en") for i in range(60)]
    odd = [(None, BAD.format(100, 1), "a", "en"), (None, GOOD.format(100, 1), "a", "en"),
           (200, BAD.format(101, 1), "a", "en"), (200, GOOD.format(101, 1), "a", "en")]
    spark.createDataFrame([(i, 1 - i % 2) for i in range(60)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = stage(spark.createDataFrame(rows + odd, SCHEMA).repartition(3), "documents")
    kept = corpus_pipeline.keep_good_quality(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted(r.text for r in kept.collect()) == sorted(r[1] for r in rows + odd if r[1].startswith("plain"))


def test_copies_with_null_or_repeated_ids_leave_one(spark):
    texts = [" ".join(f"{name}{i}" for i in range(40)) for name in "abcd"]
    rows = [(7, texts[0]), (7, texts[0]), (None, texts[1]), (None, texts[1]), (9, texts[2]), (3, texts[2]), (None, texts[2]),
            (7, texts[3])]
    docs = stage(spark.createDataFrame([(*r, "a", "en") for r in rows], SCHEMA).repartition(3), "documents")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == sorted(zip(texts, (7, None, 3, 7)))


def test_all_stages_keep_odd_columns_and_rows(spark, tmp_path):
    extra = ["row_key", "row", "file", "place", "_number", "id", "key", "component_id", "kept", "n_tokens_", "a b"]
    plain = [(i, GOOD.format(i, i * 7) + " ".join(f" w{i}x{k}" for k in range(30)), "a", "en") for i in range(40)]
    bad = [(50 + i, BAD.format(i, i * 3), "a", "en") for i in range(40)]
    odd = [(None, plain[3][1], "a", None), (None, None, None, None), (7, plain[7][1], "a", "en"), (99, "", "a", "en")]
    passage = " ".join(f"item{k}" for k in range(40))
    rows = [(*r, *map(str, range(len(extra)))) for r in [*plain, *bad, *odd, (100, passage, "a", "en")]]
    docs = spark.createDataFrame(rows, ", ".join([SCHEMA, *(f"`{c}` string" for c in extra)]))
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(r[0], int(r[0] < 50)) for r in plain + bad], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("q", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = sorted(r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect())
    assert got == list(range(40))
    assert corpus_pipeline.keep_good_quality(spark, stage(docs, "documents"), str(tmp_path)).columns == docs.columns

    docs.limit(0).write.mode("overwrite").parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_few_rows_are_compared_with_the_rejected(spark):
    ids = spark.range(20_000)
    picked = ids.where(may_be_among(ids.where("id % 100 = 0"), "id"))
    assert picked.where("id % 100 = 0").count() == 200
    assert picked.count() < 210
