"""Operators on whole texts against libraries and brute force. All texts are made up for the tests."""

import itertools
import os
import re
from collections import defaultdict

import numpy as np
import pytest

from skyops.llm import contamination, language, licences, neardup, pieces, quality, token_files

SCHEMA = "doc_id long, text string, id string, ids string"
ODD = [None, "", " ", "\n", "the", "The  the\tTHE.", "a\x00b", "½ ﬁ 漢字 🎉", "▁x ▁▁ y", "don't. 's '. x'", "<|endoftext|> x",
       "A" * 5000, "word " * 3000, "same text twice here now", "same text twice here now"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(ODD)], SCHEMA)


def tokenizer_file(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as source:
        return source.read()


def numbers(raw):
    return np.frombuffer(bytes(raw), "<u4").tolist()


def normalising_model():
    """The public model under the library's own character map and with extra spaces removed."""
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2 as messages

    model, rules = messages.ModelProto(), messages.NormalizerSpec()
    model.ParseFromString(tokenizer_file("piece_bpe_32k.model"))
    rules.ParseFromString(sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_normalizer_spec())
    model.normalizer_spec.precompiled_charsmap = rules.precompiled_charsmap
    model.normalizer_spec.remove_extra_whitespaces = True
    return model.SerializeToString()


@pytest.mark.parametrize("model", [lambda: tokenizer_file("piece_bpe_32k.model"), normalising_model])
def test_pieces_equal_the_library_and_spans_cover_the_text(spark, odd_docs, model):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_proto=model())
    rows = {r.doc_id: r for r in pieces.encode_pieces(odd_docs, model()).collect()}
    assert len(rows) == len(ODD)
    for i, text in enumerate(ODD):
        want = library.encode(text or "", add_bos=True, add_eos=True)
        assert numbers(rows[i].ids) == want
        assert rows[i].decoded == library.decode(want)
        starts, ends = numbers(rows[i].starts), numbers(rows[i].ends)
        assert all(a <= b for a, b in zip(starts, ends)) and starts == sorted(starts)
        assert ends[-1] == len((text or "").encode())
    eight = rows[4]
    assert [b"the"[a:b] for a, b in zip(numbers(eight.starts), numbers(eight.ends))] == [b"", b"the", b""]


def test_token_files_round_trip(spark, odd_docs):
    from tokenizers import Tokenizer

    definition = tokenizer_file("word_bpe_49k.json").decode()
    tokenizer, before = Tokenizer.from_str(definition), 0
    blocks = token_files.write_token_files(odd_docs.repartition(3), definition, end_id=2)
    rows = sorted(token_files.read_token_files(blocks).collect(), key=lambda r: r.doc_id)
    assert len(rows) == len(ODD)
    for row, text in zip(rows, ODD):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert (numbers(row.ids), row.start, row.n_tokens) == (ids, before, len(ids))
        before += len(ids)


def test_token_files_of_an_empty_table(spark, odd_docs):
    blocks = token_files.write_token_files(odd_docs.limit(0), tokenizer_file("word_bpe_49k.json").decode(), end_id=2)
    assert token_files.read_token_files(blocks).count() == 0


def test_ranks_of_all_sizes_unpack():
    ranks = np.array([0, 255, 256, 65535, 65536, 2 ** 24, 2 ** 32 - 1], np.uint32)
    control, data = token_files.pack(ranks)
    assert len(data) == 1 + 1 + 2 + 2 + 3 + 4 + 4
    assert (token_files.unpack(np.frombuffer(control, np.uint8), np.frombuffer(data, np.uint8), 7) == ranks).all()


def near_duplicates_by_force(texts, size):
    sets, smallest = [], list(range(len(texts)))
    for text in texts:
        words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + size]) for i in range(max(len(words) - size + 1, 1))} if words else set())
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b) and smallest[j] < smallest[i]:
                    smallest[i], changed = smallest[j], True
    return [(i, len(s), smallest[i], smallest[i] == i) for i, s in enumerate(sets)]


def test_near_duplicates_equal_brute_force(spark):
    random = np.random.default_rng(3)
    texts = list(ODD)
    for _ in range(12):
        words = random.integers(0, 10 ** 6, 120).astype(str).tolist()
        for changes in range(6):
            copy = list(words)
            for at in random.integers(0, 120, changes):
                copy[at] = "new"
            texts.append(" ".join(copy))
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)
    got = sorted(tuple(r) for r in neardup.near_duplicates(docs, size=4).collect())
    assert got == near_duplicates_by_force(texts, 4)


def test_passages_equal_brute_force(spark, odd_docs):
    passage = " ".join(f"w{i}" for i in range(30))
    items = [(1, passage), (2, "Same TEXT"), (3, None), (4, "the"), (5, passage), (6, ""), (7, "w10"), (8, "w19 W20")]
    texts = [*ODD, "x " + passage, " ".join(passage.split()[5:17]), " ".join(passage.split()[5:19]) + " w0 w1"]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = defaultdict(set)
    for item, text in items:
        own = words(text)
        for i in range(max(len(own) - 12, 1) if own else 0):
            windows[tuple(own[i:i + 13])].add(str(item))
    got = {r.doc_id: r for r in contamination.find_passages(
        docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    for i, text in enumerate(texts):
        own, hit, found = words(text), set(), set()
        for window, names in windows.items():
            for at in range(len(own) - len(window) + 1):
                if tuple(own[at:at + len(window)]) == window:
                    hit.update(range(at, at + len(window)))
                    found |= names
        assert (got[i].n_words, got[i].n_hit, got[i].items) == (len(own), len(hit), sorted(found))
    assert [tuple(m) for m in got[len(ODD)].matches] == [(1, 30)]
    kept = contamination.remove_contaminated(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {
        i for i, r in got.items() if not (r.n_hit and 20 * r.n_hit >= r.n_words)}


def test_passages_with_an_empty_benchmark(spark, odd_docs):
    rows = contamination.find_passages(odd_docs, spark.createDataFrame([], "item_id long, text string")).collect()
    assert len(rows) == len(ODD) and not any(r.n_hit for r in rows)


def test_languages_are_told_apart_on_held_out_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = language.learn_languages(docs.where("doc_id % 2 = 0"), per_language=60)
    found = language.predict_languages(docs.where("doc_id % 2 = 1 and lang is not null"), model).join(docs, "doc_id")
    assert found.where("lang = lang_pred").count() >= 0.95 * found.count()


def test_texts_without_letters_have_no_language(spark, odd_docs):
    model = language.fit(["the cat and the dog " * 40, "der hund und die katze " * 40], ["en", "de"])
    rows = {r.doc_id: r for r in language.predict_languages(odd_docs, model).collect()}
    assert [rows[i].lang_pred for i in range(4)] == ["und"] * 4
    assert rows[5].lang_pred == "en" and all(0 <= r.score <= 1 for r in rows.values())
    assert language.fit([], []).languages == ["und"]


def test_mixtures_and_texts_of_unlearned_languages_are_kept(spark, odd_docs):
    parts = ["the cat and this dog ran ", "der hund und diese katze lief ", "le chat avec ce chien courait "]
    model = language.fit([p * 60 for p in parts], ["en", "de", "fr"])
    mixed = spark.createDataFrame([(1, "".join(p * 10 for p in parts), "x", "y"), (2, "1 2 3", "x", "y")], SCHEMA)
    assert [r.doc_id for r in language.keep_known_languages(mixed, model, least=0.5).collect()] == [1]
    without = language.keep_known_languages(odd_docs, language.fit([], []), least=0.5)
    assert {r.doc_id for r in without.collect()} == set(range(4, len(ODD)))


def test_a_switch_inside_a_text_is_labelled_word_by_word():
    model = language.fit(["the cat and this dog ran " * 60, "der hund und diese katze lief " * 60], ["en", "de"])
    texts = (b"the cat and this dog ran der hund und diese katze lief",)
    from skyops.llm.words import Block

    block = Block(slice(0, 1), np.frombuffer(texts[0], np.uint8), np.array([0, len(texts[0])]))
    table = language.word_table(block)
    known, _ = model.posteriors(model.scores(table)[table.codes][None])
    assert known[0].argmax(axis=1).tolist() == [1] * 6 + [0] * 6


def test_label_probabilities_equal_the_sum_over_all_sequences():
    random = np.random.default_rng(4)
    emitted, between = random.normal(size=(2, 5, 3)), random.normal(size=(3, 3))
    known, steps = language.LanguageModel(list("abc"), np.zeros((1, 3)), between).posteriors(emitted)
    want, want_steps = np.zeros((2, 5, 3)), np.zeros((3, 3))
    for chain in range(2):
        weights = {labels: np.exp(sum(emitted[chain, t, k] for t, k in enumerate(labels)) + sum(between[a, b] for a, b in zip(labels, labels[1:])))
                   for labels in itertools.product(range(3), repeat=5)}
        for labels, weight in weights.items():
            share = weight / sum(weights.values())
            want[chain, range(5), labels] += share
            np.add.at(want_steps, (labels[:-1], labels[1:]), share)
    assert known == pytest.approx(want) and steps == pytest.approx(want_steps)


def test_quality_on_held_out_labels(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    scored = quality.score_documents(docs, labels.where("doc_id % 2 = 0"))
    assert scored.count() == docs.count()
    held_out = scored.join(labels.where("doc_id % 2 = 1"), "doc_id")
    assert held_out.where("kept = (quality = 1)").count() >= 0.95 * held_out.count()


def test_quality_without_labels_keeps_all_texts_with_words(spark, odd_docs):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in quality.score_documents(odd_docs, labels, host="id", path="ids").collect()}
    assert len(kept) == len(ODD) and {i for i, k in kept.items() if not k} == {0, 1, 2, 3}


def test_a_thin_path_is_drawn_towards_its_host(spark):
    good, bad = "plain words make a calm sentence here.", "BUY!! NOW!! $$$ 1 2 3 ### !!"
    rows = [(i, bad if i % 2 else good, "bad" if i % 2 else "good", "a") for i in range(60)]
    rows += [(100, "some words", "bad", "b"), (101, "some words", "good", "b")]
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(60)], "doc_id long, quality int")
    got = {r.doc_id: r.site_prior for r in quality.score_documents(
        spark.createDataFrame(rows, SCHEMA), labels, host="id", path="ids").collect()}
    assert got[100] < got[101]


MIT = ". ".join(w for name in ("mit-grant", "mit-notice") for w in licences.SENTENCES[name]) + "."
BSD = "\n".join(f"{w}." for name in ("bsd-grant", "bsd-source", "bsd-binary") for w in licences.SENTENCES[name])


@pytest.mark.parametrize("text, want", [
    (None, []), ("", []), ("Nothing of the kind.", []),
    ("Calm words.\nReleased under the MIT License.\nMore words.", ["MIT"]),
    ("# Licensed under the Apache License, Version 2.0 (the \"License\");\n# you may not use this file except in\n"
     "# compliance with the License.", ["Apache-2.0"]),
    ("// Redistribution and use in source and binary forms, with or without\n// modification, are permitted provided that "
     "the following conditions are met:\n// 1. Redistributions of source code must retain the above copyright notice, this\n"
     "// list of conditions and the following disclaimer.\n// 2. Redistributions in binary form must reproduce the above "
     "copyright notice,\n// this list of conditions and the following disclaimer in the documentation\n// and/or other "
     "materials provided with the distribution.", ["BSD-2-Clause"]),
    *((BSD + f"\n3. Neither the name of {holder} nor the names of its contributors may be used to endorse or promote products "
       "derived from this software without specific prior written permission.", ["BSD-3-Clause"])
      for holder in ("the University", "the copyright holder", "Some Company, Inc.")),
    (MIT.replace(" ", " " * 60), ["MIT"]), (MIT.replace(" any ", "\n" + " " * 500 + "any "), ["MIT"]),
    ("word " * 300000 + ".\n" + MIT, ["MIT"]),
    ("Licensed under CC BY-NC 4.0. Released under the MIT License.", ["CC-BY-NC-4.0", "MIT"]),
])
def test_licences(spark, text, want):
    rows = spark.createDataFrame([(1, text, "x", "y")], SCHEMA)
    assert licences.scan_licences(rows).first().licences == want


def test_every_listed_licence_sentence_is_found(spark):
    listed = [(name, wording) for name, wordings in licences.SENTENCES.items() for wording in wordings]
    rows = spark.createDataFrame([(i, f"Some words.\n{w}.\nMore words.", "x", "y") for i, (_, w) in enumerate(listed)], SCHEMA)
    got = {r.doc_id: r.sentences for r in licences.scan_licences(rows).collect()}
    assert [got[i] for i in range(len(listed))] == [[name] for name, _ in listed]


GPL = ("This program is free software{} you can redistribute it and/or modify\nit under the terms of the GNU {}General Public "
       "License as published by\nthe Free Software Foundation{}")
VERSION = " either version {} of the License, or\n(at your option) any later version."


@pytest.mark.parametrize("header, want", [
    ("SPDX-License-Identifier: MIT\nimport os", ["MIT"]),
    ("Copyright 2020 A. Name\nSPDX-License-Identifier: Apache-2.0\n\npackage main", ["Apache-2.0"]),
    ("SPDX-License-Identifier: GPL-3.0-only", ["GPL-3.0-only"]),
    ("SPDX-License-Identifier: MPL-2.0", ["MPL-2.0"]),
    ("This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not "
     "distributed with this\nfile, You can obtain one at https://mozilla.org/MPL/2.0/.", ["MPL-2.0"]),
    ("This Source Code Form is subject to the terms of the Mozilla Public License,\nv. 2.0.", ["MPL-2.0"]),
    ("This Source Code Form is subject to the terms of the Mozilla Public License, v.\n2.0.", ["MPL-2.0"]),
    (GPL.format(":", "", ",") + VERSION.format(3), ["GPL-3.0-or-later"]),
    (GPL.format(";", "", ";") + VERSION.format(2), ["GPL-2.0-or-later"]),
    (GPL.format(";", "", "."), ["GPL"]),
    (GPL.format(":", "Affero ", ",") + VERSION.format(3), ["AGPL-3.0-or-later"]),
    (GPL.format(";", "Lesser ", ";") + VERSION.format("2.1"), ["LGPL-2.1-or-later"]),
    (GPL.format(";", "Lesser ", ";").replace("program", "library") + VERSION.format(3), ["LGPL-3.0-or-later"]),
    ("This program and the accompanying materials are made\navailable under the terms of the Eclipse Public License 2.0\n"
     "which is available at https://www.eclipse.org/legal/epl-2.0/", ["EPL-2.0"]),
    ("SPDX-License-Identifier: MIT OR Apache-2.0", ["Apache-2.0", "MIT"]),
    ("SPDX-License-Identifier: (GPL-2.0-or-later WITH Classpath-exception-2.0) AND BSD-3-Clause\nOther words", ["BSD-3-Clause", "GPL-2.0-or-later"]),
    ("SPDX-License-Identifier: " + " OR ".join(f"LicenseRef-{i:02}" for i in range(20)), [f"LicenseRef-{i:02}" for i in range(20)]),
    ("This work is licensed under the GNU General Public License, version\n3.", ["GPL-3.0-only"]),
    ("Licensed under the Apache License, Version\n2.0 (the \"License\");\nyou may not use this file except in compliance with "
     "the License.", ["Apache-2.0"]),
    ("License: MIT License\nVersion: 1.0", ["MIT"]),
])
def test_licence_headers_over_several_lines(spark, header, want):
    lines = header.split("\n")
    texts = [header, "\n".join(f"# {x}" for x in lines), "\n".join(f"// {x}" for x in lines), "/*\n" + "\n".join(f" * {x}" for x in lines) + "\n */"]
    rows = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)
    assert [r.licences for r in licences.scan_licences(rows).orderBy("doc_id").collect()] == [want] * 4
