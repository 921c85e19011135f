"""The text operators against plain versions, on small rows made up for the tests."""

import collections
import os

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from eventide.llm import (byte_bpe, decontaminate, language, licenses, quality, repeats,
                          simhash, token_counts, toxicity)

ODD = ["", " ", "a", " a", "a ", "a  b", "a \n b", "\n\n a", "x" * 300, "▁ a▁b", "日本語 テスト 😀", "don't we'll 123 !!"]


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(1, None), (2, ""), (None, "some text"), (3, "same words here today"), (4, "same words here today"),
            (4, "same words here today"), (5, "word " * 50_000), (6, "Released under the MIT License.")]
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_bpe_equals_the_library_and_round_trips():
    tiktoken = pytest.importorskip("tiktoken")
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    own = byte_bpe.ByteBpe(ranks)
    reference = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    ids = own.encode(pa.array(ODD))
    assert ids.to_pylist() == [reference.encode_ordinary(t) for t in ODD]
    assert own.decode(ids) == [t.encode() for t in ODD]


def test_token_counts_equal_the_library():
    counter = token_counts.SegmentCounter(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert counter.count(pa.array(ODD)).tolist() == [len(counter.model.encode(t)) for t in ODD]


def test_repeats_equal_a_count_of_all_strings():
    rng = np.random.default_rng(5)
    for _ in range(100):
        rows = [bytes(rng.choice([97, 98], rng.integers(1, 40)).astype(np.uint8)) for _ in range(4)]
        seen = collections.Counter(r[i:i + 6] for r in rows for i in range(len(r) - 5))
        want = [{j for i in range(len(r) - 5) if seen[r[i:i + 6]] > 1 for j in range(i, i + 6)} for r in rows]
        got = [set() for _ in rows]
        for row, start, end in repeats.repeated_spans([(1, i, 0, r) for i, r in enumerate(rows)], 6):
            got[row].update(range(start, end))
        assert got == want


def test_removal_keeps_null_and_unique_texts(texts):
    rows = repeats.remove_repeats(texts).collect()
    assert len(rows) == 8
    removed = {r.doc_id: r.n_removed for r in rows}
    assert removed[1] == removed[3] == 0 and removed[5] == 250_000


def test_crowded_marks_give_the_same_spans(spark):
    # Made-up texts: one passage between different beginnings and ends, and one that repeats itself.
    rng = np.random.default_rng(3)
    letters = lambda n: "".join(rng.choice(list("abcdefgh "), n))
    shared, again = letters(900), letters(450)
    rows = [(i, letters(300) + shared[i:] + letters(300)) for i in range(20)] + [(20, again + "-" + again), (21, letters(2000)), (22, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = [sorted((r.doc_id, r.kept, r.n_removed, r.n_spans) for r in repeats.remove_repeats(docs, crowd=c).collect()) for c in (0, 1000)]
    assert found[0] == found[1]
    seen = collections.Counter(t[i:i + 400] for _, t in rows if t for i in range(len(t) - 399))
    want = [len({j for i in range(len(t or "") - 399) if seen[t[i:i + 400]] > 1 for j in range(i, i + 400)}) for _, t in rows]
    assert [r[2] for r in found[0]] == want


def test_long_periodic_texts_are_counted_in_parts(spark):
    # Made-up padding: one line again and again, in texts of different lengths.
    docs = spark.createDataFrame([(i, "line of padding\n" * (3000 + i)) for i in range(4)], "doc_id long, text string")
    want = sorted((r.doc_id, r.n_removed, r.n_spans) for r in repeats.remove_repeats(docs, crowd_bytes=1 << 30).collect())
    got = sorted((r.doc_id, r.n_removed, r.n_spans) for r in repeats.remove_repeats(docs, crowd_bytes=10_000).collect())
    assert got == want == [(i, 16 * (3000 + i), 1) for i in range(4)]


def test_pipeline_cuts_repeated_passages_of_51_words(spark):
    # Made-up words: one passage of 51 in two texts.
    rng = np.random.default_rng(9)
    words = lambda n: " ".join("".join(rng.choice(list("abcdefghij"), 5)) for _ in range(n))
    passage = words(51)
    rows = [(i, f"{words(80)} {passage} {words(80)}", 0) for i in range(2)] + [(2, words(200), 0)]
    left = corpus_pipeline.cut_repeats(spark, spark.createDataFrame(rows, "doc_id long, text string, n_chars long"), "").collect()
    assert len(left) == 3 and not any(passage in r.text for r in left)
    assert {r.text for r in left if r.doc_id == 2} == {rows[2][1]}


def test_groups_join_copies_and_empty_texts(texts):
    groups = {(r.doc_id, r.component_id) for r in simhash.near_duplicate_groups(texts).collect()}
    assert {(1, 1), (2, 1), (3, 3), (4, 3)} <= groups


def test_thresholds_add_up():
    costs = np.array([[0, 5, 50, 500, 5000], [0, 1, 2, 900, 9000], [0, 9, 90, 900, 9000], [0, 100, 900, 9000, 9000]], float)
    chosen = simhash.allocate_thresholds(costs, 3)
    assert sum(t + 1 for t in chosen) == 4 and chosen == [0, 1, 0, -1]


def test_shared_passages_of_over_50_words_are_reported(spark):
    # Made-up texts of random words; two pairs share 51 and 39 words, one text repeats itself.
    rng = np.random.default_rng(3)
    words = lambda n: ["".join(rng.choice(list("abcdefgh"), 5)) for _ in range(n)]
    long, short, own = words(51), words(39), words(60)
    texts = [words(30) + long + words(9), words(7) + long, long, words(70) + short, short + words(70), own + words(3) + own, words(50), []]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)] + [(8, None)]
    found = {r.doc_id: r for r in repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), passages=True).collect()}
    assert [found[i].n_shared > 0 for i in range(9)] == [True] * 3 + [False] * 6
    assert all(found[i].n_removed == 0 for i in range(9))


def test_passages_of_short_and_long_items():
    search = decontaminate.Passages([(1, "one two three four five six seven eight nine ten eleven"), (2, "Short item"), (3, None)])
    n, hit, items = search.hits("x one two three, four five six seven eight nine TEN y short-item")
    assert (n, hit, items) == (14, [*range(1, 11), 12, 13], ["1", "2"])


def test_license_labels(texts):
    rows = {r.doc_id: r for r in licenses.scan_licenses(texts).collect()}
    assert (rows[6].n_base, rows[6].first_word, rows[6].base_labels, rows[6].labels) == (1, 3, "mit", "mit")
    assert rows[1].n_words == 0 and rows[1].labels == ""


def test_license_names_need_no_other_keyword(spark):
    notices = {"Released under BSD 2-Clause.": "bsd-2-clause", "Text under Creative Commons Attribution-ShareAlike 4.0.": "cc-by-sa",
               "_BSD 3-Clause_": "bsd-3-clause", "Nothing of that kind.": ""}
    rows = licenses.scan_licenses(spark.createDataFrame([(t,) for t in notices], "text string")).collect()
    assert {r.text: r.labels for r in rows} == notices


def test_license_identifiers_headers_and_bodies(spark):
    notices = {
        "// SPDX-License-Identifier: MIT": "mit", "SPDX-License-Identifier: (MIT OR Apache-2.0)": "apache-2.0,mit",
        "SPDX-License-Identifier: GPL-3.0-or-later": "gpl-3.0", "# SPDX-License-Identifier: BSD-2-Clause": "bsd-2-clause",
        "under the terms of the GNU General Public License as published by\n * the Free Software Foundation, either version 3 of": "gpl,gpl-3.0",
        "Permission is hereby granted, free of charge, to any person obtaining a copy\n# of this software and associated documentation files": "mit",
        "Redistribution and use in source and binary forms, with or without\n * modification, are permitted": "bsd",
        "We went with MIT and the curl of the river.": ""}
    rows = licenses.scan_licenses(spark.createDataFrame([(t,) for t in notices], "text string")).collect()
    assert {r.text: r.labels for r in rows} == notices


def test_classifiers_learn_small_cases():
    model = language.train([("the cat and the hat", "en"), ("der Hund und die Katze", "de")] * 10, np.ones(1 << 16), 20)
    assert model.predict("the dog and the bat")[0] == "en" and model.predict("123")[0] == "und"
    # Invented abuse: a made-up word marks the texts to reject.
    rows = [f"text number {i} " + ("zorgling" if i % 2 else "friend") for i in range(60)]
    chain = toxicity.train_chain([toxicity.features(r) for r in rows], {"bad": np.arange(60) % 2.0, "any": np.arange(60) % 2.0})
    assert chain.predict("such a zorgling")[1] > 0.5 > chain.predict("such a friend")[1]
    stats = np.array([quality.statistics(t) for t in ["plain words in a row"] * 9 + ["A!! B!! C!!"] * 9])
    scores = quality.Discriminant(stats, np.repeat([1, 0], 9)).score(stats)
    assert scores[0] > 0.5 > scores[-1]
