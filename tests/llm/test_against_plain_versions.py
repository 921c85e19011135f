"""Text operators against plain versions of what they compute, on texts made up here."""

import re

import numpy as np
import pytest
import xxhash

from eventide.llm import decontaminate, language, licenses, samples, simhash

ODD = ["", None, " ", "\n\n", "é" * 50, "a" * 20000, "word " * 3000]


def _texts(seed, vocabulary, sizes):
    rng = np.random.default_rng(seed)
    return [" ".join(rng.choice(vocabulary, n)) for n in sizes]


def _normal(text):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def _plain_hits(text, items):
    words, hit, found = _normal(text), set(), set()
    for item, value in items:
        target = _normal(value)
        size = min(10, len(target))
        windows = {tuple(target[i:i + size]) for i in range(len(target) - size + 1)} if size else set()
        for i in range(len(words) - size + 1 if size else 0):
            if tuple(words[i:i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(str(item))
    return len(words), sorted(hit), sorted(found)


@pytest.mark.parametrize("block_bytes", [1 << 20, 400])
def test_benchmark_passages_equal_a_window_search(spark, block_bytes):
    items = list(enumerate([*_texts(1, list("abc"), [10, 11, 14, 25, 40, 3, 2]), *_texts(2, ["Über", "x1", "y-z"], [12, 30]), None, "", "--"]))
    items += [(3, "b a"), (3, "b a")]
    texts = [*_texts(3, list("abcABC"), [5, 60, 200, 400]), *_texts(4, ["über", "Über", "x1", "y", "z"], [80, 300]), *ODD]
    texts += [f"start {items[4][1]}, end", texts[1]]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, _row string")
    found = decontaminate.find_passages(docs, spark.createDataFrame(items, "item_id long, text string"), block_bytes=block_bytes)
    assert {c: t for c, t in found.dtypes if c in docs.columns} == dict(docs.dtypes)
    got = {r.doc_id: (r.n_words, r.hit_words, r["items"]) for r in found.collect()}
    assert got == {i: _plain_hits(t, items) for i, t in enumerate(texts)}
    empty = decontaminate.find_passages(docs.limit(0), spark.createDataFrame(items, "item_id long, text string"), block_bytes=block_bytes)
    assert empty.count() == 0


def _plain_fingerprint(text):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups_equal_all_pairs(spark):
    rng = np.random.default_rng(5)
    base = _texts(6, [f"w{i}" for i in range(300)], [120] * 15)
    texts = [*base, *base[:3], *ODD]
    for text in base:  # copies with one changed word each
        for _ in range(4):
            words = text.split()
            words[rng.integers(len(words))] = "changed"
            texts.append(" ".join(words))
    prints = [_plain_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(docs).collect()}
    assert got == dict(enumerate(group))


def _plain_labels(text):
    """All detections, each compared with all others."""
    found = []
    for label, _, priority, score, pattern in licenses.signature_rules():
        found += [(m.start(), m.end(), priority, label, score) for m in re.finditer(pattern, text)]
    stand = [d for d in found if not any(
        e[0] <= d[0] and e[1] >= d[1] and e[2] >= d[2] and (e[1] - e[0] > d[1] - d[0] or e[2] > d[2]) for e in found)]
    return {d[3] for d in stand}, max((d[4] for d in stand), default=0.0)


def test_license_labels_equal_a_comparison_of_all_detections(spark):
    notices = ["Licensed under the Apache License 2.0", "see the GNU General Public License v3", "GNU General Public License version 2",
               "license: MIT License", "Creative Commons Attribution-ShareAlike 4.0", "BSD 3-Clause", "released under BSD 2-Clause", "Mozilla Public License 2.0",
               "copy of the Apache License 2.0", "plain words", "cc by"]
    texts = [*notices, *_texts(7, notices, [2, 3, 5, 8, 13, 40])]
    # Patterns with a lookbehind of open length, which the plain version cannot run, need a tag.
    rules = [r for r in licenses.signature_rules() if "(?<=(?:spdx" not in r[4]]
    with pytest.MonkeyPatch.context() as patched:
        patched.setattr(licenses, "signature_rules", lambda: rules)
        rows = licenses.scan_licenses(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
        for r in rows:
            labels, score = _plain_labels(r.text)
            base = set(filter(None, r.base_labels.split(",")))
            assert set(filter(None, r.labels.split(","))) == labels | base
            assert r.score == max(score, 0.5 if base else 0.0)


def test_rare_languages_have_examples(spark):
    # Made-up texts: one language in 400 documents, one in 3.
    rows = [(i, f"the cat and the hat {i}", "en") for i in range(400)] + [(1000 + i, f"der Hund und die Katze {i}", "de") for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    chosen = samples.evenly_sampled_texts(docs, docs.select("doc_id", "lang"), "lang", 20).groupBy("lang").count().collect()
    assert {r.lang: r["count"] for r in chosen} == {"en": 17, "de": 3}
    model = language.fit_language_model(docs, 20)
    odd = spark.createDataFrame([(i, t, "own") for i, t in enumerate(["die Katze und der Hund", *ODD])], "doc_id long, text string, score string")
    found = {r.doc_id: r.lang_pred for r in language.identify_language(odd, model).collect()}
    assert found[0] == "de" and [found[i] for i in range(1, 5)] == ["und"] * 4


def test_frequent_languages_are_thinned_before_they_are_ranked(spark):
    docs = spark.range(5000).selectExpr("id as doc_id", "'text' as text", "if(id % 1000 = 7, 'de', 'en') as lang")
    chosen = samples.evenly_sampled_texts(docs, docs.select("doc_id", "lang"), "lang", 200, each=100).groupBy("lang").count().collect()
    assert {r.lang: r["count"] for r in chosen} == {"en": 100, "de": 5}
