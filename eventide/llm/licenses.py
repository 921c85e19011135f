"""Licence notices by ordered signature rules, in DataFrame functions only.

A rule is a regular expression for one way to name one licence: its name, its
SPDX identifier, or typical words of its file header or body.  A first search
for keywords tells which rules to try on a text.  Where detections overlap, one
that lies inside another of the same or a higher priority gives way to it.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.batches import read_documents

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Phrases that always count, and their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

# Label, keyword, and the licence's name as a regular expression.
LICENCES = [
    ("apache-2.0", "apache", r"apache(?: software)? licen[sc]e (?:version |v)?2(?:\.0)?"),
    ("apache-1.1", "apache", r"apache(?: software)? licen[sc]e (?:version |v)?1\.1"),
    ("gpl-3.0", "gnu", r"gnu general public licen[sc]e (?:version |v)?3"),
    ("gpl-2.0", "gnu", r"gnu general public licen[sc]e (?:version |v)?2"),
    ("lgpl-3.0", "gnu", r"gnu lesser general public licen[sc]e (?:version |v)?3"),
    ("lgpl-2.1", "gnu", r"gnu lesser general public licen[sc]e (?:version |v)?2\.1"),
    ("lgpl-2.0", "gnu", r"gnu library general public licen[sc]e"),
    ("agpl-3.0", "gnu", r"gnu affero general public licen[sc]e"),
    ("gfdl", "gnu", r"gnu free documentation licen[sc]e"),
    ("mit", "mit", r"(?:the )?mit licen[sc]e"),
    ("bsd-2-clause", "bsd", r"(?:simplified|2-clause) bsd licen[sc]e|bsd 2-clause(?: licen[sc]e)?"),
    ("bsd-3-clause", "bsd", r"(?:new|modified|revised|3-clause) bsd licen[sc]e|bsd 3-clause(?: licen[sc]e)?"),
    ("bsd-4-clause", "bsd", r"(?:original|4-clause) bsd licen[sc]e|bsd 4-clause(?: licen[sc]e)?"),
    ("mpl-2.0", "mozilla", r"mozilla public licen[sc]e (?:version |v)?2(?:\.0)?"),
    ("mpl-1.1", "mozilla", r"mozilla public licen[sc]e (?:version |v)?1\.1"),
    ("epl-2.0", "eclipse", r"eclipse public licen[sc]e (?:version |v)?2(?:\.0)?"),
    ("epl-1.0", "eclipse", r"eclipse public licen[sc]e (?:version |v)?1(?:\.0)?"),
    ("cddl-1.0", "development", r"common development and distribution licen[sc]e"),
    ("isc", "isc", r"(?:the )?isc licen[sc]e"),
    ("zlib", "zlib", r"(?:the )?zlib licen[sc]e"),
    ("artistic-2.0", "artistic", r"(?:the )?artistic licen[sc]e (?:version |v)?2(?:\.0)?"),
    ("boost-1.0", "boost", r"boost software licen[sc]e"),
    ("unlicense", "unlicense", r"(?:the )?unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("ofl-1.1", "sil", r"sil open font licen[sc]e"),
    ("eupl-1.2", "european", r"european union public licen[sc]e"),
    ("psf-2.0", "python", r"python software foundation licen[sc]e"),
    ("postgresql", "postgresql", r"postgresql licen[sc]e"),
    ("openssl", "openssl", r"openssl licen[sc]e"),
    ("ms-pl", "microsoft", r"microsoft public licen[sc]e"),
    ("odbl-1.0", "open", r"open (?:data commons open )?database licen[sc]e"),
    ("cc0-1.0", "cc0", r"cc0(?: 1\.0)?(?: universal)?"),
    ("cc-by-4.0", "cc", r"cc by 4\.0"),
    ("cc-by-sa", "cc", r"cc by-sa(?: [234]\.[05])?"),
    ("cc-by-nc", "cc", r"cc by-nc(?: [234]\.[05])?"),
    ("cc-by-nd", "cc", r"cc by-nd(?: [234]\.[05])?"),
    ("cc-by-nc-sa", "cc", r"cc by-nc-sa(?: [234]\.[05])?"),
    ("cc-by-nc-nd", "cc", r"cc by-nc-nd(?: [234]\.[05])?"),
    ("cc-by-sa", "creative", r"creative commons attribution share-?alike"),
    ("cc-by-nc", "creative", r"creative commons attribution non-?commercial"),
]
# Priority, score and the words around a name: the more explicit, the higher.
CONTEXTS = [
    (3, 1.0, r"(?:licen[sc]ed|released|distributed|published|available) under (?:the )?(?:terms of )?(?:the )?(?:{})"),
    (2, 0.9, r"(?:subject to|covered by|governed by|according to|see) (?:the )?(?:terms of )?(?:the )?(?:{})"),
    (2, 0.9, r"copy of (?:the )?(?:{})"),
    (1, 0.8, r"licen[sc]e: *(?:{})"),
    (0, 0.6, r"(?:{})"),
]
HIGHEST = max(priority for priority, *_ in CONTEXTS)

# Label, keyword and typical words of file headers, licence bodies and addresses.
SENTENCES = [
    *[(f"{short}-{number}", "gnu", rf"gnu {name}general public licen[sc]e (?:as published by the free software foundation )?"
       rf"(?:either |only )?(?:version |v){version}")
      for short, name, versions in (("gpl", "", "123"), ("lgpl", "lesser ", ("2.1", "3")), ("lgpl", "library ", "2"), ("agpl", "affero ", "13"))
      for version, number in ((v.replace(".", r"\."), v if "." in v else f"{v}.0") for v in versions)],
    ("mpl-2.0", "mozilla", r"subject to the terms of the mozilla public licen[sc]e v\. ?2\.0"),
    ("mit", "hereby", r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("boost-1.0", "hereby", r"permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
    ("isc", "fee", r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"),
    ("postgresql", "fee", r"permission to use copy modify and distribute this software and its documentation for any purpose without fee"),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3-clause", "endorse", r"may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("bsd-4-clause", "advertising", r"all advertising materials mentioning features or use of this software must display the following acknowledge?ment"),
    ("zlib", "misrepresented", r"the origin of this software must not be misrepresented you must not claim that you wrote the original software"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("wtfpl", "fuck", r"do what the fuck you want to public licen[sc]e"),
    ("openssl", "openssl", r"this product includes software developed by the openssl project"),
    ("apache-2.0", "apache", r"apache\.org/licenses/license-2\.0"),
    ("apache-2.0", "perpetual", r"each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright licen[sc]e"),
    ("gpl", "copyleft", r"the gnu general public licen[sc]e is a free copyleft licen[sc]e for software"),
    ("cc0-1.0", "creativecommons", r"creativecommons\.org/publicdomain/zero/1\.0"),
    *[(f"cc-{kind}", "creativecommons", rf"creativecommons\.org/licenses/{kind}/[1-4]\.[05]")
      for kind in ("by", "by-sa", "by-nc", "by-nd", "by-nc-sa", "by-nc-nd")],
    ("cc-by-4.0", "creative", r"creative commons attribution 4\.0(?: international)?"),
]
# SPDX identifiers.  Those in the second list are also ordinary words or names.
IDENTIFIERS = """
    Apache-1.0 Apache-1.1 Apache-2.0 GPL-1.0 GPL-2.0 GPL-3.0 LGPL-2.0 LGPL-2.1 LGPL-3.0 AGPL-1.0 AGPL-3.0 GFDL-1.1 GFDL-1.2 GFDL-1.3
    BSD-1-Clause BSD-2-Clause BSD-3-Clause BSD-4-Clause BSD-3-Clause-Clear BSD-2-Clause-Patent MIT-0 MPL-1.0 MPL-1.1 MPL-2.0
    EPL-1.0 EPL-2.0 CDDL-1.0 CDDL-1.1 CPL-1.0 IPL-1.0 BSL-1.0 AFL-2.1 AFL-3.0 OSL-2.1 OSL-3.0 Artistic-1.0 Artistic-2.0 OFL-1.0 OFL-1.1
    EUPL-1.1 EUPL-1.2 PSF-2.0 Python-2.0 MS-PL MS-RL ODbL-1.0 ODC-By-1.0 PDDL-1.0 CC0-1.0 CC-BY-1.0 CC-BY-2.0 CC-BY-2.5 CC-BY-3.0 CC-BY-4.0
    CC-BY-SA-2.0 CC-BY-SA-2.5 CC-BY-SA-3.0 CC-BY-SA-4.0 CC-BY-NC-3.0 CC-BY-NC-4.0 CC-BY-ND-3.0 CC-BY-ND-4.0 CC-BY-NC-SA-3.0 CC-BY-NC-SA-4.0
    CC-BY-NC-ND-3.0 CC-BY-NC-ND-4.0 ECL-2.0 UPL-1.0 ZPL-2.1 LPPL-1.3c QPL-1.0 MulanPSL-2.0 CECILL-2.1 CECILL-B CECILL-C BlueOak-1.0.0
    PHP-3.01 SSPL-1.0 BUSL-1.1 Unicode-3.0 NCSA-1.0 RPL-1.5 APSL-2.0 Zlib-acknowledgement""".split()
TAGGED = "MIT ISC Zlib Unlicense WTFPL PostgreSQL OpenSSL X11 NCSA Ruby Vim curl HPND JSON Intel Sleepycat Beerware 0BSD libpng FTL ICU TCL W3C".split()
LABELS = {"bsl-1.0": "boost-1.0", "python-2.0": "psf-2.0", "gfdl-1.1": "gfdl", "gfdl-1.2": "gfdl", "gfdl-1.3": "gfdl"}
# White space, comment signs and light punctuation may stand between words.
BETWEEN = r"[\s*#/;%!|>,'\"()-]{1,40}"


def signature_rules() -> list[tuple[str, str, int, float, str]]:
    """Label, keyword, priority, score and pattern of every rule."""
    whole = lambda pattern: rf"(?i)(?<![0-9a-z]){pattern}(?![0-9a-z])"
    words = lambda pattern: whole(pattern.replace(": *", ":\\s*").replace(" ?", "\\s?").replace(" ", BETWEEN))
    rules = [(label, keyword, priority, score, words(context.format(name)))
             for label, keyword, name in LICENCES for priority, score, context in CONTEXTS]
    rules += [(label, keyword, 3, 1.0, words(sentence)) for label, keyword, sentence in SENTENCES]
    for name in [*IDENTIFIERS, *TAGGED]:
        low = name.lower()
        exact = low.replace(".", r"\.")
        # A tag must stand before a plain word, in the same line.
        tag = rf"(?<=(?:spdx-license-identifier:[^\n]{{0,100}}|licen[sc]e[\"']?\s{{0,3}}[:=]\s{{0,3}}[\"']?){exact})" if name in TAGGED else ""
        rules.append((LABELS.get(low, low), low.split("-")[0], 3, 1.0, whole(rf"{exact}{tag}(?:-only|-or-later|\+)?(?!-[0-9a-z])")))
    return rules


def _detections(text: Column, keywords: Column) -> Column:
    """Label, priority, score, start and end of each rule's matches."""
    rules = F.array(*[F.struct(F.lit(a).alias("label"), F.lit(k).alias("keyword"), F.lit(p).alias("priority"),
                               F.lit(s).alias("score"), F.lit(r).alias("pattern")) for a, k, p, s, r in signature_rules()])
    tried = F.filter(rules, lambda r: F.array_contains(keywords, r["keyword"]) & F.regexp_like(text, r["pattern"]))

    def places(rule: Column) -> Column:
        # Where the matches stand follows from the lengths of what lies between.
        between = F.split(text, rule["pattern"], -1)
        matches = F.regexp_extract_all(text, rule["pattern"], F.lit(0))
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<label:string,priority:int,score:double,start:int,end:int>>").alias("found"))
        return F.aggregate(F.arrays_zip(between.alias("gap"), matches.alias("hit")), start, lambda acc, x: F.struct(
            (acc["at"] + F.length(x["gap"]) + F.coalesce(F.length(x["hit"]), F.lit(0))).alias("at"),
            F.when(x["hit"].isNull(), acc["found"]).otherwise(F.concat(acc["found"], F.array(F.struct(
                rule["label"].alias("label"), rule["priority"].alias("priority"), rule["score"].alias("score"),
                (acc["at"] + F.length(x["gap"])).alias("start"),
                (acc["at"] + F.length(x["gap"]) + F.length(x["hit"])).alias("end"))))).alias("found")), lambda acc: acc["found"])

    return F.flatten(F.transform(tried, places))


def _standing(found: Column) -> Column:
    """Labels and best score of the detections that no other contains at the
    same or a higher priority.

    Sorted by start, longest and most important first, a detection comes after
    all that contain it.  So one sweep is enough: ``reach`` holds, for each
    priority, how far the detections of that priority or a higher one have reached.
    """
    span = lambda d: F.struct(d["start"].alias("start"), (-d["end"]).alias("back"), (-d["priority"]).alias("rank"))
    ordered = F.array_sort(F.transform(found, lambda d: F.struct(span(d).alias("span"), d["label"].alias("label"), d["score"].alias("score"))))
    start = F.struct(F.array_repeat(F.lit(-1), HIGHEST + 1).alias("reach"), F.lit(None).cast("struct<start:int,back:int,rank:int>").alias("last"),
                     F.lit(False).alias("stands"), F.array().cast("array<string>").alias("label"), F.lit(0.0).alias("score"))

    def judge(acc: Column, d: Column) -> Column:
        # Detections of the same span and priority share a verdict.
        stands = F.when(acc["last"] == d["span"], acc["stands"]).otherwise(
            F.get(acc["reach"], -d["span"]["rank"]) < -d["span"]["back"])
        return F.struct(acc.alias("acc"), d.alias("d"), stands.alias("stands"))

    def step(acc: Column, d: Column) -> Column:
        return _bind(judge(acc, d), lambda x: F.struct(
            F.transform(x["acc"]["reach"], lambda r, i: F.when(i <= -x["d"]["span"]["rank"], F.greatest(r, -x["d"]["span"]["back"])).otherwise(r)).alias("reach"),
            x["d"]["span"].alias("last"), x["stands"].alias("stands"),
            F.when(x["stands"], F.array_union(x["acc"]["label"], F.array(x["d"]["label"]))).otherwise(x["acc"]["label"]).alias("label"),
            F.when(x["stands"], F.greatest(x["acc"]["score"], x["d"]["score"])).otherwise(x["acc"]["score"]).alias("score")))

    return F.aggregate(ordered, start, step, lambda acc: F.struct(acc["label"].alias("label"), acc["score"].alias("score")))


def _bind(value: Column, function) -> Column:
    """``function(value)`` with ``value`` computed once for the row."""
    return F.element_at(F.transform(F.array(value), function), 1)


def scan_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the words, phrase places, labels and score of its texts.

    Null texts count as empty; without a detection the labels are empty and the
    score is 0.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    phrase = "(?i)(?<![^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F])(?:%s)(?![^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F])"
    any_phrase = phrase % "|".join(p.replace(" ", GAP) for p in PHRASES)
    words = lambda column: F.regexp_count(column, F.lit(WORD)).cast("long")
    keywords = sorted({k for _, k, *_ in signature_rules()})
    small = F.lower(value)
    # Every rule's match holds its keyword, and every phrase one of them too.
    gate = reduce(or_, [small.contains(k) for k in keywords])
    pieces = F.split(value, any_phrase, -1)
    marked = docs.withColumn("n_words", words(value)).withColumn("_gate", gate).withColumn("_pieces", F.when(
        F.col("_gate") & F.regexp_like(value, F.lit(any_phrase)), pieces))
    hits = F.regexp_extract_all(value, F.lit(any_phrase), F.lit(0))
    base = F.array(*[F.when(F.col("_pieces").isNotNull() & F.regexp_like(value, F.lit(phrase % p.replace(" ", GAP))), F.lit(label))
                     for p, label in PHRASES.items()])
    held = F.array_distinct(F.transform(F.regexp_extract_all(
        value, F.lit(rf"(?i)(?<![0-9a-z])(?:{'|'.join(keywords)})(?![0-9a-z])"), F.lit(0)), F.lower))
    found = F.when(F.col("_gate"), _bind(_bind(held, lambda k: _detections(value, k)), _standing))
    marked = (marked.withColumn("n_base", F.coalesce(F.size("_pieces") - 1, F.lit(0)).cast("long"))
              .withColumn("first_word", F.when(F.col("_pieces").isNotNull(), words(F.col("_pieces")[0])))
              .withColumn("last_word", F.when(F.col("_pieces").isNotNull(), F.col("n_words") - words(F.element_at("_pieces", -1))
                                              - words(F.element_at(hits, -1))))
              .withColumn("_base", F.array_sort(F.array_distinct(F.array_compact(base)))).withColumn("_found", found))
    every = F.array_sort(F.array_distinct(F.concat("_base", F.coalesce(F.col("_found")["label"], F.array().cast("array<string>")))))
    score = F.greatest(F.coalesce(F.col("_found")["score"], F.lit(0.0)), F.when(F.size("_base") > 0, 0.5).otherwise(0.0))
    return (marked.withColumn("base_labels", F.array_join("_base", ",")).withColumn("labels", F.array_join(every, ","))
            .withColumn("score", score).drop("_gate", "_pieces", "_base", "_found"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence notices of every document."""
    return scan_licenses(read_documents(spark, tables_dir, "doc_id", "text")).drop("text")
