"""Url rules, fingerprints, languages, licences, quality and web archives on small made-up rows."""

from __future__ import annotations

import gzip
import hashlib
import random

from pyspark.sql import functions as F

from holdfast.llm.fingerprints import changed_sections, compare_edited, likeness, passages, with_fingerprint
from holdfast.llm.language import identify_languages
from holdfast.llm.licences import TEMPLATES, TemplateScanner, scan_licences
from holdfast.llm.quality import fit_quality, quality_score
from holdfast.llm.url_rules import judge_urls, page_links
from holdfast.llm.warc import archive_pages, gzip_members, payload_digest, read_record, record_member


def test_url_rules_and_aliases(spark):
    rules = spark.createDataFrame([("bad.org", "/", "block"), ("bad.org", "/ok/", "allow"), ("org", "/x", "block")],
                                  "host string, path string, action string")
    link = '<link href="{}" rel="canonical">'
    pages = [(1, "http://WWW.bad.org/a?q#f", None), (2, "http://bad.org/ok/1", ""), (3, "http://bad.org", "x"),
             (4, None, None), (5, "no scheme", ""), (6, "http://notbad.org/y", ""), (7, "http://a.org/x1", ""),
             (8, "http://alias.com/1#top", link.format("https://bad.org/z")),
             (9, "http://far.com/1", '<meta http-equiv="refresh" content="0; url=//alias.com/1">'),
             (10, "http://both.com/1", link.format("http://bad.org/ok/2") + '<META http-equiv=refresh content="0;URL=http://bad.org/q">'),
             (11, "http://bad.org/w", link.format("/ok/3")), (12, "http://far.com/1", None),
             (13, "http://bare.com", None), (14, "http://bare.com/", link.format("http://bad.org")), (15, "http://bare.com?q", None)]
    found = {r.id: r for r in judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()}
    assert (found[1].host, found[1].path, found[1].rule) == ("www.bad.org", "/a", "bad.org/")
    assert [found[i].verdict for i in range(1, 16)] == [
        "block", "allow", "block", "allow", "allow", "allow", "block", "block", "block", "allow", "block", "block",
        "block", "block", "allow"]  # a bare host is its root page
    assert (found[4].host, found[5].path, found[8].rule) == ("", "", None)
    assert judge_urls(spark.createDataFrame([], "page_id long, url string, html string"), rules).count() == 0


def test_relative_and_escaped_link_targets(spark):
    cases = [("http://h/d/p", "page.html", "h/d/page.html"), ("http://h/d/e/p?q", "../x", "h/d/x"), ("http://h/d/p?q=1", "?id=2", "h/d/p?id=2"),
             ("http://h", "x", "h/x"), ("http://h/p", "https://H/p?a=1&amp;b=2", "h/p?a=1&b=2"), ("http://h/d/p", "./", "h/d/"),
             ("http://h/d/p", "../../../x?u=http://o/../y", "h/x?u=http://o/../y"), ("http://h/p", "//o/a/./b/..", "o/a/"),
             ("http://h/p?q", "#top", None), ("http://h/p", "mailto:a", None)]
    for url, target, address in cases:
        page = spark.createDataFrame([(url, f'<link rel="canonical" href="{target}">')], "url string, html string")
        assert [r.b for r in page_links(page).collect()] == [address] * (address is not None), target


def test_fingerprints_of_edited_texts(spark):
    texts = {5: "One. Two, three.\nFour é 😀. Five. Six.", 3: "", 9: None, 7: "One. Two, three.\nFour é 😀. Five. Six.", 1: "x" * 50}
    found = {r.id: r for r in compare_edited(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    order = sorted(texts, reverse=True)
    for i, key in enumerate(order):
        text, after = texts[key] or "", texts[order[(i + 1) % len(order)]] or ""
        third = len(text) // 3
        edited = text[:len(text) - third] + after[:third]
        assert found[key].n_chars == len(text)
        assert found[key].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (found[key].near_edited == 1) == (edited == text)
    assert found[5].fingerprint == found[7].fingerprint != found[1].fingerprint
    assert found[7].near_next == 1 and found[3].fingerprint == found[9].fingerprint
    assert compare_edited(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_an_edit_changes_few_sections(spark):
    lines = [f"line {i}\n" for i in range(400)]
    rows = spark.createDataFrame([("".join(lines), "".join(lines[:200] + ["new\n"] + lines[200:]))], "a string, b string")
    prints = with_fingerprint(with_fingerprint(rows, "a", "x"), "b", "y")
    changed = prints.select(changed_sections(F.col("x"), F.col("y"))).first()[0]
    assert 1 <= len(changed) <= 2


def test_unpunctuated_texts_have_several_passages(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abdefghilmnoprstu") for _ in range(rng.randint(2, 8)))
    texts = [" ".join(word() for _ in range(200)) for _ in range(3)]
    texts += ["".join(chr(rng.randint(low, high)) for _ in range(900)) for low, high in ((0x4e00, 0x9fff), (0x0e01, 0x0e2e))]
    texts += ["x" * 2000, texts[0][:100]]
    rows = spark.createDataFrame([(i, t, t[:len(t) * 2 // 3] + "x y " * (len(t) // 12), f"{t[:7]}new {t[7:]}")
                                  for i, t in enumerate(texts)], "id int, text string, cut string, moved string")
    for name in ("text", "cut", "moved"):
        rows = with_fingerprint(rows, name, f"{name}_print")
    found = rows.select("text", F.array_join(passages("text"), "").alias("joined"),
                        likeness(F.col("text_print"), F.col("cut_print")).alias("cut"),
                        likeness(F.col("text_print"), F.col("moved_print")).alias("moved")).orderBy("id").collect()
    assert all(r.joined == r.text for r in found)
    assert min(r.cut for r in found[:5]) > 0.6 and min(r.cut for r in found) > 0
    assert min(r.moved for r in found[:5]) > 0.6


def test_languages_from_fused_evidence(spark):
    rng = random.Random(1)
    words = {"en": "the of and thing with that from".split(), "de": "der und nicht schon auch über ein".split()}
    rows = [(i, " ".join(rng.choice(words[lang]) for _ in range(40)), lang if i % 9 else None, f"a.{lang}", 1)
            for i in range(120) for lang in [("en", "de")[i % 2]]]
    rows += [(200, "ok", "de-AT", "b.de", 1), (201, None, "en", None, 1), (202, " \n", None, "a.en", 1), (203, "漢字" * 200, None, "a.en", 1)]
    found = {r.id: r for r in identify_languages(
        spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, id int")).collect()}
    assert all(found[i].language == ("en", "de")[i % 2] and found[i].accepted for i in range(120))
    assert found[200].language == "de"
    assert not any(found[i].accepted for i in (201, 202, 203))
    assert identify_languages(spark.createDataFrame([], "doc_id long, text string, lang string, source string")).count() == 0


def test_rare_languages_have_a_model(spark):
    rng = random.Random(6)
    words = {"en": "the of and thing with that from".split(), "fi": "joka hän mutta niin kuin ovat myös".split()}
    rows = [(i, " ".join(rng.choice(words[lang]) for _ in range(40)), lang, "a")
            for i in range(3000) for lang in ["fi" if i % 250 == 7 else "en"]]
    found = identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), rows=50)
    assert {r.id for r in found.where("language = 'fi' AND accepted").collect()} == {r[0] for r in rows if r[2] == "fi"}


def test_few_texts_and_junk_declarations(spark):
    rng = random.Random(7)
    words = {"en": "the of and thing with that from".split(), "fi": "joka hän mutta niin kuin ovat myös".split()}
    text = lambda lang: " ".join(rng.choice(words[lang]) for _ in range(40))
    rows = [(i, text("en"), "en" if i % 3 else f"junk{chr(97 + i % 26)}", "busy" if i % 2 else f"h{i}.org") for i in range(2000)]
    rows += [(5000 + i, text("fi"), "fi-FI", "busy") for i in range(2)]
    found = identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert len(found) == len(rows) and all(r.accepted and r.language == ("fi" if r.id >= 5000 else "en") for r in found)


def test_licence_notices(spark):
    rows = [(i, f"Some words before. {notice.upper()}! The end of it.") for i, (_, notice) in enumerate(TEMPLATES)]
    rows += [(1000, None), (1001, ""), (1002, "the license of the software and the terms"), (1003, "a " * 50_000 + TEMPLATES[0][1])]
    found = {r.id: r.found for r in scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [[x.licence for x in found[i]] for i in range(len(TEMPLATES))] == [[name] for name, _ in TEMPLATES]
    assert found[0][0].start == 3 and found[1003][0].start == 50_000
    assert found[1000] == found[1001] == found[1002] == []


def test_shortened_licence_notices(spark):
    permission = next(t for name, t in TEMPLATES if name == "MIT" and t.startswith("Permission"))
    rows = [(1, "Released under the MIT License."), (2, permission.split(" and associated")[0]),
            (3, "Licensed to you under the MIT License."), (4, "under the License"),
            (5, "Licensed under the MIT License. Released under the MIT License.")]
    found = {r.id: r.found for r in scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [[x.licence for x in found[i]] for i in range(1, 6)] == [["MIT"], ["MIT"], ["MIT"], [], ["MIT", "MIT"]]
    assert [(x.start, x.words, round(x.dice, 2)) for x in found[1]] == [(1, 4, 0.86)]
    assert round(found[2][0].dice, 2) == 0.88


def test_whole_licences_and_headers():
    scan = lambda text: [x[0] for x in TemplateScanner(TEMPLATES, 0.8)(text.encode())]
    whole = {name: text for name, text in sorted(TEMPLATES, key=lambda t: len(t[1]))}
    for name in ("BSD-2-Clause", "BSD-3-Clause", "MIT", "ISC"):
        assert len(whole[name]) > 600
        owned = whole[name].replace("COPYRIGHT HOLDERS AND CONTRIBUTORS", "REGENTS").replace("2. ", "* ").replace("1. ", "* ")
        assert scan(f"Copyright (c) 2020 A. Holder. All rights reserved. {owned}") == [name]
    header = ("This file is part of Thing. Thing is free software: you can redistribute it and/or modify it under the terms of "
              "the GNU {}General Public License as published by the Free Software Foundation, {} version {} of the License, or "
              "(at your option) any later version.")
    for name, kind, version in (("GPL-3.0", "", "3"), ("GPL-2.0", "", "2"), ("LGPL-3.0", "Lesser ", "3"),
                                ("LGPL-2.1", "Lesser ", "2.1"), ("AGPL-3.0", "Affero ", "3")):
        assert scan(header.format(kind, "either", version)) == [name]
    assert scan("Licensed under the GNU General Public License.") == ["GPL-1.0-or-later"]


def test_notices_that_differ_in_one_word():
    scan = TemplateScanner(TEMPLATES, 0.8)
    for text, licence in (
            ("Creative Commons Attribution-NonCommercial 4.0 International License", "CC-BY-NC-4.0"),
            ("a Creative Commons Attribution-ShareAlike 4.0 International License", "CC-BY-SA-4.0"),
            ("Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License", "CC-BY-NC-ND-4.0"),
            ("Creative Commons Attribution 3.0 Unported License", "CC-BY-3.0"), ("Licensed under CC BY-NC 4.0", "CC-BY-NC-4.0"),
            ("GNU General Public License v3", "GPL-3.0"), ("Licensed under the GNU General Public License version 2", "GPL-2.0"),
            ("Licensed under the GNU General Public License", "GPL-1.0-or-later"), ("GNU Lesser General Public License v2.1", "LGPL-2.1"),
            ("Licensed under the Apache License, Version 1.1", "Apache-1.1"), ("Licensed under the Apache License 2.0", "Apache-2.0"),
            ("Apache License, Version 2.0", "Apache-2.0"), ("SPDX-License-Identifier: MIT", "MIT"), ("BSD 3-Clause License", "BSD-3-Clause"),
            ("SPDX-License-Identifier: GPL-2.0-only", "GPL-2.0"), ("SPDX-License-Identifier: Other", None),
            ("This is free and unencumbered software released into the public domain.", "Unlicense")):
        found = scan(f"Some words before. {text}. And after it.".encode())
        assert [name for name, *_ in found] == [licence] * (licence is not None), (text, found)


def test_quality_on_held_out_texts(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    rows = [(i, " ".join(word() + ("!!" if i % 4 == 0 and rng.random() < 0.5 else "") for _ in range(60)), int(i % 4 > 0))
            for i in range(600)]
    docs = spark.createDataFrame(rows + [(900, None, 1), (901, "", None)], "id long, text string, label int")
    weights = fit_quality(docs.select("id", "text"), docs.where("id < 400").select("id", "label"))
    scored = docs.withColumn("score", quality_score(docs, weights, F.col("text"))).collect()
    held_out = [r for r in scored if 400 <= r.id < 600]
    assert sum((r.score >= 0.5) == r.label for r in held_out) >= 195
    assert all(0 <= r.score <= 1 for r in scored)
    assert not fit_quality(docs.select("id", "text"), docs.where("id < 0").select("id", "label")).any()


def test_archives_give_back_every_page(spark):
    rows = [(1, "http://a/1", "same"), (2, "http://a/2", "same"), (3, None, "é\r\n\r\nx"), (4, "u\nv", None), (5, "w", ""), (None, "z", "same")]
    found = archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    by_id = {r.record_id: r for r in found}
    assert len(found) == 6 and all(r.intact for r in found)
    for key, _, html in rows[:5]:
        r = by_id[f"<urn:page:{key}>"]
        assert (r.payload_bytes, r.payload_digest) == (len((html or "").encode()), payload_digest((html or "").encode()))
    assert {r.record_id: r.refers_to for r in found if r.record_type == "revisit"} == {
        "<urn:page:1>": "<urn:page:2>", "<urn:page:4>": "<urn:page:5>"}


def test_reader_reports_damage():
    good = record_member(1, "u", b"payload", None)
    large = record_member(2, "u", bytes(17_000_000), None)  # followed by an empty member
    archive = good + large + good[:-9]  # deliberately cut short for the test
    contents = list(gzip_members(archive))
    assert [c is None for c in contents] == [False, False, True] and large[-1] == 0
    assert read_record(contents[1])["payload"] == bytes(17_000_000)
    changed = gzip.decompress(good).replace(b"payload\r\n\r\n", b"pay1oad\r\n\r\n")  # deliberately corrupted for the test
    assert read_record(contents[0])["intact"] and not read_record(changed)["intact"]
