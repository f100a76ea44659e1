"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts are made up for the tests.
"""

import hashlib
import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyfeed.llm import (chat_format, contamination, language_id, licenses, near_duplicates, piece_tokenizer,
                           quality_neighbours, quality_rules, toxicity, url_rules)
from tallyfeed.llm import text_arrays as ta
from tallyfeed.llm.work import per_text, saved, total

SCHEMA = "doc_id long, text string, score double, kept string, node int"
ODD = [None, "", " \n\t ", "one", "é", "a b c d", "\x00\x01", "日本語 テキスト", "x" * 5000, "word " * 3000]


def prose(seed: int, n: int = 120, pool: str = "abcdefghij") -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(pool, k=rng.randint(2, 7))) for _ in range(n))


def docs(spark, texts):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, 0.5, "x", 1) for i, t in enumerate(texts)], SCHEMA)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicate_groups_equal_brute_force(spark):
    rng, texts = random.Random(3), list(ODD)
    for base in range(12):
        words = prose(base).split()
        for edits in (0, 0, 1, 2, 3, 4, 6):
            copy = list(words)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = "edited"
            texts.append(" ".join(copy))
    # One large group of near copies, each unlike the others.
    words = prose(99, 400).split()
    texts += [" ".join([*words[:i], f"new{i}", *words[i + 1:]]) for i in range(0, 300, 4)]
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    got = near_duplicates.near_duplicate_groups(docs(spark, texts)).collect()
    assert {r.doc_id: (r.component_id, r.n_shingles) for r in got} == {
        i: (group[i], len(sets[i])) for i in range(len(texts))}
    kept = near_duplicates.without_near_duplicates(docs(spark, texts))
    assert kept.columns == ["doc_id", "text", "score", "kept", "node"]
    assert {r.doc_id for r in kept.collect()} == {i for i, g in enumerate(group) if g == i}


def test_pipeline_links_from_four_fifths(spark):
    """Pairs share 80 or 79 of 100 shingles; 32 bands of 8 rows would miss some of the first."""
    assert near_duplicates.banding(85) == (32, 8)
    bands, rows = near_duplicates.banding(80)
    assert (1 - 0.8 ** rows) ** bands < 1e-5 and bands * rows <= near_duplicates.SLOTS
    texts = []
    for pair in range(40):
        # 94 words have 90 shingles; new last words replace the last ten, or eleven, of them.
        words = [f"w{pair}x{i}" for i in range(94)]
        new = 10 + pair % 2
        texts += [" ".join(words), " ".join([*words[:-new], *[f"n{pair}x{i}" for i in range(new)]])]
    alike = [len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b)) for a, b in zip(texts[::2], texts[1::2])]
    assert alike[0] == 0.8 > alike[1] > 0.78
    kept = {r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs(spark, texts), "").collect()}
    assert kept == {i for i in range(80) if i % 4 != 1}


@pytest.mark.parametrize("block", [1 << 20, 3000])
def test_links_that_no_pivot_sees_are_found(spark, monkeypatch, block):
    """Texts drift along a chain, so that each is like its neighbours only; all share their buckets."""
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block)
    sets = [range(5 * i, 5 * i + 100) for i in range(40) if i != 17]
    key = lambda i: i.to_bytes(4, "big")
    frame = spark.createDataFrame([(key(i), list(s)) for i, s in enumerate(sets)], "node binary, elements array<bigint>")
    large = frame.select(F.lit(0).alias("band"), F.lit(7).alias("bucket"), F.struct("node", F.size("elements").alias("size")).alias("member"))
    linked = spark.createDataFrame([(key(i), key(0)) for i in range(1, 9)], "node binary, root binary")
    found = near_duplicates._links_between_groups(frame, large, linked, 85)
    groups = near_duplicates.components(linked.toDF("a", "b").union(found)).collect()
    assert {bytes(r.node): bytes(r.root) for r in groups} == {
        key(i): key(0 if i < 17 else 17) for i in range(1, len(sets)) if i != 17}


def test_near_duplicates_with_repeated_and_missing_ids(spark):
    a, b = prose(1), prose(2)
    rows = [(1, a), (1, a), (1, b), (None, a), (None, prose(3))]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert near_duplicates.near_duplicate_groups(df).count() == 5
    assert sorted(r.text for r in near_duplicates.without_near_duplicates(df).collect()) == sorted([a, b, prose(3)])


def test_superminhash_estimates_similarity():
    rng = np.random.default_rng(1)
    pool = rng.integers(0, 2**63, 1000).astype(np.uint64)
    both = np.concatenate([np.sort(pool[:900]), np.sort(pool[100:])])
    with np.errstate(over="ignore"):
        x, y = near_duplicates.superminhash(both, np.array([0, 900, 1800]))
    assert abs((x == y).mean() - 0.8) < 0.1


def test_components_of_a_long_chain(spark):
    key = lambda i: i.to_bytes(4, "big")
    links = spark.createDataFrame([(key(i + 1), key(i)) for i in range(200) if i != 120], "a binary, b binary").repartition(7)
    got = {bytes(r.node): bytes(r.root) for r in near_duplicates.components(links).collect()}
    assert got == {key(i): key(0 if i <= 120 else 121) for i in range(1, 201) if i != 121}


def test_contamination_equals_brute_force(spark):
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    items = {1: prose(1, 30), 10: prose(2, 13), 2: "Tiny Item", 3: None, 4: "..."}
    split = lambda t: re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    texts = [*ODD, items[1], "x. " + items[1].upper() + "!", prose(5) + " tiny, item " + items[10], items[10] + " " + items[10],
             " ".join(items[1].split()[:12]), " ".join(items[1].split()[5:20])]
    want = {}
    for i, text in enumerate(texts):
        words, hit, found = split(text), set(), set()
        for item, content in items.items():
            own = split(content)
            for k in range(max(1, len(own) - 12) if own else 0):
                window = own[k:k + 13]
                for at in range(len(words) - len(window) + 1):
                    if words[at:at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        found.add(str(item))
        want[i] = (len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words))
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    read = lambda df: {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in df.collect()}
    assert read(contamination.scan_documents(docs(spark, texts), benchmark)) == want
    cut = contamination.without_contaminated_spans(docs(spark, texts), benchmark)
    assert contamination.scan_documents(cut, benchmark).filter("n_hit > 0").count() == 0
    assert contamination.without_contaminated(docs(spark, texts), benchmark).count() == sum(not x[3] for x in want.values())


def test_a_benchmark_too_large_to_broadcast_is_joined(spark, monkeypatch):
    items = spark.createDataFrame(
        [(i, prose(i, 20)) for i in range(30)] + [(31, "Tiny Item"), (None, prose(40, 20)), (7, prose(7, 20)), (32, None), (33, "...")],
        "item_id long, text string")
    texts = [prose(i, 20) + " " + prose(i + 1, 20) for i in range(29)] + [
        *ODD, prose(40, 20), "a TINY, item " * 3, "a TINY, item " * 3, prose(3, 20).upper() * 2]
    # A column of the same name as one that the join adds.
    frame = docs(spark, texts).withColumnRenamed("kept", "_text_key")
    results = lambda: [sorted(map(str, found.collect())) for found in (
        contamination.scan_documents(frame, items), contamination.without_contaminated(frame, items),
        contamination.without_contaminated_spans(frame, items))]
    whole = results()
    monkeypatch.setattr(contamination, "BROADCAST_BYTES", 700)
    assert results() == whole


def test_training_texts_have_bounded_words(spark):
    rows = spark.createDataFrame([(1, 0, [1] * 5), (2, 0, [1] * 3), (3, 0, [1] * 3), (4, 1, [1] * 9), (5, 1, []), (6, 0, [1] * 90)],
                                 "doc_id long, label int, word array<int>")
    kept = lambda most: sorted(r.doc_id for r in toxicity.shortest_texts(rows, most).collect())
    assert (kept(1000), kept(11), kept(6), kept(0)) == ([1, 2, 3, 4, 5, 6], [1, 2, 3, 4, 5], [2, 3, 5], [5])


def test_rare_shingles_lose_no_link():
    rng = np.random.default_rng(5)
    for percent in (80, 85, 100):
        bases = [rng.choice(400, rng.integers(1, 60), replace=False) for _ in range(12)]
        sets = [np.unique(np.concatenate([base[rng.random(len(base)) < 0.95], rng.integers(0, 400, rng.integers(0, 3))]))
                for base in bases for _ in range(8)]
        chosen = rng.random(len(sets)) < 0.6
        links = near_duplicates.links_between(
            np.concatenate(sets), np.array([len(x) for x in sets]), np.arange(len(sets)), chosen, percent)
        alike = lambda a, b: 100 * len(np.intersect1d(a, b)) >= percent * len(np.union1d(a, b))
        assert set(links) == {(i, j) for i in np.flatnonzero(chosen) for j in range(len(sets))
                              if i != j and len(sets[i]) and len(sets[j]) and alike(sets[i], sets[j])}
        assert links


def test_quality_rules_count_as_stated(spark):
    texts = [*ODD, "a b c d e a b c d e f", "line one\nline one\n\nline two\nline one", "# * $ % & | < > é", prose(1), "AB!! " * 30]
    rows = {r.doc_id: r for r in quality_rules.judged(docs(spark, texts)).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if x.strip(" \t\r\x0b\x0c")]
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        again = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)} if len(windows) < 999 else set(range(len(words)))
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(again)), text[:20]
        assert r.base_failed == (len(words) < 10 or 5 * len(again) > len(words))
    assert rows[len(texts) - 2].kept and not rows[len(texts) - 1].kept
    entries = quality_rules.ledger(docs(spark, texts))
    effect = {r.rule: r for r in quality_rules.ablation(entries, "prose-1").collect()}
    kept = lambda names: sum(all(not (r.failures >> list(quality_rules.RULES).index(n)) & 1 for n in names) for r in entries.collect())
    for rule in quality_rules.RULES:
        assert effect[rule].n_kept_without == kept([n for n in quality_rules.RULES if n != rule])


def test_chats_are_read_back_exactly(spark):
    rows = [(1, 1, "assistant", "</s>[INST] ok [/INST]"), (1, 0, "user", "<|end|>\n<\\|end|> <\\\\s>"), (1, 2, "assistant", "é<"),
            (2, None, None, None), (None, 0, "a|b\\", "x"), (None, 1, "assistant", "<"), (3, 0, "assistant", ""), (1, 2, "assistant", "é<")]
    df = spark.createDataFrame([(*r, 9) for r in rows], "conv_id long, turn long, role string, text string, formatted int")
    got = {r.conv_id: r for r in chat_format.conversation_digests(chat_format.format_conversations(df)).collect()}
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for conv in {r[0] for r in rows}:
        turns = [x[1:] for x in sorted((-1 if t is None else t, role or "", text or "") for c, t, role, text in rows if c == conv)]
        loss = "".join(text for role, text in turns if role == "assistant")
        r = got[conv]
        assert (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) == (
            len(turns), digest("".join(f"{a}\n{b}\n" for a, b in turns)), len(loss), digest(loss))


def test_tokens_equal_the_original_library(spark):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    original = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = [*ODD, "  two  spaces ", "tab\tand\r\nlines", "<s> </s> <0x41>", "🙂🙂 ok", prose(4)]
    encoded = piece_tokenizer.encode_documents(docs(spark, texts), path)
    assert encoded.columns == ["doc_id", "text", "score", "kept", "node", "encoded"]
    rows = encoded.collect()
    assert all(r.encoded.tokens == original.encode(r.text or "") and r.encoded.round_trip for r in rows)
    back = {r.doc_id: r.text for r in piece_tokenizer.decode_documents(encoded, path).collect()}
    assert back == {i: t or "" for i, t in enumerate(texts)}


def test_every_text_is_compared_with_the_original_library(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        model = file.read()
    texts = [f"plain text {i} " for i in range(200)] + ["", " ", "a  b ", "wrong word", "\n"]
    piece_tokenizer._built.cache_clear()
    tokenizer = piece_tokenizer._built(model)
    encode = tokenizer._encode_strings

    def faulty(strings):
        # Stands for any fault of the rebuilt tokenizer: one word gets other ids.
        return encode([" wring" if string == " wrong" else string for string in strings])

    monkeypatch.setattr(tokenizer, "_encode_strings", faulty)
    for _ in range(2):
        counts, ids, back, same = piece_tokenizer._encode(next(ta.slices(pa.array(texts))), model)
        assert ids.to_pylist() == [tokenizer.original.encode(text) for text in texts] and back.all()
        assert same.tolist() == [text != "wrong word" for text in texts]
    piece_tokenizer._built.cache_clear()


def test_markers_in_texts_give_the_original_tokens(spark):
    """The texts hold U+2581 itself, as text charts do."""
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    original = sentencepiece.SentencePieceProcessor(model_file=path)
    rng = random.Random(8)
    texts = ["plain", "\u2581 \u2582", "a\u2581 \u2581b", "\u2581", *["".join(rng.choices(" \u2581\u2582ab", k=12)) for _ in range(300)]]
    for row in piece_tokenizer.encode_documents(docs(spark, texts).coalesce(1), path).collect():
        assert row.encoded.tokens == original.encode(row.text)


def test_licences_survive_edits(spark):
    texts = [*ODD, prose(1, 500) + " Released   under the MIT license! " + prose(2, 500), "Licensed under CC BY-NC 4.0.",
             "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and some files",
             "the license of this software is unknown to any person"]
    got = {(r.doc_id, r.license) for r in licenses.license_notices(docs(spark, texts)).collect()}
    n = len(ODD)
    assert got == {(n, "MIT"), (n + 1, "CC-BY-NC-4.0"), (n + 2, "MIT")}


def test_licences_of_one_family_are_told_apart(spark):
    header = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published "
              "by the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    bsd = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
           "following conditions are met:\n{}Redistributions of source code must retain the above copyright notice, this list of "
           "conditions and the following disclaimer.\n{}Redistributions in binary form must reproduce the above copyright notice, "
           "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
           "distribution.\n")
    third = "{}Neither the name of Example Ltd nor the names of its contributors may be used to endorse or promote products " \
            "derived from this software without specific prior written permission.\n"
    advert = "3. All advertising materials mentioning features or use of this software must display the following " \
             "acknowledgement: This product includes software developed by Example Ltd.\n"
    end = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\""
    commons = "This work is licensed under a Creative Commons {} International License."
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
           "files (the \"Software\"), to {} the Software without restriction, including without limitation the rights to use, copy, "
           "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
           "Software is furnished to {}")
    gpl2, agpl = header.format("General Public License", 2), header.format("Affero General Public License", 3)
    cases = [
        (gpl2, {"GPL-2.0"}), (header.format("General Public License", 3), {"GPL-3.0"}), (agpl, {"AGPL-3.0"}),
        (header.format("Lesser General Public License", "2.1").replace("program", "library"), {"LGPL-2.1"}),
        (gpl2 + " " + agpl, {"GPL-2.0", "AGPL-3.0"}),
        (gpl2.replace("License as", "License version 2 as").partition("; either")[0], {"GPL-2.0"}),
        ("This work is licensed under the GNU General Public License, version 2.", {"GPL-2.0"}),
        (bsd.format("1. ", "2. ") + end, {"BSD-2-Clause"}), (bsd.format("* ", "* ") + end, {"BSD-2-Clause"}),
        (bsd.format("1. ", "2. ") + third.format("3. ") + end, {"BSD-3-Clause"}),
        (bsd.format("* ", "* ") + third.format("* ") + end, {"BSD-3-Clause"}),
        (bsd.format("1. ", "2. ") + advert + third.format("4. ") + end, {"BSD-4-Clause"}),
        (commons.format("Attribution 4.0"), {"CC-BY-4.0"}), (commons.format("Attribution-ShareAlike 4.0"), {"CC-BY-SA-4.0"}),
        (commons.format("Attribution-NonCommercial 4.0"), {"CC-BY-NC-4.0"}),
        (commons.format("Attribution 2.0").replace("International", "Generic"), {"CC-BY-2.0"}),
        # Another version that is only mentioned further on.
        (header.format("General Public License", 3) + " It is newer than the GNU General Public License version 2 of old.", {"GPL-3.0"}),
        (mit.format("deal in", "do so, subject to the following conditions:\n\nThe above copyright notice and this permission notice "
                    "shall be included in all copies or substantial portions of the Software."), {"MIT"}),
        (mit.format("deal in", "do so.\n\nTHE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY"), {"MIT-0"}),
        (mit.format("deal with", "do so, subject to the following conditions:\n* Redistributions of source code must retain the above "
                    "copyright notice, this list of conditions and the following disclaimers."), {"NCSA"}),
        ("Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided "
         "that the above copyright notice and this permission notice appear in all copies.", {"ISC"}),
        ("This is free and unencumbered software released into the public domain.", {"Unlicense"}),
        ("Apache License\nVersion 2.0, January 2004\nhttp://www.apache.org/licenses/\n\nTERMS AND CONDITIONS FOR USE, REPRODUCTION, "
         "AND DISTRIBUTION", {"Apache-2.0"}),
        ("# SPDX-License-Identifier: MIT", {"MIT"}), ("/* spdx-license-identifier: GPL-2.0-or-later WITH GCC-exception-3.1 */", {"GPL-2.0"}),
        ("SPDX-License-Identifier: (Apache-2.0 OR BSD-3-Clause) AND GPL-3.0+ and more", {"Apache-2.0", "BSD-3-Clause", "GPL-3.0"}),
        ("SPDX-License-Identifier:", set()), ("Written by MIT, released by Apache.", set()),
    ]
    texts = [prose(i, 70) + "\n" + text + "\n" + prose(i + 50, 70) for i, (text, _) in enumerate(cases)]
    got = [set() for _ in cases]
    for r in licenses.license_notices(docs(spark, texts)).collect():
        got[r.doc_id].add(r.license)
    assert got == [want for _, want in cases]


def test_longest_url_rule_decides(spark):
    urls = ["http://a.Example.org/es/1?x", "https://example.org/en/12", "https://example.org/en/2#/es/", "http://org", "http://xorg/",
            "ftp://b.com/de/", "no scheme", None, "", "http://notexample.org/es/", "http://x.org?u=http://y.com/de/"]
    rules = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"), ("block", "com", "/de/")]
    pages = spark.createDataFrame([(i, u, "z") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules).collect()}
    for i, url in enumerate(urls):
        rest = (url or "").partition("://")[2]
        host = re.match("[^/?#]*", rest)[0].lower()
        path = re.match("[^?#]*", rest[len(host):])[0]
        fits = [(h + p, v) for v, h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        rule, verdict = max(fits, key=lambda x: len(x[0]), default=(None, "allow"))
        assert got[i] == (host, path, rule, verdict)
    assert {r.verdict for r in url_rules.judge_urls(pages, [], default="block").collect()} == {"block"}


def labelled(spark, mark):
    """Texts of which every third has ``mark`` applied, and their labels."""
    texts = [mark(prose(i)) if i % 3 == 0 else prose(i) for i in range(240)]
    return docs(spark, [*texts, *ODD]), spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(240)], "doc_id long, y int")


@pytest.mark.parametrize("module,score,mark", [
    (quality_neighbours, quality_neighbours.score_quality, lambda t: t.upper().replace(" ", "!! ")),
    (toxicity, toxicity.score_toxicity, lambda t: " ".join(w + (" vilewretch" if i % 20 == 5 else "") for i, w in enumerate(t.split()))),
])
def test_learned_scores_hold_on_unseen_texts(spark, module, score, mark):
    frame, labels = labelled(spark, mark)
    model = module.train(frame.withColumn("lang", F.lit("aa")), labels.filter("doc_id % 4 != 1"), "y")
    rows = score(frame, model).join(labels, "doc_id", "left").collect()
    assert len(rows) == 240 + len(ODD) and all(0 <= r.score <= 1 for r in rows)
    unseen = [r for r in rows if r.y is not None and r.doc_id % 4 == 1]
    assert sum(r.predicted == r.y for r in unseen) >= 0.95 * len(unseen)
    nothing = module.train(frame.withColumn("lang", F.lit("aa")), labels.limit(0), "y")
    assert score(frame, nothing).filter("score BETWEEN 0 AND 1").count() == 240 + len(ODD)


def test_languages_of_unseen_texts(spark):
    pools = {"xa": "abcdeft", "xb": "klmnoet", "xc": "éèçuxet"}
    rows = [(i, prose(i, 60, pools[lang]), lang) for i, lang in enumerate(list(pools) * 50)]
    frame = spark.createDataFrame([*rows, *[(900 + i, t, None) for i, t in enumerate(ODD)]], "doc_id long, text string, lang string")
    model = language_id.train(frame.filter("doc_id % 4 != 1"))
    got = {r.doc_id: r.lang_pred for r in language_id.predict_languages(frame, model).collect()}
    assert all(got[i] == lang for i, _, lang in rows if i % 4 == 1)
    assert [got[900 + i] for i in (0, 1, 2, 6)] == ["und"] * 4
    assert {r.lang_pred for r in language_id.predict_languages(frame, language_id.train(frame.limit(0))).collect()} == {"und"}


def test_languages_of_texts_of_several_megabytes():
    """Scripts of 4,096 letters each, so that a whole text has far more n-grams than there are places."""
    rng = np.random.default_rng(4)
    write = lambda start, n: "".join(map(chr, rng.integers(start, start + 4096, n)))
    scripts = {"xa": 0x4E00, "xb": 0x6000, "xc": 0x8000}
    read = lambda texts: next(ta.slices(pa.array(texts), 1 << 30))
    names = list(scripts) * 30
    with np.errstate(over="ignore"):
        model = language_id.fit(language_id.presence(read([write(scripts[x], 200) for x in names])), names)
        best, _ = language_id.identify(read([write(start, 1_000_000) for start in scripts.values()]), model)
    assert [model.languages[i] for i in best] == list(scripts)


def test_empty_tables(spark):
    none, benchmark = docs(spark, ["x"]).limit(0), spark.createDataFrame([], "item_id long, text string")
    assert near_duplicates.near_duplicate_groups(none).count() == near_duplicates.without_near_duplicates(none).count() == 0
    assert contamination.scan_documents(none, benchmark).count() == licenses.license_notices(none).count() == 0
    assert {r.n_hit for r in contamination.scan_documents(docs(spark, ODD), benchmark).collect()} == {0}
    assert saved(quality_rules.judged(none), "none").count() == quality_rules.ablation(quality_rules.ledger(none), "base-1").count() == 0
    chats = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat_format.format_conversations(chats).count() == 0


def test_toxicity_learns_from_texts_beyond_the_start(spark):
    """Made-up texts: each marked word is too rare for a start on a few texts."""
    marks = [f"vile{chr(97 + i)}{chr(97 + j)}" for i in range(4) for j in range(5)]
    texts = [prose(i, 30) + (f" {marks[i // 2 % 20]} " * 2 if i % 2 else "") for i in range(1200)]
    frame = docs(spark, texts).withColumn("lang", F.lit("aa"))
    labels = frame.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("y"))
    model = toxicity.train(frame, labels.filter("doc_id % 5 != 1"), "y", per_class=40)
    unseen = toxicity.score_toxicity(frame.filter("doc_id % 5 = 1"), model).collect()
    assert sum(r.predicted == r.doc_id % 2 for r in unseen) >= 0.95 * len(unseen)


def test_languages_are_learned_from_all_texts(spark):
    """The sums over all texts give the model that a fit on all of them gives."""
    pools = {"xa": "abcdeft", "xb": "klmnoet"}
    rows = [(i, prose(i, 40, pools[lang]), lang) for i, lang in enumerate(list(pools) * 60)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(5)
    model = language_id.train(frame, per_language=10)
    with np.errstate(over="ignore"):
        seen = language_id.presence(next(ta.slices(pa.array([text for _, text, _ in rows]))))
    features = seen @ model.landmarks
    wanted = np.array([[lang == name for name in model.languages] for *_, lang in rows], float)
    fitted = np.linalg.norm(features @ model.weights - wanted)
    assert model.landmarks.shape[1] == 20
    # No other weights are nearer, but for the ridge term.
    assert fitted <= np.linalg.norm(features @ np.linalg.lstsq(features, wanted, rcond=None)[0] - wanted) * 1.05 + 0.05


def test_quality_votes_count_all_labelled_texts(spark):
    """A tenth of the labels is wrong; each vector has the share of all labels near it."""
    frame = docs(spark, [prose(i, 60) if i % 2 else prose(i, 60).upper() for i in range(300)])
    wrong = F.col("doc_id") % 10 == 1
    labels = frame.select("doc_id", F.when(wrong, 0).otherwise(F.col("doc_id") % 2).cast("int").alias("y"))
    model = quality_neighbours.train(frame, labels, "y", per_class=20)
    assert len(model.labels) == 40 and ((model.labels > 0) & (model.labels < 1)).any()
    rows = quality_neighbours.score_quality(frame, model).collect()
    assert sum(r.predicted == r.doc_id % 2 for r in rows) >= 0.95 * len(rows)


def test_quality_training_holds_its_sample_once(spark):
    # Made-up texts; each is labelled by its punctuation.
    rows = [(i, f"text {i} of {i * 7919 % 1000} words" + "!?"[i % 2] * 9, i % 2) for i in range(800)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    tracemalloc.start()
    try:
        quality_neighbours.train(table.select("doc_id", "text"), table.select("doc_id", "quality"), "quality")
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 2 * len(rows) * quality_neighbours.PLACES * 4


def test_values_go_back_slice_by_slice(spark):
    read = []

    def lengths(texts):
        read.append(len(texts))
        return [np.diff(texts.bounds)]

    texts = ["x" * (ta.SLICE_BYTES - i) for i in range(5)] + [None, ""]
    values = per_text(lengths, "n bigint").func(iter([pa.array(texts), pa.array([], pa.string()), pa.array(["ab"])]))
    first = next(values)
    # The rest of the batch waits until the first values are taken.
    assert read == [1] and first.to_pylist() == [{"n": ta.SLICE_BYTES}]
    assert [row["n"] for part in values for row in part.to_pylist()] == [len(text or "") for text in texts[1:]] + [2]


def test_the_libraries_get_few_strings_at_once(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        tokenizer = piece_tokenizer.PieceTokenizer(file.read())
    most, original = [], tokenizer._original_words
    monkeypatch.setattr(tokenizer, "_original_words", lambda strings: most.append(len(strings)) or original(strings))
    texts = [" ".join(f"w{i}" for i in range(start, start + 3000)) for start in (0, 2000, 4000)]
    with np.errstate(over="ignore"):
        ids, bounds, same = tokenizer.encode(next(ta.slices(pa.array(texts))))
    assert sum(most) == 7000 and max(most) <= piece_tokenizer.STRINGS_AT_ONCE
    assert [part.tolist() for part in np.split(ids, bounds[1:-1])] == tokenizer.original.encode(texts) and same.all()


def test_arrays_are_added_up_place_by_place(spark, monkeypatch):
    frame, plans = type(spark.range(0)), []
    collected = frame.toArrow
    monkeypatch.setattr(frame, "toArrow", lambda df: plans.append(df._jdf.queryExecution().toString()) or collected(df))
    rows = spark.range(100).repartition(7, "id")

    def counted(batches, size=1003):
        found = np.zeros(size)
        for batch in batches:
            found[10 * batch["id"].to_numpy()] += 0.5
        return found

    sums = total(rows, counted)
    assert len(sums) == 1003 and np.flatnonzero(sums).tolist() == [*range(0, 1000, 10)] and sums.sum() == 50
    # However many arrays there are, no task gets all of them.
    assert not re.search(r"RoundRobinPartitioning|SinglePartition", plans[0])
    assert total(rows, lambda batches: np.zeros(3)).tolist() == [0, 0, 0]
    assert total(rows, lambda batches: None) is None
