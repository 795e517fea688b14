"""Text operators against brute-force readings, on small made-up documents with odd rows."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerflow.llm import decontaminate, jaccard_join, jobs, license_scan, packing, personal_data, quality, repeated_text

KINDS = "doc_id long, text string, repeats int, n_chars long"


def _made_up_documents(seed: int = 7) -> list[tuple]:
    """Invented texts: copies, near copies, shared passages, repeated words, nulls and empty texts."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 7))) for _ in range(300)]
    base = [[rng.choice(words) for _ in range(rng.choice([3, 8, 40, 120]))] for _ in range(25)]
    texts = [" ".join(x) for x in base]
    for x in base[:12]:
        near = list(x)
        near[rng.randrange(len(near))] = "changed"
        texts += [" ".join(near), " ".join(x).upper(), " ".join(x[: len(x) // 2] + rng.choices(words, k=30))]
    texts += [None, "", " \n\t", "x", "again " * 90, "a" * 130, "a" * 200, "ab\x00" * 40]
    rng.shuffle(texts)
    return [(i, text, 1, len(text or "")) for i, text in enumerate(texts)] + [(None, texts[0], 1, None)]


@pytest.fixture(scope="module")
def rows():
    return _made_up_documents()


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, KINDS).repartition(3)


def test_repeats_are_strings_of_earlier_documents(documents, rows):
    found = {r["doc_id"]: r["repeats"] for r in repeated_text.find_repeats(documents).collect()}
    seen: set[bytes] = set()
    for doc_id, text, *_ in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        data = (text or "").encode()
        covered, own = bytearray(len(data)), [data[i : i + 50] for i in range(len(data) - 49)]
        for i, part in enumerate(own):
            if part in seen:
                covered[i : i + 50] = b"\1" * 50
        seen.update(own)
        runs = [m.span() for m in re.finditer(b"\1+", bytes(covered))]
        assert [tuple(r) for r in found[doc_id]] == runs, doc_id


def test_near_duplicates_are_reached_by_exact_links(documents, rows):
    found = {r["doc_id"]: r for r in jaccard_join.near_duplicates(documents).collect()}
    sets = {}
    for doc_id, text, *_ in rows:
        words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    ids = [i for i in sets if i is not None]
    group = {i: i for i in ids}
    for _ in ids:
        for i in ids:
            for j in ids:
                if group[i] > group[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) and sets[i]:
                    group[i] = group[j]
        break_early = all(
            group[i] == group[j] or not sets[i] or 100 * len(sets[i] & sets[j]) < 80 * len(sets[i] | sets[j])
            for i in ids for j in ids
        )
        if break_early:
            break
    assert {i: (found[i]["n_shingles"], found[i]["component_id"]) for i in ids} == {i: (len(sets[i]), group[i]) for i in ids}
    assert found[None]["component_id"] is None


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    one, two, three = (" ".join(f"{name}{i}" for i in range(40)) for name in "abc")
    rows = [(5, one), (5, one), (7, one + " more"), (None, one), (None, two), (None, two), (8, three), (8, "other text under this id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(5, one), (None, two), (8, three), (8, rows[-1][1])], key=str)


def test_benchmark_passages_are_found_and_cut(spark, documents):
    item = "one two three four five six seven eight nine ten eleven twelve"
    items = spark.createDataFrame([(1, item), (2, "tiny item"), (3, None), (None, item), (4, "")], "item_id int, text string")
    rows = [(1, f"Before it. {item.title()}! After it, much more text follows to the end of this page."), (2, item), (3, "a tiny-item b c d e"), (4, None), (5, "clean")]
    texts = spark.createDataFrame(rows, "doc_id int, text string")
    for block_chars in (10**6, 40):
        found = {r["doc_id"]: r["found"] for r in decontaminate.find_benchmark_hits(texts, items, "found", block_chars=block_chars).collect()}
        assert [tuple(h) for h in found[1]["hits"]] == [(2, 14)] and found[1]["items"] == ["1"]
        assert [tuple(h) for h in found[3]["hits"]] == [(1, 3)] and found[3]["items"] == ["2"]
        assert found[4]["n_words"] == 0 and not found[5]["hits"]
    kept = {r["doc_id"]: r["text"] for r in decontaminate.remove_benchmark_passages(texts, items).collect()}
    assert set(kept) == {1, 3, 4, 5} and item[:7] not in kept[1].lower() and kept[5] == "clean"
    assert decontaminate.remove_benchmark_passages(documents, items.where("item_id > 9")).count() == documents.count()


def test_columns_of_any_name_survive(spark):
    names = ["row_number", "row_id", "text_check", "benchmark_passages", "personal_data", "group", "component_id", "found1"]
    text = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame(
        [(1, text, *names), (2, text, *names)], ", ".join(["doc_id long", "text string", *(f"{n} string" for n in names)])
    )
    items = spark.createDataFrame([(1, "nothing of this"), (2, "is in there")], "item_id int, text string")
    results = [
        corpus_pipeline.drop_near_duplicates(spark, docs, ""),
        repeated_text.find_repeats(docs).drop("repeats"),
        decontaminate.find_benchmark_hits(docs, items, "found", block_chars=12).drop("found"),
        decontaminate.remove_benchmark_passages(docs, items),
        personal_data.mask_personal_data(docs),
    ]
    for number, result in enumerate(results):
        assert [tuple(row) for row in result.orderBy("doc_id").collect()] == [(i, text, *names) for i in ((1,) if not number else (1, 2))]


def test_licence_notices(spark):
    rows = [(1, "Text. This work is licensed under the GNU General Public License, version 3. More."), (2, "Released UNDER the MIT-License"), (3, None), (4, "a licence to read")]
    found = {r["doc_id"]: r["licence"] for r in license_scan.scan_licences(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert [s["label"] for s in found[1]["spans"]] == ["gpl-3"] and not found[1]["phrases"]
    assert [tuple(p) for p in found[2]["phrases"]] == [(1, "mit")]
    assert found[3]["n_words"] == 0 and found[4]["score"] < 0.5


def test_a_short_notice_is_found_alone_and_inside_longer_matches():
    matcher = license_scan.LicenceMatcher()
    for text in ("All rights reserved.", "Shop (c) 2020. All rights reserved. No animals.", "all rights reserved no part of this is"):
        found = matcher.scan(license_scan.words_of(text))
        assert {s["label"] for s in found["spans"]} == {"all-rights-reserved"} and found["score"] == 1.0, text


def test_neighbouring_licences_are_told_apart():
    matcher = license_scan.LicenceMatcher()
    grant = "You can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation."
    notices = {
        "licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License": ["cc-by-nd"],
        "licensed under a Creative Commons Attribution 4.0 International License": ["cc-by"],
        "licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License": ["cc-by-nc-sa"],
        "Licensed under CC BY-NC 4.0": ["cc-by-nc"],
        "This work is licensed under the GNU General Public License, version 2. All rights reserved.": ["gpl-2", "all-rights-reserved"],
        "This work is licensed under the GNU General Public License.": ["gpl"],
        grant.format(""): ["gpl"],
        grant.format("Lesser "): ["lgpl"],
        grant.format("Affero "): ["agpl"],
    }
    for text, labels in notices.items():
        assert [s["label"] for s in matcher.scan(license_scan.words_of(text))["spans"]] == labels, text


def test_fixed_phrases_keep_their_labels_beside_closer_ones(spark, tmp_path):
    rows = [(1, "Licensed under CC BY-NC-SA 4.0"), (2, "Licensed under CC BY-NC 4.0"), (3, "see cc by nc")]
    spark.createDataFrame(rows, "doc_id int, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: (r["base_labels"], r["labels"]) for r in jobs.licence_notices(spark, str(tmp_path)).collect()}
    assert found == {1: ("cc-by-nc", "cc-by-nc,cc-by-nc-sa"), 2: ("cc-by-nc", "cc-by-nc"), 3: ("cc-by-nc", "cc-by-nc")}


def test_fixed_patterns_match_plain_regular_expressions():
    rng = random.Random(5)
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    for _ in range(5000):
        text = "".join(rng.choice("a.@+1240 -(5%b") for _ in range(rng.randint(1, 60)))
        expected = []
        for order, (kind, pattern) in enumerate(patterns.items()):
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m[0])
                valid = {
                    "email": True,
                    "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                    "card": 14 <= len(digits) <= 19 and personal_data.luhn(digits),
                    "phone": 10 <= len(digits) <= 15,
                }[kind]
                if valid:
                    expected.append((m.start(), order, m.end(), kind))
        assert personal_data.find_fixed(text) == [(a, b, k) for a, _, b, k in sorted(expected)], text


def test_personal_data_is_masked(spark):
    secret = "f3ef4d6b2755a36d7d9c25bd72c4d5f6"  # made up for the test
    rows = [(i, f'write to a{i}@b.org, token = "{secret[i % 9:]}{secret[: i % 9]}" ok') for i in range(30)] + [(99, None), (98, "clean text")]
    masked = {r["doc_id"]: r["text"] for r in personal_data.mask_personal_data(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert masked[3] == 'write to [EMAIL], token = "[SECRET]" ok'
    assert masked[99] is None and masked[98] == "clean text" and len(masked) == 32


def test_packing_places_every_token_once(documents, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack_documents(documents.where("doc_id IS NOT NULL"), path, window=256, piece=64, group_pieces=50).collect()
    windows: dict[int, int] = {}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == windows.get(p["sequence_id"], 0)
        windows[p["sequence_id"]] = p["offset"] + p["length"]
    assert max(windows.values()) <= 256
    encoder = packing.Encoder(path)
    for doc_id, text, *_ in rows[:-1]:
        own = sorted((p["start"], p["length"], p["doc_tokens"]) for p in pieces if p["doc_id"] == doc_id)
        expected = encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
        assert own[0][0] == 0 and all(a + n == b for (a, n, _), (b, _, _) in zip(own, own[1:]))
        assert sum(n for _, n, _ in own) == own[0][2] == len(expected) + 1
        assert encoder.encode(text) == b"".join(i.to_bytes(4, "little") for i in expected)


def test_empty_tables(spark, documents):
    none = documents.where(F.lit(False))
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert repeated_text.find_repeats(none).count() == 0
    assert jaccard_join.near_duplicates(none).count() == 0
    assert packing.pack_documents(none, path).count() == 0
    assert personal_data.find_personal_data(none).count() == 0


def test_secrets_of_any_length_are_found(spark):
    # Made-up tokens, the longest far beyond any usual key.
    rng = random.Random(8)
    tokens = ["".join(rng.choice("abcdefghijkmnpqrstuvwxyzABCDEFGH0123456789") for _ in range(n)) + "7" for n in (60, 600, 6000)]
    rows = [(n, f"my secret api_key = {token} so keep it") for n, token in enumerate(tokens)] + [(9, "nothing here"), (10, None)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id int, text string"), "found").collect()
    spans = {r["doc_id"]: [(s["start"], s["end"]) for s in r["found"]["spans"]] for r in found}
    assert spans == {**{n: [(20, 20 + len(token))] for n, token in enumerate(tokens)}, 9: [], 10: []}


def test_unlike_and_lone_documents_have_no_duplicates(spark):
    text = "one two three four five six seven eight"
    for texts, groups in (([text], [1]), ([text, "other words entirely in this one here"], [1, 2]), ([text, text], [1, 1]), ([], [])):
        documents = spark.createDataFrame([(n + 1, t) for n, t in enumerate(texts)], "doc_id long, text string")
        assert [r["component_id"] for r in jaccard_join.near_duplicates(documents).orderBy("doc_id").collect()] == groups


def test_classifiers_unpack_only_the_documents_that_calibrate_them():
    unpacked, labels = [], np.arange(20) % 2.0
    view = quality.Features.of(pa.array([["word"]] * len(labels)))
    quality.Examples(lambda at: unpacked.append(at) or ({"word"}, {"page"}), (view, view), labels)
    assert unpacked == [0, 5, 10, 15]
