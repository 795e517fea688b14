"""Chat, URL, vector and quality operators on small made-up tables with odd rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from ledgerflow.llm import chat, quality, url_filter, vector_search
from ledgerflow.llm.components import connected_components
from ledgerflow.llm.scratch import Scratch


def test_chat_events_fold_and_render_reversibly(spark):
    # Made-up events: streamed pieces, an edit, a regenerated answer, and texts that imitate the markers.
    rows = [
        (1, 0, 0, "delta", "user", "Hel"), (1, 0, 1, "delta", None, "lo <|end|>\n<|turn|>x"), (1, 1, 0, "delta", "assistant", "bad"),
        (1, 1, 1, "regenerate", "assistant", "go"), (1, 1, 2, "delta", "assistant", "od <\\|end|>"), (1, 2, 0, "delta", "user", "typo"),
        (1, 2, 1, "edit", "user", None), (2, None, 0, "delta", None, None), (2, 5, 0, "ping", "user", "no"),
    ]
    events = spark.createDataFrame(rows, "conv_id int, message int, seq int, kind string, role string, text string")
    rendered = chat.render(chat.fold_events(events)).orderBy("conv_id", "message").collect()
    texts = list(chat.read_back("".join(r["formatted"] for r in rendered if r["conv_id"] == 1)))
    assert texts == [("user", "Hello <|end|>\n<|turn|>x"), ("assistant", "good <\\|end|>"), ("user", "")]
    digests = {r["conv_id"]: r for r in chat.conversation_digests(chat.render(chat.fold_events(events))).collect()}
    assert digests[1]["n_turns"] == 3 and digests[1]["loss_chars"] == len("good <\\|end|>") and digests[2]["n_turns"] == 1


def test_components_of_a_path_a_star_and_loops(spark):
    edges = [(i, i + 1) for i in range(100, 130)] + [(7, i) for i in range(8, 60)] + [(3, 3), (None, 4)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"), Scratch(spark, "test")).collect()
    assert {r["node"]: r["component"] for r in found} == {**{i: 100 for i in range(100, 131)}, **{i: 7 for i in range(7, 60)}}


def test_url_decisions_reach_aliases(spark):
    rules = [url_filter.Rule("block", "net", "/es/"), url_filter.Rule("allow", "good.net", "/")]
    rows = [
        (1, "http://a.org/x/1", '<link rel="canonical" href="http://www.k.net/es/7.html">'), (2, "https://K.net/es/7", None),
        (3, "http://b.org/?q", '<META http-equiv="refresh" content="0; url=http://a.org/x/1#t">'), (4, None, None), (5, "junk", "x"),
        (6, "http://c.org/y", '<link rel=canonical href=http://k.net/es/8>'), (7, "http://k.net/es/8", '<link href="http://good.net/z" rel="canonical">'),
        (8, "http://good.net/z", ""),
    ]
    found = url_filter.judge_urls(spark.createDataFrame(rows, "page_id int, url string, html string"), rules).collect()
    assert {r["page_id"]: r["verdict"] for r in found} == {1: "block", 2: "block", 3: "block", 4: "allow", 5: "allow", 6: "allow", 7: "block", 8: "allow"}


def test_only_true_aliases_share_a_decision(spark):
    rows = [
        (1, "http://a.org/x", '<link rel="canonical" href="http://k.net/es/7">'),  # the target is no stored page
        (2, "http://v.org/view?id=1", '<link rel="canonical" href="http://k.net/es/8">'), (3, "http://v.org/view?id=2", ""),
        (4, "http://www.v.org/view?id=1#top", ""), (4, "http://www.v.org/view?id=1#top", ""),
    ]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    found = url_filter.judge_urls(pages, [url_filter.Rule("block", "net", "/es/")]).collect()
    assert sorted((r["page_id"], r["verdict"]) for r in found) == [(1, "block"), (2, "block"), (3, "allow"), (4, "block"), (4, "block")]
    assert url_filter.judge_urls(pages.limit(0), []).collect() == []


def test_relative_links_are_resolved(spark):
    base = "http://a.org/x/y/1?q=/z"
    targets = {
        "/es/7": "http://a.org/es/7", "//k.net/es/7": "http://k.net/es/7", "2#t": "http://a.org/x/y/2#t", "../2": "http://a.org/x/2",
        "../../../2/.": "http://a.org/2/", "?p": "http://a.org/x/y/1?p", "https://k.net/1": "https://k.net/1", "/r?to=http://b.org/": "http://a.org/r?to=http://b.org/",
    }
    rows = spark.createDataFrame([(base, t) for t in targets] + [("http://a.org", "2")], "url string, target string")
    found = rows.select("url", "target", url_filter.resolved(rows["url"], rows["target"]).alias("full")).collect()
    assert {r["target"]: r["full"] for r in found if r["url"] == base} == targets and found[-1]["full"] == "http://a.org/2"
    pages = [(1, "http://k.net/a", '<link rel="canonical" href="/es/7">'), (2, "http://b.org/a", '<link rel="canonical" href="//k.net/es/8">'), (3, "http://b.org/b", "")]
    pages = spark.createDataFrame(pages + [(4, "http://k.net/es/7", ""), (5, "http://k.net/es/8", "")], "page_id int, url string, html string")
    judged = url_filter.judge_urls(pages, [url_filter.Rule("block", "net", "/es/")]).collect()
    assert {r["page_id"] for r in judged if r["verdict"] == "block"} == {1, 2, 4, 5}


def test_top_k_equals_all_scores(spark):
    rng = random.Random(3)
    rows = [(i, [float(rng.randint(-3, 3)) / 4 for _ in range(4)]) for i in range(300)]
    odd = [(1000, None), (1001, [1.0, None, 0.0, 0.0]), (1002, [float("nan")] * 4), (1100, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = vector_search.top_k(table, table["vec_id"] % 100 == 0, k=5).collect()
    expected = []
    for q, x in rows[::100]:
        scores = sorted((-sum(int(1024 * a) * int(1024 * b) for a, b in zip(x, y)), i) for i, y in rows if i != q)
        expected += [(q, n + 1, i, -score) for n, (score, i) in enumerate(scores[:5])]
    assert sorted(map(tuple, found)) == expected


def test_repeated_queries_take_no_places_of_their_neighbours(spark):
    rows = [(0, [4.0, 0.0])] * 9 + [(i, [i / 16, 1.0]) for i in range(1, 21)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = vector_search.top_k(table, table["vec_id"] == 0, k=3).orderBy("rank").collect()
    assert [(r["rank"], r["vec_id"]) for r in found] == [(1, 20), (2, 19), (3, 18)]


def test_unlabelled_documents_teach_the_other_view(spark):
    # Made-up texts: the unlabelled ones bring new words, and for many only the source tells whether they are junk.
    rows = [(n, f"{'junk' if n % 2 else 'good'} word{n % 7}", "en", "spam" if n % 2 else "press", 10) for n in range(200)]
    rows += [(n, f"{('novel', 'junk novel')[n % 3 == 0] if n % 2 else ('plain', 'good plain')[n % 3 == 0]} word{n % 7}", "en", "spam" if n % 2 else "press", 10) for n in range(200, 5000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    labels = documents.where("doc_id < 200").selectExpr("doc_id", "1 - doc_id % 2 AS quality", "0 AS toxic")
    poor = quality.train(documents, labels)["poor"]
    text, page = poor.views
    assert "novel" not in text.weights
    novel, plain = (text.margin({word}, quality.hashed({word})) for word in ("novel", "plain"))
    assert novel > 0 > plain


def test_quality_scores_hold_out(spark, data_root):
    folder = f"{data_root}/sf0.1"
    documents, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    scorers = quality.train(documents, labels.where("doc_id % 4 > 0"))
    held_out = labels.where("doc_id % 4 = 0").select("doc_id", F.col("quality").alias("good"), F.col("toxic").alias("rude"))
    scored = quality.score_documents(held_out.join(documents, "doc_id"), scorers).collect()
    for name, truth in (("poor", [r["good"] == 0 for r in scored]), ("toxic", [r["rude"] == 1 for r in scored])):
        found = [r[name] > 0.5 for r in scored]
        for kind in (True, False):  # both classes must be recognised, however rare one is
            hits = [f == t for f, t in zip(found, truth) if t == kind]
            print(name, kind, sum(hits), len(hits))
            assert sum(hits) >= 0.85 * len(hits)


def test_quality_without_labels_or_documents(spark, data_root):
    documents, labels = (spark.read.parquet(f"{data_root}/odd/{name}.parquet") for name in ("documents", "labels"))
    none = quality.train(documents, labels.limit(0))
    assert quality.score_documents(documents, none).where("poor > 0.5").count() == 0
    assert quality.score_documents(documents.limit(0), quality.train(documents.limit(0), labels)).count() == 0
