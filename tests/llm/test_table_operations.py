"""Vector, page and mixing operations against plain versions, with odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitlane.llm.components import connected_components
from pitlane.llm.sliced_search import top_inner_products
from pitlane.llm.source_mixing import block_slots, mix_sources
from pitlane.llm.url_rules import judge_urls
from pitlane.llm.vector_links import vector_links
from pitlane.llm.web_archive import read_archive, write_archive


@pytest.fixture
def vectors(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(size=12)], i % 3) for i in range(150)]
    rows += [(200 + i, [x * 2 + 0.01 for x in rows[i][1]], i % 3) for i in range(20)]
    rows += [(300, None, 1), (301, [0.0] * 12, 1), (302, [float("nan")] * 12, 1), (303, [None] + [1.0] * 11, 1),
             (304, rows[0][1], None), (305, rows[0][1], 0), (305, rows[0][1], 0), (None, rows[0][1], 0), (306, [], 0)]
    return rows, spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, key string")


def good(v):
    return bool(v) and None not in v and bool(np.isfinite(v).all())


def test_vector_links_match_all_pairs(vectors):
    rows, table = vectors
    links = []
    for a, (_, v, x) in enumerate(rows):
        n = 0
        for b, (_, w, y) in enumerate(rows):
            if a != b and x is not None and x == y and good(v) and good(w) and any(v) and any(w):
                n += np.dot(v, w) / np.linalg.norm(v) / np.linalg.norm(w) >= 0.93
        links.append((rows[a][0] or 0, int(n)))
    got = vector_links(table).collect()
    assert sorted((r["vec_id"] or 0, r["n_links"]) for r in got) == sorted(links)
    assert {r["component_id"] for r in got if r["vec_id"] in (305, None)} == {0}
    assert vector_links(table.limit(0)).count() == 0


def test_search_matches_full_products(vectors):
    rows, table = vectors
    usable = {(i, tuple(int(np.floor(1024 * x)) for x in v)) for i, v, _ in rows if i is not None and good(v)}
    want = []
    for i, q in usable:
        if i % 50 == 0:
            best = sorted((-int(np.dot(q, v)), j) for j, v in usable if j != i)[:10]
            want += [(i, rank + 1, j, -s) for rank, (s, j) in enumerate(best)]
    got = top_inner_products(table, F.col("vec_id") % 50 == 0).collect()
    assert sorted(map(tuple, got)) == sorted(want)
    assert top_inner_products(table.limit(0), F.lit(True)).count() == 0


def test_archive_gives_back_every_record(spark, tmp_path):
    pages = [(3, "http://a/", "same"), (1, "http://b/", "same"), (2, None, "é"), (4, "http://c/\r\nX: 1", None), (None, "u", "same")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    write_archive(table, str(tmp_path / "archive"))
    got = {r["page"]: r for r in read_archive(spark, str(tmp_path / "archive")).collect()}
    assert {k: (bytes(r["payload"]).decode(), r["record_type"], r["refers_to"]) for k, r in got.items()} == {
        "3": ("same", "revisit", "1"), "1": ("same", "response", None), "2": ("é", "response", None),
        "4": ("", "response", None), None: ("same", "revisit", "1")}
    assert bytes(got["1"]["record"]).endswith(b"\r\n\r\nsame\r\n\r\n")


def test_url_rules_and_what_is_learned_from_them(spark):
    urls = [f"https://spam.example.net/fr/{i}" for i in range(40)] + [f"http://ok.example.org/fr/{i}" for i in range(40)]
    urls += ["https://a.example.net/en/1", "HTTP://X.EXAMPLE.COM/de/?q", None, "no scheme", "http://spam.test/x", "http://net"]
    table = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: tuple(r)[1:] for r in judge_urls(table).collect()}
    assert got[0] == ("spam.example.net", "/fr/0", "net/", "block")
    assert got[80][2:] == ("example.net/en/", "allow") and got[81][:3] == ("x.example.com", "/de/", "example.com/de/")
    assert got[82] == got[83] == ("", "", None, "allow")
    assert got[84] == ("spam.test", "/x", None, "block") and got[85][:3] == ("net", "", None)


def test_mixed_order_stays_within_one_block(spark):
    rows = [(i, None if i % 10 == 0 else "ab"[i % 3 == 0], 1) for i in range(3000)]
    table = spark.createDataFrame(rows, "doc_id long, source string, slot int")
    weights = {"a": 0.5, "b": 0.3, None: 0.2}
    got = mix_sources(table, F.lit(1), weights=weights, block_bytes=1).select("source", "mix.*").orderBy("slot").collect()
    assert len(got) == 3000 and len({r["slot"] for r in got}) == 3000
    seen = dict.fromkeys(weights, 0)
    for r in got:
        if r["slot"] >= 1000:
            break
        seen[r["source"]] += 1
        assert all(abs(n - weights[s] * (r["slot"] + 1)) < 1.01 for s, n in seen.items())
    assert mix_sources(table.limit(0), F.lit(1)).count() == 0


def test_exact_weights_are_kept_over_long_orders():
    weights = [1 / 3] + [2 / 60] * 20
    seen = [0] * 21
    for source, _, slot, _, _ in block_slots((i, 1 / w, 20_000) for i, w in enumerate(weights)):
        if slot == 50_000:
            break
        seen[source] += 1
        assert abs(seen[source] - weights[source] * (slot + 1)) < 1.001
        assert slot % 997 or all(abs(n - w * (slot + 1)) < 1.001 for n, w in zip(seen, weights))


def test_many_sources_are_mixed(spark):
    table = spark.range(6000).selectExpr("id as doc_id", "if(id < 3000, 'large', concat('site', id % 1500)) as source")
    got = mix_sources(table, F.lit(1), block_bytes=1).select("doc_id", "source", "mix.*").collect()
    assert len({r["doc_id"] for r in got}) == len({r["slot"] for r in got}) == 6000
    whole = 3000 ** 0.5 + 1500 * 2 ** 0.5
    assert all(abs(r["weight"] - (3000 if r["source"] == "large" else 2) ** 0.5 / whole) < 1e-12 for r in got)
    with pytest.raises(ValueError):
        mix_sources(table, F.lit(1), weights={"large": 1})


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (5, 5)], "a long, b long")
    got = dict(connected_components(edges).collect())
    assert got == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def test_search_counts_large_components_in_full(spark):
    rows = [(i, [30_000.0 + 7 * i, -5_000.0 * (i % 4)]) for i in range(40)]
    got = top_inner_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 3, k=3)
    whole = {i: [int(np.floor(1024 * x)) for x in v] for i, v in rows}
    scores = {i: sum(x * y for x, y in zip(v, whole[3])) for i, v in whole.items() if i != 3}
    best = sorted(scores, key=lambda i: (-scores[i], i))[:3]
    assert [(r["vec_id"], r["score"]) for r in got.orderBy("rank").collect()] == [(i, scores[i]) for i in best]


def test_archive_survives_line_ends_of_unicode_in_urls(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://x.example/\u2028X-Page: 999", "a"), (2, "http://x.example/\x85WARC-Type: no", "b")],
                                  "page_id long, url string, html string")
    write_archive(pages, str(tmp_path / "archive"))
    got = read_archive(spark, str(tmp_path / "archive")).orderBy("page").collect()
    assert [(r["page"], r["record_type"], r["url"]) for r in got] == [(str(p["page_id"]), "response", p["url"]) for p in pages.collect()]
