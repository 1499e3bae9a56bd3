"""Prefix trie, hard negatives and page texts against plain versions, with odd rows.

All turns, vectors and pages here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitlane.llm.conversation_trie import conversation_prefixes
from pitlane.llm.hard_negatives import mine_hard_negatives
from pitlane.llm.page_text import extract_main_text, main_text


def plain_prefixes(conversations):
    members, children = defaultdict(set), defaultdict(set)
    for i, turns in conversations.items():
        for n in range(len(turns) + 1):
            members[turns[:n]].add(i)
    for node in members:
        if node:
            children[node[:-1]].add(node)
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
        ends = ",".join(str(i) for i in sorted(members[node]) if conversations[i] == node)
        rows.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                     len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


TRIE = "conv_id long, turns array<struct<role string, text string>>, key string"


def test_prefixes_match_a_plain_trie(spark):
    rng = random.Random(5)
    turns = [("user", "é" * n) for n in range(3)] + [("bot", "a")]
    conversations = {i: tuple(rng.choice(turns) for _ in range(rng.choice([0, 1, 2, 3, 5, 9, 17]))) for i in range(60)}
    conversations |= {5000 + i: conversations[7] for i in range(30)} | {-3: conversations[7]}
    rows = [(i, list(t), "x") for i, t in conversations.items()]
    rows += [rows[3], (None, [("user", "lost")], "x")]
    got = conversation_prefixes(spark.createDataFrame(rows, TRIE)).collect()
    assert sorted(map(tuple, got), key=str) == plain_prefixes(conversations)


def test_prefixes_of_odd_tables(spark):
    odd = spark.createDataFrame([(1, None, "x"), (2, [(None, None)], "x"), (3, [("", "")], "x")], TRIE)
    assert sorted(map(tuple, conversation_prefixes(odd).collect()), key=str) == plain_prefixes(
        {1: (), 2: (("", ""),), 3: (("", ""),)})
    assert [r["depth"] for r in conversation_prefixes(odd.limit(1)).collect()] == [0]
    assert conversation_prefixes(odd.limit(0)).count() == 0


@pytest.fixture
def labelled():
    rng = np.random.default_rng(4)
    base = rng.normal(size=6)
    rows = [(i, [float(x) for x in base + rng.normal(size=6)], i % 3) for i in range(400)]
    rows += [(500 + i, rows[i][1], rows[i][2]) for i in range(30)]           # ties
    return rows + [(600, None, 1), (601, [None] * 6, 1), (602, [float("inf")] * 6, 1), (603, rows[0][1], None), (604, [0.0] * 6, 1)]


def plain_negatives(rows, every, scale=256):
    good = [(i, np.floor(scale * np.array(v)).astype(int), y) for i, v, y in rows
            if v and None not in v and np.isfinite(v).all() and y is not None]
    out = []
    for anchor, v, label in good:
        if anchor % every:
            continue
        ranked = sorted((-int(v @ w), i, y) for i, w, y in good if i != anchor)
        for minus, positive, _ in [r for r in ranked if r[2] == label][:5]:
            fits = [r for r in ranked if r[2] != label and -50 * minus <= -100 * r[0] <= -95 * minus][:3]
            out += [(anchor, positive, n + 1, i, -minus, -score) for n, (score, i, _) in enumerate(fits)]
    return sorted(out)


def test_hard_negatives_match_a_full_ranking(spark, labelled):
    table = spark.createDataFrame([(*r, "x") for r in [*labelled, labelled[0]]],
                                  "vec_id long, embedding array<double>, label int, key string")
    got = mine_hard_negatives(table, F.col("vec_id") % 4 == 0, rows_per_block=100, anchors_per_block=40).collect()
    assert sorted(map(tuple, got)) == plain_negatives(labelled, 4)
    assert mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0
    assert mine_hard_negatives(table, F.lit(False)).count() == 0


def test_large_components_are_exact_or_refused(spark):
    rows = [(i, [3e5 + i, 1e5 - i, 7.0], i % 2) for i in range(20)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    assert sorted(map(tuple, mine_hard_negatives(table, F.col("vec_id") % 5 == 0).collect())) == plain_negatives(rows, 5)
    with pytest.raises(Exception, match="too large"):
        mine_hard_negatives(table.withColumn("embedding", F.array(F.lit(1e12), F.lit(1.0))), F.lit(True)).count()


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body class="page-{n} has-sidebar">
<header><a href="/">Home</a></header><nav><ul><li>Menu</ul></nav><div class="cookie-notice">We use cookies</div>
<div class="wrap w-{n}"><div class="entry c{n}"><h1>Title &amp; {n}</h1>{body}<form><p>Search</p></form></div>
<div class="sidepiece"><p>{side}</p></div><div id="comments"><p>First comment, much longer than the article itself.</p></div></div>
<footer>&copy; x</footer><script>var a = "</p><p>no";</script></body></html>"""


def test_pages_follow_the_containers_of_their_host(spark):
    long = "<p>A <b>long</b>\n text&nbsp;here.<br>More of it, and still more of it.<p>Second one.</p>"
    rows = [(i, f"http://Host.example/{i}", PAGE.format(n=i, body=long, side="Aside"), "x") for i in range(6)]
    rows += [(10, "http://host.example/short", PAGE.format(n=10, body="<p>Short</p>", side="Words beside it. " * 9), "x"),
             (11, None, "<p>Alone", "x"), (12, "http://host.example/n", None, "x"), (13, "nowhere", "", "x"),
             (14, "http://other.example/", "a < b &lt;i&gt; <a href='x", "x"), (15, "http://b.example", "<p>" * 3000 + "deep", "x")]
    pages = spark.createDataFrame([*rows, rows[0]], "page_id long, url string, html string, host string")
    got = extract_main_text(pages)
    assert got.columns == [*pages.columns, "main_text"]
    texts = defaultdict(list)
    for r in got.collect():
        texts[r["page_id"]].append(r["main_text"])
    assert texts[0] == ["Title & 0\n\nA long text here. More of it, and still more of it.\n\nSecond one."] * 2
    assert texts[10] == ["Title & 10\n\nShort"]          # its own vote would be for all of the page
    assert (texts[11], texts[12], texts[13], texts[14], texts[15]) == (["Alone"], [""], [""], ["a < b <i>"], ["deep"])
    assert extract_main_text(pages.limit(0)).count() == 0


def test_text_of_very_long_and_broken_pages():
    assert main_text("<article>" + "<p>word</p>" * 50_000 + "<!-- open").count("word") == 50_000
    assert main_text('<article><p title="x>a</p><p>b</p>') == "a\n\nb"
    assert main_text("<article><header><h1>Kept</h1></header><p>x</p></article><header>Gone</header>") == "Kept\n\nx"
