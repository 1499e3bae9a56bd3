"""Operations on texts against plain versions, with odd rows."""

from __future__ import annotations

import hashlib
import json
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pitlane.llm.bit_mixing import Contexts, byte_grams, likelihoods
from pitlane.llm.minhash_links import near_duplicate_texts
from pitlane.llm.passage_removal import remove_repeated_passages
from pitlane.llm.streaming_bpe import Codec, Encoder, default_tokenizer, encode_texts
from pitlane.llm.textbytes import chunks
from pitlane.llm.toxicity import score_texts, train


def made_up(n: int, seed: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdeé") for _ in range(r.randrange(1, 8))) for _ in range(n))


def odd_texts() -> list[tuple[int | None, str | None]]:
    base, other = made_up(120, 1), made_up(90, 2)
    edited = base.split()
    edited[60] = "changed"
    return [(1, base), (2, base), (3, " ".join(edited)), (4, other), (5, None), (6, ""), (7, " \n"),
            (8, "one two"), (9, "one two"), (None, other), (10, other[:300] + made_up(50, 3)), (10, "repeated id"),
            (11, "ab " * 400), (12, made_up(30_000, 4)), (12, made_up(30_000, 4))]


def test_near_duplicates_match_all_pairs(texts):
    rows = odd_texts()
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} - {()}
    sets = [shingles(t) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 10 * len(sets[i] & sets[j]) >= 8 * len(sets[i] | sets[j]):
                group = [group[j] if g == group[i] else g for g in group]
    want = sorted((rows[i][0] or -1, len(sets[i]),
                   min((rows[j][0] for j in range(len(rows)) if group[j] == group[i] and rows[j][0]), default=-1))
                  for i in range(len(rows)))
    got = near_duplicate_texts(texts(rows)).collect()
    assert sorted((r["doc_id"] or -1, r["n_shingles"], r["component_id"] or -1) for r in got) == want


def test_repeated_passages_match_every_window(texts):
    rows, width = odd_texts()[:-2] + [(13, "x" * 70), (14, "é" * 40)], 60
    data = [(t or "").encode() for _, t in rows]
    seen: dict[bytes, int] = {}
    for d in data:
        for p in range(len(d) - width + 1):
            seen[d[p:p + width]] = seen.get(d[p:p + width], 0) + 1
    want = []
    for (i, _), d in zip(rows, data):
        gone = np.zeros(len(d), dtype=bool)
        for p in range(len(d) - width + 1):
            if seen[d[p:p + width]] > 1:
                gone[p:p + width] = True
        runs = int(np.count_nonzero(np.diff(np.append(False, gone).astype(int)) == 1))
        left = bytes(b for b, g in zip(d, gone) if not g)
        want.append((i or -1, len(d), int(gone.sum()), runs, hashlib.sha256(left).hexdigest()))
    got = remove_repeated_passages(texts(rows), width=width).select("doc_id", "removal.*").collect()
    assert sorted((r[0] or -1, *r[1:]) for r in got) == sorted(want)


def test_encoding_equals_the_tokenizers_library(texts):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(default_tokenizer())
    rows = odd_texts() + [(20, "a" * 5000), (21, "Σας <|endoftext|> it's ½ 漢字\x85!?"), (22, "then" * 900)]
    want = sorted((i or -1, len(e.ids), hashlib.sha256(library.decode(e.ids, skip_special_tokens=False).encode())
                   .hexdigest()) for (i, _), e in zip(rows, library.encode_batch(
                       [t or "" for _, t in rows], add_special_tokens=False)))
    got = encode_texts(texts(rows)).collect()
    assert sorted((r["doc_id"] or -1, r["n_tokens"], r["decoded_sha256"]) for r in got) == want


def test_decoding_gives_back_the_words():
    with open(default_tokenizer(), encoding="utf-8") as source:
        codec = Codec(Encoder(json.load(source)))
    text = "naïve café 漢字 words"
    assert "".join(codec.decode_text(codec.encode(text), at_once=1)) == text + " "


def test_toxicity_finds_insults_it_learned(spark, texts):
    # labels and insults are made up for the test
    rows = [(i, made_up(40, i) + (" you idiot" if i % 4 == 0 else "")) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    docs = texts(rows + [(None, None), (401, "")])
    got = {r["doc_id"]: r["toxicity"] for r in score_texts(docs, train(docs, labels)).collect()}
    right = [(got[i] >= 0.5) == (i % 4 == 0) for i in range(300, 400)]
    assert np.mean(right) > 0.95 and 0 <= got[401] < 0.5
    nothing = train(docs, labels.limit(0))
    assert {r["toxicity"] for r in score_texts(docs, nothing).collect()} == {0.5}


def test_likelihood_is_higher_for_familiar_text(texts):
    rows = [(i, made_up(60, i % 7)) for i in range(60)] + [(100, "QZXJ @@ 9182 " * 20), (101, None)]
    got = {r["doc_id"]: r for r in likelihoods(texts(rows), F.col("doc_id") >= 50).collect()}
    assert got[50]["held_out"] and not got[1]["held_out"] and got[101]["n_tokens"] == 1
    assert got[50]["n_known"] == 61 and got[50]["score"] / 60 > got[100]["score"] / 60
    assert all(r["score"] < 0 for r in got.values())


def test_word_figures_equal_a_plain_count(texts):
    rows = [(i, made_up(30, i)) for i in range(40)] + [
        (40, None), (41, ""), (42, " \t\n"), (43, "ÉCOLE école A a\u00a0a"), (44, "word " * 30_000), (3, "same id"), (3, "same id")]
    tokens = [(i, [w.decode() for w in re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode().lower())] + [""]) for i, t in rows]
    count = Counter(w for i, own in tokens if i % 4 for w in own)
    total = sum(count.values())
    want = sorted((i, len(own), sum(w in count for w in own), total, round(sum(
        math.log10((count[w] + 0.1) / (total + 0.1 * (len(count) + 1))) for w in own), 4)) for i, own in tokens)
    got = likelihoods(texts(rows), F.col("doc_id") % 4 == 0).collect()
    assert want == sorted((r["doc_id"], r["n_tokens"], r["n_known"], r["train_tokens"], round(r["base_score"], 4)) for r in got)


def test_bits_are_counted_exactly_after_seven_bytes():
    grams, _ = byte_grams(next(chunks(pa.array(["1234567a", "1234567a", "1234567b", "x234567b"]))))
    own = np.unique(grams[[7]])
    counts = Contexts(grams, np.ones(len(grams)), (6, 7))
    # a and b differ in their last two bits
    assert [(int(z[0]), int(o[0])) for z, o in counts.bits(own, 7)] == [
        (3, 0), (0, 3), (0, 3), (3, 0), (3, 0), (3, 0), (2, 1), (0, 2)]
    assert [(int(z[0]), int(o[0])) for z, o in counts.bits(own, 6)][-2:] == [(2, 2), (0, 2)]


@pytest.mark.parametrize("operation", [
    near_duplicate_texts, remove_repeated_passages, encode_texts,
    lambda d: likelihoods(d, d["doc_id"] > 0)])
def test_empty_tables_give_no_rows(texts, operation):
    assert operation(texts([])).count() == 0


def test_tokenizer_folder_is_set():
    assert os.path.isfile(default_tokenizer())
