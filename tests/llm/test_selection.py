"""Hard negatives, importance resampling and toxicity against brute force. All texts and vectors are made up."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripmart.llm import hard_negatives as H
from tripmart.llm.resampling import draw_documents, importance_ranks
from tripmart.llm.toxicity import fit_toxicity_model, toxicity

VECTORS = "id long, label long, vector array<int>, rank string, anchor string"


def brute_force_negatives(rows, is_anchor):
    out = []
    for i, (anchor, label, vector) in enumerate(rows):
        if not is_anchor(anchor):
            continue
        scores = [int(np.dot(vector, v)) for _, _, v in rows]
        order = sorted(range(len(rows)), key=lambda j: (-scores[j], rows[j][0]))
        for p in [j for j in order if j != i and rows[j][1] == label][:5]:
            band = [j for j in order if rows[j][1] != label and 80 * scores[p] <= 100 * scores[j] <= 100 * scores[p]]
            out += [(anchor, rows[p][0], k, rows[j][0], scores[p], scores[j]) for k, j in enumerate(band[:5], 1)]
    return sorted(out)


@pytest.mark.parametrize("size", [3, 40, 8192])
def test_hard_negatives_equal_brute_force_however_the_rows_are_grouped(spark, monkeypatch, size):
    monkeypatch.setattr(H, "GROUP_ROWS", size)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(4, 8)) * 40
    rows = []
    for i in range(120):
        label = int(rng.integers(0, 4))
        rows.append((i, label, [int(x) for x in centres[(label + i % 2) % 4] * rng.uniform(0.5, 2) + rng.normal(size=8) * 10]))
    # Zero vectors, equal vectors of several labels, and values whose products exceed what doubles hold.
    rows += [(200, 0, [0] * 8), (201, 1, [0] * 8)] + [(210 + i, i % 3, [50] * 8) for i in range(20)]
    rows += [(300 + i, i % 2, [2**29 - i] * 8) for i in range(6)]
    odd = [(400, None, [1] * 8), (401, 1, None), (None, 1, [1] * 8)]
    table = spark.createDataFrame([(*r, "x", "y") for r in rows + odd], VECTORS)
    found = H.hard_negatives(table, F.col("id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == brute_force_negatives(rows, lambda i: i % 10 == 0)


def test_hard_negatives_of_few_rows(spark):
    table = spark.createDataFrame([(0, 1, [3, 4], "", ""), (1, 1, [5], "", ""), (2, 2, [4], "", "")], VECTORS)
    assert [tuple(r) for r in H.hard_negatives(table, F.col("id") == 0).collect()] == [(0, 1, 1, 2, 15, 12)]
    assert H.hard_negatives(table.limit(0), F.col("id") == 0).count() == 0


def brute_force_draw(texts: dict, target: list, longest: int, least: int, percent: int) -> dict:
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(lower))

    def buckets(text):
        w = words(text)
        runs = [" ".join(w[i : i + n]) for n in range(1, longest + 1) for i in range(len(w) - n + 1)]
        return [zlib.crc32(r.encode()) % 10000 for r in runs]

    s, t = [0] * 10000, [0] * 10000
    for text in texts.values():
        for b in buckets(text):
            s[b] += 1
    for text in target:
        for b in buckets(text):
            t[b] += 1
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (sum(s) + 10000) / ((s[b] + 1) * (sum(t) + 10000))))
    out = {}
    for i, text in texts.items():
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, buckets(text)))
        out[i] = [len(buckets(text)), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    able = sorted((i for i in out if len(words(texts[i])) >= least), key=lambda i: (-out[i][2], i))
    for rank, i in enumerate(able[: len(able) * percent // 100], 1):
        out[i][3] = rank
    return out


@pytest.mark.parametrize("longest", [1, 2])
def test_importance_ranks_equal_brute_force(spark, longest):
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(40)] + ["Éa", "ÄB", "don't", "x" * 90, "漢字", "a-b"]
    texts = {i: " ".join(rng.choices(vocabulary, k=rng.randint(0, 60))) for i in range(400)} | {400: None, 401: "", 402: " .,\n"}
    target = [" ".join(rng.choices(vocabulary[:10], k=50)) for _ in range(5)] + [None]
    docs = spark.createDataFrame([(i, t, 1, "s") for i, t in texts.items()], "doc_id long, text string, rank int, score string")
    ranks = importance_ranks(docs, spark.createDataFrame([(t,) for t in target], "text string"), 30, 20, longest)
    expected = brute_force_draw(texts, target, longest, 20, 30)
    assert {r[0]: list(r[1:]) for r in ranks.collect()} == expected


def test_draw_with_repeated_rows_and_empty_tables(spark):
    text = "one two three " * 10
    docs = spark.createDataFrame([(1, text)] * 50 + [(2, text)] * 50 + [(None, text)], "doc_id long, text string")
    target = spark.createDataFrame([("one",)], "text string")
    ranks = [r["rank"] for r in importance_ranks(docs, target, 60).collect()]
    assert len(ranks) == 101 and sorted(r for r in ranks if r) == list(range(1, 61))
    assert importance_ranks(docs.limit(0), target).count() == 0
    assert importance_ranks(docs, target.limit(0)).count() == 101
    one_each = docs.dropna().distinct()
    assert draw_documents(one_each, target, 50).columns == ["doc_id", "text"] and draw_documents(one_each, target, 50).count() == 1


def test_toxicity_of_held_out_texts(spark):
    rng = random.Random(3)
    ordinary, bad = [f"wort{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(500)], ["blarg", "fnord", "zonk"]
    rows = []
    for i in range(1200):
        toxic = int(i % 5 == 0)
        text = rng.choices(ordinary, k=rng.randint(20, 80))
        for _ in range(3 * toxic):
            text.insert(rng.randrange(len(text)), rng.choice(bad).upper() + "!")
        rows.append((i, " ".join(text), toxic, "x"))
    # Many copies of one ordinary text, whose words nothing else has.
    rows += [(2000 + i, "nur hier steht dieser eine satz " * 4, 0, "x") for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, score string")
    docs, labels = table.select("doc_id", "text", "score"), table.select("doc_id", "toxic")
    model = fit_toxicity_model(docs, labels.where("doc_id % 4 != 2"))
    scored = table.where("doc_id % 4 = 2").select("toxic", toxicity(F.col("text"), model).alias("p")).collect()
    right = [(r["p"] >= 0.3) == (r["toxic"] == 1) for r in scored]
    assert sum(right) / len(right) > 0.97
    odd = spark.createDataFrame([(None,), ("",), ("...",), ("blarg " * 50_000,)], "text string")
    scores = [r[0] for r in odd.select(toxicity(F.col("text"), model)).collect()]
    assert scores[0] == scores[1] == scores[2] and all(0 <= p <= 1 for p in scores)


def test_toxicity_without_both_kinds_of_labels(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, None)], "doc_id long, text string")
    for rows, expected in ([], 0.0), ([(1, None)], 0.0), ([(1, 1)], 1.0), ([(1, 0)], 0.0):
        model = fit_toxicity_model(docs, spark.createDataFrame(rows, "doc_id long, toxic int"))
        assert [r[0] for r in docs.select(toxicity(F.col("text"), model)).collect()] == [expected] * 2
