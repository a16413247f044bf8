"""Text operators against brute force, on small tables with odd rows. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripmart.llm import bpe
from tripmart.llm.boosting import fit_trees
from tripmart.llm.fingerprints import edited_fingerprints, likeness, with_fingerprint
from tripmart.llm.language import fit_field, predicted_language
from tripmart.llm.language_model import score_texts
from tripmart.llm.line_dedup import drop_repeated_lines, line_groups, line_index, shingle_counts
from tripmart.llm.mixing import planned_copies
from tripmart.llm.near_duplicates import near_duplicate_classes, one_of_each_class
from tripmart.llm.ngram_trie import EliasFano, PairTrie
from tripmart.llm.personal_data import find_personal_data
from tripmart.llm.quality import keep_good_documents

SCHEMA = "doc_id long, text string, lang string, source string, size long, node long, lines string, mix string, text_id string"


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Nulls, empty and long texts, exact and near copies, repeated rows, and columns with operators' names."""
    long = words(1, 3000)
    near = words(2, 200)
    rows = [
        (1, near),
        (2, near + " changed"),
        (3, near),
        (4, None),
        (5, ""),
        (6, " \n\t"),
        (7, long),
        (8, f"{words(3, 40)}\n{words(2, 60)}\n{words(3, 40)}"),
        (9, "word " * 300),
        (9, "word " * 300),
        (None, words(4, 50)),
        (None, None),
        (10, "é ß 漢字 " + words(5, 30)),
    ]
    return spark.createDataFrame([(i, t, "aa", s, 1, 2, "x", "y", "z") for (i, t), s in zip(rows, [None, "a", "b"] * 5)], SCHEMA)


def test_near_copies_share_a_class_and_one_stays(docs):
    found = {r["doc_id"]: r for r in near_duplicate_classes(docs).collect()}
    assert [found[i]["class_id"] for i in (1, 2, 3)] == [1, 1, 1]
    assert (found[1]["n_links"], found[1]["n_copies"], found[7]["n_links"]) == (1, 2, 0)
    kept = one_of_each_class(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 4, 6, 7, 8, 9, 10]


def test_pairs_just_at_the_threshold_are_linked(spark):
    # Each two share 80 of 100 shingles. The first two pairs agree in none of the first 16 bands, the others in unusually few values.
    long = [words(seed, 104) for seed in (4241, 9959, 2287, 38782)]
    rows = [row for i, text in enumerate(long) for row in ((2 * i, text), (2 * i + 1, " ".join(text.split()[:84])))]
    found = near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["class_id"], r["n_links"]) for r in found} == {(i, i - i % 2, 1) for i in range(8)}


def test_repeated_lines_go(docs):
    left = {r["doc_id"]: r for r in drop_repeated_lines(docs).collect()}
    assert left[8]["lines"].removed == 1 and left[8]["text"].count("\n") == 1
    assert left[3]["text"] == "" and left[2]["text"] == ""
    assert left[7]["lines"].removed == 0


def test_lines_that_share_many_shingles_form_one_group(spark):
    line = words(11, 200)
    table = spark.createDataFrame([(1, line), (2, line + " changed"), (3, words(12, 200))], "doc_id long, text string")
    rarity = np.argsort(np.argsort(shingle_counts(table, 5), kind="stable"))
    index = line_index(table, rarity, 0.8, 5, 4)
    rows = line_groups(index, 0.8).collect()
    assert len(rows) == 2 and len({r["group"] for r in rows}) == 1
    # The shingle that only one of them has is the rarest, so it comes before the first shared one.
    assert sorted((r["place"], r["together"]) for r in rows) == [(0, 2), (1, 2)]


def test_variants_of_lines_match_brute_force(spark):
    # Made-up lines, each with variants that have a few words changed.
    rng = random.Random(13)
    lines = []
    for seed in range(20, 28):
        for _ in range(12):
            line = words(seed, 80).split()
            for _ in range(rng.randint(0, 4)):
                line[rng.randrange(80)] = rng.choice("vwxyz")
            lines.append(" ".join(line))
    rng.shuffle(lines)
    sets = [{tuple(w[i : i + 5]) for i in range(76)} for w in map(str.split, lines)]
    stays = [all(len(a & b) < 0.8 * len(a | b) for b in sets[:i]) for i, a in enumerate(sets)]
    assert 8 < sum(stays) < 80
    table = spark.createDataFrame([(i, "\n".join(lines[3 * i : 3 * i + 3])) for i in range(32)], "doc_id long, text string")
    left = {r["doc_id"]: r["text"] for r in drop_repeated_lines(table).collect()}
    assert left == {i: "\n".join(lines[j] for j in range(3 * i, 3 * i + 3) if stays[j]) for i in range(32)}


def test_mix_meets_targets(spark):
    table = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.lit("a b c").alias("text"), F.element_at(F.array(*map(F.lit, "aab")), (F.col("id") % 3 + 1).cast("int")).alias("source")
    )
    sums = planned_copies(table).groupBy("source").agg(F.sum(3 * F.col("mix.copies")).alias("taken"), F.first("mix.target").alias("t"))
    assert all(abs(r["taken"] - r["t"]) < 0.1 * r["t"] for r in sums.collect())


def test_personal_data_spans(spark):
    text = "é mail a.b@c.example now, card 4111 1111 1111 1111, not 4111 1111 1111 1112, ip 10.0.0.1 not 10.0.0.256, +1 (555) 010-9999 DE89370400440532013000"
    table = spark.createDataFrame([(1, text), (2, "1" * 30000), (3, "a" * 100000)], "doc_id long, text string")
    found = {r["doc_id"]: [(s.kind, text[s.start : s.end]) for s in r["spans"]] for r in find_personal_data(table).collect()}
    assert found[1] == [
        ("email", "a.b@c.example"),
        ("ip", "10.0.0.1"),
        ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (555) 010-9999"),
        ("iban", "DE89370400440532013000"),
    ]
    assert found[2] == found[3] == []


def test_encoding_equals_the_tokenizers_library():
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rng = random.Random(3)
    texts = ["".join(rng.choice("aaabAB 's'llΣ́e\n1२ß<|endoftext|>") for _ in range(rng.randint(0, 50))) for _ in range(500)]
    texts += ["", "a" * 3000, "x<|endoftext|>y", words(1, 500)]
    flat, ends = bpe.Vocabulary(bpe.read_vocabulary()).encode(texts)
    for text, a, b in zip(texts, ends, ends[1:]):
        assert flat[a:b].tolist() == library.encode(text, add_special_tokens=False).ids


def test_language_of_held_out_texts(spark):
    rng = random.Random(1)
    letters = {"aa": "abcde", "bb": "cdefg"}
    made = lambda lang: " ".join("".join(rng.choice(letters[lang]) for _ in range(5)) for _ in range(40))
    model = fit_field([made(x) for x in ("aa", "bb") * 60], ["aa", "bb"] * 60)
    table = spark.createDataFrame([(made(x), x) for x in ("aa", "bb") * 20] + [(None, "und"), ("12 34", "und")], "text string, lang string")
    assert table.where(predicted_language(table["text"], model)["lang"] != F.col("lang")).count() == 0


def test_trie_finds_every_pair_and_opens_in_place(tmp_path):
    rng = np.random.default_rng(0)
    pairs = np.unique(rng.integers(0, 200 * 200, 5000))
    coded = EliasFano.of(pairs, 200 * 200)
    assert (coded.value(np.arange(len(pairs))) == pairs).all()
    every = np.arange(200 * 200)
    assert ((coded.find(every) >= 0) == np.isin(every, pairs)).all()
    counts = rng.integers(1, 50, 200)
    trie = PairTrie.build(counts, pairs, np.ones(len(pairs), int), int(counts.sum()), 200, 10.0)
    (tmp_path / "trie").write_bytes(trie.to_bytes())
    mapped = PairTrie.from_buffer(np.memmap(tmp_path / "trie", mode="r"))
    single = (counts + 1) / (counts.sum() + 201)
    expected = np.log10((np.isin(every, pairs) + 10 * single[every % 200]) / (counts[every // 200] + 10))
    assert np.abs(mapped.score(every // 200, every % 200) - expected).max() < 1e-3


def test_scores_do_not_depend_on_the_number_of_ranges(spark):
    # Among 300,000 different pairs, some have the same half of their hash.
    table = spark.createDataFrame([(i, words(100 + i, 1000)) for i in range(300)], "doc_id long, text string").coalesce(1)
    one, many = ({r["doc_id"]: r["score"] for r in score_texts(table, F.lit(False), ranges=n).collect()} for n in (1, 7))
    assert one == many


def test_trees_keep_their_directions():
    rng = np.random.default_rng(0)
    rows = rng.random((2000, 2))
    labels = (rows[:, 0] + 0.3 * np.sin(20 * rows[:, 1]) < 0.6).astype(float)
    model = fit_trees(rows, labels, [-1, 0])
    assert ((model.score(rows) > 0.5) == labels).mean() > 0.95
    line = np.stack([np.linspace(0, 1, 500), np.full(500, 0.4)], axis=1)
    assert (np.diff(model.score(line)) <= 1e-12).all()


def test_quality_keeps_good_rows_unchanged(spark, docs):
    kept = keep_good_documents(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert kept.columns == docs.columns
    # 80 of the 140 words of document 8 are in a repeated line.
    assert {r["doc_id"] for r in kept.collect()} == {None, 1, 2, 3, 7, 10}


def test_edited_text(docs):
    rows = sorted({(r["doc_id"], r["text"] or "") for r in docs.where("doc_id > 0").collect()}, reverse=True)
    table = docs.where("doc_id > 0")
    got = {r["doc_id"]: r for r in edited_fingerprints(table).collect()}
    for (i, text), (_, other) in zip(rows, rows[1:] + rows[:1]):
        n = len(text) // 3
        assert hashlib.sha256(got[i]["edited"].encode()).digest() == hashlib.sha256((text[: len(text) - n] + other[:n]).encode()).digest()
    assert got[1]["fingerprint"] == got[3]["fingerprint"]


def test_fingerprints_tell_order_and_repeats(spark):
    a, b = words(6, 300), words(7, 300)
    pairs = [(a, a), (f"{a} {b}", f"{b} {a}"), (a, b), ("same " * 40, "same " * 400), ("", " "), ("one", "one"), ("one two", "one three"), (a, a + " end")]
    table = spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(pairs)], "i int, x string, y string")
    table = with_fingerprint(with_fingerprint(table, "x", "fx"), "y", "fy")
    got = [r["near"] for r in table.select("i", likeness("fx", "fy").alias("near")).orderBy("i").collect()]
    assert [got[i] for i in (0, 4, 5, 6)] == [1, 1, 1, 0]
    # The same words in another order are less alike, though they share all but a few k-mers.
    assert 0.2 < got[1] < 0.8
    assert got[2] < 0.1 and got[3] < 0.5 and got[7] > 0.9


def test_round_trip_equals_the_tokenizers_library(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = ["", None, "Ein Text, der 2 Zahlen hat: 12.5!", "été  \n\tÇa", words(8, 2000), "a" * 500]
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    found = table.select("text", bpe.round_trip(F.col("text"), bpe.read_vocabulary()).alias("t")).collect()
    for row in found:
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["t"]["ids"] == ids and row["t"]["text"] == library.decode(ids, skip_special_tokens=False)
    assert len(found) == len(texts)
    assert table.limit(0).select(bpe.round_trip(F.col("text"), bpe.read_vocabulary())).count() == 0
