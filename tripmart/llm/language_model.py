"""Score texts with a word-pair language model counted over the corpus.

A model of a large corpus fits neither a broadcast nor a task, so it is never
in one place. Texts are taken in blocks. A block lists its distinct words and
word pairs with their counts in training texts, split by hash into ranges; for
each range one task adds up the counts of all blocks and answers every block.
From the answers a block builds a small trie of just the pairs it holds, with
their counts in the whole corpus, and scores its texts with it.

Lists travel as packed arrays, one row for a block and range, so a word that
makes up a tenth of the corpus is one entry a block. ``ranges`` defaults to
``spark.sql.shuffle.partitions``; size that to the input.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.llm.blocks import U64, mixed, packed, text_blocks, unpacked
from tripmart.llm.columns import text_or_empty
from tripmart.llm.ngram_trie import PairTrie
from tripmart.session import materialize

END = mixed(np.array([0x656E64], U64))[0]
#: Bytes of text in a block.
MODEL_BLOCK = 8_000_000


def numbered_tokens(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word hashes, the most frequent first, and the number of each token's word.

    ``parts`` has word hashes and words per text; every text gets an end token.
    """
    tokens = []
    for hashes, sizes in parts:
        row = np.full(len(hashes) + len(sizes), END)
        row[np.arange(len(hashes)) + np.repeat(np.arange(len(sizes)), sizes)] = hashes
        tokens.append(row)
    words, number, counts = np.unique(np.concatenate(tokens), return_inverse=True, return_counts=True)
    order = np.argsort(-counts, kind="stable")
    rank = np.empty(len(order), np.uint32)
    rank[order] = np.arange(len(order))
    return words[order], rank[number]


def pair_keys(numbers: np.ndarray, words: np.ndarray) -> np.ndarray:
    """``context * len(words) + word`` for each token; a text's first word follows an end."""
    end = int(np.flatnonzero(words == END)[0])
    before = np.concatenate([[end], numbers[:-1]]).astype(np.int64)
    return before * len(words) + numbers


def pair_hashes(pairs: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mixed(words[pairs // len(words)] * U64(0xD6E8FEB86659FD93) + words[pairs % len(words)])


def split_by_range(hashes: np.ndarray, ranges: int) -> tuple[np.ndarray, np.ndarray]:
    """An order by range and then by the upper half of the hash, and where each range begins and ends."""
    part = (hashes & U64(0xFFFFFFFF)) % U64(ranges)
    # Tied hashes keep their order, as another task repeats this one.
    order = np.argsort(part << U64(32) | hashes >> U64(32), kind="stable")
    return order, np.searchsorted(part[order], np.arange(ranges + 1, dtype=U64))


def packed_hashes(hashes: np.ndarray, ranges: int) -> bytes:
    """Hashes of one range in the order of :func:`split_by_range`, as steps of their upper halves.

    Of the lower half the range is known, so the rest tells hashes apart.
    """
    steps = np.diff(hashes >> U64(32), prepend=U64(0))
    return packed(steps << U64(32) | (hashes & U64(0xFFFFFFFF)) // U64(ranges))


def unpacked_hashes(data: bytes) -> np.ndarray:
    """A key for each hash that :func:`packed_hashes` got, equal within a range where the hashes are."""
    keys = unpacked(data, U64)
    return np.cumsum(keys >> U64(32), dtype=U64) << U64(32) | keys & U64(0xFFFFFFFF)


BLOCK_FIELDS = (
    "block string, part int, words binary, word_counts binary, pairs binary, pair_counts binary, "
    "vocabulary binary, tokens binary, sizes binary"
)


def listed_blocks(docs: DataFrame, ranges: int) -> DataFrame:
    """For ``doc_id, text, held_out``: a row a block with its tokens, and one for each range of hashes."""
    schema = T.StructType.fromDDL(BLOCK_FIELDS)
    schema = schema.add("doc_ids", T.ArrayType(docs.schema["doc_id"].dataType)).add("held_out", T.ArrayType(T.BooleanType()))

    def block_rows(name: str, ids: pa.Array, held: np.ndarray, parts: list) -> Iterator[dict]:
        words, numbers = numbered_tokens(parts)
        sizes = np.concatenate([s for _, s in parts]) + 1
        training = np.repeat(~held, sizes)
        pairs, pair_of = np.unique(pair_keys(numbers, words), return_inverse=True)
        counts = np.bincount(numbers[training], minlength=len(words)).astype(np.uint32)
        pair_counts = np.bincount(pair_of[training], minlength=len(pairs)).astype(np.uint32)
        yield {
            "block": name, "part": -1, "vocabulary": packed(words), "tokens": packed(numbers),
            "sizes": packed(sizes.astype(np.int64)), "doc_ids": ids.to_pylist(), "held_out": held.tolist(),
        }
        order, cuts = split_by_range(words, ranges)
        hashes = pair_hashes(pairs, words)
        pair_order, pair_cuts = split_by_range(hashes, ranges)
        for r in range(ranges):
            own, own_pairs = order[cuts[r] : cuts[r + 1]], pair_order[pair_cuts[r] : pair_cuts[r + 1]]
            yield {
                "block": name, "part": r, "words": packed_hashes(words[own], ranges), "word_counts": packed(counts[own]),
                "pairs": packed_hashes(hashes[own_pairs], ranges), "pair_counts": packed(pair_counts[own_pairs]),
            }

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition, number = TaskContext.get().partitionId(), 0
        for batch in batches:
            kinds = {"block": pa.string(), "part": pa.int32(), "held_out": pa.list_(pa.bool_())}
            kinds["doc_ids"] = pa.list_(batch.schema.field("doc_id").type)
            arrow = pa.schema([(f.name, kinds.get(f.name, pa.binary())) for f in schema])
            first, parts, rows, size = 0, [], 0, 0
            blocks = text_blocks(batch.column("text"))
            for block in blocks:
                parts.append((block.word_hashes, np.bincount(block.text_of(block.words[0]), minlength=len(block))))
                rows, size = rows + len(block), size + len(block.data)
                if size >= MODEL_BLOCK or first + rows == batch.num_rows:
                    held = batch.column("held_out").slice(first, rows).to_numpy(zero_copy_only=False).astype(bool)
                    for row in block_rows(f"{partition}-{number}", batch.column("doc_id").slice(first, rows), held, parts):
                        yield pa.RecordBatch.from_pylist([row], arrow)
                    first, parts, rows, size, number = first + rows, [], 0, 0, number + 1
    return docs.mapInArrow(listed, schema)


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """Each key's count over all lists, list by list; and the counts of the distinct keys."""
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(place, np.concatenate(counts), len(distinct)).astype(np.int64)
    return np.split(total[place], np.cumsum([len(k) for k in keys])[:-1]), total


def answer_blocks(lists: pd.DataFrame) -> pd.DataFrame:
    """Corpus counts of the words and pairs that each block lists in one range."""
    of = lambda column, kind: [unpacked(x, kind) for x in lists[column]]
    words, distinct = _summed([unpacked_hashes(x) for x in lists["words"]], of("word_counts", np.uint32))
    pairs, _ = _summed([unpacked_hashes(x) for x in lists["pairs"]], of("pair_counts", np.uint32))
    return pd.DataFrame(
        {
            "block": lists["block"],
            "part": lists["part"],
            "words": [packed(x) for x in words],
            "pairs": [packed(x) for x in pairs],
            "tokens": distinct.sum(),
            "distinct": (distinct > 0).sum(),
        }
    )


def score_texts(docs: DataFrame, held_out: Column, prior: float = 200.0, ranges: int | None = None) -> DataFrame:
    """Score every text with a model of the texts that aren't held out.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score``. Tokens are the words, ASCII letters lowered, and one end a text;
    ``n_known`` of them occur in training texts. ``base_score`` is the log10
    probability under single words with one added to each count, ``score``
    that under word pairs, which fall back to single words with the weight of
    ``prior`` occurrences. A null or empty text is one end token.
    """
    spark = docs.sparkSession
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    plain = docs.select(
        "doc_id",
        F.translate(text_or_empty("text"), upper, lower).alias("text"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
    )
    listed = materialize(listed_blocks(plain, ranges), "model-blocks")
    answers = materialize(
        listed.where("part >= 0")
        .select("block", "part", "words", "word_counts", "pairs", "pair_counts")
        .groupBy("part")
        .applyInPandas(answer_blocks, "block string, part int, words binary, pairs binary, tokens long, distinct long"),
        "model-counts",
    )
    totals = answers.groupBy("part").agg(F.first("tokens").alias("t"), F.first("distinct").alias("d"))
    total, distinct = (int(x or 0) for x in totals.agg(F.sum("t"), F.sum("d")).first())
    fields = T.StructType([docs.schema["doc_id"]]).add("held_out", "boolean")
    for name in ("n_tokens", "n_known", "train_tokens"):
        fields = fields.add(name, "long")
    fields = fields.add("base_score", "double").add("score", "double")

    def score_block(texts: pd.DataFrame, counted: pd.DataFrame) -> pd.DataFrame:
        text, counted = texts.iloc[0], counted.sort_values("part")
        words, numbers = unpacked(text["vocabulary"], U64), unpacked(text["tokens"], np.uint32)
        sizes = unpacked(text["sizes"], np.int64)
        keys = pair_keys(numbers, words)
        pairs = np.unique(keys)

        def in_place(column: str, hashes: np.ndarray) -> np.ndarray:
            out = np.empty(len(hashes), np.int64)
            out[split_by_range(hashes, ranges)[0]] = np.concatenate([unpacked(x, np.int64) for x in counted[column]])
            return out

        counts = in_place("words", words)
        built = PairTrie.build(counts, pairs, in_place("pairs", pair_hashes(pairs, words)), total, distinct, prior)
        trie = PairTrie.from_buffer(built.to_bytes())
        single = np.log10((counts + 1) / (total + distinct + 1))
        ends = np.cumsum(sizes)
        per_text = lambda values: np.add.reduceat(values, ends - sizes)
        scores = np.concatenate(
            [trie.score(keys[i : i + 500_000] // len(words), numbers[i : i + 500_000].astype(np.int64)) for i in range(0, len(keys), 500_000)]
        )
        return pd.DataFrame(
            {
                "doc_id": list(text["doc_ids"]),
                "held_out": list(text["held_out"]),
                "n_tokens": sizes,
                "n_known": per_text((counts[numbers] > 0).astype(np.int64)),
                "train_tokens": total,
                "base_score": per_text(single[numbers]),
                "score": per_text(scores),
            }
        )

    texts = listed.where("part < 0").select("block", "vocabulary", "tokens", "sizes", "doc_ids", "held_out")
    counted = answers.select("block", "part", "words", "pairs")
    return texts.groupBy("block").cogroup(counted.groupBy("block")).applyInPandas(score_block, fields)
