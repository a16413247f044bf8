"""Texts whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

Equal texts are one node. Nodes that agree in a band of MinHash values are
candidates. Two candidates' values are compared a few at a time, and the pair
is dropped as soon as the probability that it reaches the threshold, given the
matches so far, is below a tolerance; the rest are verified on the full sets.

A group of candidates is never turned into rows of pairs. A task compares them
as arrays and returns a row a node: how many links it has and the smallest node
it hangs together with. Large groups are cut into blocks, and each two blocks
meet in one task, so a group's size bounds neither memory nor the number of
tasks. A pair that agrees in several bands counts in the first of them only.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.blocks import U64, TextBlock, packed, shingles, text_blocks, unpacked
from tripmart.llm.columns import text_or_empty, unused_names
from tripmart.llm.components import connected_components
from tripmart.session import materialize

#: MinHash values a text, values in a band, and bands: of pairs at 0.8, one in 21 million shares no band.
VALUES, WIDTH, BANDS = 128, 4, 32
#: Values compared before the next decision.
STEP = 16
#: Nodes of a candidate group that one task compares with as many others.
GROUP_BLOCK = 1000
#: Size of the bitmap that picks the texts to compare, 2 MB; a small one lets more texts through than needed.
FILTER_BITS = 24

_random = np.random.default_rng(77)
FACTORS = _random.integers(1, 2**31, VALUES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
TERMS = _random.integers(0, 2**32, VALUES, dtype=np.uint32)


def text_shingles(block: TextBlock, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``words`` words, text by text, and how many each text has.

    A text with fewer words, but at least one, has a single shingle of them all.
    """
    hashes, text = block.word_hashes, block.text_of(block.words[0])
    sizes = np.bincount(text, minlength=len(block))
    runs = shingles(hashes, words)
    inside = text[: len(runs)] == text[words - 1 : words - 1 + len(runs)]
    short = np.flatnonzero((sizes > 0) & (sizes < words))
    ends = np.cumsum(sizes)
    extra = [shingles(hashes[ends[i] - sizes[i] : ends[i]], sizes[i])[0] for i in short]
    found, of = np.concatenate([runs[inside], np.array(extra, U64)]), np.concatenate([text[: len(runs)][inside], short])
    order = np.argsort(of, kind="stable")
    return found[order], np.bincount(of, minlength=len(block)).astype(np.int64)


def minhash(text: Column, words: int = 5) -> Column:
    """The text's MinHash values as binary; null if it has no word."""

    def sign(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            out: list[bytes | None] = []
            for block in text_blocks(texts):
                hashes, sizes = text_shingles(block, words)
                hashes = (hashes >> U64(32)).astype(np.uint32)
                full = np.flatnonzero(sizes)
                values = np.empty((VALUES, len(full)), np.uint32)
                starts = (np.cumsum(sizes) - sizes)[full]
                for k in range(VALUES if len(full) else 0):
                    values[k] = np.minimum.reduceat(hashes * FACTORS[k] + TERMS[k], starts)
                rows: list[bytes | None] = [None] * len(block)
                for i, row in zip(full.tolist(), np.ascontiguousarray(values.T)):
                    rows[i] = row.tobytes()
                out += rows
            yield pa.array(out, pa.binary())

    sign.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(sign, "binary")(text)


def node_filter(nodes: DataFrame, bits: int) -> np.ndarray:
    """A bitmap of ``2**bits`` entries with the top bits of every ``node`` set."""
    chunk = 16

    def mark(rows: pd.DataFrame) -> pd.DataFrame:
        flags = np.zeros(1 << chunk, bool)
        flags[rows["entry"].to_numpy() & ((1 << chunk) - 1)] = True
        return pd.DataFrame({"chunk": rows["chunk"].iloc[:1], "flags": [np.packbits(flags).tobytes()]})

    entry = F.shiftrightunsigned("node", 64 - bits)
    marked = nodes.select(entry.alias("entry")).distinct().withColumn("chunk", F.shiftright("entry", chunk))
    out = np.zeros((1 << bits) // 8, np.uint8)
    for row in marked.groupBy("chunk").applyInPandas(mark, "chunk long, flags binary").collect():
        at = row["chunk"] << chunk >> 3
        out[at : at + (1 << chunk) // 8] = np.frombuffer(row["flags"], np.uint8)
    return out


def shingle_sets(texts: DataFrame, nodes: DataFrame, words: int, bits: int) -> DataFrame:
    """``node, shingles`` for each of ``nodes``: its distinct shingle hashes, ascending and packed as steps.

    The texts stay where they are; a bitmap of fixed size tells which of them
    may be asked for, and each task takes one of equal texts.
    """
    asked = node_filter(nodes, bits)

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            node = batch.column("node").to_numpy()
            entry = (node.view(U64) >> U64(64 - bits)).astype(np.int64)
            chosen = np.flatnonzero(asked[entry >> 3] >> (7 - (entry & 7)).astype(np.uint8) & 1)
            chosen = np.array([i for i in chosen.tolist() if not (node[i] in seen or seen.add(node[i]))], np.int64)
            first = 0
            for block in text_blocks(batch.column("text").take(pa.array(chosen))):
                hashes, sizes = text_shingles(block, words)
                parts = np.split((hashes >> U64(32)).astype(np.uint32), np.cumsum(sizes)[:-1])
                sets = [packed(np.diff(np.unique(p), prepend=np.uint32(0))) for p in parts]
                own = node[chosen[first : first + len(block)]]
                first += len(block)
                yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(sets, pa.binary())], names=["node", "shingles"])

    found = texts.select("node", "text").mapInArrow(collect, "node long, shingles binary")
    return found.join(nodes, "node", "left_semi").dropDuplicates(["node"])


def least_matches(threshold: float, tolerance: float) -> list[int]:
    """After each step, the fewest matching values with which a pair goes on.

    With a uniform prior, the similarity is at least ``threshold`` given ``m``
    matches of ``n`` with the probability that a binomial variable of ``n + 1``
    draws at ``threshold`` is at most ``m``.
    """
    out = []
    for n in range(STEP, VALUES + 1, STEP):
        chance, m = 0.0, -1
        while chance < tolerance:
            m += 1
            chance += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        out.append(m)
    return out


def linked_in_group(
    band: int, values: np.ndarray, sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, threshold: float, least: list[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """For each place in ``left``, the places in ``right`` that are similar to it and agree first in ``band``.

    With the same places on both sides, each pair comes once.
    """
    same = left is right
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    mark = np.zeros(flat.max(initial=0) + 1, np.int64)
    earlier = values[:, : band * WIDTH].reshape(len(values), band, WIDTH)
    for place, i in enumerate(left):
        others = right[place + 1 :] if same else right
        if band:
            others = others[~(earlier[others] == earlier[i]).all(axis=2).any(axis=1)]
        matches = np.zeros(len(others), np.int64)
        for k, enough in enumerate(least):
            part = slice(k * STEP, (k + 1) * STEP)
            matches += (values[others, part] == values[i, part]).sum(axis=1)
            others, matches = others[matches >= enough], matches[matches >= enough]
        if not len(others):
            continue
        mark[flat[starts[i] : starts[i] + sizes[i]]] = 1
        ends = np.cumsum(sizes[others])
        inside = flat[np.arange(ends[-1]) + np.repeat(starts[others] - ends + sizes[others], sizes[others])]
        shared = np.add.reduceat(mark[inside], ends - sizes[others])
        mark[flat[starts[i] : starts[i] + sizes[i]]] = 0
        found = others[shared >= threshold * (sizes[i] + sizes[others] - shared) - 1e-9]
        if len(found):
            yield i, found


def near_links(texts: DataFrame, signed: DataFrame, threshold: float, tolerance: float, words: int) -> DataFrame:
    """``node, root, links``: rows for every node with links; sum the links of a node.

    ``texts`` has ``node, text`` and ``signed`` a row ``node, values`` for each node.
    """
    keys = F.array(*[F.xxhash64(F.substring("values", 1 + 4 * WIDTH * b, 4 * WIDTH), F.lit(b)) for b in range(BANDS)])
    bands = signed.where("values is not null").select("node", F.posexplode(keys).alias("band", "key"))
    shared = bands.groupBy("band", "key").agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("node")).alias("who")).where("size > 1")
    # Where the same nodes agree in several bands, all their pairs count in the first.
    shared = shared.groupBy("size", "who").agg(F.min(F.struct("band", "key")).alias("first")).select("first.*", "size")
    members = materialize(bands.join(shared, ["band", "key"]), "candidates")
    nodes = materialize(members.select("node").distinct(), "candidate-nodes")
    sets = shingle_sets(texts, nodes, words, FILTER_BITS)
    full = nodes.join(signed, "node").join(sets, "node").select("node", "values", "shingles")

    blocks = F.ceil(F.col("size") / GROUP_BLOCK)
    cut = members.withColumn("own", F.pmod(F.xxhash64("node", F.lit(1)), blocks)).withColumn(
        "other", F.explode(F.sequence(F.lit(0), blocks - 1))
    )
    ranges = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    met = cut.select("node", "band", "key", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    met = met.withColumn("part", F.pmod(F.xxhash64("band", "key", "low", "high"), F.lit(4 * ranges)))
    least = least_matches(threshold, tolerance)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        nodes = rows["node"].to_numpy()
        values = np.frombuffer(b"".join(rows["values"]), np.uint32).reshape(-1, VALUES)
        links, root = np.zeros(len(rows), np.int64), nodes.copy()
        for (band, _, low, high), of in rows.groupby(["band", "key", "low", "high"]).indices.items():
            if len(of) < 2:
                continue
            sets = [np.cumsum(unpacked(rows["shingles"].iat[i], np.uint32), dtype=np.uint32) for i in of]
            every, own = np.arange(len(of)), rows["own"].to_numpy()[of]
            left, right = (every, every) if low == high else (every[own == low], every[own == high])
            if low == high:
                right = left
            hangs = every.copy()

            def top(i: int) -> int:
                while hangs[i] != i:
                    hangs[i] = i = hangs[hangs[i]]
                return i

            for i, found in linked_in_group(band, values[of], sets, left, right, threshold, least):
                links[of[i]] += len(found)
                links[of[found]] += 1
                for j in found[hangs[found] != hangs[i]]:
                    hangs[top(j)] = top(i)
            tops = np.array([top(i) for i in every])
            smallest = np.full(len(of), np.iinfo(np.int64).max)
            np.minimum.at(smallest, tops, nodes[of])
            root[of] = smallest[tops]
        kept = links > 0
        return pd.DataFrame({"node": nodes[kept], "root": root[kept], "links": links[kept]})

    return met.join(full, "node").groupBy("part").applyInPandas(compare, "node long, root long, links long")


def near_duplicate_classes(docs: DataFrame, threshold: float = 0.8, tolerance: float = 1e-9, words: int = 5) -> DataFrame:
    """``doc_id, text_id, root, class_id, n_copies, n_links`` for each row of ``docs``.

    ``class_id`` is the smallest ``doc_id`` of all texts that hang together by
    links, ``n_copies`` the number of rows with the same text and ``n_links``
    the number of different texts similar to it. Null counts as an empty text;
    texts without a word are only ever in a class with equal ones. ``text_id``
    is a 64-bit hash of the text and ``root`` the smallest one of the class,
    which tells classes apart even if all their documents lack an id.

    Of pairs just at 0.8, the default ``tolerance`` drops one in 100 million
    before their sets are compared; with 1e-5 it would be one in 12,000.
    """
    texts = docs.select("doc_id", text_or_empty("text").alias("text")).withColumn("node", F.xxhash64("text"))
    signed = materialize(texts.select("doc_id", "node", minhash(F.col("text"), words).alias("values")), "signatures")
    nodes = signed.groupBy("node").agg(F.min("doc_id").alias("first"), F.count("*").alias("n_copies"))
    once = signed.dropDuplicates(["node"]).select("node", "values")
    links = materialize(near_links(texts.select("node", "text"), once, threshold, tolerance, words), "links")
    roots = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("node").agg(F.sum("links").alias("n_links"))
    placed = nodes.join(roots, "node", "left").join(counts, "node", "left")
    placed = materialize(placed.withColumn("root", F.coalesce("root", "node")), "classes")
    classes = placed.groupBy("root").agg(F.min("first").alias("class_id"))
    known = placed.join(classes, "root").select("node", "root", "class_id", "n_copies", F.coalesce("n_links", F.lit(0)).alias("n_links"))
    return signed.select("doc_id", "node").join(known, "node").withColumnRenamed("node", "text_id").select(
        "doc_id", "text_id", "root", "class_id", "n_copies", "n_links"
    )


def one_of_each_class(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The row of ``docs`` with the smallest ``doc_id`` (null last) of each near-duplicate class, unchanged.

    Rows that repeat both id and text are one document, of which one row stays.
    """
    classes = near_duplicate_classes(docs, threshold)
    place = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "text_id")
    doc, text, own = unused_names(docs, "_doc", "_text", "_own")
    first = classes.groupBy("root").agg(F.min(place).alias("first"))
    first = materialize(first.select(F.col("first.doc_id").alias(doc), F.col("first.text_id").alias(text)), "kept-documents")
    keyed = docs.withColumn(own, F.xxhash64(text_or_empty("text")))
    kept = keyed.join(first, keyed["doc_id"].eqNullSafe(first[doc]) & (keyed[own] == first[text]), "left_semi")
    return kept.dropDuplicates(["doc_id", own]).drop(own)
