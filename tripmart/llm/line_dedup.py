"""Remove lines that repeat or nearly repeat an earlier line of any document.

A line is the set of its five-word shingles (a shorter line is one shingle).
Two lines match if the sets' Jaccard similarity is 0.8 or more. The join is
exact:

- the shingles of a line are ordered by how rare they are in the corpus, and
  only the first ones are indexed: lines that match share one of those;
- lines that share one are compared only if their lengths, and the places of
  the shared shingle in both, leave room for enough overlap;
- what is left is verified on the full sets.

Rarity is counted in a table of fixed size, by hash. Sharing an entry can cost
time, but not a match, as any one order makes the join exact.

The index travels as packed arrays, split by hash of the shingle, with one
entry for a line however often its block of texts repeats it. Lines that are
nearly the same share many shingles; the full sets travel once for each
different group of lines, not for every shingle that brings it together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.llm.blocks import U64, TextBlock, mixed, packed, text_blocks, unpacked
from tripmart.llm.columns import WORD, text_or_empty, unused_names
from tripmart.llm.near_duplicates import node_filter, text_shingles
from tripmart.session import materialize

#: Entries of the table of shingle counts.
COUNTERS = 1 << 16
#: Bytes of text whose lists are packed together.
PACKED_BYTES = 16_000_000
#: Lines that share a shingle are compared in blocks of this many.
GROUP_BLOCK = 1000


def line_block(block: TextBlock) -> tuple[TextBlock, np.ndarray, np.ndarray]:
    """The lines of all texts as texts of their own, the text each is in and its number there, from 0 on."""
    bounds = np.union1d(block.bounds, np.flatnonzero(block.data == 10) + 1)
    lines = TextBlock(block.data, bounds)
    text = block.text_of(bounds[:-1])
    return lines, text, np.arange(len(lines)) - np.searchsorted(bounds, block.bounds)[text]


def shingle_counts(docs: DataFrame, words: int) -> np.ndarray:
    """How many shingles of all lines fall on each entry of the table."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                tokens, _ = text_shingles(line_block(block)[0], words)
                total += np.bincount((tokens >> U64(48)).astype(np.int64), minlength=COUNTERS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["entry", "n"])

    rows = docs.select("text").mapInArrow(count, "entry long, n long").groupBy("entry").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(COUNTERS, np.int64)
    out[rows["entry"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return out


def ordered_sets(tokens: np.ndarray, sizes: np.ndarray, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each line, rarest first, and how many each line has.

    ``rarity`` is the rank of each entry of the table of counts, all different.
    """
    line = np.repeat(np.arange(len(sizes), dtype=np.min_scalar_type(len(sizes))), sizes)
    # An entry is the upper 16 bits of its shingles, so its rank can take their place.
    ranked = rarity[(tokens >> U64(48)).astype(np.int64)].astype(U64) << U64(48) | tokens & U64((1 << 48) - 1)
    order = np.argsort(ranked)
    order = order[np.argsort(line[order], kind="stable")]
    tokens, line = tokens[order], line[order]
    new = np.ones(len(tokens), bool)
    new[1:] = (tokens[1:] != tokens[:-1]) | (line[1:] != line[:-1])
    return tokens[new], np.bincount(line[new], minlength=len(sizes))


def line_nodes(lines: TextBlock, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The lines with a word, an id for the shingles of each, and the shingles and sizes of all lines.

    Lines with the same shingles in any order have the same id.
    """
    tokens, sizes = text_shingles(lines, words)
    full = np.flatnonzero(sizes)
    if not len(full):
        return full, np.zeros(0, np.int64), tokens, sizes
    sums = np.add.reduceat(mixed(tokens), (np.cumsum(sizes) - sizes)[full])
    return full, mixed(sums + sizes[full].astype(U64)).view(np.int64), tokens, sizes


def line_places(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id, text_id, line, node`` for every line that has a word."""
    schema = T.StructType([docs.schema["doc_id"]]).add("text_id", "long").add("line", "long").add("node", "long")

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for block in text_blocks(batch.column("text")):
                lines, text, number = line_block(block)
                full, nodes, _, _ = line_nodes(lines, words)
                at = pa.array(first + text[full])
                first += len(block)
                columns = [batch.column("doc_id").take(at), batch.column("text_id").take(at), pa.array(number[full]), pa.array(nodes)]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return docs.select("doc_id", "text_id", "text").mapInArrow(places, schema)


def line_index(docs: DataFrame, rarity: np.ndarray, threshold: float, words: int, ranges: int) -> DataFrame:
    """The first shingles of each line as packed arrays, a row for each block of texts and range of hashes."""

    def entries(block: TextBlock) -> tuple[np.ndarray, ...]:
        """Node, size, shingle and its place for the first shingles of each different line."""
        lines, _, _ = line_block(block)
        full, nodes, tokens, sizes = line_nodes(lines, words)
        tokens, sizes = ordered_sets(tokens, sizes, rarity)
        starts = (np.cumsum(sizes) - sizes)[full]
        distinct, which = np.unique(nodes, return_index=True)
        n = sizes[full][which]
        prefix = n - np.ceil(threshold * n - 1e-9).astype(np.int64) + 1
        place = np.arange(prefix.sum()) - np.repeat(np.cumsum(prefix) - prefix, prefix)
        chosen = tokens[np.repeat(starts[which], prefix) + place]
        return np.repeat(distinct, prefix), np.repeat(n, prefix), chosen, place

    def rows_of(blocks: list[tuple[np.ndarray, ...]]) -> list[pa.Array]:
        node, size, chosen, place = (np.concatenate(c) for c in zip(*blocks))
        once = np.unique(mixed(chosen) ^ node.view(U64), return_index=True)[1]
        node, size, chosen, place = node[once], size[once], chosen[once], place[once]
        part = ((chosen & U64(0xFFFFFFFF)) % U64(ranges)).astype(np.int64)
        # Within a range the upper half is enough: a chance match costs a comparison, no more.
        upper = (chosen >> U64(32)).astype(np.uint32)
        order = np.argsort(part.astype(U64) << U64(32) | upper)
        cuts = np.searchsorted(part[order], np.arange(ranges + 1))
        own = [order[a:b] for a, b in zip(cuts, cuts[1:]) if b > a]
        columns = [
            [packed(np.diff(upper[o], prepend=np.uint32(0))) for o in own],
            [packed(node[o]) for o in own],
            [packed(place[o].astype(np.uint32)) for o in own],
            [packed(size[o].astype(np.uint32)) for o in own],
        ]
        return [pa.array([part[o[0]] for o in own], pa.int64()), *[pa.array(c, pa.binary()) for c in columns]]

    names = ["part", "tokens", "nodes", "places", "sizes"]

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Texts are hashed in small blocks, but lists of several blocks are packed together, so that they pack well.
        waiting, size = [], 0
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                waiting.append(entries(block))
                size += len(block.data)
                if size >= PACKED_BYTES:
                    yield pa.RecordBatch.from_arrays(rows_of(waiting), names)
                    waiting, size = [], 0
        if waiting:
            yield pa.RecordBatch.from_arrays(rows_of(waiting), names)

    return docs.select("text").mapInArrow(listed, "part long, tokens binary, nodes binary, places binary, sizes binary")


def shared_tokens(index: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """The entries of one range whose shingle is indexed for several different lines.

    ``group`` is a hash of the lines that share the shingle.
    """
    of = lambda column, kind: np.concatenate([unpacked(x, kind) for x in index[column]])
    tokens = np.concatenate([np.cumsum(unpacked(x, np.uint32), dtype=np.uint32) for x in index["tokens"]])
    nodes, places, sizes = of("nodes", np.int64), of("places", np.uint32), of("sizes", np.uint32)
    order = np.lexsort((nodes, tokens))
    tokens, nodes = tokens[order], nodes[order]
    new = np.ones(len(tokens), bool)
    new[1:] = (tokens[1:] != tokens[:-1]) | (nodes[1:] != nodes[:-1])
    order, tokens, nodes = order[new], tokens[new], nodes[new]
    # Of those, only lines with another of fitting length beside them.
    by_size = np.lexsort((sizes[order], tokens))
    order, tokens, nodes = order[by_size], tokens[by_size], nodes[by_size]
    size = sizes[order]
    fits = np.zeros(len(tokens) + 1, bool)
    fits[1:-1] = (tokens[1:] == tokens[:-1]) & (size[:-1] >= threshold * size[1:] - 1e-9)
    kept = fits[1:] | fits[:-1]
    order, tokens, nodes = order[kept], tokens[kept], nodes[kept]
    _, starts, counts = np.unique(tokens, return_index=True, return_counts=True)
    groups = mixed(np.add.reduceat(mixed(nodes.view(U64)), starts) + counts.astype(U64)).view(np.int64)
    return pd.DataFrame(
        {
            "group": np.repeat(groups, counts),
            "node": nodes,
            "place": places[order].astype(np.int64),
            "size": sizes[order].astype(np.int64),
            "together": np.repeat(counts, counts),
        }
    )


def line_groups(index: DataFrame, threshold: float) -> DataFrame:
    """The different groups of lines that share an indexed shingle, a row for each line of each group.

    ``place`` is that of the first shingle that brings the group together. All
    lines have their shingles in the same order, so it is the same one for each.
    """
    fields = "group long, node long, place long, size long, together long"
    shared = index.groupBy("part").applyInPandas(lambda rows: shared_tokens(rows, threshold), fields)
    return shared.groupBy("group", "node").agg(*[F.min(c).alias(c) for c in ("place", "size", "together")])


def line_sets(docs: DataFrame, nodes: DataFrame, words: int, bits: int) -> DataFrame:
    """``node, shingles`` for each of ``nodes``.

    The texts are read once more and stay where they are; a bitmap of fixed size
    tells which of their lines may be asked for.
    """
    asked = node_filter(nodes, bits)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                lines, _, _ = line_block(block)
                full, found, tokens, sizes = line_nodes(lines, words)
                entry = (found.view(U64) >> U64(64 - bits)).astype(np.int64)
                chosen = np.flatnonzero(asked[entry >> 3] >> (7 - (entry & 7)).astype(np.uint8) & 1)
                chosen = chosen[np.unique(found[chosen], return_index=True)[1]]
                ends = np.cumsum(sizes)[full[chosen]]
                # The index has matched the upper halves, so these tell apart what is equal there.
                lower = (tokens & U64(0xFFFFFFFF)).astype(np.uint32)
                sets = [np.unique(lower[e - n : e]).tobytes() for e, n in zip(ends, sizes[full[chosen]])]
                yield pa.RecordBatch.from_arrays([pa.array(found[chosen]), pa.array(sets, pa.binary())], ["node", "shingles"])

    found = docs.select("text").mapInArrow(cut, "node long, shingles binary")
    return found.join(nodes, "node", "left_semi").dropDuplicates(["node"])


def later_matches(members: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """The nodes that match one which occurs earlier, among those that share a shingle.

    Once a line has matched, nothing later is compared to find out about it, so
    a group of variants of one line costs a pass or two, not all its pairs.
    """
    members = members.sort_values(["missing", "doc_key", "text_id", "line"], kind="stable", ignore_index=True)
    gone = np.zeros(len(members), bool)
    every = [np.frombuffer(x, np.uint32) for x in members["shingles"]]
    columns = [members[c].to_numpy() for c in ("size", "place", "own")]
    for (_, low, high), of in members.groupby(["group", "low", "high"]).indices.items():
        sets = [every[i] for i in of]
        size, place, own = (c[of] for c in columns)
        open_ = np.ones(len(of), bool)
        for i in range(len(of) - 1):
            later = slice(i + 1, None)
            # If this is the first shingle that both have, the overlap is in what follows it.
            room = np.minimum(size[i] - place[i], size[later] - place[later])
            near = open_[later] & (room >= threshold / (1 + threshold) * (size[i] + size[later]) - 1e-9)
            near &= np.minimum(size[i], size[later]) >= threshold * np.maximum(size[i], size[later]) - 1e-9
            if low != high:
                near &= own[later] != own[i]
            for j in (np.flatnonzero(near) + i + 1).tolist():
                both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                open_[j] = both < threshold * (size[i] + size[j] - both) - 1e-9
        gone[of[~open_]] = True
    return pd.DataFrame({"node": members["node"].to_numpy()[gone]})


def kept_lines(docs: DataFrame, threshold: float, words: int, filter_bits: int) -> DataFrame:
    """``doc_id, text_id, kept``: the numbers of the lines that stay, for texts that keep any."""
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rarity = np.argsort(np.argsort(shingle_counts(docs, words), kind="stable")).astype(np.uint16)
    place = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "text_id", "line")
    firsts = line_places(docs, words).groupBy("node").agg(F.min(place).alias("first"))
    firsts = materialize(firsts.select("node", "first.*"), "first-lines")

    index = line_index(docs, rarity, threshold, words, ranges)
    shared = materialize(line_groups(index, threshold), "line-groups")
    nodes = materialize(shared.select("node").distinct(), "compared-lines")
    sets = line_sets(docs, nodes, words, filter_bits)
    needed = firsts.join(nodes, "node")
    key = F.coalesce("doc_id", F.lit("0").cast(docs.schema["doc_id"].dataType)).alias("doc_key")
    full = needed.select("node", "missing", key, "text_id", "line").join(sets, "node")

    blocks = F.ceil(F.col("together") / GROUP_BLOCK)
    cut = shared.withColumn("own", F.pmod(F.xxhash64("node", F.lit(1)), blocks))
    cut = cut.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    met = cut.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")).drop("other", "together")
    met = met.withColumn("part", F.pmod(F.xxhash64("group", "low", "high"), F.lit(4 * ranges)))
    later = met.join(full, "node").groupBy("part").applyInPandas(lambda rows: later_matches(rows, threshold), "node long")
    kept = firsts.join(later.distinct(), "node", "left_anti")
    return kept.groupBy("doc_id", "text_id").agg(F.collect_list("line").alias("kept"))


def drop_repeated_lines(docs: DataFrame, threshold: float = 0.8, words: int = 5, filter_bits: int = 24) -> DataFrame:
    """``docs`` with the lines that match an earlier one taken out of ``text``, and a last column ``lines``.

    Earlier means a smaller ``doc_id`` (null last), or the same document and a
    smaller line number. Every line of the input counts, also one that goes
    itself. ``lines`` is a struct of ``total`` and ``removed``, both of lines
    with a word; lines without one stay. A null text becomes an empty one. Rows
    equal in id and text count as one document and keep the same lines. A
    column of ``docs`` called ``lines`` is replaced.

    ``filter_bits`` sizes the bitmap that picks the lines to compare, 2 MB by
    default. Raise it with the input: one that is too small lets more lines
    through than needed.
    """
    docs = docs.drop("lines")
    text_id, other_id, other_doc, kept = unused_names(docs, "_text", "_other", "_doc", "_kept")
    text = text_or_empty("text")
    found = kept_lines(docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_id")), threshold, words, filter_bits)
    found = found.select(F.col("doc_id").alias(other_doc), F.col("text_id").alias(other_id), F.col("kept").alias(kept))
    keyed = docs.withColumn("text", text).withColumn(text_id, F.xxhash64("text"))
    joined = keyed.join(found, keyed["doc_id"].eqNullSafe(found[other_doc]) & (keyed[text_id] == found[other_id]), "left")

    def has_word(line: Column) -> Column:
        return line.rlike(WORD)

    split = F.split("text", "\n", -1)
    stay = F.coalesce(F.col(kept), F.array().cast("array<bigint>"))
    left = F.filter(split, lambda line, i: ~has_word(line) | F.array_contains(stay, i.cast("long")))
    total = F.size(F.filter(split, has_word))
    counts = F.struct(total.cast("long").alias("total"), (total - F.size(stay)).cast("long").alias("removed"))
    done = joined.withColumn("lines", counts).withColumn("text", F.array_join(left, "\n"))
    return done.drop(text_id, other_id, other_doc, kept)
