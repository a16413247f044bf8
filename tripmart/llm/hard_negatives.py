"""Hard negatives for contrastive training: rows of another label almost as close to an anchor as its positives.

Closeness is the inner product of whole-number vectors. Both searches, for the
nearest rows of an anchor's label and for rows of other labels within a band of
scores, prune by coordinates. Rows are put into buckets by length. From a bound
on the score, a bucket's greatest length gives a bound on the angle to the
anchor, and that a range for each coordinate of the row's direction. The sorted
lists of the anchor's few largest coordinates are cut to these ranges, and rows
in all of them are verified exactly.

Anchors and rows meet in groups of bounded size, each a block of anchors with a
part of the rows, so that neither all anchors nor all rows are ever in one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.session import materialize

#: Anchors in a block and rows in a part, on average.
GROUP_ROWS = 8192
BUCKET_ROWS = 2048
#: Coordinates of an anchor whose lists are cut.
FOCUS = 3
#: Other anchors that give a first bound on the score of an anchor's positives.
SEED_ROWS = 256
#: How much the ranges are widened, so that rounding loses no row.
MARGIN = 1e-5

POSITIVE_SCHEMA = "anchor long, row long, id long, score long"
NEGATIVE_SCHEMA = "anchor long, positive int, row long, id long, score long"


def matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of whole numbers, shorter ones filled up with zeros."""
    lists = vectors.combine_chunks()
    values, sizes = lists.flatten().to_numpy(zero_copy_only=False), np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width))
    out[np.arange(width) < sizes[:, None]] = values
    return out


def products(rows: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products: in doubles where these hold all sums, else in 64-bit integers."""
    most = np.abs(rows).max(initial=0) * np.abs(vectors).max(initial=0) * rows.shape[1]
    if most < 2**53:
        return (rows @ vectors).astype(np.int64)
    return rows.astype(np.int64) @ vectors.astype(np.int64)


@dataclass
class Bucket:
    """Rows of similar length: where they stand in the part, their vectors, directions and sorted coordinate lists."""

    places: np.ndarray
    vectors: np.ndarray
    longest: float
    directions: np.ndarray
    order: np.ndarray
    lists: np.ndarray

    @staticmethod
    def split(vectors: np.ndarray) -> Iterator["Bucket"]:
        """Buckets of a part's rows, longest first."""
        lengths = np.sqrt((vectors**2).sum(axis=1))
        by_length = np.argsort(-lengths, kind="stable")
        for first in range(0, len(by_length), BUCKET_ROWS):
            places = by_length[first : first + BUCKET_ROWS]
            directions = (vectors[places] / np.maximum(lengths[places], 1e-300)[:, None]).T.copy()
            order = np.argsort(directions, axis=1, kind="stable")
            lists = np.take_along_axis(directions, order, axis=1)
            yield Bucket(places, vectors[places], lengths[places[0]], directions, order, lists)

    def reaching(self, direction: np.ndarray, focus: np.ndarray, length: float, bound: float) -> np.ndarray:
        """Rows whose product with an anchor of this direction and length can reach ``bound``."""
        if bound <= 0:
            return np.arange(len(self.places))
        cosine = bound / max(length * self.longest, 1e-300)
        if cosine > 1 + MARGIN:
            return np.zeros(0, np.int64)
        widest, angles = np.arccos(min(cosine, 1.0)), np.arccos(np.clip(direction[focus], -1, 1))
        low = np.cos(np.minimum(angles + widest, np.pi)) - MARGIN
        high = np.cos(np.maximum(angles - widest, 0)) + MARGIN
        cuts = [(np.searchsorted(self.lists[f], a), np.searchsorted(self.lists[f], b, "right")) for f, a, b in zip(focus, low, high)]
        shortest = min(range(len(cuts)), key=lambda i: cuts[i][1] - cuts[i][0])
        found = self.order[focus[shortest], slice(*cuts[shortest])]
        for i, f in enumerate(focus):
            if i != shortest:
                values = self.directions[f][found]
                found = found[(values >= low[i]) & (values <= high[i])]
        return found


@dataclass
class Group:
    """A block of anchors and a part of the rows."""

    anchors: pa.Table
    rows: pa.Table
    width: int

    def __post_init__(self) -> None:
        self.vectors = matrix(self.anchors["vector"], self.width)
        self.lengths = np.sqrt((self.vectors**2).sum(axis=1))
        self.directions = self.vectors / np.maximum(self.lengths, 1e-300)[:, None]
        self.focus = np.argsort(-np.abs(self.directions), axis=1, kind="stable")[:, :FOCUS]
        self.numbers = self.rows["row"].to_numpy()
        self.ids, self.labels = self.rows["id"].to_numpy(), self.rows["label"].to_numpy()
        self.buckets = list(Bucket.split(matrix(self.rows["vector"], self.width)))

    def reaching(self, anchor: int, bucket: Bucket, bound: float) -> tuple[np.ndarray, np.ndarray]:
        """Places and exact scores of the bucket's rows that reach ``bound`` with an anchor, and maybe others."""
        found = bucket.reaching(self.directions[anchor], self.focus[anchor], self.lengths[anchor], bound)
        return bucket.places[found], products(bucket.vectors[found], self.vectors[anchor])

    def first(self, places: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
        """Which of the rows come first: higher scores, then smaller ids."""
        if len(scores) > 4 * count:
            # Only rows that reach the last score needed have to be sorted.
            some = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
            return some[self.first(places[some], scores[some], count)] if len(some) < len(scores) else self.sorted(places, scores)[:count]
        return self.sorted(places, scores)[:count]

    def sorted(self, places: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return np.lexsort([self.numbers[places], self.ids[places], -scores])


def _first_bounds(group: Group, labels: np.ndarray, count: int) -> np.ndarray:
    """For each anchor a score that ``count`` other rows of its label reach, by other anchors; -inf where too few."""
    bounds = np.full(len(labels), -np.inf)
    for label in np.unique(labels):
        own = np.flatnonzero(labels == label)
        some = own[:SEED_ROWS]
        if len(some) > count:
            scores = group.vectors[own] @ group.vectors[some].T
            scores[np.arange(len(some)), np.arange(len(some))] = -np.inf
            # A little less, as sums of large numbers are rounded here.
            reached = np.sort(scores, axis=1)[:, -count]
            bounds[own] = reached - np.abs(reached) * 1e-9 - 1
    return bounds


def _positives(count: int, width: int):
    """The ``count`` first rows of its own label for each anchor, out of one part of the rows."""

    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        group, out = Group(anchors, rows, width), []
        numbers, labels = anchors["row"].to_numpy(), anchors["label"].to_numpy()
        bounds = _first_bounds(group, labels, count)
        for i, (number, label) in enumerate(zip(numbers, labels)):
            places, scores, bound = np.zeros(0, np.int64), np.zeros(0, np.int64), bounds[i]
            for bucket in group.buckets:
                at, found = group.reaching(i, bucket, bound)
                wanted = (group.labels[at] == label) & (group.numbers[at] != number) & (found >= bound)
                places, scores = np.concatenate([places, at[wanted]]), np.concatenate([scores, found[wanted]])
                first = group.first(places, scores, count)
                places, scores = places[first], scores[first]
                if len(first) == count:
                    bound = max(bound, scores[-1])
            out.append((np.full(len(places), number), group.numbers[places], group.ids[places], scores))
        columns = [np.concatenate([o[k] for o in out] or [np.zeros(0, np.int64)]) for k in range(4)]
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["anchor", "row", "id", "score"])

    return search


def _negatives(count: int, lowest: int, highest: int, width: int):
    """For each positive of each anchor the first ``count`` rows of other labels within the band, out of one part."""

    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        group, out = Group(anchors, rows, width), []
        for i, anchor in enumerate(anchors.select(["row", "label", "scores"]).to_pylist()):
            # The least and greatest whole score of each positive's band.
            bands = [(-(-lowest * s // 100), highest * s // 100) for s in anchor["scores"]]
            least = min((a for a, b in bands if a <= b), default=None)
            if least is None or not group.buckets:
                continue
            parts = [group.reaching(i, bucket, least) for bucket in group.buckets]
            places, scores = (np.concatenate([p[k] for p in parts]) for k in (0, 1))
            wanted = (group.labels[places] != anchor["label"]) & (scores >= least)
            places, scores = places[wanted], scores[wanted]
            for k, (a, b) in enumerate(bands):
                inside = np.flatnonzero((scores >= a) & (scores <= b))
                inside = inside[group.first(places[inside], scores[inside], count)]
                same = np.full(len(inside), anchor["row"]), np.full(len(inside), k)
                out.append((*same, group.numbers[places[inside]], group.ids[places[inside]], scores[inside]))
        columns = [np.concatenate([o[k] for o in out] or [np.zeros(0, np.int64)]) for k in range(5)]
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        return pa.table(list(map(pa.array, columns, kinds)), names=["anchor", "positive", "row", "id", "score"])

    return search


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, lowest: int = 80, highest: int = 100
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``id`` (long), ``label`` (long) and ``vector`` (array of
    int); rows with a null take no part. An anchor's positives are the first
    other rows of its label by inner product, ties by smaller id. For each come
    the first rows of other labels that score from ``lowest`` to ``highest``
    percent of it. Repeated rows are rows of their own; shorter vectors end in
    zeros. A positive without such rows gives none, and neither does an empty
    table.
    """
    known = vectors.select("id", "label", "vector", F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")).dropna()
    rows = materialize(known.withColumn("row", F.monotonically_increasing_id()), "vectors")
    sizes = rows.agg(F.count("*"), F.count_if("is_anchor"), F.max(F.size("vector"))).first()
    parts, blocks, width = max(1, -(-sizes[0] // GROUP_ROWS)), max(1, -(-sizes[1] // GROUP_ROWS)), max(1, sizes[2] or 0)

    def spread(df: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        """Each row in its own group of one kind, and once for every group of the other kind."""
        every = F.explode(F.sequence(F.lit(0), F.lit(other_count - 1)))
        return df.withColumn(own, F.pmod(F.xxhash64("row"), F.lit(own_count)).cast("int")).withColumn(other, every)

    in_parts = spread(rows.drop("is_anchor"), "part", parts, "block", blocks).groupBy("block", "part")
    anchors = rows.where("is_anchor").drop("is_anchor")

    def met(of_anchors: DataFrame, search, schema: str) -> DataFrame:
        in_blocks = spread(of_anchors, "block", blocks, "part", parts).groupBy("block", "part")
        return in_blocks.cogroup(in_parts).applyInArrow(search, schema)

    def first(df: DataFrame, count: int, *keys: str) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id", "row")
        return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    near = first(met(anchors, _positives(positives, width), POSITIVE_SCHEMA), positives, "anchor")
    lists = near.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("rank", "id", "score"))).alias("found"))
    lists = materialize(
        anchors.join(lists, anchors["row"] == lists["anchor"]).select(anchors["*"], "found"), "positives"
    )
    told = lists.select("row", "id", "label", "vector", F.col("found.score").alias("scores"))
    far = first(met(told, _negatives(negatives, lowest, highest, width), NEGATIVE_SCHEMA), negatives, "anchor", "positive")
    names = lists.select(F.col("row").alias("anchor"), F.col("id").alias("anchor_id"), "found")
    positive = F.col("found")[F.col("positive")]
    return far.join(names, "anchor").select(
        "anchor_id",
        positive["id"].alias("positive_id"),
        "rank",
        F.col("id").alias("negative_id"),
        positive["score"].alias("positive_score"),
        F.col("score").alias("negative_score"),
    )
