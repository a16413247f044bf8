"""Order MinHash fingerprints: like MinHash, but sensitive to the order of a text, as edit distance is.

A text is cut into pieces, words of up to 16 characters, and its k-mers are
runs of three pieces. Each k-mer is numbered by its occurrence, so repeats
count. Hashing the numbered k-mers deals them to 64 bins; a bin keeps its two
smallest, puts them back in text order and hashes the pair. Two texts are alike
in a bin if they have the same k-mers there in the same order.

All of it is JVM-side array expressions, linear in the text but for sorting
64-bit integers, which pack a hash and the place in the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.columns import text_or_empty
from tripmart.operators.keys import dense_ordered_key
from tripmart.session import materialize

PIECE = r"[^\x20\x09-\x0D]{1,16}"
BINS, KEPT, RUN = 64, 2, 3
#: Lower bits of a packed integer: the place of a k-mer in its text. What is above them is a hash.
PLACE_BITS = 28
PLACES = (1 << PLACE_BITS) - 1
#: The top bits of the hash are the bin.
BIN_BITS = (BINS - 1).bit_length()


def _indices(count: Column) -> Column:
    """0 to ``count - 1``; empty for 0."""
    return F.slice(F.sequence(F.lit(0), F.greatest(count, F.lit(1)) - 1), F.lit(1), count)


def _place(packed: Column) -> Column:
    return packed.bitwiseAND(F.lit(PLACES).cast("long"))


def _packed(hashed: Column, place: Column) -> Column:
    return hashed.bitwiseAND(F.lit(~PLACES).cast("long")).bitwiseOR(place)


def _bin(packed: Column) -> Column:
    return F.shiftrightunsigned(packed, 64 - BIN_BITS)


def _own_bits(packed: Column) -> Column:
    """The hash without its bin."""
    return F.shiftrightunsigned(F.shiftleft(packed, BIN_BITS), PLACE_BITS + BIN_BITS)


def _same_hash(a: Column, b: Column) -> Column:
    return F.shiftrightunsigned(a.bitwiseXOR(b), PLACE_BITS) == 0


def _least(items: str) -> Column:
    """The smallest of each bin in a sorted array."""
    return F.filter(items, lambda x, i: (i < KEPT) | (_bin(F.get(items, i - KEPT)) != _bin(x)))


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """``df`` with the fingerprint of column ``text`` as an array of 32-bit integers, at most one a bin.

    The last six bits are the bin. Equal texts have equal fingerprints; a text
    without a word has an empty one. Columns that start with ``_fp`` are taken.
    """
    df = df.withColumn("_fp_pieces", F.regexp_extract_all(F.col(text), F.lit(PIECE), F.lit(0)))
    count = F.greatest(F.size("_fp_pieces") - (RUN - 1), F.least(F.size("_fp_pieces"), F.lit(1)))

    kmers = F.transform(
        _indices(count),
        lambda i: _packed(F.xxhash64(*[F.get("_fp_pieces", i + k) for k in range(RUN)]), i.cast("long")),
    )
    df = df.withColumn("_fp_sorted", F.sort_array(kmers))

    # Equal k-mers stand together. The first keeps its hash, the others get new ones with their numbers.
    def repeats(x: Column, i: Column, items: str) -> Column:
        return (i > 0) & _same_hash(x, F.get(items, i - 1))

    df = df.withColumns(
        {
            "_fp_firsts": F.filter("_fp_sorted", lambda x, i: ~repeats(x, i, "_fp_sorted")),
            "_fp_again": F.filter("_fp_sorted", lambda x, i: repeats(x, i, "_fp_sorted")),
        }
    )
    seconds = F.filter(_indices(F.size("_fp_again")), lambda j: ~repeats(F.get("_fp_again", j), j, "_fp_again"))
    df = df.withColumns({"_fp_firsts": _least("_fp_firsts"), "_fp_seconds": seconds})
    numbers = F.flatten(
        F.transform(
            "_fp_seconds",
            lambda s, j: F.sequence(F.lit(2), F.coalesce(F.get("_fp_seconds", j + 1), F.size("_fp_again")) - s + 1),
        )
    )

    def numbered(number: Column, j: Column) -> Column:
        x = F.coalesce(F.get("_fp_again", j), F.lit(0))
        return _packed(F.xxhash64(F.shiftright(x, PLACE_BITS), number), _place(x))

    df = df.withColumn("_fp_dealt", F.sort_array(F.concat("_fp_firsts", F.transform(numbers, numbered))))
    # Back in text order within each bin: the bin's bits, the place, and the other bits of the hash.
    rest = 64 - PLACE_BITS - BIN_BITS

    def by_place(x: Column) -> Column:
        return F.shiftleft(_bin(x), 64 - BIN_BITS).bitwiseOR(F.shiftleft(_place(x), rest)).bitwiseOR(_own_bits(x))

    df = df.withColumn("_fp_kept", F.sort_array(F.transform(_least("_fp_dealt"), by_place)))
    starts = F.filter(
        _indices(F.size("_fp_kept")),
        lambda i: (i == 0) | (_bin(F.get("_fp_kept", i - 1)) != _bin(F.get("_fp_kept", i))),
    )
    df = df.withColumn("_fp_bins", starts)

    def component(start: Column) -> Column:
        own = [F.get("_fp_kept", start + k) for k in range(KEPT)]
        values = [F.when(_bin(x) == _bin(own[0]), x.bitwiseAND(F.lit((1 << rest) - 1).cast("long"))) for x in own]
        return (F.shiftleft(F.xxhash64(*values).bitwiseAND(F.lit((1 << 25) - 1)), BIN_BITS) + _bin(own[0])).cast("int")

    df = df.withColumn(name, F.transform("_fp_bins", component))
    return df.drop(*[c for c in df.columns if c.startswith("_fp_")])


def likeness(a: str, b: str) -> Column:
    """The share of bins, of those that either fingerprint has, in which both are equal; 1 for two empty ones."""
    bins = F.array_union(*[F.transform(x, lambda v: v.bitwiseAND(F.lit(BINS - 1))) for x in (a, b)])
    share = F.size(F.array_intersect(a, b)) / F.size(bins)
    return F.when(F.size(bins) == 0, 1.0).otherwise(share)


def neighbours(texts: DataFrame) -> DataFrame:
    """For each ``place``: the one before it in descending order, ``to_place``, and that one's ``to_chars``.

    The first one follows the last. Rows with the same place are one document.
    """
    ranked = materialize(dense_ordered_key(texts.select("place", "n_chars").distinct(), "place", "rank"), "order")
    last = ranked.agg(F.max("rank").alias("last"))
    before = ranked.select(F.col("place").alias("to_place"), F.col("n_chars").alias("to_chars"), "rank")
    # One row with one number.
    before = before.join(F.broadcast(last)).withColumn("rank", F.when(F.col("rank") == 1, F.col("last")).otherwise(F.col("rank") - 1))
    return ranked.join(before.drop("last"), "rank").select("place", "to_place", "to_chars")


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of the text with its last third overwritten by the next document's start.

    Returns ``doc_id, n_chars, edited, fingerprint, edited_fingerprint,
    next_fingerprint``. The next document is the next smaller ``doc_id``; null
    ids come last, and a null text is an empty one. Texts are shuffled once, by
    document, with their fingerprints; only their starts are sent on to the
    documents before them.
    """
    text = text_or_empty("text")
    # Texts of one id are told apart by a hash.
    place = F.struct(F.col("doc_id").isNotNull().alias("known"), F.col("doc_id").alias("doc_id"), F.xxhash64(text).alias("h"))
    texts = docs.select(place.alias("place"), text.alias("text"))
    order = neighbours(texts.select("place", F.length("text").cast("long").alias("n_chars")))
    texts = with_fingerprint(texts, "text", "fingerprint")
    start = F.substring("text", F.lit(1), F.floor(F.col("to_chars") / 3).cast("int"))
    sent = texts.join(order, "place").select("place", "to_place", F.col("fingerprint").alias("next_fingerprint"), start.alias("start"))
    sent = sent.dropDuplicates(["place"]).drop("place")
    joined = texts.join(sent, texts["place"] == sent["to_place"]).withColumn("n_chars", F.length("text").cast("long"))
    left = (F.col("n_chars") - F.floor(F.col("n_chars") / 3)).cast("int")
    edited = joined.withColumn("edited", F.concat(F.substring("text", F.lit(1), left), "start"))
    found = with_fingerprint(edited, "edited", "edited_fingerprint")
    return found.select("place.doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "next_fingerprint")
