"""Each text operator over the whole ``documents`` table of a warehouse folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.bpe import read_vocabulary, round_trip
from tripmart.llm.columns import word_count
from tripmart.llm.fingerprints import edited_fingerprints, likeness
from tripmart.llm.hard_negatives import hard_negatives
from tripmart.llm.language import fit_language_field, predicted_language
from tripmart.llm.language_model import score_texts
from tripmart.llm.line_dedup import drop_repeated_lines
from tripmart.llm.mixing import planned_copies
from tripmart.llm.near_duplicates import near_duplicate_classes
from tripmart.llm.personal_data import BASE_KINDS, find_personal_data
from tripmart.llm.quality import COUNTS, fit_quality_model, quality_struct
from tripmart.llm.resampling import importance_ranks
from tripmart.llm.toxicity import fit_toxicity_model, toxicity
from tripmart.plans.warehouse import read_table


def part_of(parts: int) -> Column:
    """A fixed part of the documents, from 0 on, by the CRC-32 of their id as text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % parts


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes, beside its source's size and target."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    size = word_count()
    return planned_copies(docs).select(
        "doc_id",
        size.alias("size"),
        F.col("mix.source_size").alias("source_size"),
        F.col("mix.target").alias("target"),
        (size * F.col("mix.copies")).alias("taken"),
        F.col("mix.copies").alias("copies"),
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, places and a digest of the personal data in every document."""
    found = find_personal_data(read_table(spark, folder, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id",
        *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(listed(of(*BASE_KINDS)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        F.transform("spans", lambda s: s["score"]).alias("scores"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document, whether it breaks the fixed limits and whether it is kept."""
    docs = read_table(spark, folder, "documents")
    model = fit_quality_model(docs, read_table(spark, folder, "labels"))
    measured = docs.select("doc_id", quality_struct(docs["text"], model).alias("s"))
    return measured.select("doc_id", *[f"s.{c}" for c in COUNTS], "s.base_failed", "s.kept", "s.score")


def token_digests(spark: SparkSession, folder: str, vocabulary_file: str | None = None) -> DataFrame:
    """Number and digest of the tokens of every document, and a digest of the text they decode to.

    ``vocabulary_file`` defaults to ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    source = read_vocabulary(vocabulary_file)
    docs = read_table(spark, folder, "documents")
    tokens = docs.select("doc_id", round_trip(docs["text"], source).alias("t"))
    return tokens.select(
        "doc_id",
        F.size("t.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("t.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("t.text", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of those with a known one."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = part_of(4) == 2
    model = fit_language_field(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), predicted_language(docs["text"], model).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score")


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of every document, learned from six sevenths of them."""
    return score_texts(read_table(spark, folder, "documents"), part_of(7) == 2)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document and how many different texts are similar to its own."""
    found = near_duplicate_classes(read_table(spark, folder, "documents"))
    return found.select("doc_id", "class_id", "n_links", "n_copies")


def distinct_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines every document has and loses, and a digest of the text that is left."""
    left = drop_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return left.select("doc_id", F.col("lines.total").alias("n_lines"), F.col("lines.removed").alias("n_removed"), F.sha2("text", 256).alias("kept_sha256"))


def order_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and its edited text, and how alike they and the next document are."""
    found = edited_fingerprints(read_table(spark, folder, "documents"))

    def written(name: str) -> Column:
        return F.array_join(F.transform(name, lambda v: F.lpad(F.hex(v), 8, "0")), "").alias(name)

    return found.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        written("fingerprint"),
        written("edited_fingerprint"),
        likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        likeness("fingerprint", "next_fingerprint").alias("near_next"),
    )


def embedding_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, for each of its nearest rows of the same label.

    Components are compared in steps of 1/256. Every seventh label is moved on by
    one, so that labels don't just repeat what the vectors say. Vectors with a
    null or non-finite component take no part, nor do those with one of 2**22 or
    more, whose steps exceed the range of an int.
    """
    rows = read_table(spark, folder, "embeddings").select("vec_id", "label", F.col("embedding").cast("array<double>").alias("v"))
    usable = F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < 2.0**22))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = rows.where(usable).select(
        F.col("vec_id").cast("long").alias("id"),
        label.cast("long").alias("label"),
        F.transform("v", lambda x: F.floor(x * 256).cast("int")).alias("vector"),
    )
    return hard_negatives(vectors, F.col("id") % 100 == 0)


def target_draw(spark: SparkSession, folder: str) -> DataFrame:
    """Weight and score of every document by its likeness to the benchmark texts, and the rank of those drawn."""
    return importance_ranks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, learned from three quarters of the labelled ones."""
    docs, held_out = read_table(spark, folder, "documents"), part_of(4) == 2
    model = fit_toxicity_model(docs, read_table(spark, folder, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity(docs["text"], model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
