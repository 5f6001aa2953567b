"""The corpus jobs: each applies one operator of this package to the tables of a folder.

Each takes (spark, table folder) and reads ``documents`` (doc_id, text, lang, source), some also
``labels`` (doc_id, quality, toxic) or ``embeddings`` (vec_id, embedding, label). The operators live in the modules beside this one and take
DataFrames; what a job adds are its parameters and compact columns such as counts and checksums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.exact_duplicates import exact_duplicates
from fleetlens.llm.language_id import identify_languages
from fleetlens.llm.language_model import score_texts
from fleetlens.llm.line_templates import drop_recurring_lines
from fleetlens.llm.mixing import mix_sources
from fleetlens.llm.near_duplicates import near_duplicates
from fleetlens.llm.near_vectors import near_vectors
from fleetlens.llm.packing import pack_documents
from fleetlens.llm.personal_data import KINDS, find_personal_data
from fleetlens.llm.quality import judge_quality
from fleetlens.llm.source_divergence import source_divergence
from fleetlens.llm.toxicity import score_toxicity
from fleetlens.llm.words import fold
from fleetlens.sources.tables import read_table

#: Near duplicates have this much of their shingles in common, in per cent.
NEAR_PERCENT = 85
#: From this score on a document counts as toxic.
TOXIC_SCORE = 0.7


def _documents(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "documents")


def _in_fold(folds: int, number: int) -> Column:
    return fold(F.col("doc_id"), folds) == number


def exact_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Which document of each group of equal texts stays, with the texts' SHA-256."""
    text_hash = F.sha2(F.coalesce("text", F.lit("")), 256)
    return exact_duplicates(_documents(spark, base).withColumn("text_sha256", text_hash), keep_columns=["text_sha256"])


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Each document's language, learned from two thirds of the labelled documents."""
    docs = _documents(spark, base)
    found = identify_languages(docs, docs.where(~_in_fold(3, 1)))
    return found.withColumn("held_out", _in_fold(3, 1))


def documents_without_recurring_lines(spark: SparkSession, base: str) -> DataFrame:
    """Each document's text without lines that recur across documents."""
    return drop_recurring_lines(_documents(spark, base))


def personal_data_spans(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in each document: counts by kind, all spans, and a checksum of the pattern matches."""
    found = find_personal_data(_documents(spark, base))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    matched = F.filter("spans", lambda s: s["kind"].isin(*KINDS))
    return found.select(
        "doc_id",
        *(count(kind) for kind in KINDS),
        F.sha2(listed(matched), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def document_scores(spark: SparkSession, base: str) -> DataFrame:
    """Each document's log10 probability by a byte model and by word frequencies of six sevenths of them."""
    docs = _documents(spark, base)
    scored = score_texts(docs, docs.where(~_in_fold(7, 2)))
    return scored.withColumn("held_out", _in_fold(7, 2))


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share at least 85 per cent of their five-word shingles."""
    return near_duplicates(_documents(spark, base), NEAR_PERCENT)


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How much of each document a mix takes whose sources weigh 1, 2, 3, 1, 2, ... in order of name."""
    docs = _documents(spark, base)
    return mix_sources(docs, cyclic_weights(docs))


def cyclic_weights(docs: DataFrame) -> DataFrame:
    """(source, weight): 1, 2 and 3 in turn over the sources by name, NULL last.

    The window orders one row per source.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return docs.select("source").distinct().select("source", ((place - 1) % 3 + 1).alias("weight"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Counts that describe each document, and whether fixed and learned quality rules keep it."""
    return judge_quality(_documents(spark, base), read_table(spark, base, "labels"))


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Where each document's words go in training sequences of 4096 words."""
    return pack_documents(_documents(spark, base))


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Each document's toxicity, learned from two thirds of the labelled documents."""
    labels = read_table(spark, base, "labels").where(~_in_fold(3, 1))
    scored = score_toxicity(_documents(spark, base), labels)
    return scored.withColumns({"held_out": _in_fold(3, 1), "predicted": (F.col("score") >= TOXIC_SCORE).cast("int")})


def source_term_divergence(spark: SparkSession, base: str) -> DataFrame:
    """How far the sources of each language differ in the terms that they use, and by which terms."""
    return source_divergence(_documents(spark, base))


def near_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Groups of embeddings of one label at a cosine of 0.98 or more."""
    return near_vectors(read_table(spark, base, "embeddings"))
