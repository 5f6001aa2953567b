"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, table folder) and works on what its predecessor kept. All
but the last return the columns of ``documents``. Between two stages the rows are written as Parquet
to the shared folder, so that a lost executor never sets a run back by more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import jobs
from fleetlens.llm.exact_duplicates import exact_duplicates
from fleetlens.llm.language_id import UNDETERMINED, identify_languages
from fleetlens.llm.mixing import mix_sources
from fleetlens.llm.near_duplicates import near_duplicates
from fleetlens.llm.packing import pack_documents
from fleetlens.sources.locations import staged
from fleetlens.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Set each document's language to the one its text is in; those without letters have none and go.

    The given languages teach what each one looks like, by a bounded sample. Missing ones are filled in,
    and wrong ones put right where the sample did not learn from the document itself.
    """
    found = identify_languages(docs, docs, with_row=True).where(F.col("lang_pred") != UNDETERMINED)
    found = found.select(F.col("row").withField("lang", F.col("lang_pred")).alias("row"))
    return found.select("row.*")


def keep_distinct_texts(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one row of each group of equal texts, also where rows repeat an id."""
    text_hash = F.xxhash64(F.coalesce(docs["text"], F.lit("")))
    decided = exact_duplicates(docs.withColumn("_text", text_hash), keep_columns=["_text"]).where("kept")
    decided = staged(decided.groupBy("doc_id", "_text").agg(F.count(F.lit(1)).alias("rows")), "distinct_texts")

    def rows_of(chosen: DataFrame) -> DataFrame:
        same = docs["doc_id"].eqNullSafe(chosen["doc_id"]) & (text_hash == chosen["_text"])
        return docs.join(chosen, same, "left_semi")

    once, repeated = rows_of(decided.where("rows = 1")), rows_of(decided.where("rows > 1"))
    return once.unionByName(repeated.dropDuplicates(["doc_id", "text"]))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return _only(docs, near_duplicates(docs).where("kept"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Repeat each document as often as the mix of sources takes it; those taken zero times go.

    Rows that repeat an id are each repeated as often.
    """
    mix = mix_sources(docs, jobs.cyclic_weights(docs)).where("repeats > 0")
    mix = mix.groupBy("doc_id").agg(F.max("repeats").cast("int").alias("repeats"))
    row = F.struct(*[docs[name] for name in docs.columns])
    mixed = docs.join(mix, docs["doc_id"].eqNullSafe(mix["doc_id"]))
    return mixed.select(F.explode(F.array_repeat(row, mix["repeats"])).alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Place the documents' words in training sequences."""
    return pack_documents(docs)


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The documents whose id is among those kept; NULL is an id like others, and rows that share one stay together."""
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["doc_id"]), "left_semi")


STAGES = [
    ("language identification", keep_known_languages),
    ("exact deduplication", keep_distinct_texts),
    ("near deduplication", keep_one_of_near_duplicates),
    ("source mixing", mix_to_weights),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's result."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, base), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, base)
