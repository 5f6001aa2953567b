"""Dropping recurring lines with a tree of line templates.

Each line descends a tree of fixed depth: first by its number of words, then by its leading words,
where words that hold digits count as variable fields. In a leaf, the rest of a line is cut into so many
sections that two lines of one template, which differ in a few words, have a whole section in common. Of the lines
that share a section, the one seen in most documents is a template, and those that agree with it in most
places join it. A template found in several documents is boilerplate: its lines stay in the document
with the smallest id and are dropped from the others. Two documents are enough where such lines add up
to a passage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.bit_filter import mark_members
from fleetlens.sources.locations import staged

VARIABLE = "<*>"


def _fields(line: Column) -> Column:
    """The line's words with one space between them, those with digits replaced by a mark.

    Most lines are so already, which one search tells.
    """
    plain = F.trim(F.regexp_replace(line, r"[\x20\x09-\x0D]+", " "))
    masked = F.regexp_replace(plain, r"(?<!\S)[^0-9\s]*+[0-9]\S*+", VARIABLE)
    spaced = line.contains("  ") | line.startswith(" ") | line.endswith(" ")
    return F.when(spaced | line.rlike(r"[0-9\x09-\x0D]"), masked).otherwise(line)


def drop_recurring_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    depth: int = 3,
    min_words: int = 6,
    min_similarity: float = 0.8,
    min_documents: int = 3,
    long_words: int = 50,
) -> DataFrame:
    """One row per document: doc_id, its text without recurring lines, n_lines, n_dropped.

    A line recurs if its template is in ``min_documents`` documents, or in two if it has ``long_words``
    words or more. Shorter lines that just two documents have recur, too, if they add up to that many
    words. Lines of fewer than ``min_words`` words always stay. A NULL text stays NULL with no lines. Ids are expected to be unique;
    rows that share one, or have none, are treated as one document's lines, and each loses the lines
    dropped from it. An empty table gives an empty result. A text is read whole, however long.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    # Within the generator, each line is searched once however often its fields are used.
    fields = F.transform(F.split("text", "\n"), _fields)
    lines = rows.select("doc_id", F.posexplode(fields).alias("line", "fields"))
    n_words = F.length("fields") - F.length(F.replace("fields", F.lit(" "), F.lit(""))) + 1
    leaf = F.xxhash64(n_words, F.substring_index("fields", " ", depth))
    lines = lines.where(n_words >= min_words).select("*", leaf.alias("leaf"))

    # Only leaves that several documents reach can hold a recurring template.
    reached = lines.groupBy("leaf").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    reached = reached.where("first_id <> last_id")
    candidates = mark_members(lines, F.col("leaf"), reached, F.col("leaf"), "shared").where("shared")
    candidates = candidates.select("doc_id", "line", "leaf", "fields", F.xxhash64("fields").alias("variant"))
    candidates = staged(candidates, "line_candidates")
    templates = _templates(candidates, depth, min_similarity)
    grouped = candidates.join(templates, ["leaf", "variant"], "left").select(
        "doc_id", "line", n_words.alias("words"), F.xxhash64("leaf", F.coalesce("template", "variant")).alias("template")
    )
    grouped = staged(grouped, "line_groups")
    shared = (
        grouped.groupBy("template", "doc_id").agg(F.sum("words").alias("words"))
        .groupBy("template")
        .agg(
            F.count(F.lit(1)).alias("documents"),
            F.min("doc_id").alias("first_id"),
            F.max("doc_id").alias("last_id"),
            F.min("words").alias("words"),
        )
        .where("documents > 1")
    )
    shared = staged(shared, "shared_templates")
    short = shared.where((F.col("documents") == 2) & (F.col("words") < long_words))
    passages = short.groupBy("first_id", "last_id").agg(F.sum("words").alias("in_common"))
    passages = passages.where(F.col("in_common") >= long_words)
    whole = (F.col("documents") >= min_documents) | (F.col("words") >= long_words)
    recurring = shared.where(whole).select("template", "first_id").union(
        short.join(passages, ["first_id", "last_id"], "left_semi").select("template", "first_id")
    )
    recurring = staged(recurring.distinct(), "recurring_templates")
    dropped = (
        grouped.join(recurring, "template").where(F.col("doc_id") != F.col("first_id"))
        .groupBy("doc_id").agg(F.collect_set("line").alias("dropped"))
    )
    all_lines = F.split("text", "\n")
    stays = F.filter(all_lines, lambda _, i: ~F.array_contains("dropped", i))
    return rows.join(dropped, "doc_id", "left").select(
        "doc_id",
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(stays, "\n")).alias("text"),
        F.when(F.col("text").isNull(), 0).otherwise(F.size(all_lines)).cast("long").alias("n_lines"),
        F.coalesce(F.when(F.col("dropped").isNotNull(), F.size("dropped")), F.lit(0)).cast("long").alias("n_dropped"),
    )


def _templates(lines: DataFrame, depth: int, min_similarity: float) -> DataFrame:
    """(leaf, variant, template) of the distinct lines that join another line's template."""
    variants = lines.groupBy("leaf", "variant").agg(
        F.count_distinct("doc_id").alias("documents"), F.any_value("fields").alias("fields")
    )
    variants = staged(variants, "line_variants")
    several = variants.groupBy("leaf").agg(F.count(F.lit(1)).alias("variants")).where("variants > 1").select("leaf")
    variants = variants.join(staged(several, "mixed_leaves"), "leaf")

    # With one section more than places that may differ, one section at least is the same.
    rest = variants.withColumn("rest", F.expr(f"slice(split(fields, ' '), {depth + 1}, length(fields))"))
    sections = F.floor(F.size("rest") * F.lit(1 - min_similarity) + 1e-9) + 1
    rest = rest.withColumn("width", F.ceil(F.size("rest") / sections).cast("int")).where("width > 0")
    starts = F.sequence(F.lit(1), F.size("rest"), F.col("width"))
    keys = F.transform(starts, lambda at: F.xxhash64("leaf", at, F.slice("rest", at, F.col("width"))))
    keyed = rest.select("leaf", "variant", "documents", F.explode(keys).alias("section"))
    common = keyed.groupBy("section").agg(
        F.max_by("variant", F.struct("documents", "variant")).alias("template"),
        F.sum("documents").alias("weight"),
        F.count(F.lit(1)).alias("members"),
    )
    common = staged(common.where("members > 1").drop("members"), "common_sections")  # the join can split a hot one
    pairs = keyed.join(common, "section").groupBy("leaf", "variant", "template").agg(F.max("weight").alias("weight"))

    words = variants.select("leaf", "variant", F.split("fields", " ").alias("words"))
    both = pairs.join(words, ["leaf", "variant"]).join(words.toDF("leaf", "template", "template_words"), ["leaf", "template"])
    agreeing = F.size(F.filter(F.zip_with("words", "template_words", lambda a, b: a == b), lambda same: same))
    fits = agreeing - depth >= min_similarity * (F.size("words") - depth)
    chosen = F.max_by("template", F.struct("weight", "template")).alias("template")
    return both.where(fits).groupBy("leaf", "variant").agg(chosen)
