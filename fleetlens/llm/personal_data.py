"""Finding personal data with fixed patterns and with contexts learned from what they find.

Four base patterns find e-mail addresses, IPv4 addresses, payment card numbers and international
phone numbers. These are the seeds. The word before an identifier is its context, and contexts and
identifiers form a graph that is scored in rounds: a context by the share of known identifiers that
follow it, an unknown identifier by its best context. Where a context scores high, the identifiers
after it that no base pattern knows are reported as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.sources.locations import staged

#: Kinds of spans in the order of the output; contexts find the last.
KINDS = ("email", "ip", "card", "phone")
FOUND_BY_CONTEXT = "context"

#: A search takes linear time also on very long runs: a match begins only where a run of its
#: characters begins or where the last match ended, and runs are never given back.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?=(?:[\x20-]?[0-9]){12})(?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A word that may identify someone: it holds six digits or more.
IDENTIFIER = r"(?<!\S)(?=(?:[^0-9\s]*+[0-9]){6})\S++"

_SPANS = "array<struct<start:int,end:int,value:string,context:string>>"


def find_spans(text: Column, pattern: str) -> Column:
    """Start and end (in characters, end exclusive), value and context of each match from the left."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.zip_with(
        F.split(text, pattern, -1), found, lambda before, value: F.struct(before.alias("before"), value.alias("value"))
    )
    pieces = F.filter(pieces, lambda piece: piece["value"].isNotNull())

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["before"])
        end = start + F.length(piece["value"])
        context = F.regexp_extract(F.lower(F.right(piece["before"], F.lit(80))), r"(\S+)\s*$", 1)
        span = F.struct(start.alias("start"), end.alias("end"), piece["value"].alias("value"), context.alias("context"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    nothing = F.from_json(F.lit("[]"), _SPANS)
    walked = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), nothing.alias("spans")), add)
    return F.when(F.size(found) > 0, walked["spans"]).otherwise(nothing)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether the check digit is right: every second digit from the right counts double."""
    def worth(digit: Column, place: Column) -> Column:
        doubled = digit.cast("int") * (1 + place % 2)
        return doubled - F.when(doubled > 9, 9).otherwise(0)

    worths = F.transform(F.regexp_extract_all(F.reverse(digits), F.lit("[0-9]"), F.lit(0)), worth)
    return F.aggregate(worths, F.lit(0), lambda total, one: total + one) % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return ~F.exists(F.split(value, r"\."), lambda part: ~part.rlike("^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    digits = _digits(value)
    if kind == "card":
        return F.length(digits).between(13, 19) & passes_luhn(digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def valid_spans(kind: str, text: Column) -> Column:
    return F.filter(find_spans(text, PATTERNS[kind]), lambda span: is_valid(kind, span["value"]))


def trusted_contexts(edges: DataFrame, min_known: int, min_score: float, rounds: int) -> DataFrame:
    """Contexts whose identifiers are nearly all known, from edges (context, value, known).

    A context's score is the mean of its identifiers' scores, with one unknown more than seen. A
    known identifier has score 1, another one that of its best trusted context so far.
    """
    scores = edges.groupBy("value").agg(F.max("known").cast("double").alias("score"))
    for last in [False] * rounds + [True]:
        scored = edges.join(scores, "value")
        contexts = scored.groupBy("context").agg(
            F.sum("known").alias("n_known"), (F.sum("score") / (F.count(F.lit(1)) + 1)).alias("context_score")
        )
        contexts = staged(contexts.where((F.col("n_known") >= min_known) & (F.col("context_score") >= min_score)), "contexts")
        if last:
            return contexts
        best = edges.join(contexts, "context", "left").groupBy("value")
        scores = best.agg(F.greatest(F.max("known"), F.coalesce(F.max("context_score"), F.lit(0))).alias("score"))


def find_personal_data(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_known: int = 20,
    min_score: float = 0.9,
    rounds: int = 2,
) -> DataFrame:
    """One row per document: doc_id and ``spans``, an array of (kind, start, end, value).

    Spans come by kind in the order of KINDS, those found by context last, then by start. A NULL
    text has none. Repeated rows each get their result, and an empty table gives an empty one; other
    columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = docs.select(
        F.col(id_col).alias("doc_id"),
        *[valid_spans(kind, text).alias(kind) for kind in KINDS],
        find_spans(text, IDENTIFIER).alias("others"),
    )
    known = F.concat(*KINDS)
    apart = F.filter(
        "others", lambda o: ~F.exists(known, lambda s: (s["start"] < o["end"]) & (o["start"] < s["end"]))
    )
    found = found.withColumns({"others": apart, "row": F.monotonically_increasing_id()})
    found = staged(found, "personal_data")  # from here on, each row keeps its number

    rows = [
        found.select(F.explode(spans).alias("span"), F.lit(is_known).alias("known"))
        for spans, is_known in ((known, 1), (F.col("others"), 0))
    ]
    edges = rows[0].unionByName(rows[1]).select("span.context", "span.value", "known").where("context <> ''")
    edges = staged(edges.groupBy("context", "value").agg(F.max("known").alias("known")), "context_graph")
    trusted = trusted_contexts(edges, min_known, min_score, rounds)
    others = found.select("row", F.explode("others").alias("span")).withColumn("context", F.col("span.context"))
    more = others.join(trusted, "context", "left_semi").groupBy("row").agg(F.collect_set("span").alias("more"))

    def tagged(spans: Column, kind: str) -> Column:
        return F.transform(
            F.array_sort(spans), lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"))
        )

    more_spans = F.coalesce(F.col("more"), F.from_json(F.lit("[]"), _SPANS))
    spans = F.concat(*[tagged(F.col(kind), kind) for kind in KINDS], tagged(more_spans, FOUND_BY_CONTEXT))
    return found.join(more, "row", "left").select("doc_id", spans.alias("spans"))
