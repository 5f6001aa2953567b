"""Column expressions about words: maximal runs of characters other than ASCII white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def count_words(text: Column) -> Column:
    """The number of words; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold for held-out tests, from the checksum of its id."""
    return F.crc32(doc_id.cast("string")) % folds
