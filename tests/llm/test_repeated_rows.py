"""Jobs and pipeline stages on a table that delivers a row twice."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from fleetlens.llm import jobs

COLUMNS = "doc_id long, text string, lang string, source string"
ROWS = [(1, "a b c", "en", "web"), (1, "a b c", "en", "web"), (2, "a b c", "en", "web"), (2, "a b c", "en", "web"), (3, None, None, None)]


def test_each_row_gets_one_result(spark, scratch_dir):
    spark.createDataFrame(ROWS, COLUMNS).write.parquet(f"{scratch_dir}/documents.parquet")
    found = jobs.exact_duplicate_groups(spark, scratch_dir).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in found) == Counter(
        {(1, 2, 4, False): 2, (2, 2, 4, True): 2, (3, 3, 1, True): 1}
    )


def test_mixing_repeats_each_row_alike(spark, scratch_dir):
    docs = spark.createDataFrame(ROWS[:4], COLUMNS)
    mixed = Counter(r.doc_id for r in corpus_pipeline.mix_to_weights(spark, docs, scratch_dir).collect())
    assert mixed == {1: 2, 2: 2}
