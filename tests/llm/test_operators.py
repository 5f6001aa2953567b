"""The corpus operators against brute-force versions, on small made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetlens.llm import quality, toxicity
from fleetlens.llm.components import connected_components
from fleetlens.llm.exact_duplicates import exact_duplicates
from fleetlens.llm.language_id import identify_languages, suffix_automaton
from fleetlens.llm.language_model import score_texts
from fleetlens.llm.line_templates import drop_recurring_lines
from fleetlens.llm.mixing import mix_sources
from fleetlens.llm.near_duplicates import BAND_REGISTERS, BANDS, EMPTY, near_duplicates, registers_of, shingle_sets
from fleetlens.llm.packing import best_fit, pack_documents
from fleetlens.llm.personal_data import find_personal_data
from fleetlens.llm.quality import judge_quality
from fleetlens.llm.toxicity import read_clause, score_toxicity

WORDS = [a + b for a in ("lo", "mi", "sa", "tu", "re", "ko") for b in ("na", "ter", "bel", "du", "sin", "gra")]


def prose(rnd: random.Random, words: int) -> str:
    return " ".join(rnd.choice(WORDS) + rnd.choice(["", "", "n", "s"]) for _ in range(words))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up documents: prose, exact and near copies, and odd ones (NULL, empty, blank, very long)."""
    rnd = random.Random(3)
    texts: list[str | None] = [prose(rnd, rnd.randrange(6, 120)) for _ in range(60)]
    base = prose(rnd, 100).split()
    for edits in range(40):
        copy = list(base)
        for _ in range(edits % 8):
            copy[rnd.randrange(len(copy))] = "edited"
        texts.append(" ".join(copy))
    texts += texts[:10] + [None, "", " \t\n", None, "one", "One", "two words", "é 😀", "x" * 50_000, prose(rnd, 20_000)]
    return [(i, text, f"s{i % 3}" if i % 7 else None) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    # The extra columns carry names that the operators use themselves.
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    return frame.withColumns({"row": F.lit(1), "shard": F.lit("x"), "size": F.lit(None).cast("int"), "survives": F.lit(0)})


def by_id(frame) -> dict:
    found = {row["doc_id"]: row for row in frame.collect()}
    return found


def test_exact_duplicates(docs, rows):
    groups = defaultdict(list)
    for i, text, _ in rows:
        groups[text or ""].append(i)
    found = by_id(exact_duplicates(docs))
    assert len(found) == len(rows)
    for i, text, _ in rows:
        group = groups[text or ""]
        assert tuple(found[i])[1:] == (max(group), len(group), i == max(group))


def test_near_duplicates_match_all_pairs(docs, rows):
    def shingles(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    sets = {i: shingles(text) for i, text, _ in rows}
    component = {i: i for i in sets}
    for _ in sets:
        before = dict(component)
        for i, a in sets.items():
            for j, b in sets.items():
                if a and 100 * len(a & b) >= 85 * len(a | b):
                    component[i] = min(component[i], component[j])
        if component == before:
            break
    found = by_id(near_duplicates(docs, 85))
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in found.items()} == {
        i: (len(s), component[i], component[i] == i) for i, s in sets.items()
    }


def test_near_duplicates_far_from_every_centre_are_linked(spark):
    """Each band that two near copies share has a centre that is unlike both."""
    rnd = random.Random(9)

    def bands(text: str) -> np.ndarray:
        return registers_of(shingle_sets(pa.array([text], pa.large_string()))[0], 1).reshape(BANDS, BAND_REGISTERS)

    words = [f"{word}{i}" for i, word in enumerate(prose(rnd, 300).split())]
    one, other = " ".join(words), " ".join("edited" if i % 75 == 40 else word for i, word in enumerate(words))
    phrases = [" ".join(words[i : i + 5]) for i in range(len(words) - 4)]
    held = [bands(phrase) for phrase in phrases]
    texts = [one, other]
    for band in np.flatnonzero((bands(one) == bands(other)).all(axis=1)):
        ours = bands(one)[band]
        least = [p for p, h in zip(phrases, held, strict=True) if ((h[band] == ours) & (ours != EMPTY)).any()]
        while True:
            crowd = [f"{word}{rnd.random()}" for word in prose(rnd, 40).split()]
            centre = " ".join([*crowd, *(f"{phrase} {rnd.random()}" for phrase in least)])
            if (bands(centre)[band] == ours).all():
                break
        texts += [centre, *(" ".join([*crowd, f"end{i}"]) for i in range(12))]
    found = by_id(near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 85))
    assert (found[0].component_id, found[1].component_id) == (0, 0)


def test_connected_components_of_chains_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 99), (99, 98), (98, 100), (7, 7), (200, 200)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 0 for i in range(1, 41)} | {99: 98, 100: 98}


def test_recurring_lines_stay_only_in_the_first_document(spark):
    notice = "Order {} was shipped from our warehouse on the agreed day"
    texts = [f"own line number {'abcdef'[i]} here is kept\n{notice.format(i)}\nshort one" for i in range(5)]
    frame = spark.createDataFrame([*enumerate(texts), (9, None), (10, "")], "doc_id long, text string")
    found = by_id(drop_recurring_lines(frame, min_similarity=0.99))
    assert found[0].text == texts[0]
    assert found[3].text == "own line number d here is kept\nshort one" and found[3].n_dropped == 1
    assert tuple(found[9])[1:] == (None, 0, 0) and tuple(found[10])[1:] == ("", 1, 0)


def test_two_documents_are_enough_for_a_long_line(spark):
    rnd = random.Random(8)
    passage, short = prose(rnd, 60), prose(rnd, 20)
    texts = [f"{prose(rnd, 12)}\n{passage}\n{short}" for _ in range(2)]
    found = by_id(drop_recurring_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert found[0].text == texts[0]
    assert found[1].text == texts[1].replace(passage + "\n", "")


def test_personal_data_matches_plain_patterns(spark):
    # Made-up addresses and numbers.
    texts = ["a@b.com_c@d.com, x+y@z.w.", "1.2.3.4.5 300.1.1.1 é 😀 0001.2.3.4", "4111 1111 1111 1111, 4111-1111-1111-1112",
             "9" * 20_000, "a" * 50_000 + "@", "+1 (017) 555-7713. +12", "", None]
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"}
    found = by_id(find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    for i, text in enumerate(texts):
        for kind, pattern in patterns.items():
            spans = [(s.start, s.end) for s in found[i].spans if s.kind == kind]
            matches = [m for m in re.finditer(pattern, text or "" if len(text or "") < 999 else "")]
            if kind == "ip":
                matches = [m for m in matches if all(int(part) <= 255 for part in m.group().split("."))]
            assert spans == [m.span() for m in matches]
    assert [s.kind for s in found[2].spans] == ["card"] and [s.value for s in found[5].spans] == ["+1 (017) 555-7713"]


def test_context_finds_identifiers_that_no_pattern_knows(spark):
    # Made-up addresses after the same word, and one member number.
    texts = [f"write to contact: user{i}@mail.example today" for i in range(60)] + ["ask contact: QX-829-104-7 now"]
    found = by_id(find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [(s.kind, s.value) for s in found[60].spans] == [("context", "QX-829-104-7")]


def test_mix_meets_targets_within_the_limit(docs, rows):
    weights = docs.select("source").distinct().withColumn("weight", F.when(F.col("source") == "s0", 9).otherwise(1))
    found = by_id(mix_sources(docs, weights))
    sizes = {i: len((text or "").encode().split()) for i, text, _ in rows}
    assert {i: r["size"] for i, r in found.items()} == sizes
    per_source = defaultdict(int)
    for i, _, source in rows:
        per_source[source] += sizes[i]
    targets = {r.source: r.target for r in found.values()}
    assert math.isclose(sum(targets.values()), sum(sizes.values()))
    assert all(targets[s] <= 3 * per_source[s] + 1e-6 for s in targets) and targets["s0"] == max(targets.values())
    assert all(r.taken <= 3 * r["size"] for r in found.values())
    assert found == by_id(mix_sources(docs, weights))


def test_best_fit_never_mixes_conflicting_items():
    rnd = random.Random(5)
    items = sorted(((rnd.randrange(1, 90), rnd.randrange(4), rnd.randrange(60)) for _ in range(400)), reverse=True)
    held = defaultdict(list)
    for item, (sequence, position, offset) in zip(items, best_fit(items, 100, 3), strict=True):
        assert (position, offset) == (len(held[sequence]), sum(size for size, _, _ in held[sequence]))
        held[sequence].append(item)
    for content in held.values():
        assert sum(size for size, _, _ in content) <= 100
        assert max(Counter(source for _, source, _ in content).values()) <= 3
        assert max(Counter(group for _, _, group in content).values()) == 1


def test_packing_places_every_word_once(docs, rows):
    found = pack_documents(docs, capacity=512, shard_documents=50).collect()
    words = defaultdict(list)
    for r in found:
        words[r.doc_id] += range(r.first_word, r.first_word + r.n_words)
    assert {i: sorted(w) for i, w in words.items()} == {
        i: list(range(len((text or "").encode().split()))) for i, text, _ in rows
    }


def test_suffix_automaton_follows_exactly_the_substrings():
    text = b"abcabxabcd"
    moves = suffix_automaton(text)

    def follows(word: bytes) -> bool:
        state = 0
        for symbol in word:
            if symbol not in moves[state]:
                return False
            state = moves[state][symbol]
        return True

    rnd = random.Random(1)
    for _ in range(500):
        word = bytes(rnd.choice(b"abcdx") for _ in range(rnd.randrange(1, 5)))
        assert follows(word) == (word in text)


def test_languages_are_told_apart(spark):
    rnd = random.Random(2)
    sounds = {"aa": ("lo", "mi", "na"), "bb": ("krz", "szt", "wy")}
    rows = [(i, " ".join("".join(rnd.choices(sounds[lang], k=3)) for _ in range(20)), lang) for i in range(60) for lang in [("aa", "bb")[i % 2]]]
    labelled = spark.createDataFrame(rows[:40], "doc_id long, text string, lang string")
    odd = [(100, None, None), (101, "123 !?", None), (102, "", "aa")]
    found = by_id(identify_languages(spark.createDataFrame(rows[40:] + odd, labelled.schema), labelled))
    assert all(found[i].lang_pred == lang for i, _, lang in rows[40:])
    assert all((found[i].lang_pred, found[i].score) == ("und", 0) for i in (100, 101, 102))


def test_text_scores(docs, rows):
    known = [(i, t) for i, t, _ in rows if i % 5]
    found = by_id(score_texts(docs, docs.where("doc_id % 5 > 0")))
    tokens = {i: (text or "").encode().lower().split() + [None] for i, text, _ in rows}
    counts = Counter(token for i, _ in known for token in tokens[i])
    total = sum(counts.values())
    for i, own in tokens.items():
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own)
        assert (found[i].n_tokens, found[i].n_known) == (len(own), sum(t in counts for t in own))
        assert math.isclose(found[i].base_score, base, rel_tol=1e-9)
    assert found[0].score > 8 * len(rows[0][1]) * math.log10(0.5)


def test_quality_counts_and_rules(spark):
    rnd = random.Random(4)
    good = [(i, prose(rnd, 60) + ".", 1) for i in range(300)]
    bad = [(i, " ".join(w + "###" for w in prose(rnd, 60).split()), 0) for i in range(300, 400)]
    rows = good + bad + [(900, "\n".join(["same line twice"] * 9), 0), (901, None, 1)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    found = by_id(judge_quality(frame.drop("quality"), frame.where("doc_id % 2 = 0")))
    assert all(found[i].kept == bool(label) for i, _, label in good + bad)
    assert (found[900].n_dup_lines, found[900].n_repeat_words, found[900].base_failed) == (8, 27, True)
    assert (found[901].n_words, found[901].kept) == (0, False)


def test_quality_rules_are_as_precise_as_on_all_labels(spark, monkeypatch):
    # Texts with marks are bad in 200 of 250 cases, too few for a rule; an even sample shows 200 of about 205.
    rnd = random.Random(5)
    rows = [(i, " ".join(w + "#" * (i < 250) for w in prose(rnd, 30).split()), int(i >= 200)) for i in range(2400)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    monkeypatch.setattr(quality, "SAMPLE_ROWS", 200)
    assert judge_quality(frame.drop("quality"), frame).where("not kept and not base_failed").count() == 0


def test_clauses_are_read_in_order():
    assert read_clause(["target", "offence"]) == read_clause(["offence", "target"]) == ("offensive", 4)
    assert read_clause(["negation", "target", "offence"]) == read_clause(["report", "target", "offence"]) == ("offensive", 2)
    assert read_clause(["report", "negation", "offence", "target"]) == ("offensive", 1)
    assert read_clause(["offence", "negation"]) == read_clause(["offence", "negation", "offence"]) == ("offensive", 1)
    assert read_clause(["threat", "target"]) == ("threatening", 4)
    assert read_clause(["negation", "slight"]) == ("slighting", 0.5)
    assert read_clause(["threat"])[0] is read_clause(["target", "negation"])[0] is read_clause([])[0] is None


def test_composed_transducers_write_what_one_after_the_other_writes():
    def run(machine, symbols):
        state, written, total = 0, [], 1.0
        for symbol in symbols:
            state, output, weight = machine.get((state, symbol), (state, symbol, 1.0))
            written += [output] * (output is not None)
            total *= weight
        return written, total

    first, second = toxicity.weaken_after("report", 0.5), toxicity.weaken_after("negation", 0.25)
    for clause in itertools.product(toxicity.SYMBOLS, repeat=4):
        between, weight = run(first, clause)
        written, factor = run(second, between)
        assert run(toxicity.compose(first, second), clause) == (written, weight * factor)


def test_direct_insults_score_above_denied_and_reported_ones_and_lone_words(spark):
    # Made-up texts; "zorgle" is a made-up offence.
    rnd = random.Random(8)
    ends = ["you zorgle", "zorgle"]
    rows = [(i, f"{prose(rnd, 30)}. {ends[i % 8 // 4] if i % 4 == 0 else 'end'}.", int(i % 4 == 0)) for i in range(400)]
    asked = ["you are a zorgle", "you are not a zorgle", "she said you are a zorgle", "a zorgle", "a table"]
    frame = spark.createDataFrame([*rows, *((1000 + i, text, None) for i, text in enumerate(asked))], "doc_id long, text string, toxic int")
    found = by_id(score_toxicity(frame.drop("toxic"), frame))
    direct, denied, reported, alone, clean = (found[1000 + i].score for i in range(5))
    assert direct > denied == reported > alone > clean


def test_toxicity_is_learned_from_labels(spark):
    rnd = random.Random(6)
    rows = [(i, prose(rnd, 40) + (" you zorgle." if i % 4 == 0 else "."), int(i % 4 == 0)) for i in range(400)]
    frame = spark.createDataFrame([*rows, (900, None, None)], "doc_id long, text string, toxic int")
    found = by_id(score_toxicity(frame.drop("toxic"), frame.where("doc_id < 300")))
    assert all((found[i].score >= 0.7) == bool(label) for i, _, label in rows)
    assert 0 <= found[900].score < 0.7


def test_toxicity_does_not_depend_on_how_the_classes_are_sampled(spark, monkeypatch):
    # Made-up texts: of those with the made-up word, 200 are toxic and 200 are not.
    rnd = random.Random(7)
    rows = [(i, prose(rnd, 40) + (" zorgle." if i % 8 < 2 else "."), int(i % 8 == 0)) for i in range(1600)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    monkeypatch.setattr(toxicity, "SAMPLE_ROWS", 200)
    found = by_id(score_toxicity(frame.drop("toxic"), frame))
    assert all(r.slighting == 0 for r in found.values())
    assert math.isclose(sum(r.score for r in found.values()), 200, rel_tol=0.2)


@pytest.mark.parametrize("operator", [
    exact_duplicates, near_duplicates, drop_recurring_lines, find_personal_data, pack_documents,
    lambda d: mix_sources(d, d.select("source", F.lit(1).alias("weight"))),
    lambda d: identify_languages(d, d), lambda d: score_texts(d, d), lambda d: judge_quality(d, d), lambda d: score_toxicity(d, d),
])
def test_empty_tables_give_empty_results(spark, operator):
    schema = "doc_id long, text string, lang string, source string, quality int, toxic int"
    assert operator(spark.createDataFrame([], schema)).count() == 0


def test_checksum_is_the_utf8_sha256(docs, tmp_path):
    from fleetlens.llm import jobs

    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = by_id(jobs.exact_duplicate_groups(docs.sparkSession, str(tmp_path)))
    texts = {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}
    assert all(found[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest() for i, text in texts.items())
