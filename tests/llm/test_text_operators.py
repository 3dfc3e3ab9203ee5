"""Operators on documents against brute-force versions, on small invented texts."""

from __future__ import annotations

import itertools
import random
import re
import string

import pytest
from pyspark.sql import functions as F

from tripsift.llm.decontamination import find_passages, remove_passages
from tripsift.llm.language import identify_languages, in_known_languages, learn_languages
from tripsift.llm.mixing import fit_budget, mix_sources, mixed_documents
from tripsift.llm.near_duplicates import Similarity, near_duplicates, without_near_duplicates
from tripsift.llm.repeated_spans import remove_repeated_spans
from tripsift.llm.sharding import permuted, shuffle_into_shards

SCHEMA = "doc_id long, text string, source string, size string"
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def prose(seed: int, n: int) -> list[str]:
    """Invented words; every tenth ends a sentence."""
    pick = random.Random(seed)
    words = ["".join(pick.choices("abcdeé", k=pick.randint(3, 9))) for _ in range(n)]
    return [word + "." if i % 10 == 9 else word for i, word in enumerate(words)]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    pick = random.Random(5)
    texts = [" ".join(prose(i, pick.choice([3, 40, 200]))) for i in range(20)]
    for i in range(40):  # copies of one text with more and more changes
        words = prose(1000, 120)
        for _ in range(i // 4):
            words[pick.randrange(120)] = f"changed{pick.random()}"
        texts.append(" ".join(words))
    texts += [None, "", "  \n ", "one", "One", texts[0], texts[0], "ÄÖ x " * 5, "same " * 3000]
    return [(i, text, f"s{i % 4}" if i % 7 else None, "x") for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    # An extra column whose name clashes with one that operators add.
    return spark.createDataFrame(rows, SCHEMA)


def test_near_duplicates_equal_all_pairs(docs, rows):
    sets = {}
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets[doc_id] = {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    part = {doc_id: doc_id for doc_id in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * len(sets[a] | sets[b]):
                old, new = sorted((part[a], part[b]), reverse=True)
                part = {k: new if v == old else v for k, v in part.items()}
    # Small blocks, so that members of one group meet in several tasks.
    found = near_duplicates(docs, Similarity(shingle_words=4, block=7)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {k: (len(sets[k]), v, v == k) for k, v in part.items()}


def test_near_duplicates_without_ids_or_rows(spark, docs):
    odd = spark.createDataFrame([(None, "a b c d e", None, None), (None, "a b c d e", None, None), (3, None, None, None)], SCHEMA)
    assert sorted(near_duplicates(odd).collect(), key=str) == [(3, 0, 3, True), (None, 1, None, True), (None, 1, None, True)]
    assert without_near_duplicates(odd).count() == 3
    assert near_duplicates(docs.limit(0)).count() == 0


def test_passages_equal_a_scan(spark, docs, rows):
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    texts = {doc_id: re.findall(pattern, (text or "").translate(LOWER)) for doc_id, text, *_ in rows}
    items = [(1, " ".join(texts[25][5:30])), (2, "One"), (3, None), (4, "!"), (None, " ".join(texts[2][:12])), (1, "same, SAME same")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    phrases = {}
    for item_id, text in items:
        words = re.findall(pattern, (text or "").translate(LOWER))
        size = min(10, len(words))
        for i in range(len(words) - size + 1) if size else ():
            phrases.setdefault(tuple(words[i : i + size]), set()).add(item_id)
    for row in find_passages(docs, benchmark).collect():
        words, hit, found = texts[row.doc_id], set(), set()
        for size in {len(phrase) for phrase in phrases}:
            for i in range(len(words) - size + 1):
                if owners := phrases.get(tuple(words[i : i + size])):
                    hit.update(range(i, i + size))
                    found |= owners
        assert row.n_words == len(words)
        assert {i for p in row.passages for i in range(p["first"], p["last"])} == hit
        assert row.item_ids == sorted(str(i) for i in found if i is not None)
    cleaned = remove_passages(docs, benchmark)
    assert cleaned.columns == docs.columns
    assert find_passages(cleaned, benchmark).where("size(passages) > 0").count() == 0
    assert find_passages(docs, benchmark.limit(0)).where("size(passages) > 0").count() == 0


def test_only_later_copies_of_a_passage_go(spark):
    passage = " ".join(prose(7, 60))
    texts = [" ".join(prose(i, 30)) for i in range(3)]
    rows = [(1, f"{texts[0]} {passage}"), (2, f"{passage}\n{texts[1]}"), (3, texts[2]), (4, None), (5, ""), (None, passage)]
    rows = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_removed", F.lit("clash"))
    found = {r.doc_id: r for r in remove_repeated_spans(rows).collect()}
    assert {k: r.text for k, r in found.items()} == {1: f"{texts[0]} {passage}", 2: texts[1], 3: texts[2], 4: None, 5: "", None: passage}
    assert (found[2].n_removed, found[2].first_docs, found[3].n_removed, found[3].first_docs) == (60, [1], 0, [])


def test_copies_without_sentence_marks_or_spaces_go(spark):
    # Invented words without marks, and random Chinese characters.
    def words(seed: int, n: int) -> str:
        return " ".join(prose(seed, n)).replace(".", "")

    def chinese(seed: int) -> str:
        pick = random.Random(seed)
        return "".join("".join(chr(pick.randrange(0x4E00, 0x9FA5)) for _ in range(12)) + "。" for _ in range(4))

    rows = []
    for i in range(100):
        passage = words(i, 50)
        rows += [(2 * i + j, f"{words(1000 + 2 * i + j, 30)} {passage} {words(2000 + 2 * i + j, 30)}") for j in range(2)]
    rows += [(500, chinese(1) + chinese(2)), (501, chinese(3) + chinese(2) + chinese(4))]
    found = {r.doc_id: r for r in remove_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(found[2 * i].n_removed == 0 and 24 <= found[2 * i + 1].n_removed <= 50 for i in range(100))
    assert (found[501].text, found[501].n_removed) == (chinese(3) + chinese(4), 52)


def test_languages_of_held_out_texts(spark):
    # Two invented languages with syllables of their own.
    def text(i: int, syllables: str) -> str:
        pick = random.Random(i)
        return " ".join("".join(pick.choices(syllables.split(), k=2)) for _ in range(pick.choice([4, 50])))

    kinds = {"aa": "ka lo mi tu re", "bb": "sch ung eit zwo ver"}
    rows = [(i, text(i, kinds[lang]), lang) for i in range(200) for lang in kinds]
    known = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    languages = learn_languages(known.where("doc_id < 150"))
    found = identify_languages(known.where("doc_id >= 150"), languages)
    assert found.where("lang_pred = row.lang").count() >= 98
    odd = spark.createDataFrame([(1, None, None), (2, "", "aa"), (3, "12 !?", "aa")], known.schema)
    assert {(r.lang_pred, r.score, r.rejected) for r in identify_languages(odd, languages).collect()} == {("und", 0.0, True)}
    assert in_known_languages(known.unionAll(odd), languages).columns == known.columns
    assert in_known_languages(odd, learn_languages(odd.limit(0))).count() == 0


def test_budget_is_met_exactly():
    import numpy as np

    # Long documents, of which other numbers than each length's share may fit best.
    for lengths in ([3, 5, 70_000, 90_001], [50_000, 70_000], [1000, 52_000, 77_000], [50_001, 60_000, 65_537]):
        lengths, counts = np.array(lengths), np.array([4, 5, 3, 6][: len(lengths)])
        sums = {int(np.dot(lengths, picked)) for picked in itertools.product(*(range(n + 1) for n in counts))}
        for budget in (0, 3, 8, 70_011, 120_000, 165_000, 300_000, 390_000, int(lengths @ counts)):
            picked = fit_budget(lengths, counts, budget)
            assert (picked >= 0).all() and (picked <= counts).all()
            assert abs(budget - int(lengths @ picked)) == min(abs(budget - total) for total in sums)


def test_mix_meets_targets_and_repeats(spark):
    pick = random.Random(1)
    rows = [(i, " ".join(["w"] * pick.randint(0, 40)), pick.choice(["a", "b", "c", None])) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("target", F.lit("clash"))
    mixed = mix_sources(docs)
    taken = mixed.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("target").alias("target"))
    assert all(abs(r.taken - r.target) <= 1 for r in taken.collect())
    assert mixed.agg(F.max("copies")).first()[0] <= 3
    assert sorted(mixed.collect(), key=str) == sorted(mix_sources(docs.repartition(3)).collect(), key=str)
    assert mixed_documents(docs).columns == docs.columns
    assert mixed_documents(docs).count() == mixed.agg(F.sum("copies")).first()[0]
    assert mix_sources(docs.limit(0)).count() == 0


@pytest.mark.parametrize("n", [0, 1, 2, 3, 17, 1000, 10_007])
def test_permutation_hits_every_place_once(spark, n):
    assert sorted(r[0] for r in spark.range(n).select(permuted(F.col("id"), n, 3)).collect()) == list(range(n))


def test_shards_have_equal_counts_and_no_gaps(spark):
    rows = spark.range(1003).unionAll(spark.createDataFrame([(None,), (5,), (5,)], "id long"))
    shards = {}
    for row in shuffle_into_shards(rows, ["id"], 16).collect():
        shards.setdefault(row.shard, []).append(row.slot)
    assert sorted(map(len, shards.values())) == [62] * 2 + [63] * 14
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values())
