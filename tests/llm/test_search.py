"""Phrases, ranked search and nearest neighbours, each compared with a plain loop over the same rows."""

import math
import os
import random
import re
import uuid
from collections import Counter, defaultdict

import numpy as np
import pytest

from tickflow.llm import collocations, lexical_search, permutation_index

RANDOM = random.Random(11)
WORDS = ["Rain", "on", "the", "roof", "über", "x\x1cy", "Ünit", "42", "a_b", "漢字"]


def sentences(n):
    """Made-up text with fixed phrases in it."""
    fixed = ["New York City hall", "rain on the roof", "one two three four five six"]
    parts = [RANDOM.choice(fixed) if RANDOM.random() < 0.4 else RANDOM.choice(WORDS) for _ in range(n)]
    return "".join(part + RANDOM.choice([" ", " ", " ", "\t ", ", ", ".", "\n"]) for part in parts)


def texts():
    odd = [None, "", " \t", "...", "the", "long " * 5000, "New York City hall", "New York City hall"]
    return [(n, RANDOM.choice(["en", "de", None]), text, "x", "y") for n, text in enumerate([*odd, *(sentences(60) for _ in range(120))])]


COLUMNS = "doc_id long, lang string, text string, phrase string, score string"


def plain_collocations(rows, least, longest, top):
    counts, n = defaultdict(Counter), Counter()
    for _, lang, text, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text or ""):
            words = re.findall(r"[^\x20\x09]+", re.sub("[A-Z]", lambda m: m[0].lower(), piece))
            n[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, found in counts.items():
        often = {phrase: a for phrase, a in found.items() if len(phrase) > 1 and a >= least}
        inside = {(p[i:j], a) for p, a in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p)}
        scored = []
        for phrase, a in often.items():
            if (phrase, a) not in inside:
                cuts = [(found[phrase[:k]], found[phrase[k:]]) for k in range(1, len(phrase))]
                score, _, l, r = min((1000 * a * n[lang] // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
                scored.append((-score, -a, " ".join(phrase).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, l, r, n[lang], -score))
    return sorted(result)


@pytest.mark.parametrize("least, top", [(3, 2000), (20, 12)])
def test_collocations(spark, least, top):
    rows = texts()
    found = collocations.collocations(spark.createDataFrame(rows, COLUMNS), least, 5, top)
    assert sorted(map(tuple, found.collect())) == plain_collocations(rows, least, 5, top)


def test_phrases_that_share_marks_are_counted_once(spark, monkeypatch):
    monkeypatch.setattr(collocations, "MARK_BITS", 2)
    rows = texts()
    found = collocations.collocations(spark.createDataFrame(rows, COLUMNS), 10, 4, 50)
    assert sorted(map(tuple, found.collect())) == plain_collocations(rows, 10, 4, 50)


def test_phrases_that_get_a_mark_from_others_are_counted_everywhere():
    def counted(marks, step):
        batches = collocations._count_phrases("en", [b"a b a"], marks, step, 3)
        return {row["phrase"]: row["mark"] for batch in batches for row in batch.to_pylist()}

    marks = np.zeros(1 << collocations.MARK_BITS, np.uint8)
    mark = counted(marks, 0)
    marks[:] = collocations.NEVER
    marks[mark["a"]], marks[mark["b"]] = 1, 5
    # Other phrases with these marks were frequent before "a b" and "b a" were counted at all.
    marks[[mark["a b"], mark["b a"]]] = 2
    assert [step for step in range(5, 12) if "a b a" in counted(marks, step)] == [5, 6, 7, 8]


def test_rare_phrases_are_hashed_and_only_marked_ones_spelled():
    texts, marks = [b"a b a b, a c", b"b a"], np.full(1 << collocations.MARK_BITS, collocations.NEVER, np.uint8)
    for step in range(2):
        hashed = [row for batch in collocations._hash_phrases("en", texts, marks, step, 2) for row in batch.to_pylist()]
        often = np.array([row["hash"] for row in hashed if row["n"] >= 2]).view(np.uint64)
        marks[often >> np.uint64(64 - collocations.MARK_BITS)] = 1
    assert sorted(row["n"] for row in hashed) == [1, 2, 2, 3, 4]
    spelled = [row for batch in collocations._count_phrases("en", texts, marks, 0, 2, marked=True) for row in batch.to_pylist()]
    assert {row["phrase"]: row["n"] for row in spelled} == {"": 8, "a": 4, "b": 3, "a b": 2, "b a": 2}


@pytest.mark.parametrize("held, most", [(1 << 20, 1), (200, 20)])
def test_a_task_adds_up_the_counts_of_its_blocks(spark, monkeypatch, held, most):
    monkeypatch.setattr(collocations, "HELD_BYTES", held)
    marks = np.zeros(1 << collocations.MARK_BITS, np.uint8)
    texts = spark.createDataFrame([("en", "a b a")] * 20, "lang string, text string").coalesce(1)
    # Every text is a block.
    counted = collocations._by_block(texts, lambda lang, own: collocations._count_phrases(lang, own, marks, 0, 2), collocations._COUNTED_DDL, 1)
    rows, n = Counter(), Counter()
    for row in counted.collect():
        rows[row["phrase"]] += 1
        n[row["phrase"]] += row["n"]
    assert n == {"": 60, "a": 40, "b": 20, "a b": 20, "b a": 20}
    assert max(rows.values()) <= most


def test_texts_reach_a_task_in_small_batches(spark, monkeypatch, scratch):
    count_blocks = collocations._by_block

    def noted(texts, *args):
        def note(batches):
            for batch in batches:
                with open(f"{scratch}/{uuid.uuid4().hex}-{batch.nbytes}", "w"):
                    yield batch

        return count_blocks(texts.select("lang", "text").mapInArrow(note, "lang string, text string"), *args)

    monkeypatch.setattr(collocations, "_by_block", noted)
    long = spark.range(0, 3000, 1, 1).selectExpr("'en' lang", "concat(repeat('x', 5000), id) text")
    found = collocations.frequent_phrases(long, 2, 1).collect()
    assert [(row["phrase"], row["n"]) for row in found] == [("", 3000)]
    sizes = [int(name.split("-")[1]) for name in os.listdir(scratch)]
    assert sum(sizes) > 3000 * 5000 and max(sizes) < 2 << 20


def test_rare_phrases_that_share_one_mark_are_not_spelled():
    marks, second = np.zeros(1 << collocations.MARK_BITS, np.uint8), np.zeros(1 << collocations.MARK_BITS, bool)
    (hashed,) = (row for batch in collocations._hash_phrases("en", [b"a"], marks, 0, 2) for row in batch.to_pylist())
    second[(hashed["hash"] >> (64 - 2 * collocations.MARK_BITS)) % len(second)] = True
    batches = collocations._count_phrases("en", [b"a b a"], marks, 0, 2, marked=True, second=second)
    assert {row["phrase"]: row["n"] for batch in batches for row in batch.to_pylist()} == {"": 3, "a": 2}


def test_no_documents_have_no_collocations(spark):
    assert collocations.collocations(spark.createDataFrame([], COLUMNS)).collect() == []


def plain_search(documents, items, k):
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    counted = [(doc_id, Counter(terms(text))) for doc_id, text in documents]
    counted = [(doc_id, tf) for doc_id, tf in counted if tf]
    n_documents, n_terms = len(counted), sum(sum(tf.values()) for _, tf in counted)
    df = Counter(term for _, tf in counted for term in tf)
    result = []
    for item_id, text in items:
        scores = []
        for doc_id, tf in counted:
            m = 75 + 25 * sum(tf.values()) * n_documents // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_documents + 2) / (2 * df[t] + 1))) * (10**9 * tf[t] // (1000 * tf[t] + 12 * m))
                for t in terms(text)
            )
            if score > 0:
                scores.append((-score, doc_id))
        result += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(result)


@pytest.mark.parametrize("cells", [1 << 23, 300])
def test_lexical_search(spark, monkeypatch, cells):
    monkeypatch.setattr(lexical_search, "TABLE_CELLS", cells)
    rows = texts()
    items = [(1, "New York"), (2, None), (3, "the THE the roof"), (4, "nowhere at all"), (5, "漢字 a_b"), *((9 + i, sentences(8)) for i in range(40))]
    documents = spark.createDataFrame(rows, COLUMNS)
    found = lexical_search.search(documents, spark.createDataFrame(items, "item_id long, text string"), 7)
    assert sorted(map(tuple, found.collect())) == plain_search([(row[0], row[2]) for row in rows], items, 7)


def test_lexical_search_of_nothing(spark):
    documents, items = spark.createDataFrame(texts(), COLUMNS), spark.createDataFrame([(1, "the")], "item_id long, text string")
    assert lexical_search.search(documents, items.limit(0)).collect() == []
    assert lexical_search.search(documents.limit(0), items).collect() == []


def vectors(n, size=16):
    random_vectors = np.random.default_rng(3).normal(size=(n, size)).round(3).tolist()
    random_vectors[10:40] = [random_vectors[10]] * 30
    odd = [None, [0.0] * size, [1.0] * (size - 1) + [None], [math.nan] + [1.0] * (size - 1), [math.inf] * size, [1.0], []]
    return [(n, vector, "x") for n, vector in enumerate(random_vectors + odd)]


SCHEMA = "vec_id long, embedding array<double>, score string"


def neighbours(frame, **options):
    usable = permutation_index.usable_vectors(frame)
    index = permutation_index.index_vectors(usable, permutation_index.choose_pivots(usable)).checkpoint()
    return permutation_index.search(index, index.filter("vec_id % 20 = 0"), **options).collect()


def plain_neighbours(rows, n, k):
    matrix = np.array([vector for _, vector, _ in rows[:n]])
    best = {}
    for query in range(0, n, 20):
        scores = (matrix * matrix[query]).sum(axis=1)
        best[query] = [(i, scores[i]) for i in sorted(range(n), key=lambda i: (-scores[i], i)) if i != query][:k]
    return best


def test_neighbours_are_exact_if_every_vector_is_a_candidate(spark, monkeypatch):
    monkeypatch.setattr(permutation_index, "BLOCK_VECTORS", 70)
    monkeypatch.setattr(permutation_index, "BLOCK_QUERIES", 5)
    rows = vectors(300)
    found = defaultdict(list)
    for row in sorted(neighbours(spark.createDataFrame(rows, SCHEMA), share=1.0)):
        found[row["query_id"]].append((row["vec_id"], row["score"]))
    assert found == plain_neighbours(rows, 300, 20)


def test_most_neighbours_are_found(spark):
    rows = vectors(4000)
    best = plain_neighbours(rows, 4000, 20)
    found = neighbours(spark.createDataFrame(rows, SCHEMA))
    right = sum(row["vec_id"] in {i for i, _ in best[row["query_id"]]} for row in found)
    assert len(found) == 20 * len(best) and right >= 0.95 * len(found)


def test_no_vectors_have_no_neighbours(spark):
    assert neighbours(spark.createDataFrame([], SCHEMA)) == []
    assert neighbours(spark.createDataFrame([(20, [1.0, 2.0], "x")], SCHEMA)) == []
