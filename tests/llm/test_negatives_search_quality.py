"""Hard negatives, lexical search and quality rules against plain-Python versions."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskledger.llm.hard_negatives import mine_hard_negatives, strassen
from riskledger.llm.lexical_search import search_documents, share_sums
from riskledger.llm.quality_rules import failed_rule, judge_quality


@pytest.mark.parametrize("shape", [(1, 1, 1), (70, 65, 131), (40, 0, 3), (257, 64, 90)])
def test_strassen_products_are_exact(shape):
    rng = np.random.default_rng(3)
    rows, inner, columns = shape
    for largest in (300, 1 << 40):  # the second wraps around, as 64-bit sums do
        a, b = rng.integers(-largest, largest, (rows, inner)), rng.integers(-largest, largest, (inner, columns))
        assert (strassen(a, b) == a @ b).all()


def negatives_by_search(rows, every, k=5, least=80, scale=256):
    usable = {i: (label, [math.floor(x * scale) for x in v]) for i, v, label in rows if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)}
    found = []
    for anchor in [i for i in usable if i % every == 0]:
        label, vector = usable[anchor]
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, own == label) for i, (own, v) in usable.items() if i != anchor)
        for minus, positive, _ in [s for s in scored if s[2]][:k]:
            fits = [(i, -m) for m, i, same in scored if not same and least * -minus <= 100 * -m <= 100 * -minus][:k]
            found += [(anchor, positive, rank, i, -minus, score) for rank, (i, score) in enumerate(fits, 1)]
    return sorted(found)


def test_hard_negatives_match_a_full_search(spark):
    rng = random.Random(11)
    centres = [[rng.gauss(0, 1) for _ in range(40)] for _ in range(6)]
    rows = [(i, [round(c + rng.gauss(0, 0.8), 1) for c in rng.choice(centres)], rng.randrange(4)) for i in range(300)]
    # Rows made up to be odd: ties, missing parts, unequal lengths, and labels or vectors that are null.
    rows += [(300 + i, rows[5][1], i % 4) for i in range(20)] + [(400, None, 1), (401, [1.0, None], 1), (402, [math.nan], 2), (403, [math.inf, 1.0], 2)]
    rows += [(404, [0.5] * 40, None), (None, [0.5] * 40, 1), (410, [2.0, -1.0], 3), (420, [], 1), (430, [1000.0] * 50, 2)]
    table = spark.createDataFrame(rows + rows[:40], "vec_id long, embedding array<float>, label int").withColumn("score", F.lit("x")).repartition(5)
    exact = [(i, v and [None if x is None else float(np.float32(x)) for x in v], label) for i, v, label in rows]
    got = sorted(tuple(r) for r in mine_hard_negatives(table, F.col("id") % 10 == 0).collect())
    assert got == negatives_by_search(exact, 10) and len(got) > 500
    assert mine_hard_negatives(table.where("false"), F.col("id") % 10 == 0).collect() == []


TERM = re.compile("[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+")


def search_by_scan(docs, queries, k=10):
    def terms(text):
        return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))

    split = [(i, terms(t)) for i, t in docs]
    split = [(i, words, Counter(words)) for i, words in split if words]
    n_docs, n_terms = len(split), sum(len(words) for _, words, _ in split)
    df = Counter(t for _, _, counts in split for t in counts)
    found = []
    for query, text in set(queries):
        scores = []
        for i, words, counts in split:
            m = 25 + 75 * len(words) * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * m)) for t in terms(text) if t in counts)
            if score > 0:
                scores.append((-score, i is None, i))
        found += [(query, rank, i, -minus) for rank, (minus, _, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found, key=repr)


def test_search_matches_a_full_scan(spark, as_docs, prose, odd_texts):
    texts = [prose(n % 90) for n in range(400)] + odd_texts + ["Äpfel äpfel", "alpha"] * 12
    ids = [*range(len(texts) - 1), None]
    queries = [(i, prose(12)) for i in range(30)] + [(30, "alpha ALPHA alpha"), (31, None), (32, "?!"), (33, "äpfel"), (33, "stone river"), (34, "nowhere"), (None, "river"), (35, prose(12))]
    items = spark.createDataFrame([(*q, "x") for q in [*queries, queries[3]]], "item_id long, text string, rank string")
    got = sorted((tuple(r) for r in search_documents(as_docs(texts, ids), items).collect()), key=repr)
    assert got == search_by_scan(list(zip(ids, texts, strict=True)), queries)
    assert search_documents(as_docs(texts).where("false"), items).collect() == []
    assert search_documents(as_docs(texts), items.where("false")).collect() == []


def test_queries_share_sums():
    queries = [Counter({1: 1, 2: 1, 3: 2, 4: 1}), Counter({1: 1, 2: 1, 3: 2, 5: 1}), Counter({3: 1}), Counter({1: 1, 2: 1, 4: 1})]
    plan = share_sums(queries)
    assert plan.set_of[1] == plan.set_of[2] != plan.set_of[3]  # used alike, so added up as one
    assert plan.levels and len(plan.nodes) < sum(map(len, queries))
    terms, values = np.array([1, 2, 3, 4, 5]), np.array([1, 10, 100, 1000, 10_000])
    scores = plan.query_scores(terms, np.zeros(5, int), values, 1)
    assert scores.ravel().tolist() == [1211, 10_211, 100, 1011]


def measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts, repeated = Counter(windows), set()
    for i, window in enumerate(windows):
        if counts[window] > 1:
            repeated.update(range(i, i + 8))
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated), failed


def test_quality_measures_match_plain_counts(as_docs, prose, odd_texts):
    passage = prose(15)
    texts = [*odd_texts, *(prose(n) for n in (7, 8, 19, 20, 300)), f"{passage} {prose(60)} {passage}\n{passage}", "a b c d e f g h " * 2 + prose(50), "x\n\nx\n \nx y\nx", "😀 | # \x85 z" * 9, prose(30_000)]
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    got = {r["doc_id"]: r for r in judge_quality(as_docs(texts)).collect()}
    for i, text in enumerate(texts):
        assert tuple(got[i][c] for c in columns) == measures(text), repr(text)[:60]
    assert judge_quality(as_docs(texts).where("false")).collect() == []


def test_bad_lines_go_before_documents_do(spark, as_docs):
    # Lines made up for the test.
    lines = {
        "The branch reported the loss on Monday.": None, "Is it (really) 12%, or less?": None, "": None, "Figure 3: results": None,
        "Home | News | Sport | Contact": "navigation", "Back » News » Sport »": "navigation", "Click here to read more": "boilerplate",
        "BUY!! NOW!! CHEAP!!": "punctuation", "word$$$ other&&& third": "symbols",
    }
    table = spark.createDataFrame([(line,) for line in lines], "line string")
    assert {r[0]: r[1] for r in table.select("line", failed_rule(F.col("line"))).collect()} == lines
    prose = "\n".join(f"Clerk {i} checked the ledger of branch {i} and signed it." for i in range(9))
    menu = "\n".join(f"Home {i} | News | Sport | Contact | About us" for i in range(12))
    got = {r["doc_id"]: r for r in judge_quality(as_docs([f"Home | News | Sport | Contact\n{prose}", f"{prose[:150]}\n{menu}", menu])).collect()}
    assert [got[i]["kept"] for i in range(3)] == [True, False, False]
    assert got[0]["cleaned"] == prose and got[2]["cleaned"] == ""
