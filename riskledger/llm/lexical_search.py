"""Ranked lexical search for many queries at once, sharing what they have in common.

Queries are searched in blocks.  Terms that the same queries use form one set,
and sets that several queries use together are added up once for each
document.  The sums form a graph: each node adds two others, and a query adds
the few nodes left to it.  Scores are integers, so the order of adding does not
matter and results are exact.

Documents are split into terms once; only the counts of query terms are kept
for scoring.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskledger.llm.storage import SharedTables

#: A block of queries is closed at this many queries or bytes of text, which bounds what every task holds.
BLOCK_QUERIES, BLOCK_BYTES = 1000, 1 << 22

#: Documents scored at once.
CHUNK = 256

#: ASCII letters and digits and all other characters beyond ASCII make up terms; A-Z is lower-cased.
TERM_BYTES = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))

RESULT = "query int, doc long, score long"


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order, repeats included."""
    return text.encode().translate(TERM_BYTES).split() if text else []


@dataclass(frozen=True)
class SharedSums:
    """How to get the scores of all queries from the scores of single terms.

    Term ``t`` adds to set ``set_of[t]``.  Node ``i`` of the first ones is set
    ``sets[i]`` times ``times[i]``; each level then adds pairs of earlier
    nodes.  Query ``q`` is the sum of ``nodes[starts[q]:starts[q + 1]]``.
    """

    set_of: np.ndarray
    sets: np.ndarray
    times: np.ndarray
    levels: list[tuple[np.ndarray, np.ndarray]]
    nodes: np.ndarray
    starts: np.ndarray

    def query_scores(self, terms: np.ndarray, rows: np.ndarray, values: np.ndarray, n_rows: int) -> np.ndarray:
        """Scores by query and row, from the value of each term in each row that has it."""
        sums = np.zeros((int(self.set_of.max()) + 1) * n_rows, np.int64)
        np.add.at(sums, self.set_of[terms] * n_rows + rows, values)
        values = [sums.reshape(-1, n_rows)[self.sets] * self.times[:, None]]
        nodes = np.empty((len(self.sets) + sum(len(a) for a, _ in self.levels), n_rows), np.int64)
        nodes[: len(self.sets)], done = values[0], len(self.sets)
        for left, right in self.levels:
            nodes[done : done + len(left)] = nodes[left] + nodes[right]
            done += len(left)
        return np.add.reduceat(nodes[self.nodes], self.starts, axis=0)


def share_sums(queries: list[Counter]) -> SharedSums:
    """Plan the sums of ``queries``, each a count of term numbers and none of them empty.

    Terms with the same count in the same queries become one set.  Then, as
    long as two nodes stand together in two queries or more, the pairs that
    most queries share become nodes of their own.
    """
    users = defaultdict(list)
    for q, query in enumerate(queries):
        for term, n in query.items():
            users[term].append((q, n))
    set_numbers: dict[tuple, int] = {}
    set_of = np.zeros(max(users) + 1, np.int64)
    for term, used in users.items():
        set_of[term] = set_numbers.setdefault(tuple(used), len(set_numbers))
    leaves: dict[tuple[int, int], int] = {}
    members: list[set[int]] = [set() for _ in queries]
    for used, number in set_numbers.items():
        for q, n in used:
            members[q].add(leaves.setdefault((number, n), len(leaves)))
    levels, n_nodes = [], len(leaves)
    while True:
        uses = Counter(node for nodes in members for node in nodes)
        pairs = Counter(pair for nodes in members for pair in combinations(sorted(n for n in nodes if uses[n] > 1), 2))
        chosen, taken = [], set()
        for pair, n in pairs.most_common():
            if n < 2:
                break
            if taken.isdisjoint(pair):
                chosen.append(pair)
                taken.update(pair)
        if not chosen:
            break
        for number, pair in enumerate(chosen, n_nodes):
            for nodes in members:
                if nodes.issuperset(pair):
                    nodes.difference_update(pair)
                    nodes.add(number)
        n_nodes += len(chosen)
        levels.append(tuple(np.array(side) for side in zip(*chosen, strict=True)))
    sets, times = (np.array(side) for side in zip(*leaves, strict=True))
    lengths = [len(nodes) for nodes in members]
    return SharedSums(set_of, sets, times, levels, np.array([n for nodes in members for n in sorted(nodes)]), np.cumsum([0, *lengths[:-1]]))


def _query_blocks(queries: DataFrame) -> Iterator[list[tuple]]:
    """The queries as lists of (id, terms), read block by block; queries without a term find nothing and are left out."""
    block, size = [], 0
    for row in queries.toLocalIterator():
        if terms := terms_of(row["text"]):
            block.append((row["id"], terms))
            size += len(row["text"])
        if len(block) >= BLOCK_QUERIES or size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def _term_counts(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """(doc, length, terms, counts) of every document with a term: its length in terms and its counts of query terms."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)  # the terms of one block of queries

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number_of = shared.value.get
        for batch in batches:
            docs, lengths, ends, terms, counts = [], [], [0], [], []
            for row, text in enumerate(batch["text"]):
                words = terms_of(text.as_py())
                if words:
                    found = Counter(map(number_of, words))
                    found.pop(None, None)
                    docs.append(row)
                    lengths.append(len(words))
                    terms += found.keys()
                    counts += found.values()
                    ends.append(len(terms))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int32())) for values in (terms, counts)]
            yield pa.RecordBatch.from_arrays([batch["doc"].take(pa.array(docs, pa.int64())), pa.array(lengths, pa.int64()), *lists], names=["doc", "length", "terms", "counts"])

    return docs.mapInArrow(count, "doc long, length long, terms array<int>, counts array<int>")


class _BestRows:
    """The ``k`` best documents of each query so far."""

    def __init__(self, n_queries: int, k: int):
        self.k, self.least = k, np.ones(n_queries, np.int64)  # a score that does not reach ``least`` cannot enter
        self.found = [np.empty(0, np.int64)] * 3

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        queries, rows = np.nonzero(scores >= self.least[:, None])
        query, doc, score = (np.concatenate(pair) for pair in zip(self.found, (queries, docs[rows], scores[queries, rows]), strict=True))
        order = np.lexsort((doc, -score, query))
        query = query[order]
        nth = np.arange(len(query)) - np.searchsorted(query, query)
        best = order[nth < self.k]
        self.found = [query[nth < self.k], doc[best], score[best]]
        full = nth == self.k - 1
        self.least[query[full]] = score[order[full]]


def _best_documents(counted: DataFrame, weights: np.ndarray, plan: SharedSums, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """The best documents of every query in every task: (query, doc, score)."""
    shared = counted.sparkSession.sparkContext.broadcast((weights, plan))  # bounded by the block of queries
    last = np.iinfo(np.int64).max

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, plan = shared.value
        best = _BestRows(len(plan.starts), k)
        for whole in batches:
            for start in range(0, whole.num_rows, CHUNK):
                batch = whole.slice(start, CHUNK)
                terms, counts = batch["terms"].flatten().to_numpy(), batch["counts"].flatten().to_numpy().astype(np.int64)
                rows = np.repeat(np.arange(batch.num_rows), batch["terms"].value_lengths().to_numpy())
                norm = 25 + 75 * batch["length"].to_numpy() * n_docs // n_terms
                values = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * norm[rows]))
                best.add(plan.query_scores(terms, rows, values, batch.num_rows), batch["doc"].fill_null(last).to_numpy())
        query, doc, points = best.found
        yield pa.RecordBatch.from_arrays([pa.array(query, pa.int32()), pa.array(doc, mask=doc == last), pa.array(points)], names=["query", "doc", "score"])

    return counted.mapInArrow(score, RESULT)


def search_documents(
    docs: DataFrame, queries: DataFrame, k: int = 10,
    id_col: str = "doc_id", text_col: str = "text", query_id_col: str = "item_id", query_text_col: str = "text",
) -> DataFrame:
    """Each query's ``k`` best documents: (query id, rank, document id, score).

    A term's weight falls with the number of documents that hold it; its share
    of the score grows with its count in the document, less in long ones.
    Scores are integers; only documents above 0 are listed, and equal scores
    are ordered by document id, null ids last.  Ids of documents are integers.

    Null texts have no terms.  Queries without a term, or whose terms no
    document holds, get no row.  Equal rows of ``queries`` count once; queries
    that share an id but not the text are ranked each by itself.  Repeated
    documents are ranked each.
    """
    spark = docs.sparkSession
    tables = SharedTables(spark, "lexical-search")
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    asked = queries.select(F.col(query_id_col).alias("id"), F.col(query_text_col).alias("text")).distinct()
    id_type = asked.schema["id"].dataType
    results = spark.createDataFrame([], f"`{query_id_col}` {id_type.simpleString()}, rank int, `{id_col}` long, score long")
    for number, block in enumerate(_query_blocks(asked)):
        numbers: dict[bytes, int] = {}
        counts = [Counter(numbers.setdefault(t, len(numbers)) for t in terms) for _, terms in block]
        counted = tables.write(f"counts-{number}", _term_counts(texts, numbers))
        n_docs, n_terms = counted.agg(F.count("*"), F.sum("length")).first()
        holders = np.zeros(len(numbers), np.int64)
        for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # the block's terms at most
            holders[term] = n
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(n) + 1))) for n in holders], np.int64)
        found = _best_documents(counted, weights, share_sums(counts), n_docs, n_terms or 1, k)
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.col("doc").asc_nulls_last())
        ranked = tables.write(f"ranked-{number}", found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))
        tables.drop(f"counts-{number}")
        names = spark.createDataFrame([(i, query_id) for i, (query_id, _) in enumerate(block)], f"query int, id {id_type.simpleString()}")
        results = results.union(ranked.join(F.broadcast(names), "query").select("id", "rank", "doc", "score"))
    return results
