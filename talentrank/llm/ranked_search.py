"""Ranked search: the documents that score highest for every query text, found in a tree of shared term paths.

Only terms of the queries matter, so a document shrinks to a short vector of
their counts, in order of frequency.  Vectors that begin with the same terms
share a path of a tree.  Each branch knows the largest count of every term and
the smallest length measure below it, which bound the score of all its
documents.  The tree is searched depth first, best branch first.  A query leaves
a branch out once its bound can't beat the last of the documents found so far,
so nothing that belongs to a result is missed.

A task searches its own documents for all queries; the few best of every task
are merged.  Scores are whole numbers far below 2**53, so matrix products of
doubles give them exactly.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentrank.session import stored

TOP = 10
BLOCK_QUERIES = 500  # searched together, and
BLOCK_TERMS = 20_000  # terms that they have in all: both bound a task's memory
LEAF_DOCS = 64  # documents at the end of a path, scored together
MERGED_TASKS = 1_000  # tasks whose results meet in one place before all do
NO_ID = 2**63 - 1  # of a document without one: it comes last among equals
#: Lower-cases A-Z and turns every other ASCII character that is no digit or letter into a space.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of all other characters beyond ASCII, A-Z lower-cased."""
    return (text or "").encode().translate(TERM_BYTES).split()


def term_vectors(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """doc_id, n (terms in all) and the numbers and counts of the vocabulary's terms, for every document with a term."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = shared.value.get
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                found = terms(text)
                if found:
                    own = Counter(map(number, found))
                    own.pop(None, None)
                    rows.append((doc_id, len(found), list(own), list(own.values())))
            yield pd.DataFrame(rows, columns=["doc_id", "n", "terms", "counts"])

    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.col("text").cast("string")).mapInPandas(
        run, "doc_id long, n long, terms array<int>, counts array<int>")


def document_frequencies(vectors: DataFrame, size: int) -> np.ndarray:
    """How many documents hold each of `size` terms."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.zeros(size, np.int64)
        for batch in batches:
            held += np.bincount(np.concatenate([*batch["terms"], np.empty(0, np.int32)]).astype(np.int64), minlength=size)
        yield pd.DataFrame({"term": np.flatnonzero(held), "held": held[held > 0]})

    rows = vectors.select("terms").mapInPandas(run, "term int, held long").groupBy("term").agg(F.sum("held").alias("held")).collect()
    found = np.zeros(size, np.int64)
    found[[r.term for r in rows]] = [r.held for r in rows]
    return found


def gain(counts: np.ndarray, measure: np.ndarray) -> np.ndarray:
    """What a term adds to a score before its weight: more for a larger count, less for a larger length measure."""
    counts = counts.astype(np.int64)
    return (1_000_000_000 * counts // (1000 * counts + 8 * measure)).astype(float)


class PathTree:
    """Documents in the order of their term vectors, and the branches above them.

    Documents whose vectors begin alike stand together, so a branch is a range of
    them.  A leaf holds up to LEAF_DOCS, of one path or of neighbouring short ones.
    """

    def __init__(self, terms: list[np.ndarray], counts: list[np.ndarray], measures: np.ndarray, ids: np.ndarray, size: int):
        order = sorted(range(len(terms)), key=lambda i: terms[i].astype(">i4").tobytes())
        self.terms, self.ids, self.measures = [terms[i] for i in order], ids[order], measures[order]
        self.ends = np.cumsum([0, *map(len, self.terms)])
        self.column = np.concatenate(self.terms).astype(np.int64)
        self.count = np.concatenate([counts[i] for i in order])
        self.gains = gain(self.count, np.repeat(self.measures, np.diff(self.ends)))
        self.branches, self.below = [(0, len(order))], [[]]
        for number, (low, high) in enumerate(self.branches):  # grows while it is read
            if high - low > LEAF_DOCS:
                parts = self._forks(low, high)
                self.below[number] = list(range(len(self.branches), len(self.branches) + len(parts)))
                self.branches += parts
                self.below += [[] for _ in parts]
        most = np.zeros((len(self.branches), size), np.int32)
        least = np.zeros(len(self.branches), np.int64)
        for number in reversed(range(len(self.branches))):
            low, high = self.branches[number]
            if below := self.below[number]:
                most[number] = most[below].max(0)
            else:
                np.maximum.at(most[number], self.column[self.ends[low]:self.ends[high]], self.count[self.ends[low]:self.ends[high]])
            least[number] = self.measures[low:high].min()
        self.bounds = gain(most, least[:, None])

    def _forks(self, low: int, high: int) -> list[tuple[int, int]]:
        """Where the paths of a branch part; short neighbours stay together."""
        first, last = self.terms[low], self.terms[high - 1]
        shared = min(len(first), len(last))
        differ = np.flatnonzero(first[:shared] != last[:shared])
        depth = differ[0] if len(differ) else shared
        if depth == len(last):  # copies of one vector
            cuts = [*range(low, high, LEAF_DOCS), high]
        else:
            at = [own[depth] if len(own) > depth else -1 for own in self.terms[low:high]]
            cuts = [low, *(low + 1 + np.flatnonzero(np.diff(at))).tolist(), high]
        parts, start = [], low
        for begin, end in pairwise(cuts):
            if end - start > LEAF_DOCS and begin > start:
                parts.append((start, begin))
                start = begin
        return [*parts, (start, high)]


class Best:
    """The best documents found so far for every query, and the search that adds those of a tree."""

    def __init__(self, weights: np.ndarray, top: int):
        self.weights = weights  # terms x queries
        self.scores = np.zeros((weights.shape[1], top), np.int64)
        self.ids = np.full((weights.shape[1], top), NO_ID)

    def _open(self, queries: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return (bounds > 0) & (bounds >= self.scores[queries, -1])

    def search(self, tree: PathTree) -> None:
        stack = [(0, np.arange(len(self.scores)), np.full(len(self.scores), np.inf))]
        while stack:
            branch, queries, bounds = stack.pop()
            queries = queries[self._open(queries, bounds)]
            if not len(queries):
                continue
            if not tree.below[branch]:
                self._score(tree, branch, queries)
                continue
            held = np.flatnonzero(tree.bounds[branch])
            below = np.array(tree.below[branch])
            bounds = tree.bounds[np.ix_(below, held)] @ self.weights[np.ix_(held, queries)]
            for k in bounds.max(1).argsort():  # the most promising one is searched next
                stack.append((int(below[k]), queries, bounds[k]))

    def _score(self, tree: PathTree, leaf: int, queries: np.ndarray) -> None:
        low, high = tree.branches[leaf]
        inside = slice(tree.ends[low], tree.ends[high])
        held, column = np.unique(tree.column[inside], return_inverse=True)
        gains = np.zeros((high - low, len(held)))
        gains[np.repeat(np.arange(high - low), np.diff(tree.ends[low:high + 1])), column] = tree.gains[inside]
        scores = (gains @ self.weights[np.ix_(held, queries)]).T.astype(np.int64)
        better = self._open(queries, scores.max(1))
        queries, scores = queries[better], scores[better]
        scores = np.hstack([self.scores[queries], scores])
        ids = np.hstack([self.ids[queries], np.broadcast_to(tree.ids[low:high], (len(queries), high - low))])
        order = np.lexsort((ids, -scores), axis=1)[:, :self.scores.shape[1]]
        self.scores[queries], self.ids[queries] = np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def _search_block(docs: DataFrame, queries: list[tuple[int | None, str | None]], top: int) -> DataFrame:
    """query, item_id, doc_id, score and task: the best documents of every task for some queries."""
    asked = [sorted(set(terms(text))) for _, text in queries]
    vocabulary = {term: i for i, term in enumerate(sorted({t for own in asked for t in own}))}
    vectors = stored(term_vectors(docs, vocabulary), "term-vectors")
    n_docs, n_terms = vectors.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = document_frequencies(vectors, len(vocabulary))
    # Rare terms come first on a path: they weigh most and tell branches apart.
    place = np.empty(len(held), np.int64)
    place[np.argsort(held, kind="stable")] = np.arange(len(held))
    weights = np.zeros((len(held), len(queries)))
    for q, own in enumerate(asked):
        for number in map(vocabulary.get, own):
            weights[place[number], q] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(held[number]) + 1)))
    shared = docs.sparkSession.sparkContext.broadcast((place, weights, [item_id for item_id, _ in queries]))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place, weights, item_ids = shared.value
        best = Best(weights, top)
        for batch in batches:
            if len(batch):
                own = [place[t] for t in batch["terms"]]
                order = [t.argsort() for t in own]
                measures = np.array([10 + 90 * int(n) * n_docs // n_terms for n in batch["n"]], np.int64)
                best.search(PathTree([t[o] for t, o in zip(own, order, strict=True)], [c[o] for c, o in zip(batch["counts"], order, strict=True)],
                                     measures, batch["doc_id"].to_numpy(np.int64), len(place)))
        query, at = np.nonzero(best.scores)
        yield pd.DataFrame({"query": query, "item_id": pd.array([item_ids[q] for q in query], "Int64"),
                            "doc_id": best.ids[query, at], "score": best.scores[query, at]})

    found = vectors.where("size(terms) > 0").mapInPandas(run, "query int, item_id long, doc_id long, score long")
    return found.withColumn("task", F.spark_partition_id() % MERGED_TASKS)


def search(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """item_id, rank, doc_id and score of the `top` best documents (doc_id, text) for the text of every item.

    Ranks go by score, then by doc_id.  Documents that share no weighty term with an item have no rank, nor has any for
    an item without a term.  Repeated rows of either table count each by itself.  A document's length is measured
    against the mean of all documents with a term.
    """
    asked = items.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    size = asked.agg(F.count("*").alias("items"), F.coalesce(F.sum(F.size(F.split("text", " "))), F.lit(0)).alias("terms")).first()
    blocks = 1 + size["items"] // BLOCK_QUERIES + size["terms"] // BLOCK_TERMS
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = [_search_block(docs, [tuple(r) for r in asked.where(block == b).collect()], top).withColumn("block", F.lit(b)) for b in range(blocks)]
    ranked = reduce(DataFrame.unionByName, found)
    for group in (["block", "query", "task"], ["block", "query"]):
        best_first = Window.partitionBy(*group).orderBy(F.desc("score"), "doc_id")
        ranked = ranked.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top)
    return ranked.select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")
