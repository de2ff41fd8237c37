"""TF-IDF text model over candidate documents, as DataFrame operators.

Documents are tokenised in place (runs of two or more word characters), and
their terms are formed, counted and weighted where they are, so no document is
shuffled.  Only the totals of each term are, combined by the tasks first.  The
vocabulary is capped (3,000 or 5,000 terms), so every task can hold it.  An id
stands for one document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentrank.config import TextModelParams
from talentrank.functions.text import raw_tokens, remove_words

BATCH_DOCUMENTS = 4_000  # documents whose terms a task holds at a time


def tokens(text: Column, params: TextModelParams) -> Column:
    """The tokens of a text that terms are made of."""
    return remove_words(raw_tokens(F.lower(text)), params.stop_words)


def flat_lists(lists: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """The elements of all lists in one array, with the number of each one's list."""
    return np.repeat(np.arange(len(lists)), pc.fill_null(pc.list_value_length(lists), 0).to_numpy()), lists.flatten()


def _longer(doc: np.ndarray, start: np.ndarray, n: int) -> np.ndarray:
    """Which runs of tokens that begin at `start` have an n-th token in the same document."""
    last = start + n - 1
    inside = last < len(doc)
    inside[inside] = doc[last[inside]] == doc[start[inside]]
    return inside


def terms(words: pa.ListArray, params: TextModelParams) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
    """All runs of min_n to max_n consecutive tokens, joined by a space.

    For each length: the document and the term of every occurrence, as numbers, and the different terms.
    """
    doc, flat = flat_lists(words)
    coded = flat.dictionary_encode()
    word, spelled = coded.indices.to_numpy().astype(np.int64), coded.dictionary
    start, run, names = np.arange(len(word)), word, spelled
    for n in range(1, params.max_n + 1):
        if n > 1:
            fits = _longer(doc, start, n)
            start = start[fits]
            found, run = np.unique(run[fits] * len(spelled) + word[start + n - 1], return_inverse=True)
            names = pc.binary_join_element_wise(names.take(pa.array(found // max(1, len(spelled)))),
                                                spelled.take(pa.array(found % max(1, len(spelled)))), " ")
        if n >= params.min_n and len(names):
            yield doc[start], run, names


class Vocabulary:
    """A fitted vocabulary that finds its terms in many documents at once.

    Each beginning of a term has a number, reached from the one before by its last word.
    """

    def __init__(self, idf: dict[str, float], params: TextModelParams):
        self.params, self.names, self.idf = params, pa.array(list(idf), pa.string()), np.array(list(idf.values()), float)
        split = [tuple(term.split(" ")) for term in idf]
        word = {w: i for i, w in enumerate(dict.fromkeys(w for own in split for w in own))}
        begun = {(): 0}
        for own in split:
            for n in range(1, len(own) + 1):
                begun.setdefault(own[:n], len(begun))
        step = sorted((begun[own[:-1]] * len(word) + word[own[-1]], number) for own, number in begun.items() if own)
        self.words, self.step = pa.array(list(word), pa.string()), np.array(step, np.int64).reshape(-1, 2)
        self.term = np.full(len(begun), -1)
        self.term[[begun[own] for own in split]] = np.arange(len(split))

    def weights(self, words: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(document, term, weight): unit-length TF-IDF weights (count x idf) of the documents' terms, both as numbers."""
        doc, flat = flat_lists(words)
        word = pc.fill_null(pc.index_in(flat, value_set=self.words), -1).to_numpy().astype(np.int64)
        start, at, found = np.arange(len(word)), np.zeros(len(word), np.int64), [np.empty(0, np.int64)]
        for n in range(1, self.params.max_n + 1 if len(self.step) else 0):
            fits = _longer(doc, start, n)
            start, at = start[fits], at[fits]
            key = np.where(word[start + n - 1] < 0, -1, at * len(self.words) + word[start + n - 1])
            place = np.minimum(np.searchsorted(self.step[:, 0], key), len(self.step) - 1)
            known = self.step[place, 0] == key
            start, at = start[known], self.step[place[known], 1]
            if n >= self.params.min_n:
                term = self.term[at]
                found.append((doc[start] * len(self.names) + term)[term >= 0])
        pairs, count = np.unique(np.concatenate(found), return_counts=True)
        doc, term = np.divmod(pairs, max(1, len(self.names)))
        raw = count * self.idf[term]
        return doc, term, raw / np.sqrt(np.bincount(doc, raw * raw))[doc]


def _per_document(docs: DataFrame, id_col: str, text_col: str, params: TextModelParams,
                  work: Callable[[pa.ListArray], Iterator[tuple[np.ndarray, pa.Array, np.ndarray]]], value: str, kind: str) -> DataFrame:
    """(id, term, value): the rows that `work(tokens)` gives for documents, which it knows by their numbers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, BATCH_DOCUMENTS):
                batch = whole.slice(start, BATCH_DOCUMENTS)
                for doc, term, values in work(batch.column(1)):
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(doc)), term, pa.array(values)], names=[id_col, "term", value])

    rows = docs.select(id_col, tokens(F.col(text_col), params).alias("words"))
    return rows.mapInArrow(run, f"{id_col} {docs.schema[id_col].dataType.simpleString()}, term string, {value} {kind}")


def document_terms(docs: DataFrame, id_col: str, text_col: str, params: TextModelParams) -> DataFrame:
    """(id, term, count) for every term of every document; documents without a token have no rows."""
    def counts(words: pa.ListArray) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray]]:
        for doc, term, names in terms(words, params):
            pairs, count = np.unique(doc * len(names) + term, return_counts=True)
            yield pairs // len(names), names.take(pa.array(pairs % len(names))), count

    return _per_document(docs, id_col, text_col, params, counts, "count", "long")


def fit_vocabulary(docs: DataFrame, text_col: str, n_docs: int, params: TextModelParams) -> DataFrame:
    """Vocabulary of a field: prune terms in more than max_doc_share of the
    documents, keep the max_terms most frequent (ties to the smaller term),
    and compute idf = ln((1 + N) / (1 + df)) + 1.

    The tasks total their documents' terms before the shuffle.  The top-terms
    cut is a global take-ordered of at most max_terms rows.
    """
    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_DOCUMENTS):
                for doc, term, names in terms(batch.column(0).slice(start, BATCH_DOCUMENTS), params):
                    held = np.unique(doc * len(names) + term) % len(names)
                    yield pa.RecordBatch.from_arrays([names, pa.array(np.bincount(held, minlength=len(names))), pa.array(np.bincount(term, minlength=len(names)))],
                                                     names=["term", "doc_freq", "total_count"])

    found = docs.select(tokens(F.col(text_col), params).alias("words")).mapInArrow(totals, "term string, doc_freq long, total_count long")
    stats = found.groupBy("term").agg(F.sum("doc_freq").alias("doc_freq"), F.sum("total_count").alias("total_count"))
    kept = stats.where(F.col("doc_freq") <= F.lit(params.max_doc_share * n_docs))
    top = kept.orderBy(F.col("total_count").desc(), F.col("term").asc()).limit(params.max_terms)
    idf = F.log((F.lit(1.0) + F.lit(float(n_docs))) / (F.lit(1.0) + F.col("doc_freq"))) + F.lit(1.0)
    return top.select("term", "doc_freq", "total_count", idf.alias("idf"))


def idf_of(vocabulary: DataFrame) -> dict[str, float]:
    """term -> idf of a fitted vocabulary, which has at most max_terms rows."""
    return {r.term: r.idf for r in vocabulary.select("term", "idf").collect()}


def tfidf_vectors(docs: DataFrame, id_col: str, text_col: str, vocabulary: DataFrame, params: TextModelParams) -> DataFrame:
    """(id, term, weight): unit-length TF-IDF weights of every document over vocabulary terms only."""
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary(idf_of(vocabulary), params))

    def weights(words: pa.ListArray) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray]]:
        doc, term, weight = shared.value.weights(words)
        yield doc, shared.value.names.take(pa.array(term)), weight

    return _per_document(docs, id_col, text_col, params, weights, "weight", "double")


@dataclass
class TextField:
    """A fitted text field: its vocabulary and document vectors."""

    params: TextModelParams
    vocabulary: DataFrame
    vectors: DataFrame

    def vectorise(self, docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
        """Weights of other documents (e.g. jobs) under this fitted vocabulary."""
        return tfidf_vectors(docs, id_col, text_col, self.vocabulary, self.params)
