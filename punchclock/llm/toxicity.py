"""Toxicity scores from a factorization machine over hashed terms.

A factorization machine gives every term a weight and a short vector. The products of the
vectors score terms that occur together, such as an insult beside the mention of a group,
which a sum of weights alone cannot tell from the same words apart.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from punchclock.llm.ragged import WordTable
from punchclock.llm.texts import add_text_columns, bounded_sample

WORDS = re.compile(r"[^\W\d_]+")
HASH_BITS = 20
# Beginnings of words stand for their inflected forms.
PREFIXES = (4, 5, 6)


def _words(text: bytes) -> list[str]:
    return WORDS.findall(text.decode("utf-8", "replace").lower())


def _terms(word: str) -> list[int]:
    """Hashes of a word and its beginnings."""
    forms = [word, *(f"{word[:n]}-" for n in PREFIXES if len(word) >= n)]
    return [zlib.crc32(f.encode()) & (1 << HASH_BITS) - 1 for f in forms]


@dataclass
class FactorizationMachine:
    """``terms`` are the hashes that count, in ascending order; the rest has weight zero."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def table(self) -> WordTable:
        """Maps words to the positions of their terms in ``terms``."""

        def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
            hashes = [_terms(w) for w in words]
            lengths = np.array([len(h) for h in hashes])
            flat = np.array([t for h in hashes for t in h], np.int64)
            at = np.minimum(np.searchsorted(self.terms, flat), max(len(self.terms) - 1, 0))
            known = self.terms[at] == flat if len(self.terms) else np.zeros(len(flat), bool)
            owner = np.repeat(np.arange(len(words)), lengths)
            return at[known], np.bincount(owner[known], minlength=len(words))

        return WordTable(encode)

    def _sums(self, doc: np.ndarray, term: np.ndarray, docs: int) -> tuple[np.ndarray, np.ndarray]:
        """Per document: score, and sum of the factors of its terms."""
        total = np.stack([np.bincount(doc, f, docs) for f in self.factors[term].T], axis=1)
        squares = np.bincount(doc, (self.factors[term] ** 2).sum(axis=1), docs)
        score = self.bias + np.bincount(doc, self.weights[term], docs) + ((total**2).sum(axis=1) - squares) / 2
        return score, total

    def predict(self, doc: np.ndarray, term: np.ndarray, docs: int) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._sums(doc, term, docs)[0], -30, 30)))

    def fit(self, doc: np.ndarray, term: np.ndarray, label: np.ndarray, steps: int = 200, penalty: float = 1e-3) -> None:
        """Minimise the log loss by Adam over all given documents."""
        n = len(label)
        sizes = [np.zeros(1), self.weights, self.factors]
        first, second = [np.zeros_like(s) for s in sizes], [np.zeros_like(s) for s in sizes]
        for step in range(1, steps + 1):
            score, total = self._sums(doc, term, n)
            error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - label) / n
            slope = error[doc]
            pull = slope[:, None] * (total[doc] - self.factors[term])
            factors = np.stack([np.bincount(term, p, len(self.terms)) for p in pull.T], axis=1)
            gradients = [
                np.array([error.sum()]),
                np.bincount(term, slope, len(self.terms)) + penalty * self.weights / n,
                factors + penalty * self.factors,
            ]
            moves = []
            for i, g in enumerate(gradients):
                first[i] += 0.1 * (g - first[i])
                second[i] += 0.01 * (g**2 - second[i])
                scale = np.sqrt(second[i] / (1 - 0.99**step)) + 1e-9
                moves.append(0.05 * first[i] / (1 - 0.9**step) / scale)
            self.bias -= float(moves[0][0])
            self.weights = self.weights - moves[1]
            self.factors = self.factors - moves[2]


def _pairs(table: WordTable, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Document number and term of every different term in each text."""
    terms, counts = table.ids([_words(t) for t in texts])
    keys = np.unique(np.repeat(np.arange(len(texts)), counts) << 32 | terms)
    return keys >> 32, keys & 0xFFFFFFFF


def _telling_terms(sample: DataFrame, label_col: str, most: int, least_chi2: float) -> np.ndarray:
    """Hashes whose presence depends most on the label, by the chi-squared statistic."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((2, 1 << HASH_BITS), np.int64)
        terms = lru_cache(maxsize=500_000)(_terms)
        for batch in batches:
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
                held[label, list({t for w in set(_words((text or "").encode())) for t in terms(w)})] += 1
        term = np.flatnonzero(held.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(held[0, term]), pa.array(held[1, term])], names=["term", "no", "yes"])

    sizes = {r.label: r["count"] for r in sample.groupBy(F.col(label_col).alias("label")).count().collect()}
    no, yes = sizes.get(0, 0), sizes.get(1, 0)
    if not no or not yes:
        return np.empty(0, np.int64)
    counts = sample.select("text", F.col(label_col).alias("label")).mapInArrow(count, "term long, no long, yes long")
    counts = counts.groupBy("term").agg(F.sum("no").cast("double").alias("no"), F.sum("yes").cast("double").alias("yes"))
    here, total = F.col("no") + F.col("yes"), float(no + yes)
    chi2 = total * (F.col("yes") * no - F.col("no") * yes) ** 2 / (here * F.greatest(total - here, F.lit(1.0)) * float(no) * yes)
    best = counts.filter(here >= 2).withColumn("chi2", chi2).filter(F.col("chi2") >= least_chi2)
    return np.sort(np.array([r.term for r in best.orderBy(F.desc("chi2"), "term").limit(most).collect()], np.int64))


def train_toxicity(
    labelled: DataFrame,
    text_col: str = "text",
    label_col: str = "toxic",
    max_rows: int = 20_000,
    max_terms: int = 1_000,
    least_chi2: float = 10.0,
    rank: int = 4,
) -> FactorizationMachine:
    """Learn from labelled texts, of which about ``max_rows`` are drawn by hash.

    The machine gets the ``max_terms`` terms that depend most on the label, by a chi-squared
    statistic of ``least_chi2`` or more. More terms only add chance matches to its products.
    A pair is therefore learned only if each of its terms also tells something alone.

    Rows without a label are left out. With labels of one kind only, or none, the score is
    the share of that kind, the same for every text.
    """
    rows = labelled.select(F.col(f"`{text_col}`").alias("text"), F.col(f"`{label_col}`").cast("int").alias("label"))
    sample = bounded_sample(rows.filter("label in (0, 1)"), max_rows, "text")
    terms = _telling_terms(sample, "label", max_terms, least_chi2)
    rng = np.random.default_rng(11)
    model = FactorizationMachine(terms, 0.0, np.zeros(len(terms)), rng.normal(scale=0.05, size=(len(terms), rank)))

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = model.table()
        for batch in batches:
            doc, term = _pairs(table, [(t or "").encode() for t in batch.column("text").to_pylist()])
            ends = np.searchsorted(doc, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.ListArray.from_arrays(ends, term)], names=["label", "terms"])

    known = sample.mapInArrow(select, "label int, terms array<long>").toArrow()  # a bounded sample
    label = known.column("label").to_numpy().astype(float)
    if not len(label) or not len(terms):
        share = (label.sum() + 0.5) / (len(label) + 1)
        model.bias = float(np.log(share / (1 - share)))
        return model
    lists = known.column("terms").combine_chunks()
    doc = np.repeat(np.arange(len(label)), lists.value_lengths().to_numpy())
    model.fit(doc, lists.flatten().to_numpy(), label)
    return model


def add_toxicity(docs: DataFrame, model: FactorizationMachine, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Append the probability that each whole text is toxic; null and empty texts get the base rate.

    A column named ``score_col`` is replaced.
    """

    def prepare():
        table = model.table()
        return lambda texts: [pa.array(model.predict(*_pairs(table, texts), len(texts)))]

    return add_text_columns(docs, text_col, StructType([StructField(score_col, DoubleType())]), prepare)
