"""Document quality by co-training: two classifiers with different views teach each other.

One view reads the text itself: the shapes of its words, and how varied they are. The other
knows only the page's metadata: language, source, size and layout. In each round, every
classifier labels the documents of an unlabelled pool it is most sure of, and the other one
learns from them. Both are then calibrated on labelled documents kept aside for it, and
their log-odds are added.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from punchclock.llm.texts import add_text_columns, checkpointed

SHAPES = 64
LETTERS = re.compile(r"[^\W\d_]+")
DIGITS = re.compile(r"\d+")


def _shape(word: str) -> int:
    """Bucket of a word's form: letters as a, A or Aa, digits as 9, other signs as they are."""
    cased = LETTERS.sub(lambda m: "A" if len(m[0]) > 1 and m[0].isupper() else "a", word)
    return zlib.crc32(re.sub(r"(.)\1+", r"\1", DIGITS.sub("9", cased)).encode()) % SHAPES


def content_view(text: bytes, shapes: dict[bytes, int]) -> np.ndarray:
    """Shares of word shapes, variety of words, and share of the most frequent one."""
    counts = Counter(text.split())
    total = max(sum(counts.values()), 1)
    out = np.zeros(SHAPES + 4)
    for word, n in counts.items():
        if word not in shapes:
            if len(shapes) > 100_000:
                shapes.clear()
            shapes[word] = _shape(word.decode("utf-8", "replace"))
        out[shapes[word]] += n
    out[:SHAPES] = np.sqrt(out[:SHAPES] / total)
    # Variety falls with length, so it is also given relative to what is usual for the length.
    out[SHAPES:] = len(counts) / total, np.log1p(len(counts)) / np.log1p(total), max(counts.values(), default=0) / total, not counts
    return out


def metadata_view(text: bytes, lang: str | None, source: str | None) -> np.ndarray:
    """Language, source, size and line layout; none of the words."""
    lines = text.split(b"\n")
    out = np.zeros(16 + 8 + 6)
    out[zlib.crc32((source or "").encode()) % 16] = 1
    out[16 + zlib.crc32((lang or "").encode()) % 8] = 1
    size = len(text)
    spaces = text.count(b" ")
    repeated = 1 - len(set(lines)) / len(lines)
    out[24:] = np.log1p(size), np.log1p(len(lines)), np.log1p(size / len(lines)), size / (spaces + len(lines)) / 10, repeated, not size
    return out


@dataclass
class Logistic:
    """Logistic regression on scaled features, with a calibrated slope and intercept."""

    mean: np.ndarray = field(default_factory=lambda: np.zeros(1))
    scale: np.ndarray = field(default_factory=lambda: np.ones(1))
    weights: np.ndarray = field(default_factory=lambda: np.zeros(1))
    bias: float = 0.0

    def fit(self, x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> Logistic:
        """Newton's method on the penalised log loss; both kinds weigh the same."""
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-3
        z = np.column_stack([(x - self.mean) / self.scale, np.ones(len(x))])
        weight = np.where(y == 1, 0.5 / max(y.mean(), 1e-9), 0.5 / max(1 - y.mean(), 1e-9))
        ridge = np.full(z.shape[1], penalty)
        ridge[-1] = 1e-6
        w = np.zeros(z.shape[1])
        for _ in range(15):
            p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
            slope = z.T @ (weight * (p - y)) + ridge * w
            curve = (z * (weight * p * (1 - p))[:, None]).T @ z + np.diag(ridge)
            w -= np.linalg.solve(curve, slope)
        self.weights, self.bias = w[:-1], float(w[-1])
        return self

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        return np.clip(((x - self.mean) / self.scale) @ self.weights + self.bias, -30, 30)


@dataclass
class CoTrained:
    """Both classifiers, and the calibration of their log-odds."""

    models: list[Logistic]
    calibrations: list[Logistic]

    def score(self, content: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        views = zip(self.models, self.calibrations, (content, metadata))
        return 1 / (1 + np.exp(-sum(c.log_odds(m.log_odds(v)[:, None]) for m, c, v in views)))


def co_train(
    content: np.ndarray, metadata: np.ndarray, label: np.ndarray, rounds: int = 3, confident: float = 0.1, share: float | None = None
) -> CoTrained:
    """Co-train on rows of both views; ``label`` is 1, 0, or -1 where unknown, and both kinds occur.

    A fifth of the labelled rows of each kind, one at least, only calibrates; a kind's only row
    does both. In each round, a classifier passes on the ``confident`` share of the pool of
    which it is most sure. ``share`` of that is good, by default as much as of the labels.
    """
    kinds = [np.flatnonzero(label == kind) for kind in (0, 1)]
    aside = np.sort(np.concatenate([rows[::5] for rows in kinds]))
    taught = np.sort(np.concatenate([np.delete(rows, np.s_[::5]) if len(rows) > 1 else rows for rows in kinds]))
    pool = np.flatnonzero(label < 0)
    views = [content, metadata]
    lessons = [(taught, label[taught])] * 2
    models = [Logistic().fit(v[taught], label[taught]) for v in views]
    share = label[taught].mean() if share is None else share
    for _ in range(rounds if len(pool) >= 20 else 0):
        for pupil, teacher in ((1, 0), (0, 1)):
            order = pool[np.argsort(models[teacher].log_odds(views[teacher][pool]), kind="stable")]
            bad, good = int(confident * (1 - share) * len(pool)), int(confident * share * len(pool))
            chosen = np.concatenate([order[:bad], order[len(order) - good :]])
            guesses = np.repeat([0, 1], [bad, good])
            lessons[pupil] = np.concatenate([taught, chosen]), np.concatenate([label[taught], guesses])
        models = [Logistic().fit(v[rows], y) for v, (rows, y) in zip(views, lessons)]
    calibrations = [Logistic().fit(m.log_odds(v[aside])[:, None], label[aside]) for m, v in zip(models, views)]
    # Few rows aside may happen to rank the wrong way round; log-odds then stay as they are.
    return CoTrained(models, [c if c.weights[0] > 0 else Logistic(weights=np.ones(1)) for c in calibrations])


def _view_rows(texts: list[bytes], langs: list, sources: list, shapes: dict) -> tuple[np.ndarray, np.ndarray]:
    content = np.array([content_view(t, shapes) for t in texts])
    return content, np.array([metadata_view(t, a, s) for t, a, s in zip(texts, langs, sources)])


def _draw_labels(known: DataFrame, most: int) -> tuple[DataFrame, float]:
    """About ``most`` labels, and the share of good ones among all.

    Up to half of ``most``, all labels of the rarer kind stay, however many the other has.
    """
    sizes = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    bad, good = sizes.get(0, 0), sizes.get(1, 0)
    wanted = {0: max(most - good, most // 2), 1: max(most - bad, most // 2)}
    drawn = F.shiftrightunsigned(F.xxhash64("_id"), 11) / float(1 << 53)
    limit = F.when(F.col("label") == 0, wanted[0] / max(bad, 1)).otherwise(wanted[1] / max(good, 1))
    return checkpointed(known.filter(drawn < limit)), good / max(bad + good, 1)


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    label_col: str = "quality",
    max_labelled: int = 10_000,
    max_pool: int = 10_000,
) -> CoTrained | None:
    """Co-train on about ``max_labelled`` labelled and ``max_pool`` other documents.

    ``docs`` has text, lang and source. Returns None only if its labels are not of both kinds.
    """
    known = labels.filter(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("label"))
    known = known.join(docs.select(F.col(id_col).alias("_id")), "_id", "left_semi")
    known, share = _draw_labels(known, max_labelled)
    pool_share = min(1.0, max_pool / max(docs.count(), 1))
    rows = docs.select(F.col(id_col).alias("_id"), "text", "lang", "source").join(F.broadcast(known), "_id", "left")
    drawn = F.pmod(F.xxhash64("_id"), F.lit(1_000_000)) < int(pool_share * 1_000_000)
    sample = rows.filter(F.col("label").isNotNull() | drawn)

    def view(batches):
        shapes: dict[bytes, int] = {}
        for batch in batches:
            texts = [(t or "").encode() for t in batch.column("text").to_pylist()]
            both = _view_rows(texts, batch.column("lang").to_pylist(), batch.column("source").to_pylist(), shapes)
            arrays = [pa.array(list(v), pa.list_(pa.float64())) for v in both]
            yield pa.RecordBatch.from_arrays([batch.column("_id"), batch.column("label"), *arrays], names=["_id", "label", "content", "metadata"])

    found = sample.mapInArrow(view, "_id long, label int, content array<double>, metadata array<double>").toPandas()
    found = found.sort_values("_id", kind="stable")
    label = found.label.fillna(-1).to_numpy(int)
    if not (label == 0).any() or not (label == 1).any():
        return None
    return co_train(np.stack(found.content), np.stack(found.metadata), label, share=share)


def add_quality(docs: DataFrame, model: CoTrained | None, score_col: str = "quality_score") -> DataFrame:
    """Append the probability, with both kinds equally likely, that a document is good.

    Null and empty texts score 0. Without a model, all others score 1. A column named
    ``score_col`` is replaced.
    """

    def prepare():
        shapes: dict[bytes, int] = {}

        def compute(texts: list[bytes], langs: list, sources: list) -> list[pa.Array]:
            some = np.array([bool(t.strip()) for t in texts])
            if model is None:
                return [pa.array(some.astype(float))]
            return [pa.array(model.score(*_view_rows(texts, langs, sources, shapes)) * some)]

        return compute

    return add_text_columns(docs, "text", StructType([StructField(score_col, DoubleType())]), prepare, ("lang", "source"))
