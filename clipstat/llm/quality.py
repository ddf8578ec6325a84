"""Scores document quality with attention over passages, learned from document labels.

Multiple-instance learning: a document is a bag of passages of which only the
whole has a label. Every passage is encoded, a gated attention decides how
much each counts, and the weighted sum of the encodings is scored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clipstat.llm.columns import add_columns
from clipstat.llm.words import slices, word_hashes
from clipstat.sources.tables import read_table

PASSAGE_WORDS = 64
#: The model is fitted on about so many labelled documents, chosen by a hash of their ids.
TRAINING_DOCS = 6_000
#: ... and on this many passages of each at most, spread evenly over the text.
TRAINING_PASSAGES = 100
ACCEPT = 0.7

#: Character classes by byte: each ASCII mark for itself, then a-z, A-Z, digits, white space, controls, non-ASCII.
_marks = [b for b in range(33, 127) if not chr(b).isalnum()]
_class = np.full(256, len(_marks) + 5, np.uint8)
_class[:33] = len(_marks) + 4
_class[[9, 10, 11, 12, 13, 32]] = len(_marks) + 3
_class[97:123], _class[65:91], _class[48:58] = len(_marks), len(_marks) + 1, len(_marks) + 2
_class[_marks] = np.arange(len(_marks))
CLASSES = len(_marks) + 6
FEATURES = CLASSES + 5


def passage_features(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages in order, and where each text's passages start (one more entry than texts).

    A passage has up to 64 words. Features: shares of character classes, and
    the passage's length, word length, distinct words, words equal to the one
    before, and words also found in the passage before. A text without words
    has one passage of zeros.
    """
    words, first = word_hashes(texts)
    counts = np.diff(first)
    passages = np.maximum(1, -(-counts // PASSAGE_WORDS))
    starts = np.concatenate(([0], np.cumsum(passages)))
    total = int(starts[-1])
    of_word = np.repeat(starts[:-1] - 0, counts) + (np.arange(len(words)) - np.repeat(first[:-1], counts)) // PASSAGE_WORDS

    raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b"\n".join(raw) + b"\n", np.uint8)
    kinds = _class[data]
    inside = kinds != len(_marks) + 3
    number = np.cumsum(inside & np.concatenate(([True], ~inside[:-1]))) - 1
    of_char = of_word[number[inside]] if len(words) else np.empty(0, np.int64)
    shares = np.bincount(of_char * CLASSES + kinds[inside], minlength=total * CLASSES).reshape(total, CLASSES)
    chars = shares.sum(axis=1)

    n = np.bincount(of_word, minlength=total)
    out = np.zeros((total, FEATURES), np.float32)
    out[:, :CLASSES] = np.sqrt(shares / np.maximum(chars, 1)[:, None])
    some = np.maximum(n, 1)
    out[:, CLASSES] = np.log1p(n)
    out[:, CLASSES + 1] = np.log1p(chars / some)
    order = np.lexsort((words, of_word))
    new = np.concatenate(([True], (words[order][1:] != words[order][:-1]) | (of_word[order][1:] != of_word[order][:-1])))
    out[:, CLASSES + 2] = np.bincount(of_word[order], weights=new[:len(words)], minlength=total) / some
    same = np.concatenate(([False], (words[1:] == words[:-1]) & (of_word[1:] == of_word[:-1])))[:len(words)]
    out[:, CLASSES + 3] = np.bincount(of_word, weights=same, minlength=total) / some
    back = np.concatenate(([False, False], (words[2:] == words[:-2]) & (of_word[2:] == of_word[:-2])))[:len(words)]
    out[:, CLASSES + 4] = np.bincount(of_word, weights=back, minlength=total) / some
    return out, starts


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionModel:
    """Passage encoder, gated attention and scorer; ``weights`` holds their matrices by name."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def _forward(self, x: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        w, bag = self.weights, np.repeat(np.arange(len(starts) - 1), np.diff(starts))
        h = np.tanh(x @ w["encode"] + w["encode_bias"])
        t, g = np.tanh(h @ w["attend"]), _sigmoid(h @ w["gate"])
        logit = (t * g) @ w["attention"]
        e = np.exp(logit - np.maximum.reduceat(logit, starts[:-1])[bag])
        a = e / np.add.reduceat(e, starts[:-1])[bag]
        z = np.add.reduceat(a[:, None] * h, starts[:-1], axis=0)
        return {"h": h, "t": t, "g": g, "a": a, "z": z, "bag": bag, "y": _sigmoid(z @ w["score"] + w["score_bias"][0])}

    def score(self, features: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return self._forward((features - self.mean) / self.scale, starts)["y"]

    def gradients(self, x: np.ndarray, starts: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss."""
        w, f = self.weights, self._forward(x, starts)
        h, t, g, a, bag = (f[k] for k in ("h", "t", "g", "a", "bag"))
        dy = (f["y"] - label) / len(label)
        dz = dy[:, None] * w["score"]
        da = (h * dz[bag]).sum(axis=1)
        dlogit = a * (da - np.add.reduceat(a * da, starts[:-1])[bag])
        dt = dlogit[:, None] * w["attention"] * g * (1 - t * t)
        dg = dlogit[:, None] * w["attention"] * t * g * (1 - g)
        dh = (a[:, None] * dz[bag] + dt @ w["attend"].T + dg @ w["gate"].T) * (1 - h * h)
        return {"encode": x.T @ dh, "encode_bias": dh.sum(axis=0), "attend": h.T @ dt, "gate": h.T @ dg,
                "attention": (t * g).T @ dlogit, "score": f["z"].T @ dy, "score_bias": dy.sum(keepdims=True)}


def fit(features: np.ndarray, starts: np.ndarray, labels: np.ndarray, width: int = 24, epochs: int = 40,
        batch: int = 128, rate: float = 0.01, decay: float = 1e-4, seed: int = 0) -> AttentionModel:
    """Fits the model with Adam. ``labels`` are 0 or 1, one for each bag; without any, every score is 0.5."""
    random = np.random.default_rng(seed)
    shapes = {"encode": (FEATURES, width), "encode_bias": (width,), "attend": (width, width), "gate": (width, width),
              "attention": (width,), "score": (width,), "score_bias": (1,)}
    weights = {k: random.normal(0, shape[0] ** -0.5, shape) * (k not in ("encode_bias", "score_bias", "score"))
               for k, shape in shapes.items()}
    mean, scale = (features.mean(axis=0), features.std(axis=0) + 0.02) if len(features) else (0.0, 1.0)
    model = AttentionModel(np.asarray(mean, float), np.asarray(scale, float), weights)
    x, first, second, step = (features - mean) / scale, {}, {}, 0
    sizes = np.diff(starts)
    for epoch in range(epochs if len(labels) else 0):
        order = random.permutation(len(labels))
        for at in range(0, len(order), batch):
            chosen = order[at:at + batch]
            rows = np.concatenate([np.arange(starts[i], starts[i + 1]) for i in chosen])
            own = np.concatenate(([0], np.cumsum(sizes[chosen])))
            step += 1
            for k, g in model.gradients(x[rows], own, labels[chosen]).items():
                g = g + decay * weights[k]
                first[k] = 0.9 * first.get(k, 0) + 0.1 * g
                second[k] = 0.99 * second.get(k, 0) + 0.01 * g * g
                weights[k] -= (rate * (1 - epoch / epochs) * (first[k] / (1 - 0.9 ** step))
                               / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8))
    return model


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept from training, by a checksum of its id: about a quarter are."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def train_quality(docs: DataFrame, labels: DataFrame, size: int = TRAINING_DOCS) -> AttentionModel:
    """Fits the model on the texts of about ``size`` documents of ``labels`` (doc_id, quality) not held out.

    Rows of ``labels`` with a null id or quality are left out, as are documents with a null text.
    """
    usable = labels.select("doc_id", "quality").where(~held_out()).where(F.col("quality").isin(0, 1))
    share = size / max(1, usable.count())
    draw = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / F.lit(float(1 << 53))
    chosen = usable.where(draw < share)

    def features(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in slices(texts := batch["text"].tolist()):
                found, starts = passage_features(texts[part])
                yield pd.DataFrame({"doc_id": batch["doc_id"][part], "quality": batch["quality"][part], "features": [
                    found[np.unique(np.linspace(a, b - 1, TRAINING_PASSAGES).astype(int))].ravel()
                    for a, b in zip(starts, starts[1:])]})

    rows = (docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
            .mapInPandas(features, "doc_id long, quality int, features array<float>").toPandas()
            .sort_values("doc_id"))
    flat = np.concatenate([*rows["features"], np.empty(0, np.float32)]).reshape(-1, FEATURES)
    starts = np.concatenate(([0], np.cumsum([len(f) // FEATURES for f in rows["features"]]))).astype(int)
    return fit(flat, starts, rows["quality"].to_numpy(float))


def score_quality(docs: DataFrame, model: AttentionModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score`` from 0 to 1, the higher the likelier good; a column of that name is replaced.

    Only the text counts. A null text scores as an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return add_columns(docs, [text_col], {"score": T.DoubleType()},
                       lambda texts: [shared.value.score(*passage_features(texts))])


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, whether its label was held out, and the decision."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = score_quality(docs, train_quality(docs, read_table(spark, folder, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= ACCEPT).cast("int").alias("predicted"))
