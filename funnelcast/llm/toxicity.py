"""Toxicity scores by non-negative positive-unlabelled learning."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .words import ngram_bins, text_chunks

NGRAMS = (5, 7)  # byte lengths: long enough for a word's stem, short enough to meet it with other endings
BITS = 18
FEATURES = 512
POSITIVE_TEXTS, UNLABELLED_TEXTS = 4_000, 12_000  # at most so many texts are learned from
SAMPLE_PARTS = 12
STEPS, RATE, DECAY = 400, 0.05, 1e-3


@dataclass
class ToxicityModel:
    """A linear classifier over the presence of chosen n-grams. ``feature`` has an n-gram bin's number or -1."""

    feature: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, column: pa.Array) -> np.ndarray:
        held = [np.zeros((0, len(self.weights)), bool), *held_features(column, self.feature, len(self.weights))]
        return np.concatenate([1 / (1 + np.exp(-np.clip(x @ self.weights + self.bias, -30, 30))) for x in held])


def held_features(column: pa.Array, feature: np.ndarray, n: int) -> Iterator[np.ndarray]:
    """Which of the ``n`` chosen n-grams each text holds."""
    for _, raw, at in text_chunks(column):
        held = np.zeros((len(at) - 1, n), bool)
        for length in NGRAMS:
            bins, text = ngram_bins(raw, at, length, BITS)
            number = feature[bins]
            met = np.flatnonzero(number >= 0)
            held[text[met], number[met]] = True
        yield held


def fit_non_negative(positive: np.ndarray, unlabelled: np.ndarray, prior: float) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the non-negative risk estimate of positive-unlabelled learning.

    The risk on negatives is not seen. It is the risk of calling unlabelled texts negative, less the
    share ``prior`` of it that is due to the positives among them. Where that estimate falls below
    zero the classifier has begun to fit single texts, and the step goes the other way.
    """
    x_p, x_u = positive.astype(np.float32), unlabelled.astype(np.float32)
    theta = np.zeros(x_p.shape[1] + 1)
    theta[-1] = -2.0
    mean, square = np.zeros_like(theta), np.zeros_like(theta)

    def part(x: np.ndarray, sign: float) -> tuple[float, np.ndarray]:
        """Mean logistic loss if all of ``x`` had the class ``sign``, and its gradient."""
        margin = sign * (x @ theta[:-1].astype(np.float32) + theta[-1])
        slope = (-sign / (1 + np.exp(np.clip(margin, -30, 30)))).astype(np.float32)
        return float(np.logaddexp(0, -margin).mean()), np.append(x.T @ slope, slope.sum()) / len(x)

    for step in range(1, STEPS + 1):
        _, up = part(x_p, 1)
        loss_p, down_p = part(x_p, -1)
        loss_u, down_u = part(x_u, -1)
        gradient = prior * up + down_u - prior * down_p if loss_u >= prior * loss_p else prior * down_p - down_u
        gradient[:-1] += DECAY * theta[:-1]
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        theta -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return theta[:-1], float(theta[-1])


def fit_toxicity(texts: DataFrame, confirmed: DataFrame) -> ToxicityModel | None:
    """Learn from ``texts`` (``id``, ``text``), of which ``confirmed`` (``id``, ``toxic``) labels some.

    The confirmed toxic texts are the positives; a sample of all texts, labels unseen, is the unlabelled
    side. Labels also give the share of toxic texts, the class prior. Texts are drawn by a hash of their
    id, at most ``POSITIVE_TEXTS`` and ``UNLABELLED_TEXTS``. Executors turn them into counts and bits, so
    no text comes to the driver. The features are the n-grams that toxic texts hold most above the rest.
    Without a toxic label there is no model.
    """
    labelled = confirmed.where(F.col("toxic").isNotNull()).groupBy("id").agg(F.max("toxic").alias("toxic"))
    known = texts.select("id").join(labelled, "id").agg(F.avg("toxic").alias("prior"), F.sum("toxic").alias("n")).first()
    if not known["n"]:
        return None
    prior = min(max(known["prior"], 0.001), 0.9)
    order = (F.xxhash64(F.lit(9), "id"), F.col("id"))
    toxic = texts.select("id").join(labelled.where("toxic = 1"), "id", "left_semi").orderBy(*order).limit(POSITIVE_TEXTS)
    some = texts.select("id").orderBy(*order).limit(UNLABELLED_TEXTS)
    drawn = toxic.withColumn("side", F.lit(1)).union(some.withColumn("side", F.lit(0)))
    sample = texts.join(F.broadcast(drawn), "id").select("side", "text").repartition(SAMPLE_PARTS).persist()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met = np.zeros((2, 1 << BITS), np.int32)
        for batch in batches:
            side, row = batch.column(0).to_numpy(), 0
            for _, raw, at in text_chunks(batch.column(1)):
                grams = [ngram_bins(raw, at, length, BITS) for length in NGRAMS]
                keys = np.concatenate([text.astype(np.int64) << BITS | bins for bins, text in grams])
                keys = np.sort(keys)
                keys = keys[np.append(True, keys[1:] != keys[:-1])[: len(keys)]]
                sides = side[row + (keys >> BITS)]
                for k in (0, 1):
                    met[k] += np.bincount(keys[sides == k] & ((1 << BITS) - 1), minlength=1 << BITS).astype(np.int32)
                row += len(at) - 1
        yield pa.RecordBatch.from_arrays([pa.array([met.tobytes()], pa.binary())], ["met"])

    parts = sample.mapInArrow(count, "met binary").collect()
    met = sum(np.frombuffer(r["met"], np.int32).reshape(2, -1).astype(np.int64) for r in parts)
    sides = {r["side"]: r["count"] for r in sample.groupBy("side").count().collect()}
    rate_u, rate_p = met[0] / max(sides.get(0, 0), 1), met[1] / sides[1]
    above = np.where(met[1] >= 3, (rate_p - rate_u) / np.sqrt(rate_p + rate_u + 1 / sides[1]), 0)
    chosen = np.argsort(-above, kind="stable")[:FEATURES]
    chosen = chosen[above[chosen] > 0]
    feature = np.full(1 << BITS, -1, np.int16)
    feature[chosen] = np.arange(len(chosen))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [r.tobytes() for held in held_features(batch.column(1), feature, FEATURES) for r in np.packbits(held, axis=1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits, pa.binary())], ["side", "bits"])

    rows = sorted(sample.mapInArrow(pack, "side int, bits binary").collect())
    sample.unpersist()
    held = np.unpackbits(np.frombuffer(b"".join(r["bits"] for r in rows), np.uint8).reshape(len(rows), -1), axis=1)
    side = np.array([r["side"] for r in rows])
    weights, bias = fit_non_negative(held[side == 1], held[side == 0], prior)
    return ToxicityModel(feature, weights, bias)


def score_toxicity(
    documents: DataFrame, labels: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic"
) -> DataFrame:
    """How likely every whole text is toxic, learned from ``labels`` of the documents where ``learn_from`` holds.

    Returns ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5 on). ``labels`` has the
    documents' id and ``label_col``: 1 toxic, 0 not, null unknown. A text that is null, empty or too
    short for an n-gram gets the score of a text without any toxic sign. Without a toxic label every
    score is 0. Each input row gives one row. Scores see the text only.
    """
    kind = documents.schema[id_col].dataType.simpleString()
    texts = documents.where(learn_from).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    model = fit_toxicity(texts, labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("toxic")))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.zeros(batch.num_rows) if shared.value is None else shared.value.score(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)], ["doc_id", "score"])

    rows = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    scored = rows.mapInArrow(score, f"doc_id {kind}, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
