"""Language identification with a string kernel, Nyström landmarks and kernel ridge regression."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.staging import staged
from .words import distinct, ngram_bins, text_chunks

NGRAMS = (1, 2, 3)  # byte lengths that the spectrum blends
BITS = 18  # so many bins that a long text, with tens of thousands of different n-grams, fills few of them
SAMPLE_TEXTS = 4_000  # labelled texts that the model is fitted on, about as many of each language
LANDMARKS = 400
RIDGE = 1e-3
UNDETERMINED = "und"


def spectra(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Which n-grams the texts hold, whatever their number, for a chunk of texts at a time.

    A chunk has the bins of the n-grams, each once for a text, and where in them
    each text begins and the last one ends.
    """
    for _, raw, at in text_chunks(column):
        held = []
        for length in NGRAMS:
            bins, text = ngram_bins(raw, at, length, BITS)
            held.append(distinct(text.astype(np.int64) << BITS | bins))
        both = distinct(np.concatenate(held))
        yield both & ((1 << BITS) - 1), np.searchsorted(both, np.arange(len(at)) << BITS)


def _sums(table: np.ndarray, bins: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each text, the sum of its bins' rows of ``table``, over the length of its spectrum."""
    sizes = np.diff(first)
    found = np.zeros((len(sizes), table.shape[1]), np.float32)
    some = np.flatnonzero(sizes)
    for k in range(0, len(some), 64):
        part = some[k : k + 64]
        begin = first[part[0]]
        rows = table[bins[begin : first[part[-1] + 1]]]
        found[part] = np.add.reduceat(rows, first[part] - begin, axis=0, dtype=np.float32)
    return found / np.sqrt(np.maximum(sizes, 1), dtype=np.float32)[:, None]


@dataclass
class LanguageModel:
    """For each n-gram bin, its weight for every language: that of the landmarks which hold it, summed."""

    languages: list[str]
    weights: np.ndarray

    def predict(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """For each text, the index of the language with the highest score, and its share of all scores."""
        found = [np.zeros((0, len(self.languages)), np.float32)]
        found += [_sums(self.weights, bins, first) for bins, first in spectra(column)]
        scores = np.exp(8 * np.clip(np.concatenate(found), -1, 1))
        best = scores.argmax(axis=1)
        return best, (scores[np.arange(len(best)), best] / scores.sum(axis=1)).astype(np.float64)


def _kernel(landmarks: list[np.ndarray], spectra: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """For each spectrum, given by its bins, the cosine with every landmark."""
    held = np.zeros((1 << BITS, len(landmarks)), np.uint8)
    for k, bins in enumerate(landmarks):
        held[bins, k] = 1
    sizes = np.array([max(len(bins), 1) for bins in landmarks], np.float64)
    for bins in spectra:
        common = sum((held[bins[k : k + 4096]].sum(axis=0, dtype=np.int32) for k in range(0, len(bins), 4096)), np.zeros(len(sizes)))
        yield common / np.sqrt(sizes * max(len(bins), 1))


def fit_languages(documents: DataFrame, id_col: str, text_col: str, language_col: str, learn_from: Column) -> LanguageModel | None:
    """Fit on at most ``SAMPLE_TEXTS`` of the rows where ``learn_from`` holds and the language is known.

    Rows are drawn by a hash of their id, with rare languages favoured so that all have a like share. Only
    the landmarks' spectra, at most a megabyte each, and every drawn text's cosines with them come to the
    driver. Without any such row there is no model.
    """
    known = documents.where(learn_from & F.col(language_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(language_col).alias("lang")
    )
    sizes = known.groupBy("lang").count()
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(5), "id"), 11) + 0.5) / F.lit(float(1 << 53))
    drawn = known.join(sizes, "lang").orderBy(-F.log(draw) * F.col("count"), "id").limit(SAMPLE_TEXTS).select("id")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [bins[a:b].astype("<i4").tobytes() for bins, first in spectra(batch.column(0)) for a, b in pairwise(first)]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(held, pa.binary())], ["lang", "bins"])

    chosen = known.join(F.broadcast(drawn.distinct()), "id", "left_semi").select("text", "lang")
    held = staged(chosen.mapInArrow(pack, "lang string, bins binary"))
    landmarks = [np.frombuffer(r["bins"], "<i4") for r in held.orderBy(F.xxhash64(F.lit(5), "bins"), "bins").limit(LANDMARKS).collect()]
    if not landmarks:
        return None
    shared = documents.sparkSession.sparkContext.broadcast(landmarks)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = _kernel(shared.value, (np.frombuffer(x, "<i4") for x in batch.column(1).to_pylist()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([x.tobytes() for x in near], pa.binary())], ["lang", "near"])

    rows = sorted(held.mapInArrow(compare, "lang string, near binary").collect())
    languages = sorted({r["lang"] for r in rows})
    to_all = np.frombuffer(b"".join(r["near"] for r in rows), np.float64).reshape(len(rows), -1)
    among = np.stack(list(_kernel(landmarks, landmarks)))
    wanted = np.where(np.array([[r["lang"] == x for x in languages] for r in rows]), 1.0, -1.0)
    system = to_all.T @ to_all + RIDGE * len(rows) * (among + 1e-6 * np.eye(len(among)))
    weights = np.zeros((1 << BITS, len(languages)), np.float32)
    for bins, weight in zip(landmarks, np.linalg.solve(system, to_all.T @ wanted), strict=True):
        weights[bins] += weight / np.sqrt(max(len(bins), 1))
    return LanguageModel(languages, weights)


def identify_languages(
    documents: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text", language_col: str = "lang"
) -> DataFrame:
    """The language of every whole text, learned from the rows where ``learn_from`` holds.

    Returns ``doc_id``, ``lang_pred`` (a language seen in learning) and ``score`` (0 to 1). A text that is
    null, empty or without letters gets ``und`` and score 0; so does every text if there was nothing to
    learn from. Each input row gives one row. Predictions see the text only.
    """
    kind = documents.schema[id_col].dataType.simpleString()
    model = fit_languages(documents, id_col, text_col, language_col, learn_from)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            text = batch.column(1)
            lettered = pc.fill_null(pc.match_substring_regex(text, r"\pL"), False)
            if model is None:
                names, scores = pa.nulls(len(text), pa.string()), pa.array(np.zeros(len(text)))
            else:
                best, share = model.predict(text)
                names, scores = pa.array(model.languages, pa.string()).take(pa.array(best)), pa.array(share)
            known = pc.and_(lettered, pc.is_valid(names))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pc.if_else(known, names, UNDETERMINED), pc.if_else(known, scores, 0.0)], ["doc_id", "lang_pred", "score"]
            )

    rows = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")
