"""Token ids and token counts of whole text columns, as a public tokenizer file gives them.

The library's tokenizer is slow on running text, which mostly repeats words. Tokens never cross the
places where its split pattern always ends a piece, so a text is cut there into units and each distinct
unit is tokenized once per worker:

* White space, which the tokenizer drops, separates units.
* Between two ASCII characters of which one is a letter and the other a digit or a sign, there is a cut
  too, except beside an apostrophe, which may begin a contraction.

Vocabulary strings of ASCII letters that encode alone as one token are found when the tokenizer is
loaded. Units that match them need no merging; only the rest goes through the library. A text that holds
a special token's string, which the library finds before it splits, is passed to it whole.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import span_hashes, text_chunks, word_starts

MEMO_BYTES = 16 << 20  # what a worker remembers of units before it starts afresh
_WHITE = " \t\n\v\f\r"  # what separates units; the library keeps other control characters

_KIND = np.zeros(256, np.uint8)  # 1: ASCII letter, 2: ASCII digit or sign, 0: anything else and the apostrophe
_KIND[33:127] = 2
_KIND[[*range(65, 91), *range(97, 123)]] = 1
_KIND[39] = 0

#: Words of Latin letters: one piece each, whose lower case and bytes need no look at what is around them.
_LATIN = re.compile("[a-zA-Zß-öø-ÿÀ-ÖØ-Þ]+")
#: The characters that byte-level vocabularies write for bytes without a visible character of their own.
_BYTE_CHARACTERS = {b: 256 + k for k, b in enumerate([*range(33), *range(127, 161), 173])}

_loaded: dict[tuple[str, bool], UnitTokens] = {}


class UnitTokens:
    """Token counts, and on request ids, of units seen so far, for one tokenizer file."""

    def __init__(self, path: str, with_ids: bool):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task on each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.merge = self.tokenizer.model.tokenize
        self.with_ids = with_ids
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile(b"|".join(re.escape(t.encode()) for t in special)) if special else None
        plain = sorted({m[1] for t in self.tokenizer.get_vocab() if (m := re.fullmatch(r"([a-z]+)(</w>)?", t))})
        whole = [(t, ids) for t, ids in zip(plain, self._encode(plain), strict=True) if len(ids) == 1]
        self.known = np.zeros(0, np.uint64)
        self.counts = np.zeros(0, np.int32)
        self.starts = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)
        self._learn(self._hash([t for t, _ in whole]), [ids for _, ids in whole])
        self.first = (self.known, self.counts, self.starts, self.ids)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _merged(self, units: list[str]) -> list[list[int]]:
        """Ids of single units. Most are plain words, which only the merging step needs to see."""
        out = [
            [t.id for t in self.merge(u.lower().encode().decode("latin-1").translate(_BYTE_CHARACTERS))]
            if _LATIN.fullmatch(u)
            else None
            for u in units
        ]
        rest = [k for k, ids in enumerate(out) if ids is None]
        for k, ids in zip(rest, self._encode([units[k] for k in rest]), strict=True):
            out[k] = ids
        return out

    @staticmethod
    def _hash(units: list[str]) -> np.ndarray:
        raw = np.frombuffer("".join(units).encode(), np.uint8)
        return span_hashes(raw, np.cumsum([0, *map(len, units)])[:-1])

    def _learn(self, hashes: np.ndarray, ids: list[list[int]]) -> None:
        """Add units in order of their hashes, so that a lookup is a binary search."""
        counts = np.fromiter(map(len, ids), np.int32, len(ids))
        starts = len(self.ids) + np.cumsum(counts, dtype=np.int64) - counts
        known = np.concatenate([self.known, hashes])
        order = np.argsort(known, kind="stable")
        self.known = known[order]
        self.counts = np.concatenate([self.counts, counts])[order]
        if self.with_ids:
            self.starts = np.concatenate([self.starts, starts])[order]
            self.ids = np.concatenate([self.ids, np.fromiter((t for u in ids for t in u), np.uint32, int(counts.sum()))])

    def _places(self, raw: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Each unit's place among the known ones, after learning those that are new."""
        hashes = span_hashes(raw, starts)
        order = np.argsort(hashes)
        first = np.append(True, hashes[order[1:]] != hashes[order[:-1]])
        example = order[first]
        distinct = hashes[example]
        which = np.empty(len(hashes), np.int64)
        which[order] = np.cumsum(first) - 1
        at = np.searchsorted(self.known, distinct)
        new = np.flatnonzero(self.known[np.minimum(at, len(self.known) - 1)] != distinct)
        if len(new):
            if sum(x.nbytes for x in (self.known, self.counts, self.starts, self.ids)) > MEMO_BYTES:
                self.known, self.counts, self.starts, self.ids = self.first
                new = np.flatnonzero(~np.isin(distinct, self.known))
            ends = np.append(starts[1:], len(raw))
            data = raw.tobytes()
            units = [data[starts[k] : ends[k]].decode().strip(_WHITE) for k in example[new]]
            self._learn(distinct[new], self._merged(units))
            at = np.searchsorted(self.known, distinct)
        return at[which]

    def texts(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray | None]]:
        """For each text, its number of tokens and, if asked for, their ids."""
        for _, raw, at in text_chunks(column):
            starts = unit_starts(raw, at)
            place = self._places(raw, starts) if len(starts) else np.zeros(0, np.int64)
            first = np.searchsorted(starts, at)
            counts = self.counts[place]
            upto = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
            ids = None
            if self.with_ids:
                ids = self.ids[np.repeat(self.starts[place] - upto[:-1], counts) + np.arange(upto[-1])]
            odd = set()
            if self.special:
                odd = {int(np.searchsorted(at, m.start(), side="right")) - 1 for m in self.special.finditer(raw.tobytes())}
            for k, (a, b) in enumerate(zip(upto[first[:-1]], upto[first[1:]], strict=True)):
                if k in odd:
                    own = self._encode([raw[at[k] : at[k + 1]].tobytes().decode()])[0]
                    yield len(own), np.array(own, np.uint32) if self.with_ids else None
                else:
                    yield int(b - a), ids[a:b] if self.with_ids else None


def unit_starts(raw: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Offsets at which a new unit begins (see the module's description)."""
    first = np.zeros(len(raw), bool)
    first[word_starts(raw, at)] = True
    kind = _KIND[raw]
    first[1:] |= (kind[1:] != kind[:-1]) & (kind[1:] != 0) & (kind[:-1] != 0)
    return np.flatnonzero(first)


def unit_tokens(path: str, with_ids: bool) -> UnitTokens:
    """The worker's memory for a tokenizer file, kept between tasks."""
    if (path, with_ids) not in _loaded:
        _loaded[path, with_ids] = UnitTokens(path, with_ids)
    return _loaded[path, with_ids]


def token_counts(
    documents: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", limit: int = 2048
) -> DataFrame:
    """Tokens of every whole text: ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit``.

    ``tokenizer_file`` is a ``.json`` file of a lower-casing BPE with word ends whose split pattern is
    described above, at the same path on every executor. No begin or end token is added. A null text
    counts as empty: no bytes and no tokens. Each input row gives one row.
    """
    kind = documents.schema[id_col].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = unit_tokens(tokenizer_file, with_ids=False)
        for batch in batches:
            n = np.fromiter((c for c, _ in known.texts(batch.column(1))), np.int64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(n)], ["doc_id", "n_bytes", "n_tokens"])

    rows = documents.select(
        F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes")
    )
    counted = rows.mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
