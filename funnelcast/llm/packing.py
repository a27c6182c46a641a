"""Packing of tokenized documents into full training sequences by bin completion."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.sequencing import number_within
from ..operators.staging import staged
from .tokens import unit_tokens

SEARCH_BINS, SEARCH_PIECES, SEARCH_STEPS = 60, 150, 3_000  # what the search for fewer bins may take on


def token_pieces(
    documents: DataFrame, tokenizer_file: str, id_col: str, text_col: str, sequence_tokens: int, end_id: int
) -> DataFrame:
    """Each document's tokens and the end token, cut every ``sequence_tokens``: place, length and CRC-32."""
    kind = documents.schema[id_col].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = unit_tokens(tokenizer_file, with_ids=True)
        end = np.array([end_id], np.uint32)
        for batch in batches:
            row, piece, length, crc = [], [], [], []
            for k, (_, ids) in enumerate(known.texts(batch.column(1))):
                data = np.concatenate([ids, end]).astype("<u4", copy=False)
                for n, start in enumerate(range(0, len(data), sequence_tokens)):
                    part = data[start : start + sequence_tokens]
                    row.append(k)
                    piece.append(n)
                    length.append(len(part))
                    crc.append(zlib.crc32(part))
            pieces = pa.array(piece, pa.int32())
            start = pa.array(np.array(piece, np.int64) * sequence_tokens)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row, pa.int64())), pieces, start, pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    rows = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


class _Stock:
    """How many pieces of each length are left, and the longest left up to a given length."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.left = [counts.get(n, 0) for n in range(capacity + 1)]
        self.shorter = list(range(capacity + 1))

    def longest(self, upto: int) -> int:
        """The greatest length of at most ``upto`` with a piece left, or 0."""
        n = upto
        while n and not self.left[n]:
            n = self.shorter[n] if self.shorter[n] < n else n - 1
        k = upto
        while k > n:  # later searches skip the lengths that have run out
            k, self.shorter[k] = (self.shorter[k] if self.shorter[k] < k else k - 1), n
        return n


def reachable(pieces: Iterable[tuple[int, int]], room: int) -> tuple[list[tuple[int, int, int]], int]:
    """Which sums up to ``room`` the ``pieces`` (length, how many; rising) can make, as bits of one number.

    Beside them, for each length, how many could go in and the sums that all shorter ones make.
    """
    within, sums, reach = (1 << (room + 1)) - 1, [], 1
    for n, left in pieces:
        if left := min(left, room // n):
            sums.append((n, left, reach))
            some = 1
            while left:  # 1, 2, 4, ... pieces and the rest together make up every number of them
                some = min(some, left)
                reach |= reach << (n * some) & within
                left -= some
                some *= 2
    return sums, reach


def complete_bin(stock: _Stock, room: int) -> list[int]:
    """The lengths that fill ``room`` beside a bin's longest piece with the least waste possible.

    Of several such fillings it is the one with the longest pieces, compared from the longest on. The first one
    tried is best fit: always the longest piece that goes in. If that leaves waste, the sums that pieces of up
    to each length can reach are found, as bits of one number. They tell exactly what a branch can still fill,
    so only the branch that leads to the best filling is followed.
    """
    best: list[int] = []
    rest, n = room, stock.longest(room)
    longest = n
    while n:
        taken = min(stock.left[n], rest // n)
        best += [n] * taken
        rest -= n * taken
        n = stock.longest(min(rest, n - 1))
    if not rest:
        return best
    sums, reach = reachable(((n, stock.left[n]) for n in range(1, longest + 1)), room)
    target = reach.bit_length() - 1
    best = []
    for n, left, shorter in reversed(sums):
        most = min(left, target // n)
        taken = next(k for k in range(most, -1, -1) if shorter >> (target - k * n) & 1)
        best += [n] * taken
        target -= taken * n
    return best


def _dominated(filling: list[int], left: dict[int, int], waste: int) -> bool:
    """Whether one piece that is left could take the place of some of the filling's, which would then fit wherever it did."""
    several: set[int] = set()
    for k, n in enumerate(filling):
        several |= {x + n for x in several} | {x + n for x in filling[:k]}
    spare = [n for n, count in left.items() if count > filling.count(n)]
    return any(any(x < n <= x + waste for x in filling) or any(x <= n <= x + waste for x in several) for n in spare)


def _fillings(left: dict[int, int], room: int, waste: int) -> Iterator[tuple[list[int], int]]:
    """Every filling of ``room`` that leaves at most ``waste``, with what it leaves, the fullest first and none that is dominated."""
    sums, reach = reachable(sorted(left.items()), room)

    def made_of(target: int, upto: int) -> Iterator[list[int]]:
        if target == 0:
            yield []
            return
        for k in range(upto - 1, -1, -1):
            n, most, shorter = sums[k]
            for taken in range(min(most, target // n), 0, -1):
                if shorter >> (target - taken * n) & 1:
                    for rest in made_of(target - taken * n, k):
                        yield [n] * taken + rest

    for target in range(room, max(room - waste, 0) - 1, -1):
        if reach >> target & 1:
            for filling in made_of(target, len(sums)):
                if not _dominated(filling, left, room - target):
                    yield filling, room - target


def pack_in(lengths: list[int], capacity: int, bins: int, steps: int) -> list[list[int]] | None:
    """The pieces in at most ``bins`` bins, or None if there is no such packing or ``steps`` fillings did not lead to one.

    Every branch fills a bin around the longest piece left. The bins together have room for only so much waste, and a
    branch that has used it up ends. What was left when a branch failed is not tried again.
    """
    left: dict[int, int] = dict(sorted(Counter(lengths).items(), reverse=True))
    failed: set[tuple] = set()
    tried = 0

    def fill(waste: int) -> list[list[int]] | None:
        nonlocal tried
        first = next((n for n, count in left.items() if count), 0)
        if not first:
            return []
        state = (waste, *left.values())
        if state in failed:
            return None
        left[first] -= 1
        for filling, wasted in _fillings({n: c for n, c in left.items() if c}, capacity - first, waste):
            tried += 1
            if tried > steps:
                break
            for n in filling:
                left[n] -= 1
            rest = fill(waste - wasted)
            for n in filling:
                left[n] += 1
            if rest is not None:
                return [[first, *filling], *rest]
        left[first] += 1
        failed.add(state)
        return None

    waste = bins * capacity - sum(lengths)
    return fill(waste) if waste >= 0 else None


def packing_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go, as runs of equal bins.

    A run (length, from, upto, sequence, each, offset) says that of the pieces of this length, numbered
    from 0, those from ``from`` to before ``upto`` go to the bins from ``sequence`` on, ``each`` to a
    bin, side by side from ``offset``. A bin's filling is repeated while its lengths last, so the
    plan's size depends on the number of different lengths, not on that of the pieces.

    The first solution fills each bin as well as it can. If a packing with fewer bins is conceivable, the last
    bins, where what fits nowhere gathers, are searched for one: at most ``SEARCH_PIECES`` pieces and
    ``SEARCH_STEPS`` fillings, beyond which the first solution stands.
    """
    stock, fillings = _Stock(counts, capacity), []
    while first := stock.longest(capacity):
        stock.left[first] -= 1
        filling = [first, *complete_bin(stock, capacity - first)]
        stock.left[first] += 1
        bins = min(stock.left[n] // filling.count(n) for n in set(filling))
        for n in filling:
            stock.left[n] -= bins
        fillings.append((filling, bins))
    fillings = _fewer_last_bins(fillings, capacity)

    used, plan, sequence = dict.fromkeys(counts, 0), [], 0
    for filling, bins in fillings:
        offset = 0
        for n in dict.fromkeys(filling):
            k = filling.count(n)
            plan.append((n, used[n], used[n] + bins * k, sequence, k, offset))
            used[n] += bins * k
            offset += n * k
        sequence += bins
    return plan


def _fewer_last_bins(fillings: list[tuple[list[int], int]], capacity: int) -> list[tuple[list[int], int]]:
    """``fillings`` with its last bins packed anew while that saves one."""
    fewest = -(-sum(sum(f) * n for f, n in fillings) // capacity)
    while sum(n for _, n in fillings) > fewest:
        last, kept = [], list(fillings)
        while kept and len(last) < SEARCH_BINS:
            filling, bins = kept.pop()
            taken = min(bins, SEARCH_BINS - len(last), max((SEARCH_PIECES - sum(map(len, last))) // len(filling), 0))
            last += [filling] * taken
            if taken < bins:
                kept.append((filling, bins - taken))
                break
        better = pack_in([n for filling in last for n in filling], capacity, len(last) - 1, SEARCH_STEPS)
        if better is None:
            break
        fillings = kept + [(filling, 1) for filling in better]
    return fillings


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    sequence_tokens: int = 4096,
    end_id: int = 1,
) -> DataFrame:
    """Every document's tokens, placed in as few sequences of ``sequence_tokens`` as bin completion finds.

    Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (the document's tokens before
    it), ``length``, ``ids_crc32`` (CRC-32 of its ids as little-endian 32-bit numbers), ``sequence_id``
    and ``offset`` (its place there, without gaps from 0). Only documents longer than a sequence are cut.

    The driver sees how many pieces have each length, at most ``sequence_tokens`` numbers, and plans
    with those. Pieces are numbered within their length in parallel and look their place up in the plan.

    A null text is empty and takes the end token alone. Repeated rows are each packed. An empty table
    gives no rows. Other columns of the input play no part.
    """
    spark = documents.sparkSession
    pieces = staged(token_pieces(documents, tokenizer_file, id_col, text_col, sequence_tokens, end_id))
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = spark.createDataFrame(
        packing_plan(counts, sequence_tokens),
        "length long, first long, upto long, sequence long, each long, place long",
    )
    numbered = number_within(pieces, ["length"], [F.col("doc_id"), F.col("piece")], "number")
    at = F.col("number") - 1 - F.col("first")
    return numbered.join(
        F.broadcast(plan.withColumnRenamed("length", "of")),
        (F.col("length") == F.col("of")) & (F.col("number") > F.col("first")) & (F.col("number") <= F.col("upto")),
    ).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        (F.col("sequence") + F.floor(at / F.col("each"))).cast("long").alias("sequence_id"),
        (F.col("place") + at % F.col("each") * F.col("length")).cast("long").alias("offset"),
    )
