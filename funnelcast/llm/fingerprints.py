"""SimHash fingerprints of documents, and the search for fingerprints within a Hamming radius."""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.joins import bounded_broadcast
from ..operators.staging import staged

BITS = 64
TERM_WORDS = 3
CROWD = 4_096  # fingerprints under one key of a table that are compared with others in one go
_LANES = BITS // 2  # a sum holds the votes of two bits, in its lower and its upper half


def _terms(text: Column) -> Column:
    """The text's runs of ``TERM_WORDS`` words, with shorter ones at its end."""
    words = F.split(text, r"[\x20\x09-\x0D]+")
    return F.arrays_zip(words, *[F.slice(words, k + 1, F.greatest(F.size(words), F.lit(1))) for k in range(1, TERM_WORDS)])


def simhash(texts: DataFrame, keys: list[str], text_col: str) -> DataFrame:
    """A 64-bit fingerprint, as a long named ``fingerprint``, for each distinct value of ``keys``.

    Every run of three words is a term, weighted by its number of characters. Its hash votes with that
    weight on each of the 64 signed bits, and a bit is set where the votes for it outweigh those against.
    Votes are summed where the text is read, so only the sums of a document are shuffled. A text without
    words has fingerprint 0.
    """
    term = texts.select(*keys, F.explode_outer(_terms(F.coalesce(text_col, F.lit(""))))).select(*keys, "col.*")
    parts = [F.col(c) for c in term.columns[len(keys) :]]
    votes = term.select(
        *keys, F.xxhash64(*parts).alias("h"), sum((F.coalesce(F.length(p), F.lit(0)) for p in parts), F.lit(0)).cast("long").alias("w")
    )
    pair = F.lit((1 << 32) + 1)
    sums = [F.sum(F.shiftrightunsigned("h", k).bitwiseAND(pair) * F.col("w")).alias(f"s{k}") for k in range(_LANES)]
    counted = votes.groupBy(*keys).agg(F.sum("w").alias("all"), *sums)
    bits = F.lit(0).cast("long")
    for k in range(_LANES):
        low, high = F.col(f"s{k}").bitwiseAND(F.lit((1 << 32) - 1)), F.shiftrightunsigned(f"s{k}", 32)
        for place, votes_for in ((k, low), (k + _LANES, high)):
            value = (1 << place) - (1 << BITS if place == BITS - 1 else 0)
            bits = bits.bitwiseOR(F.when(votes_for * 2 > F.col("all"), F.lit(value)).otherwise(F.lit(0)).cast("long"))
    return counted.select(*keys, bits.alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits of two fingerprints."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / F.lit(float(BITS))


def _near(fingerprints: DataFrame, column: str, radius: int) -> DataFrame:
    """Every two different fingerprints within ``radius`` bits, in both orders, as ``a`` and ``b``.

    The bits are cut into ``radius`` + 2 blocks. Two fingerprints within the radius agree in two blocks at
    least, so a table for every pair of blocks, keyed by them, brings them together. A pair that meets
    in several tables counts in the first. Equal fingerprints are one; nulls take no part.

    The fingerprints under a crowded key are dealt to parts of about ``CROWD``, and all of the key's
    fingerprints are compared with each part by itself.
    """
    edges = [BITS * k // (radius + 2) for k in range(radius + 3)]

    def block(value: Column, k: int) -> Column:
        return F.shiftrightunsigned(value, edges[k]).bitwiseAND(F.lit((1 << (edges[k + 1] - edges[k])) - 1))

    tables = list(combinations(range(radius + 2), 2))
    distinct = staged(fingerprints.where(F.col(column).isNotNull()).select(F.col(column).alias("f")).distinct())
    keys = F.array(*[F.struct(F.lit(n).alias("n"), block(F.col("f"), i).alias("i"), block(F.col("f"), j).alias("j")) for n, (i, j) in enumerate(tables)])
    keyed = distinct.select("f", F.explode(keys).alias("k")).select("f", "k.*")
    key = ["n", "i", "j"]
    crowded = staged(keyed.groupBy(*key).agg(F.ceil(F.count(F.lit(1)) / CROWD).cast("int").alias("parts")).where("parts > 1"))
    dealt = keyed.join(bounded_broadcast(crowded), key, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    x = dealt.select("f", *key, F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")).alias("x")
    y = dealt.select("f", *key, F.pmod(F.xxhash64("f"), F.col("parts")).cast("int").alias("part")).alias("y")
    differ = F.col("x.f").bitwiseXOR(F.col("y.f"))
    first = F.lit(len(tables))
    for n, (i, j) in reversed(list(enumerate(tables))):
        first = F.when((block(differ, i) == 0) & (block(differ, j) == 0), n).otherwise(first)
    same = [F.col(f"x.{c}") == F.col(f"y.{c}") for c in (*key, "part")]
    near = (F.col("x.f") != F.col("y.f")) & (F.bit_count(differ) <= radius) & (F.col("x.n") == first)
    return x.join(y, reduce(and_, same) & near).select(F.col("x.f").alias("a"), F.col("y.f").alias("b"))


def fingerprints_within(fingerprints: DataFrame, column: str, radius: int = 3) -> DataFrame:
    """All pairs of different fingerprints, as ``a`` < ``b``, that differ in at most ``radius`` bits."""
    return _near(fingerprints, column, radius).where("a < b")


def neighbour_counts(fingerprints: DataFrame, column: str, radius: int = 3) -> DataFrame:
    """How many other fingerprints lie within ``radius`` bits: ``column`` and ``n_near``, if any do.

    Pairs are counted where they meet, so only counts are written and shuffled.
    """
    return _near(fingerprints, column, radius).groupBy(F.col("a").alias(column)).agg(F.count(F.lit(1)).alias("n_near"))


def with_next_document(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc_id``, ``text``, and the id and text of the next document by descending id; the first follows the last.

    Ids are cut into ranges of about equal size, each of which is sorted by itself. The first document
    of a range also goes to the end of the range before it, as what follows its last document.
    """
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4
    docs = documents.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    shares = [k / parts for k in range(1, parts)]
    bounds = docs.select(F.percentile_approx("doc_id", shares, 100 * parts)).first()[0] or []
    bounds = F.array(*map(F.lit, sorted(set(bounds)))) if bounds else F.array().cast("array<long>")
    part = F.size(F.filter(bounds, lambda b: b <= F.col("doc_id")))
    heads = sorted(docs.groupBy(part.alias("part")).agg(F.max("doc_id").alias("head")).where("head is not null").collect())
    after = [(r["head"], heads[(k + 1) % len(heads)]["part"]) for k, r in enumerate(heads)]
    after = documents.sparkSession.createDataFrame(after, "head long, goes_to int")
    own = F.struct(part.alias("part"), F.lit(False).alias("guest"))
    guest = F.struct(F.col("goes_to").alias("part"), F.lit(True).alias("guest"))
    places = F.when(F.col("goes_to").isNull(), F.array(own)).otherwise(F.array(own, guest))
    dealt = docs.join(F.broadcast(after), F.col("doc_id") == F.col("head"), "left").select("doc_id", "text", F.explode(places).alias("at"))
    order = Window.partitionBy("part").orderBy("guest", F.desc("doc_id"), "text")
    return (
        dealt.select("doc_id", "text", "at.*")
        .select("doc_id", "text", "guest", F.lead("doc_id").over(order).alias("next_id"), F.lead("text").over(order).alias("next_text"))
        .where(~F.col("guest"))
        .drop("guest")
    )


def compare_with_edits(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", radius: int = 3) -> DataFrame:
    """How a document's fingerprint holds up when its last third is replaced, beside an unrelated document's.

    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint`` and ``edited_fingerprint`` (16
    hexadecimal digits), ``near_edited`` and ``near_next`` (shares of equal bits), and ``n_near``, how many
    other fingerprints in the table lie within ``radius`` bits. The edited text has, in
    place of its last third, the first as many characters of the next document (see
    ``with_next_document``).

    A null text counts as empty: fingerprint 0. Ids are whole numbers; rows that repeat an id and text
    give one row. Rows without an id have no place in the order and are left out. A table of one document
    compares it with itself. An empty table gives no rows.
    """
    n = F.length("text")
    kept = n - F.floor(n / 3).cast("int")
    edited = F.concat(F.expr("substring(text, 1, length(text) - cast(floor(length(text) / 3) as int))"), F.col("next_text").substr(F.lit(1), n - kept))
    pairs = with_next_document(documents, id_col, text_col).select(
        "doc_id", "next_id", n.cast("long").alias("n_chars"), "text", edited.alias("edited")
    )
    keys = ["doc_id", "next_id", "n_chars", "edited_sha256"]
    both = F.array(F.struct(F.lit(0).alias("edit"), F.col("text").alias("text")), F.struct(F.lit(1).alias("edit"), F.col("edited").alias("text")))
    texts = pairs.select("doc_id", "next_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), F.explode(both).alias("t")).select(*keys, "t.*")
    value = lambda k: F.max(F.when(F.col("edit") == k, F.col("fingerprint")))
    found = staged(simhash(texts, [*keys, "edit"], "text").groupBy(*keys).agg(value(0).alias("own"), value(1).alias("edited")))
    others = found.groupBy(F.col("doc_id").alias("next_id")).agg(F.min("own").alias("next"))
    near = neighbour_counts(found, "own", radius)
    text = lambda c: F.lower(F.lpad(F.hex(c), 16, "0"))
    return found.join(others, "next_id").join(near, "own", "left").select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        text("own").alias("fingerprint"),
        text("edited").alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("edited")).alias("near_edited"),
        likeness(F.col("own"), F.col("next")).alias("near_next"),
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
    )
