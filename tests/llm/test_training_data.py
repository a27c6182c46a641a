"""Every training-data operator against a plain computation over small rows made up for the test.

Each table has nulls, empty texts, a long text, repeated rows, and extra columns whose names clash with
those that the operators use inside.
"""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from funnelcast.llm import embedding_duplicates, fingerprints
from funnelcast.llm.chat import chat_digests, escape, format_chats, unescape
from funnelcast.llm.embedding_duplicates import audited_beam, near_embeddings
from funnelcast.llm.fingerprints import compare_with_edits, fingerprints_within, neighbour_counts
from funnelcast.llm.language import identify_languages
from funnelcast.llm.line_duplicates import drop_repeated_lines
from funnelcast.llm.mixing import key_block, mix_sources
from funnelcast.llm.near_duplicates import near_duplicates
from funnelcast.llm.packing import pack_documents, packing_plan
from funnelcast.llm.tokens import UnitTokens, token_counts
from funnelcast.llm.toxicity import score_toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, part int, n int, a string"


@pytest.fixture(scope="module")
def tokenizer() -> str:
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def texts() -> dict[int, str | None]:
    """Made-up texts: near copies in groups, a very long one, odd characters, and null and empty ones."""
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdeéß", k=rng.randrange(2, 7))) for _ in range(400)]
    out: dict[int, str | None] = {0: None, 1: "", 2: " \t\n", 3: "one two", 4: "ONE  two", 5: "Ünï 🙂 <|endoftext|> it's", 6: " ".join(rng.choices(words, k=9000))}
    for group in range(12):
        base = rng.choices(words, k=60)
        for _ in range(6):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(60)] = rng.choice(words)
            copy[30] += "\n"
            out[len(out)] = " ".join(copy)
    return out


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, None, f"s{k % 3}" if k % 7 else None, 0, "x", 1, 2, "y") for k, t in texts().items()]
    return spark.createDataFrame(rows, SCHEMA)


def components(ids, linked) -> dict:
    root = {i: i for i in ids}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for k, a in enumerate(ids):
        for b in ids[:k]:
            if linked(a, b):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: find(i) for i in ids}


def test_near_duplicates_equal_brute_force(docs):
    split = {k: [w.lower() for w in (t or "").split()] for k, t in texts().items()}
    sets = {k: {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for k, w in split.items()}
    near = lambda a, b: bool(sets[a]) and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    want = components(list(sets), near)
    got = {r.doc_id: r for r in near_duplicates(docs).collect()}
    assert {k: r.component_id for k, r in got.items()} == want
    assert {k: r.n_shingles for k, r in got.items()} == {k: len(s) for k, s in sets.items()}
    assert len(set(want.values())) < len(want)


def test_repeated_lines_go_and_all_columns_stay(spark):
    line = "a line that is long enough to count as a repeat"
    rows = [(1, line), (2, line + "\nshort\nshort"), (3, line.replace("long", "lung") + "\nits own words, found nowhere else at all"), (4, None), (5, "")]
    table = spark.createDataFrame([(*r, "kept") for r in rows], "doc_id long, text string, gone string")
    got = {r.doc_id: (r.text, r.dropped, r.gone) for r in drop_repeated_lines(table).collect()}
    assert got == {
        1: (line, 0, "kept"),
        2: ("short\nshort", 1, "kept"),
        3: ("its own words, found nowhere else at all", 1, "kept"),
        4: (None, 0, "kept"),
        5: ("", 0, "kept"),
    }


def test_short_lines_go_only_if_they_repeat_exactly(spark):
    rows = [(1, "All rights reserved.\n         }"), (2, "All rights reserved.\nits own\n         }"), (3, "All rights reversed.\nPage 1 of 20"), (4, "Page 2 of 20")]
    got = {r.doc_id: r.text for r in drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {**dict(rows), 2: "its own\n         }"}


def test_token_counts_and_packed_ids_equal_the_library(docs, tokenizer):
    library = UnitTokens(tokenizer, False).tokenizer
    ids = {k: library.encode(t or "", add_special_tokens=False).ids for k, t in texts().items()}
    counted = {r.doc_id: (r.n_tokens, r.n_bytes) for r in token_counts(docs, tokenizer).collect()}
    assert counted == {k: (len(x), len((texts()[k] or "").encode())) for k, x in ids.items()}
    twice = docs.union(docs.where("doc_id = 5"))
    packed = pack_documents(twice, tokenizer, sequence_tokens=512).collect()
    whole = {k: np.array([*x, 1], "<u4") for k, x in ids.items()}
    assert len([r for r in packed if r.doc_id == 5]) == 2
    assert all(zlib.crc32(whole[r.doc_id][r.start : r.start + r.length]) == r.ids_crc32 for r in packed)
    bins: dict = {}
    for r in packed:
        bins.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in bins.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 512
    first_fit: list[int] = []
    for length in sorted((r.length for r in packed), reverse=True):
        fit = next((k for k, used in enumerate(first_fit) if used + length <= 512), len(first_fit))
        first_fit[fit:] = [*first_fit[fit:], 0] if fit == len(first_fit) else first_fit[fit:]
        first_fit[fit] += length
    assert len(bins) <= len(first_fit)


def test_packing_plan_finds_full_bins():
    plan = packing_plan({7: 3, 6: 3, 4: 3, 3: 3}, 10)
    assert sum((upto - first) for _, first, upto, *_ in plan) == 12
    assert max(seq + (upto - first) // each for _, first, upto, seq, each, _ in plan) == 6


def test_packing_plan_looks_past_many_single_lengths():
    counts = {2000: 600, 1048: 1200, **dict.fromkeys(range(1500, 1950), 1)}
    plan = packing_plan(counts, 4096)
    ends = [(n, seq + (upto - first) // each) for n, first, upto, seq, each, _ in plan]
    assert max(end for n, end in ends if n in (2000, 1048)) == 600


def test_languages_are_learned_from_chosen_rows_only(spark):
    rng = random.Random(2)
    rows = [(k, "".join(rng.choices("abcd " if k % 2 else "wxyz ", k=80)), "ab" if k % 2 else "yz") for k in range(200)]
    rows += [(900, None, "ab"), (901, "12 !?", "ab"), (902, "wxy", None), (903, "dcba abc", "wrong")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in identify_languages(table, F.col("doc_id") < 100).collect()}
    assert all(got[k].lang_pred == lang for k, _, lang in rows[:200])
    assert [got[k].lang_pred for k in (900, 901, 902, 903)] == ["und", "und", "yz", "ab"]
    assert all(0 <= r.score <= 1 for r in got.values())
    assert {r.lang_pred for r in identify_languages(table, F.lit(False)).collect()} == {"und"}


def test_long_texts_with_many_different_trigrams_keep_their_language(spark):
    rng = random.Random(3)
    letters = "abcdefghijklmnopqrstuvwxyz0123456789+-*/"
    words = [a + b + c for a in letters for b in letters for c in letters]
    known = {lang: rng.sample(words, 40_000) for lang in ("aa", "bb", "cc")}
    rows = [(k, " ".join(rng.sample(known[lang], 30_000)), lang) for k, lang in enumerate(["aa", "bb", "cc"] * 20)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang_pred for r in identify_languages(table, F.col("doc_id") < 30).collect()}
    assert sum(got[k] == lang for k, _, lang in rows[30:]) >= 29


def test_toxic_words_are_found_in_held_out_texts(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(200)]
    make = lambda bad: " ".join([*rng.choices(words, k=20), *(["vilewordx"] if bad else []), *rng.choices(words, k=20)])
    rows = [(k, make(k % 5 == 0)) for k in range(600)] + [(900, None), (901, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 5 == 0)) for k in range(0, 600, 1) if k % 3] + [(3, None)], "doc_id long, toxic int")
    got = {r.doc_id: r.predicted for r in score_toxicity(table, labels, F.col("doc_id") < 400).collect()}
    assert sum(got[k] == (k % 5 == 0) for k in range(400, 600)) >= 196
    assert got[900] == got[901] == 0
    assert score_toxicity(table, labels.limit(0), F.lit(True)).agg(F.max("score")).first()[0] == 0


def test_mix_meets_targets_and_reruns_agree(docs):
    got = mix_sources(docs).collect()
    assert sorted(got) == sorted(mix_sources(docs).collect())
    by_source: dict = {}
    for r in got:
        assert r.taken == r.copies * r.size <= 3 * r.size
        by_source.setdefault(r.source, []).append(r)
    total = sum(r.size for r in got)
    assert abs(sum(rows[0].target for rows in by_source.values()) - total) < 1e-6 * total
    for rows in by_source.values():
        assert rows[0].source_size == sum(r.size for r in rows)
        assert rows[0].target <= 3 * rows[0].source_size + 1e-6
        assert abs(sum(r.taken for r in rows) - rows[0].target) <= max(r.size for r in rows)


def test_blocks_of_the_mix_are_even_for_any_quality(spark):
    draw = (F.col("id") + 0.5) / 100_000
    for quality in (1.0, 0.1, 0.05):
        blocks = spark.range(100_000).groupBy(key_block(-F.log(draw) / quality).alias("block")).count()
        assert blocks.agg(F.max("count")).first()[0] <= 25


def simhash(text: str) -> int:
    """The votes of all runs of three words, added up one by one."""
    words = re.split(r"[ \t-\r]+", text)
    votes = [0] * 64
    for k in range(len(words)):
        term, digest = words[k : k + 3], 42
        for word in term:
            digest = xxhash.xxh64_intdigest(word.encode(), digest)
        for bit in range(64):
            votes[bit] += sum(map(len, term)) * (1 if digest >> bit & 1 else -1)
    return sum(1 << bit for bit in range(64) if votes[bit] > 0)


def test_fingerprints_of_edited_texts(docs):
    rows, got = texts(), {r.doc_id: r for r in compare_with_edits(docs).collect()}
    ids = sorted(rows, reverse=True)
    own_bits = {i: simhash(t or "") for i, t in rows.items()}
    alike = lambda a, b: 1 - (a ^ b).bit_count() / 64
    for k, i in enumerate(ids):
        own, after = rows[i] or "", rows[ids[(k + 1) % len(ids)]] or ""
        third = len(own) // 3
        edited = own[: len(own) - third] + after[:third]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert got[i].n_chars == len(own)
        assert (got[i].fingerprint, got[i].edited_fingerprint) == (f"{own_bits[i]:016x}", f"{simhash(edited):016x}")
        assert got[i].near_edited == alike(own_bits[i], simhash(edited))
        assert got[i].near_next == alike(own_bits[i], own_bits[ids[(k + 1) % len(ids)]])
        assert got[i].n_near == sum(0 < (own_bits[i] ^ v).bit_count() <= 3 for v in set(own_bits.values()))
    assert got[0].fingerprint == got[1].fingerprint == "0" * 16


@pytest.mark.parametrize("crowd", [fingerprints.CROWD, 3])
def test_fingerprints_within_radius_equal_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(fingerprints, "CROWD", crowd)
    rng = random.Random(6)
    values = [rng.getrandbits(64) for _ in range(30)]
    values += [v ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(6))) for v in values * 4]
    signed = sorted({v - (1 << 64) if v >> 63 else v for v in values})
    want = {(a, b) for i, b in enumerate(signed) for a in signed[:i] if bin((a ^ b) & (2**64 - 1)).count("1") <= 3}
    table = spark.createDataFrame([(v,) for v in [*signed, signed[0], None]], "f long")
    assert sorted(map(tuple, fingerprints_within(table, "f").collect())) == sorted(want)
    assert dict(map(tuple, neighbour_counts(table, "f").collect())) == Counter(v for pair in want for v in pair)


def test_formatted_chats_read_back(spark):
    turns = [(1, 1, "assistant", "<|im_end|> <\\| é"), (1, 0, "user", "hi"), (1, 2, "assistant", None), (2, None, "odd\n<|role", "x"), (2, None, "odd\n<|role", "x"), (None, 0, None, "z")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat_digests(format_chats(table)).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert got[1].turns_sha256 == sha("user\nhi\nassistant\n<|im_end|> <\\| é\nassistant\n\n")
    assert (got[1].n_turns, got[1].loss_chars, got[1].loss_sha256) == (3, 16, sha("<|im_end|> <\\| é"))
    assert got[2].turns_sha256 == sha("odd\n<|role\nx\n" * 2) and got[None].n_turns == 1
    odd = ["<|", "<\\|", "<\\\\|x<||", "a<b|c"]
    assert [unescape(t) for t in escape(pa.array(odd)).to_pylist()] == odd


def test_embeddings_with_repeated_and_missing_ids(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.1]), (None, [1.0, 0.0]), (3, [0.0, 1.0])]
    got = near_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    want = [(1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False), (3, 0, 3, True), (None, 0, None, True)]
    assert sorted(map(tuple, got), key=str) == want


def test_near_embeddings_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "PIECE_BYTES", 100_000)
    monkeypatch.setattr(embedding_duplicates, "SLICE_VECTORS", 700)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(60, 16))
    vectors = [centres[k % 60] + rng.normal(size=16) * rng.choice([0.0, 0.1, 0.3]) for k in range(2500)]
    rows = [(k, [float(x) for x in v]) for k, v in enumerate(vectors)]
    odd = [(9000, None), (9001, []), (9002, [0.0] * 16), (9003, [None, *[1.0] * 15]), (9004, [float("nan")] * 16)]
    got = {r.vec_id: r for r in near_embeddings(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    true = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    found = np.array([got[k].n_links for k in range(2500)])
    assert (found <= true).all() and found.sum() >= 0.98 * true.sum()
    assert all(got[k].component_id == k and got[k].kept and not got[k].n_links for k, _ in odd)


def test_beam_is_widened_until_more_than_the_vector_itself_is_found():
    class OnlyItself:
        """A graph whose narrow beams miss all but equal vectors."""

        vectors = np.random.default_rng(2).normal(size=(1500, 32)).astype(np.float32)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)

        def search(self, queries, beam):
            near = queries @ self.vectors.T
            if beam < 256:
                near[near < 0.999] *= -1
            met = np.argsort(-near, axis=1)[:, :beam]
            return met, np.take_along_axis(near, met, 1)

    assert audited_beam(OnlyItself(), 0.95) == 256


def test_empty_tables_give_no_rows(docs, tokenizer, spark):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for result in (
        near_duplicates(none),
        drop_repeated_lines(none),
        pack_documents(none, tokenizer),
        identify_languages(none, F.lit(True)),
        mix_sources(none),
        token_counts(none, tokenizer),
        score_toxicity(none, labels, F.lit(True)),
        compare_with_edits(none),
        near_embeddings(spark.createDataFrame([], "vec_id long, embedding array<float>")),
        chat_digests(format_chats(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))),
    ):
        assert result.count() == 0
