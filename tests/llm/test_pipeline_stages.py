"""Each stage of the corpus pipeline by itself, and odd input that its operators meet. All texts are made up for the tests."""

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from funnelcast.llm.language import identify_languages
from funnelcast.llm.line_duplicates import drop_repeated_lines
from funnelcast.llm.packing import pack_in, packing_plan
from funnelcast.llm.tokens import token_counts

STAGES = dict(pipeline.STAGES)
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, source="a"):
    return spark.createDataFrame([(k, t, "en", source, len(t or "")) for k, t in texts.items()], SCHEMA)


def prose(seed: int, words: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randrange(3, 8))) for _ in range(words))


def texts_of(df) -> dict:
    assert df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    return {r.doc_id: r.text for r in df.collect()}


def test_toxic_documents_leave_and_others_stay(spark, tmp_path):
    texts = {k: prose(k) + (" vilescum hatefilth" * 6 if k % 4 == 0 else "") for k in range(400)} | {1000: None, 1001: ""}
    labels = [(k, 1, int(k % 4 == 0)) for k in range(300)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    left = texts_of(STAGES["toxicity"](spark, documents(spark, texts), str(tmp_path)))
    assert set(left) == {k for k in texts if k % 4 or k >= 1000}


def test_repeated_lines_leave_and_empty_documents_with_them(spark):
    line = prose(1, 12)
    left = texts_of(STAGES["line dedup"](spark, documents(spark, {1: f"{line}\n{prose(2)}", 2: line, 3: f"x\n{line}", 4: "", 5: None}), ""))
    assert left == {1: f"{line}\n{prose(2)}", 3: "x", 4: "", 5: None}


def test_one_of_each_group_of_near_duplicates_stays(spark):
    texts = {1: prose(1, 200), 2: prose(1, 200) + " end", 3: prose(3), 4: "", 5: "", 6: None}
    assert set(texts_of(STAGES["near dedup"](spark, documents(spark, texts), ""))) == {1, 3, 4, 5, 6}


def test_sources_are_repeated_towards_their_targets(spark):
    docs = documents(spark, {k: prose(k, 50) for k in range(90)}).union(documents(spark, {k: prose(k, 50) for k in range(100, 110)}, "b"))
    words = Counter()
    for r in STAGES["mixing"](spark, docs, "").collect():
        words[r.source] += len(r.text.split())
    assert words["b"] == pytest.approx(1500, abs=50) and words["a"] == pytest.approx(3500, abs=50)


def test_packed_sequences_hold_every_token(spark):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    docs = documents(spark, {k: prose(k, 40 * k) for k in range(40)})
    packed = STAGES["packing"](spark, docs, "").collect()
    counts = token_counts(docs, pipeline.word_tokenizer()).agg(F.sum("n_tokens")).first()[0]
    assert sum(r.length for r in packed) == counts + 40
    assert len({r.sequence_id for r in packed}) == -(-(counts + 40) // 4096)


def test_control_characters_are_tokens_as_the_library_has_them(spark):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    rng = random.Random(8)
    odd = [*map(chr, range(1, 33)), *"abcXYZ019'.,-é\x7f\x85\xa0́​ 　﻿ß", "'s", "  "]
    texts = {k: "".join(rng.choices(odd, k=rng.randrange(1, 12))) for k in range(6000)}
    library = Tokenizer.from_file(pipeline.word_tokenizer())
    want = {k: len(library.encode(t, add_special_tokens=False).ids) for k, t in texts.items()}
    assert {r.doc_id: r.n_tokens for r in token_counts(documents(spark, texts), pipeline.word_tokenizer()).collect()} == want


def test_fewest_bins_are_found_where_the_minimum_is_known():
    bins = lambda lengths, capacity: sum((upto - first) // each for n, first, upto, _, each, place in packing_plan(Counter(lengths), capacity) if not place)
    assert bins([13, 13, 12, 12, 11, 11, 11, 10, 10, 9, 9, 9, 9, 9, 8, 8, 8, 8], 30) == 6
    rng = random.Random(2)
    for _ in range(200):
        capacity, full, lengths = rng.choice([20, 60, 100]), rng.randrange(1, 9), []
        for _ in range(full):
            room = capacity
            while room:
                lengths.append(rng.randrange(1, min(room, capacity // 2) + 1))
                room -= lengths[-1]
        assert bins(lengths, capacity) == full


def test_a_packing_that_does_not_exist_is_not_found():
    assert pack_in([6, 6, 6], 10, 2, 1000) is None
    assert sorted(map(sorted, pack_in([7, 6, 4, 3], 10, 2, 1000))) == [[3, 7], [4, 6]]


def test_lines_of_documents_with_clashing_columns(spark):
    rows = [(1, "a long enough line\nx", 7, 8, "r", 5), (2, "y\na long enough line", 7, 8, "r", 5)]
    found = drop_repeated_lines(spark.createDataFrame(rows, "_id long, text string, gone int, id int, row string, dropped int"), id_col="_id").collect()
    assert [tuple(r) for r in sorted(found)] == [(1, "a long enough line\nx", 7, 8, "r", 0, 2), (2, "y", 7, 8, "r", 1, 2)]


def test_a_repeated_id_without_a_language_is_no_obstacle(spark):
    rows = [(k % 20, prose(k) + (" der die das" if k % 2 else " the of and") * 9, None if k % 5 == 0 else ("de" if k % 2 else "en")) for k in range(80)]
    found = identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), F.lit(True)).collect()
    assert len(found) == 80 and {r.lang_pred for r in found} == {"de", "en"}
