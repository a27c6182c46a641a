"""Exact duplicates against a plain grouping of made-up texts."""

import hashlib
from collections import defaultdict

import pytest

from funnelcast.llm import exact_duplicates as module
from funnelcast.llm.exact_duplicates import exact_duplicates

TEXTS = [None, "", "One Text", "one text", "ONE TEXT", "one  text", "É", "é", "ÉA", "Éa", "İ", " ", "x" * 1_200_000, "X" + "x" * 1_199_999]


def plain(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_every_copy_names_the_row_that_stays(spark, monkeypatch, keep):
    monkeypatch.setattr(module, "WAYS", 2)  # several levels of merging on few partitions
    rows = [(k, TEXTS[k % len(TEXTS)], 0, "a", "b") for k in range(60)] + [(100 + k, "hot", 0, "a", "b") for k in range(300)]
    df = spark.createDataFrame(rows, "doc_id long, text string, run int, digest string, best string").repartition(7)
    groups = defaultdict(list)
    for k, text, *_ in rows:
        groups[plain(text)].append(k)
    want = {
        k: ((min if keep == "smallest" else max)(ids), len(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for k in ids
    }
    found = exact_duplicates(df, keep=keep).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.text_sha256) for r in found} == want
    assert len(found) == len(rows) and all(r.kept == (r.doc_id == r.keep_id) for r in found)


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_one_row_stays_where_ids_repeat_or_are_missing(spark, keep):
    df = spark.createDataFrame([(5, "a"), (5, "A"), (None, "a"), (None, "b"), (None, "b")], "doc_id long, text string")
    found = exact_duplicates(df, keep=keep).collect()
    assert sorted((r.keep_id is None, r.group_size) for r in found if r.kept) == [(False, 3), (True, 2)]


def test_no_documents_give_no_rows(spark):
    assert exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
