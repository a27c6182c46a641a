"""The conversation trie against nodes counted one by one, over made-up conversations."""

import hashlib
import random
from collections import defaultdict

import pytest

from funnelcast.llm import conversation_trie as module
from funnelcast.llm.conversation_trie import ZFastTrie, conversation_trie, numbered_turns, two_fattest

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def counted(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    for k, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(k)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, ids in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += children[node] == 0
            saved[node[:d]] += (len(ids) - 1) * len(node[-1][1].encode()) if node else 0
    ends = {n: ",".join(str(k) for k in sorted(ids) if len(conversations[k]) == len(n)) for n, ids in members.items()}
    return sorted(
        (min(i), len(n), min(members[n[:-1]]) if n else -1, len(i), children[n], leaves[n], saved[n], hashlib.sha256(ends[n].encode()).hexdigest())
        for n, i in members.items()
    )


def found(df) -> list[tuple]:
    return sorted(tuple(-1 if r[c] is None else r[c] for c in COLUMNS) for r in df.collect())


def made_up() -> dict[int, list[tuple[str, str]]]:
    rng = random.Random(3)
    turns = [("user", "é" * 3), ("user", ""), ("", "hi"), ("assistant", "hi"), ("user", "hi")]
    out = {k: [rng.choice(turns[: 2 + k % 4]) for _ in range(rng.randrange(9))] for k in range(150)}
    long = [("user", str(k % 7)) for k in range(40)]
    return out | {200: long, 201: long, 202: long[:33] + turns, 203: long[:20], 204: []}


@pytest.mark.parametrize(("piece", "steps"), [(2048, 500_000), (8, 30)])
def test_nodes_equal_a_plain_count(spark, monkeypatch, piece, steps):
    monkeypatch.setattr(module, "PIECE_TURNS", piece)  # long conversations in several pieces
    monkeypatch.setattr(module, "TRIE_STEPS", steps)  # tries that are handed on often
    conversations = made_up()
    rows = [(k, n, role, text, "x", 1) for k, turns in conversations.items() for n, (role, text) in enumerate(turns, 1)]
    turns = spark.createDataFrame(rows, "conv_id long, number long, role string, text string, piece string, depth int").repartition(5)
    ids = spark.createDataFrame([(k,) for k in conversations], "conv_id long")
    assert found(conversation_trie(turns, ids)) == counted(conversations)


def test_turns_are_numbered_with_null_ones_first(spark):
    rows = [(1, 2, "user", "b"), (1, None, None, None), (1, 1, "user", "a"), (1, 1, "user", "a"), (None, 1, "user", "z")]
    df = numbered_turns(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    assert sorted(map(tuple, df.collect())) == [(1, 1, "", ""), (1, 2, "user", "a"), (1, 3, "user", "a"), (1, 4, "user", "b")]


def test_no_conversations_give_no_nodes(spark):
    empty = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert conversation_trie(numbered_turns(empty)).count() == 0


def test_two_fattest_number_has_most_factors_of_two():
    for low in range(40):
        for high in range(low + 1, 41):
            assert two_fattest(low, high) == max(range(low + 1, high + 1), key=lambda k: k & -k)


def test_search_finds_the_deepest_node_on_the_path():
    rng = random.Random(5)
    trie, ends = ZFastTrie(), set()
    for k in range(300):
        word = tuple(rng.choices("ab", k=rng.randrange(1, 12)))
        keys = [(hash(word[:d]), d) for d in range(len(word) + 1)]
        trie.insert(module._Path(0, keys, [0] * len(keys)), k)
        ends.add(word)
        node, depth = trie.exit_node(module._Path(0, keys, [0] * len(keys)))
        assert depth == len(word) == node.high
    assert sum(n.count for n in trie.handles.values()) == 300
    assert len(trie.handles) <= 2 * len(ends)
