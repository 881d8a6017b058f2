"""The prefix tree of conversations against a dictionary of all openings."""

import hashlib
from collections import defaultdict

import pytest

from pyrocast.llm import conversation_trie as trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def brute_force(conversations):
    """``conversations`` maps an id to its list of (role, text)."""
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(list)
    for p in members:
        if p:
            children[p[:-1]].append(p)
    leaves, saved = {}, {}
    for p in sorted(members, key=len, reverse=True):
        leaves[p] = sum(leaves[k] for k in children[p]) or 1
        saved[p] = sum(saved[k] for k in children[p]) + ((len(members[p]) - 1) * len(p[-1][1]) if p else 0)
    ends = {p: ",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(p)) for p, m in members.items()}
    return sorted((min(m), len(p), min(members[p[:-1]]) if p else -1, len(m), len(children[p]), leaves[p], saved[p],
                   hashlib.sha256(ends[p].encode()).hexdigest()) for p, m in members.items())


# Made-up chats: a common opening, copies, one that is the start of another, and one long chat.
CHATS = {i: [("user", "hi"), ("bot", "hello"), ("user", f"question {i % 7}")] for i in range(1, 60)}
CHATS |= {100 + i: [("user", "same"), ("bot", "same")] for i in range(40)}
CHATS |= {200: [("user", "hi")], 201: [("", "")], 202: [("user", ""), ("user", "é😀"), ("bot", "x")], -5: [("user", str(i)) for i in range(120)]}


@pytest.mark.parametrize("shard_turns", [3, 40, 50_000])
def test_tree_equals_all_openings(spark, shard_turns):
    rows = [(c, i if i else None, role or None, text or None, i) for c, turns in CHATS.items() for i, (role, text) in enumerate(turns)]
    rows += [(None, 1, "user", "belongs to no chat", 0)]
    df = spark.createDataFrame(rows[::-1], "conv_id bigint, turn bigint, role string, text string, path int")
    got = trie.prefix_trie(trie.conversation_strings(df), shard_turns).select(COLUMNS).collect()
    assert sorted(tuple(-1 if v is None else v for v in r) for r in got) == brute_force(CHATS)


def test_no_conversations_no_nodes(spark):
    df = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert trie.prefix_trie(trie.conversation_strings(df)).count() == 0


def test_middle_first_visits_each_once():
    assert list(trie.middle_first(7)) == [3, 1, 0, 2, 5, 4, 6]
    assert sorted(trie.middle_first(100)) == list(range(100))
