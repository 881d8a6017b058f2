"""The tree of shared conversation openings.

Conversations that begin with the same turns need those turns processed only
once. Each distinct opening is a node of a prefix tree; a node tells how many
conversations share it and how many characters sharing saves.

A conversation becomes one string: a fixed-width token per turn, made of the
turn's digest and its length in characters, so that texts are never shuffled.
The strings are cut into sorted ranges. Each range task streams its rows
(copies of one conversation are counted as they pass, not kept), numbers the
distinct turns and builds a ternary search tree, middle sequence first, which
keeps it balanced. Only openings of a range's first and last sequence can
occur in another range as well; these few nodes are merged afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyrocast.llm.tables import read_table, store

TOKEN = 40  # 32 digits of the turn's digest, 8 of its length
SHARD_TURNS = 50_000
NO_ENDS = hashlib.sha256(b"").hexdigest()

NODE = ("conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint,"
        " saved_tokens bigint, ends_sha256 string")
SHARD_NODE = f"shard int, node int, parent int, edge boolean, token string, {NODE}"


def conversation_strings(conversations: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id`` and ``path``, a token per turn.

    Turns stand in the order of ``turn``, null first; turns with the same
    number stand in the order of their digests. A null role or text is empty.
    Rows without ``conv_id`` belong to no conversation. The tokens of one
    conversation are gathered in one row (40 bytes a turn)."""
    role, text = (F.coalesce(conversations[c].cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    size = F.lpad(F.lower(F.hex(F.length(text))), 8, "0")
    turns = conversations.select(conversations["conv_id"].cast("bigint").alias("conv_id"), conversations["turn"].alias("turn"),
                                 F.concat(digest, size).alias("token")).filter("conv_id IS NOT NULL")
    # sort_array puts null turns first.
    ordered = F.sort_array(F.collect_list(F.struct("turn", "token")))
    return turns.groupBy("conv_id").agg(F.array_join(ordered["token"], "").alias("path"))


class _Sequences:
    """The distinct sequences of a sorted stream, each with its members."""

    def __init__(self) -> None:
        self.paths: list[str] = []
        self.members: list[int] = []
        self.smallest: list[int] = []
        self.digests: list[str] = []
        self._hash = hashlib.sha256()

    def add(self, path: str, ids: list[int]) -> None:
        joined = ",".join(map(str, ids)).encode()
        if self.paths and self.paths[-1] == path:
            self._hash.update(b"," + joined)
            self.members[-1] += len(ids)
        else:
            self.close()
            self._hash = hashlib.sha256(joined)
            self.paths.append(path)
            self.members.append(len(ids))
            self.smallest.append(ids[0])

    def close(self) -> None:
        if self.paths:
            self.digests.append(self._hash.hexdigest())


class _Tree:
    """A ternary search tree over numbered turns; node 0 is the empty opening.

    ``low`` and ``high`` lead to siblings, ``down`` to the first child met.
    Nodes are numbered as they are made, so a parent precedes its children."""

    def __init__(self) -> None:
        self.key, self.low, self.down, self.high = [-1], [-1], [-1], [-1]
        self.parent, self.depth = [-1], [0]
        self.members, self.smallest, self.ends = [0], [None], [-1]

    def _new(self, key: int, parent: int) -> int:
        for column, value in ((self.key, key), (self.low, -1), (self.down, -1), (self.high, -1), (self.parent, parent),
                              (self.depth, self.depth[parent] + 1), (self.members, 0), (self.smallest, None), (self.ends, -1)):
            column.append(value)
        return len(self.key) - 1

    def child(self, parent: int, key: int) -> int:
        """The child of ``parent`` for the turn ``key``, made when missing."""
        at = self.down[parent]
        if at < 0:
            self.down[parent] = at = self._new(key, parent)
        while self.key[at] != key:
            side = self.low if key < self.key[at] else self.high
            if side[at] < 0:
                side[at] = self._new(key, parent)
            at = side[at]
        return at

    def _count(self, node: int, members: int, smallest: int) -> None:
        self.members[node] += members
        if self.smallest[node] is None or smallest < self.smallest[node]:
            self.smallest[node] = smallest

    def insert(self, turns: list[int], members: int, smallest: int, sequence: int) -> None:
        node = 0
        self._count(node, members, smallest)
        for key in turns:
            node = self.child(node, key)
            self._count(node, members, smallest)
        self.ends[node] = sequence

    def walk(self, turns: list[int]) -> list[int]:
        nodes = [0]
        for key in turns:
            nodes.append(self.child(nodes[-1], key))
        return nodes


def middle_first(n: int) -> Iterator[int]:
    """0 to n-1, the middle before both halves."""
    spans = [(0, n)]
    while spans:
        start, end = spans.pop()
        if start < end:
            middle = (start + end) // 2
            yield middle
            spans += [(middle + 1, end), (start, middle)]


def _totals(parents: list[int], members: list[int], sizes: list[int], children: list[int], leaves: list[int], saved: list[int]) -> None:
    """Add each node's leaves and savings to its parent's, last node first."""
    for i in range(len(parents) - 1, -1, -1):
        if children[i] == 0:
            leaves[i] = 1
        saved[i] += (members[i] - 1) * sizes[i]
        if parents[i] >= 0:
            leaves[parents[i]] += leaves[i]
            saved[parents[i]] += saved[i]


def _shard_nodes(sequences: _Sequences, shard: int) -> pd.DataFrame:
    """The nodes of one range. Those that other ranges may share (``edge``)
    carry only what hangs on them through nodes of this range alone."""
    split = [[p[i:i + TOKEN] for i in range(0, len(p), TOKEN)] for p in sequences.paths]
    words = sorted({t for turns in split for t in turns})
    number = {t: i for i, t in enumerate(words)}
    coded = [[number[t] for t in turns] for turns in split]
    tree = _Tree()
    for i in middle_first(len(coded)):
        tree.insert(coded[i], sequences.members[i], sequences.smallest[i], i)
    first, last = tree.walk(coded[0]), tree.walk(coded[-1])
    shared = dict.fromkeys(first + last)
    n = len(tree.key)
    sizes = [0] + [int(words[k][32:], 16) for k in tree.key[1:]]
    children, leaves, saved = [0] * n, [0] * n, [0] * n
    for i in range(1, n):
        if i not in shared:
            children[tree.parent[i]] += 1
    for i in range(n - 1, 0, -1):
        if i in shared:
            continue
        leaves[i] = leaves[i] if children[i] else 1
        saved[i] += (tree.members[i] - 1) * sizes[i]
        leaves[tree.parent[i]] += leaves[i]
        saved[tree.parent[i]] += saved[i]
    # Shared nodes are numbered in the order in which a walk over all ranges meets them.
    place = {node: i for i, node in enumerate(shared)}
    order = list(shared) + [i for i in range(n) if i not in shared]
    return pd.DataFrame({
        "shard": shard,
        "node": [place.get(i, -1) for i in order],
        "parent": [place.get(tree.parent[i], -1) for i in order],
        "edge": [i in shared for i in order],
        "token": [words[tree.key[i]] if i and i in shared else "" for i in order],
        "conv_id": [tree.smallest[i] for i in order],
        "depth": [tree.depth[i] for i in order],
        "parent_conv_id": pd.array([tree.smallest[tree.parent[i]] if i else None for i in order], dtype="Int64"),
        "n_convs": [tree.members[i] for i in order],
        "n_children": [children[i] for i in order],
        "n_leaves": [leaves[i] for i in order],
        "saved_tokens": [saved[i] for i in order],
        "ends_sha256": [sequences.digests[tree.ends[i]] if tree.ends[i] >= 0 else NO_ENDS for i in order],
    })


def _build_shard(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    sequences = _Sequences()
    for batch in batches:
        paths, ids = batch["path"].tolist(), batch["conv_id"].tolist()
        start = 0
        for i in range(1, len(paths) + 1):
            if i == len(paths) or paths[i] != paths[start]:
                sequences.add(paths[start], ids[start:i])
                start = i
    sequences.close()
    if sequences.paths:
        yield _shard_nodes(sequences, TaskContext.get().partitionId())


def _merge_edges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Merge the nodes that ranges share.

    Rows come range by range in walking order. A node seen before is on the
    way to the node met last, so a stack of that way finds it."""
    parts = [batch for batch in batches if len(batch)]
    if not parts:
        return
    rows = pd.concat(parts, ignore_index=True)
    stack: list[int] = []
    merged: dict[str, list] = {c: [] for c in ("token", "parent", "depth", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")}
    target, is_first = [], []
    for r in rows.itertuples(index=False):
        d = r.depth
        known = len(stack) > d and merged["token"][stack[d]] == r.token
        if known:
            i = stack[d]
            merged["conv_id"][i] = min(merged["conv_id"][i], r.conv_id)
            for c in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                merged[c][i] += getattr(r, c)
            if r.ends_sha256 != NO_ENDS:
                merged["ends_sha256"][i] = r.ends_sha256
        else:
            del stack[d:]
            i = len(merged["token"])
            merged["parent"].append(stack[-1] if stack else -1)
            if stack:
                merged["n_children"][stack[-1]] += 1
            for c in merged:
                if c != "parent":
                    merged[c].append(getattr(r, c))
            stack.append(i)
        target.append(i)
        is_first.append(not known)
    sizes = [int(t[32:], 16) if t else 0 for t in merged["token"]]
    _totals(merged["parent"], merged["n_convs"], sizes, merged["n_children"], merged["n_leaves"], merged["saved_tokens"])
    merged["parent_conv_id"] = [merged["conv_id"][p] if p >= 0 else None for p in merged["parent"]]
    out = pd.DataFrame({c: [merged[c][i] for i in target] for c in merged if c not in ("token", "parent")})
    out["parent_conv_id"] = out["parent_conv_id"].astype("Int64")
    yield out.assign(shard=rows["shard"], node=rows["node"], first=is_first)


def prefix_trie(sequences: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """The prefix tree of ``sequences`` (``conv_id``, ``path``), one row per node.

    ``conv_id`` is the smallest member, ``n_convs`` counts the conversations
    that begin with the node's turns, ``n_leaves`` the childless nodes of its
    subtree. ``saved_tokens`` sums over the subtree the characters of each
    node's last turn, once for every member but one. ``ends_sha256`` hashes the
    ids of the conversations that end at the node. No sequences, no nodes."""
    sequences = store(sequences.select("conv_id", "path"), "conversation-strings")
    turns = sequences.agg(F.sum(F.length("path"))).first()[0] or 0
    shards = 1 + turns // TOKEN // shard_turns
    ranges = sequences.repartitionByRange(shards, "path").sortWithinPartitions("path", "conv_id")
    nodes = store(ranges.mapInPandas(_build_shard, SHARD_NODE), "conversation-nodes")
    # At most two ways from the root per range, so one task takes them all.
    edges = nodes.filter("edge").coalesce(1).sortWithinPartitions("shard", "node")
    merged = store(edges.mapInPandas(_merge_edges, f"shard int, node int, first boolean, {NODE}"), "conversation-edges")
    columns = [c.split()[0] for c in NODE.split(", ")]
    owner = merged.select("shard", F.col("node").alias("parent"), F.col("conv_id").alias("owner"))
    inner = nodes.filter("NOT edge").join(owner, ["shard", "parent"], "left").withColumn("parent_conv_id", F.coalesce("owner", "parent_conv_id"))
    return inner.select(columns).unionByName(merged.filter("first").select(columns))


def shared_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prefix tree of conversations that branch off from a common one.

    In every hundred ids, conversation c takes over the first turns of the
    hundred's first conversation, as many as crc32(c) modulo 6 says, in place
    of its own."""
    own = store(conversation_strings(read_table(spark, data_dir, "conversations")), "own-turns")
    taken = F.crc32(F.col("conv_id").cast("string").cast("binary")) % 6 * TOKEN
    hundred = F.col("conv_id") - F.col("conv_id") % 100
    heads = own.filter(F.col("conv_id") % 100 == 0).select(F.col("conv_id").alias("hundred"), F.substring("path", 1, 5 * TOKEN).alias("head"))
    joined = own.withColumn("hundred", hundred).join(heads, "hundred", "left").withColumn("taken", taken.cast("int"))
    return prefix_trie(joined.select("conv_id", F.expr("concat(substring(coalesce(head, ''), 1, taken), substring(path, taken + 1))").alias("path")))
