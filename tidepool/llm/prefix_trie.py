"""A trie of conversations: how much of them is shared from the start.

Two conversations share a node for every turn, from the first on, that both have. Conversations are sorted by
their turns and cut into ranges (shards). Every shard numbers its distinct turns and keeps its conversations in
a ternary search tree: a node holds a turn, the tree of the turns that may follow it, and two trees of smaller
and larger turns in the same place. Conversations are inserted from the middle of the range outwards, which keeps
these trees balanced.

A traversal adds up members, leaves and savings from the leaves to the root. Nodes that neighbouring shards may
share lie on the path of a shard's first or last conversation. These stay open; the open nodes of neighbouring
shards are then merged, many shards at a time, until none is left.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.session import written

#: Distinct conversations in a shard, on average, and neighbouring shards merged by one task.
SHARD_PATHS, MERGED_SHARDS = 20_000, 500

_CODE = 16   # bytes that stand for one turn
#: A node while shards are merged. ``node`` and ``parent`` are digests of the turns up to an open node and to an open parent.
_NODE = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()),
                   ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("words", pa.int64()), ("path", pa.binary()), ("node", pa.binary()),
                   ("parent", pa.binary()), ("shard", pa.int64()), ("first", pa.bool_()), ("last", pa.bool_())])
_SQL_TYPES = {pa.int64(): "long", pa.binary(): "binary", pa.bool_(): "boolean"}
_NODE_SQL = ", ".join(f"{f.name} {_SQL_TYPES[f.type]}" for f in _NODE)


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id, codes, words, path`` for every conversation of ``conv_id, turn, role, text``.

    ``codes`` holds 16 bytes for each turn, in order, ``words`` the number of words of each, and ``path`` is a
    digest of the codes. A null role or text is empty. Null turns come first; equal ones stand in an order that
    depends on their contents only, and repeated rows count. ``conversations`` names conversations (``conv_id``)
    that count even without a turn. Rows without a conv_id are left out.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    code = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256), 1, 2 * _CODE)
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    found = turns.select("conv_id", F.struct("turn", code.alias("code"), words.alias("words")).alias("one"))
    if conversations is not None:
        found = found.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    ordered = found.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("one")).alias("turns"))
    return ordered.select(F.col("conv_id").cast("long").alias("conv_id"), F.unhex(F.array_join("turns.code", "")).alias("codes"),
                          F.col("turns.words").cast("array<long>").alias("words"), F.unhex(F.md5(F.array_join("turns.code", "").cast("binary"))).alias("path"))


class TernarySearchTree:
    """Sequences of numbers in a trie whose siblings form binary search trees. Node 0 is the root."""

    def __init__(self) -> None:
        self.value, self.parent = [-1], [-1]
        self.smaller, self.larger, self.below = [0], [0], [0]

    def insert(self, sequence: Sequence[int]) -> list[int]:
        """The nodes on the way of the sequence, without the root; missing ones are made."""
        at, way = 0, []
        for value in sequence:
            links, link = self.below, at
            while node := links[link]:
                if value == self.value[node]:
                    break
                links, link = (self.smaller if value < self.value[node] else self.larger), node
            else:
                node = links[link] = len(self.value)
                self.value.append(value)
                self.parent.append(at)
                for new in (self.smaller, self.larger, self.below):
                    new.append(0)
            way.append(node)
            at = node
        return way


def _from_the_middle(n: int) -> Iterator[int]:
    """0 to n - 1: the middle first, then the middles of both halves, and so on."""
    ranges = deque([(0, n)])
    while ranges:
        start, end = ranges.popleft()
        if start < end:
            middle = (start + end) // 2
            yield middle
            ranges += ((start, middle), (middle + 1, end))


def _next_digest(before: bytes, code: bytes) -> bytes:
    return hashlib.blake2b(before + code, digest_size=16).digest()


def _add_up(nodes: list[dict], above: list[int], shard: int) -> pa.Table:
    """Close all nodes that are on no edge of the shard, from the leaves to the root.

    ``above`` gives the place of each node's parent, which stands before it. An open node keeps the sums over its
    closed children only.
    """
    for node, up in zip(reversed(nodes), reversed(above)):
        node["shard"] = shard
        parent = nodes[up] if up >= 0 else None
        if parent and not (parent["first"] or parent["last"]):
            node["parent"], node["parent_conv_id"] = None, parent["conv_id"]
        if node["first"] or node["last"]:
            continue
        node["n_leaves"] = node["n_leaves"] or 1
        node["saved_tokens"] += (node["n_convs"] - 1) * node["words"]
        if parent:
            parent["n_children"] += 1
            parent["n_leaves"] += node["n_leaves"]
            parent["saved_tokens"] += node["saved_tokens"]
    return pa.Table.from_pylist(nodes, _NODE)


def shard_nodes(paths: list[dict], shard: int) -> pa.Table:
    """The trie of one range of distinct conversations, given in order; its first and last path stay open."""
    codes = [[p["codes"][i:i + _CODE] for i in range(0, len(p["codes"]), _CODE)] for p in paths]
    turns = sorted(set().union(*codes))
    number = {code: i for i, code in enumerate(turns)}
    tree, ends, words = TernarySearchTree(), {}, [0]
    for i in _from_the_middle(len(paths)):
        way = tree.insert([number[c] for c in codes[i]])
        ends[way[-1] if way else 0] = paths[i]
        words += paths[i]["words"][len(way) - (len(tree.value) - len(words)):]      # those of the new nodes, the last ones on the way
    nodes = [{"depth": 0, "n_convs": 0, "conv_id": None, "n_children": 0, "n_leaves": 0, "saved_tokens": 0, "words": w,
              "path": None, "node": None, "parent": None, "first": False, "last": False} for w in words]
    for at, node in enumerate(nodes):
        node["depth"] = nodes[tree.parent[at]]["depth"] + 1 if at else 0
    for at in reversed(range(len(nodes))):
        node, end = nodes[at], ends.get(at)
        if end:
            node["path"], node["n_convs"] = end["path"], node["n_convs"] + end["n"]
            node["conv_id"] = end["least"] if node["conv_id"] is None else min(node["conv_id"], end["least"])
        if at:
            up = nodes[tree.parent[at]]
            up["n_convs"] += node["n_convs"]
            up["conv_id"] = node["conv_id"] if up["conv_id"] is None else min(up["conv_id"], node["conv_id"])
    for edge, i in (("first", 0), ("last", -1)):
        digest, above = b"", None
        nodes[0][edge], nodes[0]["node"] = True, digest
        for at, code in zip(tree.insert([number[c] for c in codes[i]]), codes[i]):
            above, digest = digest, _next_digest(digest, code)
            nodes[at] |= {edge: True, "node": digest, "parent": above}
    for at, node in enumerate(nodes):
        if at and node["node"] is None:
            node["parent"] = nodes[tree.parent[at]]["node"]
    return _add_up(nodes, tree.parent, shard)


def merged_nodes(rows: list[dict], shard: int, whole: bool) -> pa.Table:
    """Merge the open nodes of neighbouring shards into those of one shard; ``whole`` if no other one is left."""
    low, high = min(r["shard"] for r in rows), max(r["shard"] for r in rows)
    found: dict[bytes, dict] = {}
    for r in sorted(rows, key=lambda r: r["depth"]):
        r["first"], r["last"] = (not whole and r["first"] and r["shard"] == low), (not whole and r["last"] and r["shard"] == high)
        node = found.setdefault(r["node"], r)
        if node is not r:
            for name in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                node[name] += r[name]
            node["conv_id"] = min(node["conv_id"], r["conv_id"])
            node["path"] = node["path"] or r["path"]
            node["first"], node["last"] = node["first"] or r["first"], node["last"] or r["last"]
    place = {digest: i for i, digest in enumerate(found)}
    return _add_up(list(found.values()), [place[n["parent"]] if n["depth"] else -1 for n in found.values()], shard)


def _in_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = [r for batch in batches for r in batch.to_pylist()]
    if rows:
        yield from shard_nodes(rows, rows[0]["shard"]).to_batches(max_chunksize=10_000)


def _merge(shards: int, whole: bool):
    def run(block: pa.Table) -> pa.Table:
        rows = block.to_pylist()
        return merged_nodes(rows, rows[0]["shard"] // shards, whole)

    return run


def prefix_trie(paths: DataFrame) -> DataFrame:
    """The nodes of the trie of :func:`conversation_paths`.

    Returns ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id`` (the parent's conv_id; null for the
    root), ``n_convs, n_children, n_leaves, saved_tokens`` and ``path``, the digest of the conversations that end
    there (null if none does). ``conv_id`` and ``depth`` identify a node. A leaf counts as its own leaf. Without conversations there is no node.
    """
    distinct = written(paths.groupBy("codes", "words", "path").agg(F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("least")), "paths")
    shards = max(1, -(-distinct.count() // SHARD_PATHS))
    ranges = distinct.repartitionByRange(shards, "codes").sortWithinPartitions("codes").withColumn("shard", F.spark_partition_id().cast("long"))
    nodes = written(ranges.mapInArrow(_in_shards, _NODE_SQL), "nodes")
    closed, last = [nodes.where("not (first or last)")], nodes.agg(F.max("shard")).first()[0] or 0
    while True:
        last //= MERGED_SHARDS
        blocks = nodes.where("first or last").withColumn("block", F.floor(F.col("shard") / MERGED_SHARDS))
        nodes = written(blocks.groupBy("block").applyInArrow(_merge(MERGED_SHARDS, last == 0), _NODE_SQL), "nodes")
        closed.append(nodes.where("not (first or last)"))
        if last == 0:
            break
    done = closed[0]
    for more in closed[1:]:
        done = done.unionByName(more)
    # only nodes that were open once can be parents that a closed node did not know yet
    known = done.where("node is not null").select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    return done.join(known, "parent", "left").select("conv_id", "depth", F.coalesce("parent_conv_id", "above").alias("parent_conv_id"),
                                                     "n_convs", "n_children", "n_leaves", "saved_tokens", "path")


def _member_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    path, digest = None, None
    for batch in batches:
        done = []
        for p, conv_id in zip(batch.column("path").to_pylist(), batch.column("conv_id").to_pylist()):
            if p != path:
                done += [(path, digest.hexdigest())] if digest else []
                path, digest = p, hashlib.sha256(str(conv_id).encode())
            else:
                digest.update(b",%d" % conv_id)
        yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], t) for i, t in enumerate((pa.binary(), pa.string()))], names=["path", "ends_sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([path], pa.binary()), pa.array([digest.hexdigest()])], names=["path", "ends_sha256"])


def trie_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie's nodes, each with a digest of the conversations that end there.

    ``ends_sha256`` is the SHA-256 of their ids in ascending order, joined by commas. The ids are read in that
    order one by one, so that a conversation repeated very often takes no memory.
    """
    paths = written(conversation_paths(turns, conversations), "conversations")
    members = paths.select("path", "conv_id").repartition("path").sortWithinPartitions("path", "conv_id")
    ends = members.mapInArrow(_member_digests, "path binary, ends_sha256 string")
    none = F.lit(hashlib.sha256().hexdigest())
    return prefix_trie(paths).join(ends, "path", "left").drop("path").withColumn("ends_sha256", F.coalesce("ends_sha256", none))
