"""Beginnings that conversations share, found with a trie in balanced parentheses.

Conversations are sorted by their turns and cut into shards.  Each shard writes
its trie as balanced parentheses: a node opens, holds its subtree, and closes.
The place where a node closes delimits its subtree, so leaves and savings below
it are differences of running counts.  Only nodes on the first or last path of
a shard can go on in its neighbours.  These spines are merged the same way,
many shards at a time, until one shard holds what is left.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from empirica.llm.common import python_stage, store

BLOCK = 64
NO_ENDS = sha256(b"").hexdigest()
NUMBERS = ["size", "conv_id", "n_convs", "n_children", "n_leaves", "saved"]
NODES = ("shard long, place int, depth long, key binary, parent binary, size long, conv_id long, n_convs long, "
         "n_children long, n_leaves long, saved long, parent_conv_id long, open boolean, ends binary, ends_sha256 string")


class Parentheses:
    """A tree as a row of parentheses, with the smallest excess of every block of them.

    The excess is the number of nodes that are open after a parenthesis.  Block
    minima are joined in pairs up to a single one, so a search for a closing
    parenthesis passes over whole ranges that stay above the wanted excess.
    """

    def __init__(self, depth: np.ndarray):
        self.opens = 2 * np.arange(len(depth)) - depth
        self.bits = np.zeros(2 * len(depth), np.int8)
        self.bits[self.opens] = 1
        self.excess = np.cumsum(2 * self.bits.astype(np.int64) - 1)
        blocks = 1 << max(0, -(-len(self.bits) // BLOCK) - 1).bit_length()
        padded = np.full(blocks * BLOCK, 1 << 40)
        padded[:len(self.bits)] = self.excess
        # A binary heap: entry 1 covers everything, entries 2i and 2i + 1 halve the range of entry i.
        self.first_block = blocks
        self.minima = np.empty(2 * blocks, np.int64)
        self.minima[blocks:] = padded.reshape(-1, BLOCK).min(axis=1)
        while blocks > 1:
            blocks //= 2
            self.minima[blocks:2 * blocks] = self.minima[2 * blocks:4 * blocks].reshape(-1, 2).min(axis=1)

    def _scan(self, found: np.ndarray, due: np.ndarray, start: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Look for the wanted excess from ``start`` to the end of the block; returns what is still due."""
        left = np.zeros(0, np.int64)
        while len(due):
            hit = self.excess[start] == wanted[due]
            found[due[hit]] = start[hit]
            due, start = due[~hit], start[~hit] + 1
            over = start % BLOCK == 0
            left = np.r_[left, due[over]]
            due, start = due[~over], start[~over]
        return left

    def closes(self) -> np.ndarray:
        """Where each node closes."""
        wanted, found = self.excess[self.opens] - 1, np.empty(len(self.opens), np.int64)
        start, everyone = self.opens + 1, np.arange(len(self.opens))
        inside = start % BLOCK > 0
        due = np.r_[everyone[~inside], self._scan(found, everyone[inside], start[inside], wanted)]
        if not len(due):
            return found
        node = self.first_block + self.opens[due] // BLOCK + 1
        high = self.minima[node] > wanted[due]
        while high.any():  # climb past ranges without the wanted excess
            climbing = node[high] + 1
            node[high] = climbing // (climbing & -climbing)
            high = self.minima[node] > wanted[due]
        while (inner := node < self.first_block).any():  # then go down to the first block that has it
            node[inner] *= 2
            node[inner] += self.minima[node[inner]] > wanted[due[inner]]
        self._scan(found, due, (node - self.first_block) * BLOCK, wanted)
        return found

    def before(self, marks: np.ndarray) -> np.ndarray:
        """How many of the marked parentheses stand before each place."""
        return np.r_[0, np.cumsum(marks)]


def build_trie(depth: np.ndarray, keys: np.ndarray, numbers: dict[str, np.ndarray],
               last: bool) -> tuple[pd.DataFrame, np.ndarray]:
    """Nodes of sorted records in preorder, and the node of each record.

    Records of one node follow each other among those of their depth.  Their
    ``numbers`` are added up: what is known of subtrees that were closed before.
    Nodes that may go on in another shard are ``open``, unless this is the ``last``.
    """
    order = np.argsort(depth, kind="stable")
    level, names = depth[order], keys[order]
    fresh = np.r_[True, (level[1:] != level[:-1]) | (names[1:] != names[:-1]).any(axis=1)]
    cuts = fresh.nonzero()[0]
    preorder = np.argsort(order[cuts])
    rank = np.empty(len(cuts), np.int64)
    rank[preorder] = np.arange(len(cuts))
    node_of = np.empty(len(depth), np.int64)
    node_of[order] = rank[fresh.cumsum() - 1]
    nodes = pd.DataFrame({name: (np.minimum if name in ("conv_id", "size") else np.add)
                          .reduceat(values[order], cuts)[preorder] for name, values in numbers.items()})
    depth, n = level[cuts][preorder], len(cuts)
    # The parent is the nearest node before that is one step less deep.
    codes = depth * n + np.arange(n)
    by_depth = np.sort(codes)
    parent = by_depth[np.maximum(np.searchsorted(by_depth, codes - n) - 1, 0)] % n
    tree = Parentheses(depth)
    closes = tree.closes()
    nodes["depth"], nodes["parent"] = depth, np.where(depth > 0, parent, -1)
    nodes["open"] = False if last else (tree.opens == np.arange(n)) | (closes == 2 * n - 1 - depth)
    end = tree.before(tree.bits)[closes]  # the first node behind the subtree
    # A pair that closes at once is a leaf, unless it had children that were closed before.
    pairs = np.r_[(tree.bits[:-1] == 1) & (tree.bits[1:] == 0), False]
    pairs[tree.opens[nodes["n_children"] > 0]] = False
    shut = ~nodes["open"].to_numpy()
    pairs[tree.opens[~shut]] = False  # an open node may still get children
    leaves = tree.before(pairs)
    nodes["n_leaves"] += leaves[closes] - leaves[tree.opens]
    saved = np.r_[0, np.cumsum(np.where(shut, (nodes["n_convs"] - 1) * nodes["size"], 0))]
    nodes["saved"] += saved[end] - saved[:-1]
    # An open child may show up in several shards, so only the shard that closes it counts it.
    nodes["n_children"] += np.bincount(parent[(depth > 0) & shut], minlength=n)
    return nodes, node_of


def finished(nodes: pd.DataFrame, keys: np.ndarray, shard: int) -> pd.DataFrame:
    """Rows of a shard's nodes; the parent's smallest member is known where the parent is closed."""
    names = np.array([*map(bytes, keys.view("V16").ravel()), None], object)
    parent = nodes["parent"].to_numpy()
    known = (parent >= 0) & ~nodes["open"].to_numpy()[parent]
    return nodes.assign(
        shard=shard, place=np.arange(len(nodes)), key=names[:-1], parent=names[parent],
        parent_conv_id=pd.Series(nodes["conv_id"].to_numpy()[parent], dtype="Int64").where(known))


def turn_keys(roles: list[str | None], texts: list[str | None]) -> tuple[bytes, bytes]:
    """A 128-bit name of every beginning of a conversation, and the bytes of each text."""
    key, names, sizes = b"", [], []
    for role, text in zip(roles, texts, strict=True):
        role, text = (role or "").encode("utf-8", "surrogatepass"), (text or "").encode("utf-8", "surrogatepass")
        key = blake2b(b"%b%d %b%b" % (key, len(role), role, text), digest_size=16).digest()
        names.append(key)
        sizes.append(len(text))
    return b"".join(names), np.array(sizes, np.int64).tobytes()


def _name_turns(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        named = [turn_keys([] if roles is None else roles, [] if texts is None else texts)
                 for roles, texts in zip(batch["roles"], batch["texts"], strict=True)]
        yield pd.DataFrame(named, columns=["path", "sizes"]).assign(conv_id=batch["conv_id"].to_numpy())


def _conversation_nodes(limit: int):
    """Tries of sorted conversations, one for each shard of about ``limit`` nodes."""
    def nodes_of(rows: pd.DataFrame, shard: int) -> pd.DataFrame:
        root, names = bytes(16), rows["conv_id"].to_numpy(np.int64)
        keys = np.frombuffer(b"".join(root + path for path in rows["path"]), np.uint64).reshape(-1, 2)
        sizes = np.frombuffer(b"".join(root[:8] + x for x in rows["sizes"]), np.int64)
        lengths = _node_counts(rows)
        ends = lengths.cumsum() - 1
        depth = np.arange(len(keys)) - np.repeat(ends - lengths + 1, lengths)
        nothing = np.zeros(len(keys), np.int64)
        numbers = dict(zip(NUMBERS, [sizes, np.repeat(names, lengths), nothing + 1, *[nothing] * 3], strict=True))
        nodes, node_of = build_trie(depth, keys, numbers, last=False)
        found = finished(nodes, keys[np.unique(node_of, return_index=True)[1]], shard)
        # Conversations of equal turns follow each other in the order of their ids.
        last = node_of[ends]
        cuts = np.r_[0, (last[1:] != last[:-1]).nonzero()[0] + 1, len(last)]
        members = np.full(len(nodes), b"", object)
        for low, high in zip(cuts, cuts[1:], strict=False):
            members[last[low]] = ",".join(map(str, names[low:high])).encode()
        still = found["open"].to_numpy()
        found["ends"] = np.where(still & (members != b""), members, None)
        found["ends_sha256"] = [None if wait else sha256(x).hexdigest() if x else NO_ENDS
                                for wait, x in zip(still, members, strict=True)]
        return found

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size, shard = [], 0, TaskContext.get().partitionId() << 32
        for batch in batches:
            counts = _node_counts(batch)
            for _, part in batch.groupby((counts.cumsum() - counts) // limit):
                held.append(part)
                size += int(_node_counts(part).sum())
                if size >= limit:
                    yield nodes_of(pd.concat(held, ignore_index=True), shard)
                    held, size, shard = [], 0, shard + 1
        if held:
            yield nodes_of(pd.concat(held, ignore_index=True), shard)
    return build


def _node_counts(rows: pd.DataFrame) -> np.ndarray:
    """Nodes on the path of each conversation, the root included."""
    return rows["path"].map(len).to_numpy(np.int64) // 16 + 1


def _merge_spines(last: bool):
    """Merge the sorted spines of a partition's shards; the ``last`` step has all that are left."""
    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = [batch for batch in batches if len(batch)]
        if held:
            rows = pd.concat(held, ignore_index=True)
            keys = np.frombuffer(b"".join(rows["key"]), np.uint64).reshape(-1, 2)
            nodes, node_of = build_trie(rows["depth"].to_numpy(), keys, {name: rows[name].to_numpy() for name in NUMBERS}, last)
            yield finished(nodes, keys[np.unique(node_of, return_index=True)[1]],
                           TaskContext.get().partitionId()).assign(ends=None, ends_sha256=None)
    return merge


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of the members that shards list for a node, read in order and never held together."""
    current, state = None, None
    for batch in batches:
        done = []
        for key, members in zip(batch["key"], batch["ends"], strict=True):
            if key != current:
                if state:
                    done.append((current, state.hexdigest()))
                current, state = key, sha256(members)
            else:
                state.update(b"," + members)
        yield pd.DataFrame(done, columns=["key", "ends_sha256"])
    if state:
        yield pd.DataFrame([(current, state.hexdigest())], columns=["key", "ends_sha256"])


def prefix_trie(conversations: DataFrame, shard_nodes: int = 1_000_000) -> DataFrame:
    """Every beginning that conversations have, with what sharing its text would save.

    ``conversations`` has ``conv_id`` and ``turns``, an array of structs with
    ``role`` and ``text``; other columns are ignored.  A node stands for the first
    ``depth`` turns of its members.  Returns for each node ``conv_id`` (smallest
    member), ``depth``, ``parent_conv_id`` (null for the root), ``n_convs``
    (members), ``n_children``, ``n_leaves`` (nodes without children in its
    subtree), ``saved_tokens`` (bytes of last texts, counted for all members but
    one, over the subtree) and ``ends_sha256`` (hash of the comma-joined ids of the
    members that end here).

    A null role or text counts as empty, null turns as no turns at all.  Repeated
    rows are members of their own; rows without an id are left out.  An empty table has no nodes.
    A shard holds about ``shard_nodes`` turns, and so does a task that merges spines;
    only a single longer conversation exceeds it.
    """
    given = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.col("turns.role").alias("roles"), F.col("turns.text").alias("texts"))
    named = store(python_stage(given, _name_turns, "conv_id long, path binary, sizes binary"))
    ordered = named.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    nodes = store(python_stage(ordered, _conversation_nodes(shard_nodes), NODES))
    spine, merged, before = nodes.where("open"), nodes.where("false"), float("inf")
    while before:
        size, shards = spine.agg(F.count("*"), F.count_distinct("shard")).first()
        # Every step gives a task the spines of several shards, so few are left soon.
        parts = min(size // shard_nodes + 1, shards // 4 + 1)
        last = parts == 1 or shards >= before
        before = 0 if last else shards
        ordered = spine.repartition(1) if last else spine.repartitionByRange(parts, "shard")
        step = store(python_stage(ordered.sortWithinPartitions("shard", "place"), _merge_spines(last), NODES))
        spine, merged = step.where("open"), merged.union(step.where("not open"))
    members = nodes.where("open and ends is not null").repartition("key").sortWithinPartitions("key", "shard")
    digests = python_stage(members.select("key", "ends"), _digests, "key binary, ends_sha256 string")
    merged = merged.drop("ends_sha256").join(digests, "key", "left").fillna(NO_ENDS, ["ends_sha256"])
    # Nodes that were open at the end of their shard have children elsewhere, which look up their names.
    # A parent can have very many of them: they are spread over copies of the few names.
    names = merged.select(F.col("key").alias("parent"), F.col("conv_id").alias("name"),
                          F.explode(F.sequence(F.lit(0), F.lit(63))).alias("copy"))
    closed = nodes.where("not open")
    searched = (closed.where("parent_conv_id is null").unionByName(merged.select(closed.columns))
                .withColumn("copy", F.pmod(F.xxhash64("key"), F.lit(64)).cast("int")).join(names, ["parent", "copy"], "left"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved", "ends_sha256"]
    return (closed.where("parent_conv_id is not null").select(columns)
            .union(searched.withColumn("parent_conv_id", F.col("name")).select(columns))
            .withColumnRenamed("saved", "saved_tokens"))
