"""The prefix trie of conversations: which openings they share, and what sharing them saves.

A node is a distinct sequence of first turns.  Every conversation is read once, in order, and yields the digest of
each of its prefixes.  Equal digests are one node.  Totals of whole subtrees are then added up in flat arrays: a
minimal perfect hash gives each node of a shard its own slot, the slot's digest is compared on every lookup, and values
move from slots to their parents' slots, the deepest nodes first.

A shard is a set of whole subtrees.  Nodes with many conversations would make it too large, so with ``n`` prefixes in
all, those with over sqrt(n) conversations form the crown.  There are at most sqrt(n) of them, and below them no subtree
has over sqrt(n) conversations.
"""

from __future__ import annotations

import hashlib
import math
import struct
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railbands.llm.batches import map_batches, whole_runs
from railbands.session import ensure_checkpoint_dir

ROOT = bytes(16)
BLOB_IDS = 50_000  # ids that are hashed as one piece of text
ELSEWHERE = -(1 << 63)  # stands for a parent outside the shard

KEY = {"node": "bigint", "check": "bigint"}
PARENT = {"parent": "bigint", "parent_check": "bigint"}
PREFIXES = {"conv_id": "bigint", "depth": "bigint", **KEY, **PARENT, "bytes": "bigint", "ends": "boolean"}
TOTALS = {"conv_id": "bigint", "depth": "bigint", **KEY, **PARENT, "parent_conv_id": "bigint", "n_convs": "bigint",
          "n_children": "bigint", "n_leaves": "bigint", "saved": "bigint"}


def prefix_digests(turns: DataFrame) -> DataFrame:
    """One row per prefix of every conversation, the empty one included (see :func:`prefix_trie`)."""
    def work(batches: Iterator[list]) -> Iterator[list]:
        conv, digest, depth, last = None, ROOT, 0, None
        for columns in batches:
            rows = []
            for c, at, role, text in zip(*(x.to_pylist() for x in columns), strict=True):
                if c != conv:
                    if last:
                        rows.append((*last, True))
                    conv, digest, depth = c, ROOT, 0
                    last = (c, 0, 0, 0, 0, 0, 0)
                if at is not None:
                    rows.append((*last, False))
                    role, text, parent = (role or "").encode(), (text or "").encode(), digest
                    digest = hashlib.blake2b(parent + len(role).to_bytes(8, "little") + role + text, digest_size=16).digest()
                    depth += 1
                    last = (c, depth, *struct.unpack("<qq", digest), *struct.unpack("<qq", parent), len(text))
            if rows:
                yield list(zip(*rows, strict=True))
        if last:
            yield [[v] for v in (*last, True)]

    order = ["conv_id", F.col("position").asc_nulls_first(), "role", "text"]
    return map_batches(turns.repartition("conv_id").sortWithinPartitions(*order), work, PREFIXES)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class SlotTable:
    """A minimal perfect hash of distinct ``(key, check)`` pairs: each has its own slot from 0 to their number.

    On every level the keys that are alone in their place keep it; the others go on to the next level."""

    def __init__(self, keys: np.ndarray, checks: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        left, used = np.arange(len(keys)), 0
        while len(left):
            if len(self.levels) == 200:  # over half of distinct keys find a place on every level
                raise ValueError("keys are not distinct")
            place = self._place(keys[left], checks[left], len(self.levels), 2 * len(left))
            alone = np.bincount(place, minlength=2 * len(left)) == 1
            self.levels.append((alone, used + np.cumsum(alone) - 1))
            used += int(alone.sum())
            left = left[~alone[place]]
        self.held = np.zeros((2, len(keys)), np.int64)
        self.slots = self._find(keys, checks)
        self.held[:, self.slots] = keys, checks

    @staticmethod
    def _place(keys: np.ndarray, checks: np.ndarray, level: int, size: int) -> np.ndarray:
        return (_mix(keys.view(np.uint64) + _mix(checks.view(np.uint64) + np.uint64(level + 1))) % np.uint64(size)).astype(np.int64)

    def _find(self, keys: np.ndarray, checks: np.ndarray) -> np.ndarray:
        found, left = np.full(len(keys), -1), np.arange(len(keys))
        for level, (alone, slot) in enumerate(self.levels):
            place = self._place(keys[left], checks[left], level, len(alone))
            found[left[alone[place]]] = slot[place[alone[place]]]
            left = left[~alone[place]]
        return found

    def find(self, keys: np.ndarray, checks: np.ndarray) -> np.ndarray:
        """The slot of each key, -1 for keys that the table lacks."""
        slot = self._find(keys, checks)
        same = (slot >= 0) & (self.held[0, slot] == keys) & (self.held[1, slot] == checks)
        return np.where(same, slot, -1)


def add_up(conv: np.ndarray, depth: np.ndarray, node: np.ndarray, check: np.ndarray, parent: np.ndarray, parent_check: np.ndarray,
           size: np.ndarray, convs: np.ndarray, children: np.ndarray, leaves: np.ndarray, saved: np.ndarray) -> list[np.ndarray]:
    """Totals of whole subtrees, as columns of ``TOTALS``; one entry per node.

    ``children``, ``leaves`` and ``saved`` hold what subtrees outside these nodes add to each."""
    table = SlotTable(node, check)
    above = np.full(len(node), -1)
    above[table.slots] = np.where(depth > 0, table.find(parent, parent_check), -1)
    flat = np.zeros((6, len(node)), np.int64)
    flat[:, table.slots] = conv, depth, convs, children, leaves, saved + (convs - 1) * size
    conv_at, depth_at, _, children_at, leaves_at, saved_at = flat
    inner = above >= 0
    children_at += np.bincount(above[inner], minlength=len(node))
    leaves_at += children_at == 0
    order = np.argsort(-depth_at, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depth_at[order])) + 1):
        level = level[inner[level]]
        np.add.at(leaves_at, above[level], leaves_at[level])
        np.add.at(saved_at, above[level], saved_at[level])
    up = above[table.slots]
    parent_conv = np.where(up >= 0, conv_at[up], ELSEWHERE)
    return [conv, depth, node, check, parent, parent_check, parent_conv, convs, *flat[3:, table.slots]]


def ended_digests(prefixes: DataFrame) -> DataFrame:
    """``(node, check, ends_sha256)`` for nodes where conversations end: the digest of their ids in ascending order.

    Ids become pieces of text in parallel; a task then hashes a node's pieces one after the other."""
    def spell(batches: Iterator[list]) -> Iterator[list]:
        key, ids = None, []
        for columns in batches:
            rows = []
            for *at, conv in zip(*(c.to_pylist() for c in columns), strict=True):
                if ids and (at != key or len(ids) == BLOB_IDS):
                    rows.append((*key, ids[0], ",".join(map(str, ids))))
                    ids = []
                key = at
                ids.append(conv)
            if rows:
                yield list(zip(*rows, strict=True))
        if ids:
            yield [[v] for v in (*key, ids[0], ",".join(map(str, ids)))]

    def digest(batches: Iterator[list]) -> Iterator[list]:
        key, sha = None, None
        for columns in batches:
            rows = []
            for node, check, _, ids in zip(*(c.to_pylist() for c in columns), strict=True):
                if (node, check) == key:
                    sha.update(b"," + ids.encode())
                else:
                    if key:
                        rows.append((*key, sha.hexdigest()))
                    key, sha = (node, check), hashlib.sha256(ids.encode())
            if rows:
                yield list(zip(*rows, strict=True))
        if key:
            yield [[v] for v in (*key, sha.hexdigest())]

    ends = prefixes.where("ends").select(*KEY, "conv_id")
    pieces = map_batches(ends.repartitionByRange(*KEY, "conv_id").sortWithinPartitions(*KEY, "conv_id"), spell,
                         {**KEY, "first": "bigint", "ids": "string"})
    return map_batches(pieces.repartition(*KEY).sortWithinPartitions(*KEY, "first"), digest, {**KEY, "ends_sha256": "string"})


def prefix_trie(turns: DataFrame) -> DataFrame:
    """One row per distinct sequence of first turns of ``turns(conv_id, position, role, text)``.

    Turns follow their position, then role and text.  A row without a position only says that the conversation exists,
    since one without turns has the empty prefix too.  NULL roles and texts are empty; rows without an id belong to no
    conversation and are left out; repeated rows are repeated turns; an empty table gives no rows; other columns are
    ignored.

    Columns: ``conv_id``, the smallest of the conversations that begin so; ``depth``; ``parent_conv_id``, the same of the
    prefix one turn shorter; ``n_convs``; ``n_children``; ``n_leaves``, the longest prefixes below or here; ``saved_tokens``,
    the bytes of text that are stored once instead of per conversation, here and below; ``ends_sha256``, the digest of the
    ids of conversations that end here."""
    ensure_checkpoint_dir(turns.sparkSession)
    turns = turns.select(F.col("conv_id").cast("bigint"), F.col("position").cast("bigint"),
                         F.col("role").cast("string"), F.col("text").cast("string")).where("conv_id is not null")
    prefixes = prefix_digests(turns).checkpoint()
    limit = math.isqrt(prefixes.count())
    crown = prefixes.groupBy(*KEY).count().where(F.col("count") > limit).select(*KEY).collect()  # at most sqrt(n) rows
    crowned = {(r["node"], r["check"]) for r in crown}

    def shard(batches: Iterator[list]) -> Iterator[list]:
        """Name the subtree below the crown that each prefix lies in; a conversation's prefixes come in order."""
        conv, top = None, None
        for columns in batches:
            tops = []
            for c, node, check in zip(*(columns[i].to_pylist() for i in (0, 2, 3)), strict=True):
                if c != conv:
                    conv, top = c, None
                if top is None and (node, check) not in crowned:
                    top = node
                tops.append(top)
            yield [*columns, tops]

    nodes = (map_batches(prefixes, shard, {**PREFIXES, "top": "bigint"}).groupBy("top", "depth", *KEY, *PARENT, "bytes")
             .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).checkpoint())
    columns = ["conv_id", "depth", *KEY, *PARENT, "bytes", "n_convs"]

    def subtrees(batches: Iterator[list]) -> Iterator[list]:
        for _, *values in whole_runs(batches):
            yield add_up(*values, *np.zeros((3, len(values[0])), np.int64))

    below = map_batches(nodes.where("top is not null").select("top", *columns).repartition("top").sortWithinPartitions("top"),
                        subtrees, TOTALS).checkpoint()
    hanging = below.where((F.col("parent_conv_id") == ELSEWHERE) & (F.col("depth") > 0)).groupBy(*PARENT).agg(
        F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved"))
    hanging = hanging.withColumnsRenamed({"parent": "node", "parent_check": "check"})

    def whole(batches: Iterator[list]) -> Iterator[list]:
        parts = [[c.to_numpy() for c in columns] for columns in batches]
        if parts:
            yield add_up(*(np.concatenate(c) for c in zip(*parts, strict=True)))

    # The crown is one shard: it has at most sqrt(n) nodes.
    added = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_children", "n_leaves", "saved")]
    top = map_batches(nodes.where("top is null").join(hanging, [*KEY], "left").select(*columns, *added).repartition(1), whole, TOTALS).checkpoint()
    names = top.select(F.col("node").alias("parent"), F.col("check").alias("parent_check"), F.col("conv_id").alias("crown_conv"))
    found = below.join(F.broadcast(names), [*PARENT], "left").unionByName(top.withColumn("crown_conv", F.lit(None).cast("bigint")))
    parent = F.when(F.col("depth") > 0, F.when(F.col("parent_conv_id") != ELSEWHERE, F.col("parent_conv_id")).otherwise(F.col("crown_conv")))
    return found.join(ended_digests(prefixes), [*KEY], "left").select(
        "conv_id", "depth", parent.alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"))
