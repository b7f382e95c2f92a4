"""Conversation prefix trie: which conversations share their first turns, and what that saves.

A node is a distinct sequence of first turns.  It is named by a number that grows turn by turn, a
polynomial hash, so names come from one sorted scan in which a conversation may lie in several
tasks.  Totals of subtrees are then found by time-forward processing: nodes are sorted by reverse
level order, and each passes its totals to its parent through a priority queue that spills to
disk.  That runs within shards, which are whole subtrees, and then across the nodes above them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.rows import map_rows
from courtside.llm.spilling import TotalsQueue
from courtside.session import cut_lineage

#: Subtrees with more than this share of all conversations are cut into shards.
SHARD_SHARE = 1 / 256

#: Conversation ids that are joined to one piece of text before they are hashed.
PIECE_IDS = 10_000

#: Node names are polynomials in BASE, modulo a Mersenne prime.
PRIME, BASE = (1 << 127) - 1, 0x5DEECE66D1CE4E5B9F3A7C15D3B2A6F1

ROOT = bytes(16)

STEPS = (
    "conv_id bigint, task int, depth bigint, node binary, parent binary, n_bytes bigint, "
    "ends boolean, at_edge boolean"
)


def turn_digests(conversations: DataFrame) -> DataFrame:
    """``conv_id, turn``, a 16-byte digest of role and text, and the text's size as UTF-8.

    A null role or text is empty.  The texts themselves are not needed any more.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    said = F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text)
    return conversations.select(
        "conv_id", "turn", F.unhex(F.md5(said.cast("binary"))).alias("digest"),
        F.octet_length(text).cast("bigint").alias("n_bytes"))


def step_rows(turns: Iterator[tuple]) -> Iterator[tuple]:
    """Sorted turns to steps: the names of the node that a turn leads to and of the one before.

    Depth and names count from where the conversation starts in this task.  The last step of the
    task's first and last conversation is ``at_edge``: there a conversation may go on elsewhere.
    """
    task, first, last, held = TaskContext.get().partitionId(), True, None, None
    depth, name, power = 0, 0, 1
    for conv_id, digest, n_bytes in turns:
        if held and conv_id != last:
            yield *held, True, first
            first, depth, name, power = False, 0, 0, 1
        elif held:
            yield *held, False, False
        before, last = name, conv_id
        depth, name, power = depth + 1, (name + int.from_bytes(digest) % PRIME * power) % PRIME, power * BASE % PRIME
        held = conv_id, task, depth, name.to_bytes(16), before.to_bytes(16), n_bytes
    if held:
        yield *held, True, True


def continued(edges: list[tuple]) -> dict[tuple, tuple[int, int, bool]]:
    """For the parts of conversations that lie in several tasks: depth and name reached before,
    and whether the conversation ends in this part."""
    parts: dict[int, list[tuple]] = {}
    for conv_id, task, depth, node in sorted(set(edges)):
        parts.setdefault(conv_id, []).append((task, depth, int.from_bytes(node)))
    found = {}
    for conv_id, held in parts.items():
        before, name = 0, 0
        for task, depth, node in held if len(held) > 1 else ():
            found[conv_id, task] = before, name, task == held[-1][0]
            name = (name + node * pow(BASE, before, PRIME)) % PRIME
            before += depth
    return found


def prefix_steps(turns: DataFrame) -> DataFrame:
    """One step for each turn of ``turn_digests``, in order of turn (null first), then digest.

    ``conv_id, depth, node, parent, n_bytes`` and whether the conversation ``ends`` there.
    """
    spark = turns.sparkSession
    by_turn = turns.select("conv_id", "turn", "digest", "n_bytes").repartitionByRange("conv_id", "turn", "digest")
    steps = cut_lineage(spark, map_rows(
        by_turn.sortWithinPartitions("conv_id", "turn", "digest").select("conv_id", "digest", "n_bytes"),
        step_rows, STEPS), "prefix_steps")
    # Two rows for each task, at most.
    edges = steps.filter("at_edge").select("conv_id", "task", "depth", "node").collect()
    parts = continued([(r.conv_id, r.task, r.depth, bytes(r.node)) for r in edges])
    columns = ["conv_id", "depth", "node", "parent", "n_bytes", "ends"]
    if not parts:
        return steps.select(columns)
    cut = F.broadcast(spark.createDataFrame(list(parts), "conv_id bigint, task int"))

    def rows(given: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, task, depth, node, parent, n_bytes, ends in given:
            before, name, final = parts[conv_id, task]
            power = pow(BASE, before, PRIME)
            names = [((name + int.from_bytes(n) * power) % PRIME).to_bytes(16) for n in (node, parent)]
            yield conv_id, before + depth, *names, n_bytes, ends and final

    moved = steps.join(cut, ["conv_id", "task"], "left_semi").select("conv_id", "task", *columns[1:])
    schema = "conv_id bigint, depth bigint, node binary, parent binary, n_bytes bigint, ends boolean"
    return steps.join(cut, ["conv_id", "task"], "left_anti").select(columns).union(map_rows(moved, rows, schema))


def end_hashes(ends: DataFrame) -> DataFrame:
    """Per ``node`` the hash of the ids of the conversations that end there, in ascending order,
    joined by commas.  The ids of one node may come from many tasks, as pieces of text."""
    def pieces(given: Iterator[tuple]) -> Iterator[tuple]:
        node, ids = None, []
        for at, conv_id in given:
            if ids and (at != node or len(ids) >= PIECE_IDS):
                yield node, ids[0], ",".join(map(str, ids))
                ids = []
            node = at
            ids.append(conv_id)
        if ids:
            yield node, ids[0], ",".join(map(str, ids))

    def digests(given: Iterator[tuple]) -> Iterator[tuple]:
        node, total = None, None
        for at, _, text in given:
            if total and at == node:
                total.update(b",")
            else:
                if total:
                    yield node, total.hexdigest()
                node, total = at, hashlib.sha256()
            total.update(text.encode())
        if total:
            yield node, total.hexdigest()

    ordered = ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
    joined = map_rows(ordered, pieces, "node binary, first_id bigint, ids string", 100)
    return map_rows(joined.repartition("node").sortWithinPartitions("node", "first_id"), digests,
                    "node binary, ends_sha256 string")


NODE = "node binary, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint"
TOTALS = "n_children bigint, n_leaves bigint, saved_tokens bigint"


def pass_totals(nodes: DataFrame, most_held: int) -> DataFrame:
    """Add up subtrees within each partition by time-forward processing.

    Takes ``NODE`` columns, ``parent``, ``saved`` (the node's own saving), ``is_top`` (its parent is
    elsewhere) and ``given_*``, what children elsewhere have passed.  Partitions hold whole
    subtrees below their tops.
    """
    def rows(given: Iterator[tuple]) -> Iterator[tuple]:
        queue = TotalsQueue(most_held)
        for node, conv_id, depth, parent_conv, n_convs, parent, saved, is_top, *passed in given:
            children, leaves, below = (a + b for a, b in zip(passed, queue.take(-depth, node)))
            totals = children, leaves if children else 1, below + saved
            if not is_top:
                queue.push(1 - depth, parent, (1, *totals[1:]))
            yield node, conv_id, depth, parent_conv, n_convs, *totals, parent, is_top

    ordered = nodes.sortWithinPartitions(F.desc("depth"), "node").select(
        *[c.split()[0] for c in NODE.split(", ")], "parent", "saved", "is_top",
        *[F.coalesce(f"given_{name}", F.lit(0)) for name in ("children", "leaves", "saved")])
    return map_rows(ordered, rows, f"{NODE}, {TOTALS}, parent binary, is_top boolean")


def with_passed(nodes: DataFrame, children: DataFrame) -> DataFrame:
    """``nodes`` with what the top nodes among ``children`` pass to them, added up."""
    passed = children.filter("is_top").groupBy(F.col("parent").alias("to")).agg(
        F.count("*").alias("given_children"), F.sum("n_leaves").alias("given_leaves"),
        F.sum("saved_tokens").alias("given_saved"))
    return nodes.join(passed, F.col("node") == F.col("to"), "left").drop("to")


def prefix_trie(turns: DataFrame, conversations: DataFrame, shard_share: float = SHARD_SHARE,
                most_held: int = 200_000) -> DataFrame:
    """All nodes of the prefix trie of ``turns`` (see ``turn_digests``).

    ``conversations`` lists the ``conv_id`` of all conversations, also of those without turns.
    Returns for each node ``conv_id``, the smallest conversation that starts with it, and
    ``depth``, which together name it; ``parent_conv_id``; ``n_convs`` that start with it;
    ``n_children``; ``n_leaves`` below it; ``saved_tokens``, the bytes of text in its subtree that
    need not be stored again for each further conversation; and ``ends_sha256`` of the ids that end
    there.  Equal turns of one conversation are turns of their own.  Turns without ``conv_id`` are
    left out.  No conversations give no nodes.
    """
    spark = turns.sparkSession
    ids = cut_lineage(spark, conversations.select("conv_id").na.drop().distinct(), "conversation_ids")
    top_id, total = ids.agg(F.min("conv_id"), F.count("*")).first()
    steps = cut_lineage(spark, prefix_steps(turns.filter("conv_id IS NOT NULL")), "trie_steps")

    # Nodes, the root included.
    nodes = steps.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent").alias("parent"),
        F.count("*").alias("n_convs"), F.min("n_bytes").alias("n_bytes"), F.max("ends").alias("ends"))
    if total:
        root = [(ROOT, top_id, 0, None, total, 0, True)]
        nodes = nodes.union(spark.createDataFrame(root, nodes.schema))
    nodes = cut_lineage(spark, nodes.withColumn("is_heavy", F.col("n_convs") > total * shard_share), "trie_nodes")
    shared = nodes.filter("n_convs > 1 OR depth = 0")
    parents = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("shared_parent"), F.col("is_heavy").alias("heavy_parent"))
    linked = cut_lineage(spark, nodes.join(parents, "parent", "left").select(
        "*", F.when(F.col("depth") > 0, F.coalesce("shared_parent", "conv_id")).alias("parent_conv_id")), "linked_nodes")

    # Nodes of a single conversation are chains without savings.
    single = linked.filter("n_convs = 1 AND depth > 0").select(
        "node", "conv_id", "depth", "parent_conv_id", "n_convs", F.when(F.col("ends"), 0).otherwise(1).alias("n_children"),
        F.lit(1).alias("n_leaves"), F.lit(0).alias("saved_tokens"), "parent", F.col("shared_parent").isNotNull().alias("is_top"))
    inner = linked.filter("n_convs > 1 OR depth = 0").withColumn("saved", (F.col("n_convs") - 1) * F.col("n_bytes"))

    # A shard is a subtree below the heavy nodes, named by its top, which all its conversations pass.
    light = inner.filter("NOT is_heavy").withColumn("is_top", F.col("heavy_parent"))
    tops = steps.join(light.filter("is_top").select("node"), "node", "left_semi").select("conv_id", F.col("node").alias("shard"))
    shards = with_passed(light, single).join(tops, "conv_id").repartition("shard")
    within = cut_lineage(spark, pass_totals(shards, most_held), "shard_totals")

    # Few nodes are heavy: at most 1 / shard_share on each level.
    heavy = inner.filter("is_heavy").withColumn("is_top", F.col("depth") == 0)
    above = pass_totals(with_passed(heavy, single.union(within)).repartition(1), most_held)
    ended = steps.filter("ends").select("node", "conv_id").union(
        ids.join(steps.select("conv_id"), "conv_id", "left_anti").select(F.lit(ROOT), "conv_id"))
    return single.union(within).union(above).join(end_hashes(ended), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", *[c.split()[0] for c in TOTALS.split(", ")],
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """The prefix trie of a table of turns (``conv_id, turn, role, text``)."""
    return prefix_trie(turn_digests(conversations), conversations)
