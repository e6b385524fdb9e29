"""The trie of conversations by shared beginnings: which turns many conversations have in common.

A node stands for a distinct sequence of first turns. Every turn becomes an id of
fixed width (a digest of role and text, and the text's length in bytes, big-endian), and a
conversation the string of its ids. The strings are range-partitioned and sorted,
so each stretch of them (a block) holds whole subtrees but for the nodes on its
borders. A task builds an adaptive radix tree of a block and reads the trie off it;
only depths that are whole turns are nodes. The few nodes that reach into
neighbouring blocks are merged in order by one task, which holds one path of
the trie at a time. So a beginning or a whole conversation that a third of all
conversations share is spread over many blocks.

Defined cases: a null role or text counts as empty; null turns come first, and rows
of one turn are taken by their ids; repeated rows are turns of their own;
conversations without an id are left out, and so are further columns. Without any
conversation there is no node. A conversation's ids, 20 bytes a turn, have to fit into a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimflow.llm.radix_tree import Node, first_difference, insert, nodes_towards
from dimflow.llm.row_batches import arrow_schema, batches_of, rows_of
from dimflow.plans.runtime import reliable_checkpoint

WIDTH = 20  # bytes of a turn's id
BLOCK_BYTES = 16 << 20  # ids and rows of conversations in one tree

NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, ends_sha256 string")
# Nodes on borders of blocks: where they belong, their text's bytes, and the conversations that end there.
_PART = f"{NODE}, block long, ref long, parent_ref long, bytes long, ends string"


def turn_id(role: str, text: str) -> Column:
    """Digest of role and text, then the text's bytes in UTF-8."""
    r, t = (F.coalesce(F.col(c), F.lit("")) for c in (role, text))
    return F.unhex(F.concat(F.md5(F.concat(F.length(r).cast("string"), F.lit(":"), r, t)), F.lpad(F.hex(F.octet_length(t)), 8, "0")))


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def run() -> Iterator[tuple]:
        conv, ids = None, []
        for conv_id, turn in rows_of(batches):
            if conv_id != conv:
                if conv is not None:
                    yield conv, b"".join(ids)
                conv, ids = conv_id, []
            if turn is not None:
                ids.append(turn)
        if conv is not None:
            yield conv, b"".join(ids)
    return batches_of(run(), arrow_schema("conv_id long, path binary"))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[tuple[bytes, list[int]]]]]:
    """Blocks of a partition: their number, and each path with its conversations in ascending order."""
    held: list[tuple[bytes, list[int]]] = []
    size, number = 0, None
    for part, path, conv_id in rows_of(batches):
        number = part << 32 if number is None else number
        if size > BLOCK_BYTES:
            yield number, held
            held, size, number = [], 0, number + 1
        if held and held[-1][0] == path:
            held[-1][1].append(conv_id)
        else:
            held.append((path, [conv_id]))
        size += 50 + len(path)
    if held:
        yield number, held


def _block_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return batches_of(((number, held[0][0], held[-1][0]) for number, held in _blocks(batches)), arrow_schema("block long, first binary, last binary"))


def _shared_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per block, how many first turns its ends share with the blocks beside it; -1 without such a block."""
    def run() -> Iterator[tuple]:
        before = None
        for block, first, last in rows_of(batches):
            left = -1
            if before:
                left = first_difference(before[1], first, 0, len(before[1])) // WIDTH
                yield before[0], before[2], left
            before = block, last, left
        if before:
            yield before[0], before[2], -1
    return batches_of(run(), arrow_schema("block long, left long, right long"))


def block_nodes(number: int, held: list[tuple[bytes, list[int]]], left: int, right: int) -> Iterator[tuple]:
    """The trie nodes of a block, as ``_PART`` rows.

    Nodes within the first ``left`` turns of the first path, or the first ``right``
    turns of the last one, reach into other blocks. They have a ``ref`` (even on
    the left), and their sums leave out nodes of that kind.
    """
    root = Node(b"", 0)
    for path, convs in held:
        insert(root, path, convs)
    on_left, on_right = nodes_towards(root, held[0][0]), nodes_towards(root, held[-1][0])
    order, parents, at = [root], [-1], 0
    while at < len(order):
        for child in order[at].children():
            order.append(child)
            parents.append(at)
        at += 1
    count, least = [0] * len(order), [1 << 63] * len(order)
    kids, leaves, saved = [0] * len(order), [0] * len(order), [0] * len(order)
    below: list[list[tuple]] = [[] for _ in order]

    def top(i: int) -> int:
        return order[parents[i]].end // WIDTH + 1 if i else 0

    def ref_of(i: int, depth: int) -> int | None:
        if depth <= left and id(order[i]) in on_left:
            return 2 * depth
        return 2 * depth + 1 if depth <= right and id(order[i]) in on_right else None

    for i in range(len(order) - 1, -1, -1):
        node = order[i]
        if node.value:
            count[i] += len(node.value)
            least[i] = min(least[i], node.value[0])
        for depth in range(node.end // WIDTH, top(i) - 1, -1):
            size = int.from_bytes(node.key[depth * WIDTH - 4:depth * WIDTH], "big") if depth else 0
            ref = ref_of(i, depth)
            if ref is None:
                leaves[i] = leaves[i] or 1
                saved[i] += (count[i] - 1) * size
            ends = ",".join(map(str, node.value)) if node.value and depth * WIDTH == node.end else ""
            below[i].append((depth, ref, kids[i], leaves[i], saved[i], size, ends))
            kids[i], leaves[i], saved[i] = (1, leaves[i], saved[i]) if ref is None else (0, 0, 0)
        if i:
            p = parents[i]
            count[p], least[p] = count[p] + count[i], min(least[p], least[i])
            kids[p], leaves[p], saved[p] = kids[p] + kids[i], leaves[p] + leaves[i], saved[p] + saved[i]
    for i, made in enumerate(below):
        for depth, ref, n_kids, n_leaves, n_saved, size, ends in made:
            # The node above is on the same stretch of bytes, or on the nearest one upwards that holds a whole turn.
            above = i
            while depth and above and depth == top(above):
                above = parents[above]
            parent_ref = ref_of(above, depth - 1) if depth else None
            known = depth and parent_ref is None
            yield (least[i], depth, least[above] if known else None, count[i], n_kids, n_leaves, n_saved,
                   hashlib.sha256(ends.encode()).hexdigest() if ref is None else None,
                   number, ref, parent_ref, size, ends if ref is not None else None)


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole nodes from their parts in several blocks, and, per part, a row that names its node's conversation.

    Parts come by block, those on the left first, and by depth. One path of nodes is open at a time.
    """
    def close(path: list[dict]) -> Iterator[tuple]:
        node = path.pop()
        conv, saved = node["conv"], node["saved"] + (node["n"] - 1) * node["bytes"]
        leaves = node["leaves"] or 1
        own = [conv, len(path), None, node["n"], node["kids"], leaves, saved, node["sha"].hexdigest(), None, None]
        for child in node["closed"]:
            child[2] = conv
            yield tuple(child)
        for block, ref in node["parts"]:
            yield (conv, *[None] * 7, block, ref)
        if path:
            above = path[-1]
            above["kids"] += 1
            above["leaves"] += leaves
            above["saved"] += saved
            above["closed"].append(own)
        else:
            yield tuple(own)

    def run() -> Iterator[tuple]:
        path: list[dict] = []
        for conv, depth, _, n, kids, leaves, saved, _, block, ref, _, size, ends in rows_of(batches):
            if ref % 2:  # a node that begins in this block
                while len(path) > depth:
                    yield from close(path)
                path.append({"conv": conv, "n": 0, "kids": 0, "leaves": 0, "saved": 0, "bytes": size,
                             "sha": hashlib.sha256(), "ended": False, "closed": [], "parts": []})
            node = path[depth]
            node["conv"] = min(node["conv"], conv)
            for key, value in (("n", n), ("kids", kids), ("leaves", leaves), ("saved", saved)):
                node[key] += value
            node["parts"].append((block, ref))
            if ends:
                node["sha"].update((b"," if node["ended"] else b"") + ends.encode())
                node["ended"] = True
        while path:
            yield from close(path)
    return batches_of(run(), arrow_schema(f"{NODE}, block long, ref long"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, conv_id: str = "conv_id", turn: str = "turn",
                      role: str = "role", text: str = "text") -> DataFrame:
    """One row per node; ``(conv_id, depth)`` names it.

    ``conv_id`` is the smallest conversation that begins with the node's ``depth``
    turns, and ``parent_conv_id`` that of the node above. ``n_leaves`` counts
    childless nodes in the subtree; ``saved_tokens`` sums over it the bytes of
    text that conversations share with another one; ``ends_sha256`` digests the
    ids of the conversations that end here. ``conversations`` (one column of
    ids) adds conversations that may have no turn.
    """
    ids = turns.select(F.col(conv_id).cast("long").alias("conv_id"), F.col(turn).alias("turn"), turn_id(role, text).alias("id"))
    if conversations is not None:
        more = conversations.toDF("conv_id").select(F.col("conv_id").cast("long"))
        ids = ids.unionByName(more, allowMissingColumns=True)
    paths = (ids.where("conv_id is not null").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "id")
             .select("conv_id", "id").mapInArrow(_paths, "conv_id long, path binary"))
    # The stretches have to stay as they are from here on, so they are written.
    placed = reliable_checkpoint(
        paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
        .select(F.spark_partition_id().cast("long").alias("part"), "path", "conv_id"))
    ends = placed.mapInArrow(_block_ends, "block long, first binary, last binary")
    shared = (ends.repartition(1).sortWithinPartitions("block").mapInArrow(_shared_turns, "block long, left long, right long"))
    borders = {r.block: (r.left, r.right) for r in shared.collect()}  # three numbers per block

    def trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return batches_of((row for number, held in _blocks(batches) for row in block_nodes(number, held, *borders[number])), arrow_schema(_PART))

    nodes = placed.mapInArrow(trees, _PART)
    names = [x.split()[0] for x in NODE.split(", ")]
    if len(borders) < 2:
        return nodes.select(*names)
    nodes = reliable_checkpoint(nodes)
    parts = nodes.where("ref is not null").repartition(1).sortWithinPartitions("block", F.col("ref") % 2, "depth")
    merged = reliable_checkpoint(parts.mapInArrow(_merged, f"{NODE}, block long, ref long"))
    above = merged.where("block is not null").select("block", F.col("ref").alias("parent_ref"), F.col("conv_id").alias("above"))
    own = nodes.where("ref is null")
    under_borders = own.where("parent_ref is not null").join(above, ["block", "parent_ref"]).withColumn("parent_conv_id", F.col("above"))
    return (own.where("parent_ref is null").select(*names).unionByName(under_borders.select(*names))
            .unionByName(merged.where("block is null").select(*names)))
