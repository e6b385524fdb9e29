"""Tries against counting every beginning of every conversation; the radix tree against a dict. All turns are made up."""

from __future__ import annotations

import hashlib
import random

from dimflow.llm import prefix_trie as T
from dimflow.llm.radix_tree import Node, insert


def every_beginning(convs: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv, turns in sorted(convs.items()):
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    out = []
    for path, ids in members.items():
        below = [p for p in members if p[:len(path)] == path]
        childless = [p for p in below if not any(len(q) == len(p) + 1 and q[:-1] == p for q in below)]
        ends = ",".join(str(c) for c in ids if len(convs[c]) == len(path))
        out.append((ids[0], len(path), members[path[:-1]][0] if path else None, len(ids), sum(len(p) == len(path) + 1 for p in below),
                    len(childless), sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p),
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=lambda r: (r[1], r[0]))


def random_conversations(rng, n):
    hot = [("user", "Hi"), ("assistant", "")]
    return {rng.randrange(10**9) if rng.random() < 0.3 else i: (hot if rng.random() < 0.5 else []) + [
        (rng.choice(["user", "assistant"]), rng.choice(["a", "é", "made up " * 9])) for _ in range(rng.choice([0, 0, 1, 2, 5]))] for i in range(n)}


def test_tree_holds_all_keys_in_order():
    rng = random.Random(1)
    for letters, n in ((2, 50), (7, 200), (30, 400), (256, 3000)):
        keys = {bytes(rng.randrange(letters) for _ in range(rng.randrange(6))): i for i in range(n)}
        root = Node(b"", 0)
        for key, value in keys.items():
            insert(root, key, [value])
        found, todo = [], [root]
        while todo:
            node = todo.pop()
            if node.value:
                found.append((node.key[:node.end], node.value[0]))
            todo += reversed(list(node.children()))
            assert all(node.child(c.key[node.end]) is c for c in node.children())
        assert found == sorted(keys.items())


def test_blocks_merge_into_one_trie():
    rng = random.Random(2)
    for _ in range(60):
        convs = random_conversations(rng, rng.randrange(1, 25))
        def path(turns):
            return b"".join(hashlib.md5(f"{r}:{t}".encode()).digest()[:1] * 16 + len(t.encode()).to_bytes(4, "big") for r, t in turns)
        rows = sorted((path(turns), conv) for conv, turns in convs.items())
        blocks, at = [], 0
        while at < len(rows):
            size = rng.randrange(1, 6)
            held: list = []
            for p, conv in rows[at:at + size]:
                if held and held[-1][0] == p:
                    held[-1][1].append(conv)
                else:
                    held.append((p, [conv]))
            blocks.append(held)
            at += size
        ends = T.batches_of(((n, b[0][0], b[-1][0]) for n, b in enumerate(blocks)), T.arrow_schema("block long, first binary, last binary"))
        borders = {n: (left, right) for n, left, right in T.rows_of(T._shared_turns(ends))}
        nodes = [r for n, b in enumerate(blocks) for r in T.block_nodes(n, b, *borders[n])]
        parts = sorted((r for r in nodes if r[9] is not None), key=lambda r: (r[8], r[9] % 2, r[1]))
        merged = list(T.rows_of(T._merged(T.batches_of(iter(parts), T.arrow_schema(T._PART)))))
        above = {r[8:]: r[0] for r in merged if r[8] is not None}
        whole = [r[:8] for r in merged if r[8] is None]
        whole += [(*r[:2], above[r[8], r[10]] if r[10] is not None else r[2], *r[3:8]) for r in nodes if r[9] is None]
        assert sorted(whole, key=lambda r: (r[1], r[0])) == every_beginning(convs)


def test_trie_of_tables(spark):
    rng = random.Random(3)
    convs = random_conversations(rng, 300)
    rows = [(c, None if i == 0 else i, r, t or None, 1) for c, turns in convs.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 0, "user", "no id", 1)], "conv_id long, turn int, role string, text string, path int")
    ids = spark.createDataFrame([(c,) for c in convs], "id long")
    expected = every_beginning(convs)
    for coalesce in ("true", "false"):  # one block, then several
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
        try:
            got = T.conversation_trie(turns, ids).collect()
        finally:
            spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        assert sorted(map(tuple, got), key=lambda r: (r[1], r[0])) == expected
    assert T.conversation_trie(turns.limit(0)).count() == 0
