"""The prefix trie against one built from whole sequences. All chat turns are made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest

from provenant.llm import prefix_trie


def expected(conversations):
    """Rows by (conv_id, depth), worked out from {conv_id: [(role, text)...]}."""
    members, ends = defaultdict(list), defaultdict(list)
    for i, said in conversations.items():
        said = tuple(said)
        ends[said].append(i)
        for d in range(len(said) + 1):
            members[said[:d]].append(i)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len((node[-1][1] if node else "").split())
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = own + sum(saved[c] for c in children[node])
    return {
        (min(ids), len(node)): (
            min(members[node[:-1]]) if node else None, len(ids), len(children[node]), leaves[node], saved[node],
            hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest(),
        )
        for node, ids in members.items()
    }


@pytest.mark.parametrize("tree_strings", [1, 7, 50_000])
def test_nodes(spark, tree_strings):
    draw = random.Random(tree_strings)
    said = [(draw.choice(["user", "assistant", ""]), " ".join(["word"] * draw.randint(0, 4)) + draw.choice(["", " x", "é", "\n"])) for _ in range(9)]
    conversations = {i * 37: [draw.choice(said[: draw.randint(1, 9)]) for _ in range(draw.randint(0, 6))] for i in range(300)}
    conversations |= {20_000 + i: said[:3] for i in range(400)} | {-5: said[:2] * 40, 99_999: []}
    # The first turn has no number.
    rows = [(i, k or None, role or None, text or None, 1) for i, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "x", 1)], "conv_id long, turn long, role string, text string, depth int")
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    found = prefix_trie.prefix_nodes(turns.repartition(5), ids, tree_strings).collect()
    want = expected(conversations)
    assert len(found) == len(want)
    assert {(r.conv_id, r.depth): tuple(r)[2:] for r in found} == want


def test_branches_of_every_number():
    """A node keeps its branches through all layouts."""
    draw = random.Random(2)
    strings = sorted({bytes([draw.randrange(256) for _ in range(2)]) + bytes(14) for _ in range(3000)})
    root = prefix_trie.Node(b"", 0, 0)
    for k, s in enumerate(strings):
        prefix_trie.insert(root, s, (1, k, ""))
    rows = [r for r in prefix_trie.rows_of(root, strings[0], strings[-1], 0)]
    assert len(rows) == len(strings) + 1
    assert root.place(strings[0][0]) >= 0 and len(root.branches) == 256


def test_no_conversation(spark):
    assert prefix_trie.prefix_nodes(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []
