"""Spelling variants, conversation tries and near vectors against brute force, on made-up rows."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from courtside.llm import prefix_trie, spelling, vectors


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    at = next((i for i, x in enumerate(a) if x != b[i]), len(a))
    return a != b and a[at + (len(a) == len(b)):] == b[at + 1:]


def test_spelling_variants_against_all_pairs(spark):
    r = random.Random(3)
    counts = {"".join(r.choice("abcé") for _ in range(r.randint(5, 8))): r.choice((1, 3, 3, 4, 8, 20)) for _ in range(700)}
    texts = [" ".join([w] * n) for w, n in counts.items()] + [None, "", "abcd abcd abcd", "1 2, -"]
    got = {x.word: x for x in spelling.spelling_variants(spark.createDataFrame([(t, 1) for t in texts], "text string, n int")).collect()}
    words = {w: n for w, n in counts.items() if n >= 3}
    assert got.keys() == words.keys()
    for w, n in words.items():
        near = [x for x in words if one_edit(w, x)]
        form = min(near, key=lambda x: (-words[x], x), default=None)
        form = form if form and words[form] >= 2 * n else None
        root = w
        while got[root].form:
            root = got[root].form
        assert (got[w].n, got[w].n_near, got[w].form, got[w].form_n, got[w].root) == (n, len(near), form, words.get(form), root)


def test_only_ascii_capitals_are_lowered_and_groups_stay_whole(spark, monkeypatch):
    monkeypatch.setattr(spelling, "LIST_WORDS", 2)
    docs = spark.createDataFrame([("Été-là ÉCRIRE Écrire écrire écrire",)] * 3, "text string")
    assert {(x.word, x.n, x.n_near) for x in spelling.spelling_variants(docs).collect()} == {("Écrire", 6, 1), ("écrire", 6, 1)}


def test_no_texts_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([(None,)], "text string")).isEmpty()


def trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """Every node of the conversations, one by one."""
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    leaves, saved, children = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        children[node[:-1]] += bool(node)
    for node, own in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(own) - 1) * len(node[-1][1].encode()) if node else 0
    digest = {n: hashlib.sha256(",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(n)).encode()).hexdigest() for n, m in members.items()}
    return {(min(m), len(n), min(members[n[:-1]]) if n else None, len(m), children[n], leaves[n], saved[n], digest[n]) for n, m in members.items()}


def test_conversation_trie_node_by_node(spark):
    """Made-up turns: shared beginnings, conversations longer than several bands, one without turns, nulls and repeated turns."""
    r = random.Random(8)
    talks: dict[int, list[tuple[str, str]]] = {0: [("user", "hé")] * 3}
    for c in range(1, 40):
        shared = talks[r.randrange(c)]
        talks[c] = shared[:r.randint(0, len(shared))] + [(r.choice(("user", "")), r.choice(("", "ja", "né"))) for _ in range(r.choice((0, 1, 5, 90)))]
    talks[40] = []
    rows = [(c, i, role or None, text or None, "x") for c, turns in talks.items() for i, (role, text) in enumerate(turns)] + [(c, None, None, None, "x") for c, t in talks.items() if not t]
    r.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth string")
    got = prefix_trie.described_trie(turns).select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256").collect()
    assert len(got) == len({*map(tuple, got)}) and {*map(tuple, got)} == trie(talks)


def test_trie_of_no_rows(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).isEmpty()


@pytest.mark.parametrize("dims", [3, 64])
def test_near_vectors_against_all_pairs(spark, dims):
    """Made-up vectors: tight and loose groups, equal ones, and rows that can't be compared."""
    r = np.random.default_rng(5)
    hubs = r.standard_normal((12, dims))
    rows = np.concatenate([h + r.standard_normal((30, dims)) * np.linalg.norm(h) / np.sqrt(dims) * s for h, s in zip(hubs, [0.02, 0.1, 0.25, 0.35] * 3, strict=True)])
    rows = np.concatenate([rows, rows[:5], rows[:1] * 3])
    odd = [None, [0.0] * dims, [float("nan")] * dims, [None, *[1.0] * (dims - 1)], [float("inf"), *[1.0] * (dims - 1)], []]
    table = [(i, v) for i, v in enumerate([*rows.tolist(), *odd])]
    got = {x.vec_id: (x.n_links, x.component_id) for x in vectors.near_vectors(spark.createDataFrame(table, "vec_id long, embedding array<double>")).collect()}
    unit = rows / np.linalg.norm(rows, axis=1)[:, None]
    linked = unit @ unit.T >= 0.9
    component = np.arange(len(rows))
    while (lower := np.where(linked, component, len(rows)).min(axis=1)).tolist() != component.tolist():
        component = lower
    want = {i: (int(linked[i].sum()) - 1, int(component[i])) for i in range(len(rows))} | {i: (0, i) for i in range(len(rows), len(table))}
    assert got == want


def test_no_vectors(spark):
    assert vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).isEmpty()
