"""Corpus operators against plain Python versions, on made-up texts."""

import random
import zlib

import numpy as np
import pytest

from courtside.llm import exact, mixing, packing, shards, tokens, toxicity
from courtside.operators.logistic import UnfinishedFit


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Short texts that often repeat, some long ones, empty ones and nulls."""
    r = random.Random(12)
    made = {i * 3: " ".join(r.choice(["a", "B", "é", "  ", "日本", "don't"]) for _ in range(r.choice((0, 1, 2, 3, 900)))) for i in range(200)}
    return made | {1: None, 2: "", 4: None}


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([*texts.items()], "doc_id long, text string").repartition(5)


def test_exact_copies_equal_grouping_by_text(docs, texts):
    groups: dict[str, list[int]] = {}
    for i, t in texts.items():
        groups.setdefault(t or "", []).append(i)
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact.mark_copies(docs).collect()}
    assert got == {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}


def test_token_index_equals_encoding_in_order(spark, docs, texts, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    tokenizer, at, want = tokens.ColumnEncoder(tokens.default_tokenizer("byte_bpe_50k.json")).tokenizer, 0, {}
    for i, t in sorted(texts.items()):
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0]
        want[i] = (at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in shards.token_index(spark, str(tmp_path)).collect()} == want


def test_packed_pieces_join_to_the_encoded_text(docs, texts):
    tokenizer = tokens.ColumnEncoder(tokens.default_tokenizer("word_bpe_49k.json")).tokenizer
    pieces: dict[int, list] = {}
    for p in packing.pack(docs, tokens.default_tokenizer("word_bpe_49k.json"), length=128, windows=4).collect():
        pieces.setdefault(p.doc_id, []).append((p.start, bytes(p.ids)))
    for i, t in texts.items():
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]
        assert b"".join(b for _, b in sorted(pieces[i])) == np.array(ids, "<u4").tobytes()


def test_targets_equal_filling_step_by_step(spark):
    r = random.Random(3)
    for _ in range(4):
        sources = [(f"s{i}", r.randint(0, 1000), float(r.choice((1, 2, 5)))) for i in range(9)]
        total = float(sum(s for _, s, _ in sources))
        full: set[str] = set()
        while True:
            left = total - sum(3 * s for n, s, _ in sources if n in full)
            weight = sum(w for n, _, w in sources if n not in full)
            over = {n for n, s, w in sources if n not in full and left * w / weight > 3 * s}
            if not over:
                break
            full |= over
        want = {n: 3 * s if n in full else left * w / weight for n, s, w in sources}
        got = mixing.capped_targets(spark.createDataFrame(sources, "source string, source_size long, weight double"), total, 3)
        assert {x.source: x.target for x in got.collect()} == pytest.approx(want)


def test_toxicity_fit_ends_where_the_gradient_is_zero():
    r = np.random.default_rng(2)
    x, times = (r.random((80, 5)) < 0.4).astype(float), r.integers(1, 4, 80).astype(float)
    y = (r.random(80) < 0.2 + 0.6 * x[:, 0]).astype(float)
    differences = np.array([[1.0, -1, 0, 0, 0], [0, 1, -1, 0, 0]])

    def loss(w):
        z = x @ w[:-1] + w[-1]
        return (times * (np.logaddexp(0, z) - y * z)).sum() / times.sum() + 0.1 * w @ w / times.sum() + 2 * ((differences @ w[:-1]) ** 2).mean()

    w = toxicity.fit(x, y, times, differences, 2.0)
    assert all(loss(w) <= loss(w + step) for step in 1e-3 * r.standard_normal((200, 6)))
    with pytest.raises(UnfinishedFit):
        toxicity.fit(x, y, times, differences, 2.0, steps=2)
