"""Corpus operators on small made-up texts: odd rows, worked cases and brute-force comparisons."""

import hashlib
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from courtside.llm import exact, fingerprints, licences, mixing, near, packing, quality, repeats, shards, tokens, toxicity
from courtside.llm.components import connected_components

SCHEMA = "doc_id long, text string, source string, size string"
WORDS = [f"w{i}" for i in range(400)]


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up rows: copies, near copies, a null, an empty and a very long text, a repeated row, a clashing column name."""
    long = prose(1, 300)
    rows = [(1, long, "a", "x"), (2, long, "b", "x"), (3, long.replace("w7 ", "w8 "), "a", None), (4, None, None, None), (5, "", "a", "x"),
            (6, "one", "b", "x"), (7, prose(2, 30_000), "c", "x"), (8, prose(3, 200) + " " + long[:600], "a", "x"), (9, "one", "b", "x")]
    return spark.createDataFrame(rows, SCHEMA)


def test_exact_copies(spark, docs):
    got = {r.doc_id: r for r in exact.mark_copies(docs).collect()}
    assert {k: (r.keep_id, r.group_size, r.kept) for k, r in got.items()} == {
        1: (2, 2, False), 2: (2, 2, True), 3: (3, 1, True), 4: (5, 2, False), 5: (5, 2, True), 6: (9, 2, False), 7: (7, 1, True), 8: (8, 1, True), 9: (9, 2, True)}
    assert got[4].text_sha256 == hashlib.sha256(b"").hexdigest() and got[1]["size"] == "x"
    twice = exact.mark_copies(docs.where("doc_id = 1").union(docs.where("doc_id = 1")))
    assert sorted(r.kept for r in twice.collect()) == [False, True]


def test_components(spark):
    links = spark.createDataFrame([(1, 2), (3, 2), (4, 3), (9, 8), (7, 9), (5, 5)], "a long, b long")
    assert {tuple(r) for r in connected_components(links).collect()} == {(2, 1), (3, 1), (4, 1), (8, 7), (9, 7)}


def test_near_groups(docs):
    got = {r.doc_id: (r.component_id, r.kept) for r in near.near_duplicates(docs).collect()}
    assert got == {1: (1, True), 2: (1, False), 3: (1, False), 4: (4, True), 5: (5, True), 6: (6, True), 7: (7, True), 8: (8, True), 9: (6, False)}


def test_near_groups_of_a_much_edited_text_against_all_pairs(spark):
    """Made-up copies of one text with one to five words changed, many just below the threshold."""
    r, words = random.Random(4), prose(11, 140).split()
    texts = {}
    for i in range(150):
        copy = list(texts[r.randrange(i)].split() if i and r.random() < 0.3 else words)
        for _ in range(r.randint(1, 5)):
            copy[r.randrange(len(copy))] = r.choice(WORDS)
        texts[i] = " ".join(copy)
    sets = {i: {tuple(t.split()[k:k + 5]) for k in range(136)} for i, t in texts.items()}
    component = {i: i for i in texts}
    for a in texts:
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = sorted((component[a], component[b]), reverse=True)
                component = {i: new if c == old else c for i, c in component.items()}
    got = near.near_duplicates(spark.createDataFrame([*texts.items()], "doc_id long, text string"))
    assert len(set(component.values())) > 20
    assert {x.doc_id: x.component_id for x in got.collect()} == component


def test_pipeline_drops_copies_from_four_fifths_on(spark):
    """Made-up texts of 50 shingles; one other word leaves 45 of 55 in common, two leave 40 of 60."""
    words = [f"v{i}" for i in range(54)]
    texts = [words, [*words[:20], "other", *words[21:]], [*words[:10], "one", *words[11:40], "two", *words[41:]]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.dissimilar_documents(spark, docs, "").collect()} == {0, 2}


def test_near_groups_take_long_texts_in_small_batches(spark, docs, monkeypatch):
    def sizes(batches):
        yield from (pa.RecordBatch.from_arrays([pa.array([b.nbytes])], ["size"]) for b in batches)

    long, most, write = spark.range(3000, numPartitions=1).select(F.repeat(F.lit("x"), F.lit(10_000))), [], near.cut_lineage

    def written(df):
        most.append(long.mapInArrow(sizes, "size long").agg(F.max("size")).first()[0])
        return write(df)

    monkeypatch.setattr(near, "cut_lineage", written)
    before = dict(spark.conf.getAll)
    near.near_duplicates(docs)
    assert most and max(most) < 6_000_000 and dict(spark.conf.getAll) == before


def test_near_groups_of_no_rows(docs):
    assert near.near_duplicates(docs.where("false")).count() == 0


def test_suffix_order():
    r = random.Random(5)
    for _ in range(100):
        shared = bytes(r.choice(b"ab") for _ in range(60))
        texts = [r.choice((b"", shared)) + bytes(r.choice(b"ab") for _ in range(r.choice((0, 3, 70)))) for _ in range(r.randint(1, 12))]
        assert [texts[i] for i in repeats.deep_shallow_order(texts)] == sorted(texts)


@pytest.mark.parametrize("together", [repeats.TOGETHER, 2])
def test_repeated_strings_against_every_window(spark, docs, together):
    """Also made-up texts around one passage, some with the words next to it in common; with ``together`` 2 their windows are counted, not sorted."""
    length, passage, near_it = 400, prose(20, 150), prose(21, 90)
    around = [(100 + i, f"{prose(30 + i, 90)} {near_it[-i % 7 * 60:]} {passage} {near_it[:i % 5 * 70]} {prose(60 + i, 90)}") for i in range(25)]
    around += [(200, ("ab" * 300) + "é" * 300), (201, "x" + "ab" * 250)]
    every = docs.select("doc_id", "text").union(spark.createDataFrame(around, "doc_id long, text string"))
    texts = {r.doc_id: (r.text or "").encode() for r in every.collect()}
    seen: dict[bytes, int] = {}
    for t in texts.values():
        for p in range(len(t) - length + 1):
            seen[t[p:p + length]] = seen.get(t[p:p + length], 0) + 1
    got = repeats.without_repeats(every, length, together=together).collect()
    assert len(got) == len(texts)
    for r in got:
        t = texts[r.doc_id]
        gone = np.zeros(len(t), bool)
        for p in range(len(t) - length + 1):
            if seen[t[p:p + length]] > 1:
                gone[p:p + length] = True
        assert r.kept == np.frombuffer(t, np.uint8)[~gone].tobytes() and r.n_removed == gone.sum()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_column_encoding_equals_the_tokenizer(name):
    odd = ["", None, " ", "a  b", "a\nb", "x \n y", "a\x00b c", "don't 's", "x　 y", "<|endoftext|> hi", "\x1c a", "日本語 テスト", "á ́b", "end. (x),y!"]
    encoder = tokens.ColumnEncoder(tokens.default_tokenizer(name))
    ids, offsets = encoder.encode(pa.array(odd), 7)
    for text, a, b in zip(odd, offsets[:-1], offsets[1:], strict=True):
        assert ids[a:b].tolist() == [*encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, 7]


def test_shards_round_trip(spark, docs, tmp_path):
    shards.write_shards(docs, str(tmp_path / "shards"), tokens.default_tokenizer("byte_bpe_50k.json"))
    rows = shards.read_shards(spark, str(tmp_path / "shards")).orderBy("file", "row").collect()
    encoder = tokens.ColumnEncoder(tokens.default_tokenizer("byte_bpe_50k.json"))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    assert [r.doc_id for r in rows] == sorted(texts)
    assert all(encoder.tokenizer.decode(r.ids[:-1]) == texts[r.doc_id] and len(r.ids) == r.n_tokens for r in rows)


def test_packing_places_every_id_once(docs):
    pieces = packing.pack(docs, tokens.default_tokenizer("word_bpe_49k.json"), length=256, windows=4).collect()
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p.doc_id, []).append((p.start, len(p.ids) // 4, p.doc_tokens))
        by_sequence.setdefault(p.sequence_id, []).append((p.offset, len(p.ids) // 4))
    assert len(by_doc) == docs.count()
    for parts in by_doc.values():
        at = 0
        for start, length, _ in sorted(parts):
            assert start == at
            at += length
        assert at == parts[0][2]
    ends = [sum(n for _, n in parts) for parts in by_sequence.values()]
    assert max(ends) <= 256 and sum(e < 256 for e in ends) <= 1


def test_targets_are_shared_out_again(spark):
    sources = spark.createDataFrame([("a", 10, 5.0), ("b", 100, 2.0), ("c", 100, 1.0)], "source string, source_size long, weight double")
    got = {r.source: r.target for r in mixing.capped_targets(sources, 210.0, 3).collect()}
    assert got == pytest.approx({"a": 30.0, "b": 120.0, "c": 60.0})


def test_mixture_comes_near_its_targets(spark):
    docs = spark.createDataFrame([(i, prose(i, 1 + i % 50), "ab"[i % 3 == 0]) for i in range(600)] + [(600, None, None)], "doc_id long, text string, source string")
    got = mixing.mix_sources(docs, mixing.weights_in_turn)
    sums = got.groupBy("source").agg(F.sum(F.col("size") * F.col("repeats")).alias("taken"), F.first("target").alias("target")).collect()
    assert all(abs(r.taken - r.target) <= 25 for r in sums) and got.agg(F.max("repeats")).first()[0] <= 3
    assert got.exceptAll(mixing.mix_sources(docs.repartition(7), mixing.weights_in_turn)).isEmpty()
    assert mixing.mix_sources(docs.limit(0), mixing.weights_in_turn).isEmpty()


def test_fingerprints(spark):
    text = prose(4, 400)
    rows = spark.createDataFrame([(1, text, "start " + text, 2), (2, prose(5, 400), None, 1), (3, None, "", 9)], "doc_id long, text string, edited string, next_id long")
    got = {r.doc_id: r for r in fingerprints.compare_versions(rows).collect()}
    assert got[1].near_edited > 0.95 and got[1].near_next < 0.05 and got[2].near_edited == 0
    assert got[3].near_edited == 1 and got[3].near_next is None and got[3].fingerprint == ""


def test_licence_notices(spark):
    rows = [(1, "Some words.\nLicensed under the Apache License, version 2.0\nMore."), (2, "We licensed a song under pressure."), (3, None)]
    got = {r.doc_id: [x.name for x in r.licences] for r in licences.with_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: ["Apache-2.0"], 2: [], 3: []}


def test_licences_by_full_text_header_and_wording():
    """Made-up documents that hold a licence's text, its file header or a notice in other words."""
    known = licences.Templates(licences.templates(), 0.8)
    header = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by "
              "the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    full = {name: text for name, text in licences.templates() if len(text) > 500}
    cases = [(f"{prose(6, 50)}\n{text}\n{prose(7, 50)}", name) for name, text in full.items()] + [
        (header.format("", 2), "GPL-2.0"), (header.format("", 3), "GPL-3.0"), (header.format("Lesser ", "2.1"), "LGPL-2.1"), (header.format("", 7), None),
        ("Licensed under the MIT License.", "MIT"), ("This project is licensed under the MIT License.", "MIT"), ("This work is licensed under CC BY 4.0.", "CC-BY-4.0"),
        ("This work is licensed under the GNU General Public License, version 2.", "GPL-2.0"), ("Released under the GPLv3.", "GPL-3.0"),
        ("Licensed under the Apache License, v. 2.0", "Apache-2.0"), ("Licensed under the Apache License, Version 1.1", None), ("# SPDX-License-Identifier: MPL-2.0", "MPL-2.0")]
    found = known.find(pa.array([text for text, _ in cases], pa.large_string()))
    assert {"MIT", "BSD-2-Clause", "BSD-3-Clause", "GPL-3.0"} <= set(full)
    assert [list(f) for f in found] == [[name] if name else [] for _, name in cases]


def test_toxicity_does_not_rest_on_groups(spark):
    """Made-up sentences whose labels unfairly go with one group's name."""
    rows = [(i, f"{prose(i, 6)} {'women' if i % 4 == 0 else 'men'} {'idiot' if i % 4 == 0 and i % 8 else ''}", int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scores = []
    for fairness in (0.0, 50.0):
        model = toxicity.train(docs.drop("toxic"), docs.select("doc_id", "toxic"), fairness=fairness)
        probe = spark.createDataFrame([("the women met",), ("the men met",), (None,)], "text string")
        scores.append([r.score for r in toxicity.with_toxicity(probe, model).collect()])
    assert scores[0][0] - scores[0][1] > 0.3 and abs(scores[1][0] - scores[1][1]) < 0.1


def test_quality_sample_leaves_junk(spark):
    """Made-up prose, and junk that repeats words."""
    rows = [(i, prose(i, 80) if i % 4 else " ".join([f"w{i}"] * 80)) for i in range(400)] + [(400, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(300)], "doc_id long, quality int")
    kept = {r.doc_id for r in quality.resample(docs, labels).where("sampled").collect()}
    assert len([i for i in range(400) if i % 4 and i in kept]) >= 290 and not any(i in kept for i in range(0, 400, 4))


def test_checksum_of_ids(spark):
    row = shards.with_crc32(spark.createDataFrame([(1, [1, 2])], "doc_id long, ids array<int>")).first()
    assert row.ids_crc32 == zlib.crc32(np.array([1, 2], "<u4").tobytes())


def test_every_labelled_document_counts_as_a_target(spark):
    # made-up texts, each of a word of its own
    docs = spark.createDataFrame([(i, f"word{i} " * 40) for i in range(60)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 30)) for i in range(60)], "doc_id long, quality int")
    ratios = {r.doc_id: r.log_ratio for r in quality.resample(docs, labels).collect()}
    assert min(ratios[i] for i in range(30)) > max(ratios[i] for i in range(30, 60))


def test_the_threshold_is_an_exact_place_among_all_draws(spark):
    draws = spark.createDataFrame([(float(i),) for i in range(1000)], "draw double").repartition(7)
    assert quality.lowest_held(draws, 0.995) == 4.0
    assert quality.lowest_held(draws.where("draw < 0"), 0.995) == float("-inf")


def test_target_texts_are_the_same_however_many(spark):
    docs = spark.createDataFrame([(i % 50, f"text {i}") for i in range(60)] + [(None, "no id"), (3, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in [*range(70), 5]] + [(None, 1), (4, None)], "doc_id long, quality int")
    want = sorted([(i % 50, f"text {i}") for i in range(60) if i % 2] + [(3, "")])
    for few in (0, 1000):
        found = quality.target_texts(docs, labels, "doc_id", "text", few).collect()
        assert sorted((r.doc_id, r.text or "") for r in found) == want
