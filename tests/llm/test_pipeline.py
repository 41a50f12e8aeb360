"""The corpus pipeline as a whole, and what its operators do with odd tables, on made-up documents."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from courtside.llm import exact, fingerprints, mixing, quality
from tests.llm.test_operators import prose


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made-up prose, junk, copies, near copies, empty texts and columns named like results."""
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, prose(i, 80) if i % 4 else " ".join([f"w{i}"] * 80), "ab"[i % 2]) for i in range(400)]
    rows += [(1000 + i, prose(i, 80), "a") for i in range(1, 40, 4)] + [(2000, prose(2, 80) + " end", "b"), (3000, None, "a"), (3001, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for name in ("kept", "repeats", "draw", "sampled", "size"):
        docs = docs.withColumn(name, F.lit(f"own {name}"))
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(300)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_pipeline_stage_by_stage(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    ids = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, tables)
        assert after.schema.names == docs.schema.names and after.where("kept <> 'own kept' or repeats <> 'own repeats' or draw <> 'own draw'").isEmpty(), name
        path = f"{tables}/{name}"
        after.write.parquet(path)
        docs = spark.read.parquet(path)
        ids.append({r.doc_id for r in docs.select("doc_id").collect()})
    good, distinct, apart, mixed = ids
    assert not any(i < 400 and i % 4 == 0 for i in good) and not good & {3000, 3001} and len([i for i in range(400) if i % 4 and i in good]) > 280
    assert distinct == good - {i for i in range(1, 40, 4) if 1000 + i in good} and len(apart & {2, 2000}) == 1 and apart < distinct and mixed <= apart
    packed = corpus_pipeline.run(spark, tables)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == mixed


def test_results_replace_columns_of_their_name(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for marked in (exact.mark_copies(docs), mixing.mix_sources(docs, mixing.weights_in_turn)):
        assert len(marked.columns) == len(set(marked.columns)) and marked.count() == docs.count()


def test_top_k_of_the_draws(spark, tables):
    docs, labels = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "labels"))
    got = quality.resample(docs.select("doc_id", "text"), labels, k=50).collect()
    assert len(got) == docs.count() and sum(r.sampled for r in got) == 50
    assert min(r.draw for r in got if r.sampled) >= max(r.draw for r in got if not r.sampled and r.text)


def test_shared_passages_say_where_texts_agree(spark):
    """A made-up passage of 60 words that moved."""
    passage = prose(50, 60)
    texts = spark.createDataFrame([(1, f"{prose(51, 30)} {passage}"), (2, f"{passage} {prose(52, 40)}"), (3, None)], "doc_id long, text string")
    pairs = spark.createDataFrame([(1, 2), (1, 3)], "a long, b long")
    (got,) = fingerprints.shared_passages(pairs, texts).collect()
    assert got.a_from - got.b_from == 30 == got.a_to - got.b_to and 0 <= got.b_from < 10 and 50 <= got.b_to < 60
