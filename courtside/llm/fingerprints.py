"""Document fingerprints from closed syncmers over words.

A text is read as a sequence of short pieces (words; long runs without white
space in parts).  Of its runs of five pieces, those are chosen whose smallest
inner hash lies at an edge.  Whether a run is chosen depends on nothing outside
it, so texts that share a passage share the anchors in it, wherever it stands,
and the anchors' places tell where.  A fingerprint keeps the smallest anchor
hashes; two fingerprints estimate how much of their anchors the texts share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.session import cut_lineage

PIECE = r"[^\x20\x09-\x0D]{1,12}"
RUN = 5
KEPT = 64


def with_anchors(texts: DataFrame, text_col: str, name: str) -> DataFrame:
    """Add ``name``: all anchors of the whole text in order, each a long of hash (upper half) and place (lower half).

    A text of fewer than five pieces has one anchor, an empty or null text none.
    """
    words = F.regexp_extract_all(F.coalesce(F.col(text_col), F.lit("")), F.lit(PIECE), F.lit(0))
    texts = texts.withColumn("_words", F.transform(words, lambda w: F.hash(w)))
    after = F.slice("_words", 2, F.greatest(F.size("_words"), F.lit(1)))
    texts = texts.withColumn("_pairs", F.zip_with("_words", after, lambda a, b: F.hash(a, b)))

    def pair(i: Column, k: int) -> Column:
        return F.get("_pairs", i + k)

    def anchor(first: Column, i: Column) -> Column:
        closed = F.least(first, pair(i, 3)) <= F.least(pair(i, 1), pair(i, 2))
        whole = F.shiftleft(F.hash(first, pair(i, 2), pair(i, 3)).cast("long"), 32).bitwiseOR(i.cast("long"))
        return F.when(closed & (i <= F.size("_words") - RUN), whole)

    few = F.when(F.size("_words") > 0, F.array(F.shiftleft(F.hash("_words").cast("long"), 32))).otherwise(F.array().cast("array<long>"))
    chosen = F.filter(F.transform("_pairs", anchor), lambda a: a.isNotNull())
    return texts.withColumn(name, F.when(F.size("_words") < RUN, few).otherwise(chosen)).drop("_words", "_pairs")


def with_fingerprint(texts: DataFrame, text_col: str, name: str) -> DataFrame:
    """Add ``name``: the ``KEPT`` smallest distinct anchor hashes of the whole text, sorted.  Equal texts have equal ones."""
    hashes = F.transform("_anchors", lambda a: F.shiftright(a, 32).cast("int"))
    return (with_anchors(texts, text_col, "_anchors")
            .withColumn(name, F.slice(F.sort_array(F.array_distinct(hashes)), 1, KEPT)).drop("_anchors"))


def likeness(a: str | Column, b: str | Column) -> Column:
    """Estimated share of common anchors, from 0 to 1; two empty texts are alike."""
    smallest = F.slice(F.sort_array(F.array_union(a, b)), 1, KEPT)
    shared = F.array_intersect(smallest, F.array_intersect(a, b))
    return F.coalesce(F.try_divide(F.size(shared), F.size(smallest)), F.lit(1.0))


def printed(fingerprint: str) -> Column:
    """A fingerprint as text: its hashes in hex."""
    return F.array_join(F.transform(fingerprint, lambda h: F.lpad(F.hex(h.cast("long").bitwiseAND(F.lit(2**32 - 1))), 8, "0")), "")


def shared_passages(pairs: DataFrame, texts: DataFrame, least: int = 2) -> DataFrame:
    """Where the texts of each pair (a, b) agree: a, b, a_from, a_to, b_from, b_to and n_anchors.

    ``texts`` has doc_id and text.  Anchors are matched by hash and grouped by how
    far apart they lie in the two texts, so a passage that moved is found where
    it went.  Places count pieces (words, long ones in parts) from 0, ends
    included.  Of an anchor that a text repeats, the first place counts.  Matches of fewer
    than ``least`` anchors are left out; null and empty texts share nothing.
    """
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    anchors = with_anchors(texts.join(ids, "doc_id", "left_semi"), "text", "_anchors").select("doc_id", F.explode("_anchors").alias("_anchor"))
    places = cut_lineage(anchors.groupBy("doc_id", F.shiftright("_anchor", 32).alias("hash")).agg(
        F.min(F.col("_anchor").bitwiseAND(F.lit(2**32 - 1))).alias("at")))
    a, b = (places.select(F.col("doc_id").alias(n), "hash", F.col("at").alias(f"{n}_at")) for n in "ab")
    met = pairs.select("a", "b").distinct().join(a, "a").join(b, ["b", "hash"])
    return (met.groupBy("a", "b", (F.col("b_at") - F.col("a_at")).alias("_moved"))
            .agg(*(f(f"{n}_at").alias(f"{n}_{end}") for n in "ab" for end, f in (("from", F.min), ("to", F.max))), F.count("*").alias("n_anchors"))
            .where(F.col("n_anchors") >= least)
            .select("a", "b", "a_from", (F.col("a_to") + RUN - 1).alias("a_to"), "b_from", (F.col("b_to") + RUN - 1).alias("b_to"), "n_anchors"))


def compare_versions(rows: DataFrame) -> DataFrame:
    """Compare each text with its edited version and with the text of another document.

    ``rows`` has doc_id, text, edited and next_id.  Null texts count as empty,
    and every row gives one, also repeated ones and those without an id.  Without
    a document of the id ``next_id``, ``near_next`` is null; of several one counts.
    """
    both = with_fingerprint(with_fingerprint(rows, "text", "_own"), "edited", "_edited")
    marked = cut_lineage(both.select(
        "doc_id", "next_id", F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
        F.sha2(F.coalesce("edited", F.lit("")).cast("binary"), 256).alias("edited_sha256"), "_own", "_edited"))
    other = marked.select(F.col("doc_id").alias("next_id"), F.col("_own").alias("_next")).dropDuplicates(["next_id"])
    return marked.join(other, "next_id", "left").select(
        "doc_id", "n_chars", "edited_sha256", printed("_own").alias("fingerprint"), printed("_edited").alias("edited_fingerprint"),
        likeness("_own", "_edited").alias("near_edited"), F.when(F.col("_next").isNotNull(), likeness("_own", "_next")).alias("near_next"))
