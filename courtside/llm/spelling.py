"""Groups spelling variants: words of a corpus that are one edit apart.

Two words one edit apart agree in their first half or in their last half, so
words meet in groups that share one of these.  Within a group the words are
sorted, and every word is compared with the sorted list as a whole: the rows of
the edit matrix belong to the list's shared prefixes and are computed once for
all words that begin alike, only the three cells around the diagonal are kept,
and a range of the list is left as soon as its shared prefix is more than one
edit away.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.words import slices
from courtside.session import cut_lineage

NO_WORD = r"[^A-Za-z\x{C0}-\x{FF}]+"
SLICE_BYTES = 4_000_000
#: Words of a sorted list that are compared with it at a time.
QUERIES = 20_000
#: Groups are collected up to this many words before they are compared.
LIST_WORDS = 100_000
FAR = 2


def word_counts(docs: DataFrame, text_col: str = "text", least_length: int = 5, least_count: int = 3) -> DataFrame:
    """(word, n): maximal runs of letters of all whole texts, with only A-Z lower-cased, and how often they occur.

    Null and empty texts have no words.  Words shorter than ``least_length`` code
    points or rarer than ``least_count`` are left out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in slices(batch.column(0), SLICE_BYTES):
                words = pc.split_pattern_regex(pc.ascii_lower(texts), NO_WORD).flatten()
                counts = words.filter(pc.greater_equal(pc.utf8_length(words), least_length)).value_counts()
                yield pa.RecordBatch.from_arrays([counts.field(0).cast(pa.string()), counts.field(1)], ["word", "n"])

    return docs.select(text_col).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def in_halves(words: DataFrame) -> DataFrame:
    """(half, shorter, rest, word, n): each word in every group in which it may meet a word one edit away.

    ``shorter`` is the length of the shorter word of a pair: a word's own, or one
    less.  The halves that a pair shares are cut by it.  ``rest`` is what follows
    the shared half, read towards the other end of the word.
    """
    size = F.length("word")

    def group(shorter: Column, front: bool) -> Column:
        cut = F.floor(shorter / 2).cast("int") if front else (shorter - F.floor(shorter / 2)).cast("int")
        word = F.col("word") if front else F.reverse("word")
        return F.struct(F.concat(F.lit("<" if front else ">"), F.substring(word, F.lit(1), cut)).alias("half"),
                        shorter.alias("shorter"), F.substring(word, cut + 1, size).alias("rest"))

    groups = F.array(*[group(size - less, front) for less in (0, 1) for front in (True, False)])
    return words.select(F.inline(groups), "word", "n")


def code_points(texts: pa.Array) -> np.ndarray:
    """One row per text, filled up with zeros."""
    sizes = pc.utf8_length(texts).to_numpy(zero_copy_only=False)
    out = np.zeros((len(texts), int(sizes.max(initial=0)) + 2), np.uint32)
    flat = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), "<u4")
    out[np.arange(out.shape[1]) < sizes[:, None]] = flat
    return out


def one_edit_apart(group: np.ndarray, rest: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (word, other) of places in a sorted list that are in one group and exactly one edit apart.

    ``group`` numbers the groups, ``rest`` has the words' code points and
    ``sizes`` their lengths; the list is sorted by group, then code points.
    """
    total, width = rest.shape
    # prefixes[d][i]: which of the list's distinct prefixes of d code points word i has; first[d] where each begins
    new = np.append(True, group[1:] != group[:-1])
    prefixes, first = [np.cumsum(new) - 1], [np.flatnonzero(new)]
    for d in range(width - 1):
        new = new | np.append(True, rest[1:, d] != rest[:-1, d])
        prefixes.append(np.cumsum(new) - 1)
        first.append(np.flatnonzero(new))
    for at in range(0, total, QUERIES):
        word = np.arange(at, min(at + QUERIES, total))
        node = prefixes[0][word]
        # cells of the matrix row of the empty prefix: one left of the diagonal, on it, one right of it
        left, middle, right = (np.full(len(word), v, np.int8) for v in (FAR, 0, 1))
        for d in range(width - 1):
            # every prefix goes on in the prefixes one code point longer
            begin = prefixes[d + 1][first[d][node]]
            count = np.append(first[d], total)[node + 1]
            count = prefixes[d + 1][count - 1] - begin + 1
            into = np.repeat(np.arange(len(node)), count)
            node = np.repeat(begin - np.cumsum(count) + count, count) + np.arange(len(into))
            word, left, middle, right = word[into], left[into], middle[into], right[into]
            letter = rest[first[d + 1][node], d]
            more = letter > 0
            word, node, letter, left, middle, right = (x[more] for x in (word, node, letter, left, middle, right))
            new_left = np.minimum(left + (rest[word, d - 1] != letter), middle + 1) if d else middle + 1
            new_middle = np.minimum(np.minimum(middle + (rest[word, d] != letter), right + 1), new_left + 1)
            right = np.minimum(right + (rest[word, d + 1] != letter), new_middle + 1)
            near = np.minimum(np.minimum(new_left, new_middle), right) < FAR
            word, node, left, middle, right = (x[near] for x in (word, node, new_left, new_middle, right))
            # the list's words that end with this prefix come first among those that have it
            other = first[d + 1][node]
            ended = sizes[other] == d + 1
            off = sizes[word] - (d + 1)
            distance = np.where(off == 0, middle, np.where(off == -1, left, np.where(off == 1, right, FAR)))
            found = ended & (distance == 1)
            yield word[found], other[found]
            if not len(word):
                break


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, n) for every ordered pair of ``words`` (word, n) one edit apart; n counts the second."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches):
            half, shorter, rest, word, n = rows.columns
            keys = pc.binary_join_element_wise(half.cast(pa.string()), shorter.cast(pa.string()), " ")
            group = keys.dictionary_encode().indices.to_numpy()
            sizes = pc.utf8_length(rest).to_numpy()
            length, least = pc.utf8_length(word).to_numpy(), shorter.to_numpy()
            front = pc.starts_with(half, "<").to_numpy(zero_copy_only=False)
            letters = code_points(word)
            for a, b in one_edit_apart(group, code_points(rest), sizes):
                # each pair counts in one group only: that of its shorter word, and the first half if it agrees
                keep = np.minimum(length[a], length[b]) == least[a]
                cut = least[a] // 2
                same = ((letters[a] == letters[b]) | (np.arange(letters.shape[1]) >= cut[:, None])).all(axis=1)
                keep &= front[a] | ~same
                a, b = pa.array(a[keep]), pa.array(b[keep])
                yield pa.RecordBatch.from_arrays([word.take(a), word.take(b), n.take(b)], ["word", "near", "n"])

    grouped = in_halves(words).repartition("half", "shorter").sortWithinPartitions("half", "shorter", "rest")
    return grouped.mapInArrow(search, "word string, near string, n long")


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rows (half, shorter, ...) in larger batches that never cut a group."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        held.append(batch)
        if sum(map(len, held)) < LIST_WORDS:
            continue
        rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
        last = pc.and_(pc.equal(rows.column(0), rows.column(0)[-1]), pc.equal(rows.column(1), rows.column(1)[-1]))
        cut = pc.index(last, True).as_py()
        if cut:
            yield rows.slice(0, cut)
        held = [rows.slice(cut)]
    if held:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def with_roots(forms: DataFrame) -> DataFrame:
    """Add ``root`` to rows (word, form): where following the forms ends, the word itself without a form.

    Every step doubles the distance followed, so chains of any length take few
    rounds.  Forms must not run in circles.
    """
    links = cut_lineage(forms.where("form is not null").select("word", F.col("form").alias("root")))
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        links = cut_lineage(links.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")))
        if links.where("_moved").isEmpty():
            return forms.join(links.drop("_moved"), "word", "left").withColumn("root", F.coalesce("root", "word"))
        links = links.drop("_moved")


def spelling_variants(docs: DataFrame, text_col: str = "text", least_length: int = 5, least_count: int = 3, ratio: int = 2) -> DataFrame:
    """Per word of the texts: word, n, form, form_n, n_near and root.

    ``form`` is the most frequent word one inserted, deleted or replaced code
    point away (the first in code-point order of several), if it occurs at least
    ``ratio`` times as often; ``root`` is where following the forms ends.  Null,
    empty and repeated texts count as they are; without words there are no rows.
    """
    words = cut_lineage(word_counts(docs, text_col, least_length, least_count))
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("n")).alias("less"), "near")).alias("best"))
    usual = -F.col("best.less") >= ratio * F.col("n")
    forms = words.join(best, "word", "left").select(
        "word", F.when(usual, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, -F.col("best.less")).alias("form_n"))
    return with_roots(cut_lineage(forms)).select("word", "form", "root", "n", "n_near", "form_n")
