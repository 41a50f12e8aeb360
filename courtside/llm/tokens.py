"""Token ids of whole texts by a ``tokenizers`` file, a column of texts at a time.

A tokenizer spends most of its time on words it has met before.  Both BPE
families handled here decide a word's ids from the word alone, so a column is
cut between words, every distinct word is encoded once, and the ids are
gathered back in the order of the text.  The ids equal those of ``encode`` on
the whole text.
"""

from __future__ import annotations

import os
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: A character that stands between words encoded together; texts holding it are encoded whole.
SEPARATOR = "\x00"
#: White space in any sense that a tokenizer's pattern may use.
SPACE = r"[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
#: Texts in which some space is not between two words, or which hold the characters used as marks.
UNEVEN_SPACES = f"^ | $|{SPACE} | {SPACE}|[{SEPARATOR}\x01]"
#: Both families end a token between a letter or digit and ASCII punctuation; a mark says that no space stood there.
WORD_THEN_MARK, CUT = r"([\pL\pN])([!-/:-@\[-`{-~])", "\\1 \x01\\2"



@cache
def column_encoder(path: str) -> ColumnEncoder:
    """The encoder of one Python worker, whose memory of words lasts over its tasks."""
    return ColumnEncoder(path)


def default_tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class ColumnEncoder:
    """Encodes string columns; remembers up to ``max_words`` words between columns."""

    def __init__(self, path: str, max_words: int = 1_000_000) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.gap = self._ids([f" {SEPARATOR}"])[0]
        self.max_words = max_words
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.zeros(0, np.int32)
        self.ends = np.zeros(1, np.int64)

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Encode new words as they stand in a text, after a space unless marked, and note where each one's ids end."""
        words.sort(key=lambda w: w[:1] == "\x01")
        marked = next((i for i, w in enumerate(words) if w[:1] == "\x01"), len(words))
        flat, sizes = [self.ids], []
        for at in range(0, marked, 2000):
            text = " " + f" {SEPARATOR} ".join(words[at:min(at + 2000, marked)]) + f" {SEPARATOR}"
            ids = np.array(self._ids([text])[0], np.int32)
            gaps = np.flatnonzero(ids == self.gap[-1])
            own = np.ones(len(ids), bool)
            for back in range(len(self.gap)):
                own[gaps - back] = False
            flat.append(ids[own])
            sizes.append(np.diff(np.cumsum(own)[gaps], prepend=0))
        rest = self._ids([w[1:] for w in words[marked:]])
        flat.append(np.array([i for ids in rest for i in ids], np.int32))
        sizes.append(np.fromiter(map(len, rest), np.int64, len(rest)))
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words)), strict=True))
        self.ids = np.concatenate(flat)
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.concatenate(sizes))])

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the column, each text closed by ``end_id``, and the offsets at which texts start.

        Null texts count as empty.
        """
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        uneven = pc.match_substring_regex(texts, UNEVEN_SPACES).to_numpy(zero_copy_only=False)
        even = pc.if_else(pa.array(uneven), "", texts)
        lists = pc.split_pattern(pc.replace_substring_regex(even, WORD_THEN_MARK, CUT), " ")
        bounds = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        words = lists.flatten()
        # the first word of a text has no space before it, and uneven texts go through the tokenizer whole
        firsts = words.take(pa.array(bounds[:-1]))
        whole = self._ids(pc.if_else(pa.array(uneven), texts, firsts).to_pylist())
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.known) + len(distinct) > self.max_words:
            self._forget()
        if new := [w for w in distinct if w not in self.known]:
            self._learn(new)
        at = np.fromiter(map(self.known.__getitem__, distinct), np.int32, len(distinct))[coded.indices.to_numpy()]
        start, size = self.ends[at], (self.ends[1:] - self.ends[:-1])[at]
        source = np.concatenate([self.ids, np.array([i for ids in whole for i in ids] + [end_id], np.int32)])
        sizes = np.fromiter(map(len, whole), np.int64, len(whole))
        start[bounds[:-1]], size[bounds[:-1]] = len(self.ids) + np.cumsum(sizes) - sizes, sizes
        # one more run after each text's last word: the end id
        start, size = np.insert(start, bounds[1:], len(source) - 1), np.insert(size, bounds[1:], 1)
        total = np.concatenate([[0], np.cumsum(size)])
        gather = np.repeat(start - total[:-1], size) + np.arange(total[-1])
        return source[gather], total[bounds + np.arange(len(bounds))]
