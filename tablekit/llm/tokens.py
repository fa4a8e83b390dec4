"""Token ids of whole texts, through a vocabulary file of the ``tokenizers`` library."""

from __future__ import annotations

import os
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablekit.llm.arrow import ranges

#: Words of letters that a tokenizer neither splits before it looks for ids nor turns into several letters.
LETTERS = r"^[a-zÀ-ÖØ-öø-ÿ]+$"
#: Such words that are encoded as one text.
TOGETHER = 200


def vocabulary_path(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """The path of a vocabulary file; the folder defaults to the variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Encodes texts with a tokenizer that never joins text across white space.

    The tokenizer sees every distinct word once and the ids of texts are put together from
    those of their words. That gives the ids of encoding each text as a whole, because such a
    tokenizer drops white space and treats the words between it one by one.
    """

    def __init__(self, path: str, max_words: int = 250_000):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.max_words = max_words
        # The ids that end a word, if the vocabulary tells them from others.
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[number for token, number in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self.known: dict[str, int] = {}
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int32)
        self.uses = np.zeros(0, np.int32)
        self.ids = np.zeros(0, np.uint32)

    def _drop_rare(self) -> None:
        """Forgets the words that came once only."""
        often = np.flatnonzero(self.uses > 1)
        words = np.array(list(self.known), object)[often].tolist()
        self.known = dict(zip(words, range(len(words))))
        self.ids = self.ids[ranges(self.starts[often], self.lengths[often])]
        self.lengths = self.lengths[often]
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.uses = np.ones(len(often), np.int32)

    def _words(self, texts: pa.Array) -> pa.ListArray:
        texts = pc.replace_substring(texts, "\n", " ")
        # Fewer distinct words: lower case, and punctuation before or after a word apart from it. Both
        # leave the ids as they are, except beside combining marks or in special tokens. An apostrophe
        # before a word may belong to it.
        if not pc.any(pc.match_substring_regex(texts, r"\pM|<\|")).as_py():
            texts = pc.replace_substring_regex(
                pc.ascii_lower(texts), r"([a-zÀ-ÖØ-öø-ÿ])([!-/:-@\[-`{-~]+)( |$)", r"\1 \2\3"
            )
            texts = pc.replace_substring_regex(texts, r"(^| )([!-&(-/:-@\[-`{-~]+)([a-zÀ-ÖØ-öø-ÿ])", r"\1\2 \3")
        return pc.split_pattern(texts, " ")

    def _encoded(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The number of ids of each text, and all ids end to end."""
        found = [text.ids for text in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.fromiter(map(len, found), np.int64, len(found)), np.fromiter(chain.from_iterable(found), np.uint32)

    def _encoded_letters(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for words of letters. Many are encoded as one text, and the ids that end a word part them."""
        _, ids = self._encoded([" ".join(words[first : first + TOGETHER]) for first in range(0, len(words), TOGETHER)])
        ends = np.flatnonzero(self.ends[ids])
        if len(ends) != len(words) or ends[-1] != len(ids) - 1:
            return self._encoded(words)
        return np.diff(ends, prepend=-1), ids

    def _numbers(self, words: pa.Array) -> np.ndarray:
        """The number under which each word's ids are stored; new words are encoded."""
        if len(self.known) > self.max_words:
            self._drop_rare()
        texts = words.to_numpy(zero_copy_only=False)
        numbers = np.fromiter(map(self.known.get, texts, repeat(-1)), np.int64, len(texts))
        new = np.flatnonzero(numbers < 0)
        letters = np.zeros(len(new), bool)
        if self.ends.any():
            letters = pc.match_substring_regex(words.take(pa.array(new)), LETTERS).to_numpy(zero_copy_only=False)
        lengths, ids = [self.lengths], [self.ids]
        for part, encoded in ((new[letters], self._encoded_letters), (new[~letters], self._encoded)):
            for first in range(0, len(part), 10_000):
                at = part[first : first + 10_000]
                some = texts[at].tolist()
                found = encoded(some)
                lengths.append(found[0].astype(np.int32))
                ids.append(found[1])
                numbers[at] = np.arange(len(self.known), len(self.known) + len(at))
                self.known.update(zip(some, numbers[at].tolist()))
        self.lengths, self.ids = np.concatenate(lengths), np.concatenate(ids)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.uses = np.concatenate([self.uses, np.zeros(len(new), np.int32)])
        self.uses[numbers] += 1
        return numbers

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end, each text followed by ``end_id``, and the number of ids per text."""
        words = self._words(texts)
        coded = words.flatten().dictionary_encode()
        numbers = self._numbers(coded.dictionary)[coded.indices.to_numpy(zero_copy_only=False)]
        lengths = self.lengths[numbers]
        ids = self.ids[ranges(self.starts[numbers], lengths)]
        word_ends = np.cumsum(words.value_lengths().to_numpy(zero_copy_only=False))
        text_ends = np.concatenate([[0], np.cumsum(lengths)])[word_ends]
        return np.insert(ids, text_ends, end_id), np.diff(text_ends, prepend=0) + 1


_encoders: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """The encoder of this Python process for a vocabulary file."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]
