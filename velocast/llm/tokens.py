"""Token ids of many texts, word by word, with the ids of known words kept.

Encoding a text as a whole costs far more than looking up its words. Where a
tokenizer drops white space, no token reaches over it, so the ids of a text are
the ids of its words in a row, and each distinct word is encoded once per
process. For any other tokenizer every text is encoded whole.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

KNOWN_WORDS = 500_000
"""Words whose ids a process keeps; when there are more it starts afresh."""

WORDS_AT_ONCE = 500

PUNCTUATION = ".,;:!?*#$%&"
AFTER_WORD = re.compile(rf"(?<=[^\W_])([{PUNCTUATION}]+)(?!\S)")
"""Punctuation that follows a letter or digit and ends a word. After any other
character it could be one token with what stands before it."""

ODD_CAPITALS = re.compile("[\u03a3\u0130\u0300-\u036f]")
"""Capitals whose lower case depends on what stands around them, or has two
characters, and marks that only join a letter in lower case."""

SEPARATORS_IN_PYTHON_ONLY = "\x1c\x1d\x1e\x1f"
"""Characters at which str.split() splits, though Unicode has them as no white space."""

WORD = re.compile(rf"(?:\S|[{SEPARATORS_IN_PYTHON_ONLY}])+")


class WordEncoder:
    """Encodes texts with one tokenizer file of the tokenizers library.

    Special tokens are not added; their strings inside a text are read as the
    library reads them by default.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, bytes] = {}
        self.mark = next((t for t in self.tokenizer.get_added_tokens_decoder().items() if t[1].special), None)
        self.special = re.compile("|".join(re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()))
        self.word_ends = self._word_ends()
        self.by_word = bool(self.mark) and self._encode(" a \n\t b ") == self._encode("a") + self._encode("b")
        self.by_part = self.by_word and self._encode("Ab.,*") == self._encode("ab") + self._encode(".,*")

    def _encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _encode_words(self, text: str) -> list[bytes]:
        """The ids of a text that is encoded as a whole, cut where its words end. A
        token that begins before the end of a word belongs to it, and all after the
        last word to that one."""
        encoded = self.tokenizer.encode(text, add_special_tokens=False)
        ids = np.array(encoded.ids, "<u4").tobytes()
        begins = np.maximum.accumulate(np.array([begin for begin, _ in encoded.offsets], int))
        cuts = np.searchsorted(begins, [word.end() for word in WORD.finditer(text)][:-1]).tolist()
        return [ids[4 * begin : 4 * end] for begin, end in zip([0, *cuts], [*cuts, len(encoded.ids)])] if ids else []

    def _word_ends(self) -> np.ndarray | None:
        """Which ids end a word, where the vocabulary marks them by a suffix."""
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        if not suffix:
            return None
        vocabulary = self.tokenizer.get_vocab()
        ends = np.zeros(max(vocabulary.values()) + 1, bool)
        ends[[number for token, number in vocabulary.items() if token.endswith(suffix)]] = True
        return ends

    def _parts(self, word: str) -> tuple[str, str]:
        """A word in lower case and the punctuation after it, where the tokenizer
        takes them apart anyway: far fewer distinct strings are left to encode. A word
        with odd capitals stays whole, as its lower case can end in a mark that forms
        one token with the punctuation."""
        if not self.by_part or ODD_CAPITALS.search(word):
            return word, ""
        core = word.rstrip(PUNCTUATION)
        if not core[-1:].isalnum():
            return word, ""
        lower = core.lower()
        if self.special.search(lower):
            lower = core
        return lower, word[len(core) :]

    def _learn(self, words: set[str]) -> None:
        """Encode new words."""
        if words and len(self.known) + len(words) > KNOWN_WORDS:
            self.known.clear()
        parts = {word: self._parts(word) for word in words}
        self._encode_all({part for pair in parts.values() for part in pair if part not in self.known})
        for word, (core, after) in parts.items():
            self.known[word] = self.known[core] + self.known[after]

    def _encode_all(self, words: set[str]) -> None:
        """Encode many words at once. Words of letters alone are told apart by the
        ids that end a word; all others have a special token between them."""
        mark_id, mark = self.mark[0], self.mark[1].content
        letters, others = [], []
        for word in words:
            if not word or mark in word:
                self.known[word] = self._encode(word)
            elif self.word_ends is not None and word.isalpha():
                letters.append(word)
            else:
                others.append(word)
        for group, ids in self._encode_groups(letters, " "):
            ends = np.flatnonzero(self.word_ends[ids]) + 1
            if len(ends) == len(group):
                self._keep(group, ids, [0, *ends.tolist()], ends.tolist())
            else:  # the tokenizer took some word apart
                others += group
        for group, ids in self._encode_groups(others, f" {mark} "):
            ends = np.append(np.flatnonzero(ids == mark_id), len(ids)).tolist()
            self._keep(group, ids, [0, *(end + 1 for end in ends)], ends)

    def _encode_groups(self, words: list[str], between: str) -> Iterator[tuple[list[str], np.ndarray]]:
        groups = [words[i : i + WORDS_AT_ONCE] for i in range(0, len(words), WORDS_AT_ONCE)]
        encoded = self.tokenizer.encode_batch_fast([between.join(group) for group in groups], add_special_tokens=False)
        for group, one in zip(groups, encoded):
            yield group, np.array(one.ids, "<u4")

    def _keep(self, words: list[str], ids: np.ndarray, begins: list[int], ends: list[int]) -> None:
        data = ids.tobytes()
        for word, begin, end in zip(words, begins, ends):
            self.known[word] = data[4 * begin : 4 * end]

    def words(self, texts: list[str]) -> Iterator[list[bytes]]:
        """For each text the ids of each of its words, as little-endian 32-bit
        numbers. A text that can't be encoded by word is encoded whole and then cut."""
        split = [
            text.split() if self.by_word and not any(c in text for c in SEPARATORS_IN_PYTHON_ONLY) else None
            for text in texts
        ]
        used = set().union(*(words for words in split if words))
        new = {word for word in used if word not in self.known}
        if new:
            self._learn(new)
            self._learn({word for word in used if word not in self.known})
        look_up = self.known.__getitem__
        for text, words in zip(texts, split):
            yield self._encode_words(text) if words is None else list(map(look_up, words))

    def ids(self, texts: list[str]) -> Iterator[bytes]:
        """All ids of each text in a row. Most texts are put in lower case and
        taken apart as a whole, which costs less than doing so word by word."""
        split = [self._split(text) for text in texts]
        used = set().union(*(parts for parts in split if parts))
        new = used.difference(self.known)
        if new and len(self.known) + len(new) > KNOWN_WORDS:
            self.known.clear()
            new = used
        self._encode_all(new)
        joined = [None if parts is None else b"".join(map(self.known.__getitem__, parts)) for parts in split]
        others = self.words([text for text, ids in zip(texts, joined) if ids is None])
        for ids in joined:
            yield b"".join(next(others)) if ids is None else ids

    def _split(self, text: str) -> list[str] | None:
        """The words of a text in lower case, apart from the punctuation after them;
        nothing where a text needs more care."""
        if not self.by_part or any(c in text for c in SEPARATORS_IN_PYTHON_ONLY):
            return None
        lower = text.lower()
        if self.special.search(lower) or not (text.isascii() or not ODD_CAPITALS.search(text)):
            return None
        return AFTER_WORD.sub(r" \1", lower).split()


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file, one per process."""
    return WordEncoder(path)
