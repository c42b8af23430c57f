"""Exact tokenisation with a cache of words.

A tokenizer splits a text into words before it merges bytes, so the ids of a
text are the ids of its words in a row.  Words repeat far more often than
texts do: each worker keeps the ids of the words it has seen and asks the
tokenizer only for new ones.
"""

from __future__ import annotations

import os
import re
import unicodedata
from array import array
from collections.abc import Iterator
from string import punctuation

import numpy as np

# White space other than blanks and line breaks.
_ODD_SPACE = re.compile("[\t\r\x0b\f\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
# Pairs of white space, of which a tokenizer may make one token.
_PAIRS = ("  ", " \n", "\n ", "\n\n\n")
_SEPARATORS = re.compile(r"[\x1c-\x1f]")
SPECIAL = "<|"  # how special tokens begin


def stem_of(word: str) -> str:
    """The word without the ASCII punctuation at its end, where tokenizers always split it off.

    Some letters, such as a capital I with a dot, end in a combining mark once
    in lower case; the mark and the punctuation after it stay together.
    """
    stem = word.rstrip(punctuation)
    plain = stem and stem[-1].isalpha() and stem[-1] < "\u0530" and SPECIAL not in word
    return stem if plain and not unicodedata.combining(stem[-1].lower()[-1]) else word


class WordTokenizer:
    """Ids of whole texts from a ``tokenizers`` file, as little-endian 32-bit integers.

    ``spaced`` says whether the space before a word belongs to its token, as
    in byte-level vocabularies; in others a mark ends the last token of a word.
    When the cache holds ``max_words``, a new one is begun, and of the old one
    only the words still in use move over; both together stay below 200 MB.
    """

    def __init__(self, path: str, spaced: bool, max_words: int = 400_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker on every core
        from tokenizers import Tokenizer

        self.tokenizer, self.spaced, self.max_words = Tokenizer.from_file(path), spaced, max_words
        self.words: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}
        self.ends: dict[str, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        # Which ids begin a word (with its space), or end one.
        self.edge = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.edge[[i for t, i in vocabulary.items() if (t[0] == "Ġ" if spaced else t.endswith("</w>"))]] = True

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in found]

    def _encode_words(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Each word with its ids. Words of letters only are encoded many at a time."""
        single = [w for w in words if not w.isalpha()]
        letters = [w for w in words if w.isalpha()]
        chunks = [letters[i:i + 500] for i in range(0, len(letters), 500)]
        lead = " " if self.spaced else ""
        found = self.tokenizer.encode_batch_fast([lead + " ".join(c) for c in chunks], add_special_tokens=False)
        for chunk, encoding in zip(chunks, found):
            ids = np.array(encoding.ids, dtype="<u4")
            edges = np.flatnonzero(self.edge[ids])
            if len(edges) != len(chunk):  # the tokenizer sees something else than letters
                single += chunk
                continue
            cuts = [*edges, len(ids)] if self.spaced else [0, *(edges + 1)]
            data = ids.tobytes()
            cuts = (4 * np.array(cuts)).tolist()
            yield from ((w, data[a:b]) for w, a, b in zip(chunk, cuts, cuts[1:]))
        yield from zip(single, self._encode([w if w[:1] == "\n" else lead + w for w in single]))

    def _parts(self, text: str) -> tuple[str, list[str]] | None:
        """What stands before the first space and the words after it, or None if the text has odd spaces."""
        if not self.spaced:
            if _SEPARATORS.search(text):
                return None
            if SPECIAL not in text:  # these vocabularies are lower-case, so "The" and "the" can share an entry
                text = text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
            return "", text.split()
        if any(p in text for p in _PAIRS) or text.endswith("\n\n") or _ODD_SPACE.search(text):
            return None
        first, *rest = text.replace("\n", " \n").split(" ")  # a line break stays with the word after it
        return first, rest

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; null counts as empty."""
        texts = [t or "" for t in texts]
        parts = [self._parts(t) for t in texts]
        if len(self.words) > self.max_words:
            self.old, self.words, self.ends = self.words, {}, {}
        words, held = self.words, set()
        for p in parts:
            if p:
                held.update(p[1])
        # Look up the few words of the batch; set operations with the cache would go through all of it.
        new = [w for w in held if w not in words]
        words.update((w, self.old[w]) for w in new if w in self.old)
        stems = {w: stem_of(w) for w in new if w not in words}
        plain = [w for w in set(stems.values()) if w not in words]
        words.update(self._encode_words(plain))
        for word, stem in stems.items():
            if stem != word:
                end = word[len(stem):]
                if end not in self.ends:
                    self.ends[end], = self._encode([end])
                words[word] = words[stem] + self.ends[end]
        # Texts with odd spaces are encoded whole, and so is the start of every other text.
        whole = self._encode([t if p is None else p[0] for t, p in zip(texts, parts)])
        return [start if p is None else start + b"".join(map(words.__getitem__, p[1]))
                for start, p in zip(whole, parts)]


_LOADED: dict[tuple[str, bool], WordTokenizer] = {}


def word_tokenizer(path: str, spaced: bool) -> WordTokenizer:
    """The worker's own tokenizer for ``path``, kept with its cache from task to task."""
    if (path, spaced) not in _LOADED:
        _LOADED[path, spaced] = WordTokenizer(path, spaced)
    return _LOADED[path, spaced]
