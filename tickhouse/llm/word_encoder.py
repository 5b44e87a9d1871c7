"""Fast whole-text encoding with the ``tokenizers`` library.

Byte-pair encoders cut a text into words first and never merge across a cut. A space between two
visible characters is always such a cut, so a text's ids are the ids of its space-separated words
in a row. Words repeat: each is encoded once and then looked up. New words of plain letters go straight to
the tokenizer's model, which takes a third of the time of the whole way through normaliser and splitter.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

from tokenizers import Tokenizer

#: Bytes per id in the encoded texts: unsigned, little-endian.
ID_BYTES = 4

#: Words remembered per Python worker, about 130 MB. Beyond it, only those of the next texts stay.
MAX_WORDS = 600_000

_WIDE_SPACE = re.compile(r"\s | \s")
_SAFE_CUT = re.compile(r"(?<=\S) (?=\S)")

#: Letters that every normal form leaves alone, and a word made of them that ASCII marks other than ' may follow.
_PLAIN_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_PLAIN_WORD = re.compile(f"( ?)([{_PLAIN_LETTERS}]+)([!-&(-/:-@[-`{{-~]*)")


class WordEncoder:
    """Encodes texts as a ``tokenizers`` file does by default, without adding special tokens.

    The string of a special token in a text becomes that token's id.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a worker per core
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        letters = re.findall(f"[{_PLAIN_LETTERS}]", "".join(map(chr, range(256))))
        self.written = {ord(c): self._model_words(c)[0] for c in letters}
        self.word_start = self._model_words(" a")[0].removesuffix("a")

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as bytes; a null text counts as empty."""
        words = [_cut(text or "") for text in texts]
        if len(self.known) > MAX_WORDS:
            self.known = {w: self.known[w] for w in set(chain.from_iterable(words)) & self.known.keys()}
        encoded = []
        for text in words:
            ids = list(map(self.known.get, text))
            for i, word in enumerate(text):
                if ids[i] is None:
                    ids[i] = self._encode_again(word)
            encoded.append(b"".join(ids))
        return encoded

    def _encode_word(self, word: str) -> bytes:
        """The ids of a word as :func:`_cut` gives it."""
        if plain := _PLAIN_WORD.fullmatch(word):
            first, letters, marks = plain.groups()
            ids = marks and self.known.get(first + letters)
            if not ids:
                tokens = self.tokenizer.model.tokenize(("" if first else self.word_start) + letters.translate(self.written))
                ids = array("I", [t.id for t in tokens]).tobytes()
            return ids + self._encode_again(f" {marks}") if marks else ids
        before, line_end, after = word.partition("\n")
        if line_end and before[-1:].strip() and after[:1].strip():
            return self._encode_again(before) + self._encode_again(" \n") + self._encode_again(f" {after}")
        text = word[1:] if word[:1] == " " else f" {word}"
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _encode_again(self, word: str) -> bytes:
        """Encode a word or a part of one, and remember it."""
        ids = self.known.get(word)
        if ids is None:
            ids = self.known[word] = self._encode_word(word)
        return ids

    def _model_words(self, text: str) -> list[str]:
        """The words of a text as the tokenizer's model gets them, normalised and byte by byte."""
        normalizer = self.tokenizer.normalizer
        return [w for w, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(text) if normalizer else text)]


def _cut(text: str) -> list[str]:
    """The words after each safe cut. The first one, which no space precedes, is marked by a space before it."""
    words = _SAFE_CUT.split(text) if _WIDE_SPACE.search(text) else text.split(" ")
    words[0] = f" {words[0]}"
    return words


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file, kept between tasks."""
    return WordEncoder(path)


def encoded(path: str, rows: Iterable, id_col: str, text_col: str, at_once: int = 500) -> Iterator[tuple[list, list[bytes]]]:
    """Ids and encoded texts of pandas batches, ``at_once`` documents at a time."""
    for batch in rows:
        for i in range(0, len(batch), at_once):
            part = batch.iloc[i : i + at_once]
            yield part[id_col].tolist(), encoder(path).encode(part[text_col].tolist())
