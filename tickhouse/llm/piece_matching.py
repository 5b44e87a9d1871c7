"""SentencePiece encoding and decoding by suffix-array matching.

New words of a batch are laid out in one text and indexed by a suffix array. A binary search gives
for every vocabulary piece the range of its occurrences; each occurrence is an edge from its start
to its end. Edges sorted by end position are relaxed once: an edge extends the encoding of what is
before it if byte-pair merging would never join across the seam. Each position then has exactly one
way back to the start of its word, which is the encoding the model defines.

This holds for byte-pair models with byte fallback, whose pieces have a space at the front only.
"""

from __future__ import annotations

import re
import zlib
from array import array
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words remembered per Python worker, and slots for answers about pairs of pieces.
MAX_WORDS = 500_000
SEAM_SLOTS = 1 << 21

#: Bytes of each suffix that the index sorts by, two machine words. What longer pieces have beyond is compared.
DEPTH = 16

SPACE = "▁"
_SPACED_WORD = re.compile(" +[^ ]*|[^ ]+")
WORD_START, UNREACHED = -1, -2


class PieceEncoder:
    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.normalize = model.normalize
        ids = range(model.get_piece_size())
        self.byte_ids = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        special = lambda i: model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
        self.ids = {model.id_to_piece(i).replace(SPACE, " "): i for i in ids if not special(i)}
        self.texts = {i: p for p, i in self.ids.items()}
        self.order = {i: -model.get_score(i) for i in self.texts}  # pieces merge in this order
        self.bytes = [b""] * len(ids)
        for i, p in self.texts.items():
            self.bytes[i] = p.encode()
        for b, i in self.byte_ids.items():
            self.bytes[i] = bytes([b])
        if len(self.byte_ids) < 256 or any(" " in p.lstrip(" ") for p in self.ids):
            raise ValueError("a byte-pair model with byte fallback is needed, with spaces at the front of pieces only")
        self.edges_of = {i: self._edges(p) for p, i in self.ids.items()}
        self.pieces = np.array([i for i, e in self.edges_of.items() if e], "int64")
        self.lengths = np.array([len(self.bytes[i]) for i in self.pieces], "int64")
        bound = lambda at, fill: np.array([int.from_bytes(self.bytes[i][at : at + 8].ljust(8, fill), "big") for i in self.pieces], "uint64")
        self.bounds = [(bound(at, b"\x00"), bound(at, b"\xff")) for at in (0, 8)]
        self.known: dict[str, bytes] = {}
        self.seams = np.full(SEAM_SLOTS, -1)
        self.byte_table = np.array([self.byte_ids[b] for b in range(256)])
        self.merges = np.zeros(len(ids), bool)
        self.merges[self.pieces] = True

    def _edges(self, piece: str):
        """The outer parts of a piece while it is merged: (part, order of the merge that ends it) at the right and left side.

        None if merging never gives this piece as a whole.
        """
        parts = list(piece)
        right, left = [parts[-1]], [parts[0]]
        right_until, left_until = [], []
        while len(parts) > 1:
            joins = [(self.order[self.ids[a + b]], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.ids]
            if not joins:
                return None
            when, i = min(joins)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            if i == 0:
                left.append(parts[0])
                left_until.append(when)
            if i == len(parts) - 1:
                right.append(parts[-1])
                right_until.append(when)
        never = float("inf")
        return list(zip(right, [*right_until, never])), list(zip(left, [*left_until, never]))

    def _holds(self, before: int, after: int) -> bool:
        """Whether merging leaves these two neighbouring pieces apart."""
        born_x = -1.0
        for x, x_until in self.edges_of[before][0]:
            born_y = -1.0
            for y, y_until in self.edges_of[after][1]:
                if born_x < y_until and born_y < x_until and (joined := self.ids.get(x + y)) is not None:
                    when = self.order[joined]
                    if when < x_until and when <= y_until:  # of equal merges, the left one comes first
                        return False
                born_y = y_until
            born_x = x_until
        return True

    def _occurrences(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Start and piece of every occurrence of every piece, from a suffix array of ``text``."""
        padded = np.frombuffer(text + bytes(DEPTH), "uint8").astype("uint64")
        n = len(text)
        eight = np.zeros(n + 8, "uint64")
        for i in range(8):
            eight = (eight << np.uint64(8)) | padded[i : i + n + 8]
        words, rank = np.unique(eight, return_inverse=True)
        width = len(words) + 1
        both = rank[:n] * width + rank[8:]
        suffixes = np.argsort(both, kind="stable")
        both = both[suffixes]

        (low, high), (low_2, high_2) = self.bounds
        first, last = np.searchsorted(words, low), np.searchsorted(words, high, side="right")
        long = self.lengths > 8
        begin = np.where(long, first * width + np.searchsorted(words, low_2), first * width)
        end = np.where(long & (last > first), first * width + np.searchsorted(words, high_2, side="right"), last * width)
        a, b = np.searchsorted(both, begin), np.searchsorted(both, end)
        times = np.maximum(b - a, 0)
        which = np.repeat(np.arange(len(times)), times)
        place = np.arange(len(which)) - np.repeat(np.cumsum(times) - times, times) + a[which]
        start = suffixes[place]
        beyond = np.flatnonzero(self.lengths[which] > DEPTH)
        wrong = [i for i in beyond if not text.startswith(self.bytes[self.pieces[which[i]]], start[i])]
        return np.delete(start, wrong), np.delete(which, wrong)

    def _byte_edges(self, text: np.ndarray, inside: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Places of the bytes whose characters have no piece of their own."""
        first = np.flatnonzero((text & 0xC0) != 0x80)
        width = np.diff(np.append(first, len(text)))
        covered = np.zeros(len(text) + 1, "int64")
        covered[start[size == np.repeat(width, width)[start]]] = 1
        return np.flatnonzero(inside & (np.repeat(covered[first], width) == 0))

    def _seams_hold(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """:meth:`_holds` for many pairs; earlier answers come from a table in which later pairs replace older ones."""
        pairs = before << 32 | after
        slots = (pairs * 0x9E3779B97F4A7C1 >> 20) & (SEAM_SLOTS - 1)
        missing = self.seams[slots] != pairs << 1 | 1
        missing &= self.seams[slots] != pairs << 1
        holds = (self.seams[slots] & 1).astype(bool)
        if missing.any():
            new, back = np.unique(pairs[missing], return_inverse=True)
            found = np.array([self._holds(p >> 32, p & 0xFFFFFFFF) for p in new.tolist()])
            holds[missing] = found[back]
            self.seams[slots[missing]] = pairs[missing] << 1 | found[back]
        return holds

    def _encode_words(self, words: list[str]) -> None:
        raw = [w.encode("utf-8", "replace") for w in words]
        text = b"\x00".join(raw) + b"\x00"
        lengths = np.array([len(w) + 1 for w in raw])
        begins = np.cumsum(lengths) - lengths
        codes = np.frombuffer(text, "uint8")
        inside = np.ones(len(text), bool)
        inside[begins + lengths - 1] = False

        start, which = self._occurrences(text)
        size = self.lengths[which]
        loose = self._byte_edges(codes, inside, start, size)
        start, size = np.concatenate([start, loose]), np.concatenate([size, np.ones(len(loose), "int64")])
        piece = np.concatenate([self.pieces[which], self.byte_table[codes[loose]]])
        end = start + size
        reach = end - np.repeat(begins, lengths)[start]  # from the start of the word: all words advance together
        order = np.argsort(reach, kind="stable")
        start, end, piece, reach = start[order], end[order], piece[order], reach[order]

        last = np.full(len(text) + 1, UNREACHED)
        last[begins] = WORD_START
        back = np.zeros(len(text) + 1, "int64")
        cuts = np.append(np.flatnonzero(np.diff(reach, prepend=-1)), len(reach)).tolist()
        for a, b in zip(cuts, cuts[1:]):
            before = last[start[a:b]]
            holds = before != UNREACHED
            merging = np.flatnonzero((before >= 0) & self.merges[before] & self.merges[piece[a:b]])
            holds[merging] = self._seams_hold(before[merging], piece[a:b][merging])
            into = end[a:b][holds]
            last[into], back[into] = piece[a:b][holds], start[a:b][holds]

        place, word, steps = begins + lengths - 1, np.arange(len(words)), []
        while len(word):
            more = last[place] >= 0
            place, word = place[more], word[more]
            steps.append((word, last[place]))
            place = back[place]
        word, found = (np.concatenate(x[::-1]) for x in zip(*steps))
        order = np.argsort(word, kind="stable")
        ids = found[order].astype("<u4").tobytes()
        ends = (4 * np.cumsum(np.bincount(word, minlength=len(words)))).tolist()
        self.known.update((w, ids[a:b]) for w, a, b in zip(words, [0, *ends], ends))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text, 4 bytes each; a null text counts as empty."""
        words = []
        for text in texts:
            text = self.normalize(text or "").replace(SPACE, " ")
            words.append([f" {w}" for w in text[1:].split(" ")] if text[:1] == " " and "  " not in text and text[-1] != " " else _SPACED_WORD.findall(text))
        used = set().union(*words)
        new = list(used - self.known.keys())
        if len(self.known) + len(new) > MAX_WORDS:
            self.known = {w: self.known[w] for w in used & self.known.keys()}
        if new:
            self._encode_words(new)
        return [b"".join(map(self.known.__getitem__, w)) for w in words]

    def decode(self, ids: bytes) -> str:
        """The text of encoded ids; the space that encoding puts in front is taken off."""
        return b"".join(map(self.bytes.__getitem__, array("I", ids))).decode("utf-8", "replace").removeprefix(" ")


@lru_cache(maxsize=1)
def piece_encoder(path: str) -> PieceEncoder:
    """The worker's encoder for a model file, kept between tasks."""
    return PieceEncoder(path)


def encode_documents(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text", at_once: int = 1000) -> DataFrame:
    """``doc_id`` and ``ids`` (unsigned 32-bit, little-endian, as binary) of every document, row by row.

    Null and empty texts have no ids. Other columns are ignored.
    """
    def encode(batches):
        for batch in batches:
            for i in range(0, len(batch), at_once):
                part = batch.iloc[i : i + at_once]
                yield pd.DataFrame({"doc_id": part["id"], "ids": piece_encoder(model).encode(part["text"].tolist())})

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(encode, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, model: str) -> DataFrame:
    """``doc_id`` and ``text`` of documents encoded by :func:`encode_documents`."""
    def decode(batches):
        for rows in batches:
            yield pd.DataFrame({"doc_id": rows["doc_id"], "text": [piece_encoder(model).decode(i) for i in rows["ids"]]})

    return encoded.mapInPandas(decode, "doc_id long, text string")


def encode_and_check(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text", at_once: int = 1000) -> DataFrame:
    """Encode every document and decode it again, without moving the ids: ``doc_id``, ``n_tokens``, ``ids_crc32``, ``decoded``.

    ``decoded`` says whether the text came back unchanged; a text with the model's own space sign does not.
    """
    def check(batches):
        for batch in batches:
            for i in range(0, len(batch), at_once):
                part = batch.iloc[i : i + at_once]
                texts = [t or "" for t in part["text"]]
                ids = piece_encoder(model).encode(texts)
                same = [piece_encoder(model).decode(i) == t for i, t in zip(ids, texts)]
                yield pd.DataFrame({"doc_id": part["id"].tolist(), "n_tokens": [len(i) // 4 for i in ids], "ids_crc32": list(map(zlib.crc32, ids)), "decoded": same})

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(check, "doc_id long, n_tokens long, ids_crc32 long, decoded boolean")
