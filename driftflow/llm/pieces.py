"""Lattices of vocabulary pieces over many words at once.

A SentencePiece model file supplies the pieces. Texts are cut into words that no
piece can span, so a text's segmentations are exactly the combinations of its
words' segmentations, and each distinct word needs to be worked on only once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import sentencepiece

SPACE = "▁"
#: Space marks with the word after them, a line break, or a word without a mark.
WORD = re.compile(f"{SPACE}+[^{SPACE}\n]*|\n|[^{SPACE}\n]+")


def split_words(text: str) -> list[str]:
    """Words of a normalised text, which together are the text."""
    if SPACE * 2 in text or " " in text:
        return WORD.findall(text)
    return [word for word in text.replace(SPACE, " " + SPACE).replace("\n", " \n ").split(" ") if word]


_STEP = np.uint64(0x9E3779B97F4A7C15)
_BITS = 20


@dataclass
class Edges:
    """Pieces found in words, ordered by the position in the word where they end, then by length."""

    word: np.ndarray
    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray
    #: Ranges of edges of one end and length: each has at most one edge of a word.
    steps: list[tuple[int, int]]


class Pieces:
    """The pieces of a model file, ready to be found in words.

    ``byte_ids``: ids of the 256 byte pieces; ``cost``: minus log of each piece's prior
    probability. The file ranks pieces by how early they were merged, so the prior follows
    Zipf's law over these ranks. Characters outside the vocabulary cost their bytes.
    """

    def __init__(self, path: str) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.size = model.get_piece_size()
        names = [model.id_to_piece(i) for i in range(self.size)]
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], dtype=np.int32)
        plain = [i for i in range(self.size) if not (
            model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        if any(len(WORD.findall(names[i])) != 1 for i in plain):
            raise ValueError("a piece spans several words")
        self.names = names
        self.longest = max(len(names[i]) for i in plain)
        rank = np.full(self.size, float(self.size))
        rank[sorted(plain, key=lambda i: -model.get_score(i))] = np.arange(len(plain))
        self.cost = np.log(rank + 10) + np.log(np.log(self.size))
        self.byte_cost = 2 * np.log(self.size)
        # A hash table of all pieces and their prefixes; prefixes have id -1.
        known = {names[i][:n]: -1 for i in plain for n in range(1, len(names[i]) + 1)}
        known |= {names[i]: i for i in plain}
        self.keys, self.ids = np.zeros(1 << _BITS, np.uint64), np.full(1 << _BITS, -1, np.int32)
        for name, number in known.items():
            code = 0
            for char in name:
                code = (code * int(_STEP) + ord(char) + 1) % (1 << 64)
            slot = code * 0xBF58476D1CE4E5B9 % (1 << 64) >> (64 - _BITS)
            while self.keys[slot]:
                slot = (slot + 1) % (1 << _BITS)
            self.keys[slot], self.ids[slot] = code, number

    def _find(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(is a prefix of a piece, piece id or -1) of each hash."""
        slot = ((codes * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(64 - _BITS)).astype(np.int64)
        keys = self.keys[slot]
        open_ = np.flatnonzero((keys != codes) & (keys != 0))
        while len(open_):
            slot[open_] = (slot[open_] + 1) % (1 << _BITS)
            keys[open_] = self.keys[slot[open_]]
            open_ = open_[(keys[open_] != codes[open_]) & (keys[open_] != 0)]
        hit = keys == codes
        return hit, np.where(hit, self.ids[slot], -1)

    def lattices(self, words: list[str], size: int = 8000) -> Iterator[tuple[Edges, np.ndarray, np.ndarray]]:
        """``edges`` of consecutive parts of the words, each small enough for a processor's cache."""
        for low in range(0, len(words), size):
            yield self.edges(words[low:low + size])

    def edges(self, words: list[str]) -> tuple[Edges, np.ndarray, np.ndarray]:
        """All pieces in the words, each word's length, and all characters' code points.

        A character that is no piece gives an edge with piece -1.
        """
        lengths = np.array([len(word) for word in words])
        chars = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)
        ends = np.cumsum(lengths)
        word = np.repeat(np.arange(len(words)), lengths)
        start = np.arange(len(chars)) - np.repeat(ends - lengths, lengths)
        left = lengths[word] - start
        at, code = np.arange(len(chars)), np.zeros(len(chars), np.uint64)
        padded = chars.astype(np.uint64) + np.uint64(1)
        parts = []
        for n in range(1, self.longest + 1):
            code = code * _STEP + padded[at + n - 1]
            prefix, piece = self._find(code)
            found = piece >= 0 if n > 1 else np.ones(len(at), bool)
            parts.append((at[found], np.full(found.sum(), n), piece[found]))
            more = prefix & (left[at] > n)
            at, code = at[more], code[more]
            if not len(at):
                break
        at, size, piece = map(np.concatenate, zip(*parts))
        end = start[at] + size
        group = end * (self.longest + 1) + size
        order = np.argsort(group, kind="stable")
        at, end, piece, group = at[order], end[order], piece[order], group[order]
        cuts = np.flatnonzero(np.diff(group, prepend=-1, append=-1)).tolist()
        return Edges(word[at], start[at], end, piece, list(zip(cuts, cuts[1:]))), lengths, chars
