"""Plain words of texts, as bytes: runs of ASCII letters and digits and of all non-ASCII characters."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

#: A-Z become a-z; every other ASCII character that is no letter or digit becomes a space.
_PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def plain_words(text: bytes) -> list[bytes]:
    """Words of a UTF-8 text in order, with only A-Z lower-cased."""
    return text.translate(_PLAIN).split()


def word_slices(texts: Sequence[bytes], limit: int = 2_000_000, most: int = 2_000) -> Iterator[tuple[int, int, list[list[bytes]]]]:
    """``(first, end, words)``: the words of each text of a range, in ranges of at most ``most`` texts and about
    ``limit`` bytes. A longer text comes alone; its words take about ten times its size."""
    first = size = 0
    for i, text in enumerate(texts):
        if i > first and (size + len(text) > limit or i - first == most):
            yield first, i, [plain_words(own) for own in texts[first:i]]
            first, size = i, 0
        size += len(text)
    if first < len(texts):
        yield first, len(texts), [plain_words(own) for own in texts[first:]]
