"""Cut words into the pieces that a BPE vocabulary with word ends merges on its own.

A text's tokens are those of its white-space separated words in turn, and words repeat, so
each task cuts and encodes a word once and remembers the result.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable

import regex
from tokenizers import Tokenizer

SPECIAL = "<|"
# Latin letters, digits and marks that no normal form changes and none of which is a space.
_PLAIN = regex.compile(r"[\x21-\x7E\xA1-\xAC\xAE-\u024F]+")
_PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
# Entries a task remembers before it starts afresh. Longer words, such as whole paragraphs of text
# without spaces, are not remembered; both together bound its memory.
REMEMBERED = 200_000
LONGEST = 64


def tokenizer_file(path: str | None = None) -> str:
    """``path``, or the word-end BPE vocabulary in the folder TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary: printable Latin-1
    characters stand for themselves, the other bytes for letters from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class PieceCutter:
    """Lower-cased, byte-level pieces of a word, as the vocabulary's own rules cut them.

    Latin words take a short path that gives the same; all others go through the
    normaliser and the pre-tokenizer of the vocabulary file."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.letters = dict(enumerate(byte_letters()))

    def __call__(self, word: str) -> list[str]:
        if _PLAIN.fullmatch(word):
            low = "".join(map(str.lower, word)) if "\u0130" in word else word.lower()
            pieces = [low] if low.isascii() and low.isalpha() else _PIECE.findall(low)
            return [p if p.isascii() else p.encode().decode("latin-1").translate(self.letters)
                    for p in pieces]
        normal = self.tokenizer.normalizer.normalize_str(word)
        return [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)]


def remembering(encode: Callable[[list[bytes]], Iterable[bytes]],
                limit: int = REMEMBERED) -> Callable[[list], list[bytes]]:
    """A function from texts to the ids of each as little-endian 32-bit integers. ``encode``
    is asked for the ids of all words at once that the texts bring anew."""
    known: dict[bytes, bytes] = {}

    def of(texts: list[str | None]) -> list[bytes]:
        # Split twice rather than hold every word of all texts.
        distinct = set()
        for text in texts:
            distinct.update((text or "").encode().split())
        if len(known) + len(distinct) > limit:
            known.clear()
        new = [word for word in distinct if word not in known]
        known.update(zip(new, encode(new)))
        coded = [b"".join(map(known.__getitem__, (text or "").encode().split())) for text in texts]
        for word in new:
            if len(word) > LONGEST:
                del known[word]
        return coded

    return of
