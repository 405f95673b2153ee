"""Token ids of whole texts by a tokenizer file, with a cache of word pieces."""

from __future__ import annotations

import re
from functools import cache
from string import punctuation

import numpy as np
from tokenizers import Tokenizer

#: A text may be cut here without changing its tokens: tokenizers that split
#: words first never join a space to what stands before it.
_CUT = re.compile(r" (?=\S)")
_SPACE_RUN = re.compile(r" (?:\s|$)")
#: Nor do they join a single line break to the words around it.
_LINE_BREAK = re.compile(r"(?<=\S)(\n)(?=[^\W\d_])")
_LETTERS = [c for c in map(chr, range(0x530)) if c.isalpha()]  # Latin, Greek and Cyrillic
CACHED_PIECES = 1_000_000


def _spelling(tokenizer: Tokenizer) -> dict[str, str]:
    """How the tokenizer hands letters, and the space before a word, to its
    model. Empty if it doesn't take words letter by letter."""
    def words(text: str) -> list[str]:
        text = tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        return [word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    if tokenizer.pre_tokenizer is None or not all(t.special for t in tokenizer.get_added_tokens_decoder().values()):
        return {}
    spelled = {c: found[0] for c in _LETTERS if len(found := words(c)) == 1}
    every, word = "".join(spelled), "".join(spelled.values())
    spaced = words(f" {every}")
    if words(every) != [word] or len(spaced) != 1 or not spaced[0].endswith(word):
        return {}
    return {" ": spaced[0].removesuffix(word), **spelled}


class _Pieces(dict):
    """Little-endian unsigned 32-bit ids by piece of text.

    A key stands for its text after a space; without one, it starts with a line
    break that isn't part of the text. So words need no new string to look them up.
    Most new pieces are plain words. They go straight to the tokenizer's model,
    which takes a third of the time of a whole call."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer, self.model = tokenizer, tokenizer.model
        spelling = _spelling(tokenizer)
        self.spelling = str.maketrans(spelling)
        self.is_word = re.compile(f" ?[{''.join(spelling)[1:]}]+" if spelling else r"(?!)").fullmatch

    def __missing__(self, key: str) -> bytes:
        piece = key[1:] if key[:1] == "\n" else f" {key}"
        if self.is_word(piece):
            ids = np.array([token.id for token in self.model.tokenize(piece.translate(self.spelling))], "<u4").tobytes()
        elif len(lines := _LINE_BREAK.split(key)) > 1:
            return b"".join([self[lines[0]], *[self[f"\n{line}"] for line in lines[1:]]])
        elif (word := key.rstrip(punctuation)) != key and word[-1:].isalpha():
            ids = self[word] + self[f"\n{key[len(word) :]}"]
        else:
            ids = np.array(self.tokenizer.encode(piece, add_special_tokens=False).ids, "<u4").tobytes()
        self[key] = ids
        return ids


class Encoder:
    """Encodes texts as the tokenizer itself does, word by word from a cache of
    bounded size. It is for tokenizers that split texts into words before they
    merge; the strings of special tokens count as ordinary text."""

    def __init__(self, path: str) -> None:
        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = True
        self.pieces = _Pieces(tokenizer)

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        if len(self.pieces) > CACHED_PIECES:
            self.pieces.clear()
        first, *rest = _CUT.split(text or "") if _SPACE_RUN.search(text or "") else (text or "").split(" ")
        return b"".join([self.pieces[f"\n{first}"], *map(self.pieces.__getitem__, rest)])


@cache
def encoder(path: str) -> Encoder:
    """One encoder for each worker process and tokenizer file."""
    return Encoder(path)
