"""Token ids of whole texts as packed little-endian 32-bit integers.

A byte-level tokenizer never forms a token across the border between a word
and the white space or mark after it. Each text is cut at such borders,
every distinct piece is encoded once and kept, and a text's ids are the joined
ids of its pieces. That gives the same ids as encoding the text in one go.
Texts with rare kinds of white space, for which the border rule does not hold,
are encoded whole.

Most new pieces are a single word, which the tokenizer's rules for splitting text
leave whole. Those go straight to its merge model, at a third of the cost.
"""

from __future__ import annotations

import codecs
import os
import re
import struct
import sys
import types
from collections.abc import Iterator

import numpy as np

ID_BYTES = 4
# White space with the Latin letters after it where those end a word or stand
# before an ASCII mark or digit, else with all up to the next white space.
_LATIN = "A-Za-z" + "".join(f"{chr(a)}-{chr(b)}" for a, b in ((0xC0, 0xD6), (0xD8, 0xF6), (0xF8, 0x24F)))
_PIECES = re.compile(
    rf"[ \n\t\r]*(?:[{_LATIN}]++(?=[\x00-@\[-`{{-\x7f]|\Z)|[^ \n\t\r]+)|[ \n\t\r]+")
_WORD = re.compile(rf"[ \n\t\r]?[{_LATIN}]+")
# The merge model sees a byte as a character: its own if that is visible, else one from U+0100 on.
_VISIBLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_HIDDEN = [byte for byte in range(256) if byte not in _VISIBLE]
_BYTE_CHARACTERS = "".join(chr(byte if byte in _VISIBLE else 0x100 + _HIDDEN.index(byte)) for byte in range(256))
# Unicode white space besides space, tab, line feed and carriage return.
_RARE_SPACE = re.compile("[" + "".join(map(chr, (
    0x0B, 0x0C, 0x1C, 0x1D, 0x1E, 0x1F, 0x85, 0xA0, 0x1680, 0x180E, *range(0x2000, 0x200C),
    0x2028, 0x2029, 0x202F, 0x205F, 0x3000, 0xFEFF))) + "]")


class TextEncoder:
    """Encodes texts with a tokenizer file; keeps about ``cache_size`` pieces, those in use first."""

    def __init__(self, tokenizer_file: str, cache_size: int = 400_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._model = self._tokenizer.model
        self._cache_size = cache_size
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}  # pieces go back to the known ones when they are met again

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, dtype="<u4").tobytes() for x in found]

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        """The ids of each word: letters with at most one white-space character before them."""
        characters, _ = codecs.charmap_decode("\0".join(words).encode(), "strict", _BYTE_CHARACTERS)
        tokenize = self._model.tokenize
        for word, seen in zip(words, characters.split(_BYTE_CHARACTERS[0])):
            # A space belongs to the word after it; other white space stands alone.
            tokens = tokenize(seen[0]) + tokenize(seen[1:]) if word[0] in "\n\t\r" else tokenize(seen)
            yield struct.pack(f"<{len(tokens)}I", *[token.id for token in tokens])

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text``; a null text has none."""
        if not text:
            return b""
        if _RARE_SPACE.search(text):
            return self._encode([text])[0]
        pieces, known = _PIECES.findall(text), self._known
        try:
            return b"".join(map(known.__getitem__, pieces))
        except KeyError:
            if 2 * len(known) > self._cache_size:
                self._older, self._known = known, {}
                known = self._known
            words, others = [], []
            for piece in set(pieces).difference(known):
                if piece in self._older:
                    known[piece] = self._older[piece]
                    continue
                (words if _WORD.fullmatch(piece) else others).append(piece)
            known.update(zip(words, self._encode_words(words)))
            known.update(zip(others, self._encode(others)))
            return b"".join(map(known.__getitem__, pieces))


def encoder_for(tokenizer_file: str) -> TextEncoder:
    """This process's encoder for a file, so that tasks share the pieces encoded so far.

    Functions reach the workers with a copy of this module each, so the encoders
    are held by a module of their own.
    """
    held = sys.modules.setdefault("_text_encoders", types.ModuleType("_text_encoders")).__dict__
    if tokenizer_file not in held:
        held[tokenizer_file] = TextEncoder(tokenizer_file)
    return held[tokenizer_file]


def default_tokenizer_file() -> str:
    """The 50k byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
