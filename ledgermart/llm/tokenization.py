"""Token ids of whole texts, encoding each distinct word once.

A tokenizer's merges never cross the blank before a word, nor the change from
letters to punctuation, so a text's ids are its pieces' ids in a row. Pieces repeat
far more than texts do; each is encoded once and remembered. Strings of added tokens,
such as the end of a text, are found first, as the tokenizer does.
"""

from __future__ import annotations

import re
from array import array

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

# Places inside a blank-free piece where a tokenizer always splits: letters or
# digits before ASCII punctuation or a line break, and a line break before the rest.
# A tokenizer that lower-cases makes two characters of İ; punctuation joins the second.
_CUT = re.compile(r"(?<=[^\W_İ])(?=[\n!-/:-@\[-`{-~])|(?<=\S\n)(?=\S)")
_BLANK = re.compile(r" (?=\S)")
_BLANK_IN_RUN = re.compile(r" (?:\s|$)")
_LATIN = [c for c in map(chr, range(0x41, 0x100)) if c.isalpha() and c not in "ªµº"]
_LATIN_WORD = re.compile(f" ?[{''.join(_LATIN)}]+")
REMEMBERED_PIECES = 400_000  # about 80 MB; then the memory starts anew

_encoders: dict[int, TextEncoder] = {}


class TextEncoder:
    """Encodes like `Tokenizer.encode(text, add_special_tokens=False)`."""

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        added = self.tokenizer.get_added_tokens_decoder()
        self.added = {t.content: array("I", [i]).tobytes() for i, t in added.items()}
        # the longest first, where one begins like another
        self.added_token = re.compile(f"({'|'.join(map(re.escape, sorted(self.added, key=len, reverse=True)))})")
        # tokens that take blanks along, or depend on what is around them
        self.in_context = any(t.lstrip or t.rstrip or t.single_word or t.normalized for t in added.values())
        self.known: dict[str, bytes] = {}
        # how the merges' input spells each Latin letter, and a blank before a word
        self.spelling = {ord(c): self._spell(c) for c in _LATIN}
        self.spelling[ord(" ")] = self._spell(" a").removesuffix(self._spell("a"))

    def _spell(self, text: str) -> str:
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        return "".join(x for x, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text))

    def encode_all(self, texts: list[str | None]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text; a null is empty."""
        if len(self.known) > REMEMBERED_PIECES:
            self.known.clear()
        return [self._encode(text) if text else b"" for text in texts]

    def _encode(self, text: str) -> bytes:
        if self.in_context:
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        if not any(token in text for token in self.added):
            return self._encode_words(text)
        return b"".join(self.added[part] if at % 2 else self._encode_words(part)
                        for at, part in enumerate(self.added_token.split(text)) if part)

    def _encode_words(self, text: str) -> bytes:
        """Cut before each blank that a word follows, then look the pieces up."""
        parts = _BLANK.split(text) if _BLANK_IN_RUN.search(text) else text.split(" ")
        pieces = [parts[0], *[" " + part for part in parts[1:]]]
        found = list(map(self.known.get, pieces))
        if None in found:
            found = [self._piece(p) if ids is None else ids for p, ids in zip(pieces, found)]
        return b"".join(found)

    def _piece(self, piece: str) -> bytes:
        ids = self.known.get(piece)
        if ids is None:
            parts = [piece] if piece[1:].isalpha() else _CUT.split(piece)
            if len(parts) == 1:
                ids = self._merge(piece)
            else:
                ids = b"".join(map(self._piece, parts))
            self.known[piece] = ids
        return ids

    def _merge(self, piece: str) -> bytes:
        if _LATIN_WORD.fullmatch(piece):
            ids = [t.id for t in self.tokenizer.model.tokenize(piece.translate(self.spelling))]
        else:
            ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
        return array("I", ids).tobytes()


def encoder(tokenizer_json: str) -> TextEncoder:
    """This process's encoder for the tokenizer; it keeps what it has learned."""
    key = hash(tokenizer_json)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = TextEncoder(tokenizer_json)
    return _encoders[key]


def encode_column(texts: pa.Array, tokenizer_json: str, end_id: int) -> list[bytes]:
    """Ids of each text followed by end_id."""
    end = np.array([end_id], "<u4").tobytes()
    return [ids + end for ids in encoder(tokenizer_json).encode_all(texts.to_pylist())]
