"""Token ids of whole texts, found word by word.

The tokenizers served here drop white space, so the ids of a text are the ids
of its words in a row. Words repeat far more than texts do: each worker keeps
the ids of those it has seen and calls the tokenizer for new ones only.
"""

from __future__ import annotations

import re
from array import array

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

#: Bytes of words and ids that each worker keeps, and what the entry of a word takes besides.
REMEMBERED, ENTRY = 64 << 20, 180
#: Letters whose lower case and composition need no context, with at most one mark behind them.
PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")
PROBES = ("Word", "straßen", "ÉTÉ", "año", "a")


class WordIds(dict):
    """Maps a word (UTF-8, no ASCII white space) to its ids as packed bytes."""

    def __init__(self, definition: str, end_id: int = 0):
        super().__init__()
        self.held = 0
        self.tokenizer = Tokenizer.from_str(definition)
        self.byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        top = max(end_id, *self.tokenizer.get_vocab(with_added_tokens=True).values())
        self.code = "H" if top < 1 << 16 else "I"
        self.dtype = np.dtype(self.code).newbyteorder("<")
        joined = self._encode(" \n".join(PROBES))
        if joined != [i for word in PROBES for i in self._encode(word)]:
            raise ValueError("this tokenizer keeps white space; its ids cannot be found word by word")
        self.direct = all(self._letters(word) == self._encode(word) for word in PROBES)
        self.marks = {mark: array(self.code, self._encode(mark)).tobytes() for mark in ("", ".", ",")}

    def _encode(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _letters(self, word: str) -> list[int]:
        """A word of letters is one pre-token, so it can go straight to the model."""
        word = word.lower()
        piece = word if word.isascii() else self.byte_level.pre_tokenize_str(word)[0][0]
        return [token.id for token in self.tokenizer.model.tokenize(piece)]

    def __missing__(self, word: bytes) -> bytes:
        if self.held >= REMEMBERED:
            self.clear()
            self.held = 0
        text = word.decode()
        plain = PLAIN.fullmatch(text) if self.direct else None
        if plain is None:
            packed = array(self.code, self._encode(text)).tobytes()
        elif (core := plain[1].lower()) != text:
            packed = self[core.encode()] + self.marks[plain[2]]
        else:
            packed = array(self.code, self._letters(core)).tobytes()
        self[word] = packed
        self.held += ENTRY + len(word) + len(packed)
        return packed

    def text_ids(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.encode().split()))


_LOADED: dict[tuple[int, int], WordIds] = {}


def word_ids(definition: str, end_id: int = 0) -> WordIds:
    """One instance for each worker process, kept from task to task."""
    key = (hash(definition), end_id)
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = WordIds(definition, end_id)
    return _LOADED[key]
