"""Token ids of whole texts by way of their words, for tokenizers that never join words.

Text repeats its words, so a task encodes each word when it first meets it and then looks it up.
"""

from __future__ import annotations

import json
import re
import sys
from array import array

import tiktoken
from tokenizers import Tokenizer

#: Distinct words that a task remembers.
REMEMBERED = 500_000

#: Words of plain Latin letters, maybe with marks behind them: their pieces are known without the tokenizer's rules.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?|#*$%&]*)")

# Stands for the end of a word in the merge table; no UTF-8 text holds this byte.
_END = b"\xff"


def byte_of_symbol() -> dict[str, int]:
    """The byte that each printable symbol of a byte-level vocabulary stands for."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class WordEncoder(dict):
    """Maps a word without blanks to its ids as little-endian unsigned 32-bit integers.

    ``path`` is a tokenizer file with byte-pair merges, word ends marked ``</w>``, and lower-cased
    text.  Merges of plain words run on the same merge table in a faster encoder; all other words go
    through the tokenizer itself.
    """

    def __init__(self, path: str):
        super().__init__()
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        special = {t["content"] for t in content["added_tokens"]}
        symbol, ranks, self.sentence_ends = byte_of_symbol(), {}, []
        for piece, rank in content["model"]["vocab"].items():
            if piece not in special:
                core = piece.removesuffix("</w>")
                ranks[bytes(symbol[c] for c in core) + _END * (core != piece)] = rank
                if core != piece and core[-1] in ".!?":
                    self.sentence_ends.append(rank)
        self._merge = tiktoken.Encoding("words", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})._core_bpe.encode_single_piece

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        if plain := _PLAIN.fullmatch(word):
            ids = self._merge(plain[1].lower().encode() + _END)
            if plain[2]:
                ids = ids + self._merge(plain[2].encode() + _END)
        else:
            ids = self._tokenizer.encode(word, add_special_tokens=False).ids
        numbers = array("I", ids)
        if sys.byteorder == "big":
            numbers.byteswap()
        self[word] = found = numbers.tobytes()
        return found

    def encode(self, text: str) -> bytes:
        """The ids of a whole text."""
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))
