"""Encoding whole texts word by word, so that repeated words are encoded once per worker.

The SentencePiece tokenizer never merges symbols across certain spaces; cutting a text there and
joining the pieces' ids gives exactly the ids of the whole text."""

from __future__ import annotations

import re
from collections.abc import Callable

#: Words kept per Python worker (roughly 40 MB); beyond it the cache starts anew.
MAX_WORDS = 200_000
#: Longer words are rarely seen twice.
MAX_LENGTH = 64


class WordCache:
    """``encode(words)`` returns the encoded bytes of each word, taken with a space before it.

    ``cut`` splits a text at the spaces where it may be cut.  ``odd`` matches a word that plain
    splitting at every space may have cut off wrongly."""

    def __init__(self, encode: Callable[[list[str]], list[bytes]], space: str, cut: str, odd: str):
        self.encode, self.space = encode, space
        self.cut, self.odd = re.compile(cut), re.compile(odd).match
        self.known: dict[str, bytes] = {}

    def __call__(self, text: str) -> bytes:
        """The encoded bytes of ``text`` with a space before it."""
        words = text.split(self.space)
        found = [*map(self.known.get, words)]
        if None in found:
            missing = {w for w, f in zip(words, found) if f is None}
            if any(map(self.odd, missing)):
                words = self.cut.split(text)
                found = [*map(self.known.get, words)]
                missing = {w for w, f in zip(words, found) if f is None}
            # Words that hold further spaces would run into their neighbours when encoded together.
            alone = {w for w in missing if self.space in w or self.odd(w)}
            plain = [*(missing - alone)]
            own = dict(zip(plain, self.encode(plain))) if plain else {}
            own |= {w: self.encode([w])[0] for w in alone}
            found = [own[w] if f is None else f for w, f in zip(words, found)]
            if len(self.known) > MAX_WORDS:
                self.known.clear()
            self.known.update((w, b) for w, b in own.items() if len(w) <= MAX_LENGTH and not self.odd(w))
        return b"".join(found)
