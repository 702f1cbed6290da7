"""Fast encoding for tokenizers that never join what white space separates."""

from __future__ import annotations

import os
import unicodedata

import numpy as np

#: Distinct words that an encoder remembers.
KNOWN_WORDS = 700_000


class _Numbers(dict):
    """Numbers words as they are first looked up."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _byte_letters() -> dict[int, str]:
    """The character that byte-level vocabularies write for each byte: itself if it is printable, else one from 256 on."""
    shown = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    hidden = (b for b in range(256) if b not in shown)
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordEncoder:
    """Gives the ids that the tokenizer gives, but encodes each distinct word only once.

    It suits byte-level tokenizers that lower-case texts and split them at white space, and between
    letters and punctuation. Words of letters, with or without a closing comma or full stop,
    go straight to the tokenizer's model; all others take its whole way.
    """

    def __init__(self, tokenizer: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.model, self.letters = self.tokenizer.model, _byte_letters()
        self.closing = {mark: self._whole(mark) for mark in ",."}
        self.forget()

    def forget(self) -> None:
        self.number, self.ids, self.end = _Numbers(), np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """The token ids of each UTF-8 text."""
        if len(self.number) > KNOWN_WORDS:
            self.forget()
        # A special token's string counts only as it is written, so such a text keeps its case.
        words = [(t.lower() if b"<|" not in t else t).split() for t in texts]
        numbers = [np.fromiter(map(self.number.__getitem__, w), np.int64, len(w)) for w in words]
        self._learn()
        joined = np.concatenate([np.zeros(0, np.int64), *numbers])
        end = self.end[joined + 1]
        size = end - self.end[joined]
        last = np.append(0, np.cumsum(size))
        ids = self.ids[np.repeat(end - last[1:], size) + np.arange(last[-1])]
        return np.split(ids, last[np.cumsum([len(w) for w in words])][:-1]) if texts else []

    def _learn(self) -> None:
        known = len(self.end) - 1
        if len(self.number) > known:
            new = [self._word(w.decode("utf-8", "replace")) for w in list(self.number)[known:]]
            self.end = np.append(self.end, self.end[-1] + np.cumsum([len(ids) for ids in new]))
            self.ids = np.append(self.ids, np.array([i for ids in new for i in ids], np.uint32))

    def _word(self, word: str) -> list[int]:
        stem = word[:-1] if word[-1] in self.closing else word
        if not stem.isalpha() or stem != stem.lower() or not unicodedata.is_normalized("NFC", stem):
            return self._whole(word)
        shown = stem if stem.isascii() else stem.encode().decode("latin-1").translate(self.letters)
        ids = [token.id for token in self.model.tokenize(shown)]
        return ids if stem is word else ids + self.closing[word[-1]]

    def _whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids
