"""Token ids through the tokenizers library, each distinct word encoded once.

A byte-pair encoding never merges across word borders, so the ids of a text are those of its
words in order. Corpora repeat their words, and a worker keeps what it has encoded.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

#: Where each kind of vocabulary lets a text be cut without changing its ids.
#: Word vocabularies drop white space. Byte-level ones keep it, and a word owns the space before it.
WORDS = r"[^ \t-\r]+"
#: Unicode white space, as the tokenizers' patterns see it.
_WHITE = r" \t-\r\x85\xa0  -     　"
SPACED_WORDS = rf"[{_WHITE}]+(?![^{_WHITE}])| ?[^{_WHITE}]+|[{_WHITE}]"

#: Characters of distinct words that a worker keeps, and texts encoded together.
KEPT_CHARACTERS = 8_000_000
TEXTS = 128


class Encoder:
    """Turns texts into token ids, each id four bytes, little-endian."""

    def __init__(self, vocabulary: str, cut: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(vocabulary)
        # bytes.split() cuts at the same six characters as WORDS, in less than half the time.
        self._words = (lambda text: text.encode().split()) if cut == WORDS else re.compile(cut).findall
        self._known: dict[str | bytes, bytes] = {}
        self._characters = 0

    def encode(self, texts: list[str]) -> list[bytes]:
        out = []
        for lo in range(0, len(texts), TEXTS):
            cut = [self._words(text) for text in texts[lo : lo + TEXTS]]
            if self._characters > KEPT_CHARACTERS:
                self._known, self._characters = {}, 0
            new = list(set().union(*cut).difference(self._known))
            texts_of = [word.decode() if isinstance(word, bytes) else word for word in new]
            for word, found in zip(new, self._tokenizer.encode_batch_fast(texts_of, add_special_tokens=False)):
                self._known[word] = b"".join([i.to_bytes(4, "little") for i in found.ids])
            self._characters += sum(map(len, new))
            out += [b"".join(map(self._known.__getitem__, words)) for words in cut]
        return out


@lru_cache(maxsize=2)
def encoder(vocabulary: str, cut: str) -> Encoder:
    """The worker's encoder for a vocabulary, kept from task to task."""
    return Encoder(vocabulary, cut)
