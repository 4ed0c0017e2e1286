"""Fast token ids for whole texts, exactly as the tokenizer gives them.

A byte-level tokenizer starts a new piece at every single space that a visible
character follows, so the text between two such spaces always has the same ids.
Words repeat, so their ids are kept per process and only new words are encoded,
many in one text, whose ids are cut where a token starts with a space.  Texts that
hold one of the tokenizer's special tokens are encoded whole.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

#: Words whose ids a process keeps; beyond that it starts afresh.
MOST_KEPT = 250_000

#: New words that are encoded as one text.
TOGETHER = 5_000


#: How byte-level vocabularies write a space.
SPACE = "\u0120"


class WordTokens:
    """Token ids by a tokenizer file, as little-endian unsigned 32-bit bytes."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.kept: dict[str, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.has_space = np.zeros(max(vocabulary.values()) + 1, bool)
        self.has_space[[i for token, i in vocabulary.items() if token.startswith(SPACE)]] = True

    def _ids(self, texts: Sequence[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(list(texts), add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def _word_ids(self, words: list[str]) -> list[bytes]:
        """The ids of words that follow a space each; one by one if the cuts don't fit the words."""
        ids = self._ids(["".join([f" {w}" for w in words])])[0]
        starts = (4 * np.nonzero(self.has_space[np.frombuffer(ids, "<u4")])[0]).tolist()
        if len(starts) != len(words):
            return self._ids([f" {w}" for w in words])
        return [ids[a:b] for a, b in zip(starts, [*starts[1:], len(ids)])]

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """The ids of each text."""
        if len(self.kept) > MOST_KEPT:
            self.kept.clear()
        apart = {k for k, text in enumerate(texts) if any(token in text for token in self.special)}
        kept, split = self.kept, [[""] if k in apart else t.split(" ") for k, t in enumerate(texts)]
        new = list(set().union(*(words[1:] for words in split)).difference(kept))
        new = [w for w in new if w and not w[0].isspace()]
        for at in range(0, len(new), TOGETHER):
            part = new[at : at + TOGETHER]
            kept.update(zip(part, self._word_ids(part)))
        heads = self._ids([words[0] for words in split])
        out: list[bytes | None] = []
        for head, words in zip(heads, split):
            try:
                out.append(head + b"".join([kept[w] for w in words[1:]]))
            except KeyError:  # several blanks in a row: not split at single spaces
                out.append(None)
        whole = [k for k, ids in enumerate(out) if ids is None or k in apart]
        for k, ids in zip(whole, self._ids([texts[k] for k in whole])):
            out[k] = ids
        return out


@lru_cache(maxsize=2)
def word_tokens(path: str) -> WordTokens:
    """The process's own :class:`WordTokens` of a tokenizer file."""
    return WordTokens(path)
