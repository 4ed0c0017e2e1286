"""Token ids of words encoded together against those of whole texts."""

from __future__ import annotations

import random

import numpy as np
from tokenizers import Tokenizer

from moodlens.llm.jobs import tokenizer_file
from moodlens.llm.tokens import WordTokens


def test_ids_are_the_tokenizers_own():
    plain = Tokenizer.from_file(tokenizer_file())
    rnd = random.Random(1)
    parts = [" ", "  ", "\n", "\t", "a", "Foo", "é", "Ġ", "\xa0", "漢字", "123", "'s", "...", "\r\n", "</s>", "́", "\x00", "<|endoftext|>"]
    texts = ["", *("".join(rnd.choices(parts, k=rnd.randrange(30))) for _ in range(3000))]
    want = [np.array(x.ids, "<u4").tobytes() for x in plain.encode_batch_fast(texts, add_special_tokens=False)]
    assert WordTokens(tokenizer_file()).encode(texts) == want
