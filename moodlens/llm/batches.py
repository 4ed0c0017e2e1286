"""Cutting rows of texts into parts whose work fits in little memory."""

from __future__ import annotations

from collections.abc import Iterator, Sequence


def parts(texts: Sequence[str | None], rows: int, chars: int) -> Iterator[slice]:
    """Slices of at most ``rows`` texts that end once they hold ``chars`` characters; a longer text ends its part."""
    start = held = 0
    for at, text in enumerate(texts, 1):
        held += len(text or "")
        if at - start == rows or held >= chars or at == len(texts):
            yield slice(start, at)
            start, held = at, 0
