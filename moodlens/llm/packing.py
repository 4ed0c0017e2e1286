"""Packing token sequences under several limits at once.

Examples go into sequences with a limit on tokens, on segments (pieces of
examples) and on tokens that bear loss.  An open sequence takes the example whose
needs have the largest dot product with the room that is left, so that long
examples and examples of the scarcer kind go first.  An example may be cut to
fill the rest.  Each task packs its own rows from a pool of bounded size; no row
is shuffled.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

from moodlens.llm.batches import parts
from moodlens.llm.tokens import word_tokens

#: Texts and characters that are encoded together.
TEXTS, CHARS = 256, 500_000

SCHEMA = (
    "{id} {type}, start long, length long, loss_tokens long, ids_crc32 long, "
    "doc_tokens long, sequence_id long, offset long"
)


@dataclass(frozen=True)
class Limits:
    """What a sequence holds at most."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048


@dataclass
class Piece:
    """Tokens ``start`` and following of an example: their ids, and a byte 1 for each that bears loss."""

    owner: object
    start: int
    ids: bytes
    loss: bytes
    doc_tokens: int

    def needs(self) -> tuple[int, int, int]:
        return len(self.loss), 1, self.loss.count(1)

    def cut(self, n: int) -> tuple[Piece, Piece]:
        """The first ``n`` tokens and the rest."""
        return (
            Piece(self.owner, self.start, self.ids[: 4 * n], self.loss[:n], self.doc_tokens),
            Piece(self.owner, self.start + n, self.ids[4 * n :], self.loss[n:], self.doc_tokens),
        )

    def most(self, tokens: int, loss_tokens: int) -> int:
        """The longest prefix within both limits."""
        n = min(tokens, len(self.loss))
        if self.loss.count(1, 0, n) > loss_tokens:
            n = int(np.searchsorted(np.cumsum(np.frombuffer(self.loss[:n], np.uint8), dtype=np.int64), loss_tokens, "right"))
        return n


def fill(pieces: Iterable[Piece], limits: Limits, pool_size: int = 1024, pool_tokens: int = 2_000_000) -> Iterator[list[Piece]]:
    """Sequences that hold every token of ``pieces`` once, each a list of pieces.

    At most ``pool_size`` pieces wait at a time, and with more than ``pool_tokens``
    tokens no further one joins them: long pieces would pile up, since short ones
    fit first.  Tokens that bear loss fit in any sequence as long as
    ``limits.loss_tokens`` is at least 1.
    """
    most = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
    pool: list[Piece | None] = []
    needs = np.full((pool_size, 3), np.inf)

    def one() -> list[Piece]:
        """Take pieces out of the pool until nothing fits, then cut one to fill the rest."""
        room, taken = most.copy(), []
        while room[0] >= 1 and room[1] >= 1:
            fits = (needs <= room).all(axis=1)
            if fits.any():
                k = int(np.argmax(np.where(fits, np.where(fits[:, None], needs, 0) @ (room / most**2), -1)))
                taken.append(pool[k])
                room -= needs[k]
                pool[k], needs[k] = None, np.inf
                continue
            k = int(np.argmax(np.where(np.isfinite(needs[:, 0]), needs[:, 0], -1)))
            n = pool[k].most(int(room[0]), int(room[2])) if k < len(pool) and pool[k] else 0
            if not n:
                break
            first, pool[k] = pool[k].cut(n)
            taken.append(first)
            needs[k] = pool[k].needs()
            break
        return taken

    free: list[int] = []
    for piece in pieces:
        while np.where(np.isfinite(needs[:, 0]), needs[:, 0], 0).sum() > pool_tokens:
            yield one()
            free = [k for k, p in enumerate(pool) if p is None]
        if len(pool) < pool_size:
            pool.append(piece)
            needs[len(pool) - 1] = piece.needs()
            continue
        while not free:
            yield one()
            free = [k for k, p in enumerate(pool) if p is None]
        k = free.pop()
        pool[k], needs[k] = piece, piece.needs()
    while np.isfinite(needs[:, 0]).any():
        yield one()


def trim(sequence: list[Piece], tokens: int) -> Iterator[list[Piece]]:
    """A sequence that is not full, as sequences whose lengths are powers of two and need no padding."""
    left = sum(len(p.loss) for p in sequence)
    if left == tokens:
        yield sequence
        return
    waiting = sequence[::-1]
    while left:
        size = 1 << (left.bit_length() - 1)
        left -= size
        part = []
        while size:
            piece = waiting.pop()
            if len(piece.loss) > size:
                piece, rest = piece.cut(size)
                waiting.append(rest)
            part.append(piece)
            size -= len(piece.loss)
        yield part


def pack_texts(
    rows: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text: str = "text", prompt: str | None = None,
    limits: Limits = Limits(), end_id: int = 1,
) -> DataFrame:
    """Token sequences of the texts of ``rows``, one output row per piece.

    A row's tokens are those of its ``prompt`` column, if one is named, which
    bear no loss, then those of ``text`` and ``end_id``, which do.  Returns the
    id column, ``start`` (tokens of its row before the piece), ``length``,
    ``loss_tokens``, ``ids_crc32`` (of the ids as little-endian unsigned 32-bit
    numbers), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.
    Sequences have ``limits.tokens`` tokens or a power of two, so none needs
    padding.  NULL counts as empty text, which still has its end id; rows that
    repeat are packed each for itself; an empty table gives no rows.
    """
    names = [id_column, text, *([prompt] if prompt else [])]
    kind = rows.schema[id_column].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[Piece]:
        words = word_tokens(tokenizer_file)
        encode = words.encode
        for batch in batches:
            for some in parts(batch["text"], TEXTS, CHARS):
                part = batch.iloc[some]
                bodies = encode([t or "" for t in part["text"]])
                heads = encode([t or "" for t in part["prompt"]]) if prompt else [b""] * len(part)
                for owner, head, body in zip(part["owner"].tolist(), heads, bodies):
                    n, m = len(head) // 4, len(body) // 4 + 1
                    yield Piece(None if pd.isna(owner) else owner, 0, head + body + end, b"\0" * n + b"\1" * m, n + m)
        words.kept.clear()  # the process may go on with other work

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sequence_id, out = TaskContext.get().partitionId() << 40, []
        for filled in fill(pieces(batches), limits):
            for sequence in trim(filled, limits.tokens):
                offset = 0
                for p in sequence:
                    n = len(p.loss)
                    out.append((p.owner, p.start, n, p.loss.count(1), zlib.crc32(p.ids), p.doc_tokens, sequence_id, offset))
                    offset += n
                sequence_id += 1
            if len(out) > 10_000:
                yield pd.DataFrame(out, columns=columns)
                out = []
        yield pd.DataFrame(out, columns=columns)

    schema = SCHEMA.format(id=f"`{id_column}`", type=kind)
    columns = [id_column, *(c.split()[0] for c in SCHEMA.split(", ")[1:])]
    named = rows.select(*[rows[f"`{n}`"].alias(a) for n, a in zip(names, ("owner", "text", "prompt"))])
    return named.mapInPandas(pack, schema)
