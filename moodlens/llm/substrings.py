"""Removing passages that occur earlier in the corpus, found by sorting suffixes.

A string of ``WINDOW`` bytes is repeated if it also starts earlier.  Its anchor is
the place in it whose next ``GRAM`` bytes have the smallest hash; equal strings have
equal anchors, and neighbouring strings mostly share one, so only the suffixes that
begin at anchors are sorted.  Anchors whose bytes occur once are left out before
that.  The others go to buckets by their leading bytes, with boundaries sampled by
Spark.  A bucket sorts its suffixes, and what precedes them, by multikey quicksort,
and strings that agree on both sides of their anchors are the same.  Strings that may go on
beyond the boundary of a bucket are compared once more by their hashes, of which
each bucket has one at most.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodlens.plans.common import materialize

WINDOW, GRAM = 100, 32
REACH = WINDOW - GRAM  # how far before its anchor a string can begin

#: Suffixes in a bucket, about; texts are read this many bytes at a time.
BUCKET, CHUNK = 100_000, 1 << 21

#: Bits for a position while anchors are sought, and the bytes searched at a time, which they can count.
PLACE_BITS = 24
PIECE = 1 << 22

RECORD = "lead binary, doc_id long, at long, least int, most int, around binary"


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """64-bit hashes of all GRAM bytes in a row, doubling the length hashed."""
    hashes, power, length = data.astype(np.uint64) + np.uint64(1), 0x9E3779B97F4A7C15, 1
    while length < GRAM:
        hashes = hashes[:-length] * np.uint64(power) + hashes[length:]
        power, length = power * power % (1 << 64), 2 * length
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(32))


def anchors(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchors of all strings of WINDOW bytes within texts that end at ``ends``.

    Returns their positions, how far before them their strings begin (least and
    most), and the hashes of their grams.  Long data is searched in pieces that
    overlap, so an anchor there can come twice, each time with other strings.
    """
    step = PIECE - WINDOW + 1
    found = []
    for offset in range(0, max(1, len(data) - WINDOW + 1), step):
        near = ends[(ends > offset) & (ends < offset + PIECE)] - offset
        place, *others = _anchors(data[offset : offset + PIECE], near)
        found.append((place + offset, *others))
    return tuple(map(np.concatenate, zip(*found)))


def _anchors(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """:func:`anchors` of at most PIECE bytes."""
    if len(data) < WINDOW:
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),)
    hashes = _gram_hashes(data)
    low = np.uint64((1 << PLACE_BITS) - 1)
    best, span = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64), 1
    while 2 * span <= REACH + 1:
        best, span = np.minimum(best[:-span], best[span:]), 2 * span
    rest = REACH + 1 - span
    best = np.minimum(best[: len(best) - rest], best[rest:])
    inside = np.ones(len(best), bool)
    for end in ends:
        inside[max(0, end - WINDOW + 1) : end] = False
    starts = np.nonzero(inside)[0]
    at = (best[starts] & low).astype(np.int64)
    first = np.nonzero(np.r_[True, at[1:] != at[:-1]][: len(at)])[0]
    last = np.r_[first[1:], len(at)] - 1 if len(first) else first
    place = at[first]
    return place, place - starts[last], place - starts[first], hashes[place]


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray]]:
    """Rows with their texts' bytes, joined, and where each text ends; one long text makes a chunk of its own."""
    for batch in batches:
        texts = [(t or "").encode("utf-8", "replace") for t in batch["text"]]
        sizes = np.cumsum([0, *map(len, texts)])
        cuts = [0]
        for k in range(1, len(texts) + 1):
            if k == len(texts) or sizes[k + 1] - sizes[cuts[-1]] > CHUNK:
                part = slice(cuts[-1], k)
                yield batch.iloc[part], np.frombuffer(b"".join(texts[part]), np.uint8), sizes[cuts[-1] + 1 : k + 1] - sizes[cuts[-1]]
                cuts.append(k)


def _mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Anchors, the ``key`` under which they are counted, and whether the task ``knows`` already that their gram is repeated.

    One anchor with a repeated gram is filed under the gram, to tell other tasks.  The
    task's others need no counting and are filed under their document, so that a
    passage that very many documents share costs the gram's task few rows.
    """
    told = np.empty(0, np.int64)
    for rows, data, ends in _chunks(batches):
        place, _, _, hashes = anchors(data, ends)
        row = np.searchsorted(ends, place, "right")
        starts = np.r_[0, ends[:-1]]
        doc_id, gram = rows["doc_id"].to_numpy()[row], hashes.view(np.int64)
        grams, first, kind, count = np.unique(gram, return_index=True, return_inverse=True, return_counts=True)
        old = np.isin(grams, told, assume_unique=True)
        known, tells = (old | (count > 1))[kind], np.zeros(len(gram), bool)
        tells[first[~old]] = True
        told = np.union1d(told, grams[count > 1])
        yield pd.DataFrame({
            "key": np.where(known & ~tells, doc_id, gram), "known": known, "doc_id": doc_id, "at": (place - starts[row]).astype(np.int32),
        })


def _cut_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The suffixes at the listed anchors: WINDOW bytes from there on and REACH before, as far as their strings go."""
    for rows, data, ends in _chunks(batches):
        place, least, most, _ = anchors(data, ends)
        starts = np.r_[0, ends[:-1]]
        wanted = np.zeros(len(data) + 1, bool)
        for start, end, places in zip(starts, ends, rows["places"]):
            own = start + np.asarray(places, np.int64)
            wanted[own[own < end]] = True  # another row with the same id may be longer
        listed = wanted[place]
        place, least, most = place[listed], least[listed], most[listed]
        row = np.searchsorted(ends, place, "right")
        padded = np.concatenate([np.zeros(REACH, np.uint8), data, np.zeros(WINDOW, np.uint8)])
        for k in range(0, len(place), 20_000):
            p, lo, hi, own = place[k : k + 20_000], least[k : k + 20_000], most[k : k + 20_000], row[k : k + 20_000]
            offset = np.arange(REACH + WINDOW)
            around = padded[p[:, None] + offset]
            around[(offset < REACH - hi[:, None]) | (offset >= REACH + WINDOW - lo[:, None])] = 0
            packed = around.tobytes()
            size = REACH + WINDOW
            yield pd.DataFrame({
                "lead": [packed[j + REACH : j + REACH + GRAM] for j in range(0, len(packed), size)],
                "doc_id": rows["doc_id"].to_numpy()[own], "at": p - starts[own], "least": lo.astype(np.int32),
                "most": hi.astype(np.int32), "around": [packed[j : j + size] for j in range(0, len(packed), size)],
            })


def multikey_order(rows: np.ndarray) -> np.ndarray:
    """Order of byte rows by multikey quicksort, eight bytes a key: only rows that tie on one key are sorted by the next."""
    width = -rows.shape[1] % 8
    keys = np.ascontiguousarray(np.pad(rows, ((0, 0), (0, width)))).view(">u8").astype(np.uint64)
    order, tied, group = np.arange(len(rows)), np.arange(len(rows)), np.zeros(len(rows), np.int64)
    for key in keys.T:
        own = order[tied]
        ranked = np.lexsort((key[own], group[tied]))
        order[tied] = own = own[ranked]
        same = (key[own][1:] == key[own][:-1]) & (group[tied][1:] == group[tied][:-1])
        group[tied] = np.cumsum(np.r_[True, ~same])
        tied = tied[np.r_[False, same] | np.r_[same, False]]
        if not len(tied):
            break
    return order


def _common(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted order, and how many leading bytes each row there shares with the one before."""
    order = multikey_order(rows)
    ranked = rows[order]
    differ = ranked[1:] != ranked[:-1]
    shared = np.where(differ.any(axis=1), differ.argmax(axis=1), rows.shape[1])
    return order, np.r_[-1, shared][: len(rows)]


def repeats(around: np.ndarray, least: np.ndarray, most: np.ndarray, edge: np.ndarray,
            place: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Repeated strings of suffixes that are given in corpus order.

    ``place`` numbers the places of the suffixes, if some share one: a string that
    is at the place of the first of its kind does not repeat it.

    Per suffix: how far before the anchor its last and its first repeated string
    begin (-1: none).  Then the other strings of the suffixes in ``edge``: their
    suffixes, and how far before the anchor they begin.
    """
    after, after_shared = _common(around[:, REACH:])
    before, before_shared = _common(around[:, :REACH][:, ::-1])
    nearest, farthest = (np.full(len(around), -1, np.int64) for _ in range(2))
    single = [np.empty(0, np.int64)]
    backs = [np.empty(0, np.int64)]
    right, left = np.empty(len(around), np.int64), np.empty(len(around), np.int64)
    for back in range(REACH + 1):
        own = np.nonzero((least <= back) & (back <= most))[0]
        if not len(own):
            continue
        right[after] = np.cumsum(after_shared < WINDOW - back)
        left[before] = np.cumsum(before_shared < back)
        kind = right[own] * (len(around) + 1) + left[own]
        kinds, first = np.unique(kind, return_index=True)
        again = np.ones(len(own), bool)
        again[first] = False
        if place is not None:
            again &= place[own] != place[own[first[np.searchsorted(kinds, kind)]]]
        hit = own[again]
        nearest[hit] = np.where(nearest[hit] < 0, back, nearest[hit])
        farthest[hit] = back
        new = own[~again & edge[own]]
        single.append(new)
        backs.append(np.full(len(new), back))
    return nearest, farthest, np.concatenate(single), np.concatenate(backs)


def _bucket(edges: bool) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Byte ranges ``doc_id, start, end`` that a bucket's repeated strings cover.

    With ``edges``, also those of strings that may be in the next bucket too, with
    their hashes: the first of each kind whose leading bytes are the bucket's first
    or last.
    """

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [b for b in batches if len(b)]
        if not rows:
            return
        bucket = pd.concat(rows, ignore_index=True).sort_values(["doc_id", "at"], ignore_index=True)
        around = np.frombuffer(b"".join(bucket["around"]), np.uint8).reshape(len(bucket), -1)
        edge = bucket["lead"].isin([bucket["lead"].min(), bucket["lead"].max()]).to_numpy() & edges
        shared = bucket.duplicated(["doc_id", "at"]).to_numpy()  # only where rows share an id
        place = np.cumsum(~shared) if shared.any() else None
        nearest, farthest, single, backs = repeats(around, bucket["least"].to_numpy(), bucket["most"].to_numpy(), edge, place)
        hit = nearest >= 0
        at, doc_id = bucket["at"].to_numpy(), bucket["doc_id"].to_numpy()
        yield pd.DataFrame({"doc_id": doc_id, "start": at - farthest, "end": at - nearest + WINDOW, "string": None})[hit]
        for k in range(0, len(single), 100_000):
            own, back = single[k : k + 100_000], backs[k : k + 100_000]
            start = at[own] - back
            strings = [
                hashlib.blake2b(around[row, REACH - b : REACH - b + WINDOW].tobytes(), digest_size=16).digest()
                for row, b in zip(own, back)
            ]
            yield pd.DataFrame({"doc_id": doc_id[own], "start": start, "end": start + WINDOW, "string": strings})

    return solve


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """``doc_id, start, end`` of bytes under strings that also start earlier; ranges may overlap."""
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    marked = texts.mapInPandas(_mark, "key long, known boolean, doc_id long, at int")
    again = F.col("known") | (F.count(F.lit(1)).over(Window.partitionBy("key")) > 1)
    places = (
        marked.withColumn("again", again).where("again").groupBy("doc_id").agg(F.collect_list("at").alias("places"))
    )
    suffixes = materialize(texts.join(places, "doc_id").mapInPandas(_cut_out, RECORD))
    buckets = suffixes.count() // BUCKET + 1
    solved = materialize(
        suffixes.repartitionByRange(buckets, "lead", "doc_id", "at")
        .mapInPandas(_bucket(edges=buckets > 1), "doc_id long, start long, end long, string binary")
    )
    order = F.rank().over(Window.partitionBy("string").orderBy("doc_id", "start"))
    across = solved.where("string is not null").withColumn("nth", order).where("nth > 1")
    ranges = ["doc_id", "start", "end"]
    return solved.where("string is null").select(ranges).union(across.select(ranges))


def _rest(text: str | None, ranges: np.ndarray | None) -> tuple[int, int, list, str]:
    data = (text or "").encode("utf-8", "replace")
    spans: list[list[int]] = []
    for start, end in sorted((r["start"], min(r["end"], len(data))) for r in (ranges if ranges is not None else ())):
        if spans and start <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], end)
        elif start < end:
            spans.append([start, end])
    kept, at = hashlib.sha256(), 0
    for start, end in [*spans, [len(data), len(data)]]:
        kept.update(data[at:start])
        at = end
    return len(data), sum(e - s for s, e in spans), [{"start": s, "end": e} for s, e in spans], kept.hexdigest()


def remove_repeats(docs: DataFrame) -> DataFrame:
    """What is left of every document without its repeated passages.

    Texts count as UTF-8 bytes.  A byte is removed if it lies in a string of
    WINDOW bytes that also starts in a document with a smaller id, or earlier in
    the same one.  Returns ``doc_id, n_bytes, n_removed, n_spans, kept_sha256``
    (of the bytes that stay) and ``spans``, the removed ranges.  NULL counts as
    empty; texts shorter than a string lose nothing, nor do rows without an id;
    ids are expected to be unique: rows that share one are versions of one document,
    which do not repeat each other at equal places and all lose the ranges of any of
    them; an empty table gives no rows.
    """
    ranges = repeated_ranges(docs).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))

    @F.pandas_udf("n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, kept_sha256 string")
    def rest(texts: pd.Series, ranges: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_rest(t, r) for t, r in zip(texts, ranges)], columns=["n_bytes", "n_removed", "spans", "kept_sha256"])

    joined = docs.select("doc_id", "text").join(ranges.withColumnRenamed("doc_id", "of"), F.col("doc_id") == F.col("of"), "left")
    cut = joined.select("doc_id", rest("text", "ranges").alias("cut"))
    return cut.select("doc_id", "cut.n_bytes", "cut.n_removed", F.size("cut.spans").cast("long").alias("n_spans"), "cut.kept_sha256", "cut.spans")
