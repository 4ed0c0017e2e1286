"""Removing repeated and nearly repeated lines across documents.

Lines are compared in normal form (lower case, single blanks).  Equal lines are one
line.  Different ones are linked if their edit similarity is high enough, and of each
connected group of lines one occurrence stays, the earliest.

To find such lines without comparing all, each is cut into blocks of a few words and
filed under each block.  By the pigeonhole principle a few edits leave some block
whole.  Where a line is cut depends on the words around the cut alone, so
an edit moves no cuts farther on.  Short lines are cut between letters as well, since
one letter may change all their words.  Lines that share a block are compared by
length and by the SimHash of the whole line, then by their text.

Many lines may share a common block.  Those are first compared with a few of them,
which joins most families of similar lines, and then each line with all others that
it is not yet connected to.  So every pair under every block is either compared or in
one group already.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from moodlens.llm.batches import parts
from moodlens.llm.bitcounts import bit_sums
from moodlens.llm.bitmap import bitmap_of, may_have
from moodlens.llm.components import components
from moodlens.llm.edits import within
from moodlens.plans.common import discard, materialize, materialize_only

#: A cut lies before a word whose hash is the least among so many on both sides: 1 for lines up to the first number of words, 2 for those above the second.
NEAR_CUTS, FAR_CUTS = 30, 22
#: Characters of a line at most that is also cut between letters, and the same two numbers for these cuts.
SHORT, NEAR_LETTERS, FAR_LETTERS = 50, 20, 12
#: Lines of so many characters or fewer can differ in one at most; they are filed under what is left without each of their letters.
TINY = 9

#: A line's SimHash has 256 bits, kept as four numbers.
PRINTS = ("print_0", "print_1", "print_2", "print_3")
#: Similar lines differ in about 27 of these bits, those with every tenth letter changed mostly in fewer than 92, and others in about 115.  Pairs that differ in more than this are not compared.
MAX_DISTANCE = 92

#: Lines under one key that are compared pair by pair at once.  Under keys that more have, lines of about one length are first compared with the first LEADERS of them.
FEW, LEADERS = 16, 2
#: Lines under crowded keys that a line is compared with before all others that are still in another group; that is mostly enough to connect a large family.
TURNS = 4
#: Lines of one key and length that one task compares with all others there.
PART = 20_000

#: Documents and characters that are marked together; the marks of a character take about 100 bytes meanwhile.
DOCUMENTS, CHARS = 500, 250_000
#: Lines of more characters are compared one pair at a time.
LONG = 1500


def normal(line: str) -> str:
    return " ".join(line.lower().split())


def _line_id(line: str) -> int:
    """64-bit hash, signed."""
    value = xxh64_intdigest(line.encode("utf-8", "replace"))
    return value - (1 << 64) if value >> 63 else value


def _mix(hashes: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers so that each bit depends on all."""
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
        hashes = (hashes ^ (hashes >> np.uint64(shift))) * np.uint64(factor)
    return hashes ^ (hashes >> np.uint64(33))


def _simhash(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For groups of ``sizes`` hashes in a row, the bits that most of the group have."""
    return np.packbits(2 * bit_sums(hashes.view(np.uint8), sizes) > sizes[:, None], axis=1).view("<u8").ravel().astype(np.uint64)


def _blocks(units: np.ndarray, line: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each block of the hashed words or letters of some lines, and the block's line; a unit said again at once counts once."""
    cut, new = np.ones(len(units), bool), np.r_[True, (units[1:] != units[:-1]) | (line[1:] != line[:-1])]
    for k in range(1, reach + 1):
        same = line[k:] == line[:-k]
        cut[:-k] &= ~(same & (units[k:] < units[:-k]))
        cut[k:] &= ~(same & (units[:-k] <= units[k:]))
    cut |= np.r_[True, line[1:] != line[:-1]]
    starts = np.nonzero(cut)[0]
    return _mix(np.add.reduceat(units * new, starts) + np.uint64(reach)), line[starts]


def _words(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of lines in normal form, and the line of each."""
    data = np.frombuffer("\n".join(lines).encode("utf-8", "replace"), np.uint8)
    gaps = np.nonzero((data == 32) | (data == 10))[0]
    starts, sizes = np.r_[0, gaps + 1], np.diff(np.r_[-1, gaps, len(data)])
    powers = np.cumprod(np.full(sizes.max(), 0x9E3779B97F4A7C15, np.uint64))
    within = np.arange(len(data)) - np.repeat(starts, sizes)[: len(data)]
    letters = data.astype(np.uint64)
    letters[gaps] = 0
    return _mix(np.add.reduceat(letters * powers[within], starts)), np.cumsum(np.r_[0, data[gaps] == 10])


def _letters(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of any three bytes in a row of each line, its ends included, and the line of each."""
    data = np.frombuffer("\n\n".join(["", *lines, ""]).encode("utf-8", "replace"), np.uint8).astype(np.uint64)
    inner = data[1:-1] != 10  # a triple around each byte of a line
    threes = _mix(data[:-2] << np.uint64(16) | data[1:-1] << np.uint64(8) | data[2:])
    return threes[inner], np.cumsum(data[1:-1] == 10)[inner] // 2


def marks(lines: list[str]) -> tuple[np.ndarray, list[np.ndarray]]:
    """SimHash of each line's distinct words, so that frequent ones don't outweigh the rest, and all keys of the line.

    Lines are in normal form and have a word at least.
    """
    words, line = _words(lines)
    count, length = np.bincount(line)[line], np.array([len(text) for text in lines])
    found = [_blocks(words[some], line[some], reach) for reach, some in ((1, count <= NEAR_CUTS), (2, count > FAR_CUTS)) if some.any()]
    for reach, some in ((1, (length >= TINY) & (length <= NEAR_LETTERS)), (2, (length > FAR_LETTERS) & (length <= SHORT))):
        if some.any():
            keys, at = _blocks(*_letters([lines[k] for k in np.nonzero(some)[0]]), reach)
            found.append((keys ^ np.uint64(1), np.nonzero(some)[0][at]))
    tiny = [(_line_id(lines[k][:at] + lines[k][at + 1 :]), k) for k in np.nonzero(length <= TINY + 1)[0] for at in range(length[k] + 1)]
    if tiny:
        less = np.array(tiny, np.int64)
        found.append((less[:, 0].view(np.uint64), less[:, 1]))
    keys, owner = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((keys, owner))
    keys, owner = keys[order], owner[order]
    fresh = np.r_[True, (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])]
    keys, owner = keys[fresh].view(np.int64), owner[fresh]
    ends = np.cumsum(np.bincount(owner, minlength=len(lines)))
    own = [keys[start:end] for start, end in zip(np.r_[0, ends[:-1]].tolist(), ends.tolist())]
    _, first = np.unique(_mix(words + line.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)), return_index=True)
    first.sort()
    words, sizes = words[first], np.bincount(line[first])
    prints = [_simhash(_mix(words + np.uint64(k)), sizes) for k in range(len(PRINTS))]
    return np.stack(prints).view(np.int64), own


def _distinct(text: str | None) -> dict[str, int]:
    """Normal forms of the lines with a word, and where each is first."""
    found: dict[str, int] = {}
    for at, line in enumerate((text or "").split("\n")):
        if form := normal(line):
            found.setdefault(form, at)
    return found


def _mark(batches: Iterator[pd.DataFrame], short: float) -> Iterator[pd.DataFrame]:
    """Each document's lines with their marks, and the whole normal form of those up to ``short`` characters."""
    for batch in batches:
        for some in parts(batch["text"], DOCUMENTS, CHARS):
            part = batch.iloc[some]
            own = [_distinct(t) for t in part["text"]]
            forms = [form for lines in own for form in lines]
            if forms:
                prints, keys = marks(forms)
                yield pd.DataFrame({
                    "doc_id": part["doc_id"].repeat([len(x) for x in own]).to_numpy(),
                    "line_no": [n for lines in own for n in lines.values()],
                    "line": [_line_id(form) for form in forms],
                    "size": [len(form) for form in forms],
                    "short": [form if len(form) <= short else None for form in forms],
                    **dict(zip(PRINTS, prints)),
                    "keys": keys,
                })


def _shared_prefix(a: Sequence, b: Sequence) -> int:
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def edit_distance(a: Sequence, b: Sequence, most: float = float("inf")) -> int:
    """Insertions, deletions and replacements between two strings or lists, or a number above ``most`` if there are more.

    Takes a column of the table at a time as bits of one number.
    """
    n = _shared_prefix(a, b)
    a, b = a[n:], b[n:]
    n = _shared_prefix(a[::-1], b[::-1])
    a, b = a[: len(a) - n], b[: len(b) - n]
    if not a or not b:
        return len(a) + len(b)
    places: dict[object, int] = {}
    for k, char in enumerate(a):
        places[char] = places.get(char, 0) | 1 << k
    full, last = (1 << len(a)) - 1, len(a) - 1
    up, down, distance, left_over = full, 0, len(a), len(b)
    for char in b:
        here = places.get(char, 0)
        level = (((here & up) + up) ^ up) | here | down
        right, left = (down | ~(level | up)) & full, level & up
        distance += (right >> last & 1) - (left >> last & 1)
        left_over -= 1
        if distance - left_over > most:  # each further column takes one off at best
            return distance - left_over
        right, left = right << 1 | 1, left << 1
        up, down = (left | ~(level | right)) & full, right & level & full
    return distance


def _triples(line: str) -> np.ndarray:
    """How often a line has any three characters in a row, counted in 1024 cells."""
    chars = np.frombuffer(line.encode("utf-32-le", "replace"), np.uint32)
    return np.bincount((chars[:-2] * 961 + chars[1:-1] * 31 + chars[2:]) % 1024, minlength=1024)


def _may_be_near(a: str, b: str, most: float) -> bool:
    """Whether lengths and triples of characters allow ``most`` edits; one changes three triples at most."""
    if abs(len(a) - len(b)) > most:
        return False
    return min(len(a), len(b)) <= 2 or np.minimum(_triples(a), _triples(b)).sum() >= max(len(a), len(b)) - 2 - 3 * most


def are_similar(a: str, b: str, similarity: float) -> bool:
    """Whether the edit distance is at most ``1 - similarity`` of the longer line.

    Cheaper checks decide most pairs: lengths, triples, and words.  Changing a word
    costs no more than the longest word and a blank, so few changed words are enough.
    """
    most = (1 - similarity) * max(len(a), len(b))
    if not _may_be_near(a, b, most):
        return False
    words_a, words_b = a.split(" "), b.split(" ")
    longest = max(map(len, words_a + words_b)) + 1
    return edit_distance(words_a, words_b, most / longest) * longest <= most or edit_distance(a, b, most) <= most


def similar_pairs(a: Sequence[str], b: Sequence[str], similarity: float) -> np.ndarray:
    """:func:`are_similar` for many pairs of lines, none of them empty."""
    most = np.array([(1 - similarity) * max(len(x), len(y)) for x, y in zip(a, b)])
    found = np.zeros(len(most), bool)
    left = []
    for k, (x, y) in enumerate(zip(a, b)):
        if max(len(x), len(y)) > LONG:
            found[k] = are_similar(x, y, similarity)
        elif _may_be_near(x, y, most[k]):
            left.append(k)
    found[left] = within([a[k] for k in left], [b[k] for k in left], most[left])
    return found


def _close(similarity: float) -> Column:
    """Whether two lines, one with ``_b`` after its columns' names, may be similar by length, and by SimHash or, if short, by text."""
    smaller, longer = F.least("size", "size_b"), F.greatest("size", "size_b")
    differing = sum((F.bit_count(F.col(p).bitwiseXOR(F.col(f"{p}_b"))) for p in PRINTS), F.lit(0))
    # a changed letter may change most words of a short line
    edits = F.levenshtein("short", "short_b", int(SHORT / similarity * (1 - similarity)) + 1)
    near = F.when(smaller <= SHORT, edits.between(0, longer * (1 - similarity) + 1e-6)).otherwise(differing <= MAX_DISTANCE)
    return (smaller >= longer * similarity - 1e-6) & near


def _renamed(rows: DataFrame, *on: str) -> DataFrame:
    return rows.select(*on, *[F.col(c).alias(f"{c}_b") for c in rows.columns if c not in on])


def _ordered(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("line", "line_b").alias("a"), F.greatest("line", "line_b").alias("b")).distinct()


def candidates(lines: DataFrame, similarity: float) -> tuple[DataFrame, DataFrame]:
    """Pairs ``a, b`` of different lines that share a key and are close, and the lines under crowded keys.

    Of a key's lines no more than FEW + 1 leave a task, so a common block costs no
    more than others.  If that is all of them, every two make a pair.  Lines under
    crowded keys are taken up again, each with its length class, and paired with the
    LEADERS of their own class and of the next one; :func:`unconnected` has the rest.
    """
    marked = ["size", "short", *PRINTS]
    about = lines.groupBy("line").agg(*[F.max(c).alias(c) if c == "size" else F.first(c).alias(c) for c in marked])
    by_key = Window.partitionBy("key")
    keyed = lines.groupBy("line").agg(F.first("keys").alias("keys")).select("line", F.explode("keys").alias("key"))
    first = keyed.withColumn("rank", F.row_number().over(by_key.orderBy("line"))).where(F.col("rank") <= FEW + 1)
    shared = materialize(first.groupBy("key").agg(F.sort_array(F.collect_list("line")).alias("all")).where(F.size("all") > 1))
    one = shared.where(F.size("all") <= FEW).select("all", F.posexplode("all").alias("at", "line"))
    two = one.select("line", F.explode(F.slice("all", F.col("at") + 2, FEW)).alias("line_b")).distinct()
    few = two.join(about, "line").join(_renamed(about), "line_b").where(_close(similarity))

    crowded = materialize(shared.where(F.size("all") > FEW).select("key"))
    keys = _among(crowded, F.col("keys"))
    length = F.floor(F.log("size") / F.log(F.lit(1 / similarity + 1e-3))).cast("int").alias("length")
    crowd = lines.select("line", *marked, F.explode(keys).alias("key")).join(crowded, "key").distinct()
    crowd = materialize(crowd.select("key", length, "line", *marked))
    place = F.row_number().over(Window.partitionBy("key", "length").orderBy("line"))
    leaders = _offered(crowd.withColumn("place", place).where(F.col("place") <= LEADERS).drop("place"))
    led = crowd.join(_renamed(leaders, "key", "length"), ["key", "length"]).where((F.col("line") != F.col("line_b")) & _close(similarity))
    pairs = materialize(_ordered(few.select("line", "line_b").union(led.select("line", "line_b"))))
    discard(shared, crowded)
    return pairs, crowd


def _among(crowded: DataFrame, keys: Column) -> Column:
    """The lists ``keys`` without most that are not ``crowded``, so that few rows are joined."""
    known = bitmap_of(crowded, F.col("key"))

    @F.pandas_udf("array<long>")
    def some(lists: pd.Series) -> pd.Series:
        if lists.empty:
            return lists
        every, ends = np.concatenate(lists.to_numpy()), np.cumsum([len(x) for x in lists])
        may = may_have(known, every)
        cuts = np.r_[0, np.cumsum(may)][ends[:-1]]
        return pd.Series(np.array([*np.split(every[may], cuts), None], object)[:-1])

    return some(keys)


def _offered(crowd: DataFrame) -> DataFrame:
    """Lines under crowded keys, each for its own length class and for the one below, with its own as ``class``."""
    own = F.col("length")
    return crowd.withColumn("class", own).withColumn("length", F.explode(F.array(own, own - 1)))


def unconnected(crowd: DataFrame, roots: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``a, b`` of all close lines under one crowded key that ``roots`` does not connect.

    Lines of a key and length class that are too many for one task are dealt into
    parts, each of which meets all others.
    """
    known = roots.select(F.col("node").alias("line"), "root")
    crowd = materialize(crowd.join(known, "line", "left").withColumn("root", F.coalesce("root", "line")))
    large = crowd.groupBy("key", "length").count().where(F.col("count") > PART)
    large = F.broadcast(large.select("key", "length", F.ceil(F.col("count") / PART).cast("int").alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    one = crowd.join(large, ["key", "length"], "left").withColumn("part", F.pmod(F.hash("line"), parts)).drop("parts")
    other = _offered(crowd).join(large, ["key", "length"], "left").withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("parts")
    on = ["key", "length", "part"]
    once = (F.col("class_b") > F.col("length")) | (F.col("line") < F.col("line_b"))
    pairs = materialize(_ordered(one.join(_renamed(other, *on), on).where((F.col("root") != F.col("root_b")) & once & _close(similarity))))
    discard(crowd)
    return pairs


def _texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``line, text`` of the ``wanted`` lines in normal form, each read at its ``place``, a hash of ``doc_id, line_no``."""
    place = F.xxhash64("doc_id", "line_no")
    places = bitmap_of(wanted, F.col("place"))

    @F.pandas_udf("boolean")
    def may_matter(place: pd.Series) -> pd.Series:
        return pd.Series(may_have(places, place.to_numpy()))

    @F.pandas_udf("string")
    def form(line: pd.Series, text: pd.Series) -> pd.Series:
        """Nothing for another line at the same place, where rows share an id."""
        forms = map(normal, text)
        return pd.Series([x if _line_id(x) == k else None for k, x in zip(line, forms)], dtype=object)

    every = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "text")).select("text", place.alias("place"))
    return every.where(may_matter("place")).join(wanted, "place").select("line", form("line", "text").alias("text")).where("text IS NOT NULL").distinct()


def similar_links(docs: DataFrame, pairs: DataFrame, first: DataFrame, similarity: float) -> DataFrame:
    """Those of the pairs ``a, b`` of lines that are similar by their texts."""
    pairs = materialize(pairs.repartition(docs.sparkSession.sparkContext.defaultParallelism))
    wanted = pairs.select(F.col("a").alias("line")).union(pairs.select("b")).distinct()
    wanted = materialize(wanted.join(first, "line").select("line", F.xxhash64("doc_id", "line_no").alias("place")))
    texts = materialize(_texts(docs, wanted))

    @F.pandas_udf("boolean")
    def similar(text_a: pd.Series, text_b: pd.Series) -> pd.Series:
        return pd.Series(similar_pairs(text_a.tolist(), text_b.tolist(), similarity))

    both = pairs.join(texts.select(F.col("line").alias("a"), F.col("text").alias("text_a")), "a").join(
        texts.select(F.col("line").alias("b"), F.col("text").alias("text_b")), "b"
    )
    links = materialize(both.where(similar("text_a", "text_b")).select("a", "b"))
    discard(pairs, wanted, texts)
    return links


def _rooted(pairs: DataFrame, roots: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of lines with the roots of both, ``root_a, root_b``."""
    for end in ("a", "b"):
        known = roots.select(F.col("node").alias(end), F.col("root").alias(f"root_{end}"))
        pairs = pairs.join(known, end, "left").withColumn(f"root_{end}", F.coalesce(f"root_{end}", end))
    return pairs


def merged(roots: DataFrame, links: DataFrame) -> DataFrame:
    """``node, root`` of the groups that ``links`` make of those in ``roots``."""
    tops = components(_rooted(links, roots).select(F.col("root_a").alias("a"), F.col("root_b").alias("b")))
    above = tops.select(F.col("node").alias("root"), F.col("root").alias("top"))
    return roots.join(above, "root", "left").select("node", F.coalesce("top", "root").alias("root")).union(tops)


def repeated_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``doc_id, gone``: for each document that loses lines, the hashes of their normal forms."""
    prints = ", ".join(f"{p} long" for p in PRINTS)
    marked = f"doc_id {_type(docs)}, line_no int, line long, size int, short string, {prints}, keys array<long>"
    lines = materialize(docs.select("doc_id", "text").mapInPandas(partial(_mark, short=SHORT / similarity), marked))
    first = materialize(lines.groupBy("line").agg(
        F.min("doc_id").alias("doc_id"), F.coalesce(F.min_by("line_no", "doc_id"), F.min("line_no")).alias("line_no"), F.count(F.lit(1)).alias("n")
    ))
    pairs, crowd = candidates(lines, similarity)
    roots = components(similar_links(docs, pairs, first, similarity))
    order = F.row_number().over(Window.partitionBy("a").orderBy(F.hash("b"), "b"))
    rest = materialize(unconnected(crowd, roots, similarity).withColumn("turn", order))
    discard(pairs, crowd)
    roots = materialize(merged(roots, similar_links(docs, rest.where(F.col("turn") <= TURNS).select("a", "b"), first, similarity)))
    apart = _rooted(rest.where(F.col("turn") > TURNS), roots).where("root_a != root_b").select("a", "b")
    roots = merged(roots, similar_links(docs, apart, first, similarity))
    members = materialize(roots.select("root", F.col("node").alias("line")).union(roots.select("root", "root")).distinct())
    kept = members.join(first, "line").groupBy("root").agg(F.min(F.struct("doc_id", "line_no", "line")).alias("kept"))
    fuzzy = members.join(kept, "root").select("line", "kept.doc_id", (F.col("line") == F.col("kept.line")).alias("stays"))
    exact = first.where("n > 1").join(members, "line", "left_anti").select("line", "doc_id", F.lit(True).alias("stays"))
    owners = fuzzy.union(exact).select("line", F.col("doc_id").alias("owner"), "stays")
    gone = lines.select("doc_id", "line").join(owners, "line").where(~(F.col("stays") & F.col("doc_id").eqNullSafe(F.col("owner"))))
    return gone.groupBy("doc_id").agg(F.collect_set("line").alias("gone"))


def _type(docs: DataFrame) -> str:
    return docs.schema["doc_id"].dataType.simpleString()


def drop_repeated_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``docs`` without repeated lines, and with ``n_lines`` and ``n_removed``.

    ``similarity`` is one minus the edit distance over the longer line's length.
    Lines without a word always stay, and so does the order of what is left; a
    text may become empty.  NULL texts stay NULL and have no lines.  Rows that
    repeat a ``doc_id`` lose the same lines; documents without an id come last
    when the earliest line is chosen.  An empty table gives no rows.
    """
    gone = materialize_only(lambda: repeated_lines(docs, similarity)).select(F.col("doc_id").alias("gone_of"), "gone")

    @F.pandas_udf("text string, n_lines long, n_removed long")
    def clean(texts: pd.Series, gone: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_clean(t, g) for t, g in zip(texts, gone)], columns=["text", "n_lines", "n_removed"])

    row = F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row")
    joined = docs.join(gone, docs["doc_id"].eqNullSafe(F.col("gone_of")), "left").select(row, "gone")
    cleaned = joined.withColumn("new", clean("row.text", "gone"))
    same = [F.col("new.text").alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns if c not in ("n_lines", "n_removed")]
    return cleaned.select(*same, "new.n_lines", "new.n_removed")


def _clean(text: str | None, gone: np.ndarray | None) -> tuple[str | None, int, int]:
    if text is None:
        return None, 0, 0
    lines, seen, kept = text.split("\n"), set(), []
    dropped = set() if gone is None else set(gone.tolist())
    for line in lines:
        form = normal(line)
        if not form or form not in seen and not (dropped and _line_id(form) in dropped):
            kept.append(line)
        seen.add(form)
    return "\n".join(kept), len(lines), len(lines) - len(kept)
