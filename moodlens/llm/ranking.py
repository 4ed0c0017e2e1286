"""Ranked lexical search of many queries at once, over an inverted index.

The index is a table with a row for each block of documents.  Its lists hold, for
every term of the queries, the documents of the block that have the term.

Within a block each query is answered by two strategies in turn.  Its short lists
are summed term at a time into one accumulator per document.  These accumulators
then act as one further list beside the long ones, which are read document at a
time: a group of documents is passed over if the most that the accumulators and the
long lists can give it stays below the query's worst result so far.  A task carries
its results from block to block, so it skips more and more, and hands on only as
many as asked for.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from moodlens.plans.common import materialize

#: Documents and terms of a block at most, unless one document has more terms.
BLOCK, BLOCK_TERMS = 8192, 1 << 21
#: Documents that are passed over together.
GROUP = 256
#: A list is long if this part of a block's documents is in it.
LONG = 1 / 8
#: Queries that are answered in one pass over the index.
QUERIES = 5000

#: BM25 with k1 = 8/10 and b = 3/4, in whole numbers.
SCALE, PART = 1_000_000_000, 75

# Letters, digits and all bytes of characters beyond ASCII belong to terms.
_FOLD = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order: runs of letters and digits, with A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").translate(_FOLD).split()


def _index(vocabulary: dict[bytes, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows of ``id, text`` to blocks of an inverted index of the vocabulary."""

    def block(ids: pa.Array, sizes: list[int], found: list[np.ndarray]) -> pa.RecordBatch:
        order = np.asarray(pc.sort_indices(ids, null_placement="at_end"))
        place = np.empty(len(ids), np.int64)
        place[order] = np.arange(len(ids))
        docs = np.repeat(place, [len(f) for f in found])
        entries, times = np.unique(np.concatenate(found).astype(np.int64) * len(ids) + docs, return_counts=True)
        terms, starts = np.unique(entries // len(ids), return_index=True)
        row = {
            "ids": pa.ListArray.from_arrays([0, len(ids)], ids.take(pa.array(order))),
            "sizes": [np.array(sizes, np.int64)[order]],
            "terms": [terms.astype(np.int32)],
            "lengths": [np.diff(np.r_[starts, len(entries)]).astype(np.int32)],
            "docs": [(entries % len(ids)).astype(np.int32)],
            "times": [times.astype(np.int32)],
        }
        return pa.RecordBatch.from_pydict(row)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, sizes, found, room = [], [], [], 0
        for batch in batches:
            for at, text in enumerate(batch.column(1)):
                terms = terms_of(text.as_py())
                if not terms:
                    continue
                if len(ids) == BLOCK or ids and room + len(terms) > BLOCK_TERMS:
                    yield block(pa.concat_arrays(ids), sizes, found)
                    ids, sizes, found, room = [], [], [], 0
                known = np.fromiter(map(vocabulary.get, terms, repeat(-1)), np.int32, len(terms))
                ids.append(batch.column(0).slice(at, 1))
                sizes.append(len(terms))
                found.append(known[known >= 0])
                room += len(terms)
        if ids:
            yield block(pa.concat_arrays(ids), sizes, found)

    return build


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, the first ones of equals, highest first."""
    if len(scores) > 4 * k:
        near = np.nonzero(scores >= np.partition(scores, -k)[-k])[0]
        return near[np.argsort(-scores[near], kind="stable")[:k]]
    return np.argsort(-scores, kind="stable")[:k]


class _Block:
    """Lists of a block with what each document gains by each term, before the term's weight."""

    def __init__(self, row: dict[str, np.ndarray], n_docs: int, n_terms: int):
        sizes, terms, lengths, docs, times = (row[c] for c in ("sizes", "terms", "lengths", "docs", "times"))
        self.count = len(sizes)
        long_docs = 100 - PART + PART * sizes * n_docs // n_terms
        gains = SCALE * times.astype(np.int64) // (1000 * times.astype(np.int64) + 8 * long_docs[docs])
        ends = np.cumsum(lengths)
        self.short, self.long = {}, {}
        self.groups = -(-self.count // GROUP)
        dense = np.zeros((int((lengths >= LONG * self.count).sum()), self.groups * GROUP), np.int32)
        for term, start, end in zip(terms.tolist(), (ends - lengths).tolist(), ends.tolist()):
            if end - start >= LONG * self.count:
                dense[len(self.long), docs[start:end]] = gains[start:end]
                self.long[term] = len(self.long)
            else:
                self.short[term] = docs[start:end], gains[start:end]
        self.dense = dense.reshape(-1, self.groups, GROUP)
        self.most = self.dense.max(axis=2)

    def search(self, query: list[tuple[int, int]], least: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the ``k`` best documents with ``least`` or more, ties to the first."""
        summed = np.zeros(self.groups * GROUP, np.int64)
        for term, weight in query:
            if term in self.short:
                docs, gains = self.short[term]
                summed[docs] += weight * gains
        summed = summed.reshape(self.groups, GROUP)
        own = [(self.long[term], weight) for term, weight in query if term in self.long]
        lists, weights = np.array([x for x, _ in own], np.int64), np.array([w for _, w in own], np.int64)
        bounds = summed.max(axis=1) + weights @ self.most[lists]
        places, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for group in np.nonzero(bounds >= least)[0]:
            if bounds[group] < least:  # raised by an earlier group
                continue
            totals = summed[group] + weights @ self.dense[lists, group]
            good = np.nonzero(totals >= least)[0]
            if len(good):
                places, scores = np.r_[places, group * GROUP + good], np.r_[scores, totals[good]]
                best = _best(scores, k)
                places, scores = places[best], scores[best]
                if len(scores) == k:
                    least = max(least, int(scores[-1]))
        return places, scores


def _search(
    queries: list[tuple[object, list[tuple[int, int]]]], n_docs: int, n_terms: int, k: int, out: pa.Schema
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Blocks of the index to every query's ``k`` best documents in them."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results: list[list[tuple[int, bool, object]]] = [[] for _ in queries]
        for batch in batches:
            for at in range(batch.num_rows):
                ids = batch.column("ids")[at].values
                columns = ("sizes", "terms", "lengths", "docs", "times")
                block = _Block({c: batch.column(c)[at].values.to_numpy() for c in columns}, n_docs, n_terms)
                for number, (_, terms) in enumerate(queries):
                    so_far = results[number]
                    places, scores = block.search(terms, -so_far[-1][0] if len(so_far) == k else 1, k)
                    if len(places):
                        new = [(-s, i is None, i) for s, i in zip(scores.tolist(), ids.take(pa.array(places)).to_pylist())]
                        results[number] = sorted(so_far + new, key=lambda r: r if r[2] is not None else r[:2])[:k]
        rows = [(number, query[0], doc, -score) for number, query in enumerate(queries) for score, _, doc in results[number]]
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * 4, out)], schema=out)

    return search


def _search_for(items: list[Row], docs: DataFrame, k: int, schema: StructType) -> DataFrame:
    """Results of a bounded number of queries, ``k`` for each and each task at most."""
    wanted = [(item[0], terms_of(item[1])) for item in items]
    vocabulary = {term: n for n, term in enumerate(dict.fromkeys(t for _, terms in wanted for t in terms))}
    id_type = docs.schema["id"].dataType.simpleString()
    index = materialize(docs.mapInArrow(
        _index(vocabulary),
        f"ids array<{id_type}>, sizes array<long>, terms array<int>, lengths array<int>, docs array<int>, times array<int>",
    ))
    size = F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)
    n_docs, n_terms = index.agg(F.coalesce(F.sum(F.size("sizes")), F.lit(0)), F.coalesce(F.sum(size), F.lit(0))).first()
    lists = index.select(F.explode(F.arrays_zip("terms", "lengths")).alias("list")).groupBy("list.terms").agg(F.sum("list.lengths"))
    weights = {term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for term, df in lists.collect()}
    queries = []
    for item, terms in wanted:
        repeats = Counter(vocabulary[t] for t in terms)
        queries.append((item, [(t, n * weights[t]) for t, n in repeats.items() if weights.get(t)]))
    arrow = docs.sparkSession.createDataFrame([], schema).toArrow().schema
    return index.mapInArrow(_search(queries, n_docs, n_terms, k, arrow), schema)


def rank_documents(items: DataFrame, docs: DataFrame, k: int = 10, item_id: str = "item_id", doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` documents that match each item's text best.

    A term weighs ``floor(1000 * ln((2N + 2) / (2df + 1)))``, N being the documents
    with a term and df those with this one; see SCALE and PART for what its
    frequency and the document's length make of it.  Scores are whole numbers, and
    ties go to the smaller id, then to NULL ids.  Items find fewer documents if fewer
    score above 0, and none if their text is NULL or has no term.  Each row is an item
    or a document of its own, also where an id is repeated.  Statistics cover all
    documents.  QUERIES items at a time are read and answered in one pass.
    """
    asked = items.select(F.col(item_id), F.col(text))
    parts = -(-asked.count() // QUERIES)
    schema = StructType([
        StructField("part", IntegerType()), StructField("query", IntegerType()), StructField("item_id", items.schema[item_id].dataType),
        StructField("doc_id", docs.schema[doc_id].dataType), StructField("score", LongType()),
    ])
    docs = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    found = items.sparkSession.createDataFrame([], schema)
    for part in range(parts):
        rows = asked.where(F.pmod(F.xxhash64(item_id, text), F.lit(parts)) == part).collect()
        answers = _search_for(rows, docs, k, StructType(schema.fields[1:]))
        found = found.unionByName(answers.withColumn("part", F.lit(part)))
    rank = F.row_number().over(Window.partitionBy("part", "query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
