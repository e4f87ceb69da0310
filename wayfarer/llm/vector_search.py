"""Exact top-k search by inner product with a vector-approximation file.

The file holds every vector as one byte per component. A scan of it bounds the
score of each row for each query. Exact vectors are read only for the rows of
the highest bounds, until no other row can be among the best k.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.llm.tables import mostly_in, saved, with_row_ids

ROWS_PER_CHUNK = 4_096
QUERIES_PER_BLOCK = 1_024


def integer_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int = 1024) -> DataFrame:
    """``vec_id`` and ``vector``: each component x as floor(scale * x).

    Rows without an id or vector, without components, or with a null, NaN or infinite component are left out.
    """
    x = F.col(vector_col)
    sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.filter(F.col(id_col).isNotNull() & (F.size(x) > 0) & sound).select(
        F.col(id_col).cast("long").alias("vec_id"),
        F.transform(x, lambda v: F.floor(v.cast("double") * scale)).alias("vector"),
    )


def _packed(batch: pa.RecordBatch, size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Row numbers, ids and a matrix of components for up to ``size`` vectors of one length at a time."""
    lengths = pc.list_value_length(batch.column("vector"))
    for n in pc.unique(lengths).to_pylist():
        same = batch.filter(pc.equal(lengths, n))
        for i in range(0, same.num_rows, size):
            part = same.slice(i, size)
            data = part.column("vector").flatten().to_numpy().reshape(-1, n)
            yield part.column("row_id").to_numpy(), part.column("vec_id").to_numpy(), data


def _first_of_equals(ids: np.ndarray, data: np.ndarray, k: int) -> np.ndarray:
    """The rows that can be among the best k of any query, as far as equal vectors in ``data`` decide it.

    Equal vectors tie, so the smallest ids win: of each vector the first k + 1
    ids stay, since one may be the query's own, and k rows of each id.
    """
    group = np.unique(data, axis=0, return_inverse=True)[1].ravel()
    order = np.lexsort((ids, group))
    group, ids, at = group[order], ids[order], np.arange(len(order))
    new_group = np.append(True, group[1:] != group[:-1])
    new_id = new_group | np.append(True, ids[1:] != ids[:-1])
    copy = at - np.maximum.accumulate(np.where(new_id, at, 0))
    nth_id = np.cumsum(new_id)
    nth_id = nth_id - np.maximum.accumulate(np.where(new_group, nth_id, 0))
    return np.sort(order[(copy < k) & (nth_id <= k)])


def approximation_file(vectors: DataFrame, k: int) -> DataFrame:
    """Chunks of vectors with one byte per component, to search for the best ``k``.

    A vector's components lie in 256 cells of equal width from its smallest
    component (``low``) on. ``vectors`` has ``row_id``, ``vec_id`` and ``vector``.
    """

    def run(batches):
        for batch in batches:
            for rows, ids, data in _packed(batch, ROWS_PER_CHUNK):
                kept = _first_of_equals(ids, data, k)
                rows, ids, data = rows[kept], ids[kept], data[kept]
                low = data.min(axis=1)
                above = data.astype(np.uint64) - low.astype(np.uint64)[:, None]
                width = above.max(axis=1) // np.uint64(256) + np.uint64(1)
                cells = (above // width[:, None]).astype(np.uint8)
                parts = [a.tobytes() for a in (rows, ids, low, width, cells)]
                yield pa.RecordBatch.from_pylist([dict(zip(names, [data.shape[1], *parts], strict=True))], schema)

    names = ["length", "rows", "ids", "low", "width", "cells"]
    schema = pa.schema([("length", pa.int32()), *((n, pa.binary()) for n in names[1:])])
    return vectors.select("row_id", "vec_id", "vector").mapInArrow(
        run, "length int, rows binary, ids binary, low binary, width binary, cells binary"
    )


def _query_blocks(queries: DataFrame) -> DataFrame:
    """Queries packed into blocks, each one row with its exact vectors."""

    def run(batches):
        for batch in batches:
            for rows, ids, data in _packed(batch, QUERIES_PER_BLOCK):
                yield pa.RecordBatch.from_pydict(
                    {"q_length": pa.array([data.shape[1]], pa.int32()), "q_rows": [rows.tobytes()], "q_ids": [ids.tobytes()],
                     "q_data": [data.tobytes()]}
                )

    blocks = max(1, math.ceil(queries.count() / QUERIES_PER_BLOCK))
    return queries.select("row_id", "vec_id", "vector").repartition(blocks).mapInArrow(
        run, "q_length int, q_rows binary, q_ids binary, q_data binary"
    )


class _Open:
    """Rows that may be among the best k of a block's queries, given the chunks seen so far."""

    def __init__(self, rows: np.ndarray, k: int):
        self.queries = rows
        self.lowest = np.full((len(rows), k), -np.inf)  # the k best guaranteed scores of each query
        self.found = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]  # query, row, bound

    def add(self, rows: np.ndarray, score: np.ndarray, slack: np.ndarray, own: np.ndarray) -> None:
        k = self.lowest.shape[1]
        sure = np.concatenate([self.lowest, np.where(own, -np.inf, score - slack)], axis=1)
        self.lowest = np.partition(sure, -k, axis=1)[:, -k:]
        floor = self.lowest.min(axis=1)
        bound = score + slack
        query, row = np.nonzero((bound >= floor[:, None]) & ~own)
        still = self.found[2] >= floor[self.found[0]]
        new = [query, rows[row], bound[query, row]]
        self.found = [np.concatenate([a[still], b]) for a, b in zip(self.found, new, strict=True)]


def _scan(chunks_and_blocks: DataFrame, k: int) -> DataFrame:
    """Rows that can't be ruled out by their cells: ``query_row``, ``row_id`` and the greatest score possible, ``bound``."""

    def run(batches):
        blocks: dict[bytes, _Open] = {}
        for batch in batches:
            for i in range(batch.num_rows):
                n = batch.column("length")[i].as_py()
                if n != batch.column("q_length")[i].as_py():
                    continue
                part = lambda name, kind: np.frombuffer(batch.column(name)[i].as_buffer(), kind)
                width = part("width", np.uint64).astype(np.float64)
                middle = part("low", np.int64) + (width - 1) / 2
                centre = part("cells", np.uint8).reshape(-1, n) * width[:, None] + middle[:, None]
                query = part("q_data", np.int64).reshape(-1, n).astype(np.float64)
                # Half a cell for each component, and what rounding can add.
                off = (width - 1) / 2 + (np.abs(centre).max(axis=1) + width) * n * 2.0**-50
                slack = np.abs(query).sum(axis=1)[:, None] * off
                rows = part("q_rows", np.int64)
                seen = blocks.setdefault(rows.tobytes(), _Open(rows.copy(), k))
                own = part("q_ids", np.int64)[:, None] == part("ids", np.int64)
                seen.add(part("rows", np.int64), query @ centre.T, slack, own)
        for seen in blocks.values():
            query, row, bound = seen.found
            for i in range(0, len(query), 50_000):
                cut = slice(i, i + 50_000)
                columns = [pa.array(seen.queries[query[cut]]), pa.array(row[cut]), pa.array(bound[cut])]
                yield pa.RecordBatch.from_arrays(columns, ["query_row", "row_id", "bound"])

    return chunks_and_blocks.mapInArrow(run, "query_row long, row_id long, bound double")


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k rows of highest inner product for each query, ties to the smaller id.

    Both tables have ``vec_id`` and integer ``vector`` columns, as
    :func:`integer_vectors` returns them; other columns are ignored. Rows with
    the query's id or another length are no candidates. Returns ``query_id``,
    ``rank`` (from 1), ``vec_id``, ``score``; fewer than k rows where there are
    no more, none for empty tables. Repeated ids are separate rows, each query
    row with ranks of its own. Scores are exact; one beyond 64 bits is an error.

    Every block of queries meets every chunk of the approximation file once. The
    exact vectors of the k highest bounds are read first; their kth score
    decides which of the others are read as well.
    """
    columns = ["row_id", "row.vec_id", "row.vector"]
    rows, asked = (with_row_ids(t.select("vec_id", "vector"), "vec_id").select(*columns) for t in (vectors, queries))
    cells, blocks = saved(approximation_file(rows, k), "cells"), saved(_query_blocks(asked), "queries")
    by_bound = Window.partitionBy("query_row").orderBy(F.desc("bound"), "row_id")
    found = _scan(cells.crossJoin(blocks), k).withColumn("place", F.row_number().over(by_bound))
    found = saved(found, "bounds")
    query = asked.select(F.col("row_id").alias("query_row"), F.col("vec_id").alias("query_id"), F.col("vector").alias("query"))

    def exact(pairs: DataFrame) -> DataFrame:
        read = mostly_in(rows, pairs.select("row_id"), "row_id")
        products = F.zip_with("query", "vector", lambda a, b: a * b)
        score = F.aggregate(products, F.lit(0).cast("long"), lambda total, x: total + x)
        return pairs.join(read, "row_id").join(query, "query_row").select("query_row", "query_id", "vec_id", score.alias("score"))

    first = saved(exact(found.filter(F.col("place") <= k)), "first")
    kth = first.groupBy("query_row").agg(F.min("score").alias("kth"))
    others = found.filter(F.col("place") > k).join(kth, "query_row").filter("bound >= kth").drop("kth")
    best = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    ranked = first.unionByName(exact(others)).withColumn("rank", F.row_number().over(best))
    return ranked.filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
