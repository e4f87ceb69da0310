"""Stationary visiting rates of a damped random walk on a weighted graph.

The ranks solve ``r = a + B r`` with ``a = (1 - d) / N`` for every node and
``B[v, u] = d * w(u, v) / W(u)`` (or ``d / N`` for a node ``u`` without
out-edges). Instead of hundreds of power-iteration steps, the affine map is
squared repeatedly: ``(a, B) -> (a + B a, B B)`` turns one step into
``2^k`` steps after ``k`` squarings, and ``B`` shrinks like ``d^(2^k)``, so
``SQUARINGS = 8`` (256 steps, a residual factor of about 1e-18) reaches
double precision. Matrices are Spark ``BlockMatrix`` objects, multiplied
block by block across the cluster; nodes are numbered with a window over
the (small) node list.
"""

from __future__ import annotations

from pyspark.mllib.linalg.distributed import CoordinateMatrix, MatrixEntry
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAMPING = 0.85
SQUARINGS = 8
BLOCK_SIZE = 1024


def stationary_rank(
    edges: DataFrame, src: list[str], dst: list[str], weight: str, damping: float = DAMPING
) -> DataFrame:
    """``node columns, rank``: positive ranks summing to 1 that solve the damped walk.

    ``src`` and ``dst`` name the columns of the source and target node (the
    same number each, in matching order); the result's node columns take
    the names in ``dst``. Nodes are all sources and targets of ``edges``.
    """
    spark = edges.sparkSession
    node_cols = list(dst)
    edges = edges.select(*src, *node_cols, weight).cache()
    nodes = edges.select(*[F.col(s).alias(d) for s, d in zip(src, dst)]).unionByName(edges.select(*node_cols)).distinct()
    nodes = nodes.withColumn("_i", (F.row_number().over(Window.orderBy(*node_cols)) - 1).cast("long")).cache()
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], edges.select(*node_cols).schema.add("rank", "double"))
    src_idx = nodes.select(*[F.col(d).alias(s) for s, d in zip(src, dst)], F.col("_i").alias("_u"))
    dst_idx = nodes.select(*node_cols, F.col("_i").alias("_v"))
    w = edges.join(src_idx, src).join(dst_idx, node_cols).groupBy("_u", "_v").agg(
        F.sum(F.col(weight).cast("double")).alias("w")
    )
    out_w = w.groupBy("_u").agg(F.sum("w").alias("_out"))
    moves = w.join(out_w, "_u").select("_v", "_u", (damping * F.col("w") / F.col("_out")).alias("p"))
    dangling = nodes.select(F.col("_i").alias("_u")).join(out_w, "_u", "left_anti")
    spread = dangling.crossJoin(nodes.select(F.col("_i").alias("_v"))).select("_v", "_u", F.lit(damping / n).alias("p"))
    entries = moves.unionByName(spread).rdd.map(lambda r: MatrixEntry(r[0], r[1], r[2]))
    b = CoordinateMatrix(entries, n, n).toBlockMatrix(BLOCK_SIZE, BLOCK_SIZE).cache()
    base = (1.0 - damping) / n
    a = CoordinateMatrix(
        spark.range(n).rdd.map(lambda r: MatrixEntry(r[0], 0, base)), n, 1
    ).toBlockMatrix(BLOCK_SIZE, 1).cache()
    for _ in range(SQUARINGS):
        next_a = a.add(b.multiply(a)).cache()
        next_b = b.multiply(b).cache()
        next_a.blocks.count()
        next_b.blocks.count()
        a.blocks.unpersist()
        b.blocks.unpersist()
        a, b = next_a, next_b
    start = CoordinateMatrix(spark.range(n).rdd.map(lambda r: MatrixEntry(r[0], 0, 1.0 / n)), n, 1).toBlockMatrix(
        BLOCK_SIZE, 1
    )
    rank = a.add(b.multiply(start)).toCoordinateMatrix().entries.map(lambda e: (int(e.i), float(e.value)))
    ranks = spark.createDataFrame(rank, "_i long, rank double")
    result = nodes.join(ranks, "_i").select(*node_cols, "rank")
    result = result.checkpoint() if spark.sparkContext.getCheckpointDir() else result.cache()
    for cached in (a.blocks, b.blocks):
        cached.unpersist()
    nodes.unpersist()
    edges.unpersist()
    return result
