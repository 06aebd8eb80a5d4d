"""Exact inner-product search by columnar branch and bound.

Candidates lie in memory dimension by dimension.  Scores grow block by block of
dimensions, and what the open dimensions can still add is bounded by the norms
of their parts.  Candidates that cannot reach the best scores any more are
dropped before the next block.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.common import read_corpus_table, stored

NEIGHBOURS = 5
QUERY_STEP = 50
#: One task compares a block of queries with a block of candidates of at most about these many rows.
QUERY_BLOCK, CANDIDATE_BLOCK = 4096, 8192
DIMENSION_BLOCK = 16


def integer_vectors(embeddings: DataFrame) -> DataFrame:
    """Vectors as ``floor(256 * x)``; null vectors and those with null or non-finite components are left out."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (embeddings.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
            .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("long"))
                    .alias("vector"), F.size("embedding").alias("width")))


def best_in_block(query: np.ndarray, own: int, ids: np.ndarray, columns: np.ndarray, open_norms: list[np.ndarray],
                  k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and scores of the ``k`` best candidates of one query, ties to the smaller id.

    ``columns`` has a row per dimension, ``open_norms`` the candidates' norms from each block on.
    """
    alive = np.flatnonzero(ids != own)
    scores = np.zeros(len(alive), np.int64)
    for block, start in enumerate(range(0, len(query), DIMENSION_BLOCK)):
        stop = start + DIMENSION_BLOCK
        scores += query[start:stop] @ columns[start:stop, alive]
        if len(alive) > k and stop < len(query):
            # One unit of slack covers the rounding of the norms.
            slack = np.linalg.norm(query[stop:].astype(float)) * open_norms[block + 1][alive] * (1 + 1e-9) + 1
            floor = np.partition(scores - slack, len(alive) - k)[len(alive) - k]
            keep = scores + slack >= floor
            alive, scores = alive[keep], scores[keep]
    order = np.lexsort((ids[alive], -scores))[:k]
    return alive[order], scores[order]


def _search_block(k: int):
    def search(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(candidates):
            asked, rows = np.stack(queries["vector"]), np.stack(candidates["vector"])
            size = float(np.abs(asked.astype(float)).max(initial=0)) * float(np.abs(rows.astype(float)).max(initial=0))
            if size * max(1, rows.shape[1]) >= 2.0 ** 62:
                raise ArithmeticError("inner products of these vectors exceed 64-bit integers")
            ids, columns = candidates["vec_id"].to_numpy(), np.ascontiguousarray(rows.T)
            norms = [np.sqrt((columns[i:].astype(float) ** 2).sum(axis=0))
                     for i in range(0, rows.shape[1], DIMENSION_BLOCK)]
            for own, query in zip(queries["vec_id"].to_numpy(), asked):
                at, scores = best_in_block(query, own, ids, columns, norms, k)
                found.append(pd.DataFrame({"query_id": own, "vec_id": ids[at], "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
    return search


def nearest_vectors(embeddings: DataFrame, k: int = NEIGHBOURS, query_step: int = QUERY_STEP) -> DataFrame:
    """The ``k`` highest inner products of each query with all other vectors of its width.

    Queries are the ids divisible by ``query_step``.  Rows that repeat an id with the same vector count once.
    Vectors whose products could exceed 64-bit integers are an error.
    """
    vectors = stored(integer_vectors(embeddings).distinct(), "vectors")
    queries = vectors.filter(F.col("vec_id") % query_step == 0)
    query_blocks = max(1, math.ceil(queries.count() / QUERY_BLOCK))
    candidate_blocks = max(1, math.ceil(vectors.count() / CANDIDATE_BLOCK))

    def block(count):
        return F.pmod(F.xxhash64("vec_id"), F.lit(count))

    def every(count):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))

    keys = ["width", "query_block", "candidate_block"]
    asked = queries.withColumn("query_block", block(query_blocks)).withColumn("candidate_block", every(candidate_blocks))
    rows = vectors.withColumn("candidate_block", block(candidate_blocks)).withColumn("query_block", every(query_blocks))
    best = (asked.groupBy(*keys).cogroup(rows.groupBy(*keys))
            .applyInPandas(_search_block(k), "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth embedding."""
    return nearest_vectors(read_corpus_table(spark, root, "embeddings"))
