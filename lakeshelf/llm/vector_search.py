"""Exact search for the best inner products, term at a time.

Vectors are treated as sparse rows: a component is a term, its value the
term's weight.  Candidates are dealt to shards, and a shard keeps postings: for
each term the rows that have it, with their weights.  A block of queries runs
through its terms one by one and adds weight times posting into a dense table
of scores.  The best of each shard are selected by partition, then merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Candidates of a shard, and queries that visit it together.  Every candidate is copied once for
#: each block of queries and every query once for each shard, so both are as large as memory allows.
SHARD_ROWS = 32_768
BLOCK_QUERIES = 32_768
#: Scores that are held at a time.
TABLE_CELLS = 1 << 21


def scaled(vector: Column, factor: int = 256) -> Column:
    """Whole numbers floor(factor * x); NULL for a vector that is NULL or has NULL or non-finite components."""
    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.when(F.forall(vector, finite), F.transform(
        vector, lambda x: F.floor(x.cast("double") * float(factor)).cast("long")))


def _postings(rows: pa.Table) -> tuple[np.ndarray, ...]:
    """Ids, and (row, term, weight) of all components other than 0."""
    lists = rows.column("vector").combine_chunks()
    values, offsets = lists.flatten().to_numpy(), lists.offsets.to_numpy()
    row = np.repeat(np.arange(len(lists)), np.diff(offsets))
    term = np.arange(len(values)) - np.repeat(offsets[:-1] - offsets[0], np.diff(offsets))
    held = values != 0
    return rows.column("id").to_numpy(), row[held], term[held], values[held]


def _search(k: int):
    def run(_: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        asks = table.column("asks").to_numpy()
        ids, row, term, weight = _postings(table.filter(pa.array(~asks)))
        query_ids, q_row, q_term, q_weight = _postings(table.filter(pa.array(asks)))
        terms = np.unique(q_term)
        order = np.argsort(term, kind="stable")
        row, weight = row[order], weight[order]
        begin, end = np.searchsorted(term[order], terms), np.searchsorted(term[order], terms, side="right")
        out: list[tuple] = []
        step = max(1, TABLE_CELLS // max(1, len(ids)))
        for at in range(0, len(query_ids), step):
            n = min(step, len(query_ids) - at)
            here = slice(*np.searchsorted(q_row, [at, at + n]))
            weights = np.zeros((len(terms), n), dtype=np.int64)
            weights[np.searchsorted(terms, q_term[here]), q_row[here] - at] = q_weight[here]
            scores = np.zeros((len(ids), n), dtype=np.int64)
            for asked, b, e in zip(weights, begin, end, strict=True):
                scores[row[b:e]] += weight[b:e, None] * asked
            for query, column in zip(query_ids[at:at + n], np.ascontiguousarray(scores.T), strict=True):
                others = np.ones(len(ids), dtype=bool)
                others[np.searchsorted(ids, query):np.searchsorted(ids, query, side="right")] = False
                own, score = ids[others], column[others]
                if len(own) > k:
                    least = np.partition(score, len(score) - k)[len(score) - k]
                    better = np.flatnonzero(score > least)
                    # Rows are in id order, so the first among equals have the smallest ids.
                    best = np.concatenate([better, np.flatnonzero(score == least)[:k - len(better)]])
                    own, score = own[best], score[best]
                out.append((np.full(len(own), query), own, score))
        parts = [np.concatenate(x) for x in zip(*out, strict=True)] if out else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(["query_id", "vec_id", "score"], parts, strict=True)))
    return run


def top_products(candidates: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest inner products of each query: query_id, rank, vec_id, score.

    Both tables hold (id long, vector array of long).  Ranks start at 1; ties
    go to the smaller id; a query with fewer candidates gets all.  Rows with
    the query's id are not candidates, rows without id or vector take no part,
    and missing components count as 0.  Of queries that share an id the one
    with the greatest vector counts.
    """
    spark = candidates.sparkSession
    candidates = candidates.where("id IS NOT NULL AND vector IS NOT NULL")
    queries = (queries.where("id IS NOT NULL AND vector IS NOT NULL")
               .groupBy("id").agg(F.max("vector").alias("vector")))
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), candidates.count() // SHARD_ROWS + 1)
    blocks = queries.count() // BLOCK_QUERIES + 1

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    # Each shard of candidates meets each block of queries in one group of bounded size.
    dealt = candidates.select("id", "vector", F.lit(False).alias("asks"),
                              F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"), every(blocks).alias("block"))
    asked = queries.select("id", "vector", F.lit(True).alias("asks"), every(shards).alias("shard"),
                           F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"))
    best = dealt.unionByName(asked).groupBy("shard", "block").applyInArrow(
        _search(k), "query_id long, vec_id long, score long")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
