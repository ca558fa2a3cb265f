"""Ranks without global windows, and quality-rule counting, against brute force."""

import random

import pytest
from lakeshelf.operators.ranking import rank_desc, top_k_per_group


def test_rank_desc_matches_competition_rank(spark):
    rng = random.Random(3)
    data = [(f"a{i}", rng.randint(1, 6)) for i in range(60)]
    got = {r.name: r["rank"] for r in rank_desc(spark.createDataFrame(data, "name STRING, n INT"),
                                                 "n").collect()}
    for name, n in data:
        assert got[name] == 1 + sum(1 for _, m in data if m > n)


def test_top_k_per_group_keeps_ties(spark):
    rng = random.Random(5)
    data = [(rng.choice(["x", "y", "z"]), f"b{i}", rng.randint(0, 9)) for i in range(300)]
    df = spark.createDataFrame(data, "g STRING, id STRING, v INT")
    got = sorted(tuple(r) for r in top_k_per_group(df, ["g"], "v", 4, salt_from=["id"],
                                                   buckets=7).select("g", "id", "v", "rank")
                 .collect())
    want = []
    for g, i, v in data:
        rank = 1 + sum(1 for g2, _, v2 in data if g2 == g and v2 > v)
        if rank <= 4:
            want.append((g, i, v, rank))
    assert got == sorted(want)
