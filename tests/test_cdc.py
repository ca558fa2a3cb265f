"""Change-feed folding: hand-made edge cases and order/batching properties against a brute force."""

import datetime as dt
import random

from lakeshelf.operators.cdc import (
    apply_changes, change_history, current_rows, latest_change_state, winners)

SCHEMA = "book_id STRING, title STRING, price DOUBLE, row_status STRING, row_time TIMESTAMP"
PAYLOAD = ["title", "price"]
T0 = dt.datetime(2025, 1, 1)


def t(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def live(spark, changes):
    df = spark.createDataFrame(changes, SCHEMA)
    return sorted(tuple(r) for r in apply_changes(df, "book_id", "row_time", "row_status",
                                                  PAYLOAD).collect())


def brute_force(changes):
    """Winner per key by (time, is delete, payload with NULL lowest); deletes removed."""
    def key(c):
        return (c[4], c[3] == "DELETE", *[(v is not None, v) for v in (c[1], c[2])])
    best = {}
    for c in changes:
        if c[0] is None or c[4] is None:
            continue
        if c[0] not in best or key(c) > key(best[c[0]]):
            best[c[0]] = c
    return sorted((k, c[1], c[2]) for k, c in best.items() if c[3] != "DELETE")


def test_edge_cases(spark):
    changes = [
        ("B1", "a", 1.0, "INSERT", t(0)),
        ("B1", None, None, "DELETE", t(5)),
        ("B1", "late", 2.0, "UPDATE", t(3)),       # older update after the delete: stays dead
        ("B2", None, None, "DELETE", t(1)),
        ("B2", "back", 3.0, "INSERT", t(2)),       # insert after a delete: alive
        ("B3", None, None, "DELETE", t(1)),        # delete of an unknown key
        ("B4", "x", 1.0, "UPDATE", t(7)),
        ("B4", None, None, "DELETE", t(7)),        # tie: the delete wins
        ("B5", "aa", 1.0, "UPDATE", t(8)),
        ("B5", "bb", 1.0, "UPDATE", t(8)),         # tie: greater payload wins
        ("B6", "low", 1.0, "delete", t(9)),        # lower-case status is an update
        (None, "n", 1.0, "INSERT", t(1)),          # NULL key ignored
        ("B7", "n", 1.0, "INSERT", None),          # NULL sequence ignored
    ]
    assert live(spark, changes) == [("B2", "back", 3.0), ("B5", "bb", 1.0), ("B6", "low", 1.0)]
    assert live(spark, changes + changes) == live(spark, changes)  # replay


def random_feed(rng, n):
    out = []
    for _ in range(n):
        key = f"B{rng.randint(0, 6)}"
        status = rng.choice(["INSERT", "UPDATE", "DELETE", "delete"])
        title = None if status == "DELETE" and rng.random() < 0.7 else rng.choice(["a", "b", None])
        price = rng.choice([1.0, 2.0, None])
        out.append((key, title, price, status, t(rng.randint(0, 12))))
    return out


def test_order_and_batching_do_not_matter(spark):
    rng = random.Random(7)
    for _ in range(4):
        feed = random_feed(rng, 40)
        expected = brute_force(feed)
        shuffled = feed[:]
        rng.shuffle(shuffled)
        assert live(spark, shuffled) == expected
        cut = sorted(rng.sample(range(1, len(feed)), 2))
        batches = [shuffled[:cut[0]], shuffled[cut[0]:cut[1]], shuffled[cut[1]:]]
        state = None
        for b in batches:
            bs = latest_change_state(spark.createDataFrame(b, SCHEMA), "book_id", "row_time",
                                     "row_status", PAYLOAD)
            state = bs if state is None else winners(state.unionByName(bs), "book_id")
        folded = sorted(tuple(r) for r in current_rows(state, "book_id", PAYLOAD).collect())
        assert folded == expected


def test_history_periods(spark):
    changes = [
        ("B1", "a", 1.0, "INSERT", t(0)),
        ("B1", "a", 1.0, "INSERT", t(0)),      # exact repeat counts once
        ("B1", "b", 2.0, "UPDATE", t(2)),
        ("B1", "c", 2.0, "UPDATE", t(2)),      # tie at t(2): c wins
        ("B1", None, None, "DELETE", t(4)),
        ("B1", "d", 3.0, "INSERT", t(6)),
        ("B1", "d", 3.0, "UPDATE", t(8)),      # equal values still open a new version
    ]
    df = spark.createDataFrame(changes, SCHEMA)
    for bucket in (3600, 60):  # one bucket, or a bucket per minute linked across gaps
        got = sorted(tuple(r) for r in change_history(df, "book_id", "row_time", "row_status",
                                                      PAYLOAD, bucket_seconds=bucket).collect())
        assert got == EXPECTED_HISTORY


EXPECTED_HISTORY = [
    ("B1", "a", 1.0, t(0), t(2), False),
    ("B1", "c", 2.0, t(2), t(4), False),
    ("B1", "d", 3.0, t(6), t(8), False),
    ("B1", "d", 3.0, t(8), None, True),
]
