"""Properties checked on generated inputs: change feeds ignore order, batching and replays;
insert-only merges are idempotent."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeshelf.operators.cdc import apply_changes, current_rows, latest_change_state, winners
from lakeshelf.operators.changes import merge_insert_only

SCHEMA = "book_id STRING, title STRING, price DOUBLE, row_status STRING, row_time TIMESTAMP"
PAYLOAD = ["title", "price"]
T0 = dt.datetime(2025, 1, 1)

change = st.tuples(
    st.sampled_from(["B1", "B2", "B3", None]),
    st.sampled_from(["a", "b", None]),
    st.sampled_from([1.0, 2.0, None]),
    st.sampled_from(["INSERT", "UPDATE", "DELETE", "delete"]),
    st.one_of(st.none(), st.integers(0, 5).map(lambda m: T0 + dt.timedelta(minutes=m))),
)

SLOW = settings(max_examples=8, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture])


def expected(changes):
    def order(c):
        return (c[4], c[3] == "DELETE", *[(v is not None, v) for v in (c[1], c[2])])
    best = {}
    for c in changes:
        if c[0] is not None and c[4] is not None:
            if c[0] not in best or order(c) > order(best[c[0]]):
                best[c[0]] = c
    return sorted((k, c[1], c[2]) for k, c in best.items() if c[3] != "DELETE")


@SLOW
@given(feed=st.lists(change, max_size=25), perm=st.randoms(use_true_random=False),
       cut=st.integers(0, 25))
def test_change_feed_ignores_order_batching_and_replay(spark, feed, perm, cut):
    shuffled = feed[:]
    perm.shuffle(shuffled)
    df = spark.createDataFrame(shuffled + feed[:cut], SCHEMA)  # a replayed prefix
    got = sorted(tuple(r) for r in apply_changes(df, "book_id", "row_time", "row_status",
                                                  PAYLOAD).collect())
    assert got == expected(feed)
    first, second = shuffled[:cut], shuffled[cut:]
    state = latest_change_state(spark.createDataFrame(first, SCHEMA), "book_id", "row_time",
                                "row_status", PAYLOAD)
    later = latest_change_state(spark.createDataFrame(second, SCHEMA), "book_id", "row_time",
                                "row_status", PAYLOAD)
    folded = current_rows(winners(state.unionByName(later), "book_id"), "book_id", PAYLOAD)
    assert sorted(tuple(r) for r in folded.collect()) == expected(feed)


book = st.tuples(st.sampled_from(["B1", "B2", "B3", "B4"]), st.sampled_from(["T1", "T2"]),
                 st.sampled_from(["CS", "Fiction"]))


@SLOW
@given(target=st.lists(book, max_size=6), source=st.lists(book, max_size=8))
def test_insert_only_merge_is_idempotent(spark, target, source):
    schema = "book_id STRING, title STRING, category STRING"
    t = spark.createDataFrame(target, schema)
    s = spark.createDataFrame(source, schema)
    cond = F.col("category") == "CS"
    once = merge_insert_only(t, s, ["book_id", "title"], cond)
    twice = merge_insert_only(once, s, ["book_id", "title"], cond)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    known = {(x[0], x[1]) for x in target}
    inserted = [r for r in source if r[2] == "CS" and (r[0], r[1]) not in known]
    assert once.count() == len(target) + len(inserted)
