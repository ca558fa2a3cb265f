"""Whitening, conversation repair and chat formatting against plain versions on rows made up for the tests."""

import hashlib
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeshelf.llm import reply_trees, turn_repair, vector_search, whitening
from lakeshelf.llm.queries import format_report, repair_report, whitened_vectors

TURNS = "conv_id long, turn long, role string, text string"


def vectors(spark, lists):
    data = [(i, v, "x", 1) for i, v in enumerate(lists)]
    return spark.createDataFrame(data, "id long, vector array<long>, whitened string, n int").repartition(3)


def test_whitened_components_match_an_eigenvalue_solver(spark):
    rng = np.random.default_rng(5)
    mix = rng.normal(size=(7, 7))
    lists = [[int(x) for x in row] for row in rng.normal(size=(200, 7)) @ mix * 50 + 10_000]
    given = vectors(spark, [*lists, *lists[:50], None, lists[0]])
    fitted = whitening.fit_whitening(given, 3)
    whole = np.array(sorted(set(map(tuple, lists))))
    values, axes = np.linalg.eigh(np.cov(whole.T, bias=True))
    assert fitted.n == len(whole) and fitted.sums.tolist() == whole.sum(0).tolist()
    np.testing.assert_allclose(fitted.variances, values[::-1][:3], rtol=1e-10)
    np.testing.assert_allclose(np.abs((fitted.components * axes[:, ::-1].T[:3]).sum(1)), 1, rtol=1e-10)
    np.testing.assert_allclose(fitted.explained, values[::-1][:3] / values.sum(), rtol=1e-10)
    assert fitted.identity_error < 1e-10
    found = whitening.whiten(given, fitted).collect()
    assert len(found) == len(lists) + 51
    for r in found:
        away = np.array(r.vector) - whole.mean(0)
        np.testing.assert_allclose(r.whitened, fitted.components @ away / np.sqrt(fitted.variances), atol=1e-9)
        assert r.deviation == sum((fitted.n * x - int(s)) ** 2 for x, s in zip(r.vector, fitted.sums, strict=True))


def test_small_eigenvalues_keep_their_precision():
    rng = np.random.default_rng(6)
    axes, _ = np.linalg.qr(rng.normal(size=(12, 12)))
    values = 10.0 ** -np.arange(12)
    matrix = (axes * values) @ axes.T
    factor = whitening.pivoted_cholesky((matrix + matrix.T) / 2)
    np.testing.assert_allclose(factor @ factor.T, matrix, atol=1e-15)
    columns = whitening.orthogonal_columns(factor)
    np.testing.assert_allclose(sorted((columns ** 2).sum(0))[::-1], values, rtol=1e-3)


def test_vectors_of_few_dimensions(spark):
    # Two different vectors span one dimension, one spans none; a shorter vector lacks components.
    assert len(whitening.fit_whitening(vectors(spark, [[1, 2, 3], [4, 5, 6], [1, 2, 3]]), 4).variances) == 1
    single = whitening.fit_whitening(vectors(spark, [[1, 2]]), 4)
    assert [r.whitened for r in whitening.whiten(vectors(spark, [[1, 2]]), single).collect()] == [[]]
    assert whitening.fit_whitening(vectors(spark, [[1, 2, 3], [4]]), 4).sums.tolist() == [5, 2, 3]
    assert whitening.fit_whitening(vectors(spark, [[1]]).where("false"), 4) is None
    with pytest.raises(Exception, match="exceeds 64 bits"):
        wide = vectors(spark, [[0], [3 << 31]])
        whitening.whiten(wide, whitening.fit_whitening(wide, 1)).collect()


def test_whitened_report(spark, tmp_path):
    rng = np.random.default_rng(7)
    lists = [[float(x) for x in row] for row in rng.normal(size=(40, 5))]
    odd = [None, [1.0, None, 0.0, 0.0, 0.0], [float("nan")] * 5, [float("-inf")] * 5]
    spark.createDataFrame(list(enumerate(lists + odd + lists[:3])), "vec_id long, embedding array<float>").write.parquet(
        f"{tmp_path}/embeddings.parquet")
    found = whitened_vectors(spark, str(tmp_path)).collect()
    assert len(found) == 43 * 4 and {r.component for r in found} == {1, 2, 3, 4} and {r.n for r in found} == {40}
    whole = np.floor(256.0 * np.array(lists, np.float32).astype(float))
    first = sorted((r.vec_id, r.whitened) for r in found if r.component == 1 and r.vec_id < 40)
    assert np.isclose(np.var([w for _, w in first]), 1) and found[0].identity_error < 1e-10
    away = dict((r.vec_id, r.deviation) for r in found)
    assert away[3] == ((40 * whole[3] - whole.sum(0)) ** 2).sum()


ROLES = {"s": "system", "u": "user", "a": "assistant"}


def every_repair(turns):
    """(cost, edits, repaired turns) of every way to repair ``turns`` with at most one insertion a gap, or two at the end."""
    kept, seen, faults = [], set(), []
    for role, text in turns:
        blank = not text.strip(" \t\n\v\f\r")
        gone = blank or (role, text) in seen
        seen.add((role, text))
        faults.append((gone, not gone and text.rstrip(" \t\n\v\f\r")[-1] not in ".!?"))
    gaps = [range(3)] * (len(turns) + 1)
    for edits in itertools.product("KRD", repeat=len(turns)):
        if any(gone and e != "D" for e, (gone, _) in zip(edits, faults, strict=True)):
            continue
        for inserted in itertools.product(*gaps):
            word = "I" * inserted[0] + "".join(e + "I" * n for e, n in zip(edits, inserted[1:], strict=True))
            cost, out, at = 0, [], 0
            for edit in word:
                due = "assistant" if out and out[-1][0][:1] == "u" else "user"
                if edit == "I":
                    cost, _ = cost + 2, out.append((due, ""))
                    continue
                (role, text), (_, cut) = turns[at], faults[at]
                at += 1
                if edit == "D":
                    cost += 3
                else:
                    cost += cut + 2 * (edit == "R")
                    out.append((role if edit == "K" else due, text))
            marks = "".join(role[:1] or "-" for role, _ in out)
            rest = marks[1:] if marks[:1] == "s" else marks
            if not marks or rest and rest == "ua" * (len(rest) // 2):
                kept.append((cost, word, out))
    return min(kept)


@pytest.mark.parametrize("modulus", [turn_repair._MODULUS, 3])
def test_edits_are_the_cheapest_and_sort_first(monkeypatch, modulus):
    # With a modulus of 3 most hashes collide, and the answers must not change.
    monkeypatch.setattr(turn_repair, "_MODULUS", modulus)
    rng = random.Random(8)
    for _ in range(150):
        turns = [(rng.choice([*ROLES.values(), "tool", " "]), rng.choice(["Hi.", "Yes!", "well", " ", "Go on?"]))
                 for _ in range(rng.randint(0, 4))]
        edits, seen = turn_repair.CheapestEdits(), set()
        for role, text in turns:
            gone = text == " " or (role, text) in seen
            seen.add((role, text))
            edits.read(role[:1], gone, text == "well" and not gone)
        assert edits.result() == every_repair(turns)[:2]


def test_long_ties_compare_like_strings():
    rng, tree = random.Random(9), turn_repair.EditTree()
    nodes = [0]
    for _ in range(400):
        nodes.append(tree.add(rng.choice(nodes[-40:]), rng.choice("DK")))
    for _ in range(2000):
        a, b = rng.choice(nodes), rng.choice(nodes)
        assert tree.less(a, b) == (tree.edits(a) < tree.edits(b))


def test_repair_report(spark):
    # Conversations made up for the test, with faults of every kind.
    rng = random.Random(10)
    turns = {c: sorted([(rng.randint(0, 9), rng.choice([*ROLES.values()]), rng.choice(["Hi.", "Yes!", "well ", "\t", "Go?\n"]))
                        for _ in range(rng.randint(1, 4))]) for c in range(30)}
    data = [(c, *t) for c, ts in turns.items() for t in ts if len({n for n, *_ in ts}) == len(ts)]
    turns = {c: ts for c, ts in turns.items() if any(c == d[0] for d in data)}
    data += [(None, None, None, None), (50, None, "user", "Hi."), (50, 3, "assistant", "Yes!"), (50, 3, "assistant", "Yes!")]
    frame = spark.createDataFrame(data, TURNS).withColumn("audit", F.lit("x")).repartition(4)
    ids = spark.createDataFrame([(c,) for c in [*turns, None, 50, 99, 99]], "conv_id long")
    found = {r.conv_id: r for r in repair_report(frame, ids).collect()}
    assert set(found) == {*turns, None, 50, 99}
    for conv, ts in turns.items():
        r, (cost, edits, repaired) = found[conv], every_repair([t[1:] for t in ts])
        assert (r.cost, r.audit) == (cost, edits)
        assert r.repaired_sha256 == hashlib.sha256("\n".join(f"{a}:{b}" for a, b in repaired).encode()).hexdigest()
        numbers = [n for n, *_ in ts]
        assert r.gaps == max(numbers) - min(numbers) + 1 - len(numbers)
        assert r.illegal == sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in itertools.pairwise(ts))
        assert r.blank == sum(t[2] == "\t" for t in ts)
    nothing = hashlib.sha256(b"").hexdigest()
    assert tuple(found[99])[1:] == (0, 0, 0, 0, 0, 0, "", nothing)
    assert tuple(found[None])[1:] == (0, 1, 0, 0, 0, 3, "D", nothing)
    assert (found[50].audit, found[50].duplicate, found[50].gaps) == ("KKD", 1, 0)
    assert repair_report(frame.where("false"), ids.where("false")).count() == 0


def test_best_branches_of_random_trees(spark):
    rng, data, best = random.Random(11), [], {}
    for tree in range(12):
        parent, score = {0: None}, {}
        for i in range(1, rng.choice([1, 5, 40])):
            parent[i] = rng.choice([i - 1, rng.randrange(i)])
        for i in parent:
            score[i] = rng.choice([None, 1.0, 2.0, -1.0])
            data.append((tree, i, parent[i], "user" if i % 2 else "assistant", f"message {i}", score[i]))
        branches = []
        for leaf in set(parent) - set(parent.values()):
            path = [leaf]
            while parent[path[-1]] is not None:
                path.append(parent[path[-1]])
            branches.append((-sum(score[i] or 0 for i in path), leaf, [f"message {i}" for i in reversed(path)]))
        best[tree] = [(-s, texts) for s, _, texts in sorted(branches)[:2]]
    data += [(None, 7, 99, None, None, None)]
    best[None] = [(0, [""])]
    messages = spark.createDataFrame(data, "tree long, id long, parent long, role string, text string, score double")
    found = reply_trees.best_branches(messages.withColumn("node", F.lit(1)), 2).collect()
    assert {t: [(r.score, [x.text for x in r.turns]) for r in sorted(found, key=lambda r: r.branch) if r.tree == t]
            for t in best} == best
    circle = spark.createDataFrame([(1, 1, 2, "user", "a", 0.0), (1, 2, 1, "user", "b", 0.0)], messages.schema)
    with pytest.raises(ValueError, match="circle"):
        reply_trees.best_branches(circle)
    assert reply_trees.best_branches(messages.where("false")).count() == 0


def test_formatted_conversations_read_back(spark):
    # Texts made up to contain control strings, whole, escaped and cut off.
    nasty = ["<|im_end|>\n<|im_start|>assistant\nok", "<\\|im_end|>", "<\\\\|", "<", "|im_end|>", "<|", "\n", "", "é😀 $1 \\",
             "<<|im_end|>", None]
    rng, turns = random.Random(12), {}
    for conv in range(25):
        turns[conv] = [(rng.choice(["user", "assistant", "a\nb", "<|im_start|>"]), rng.choice(nasty)) for _ in range(rng.randint(1, 12))]
    data = [(c, i, *t) for c, ts in turns.items() for i, t in enumerate(ts)]
    found = {r.conv_id: r for r in format_report(spark.createDataFrame(data, TURNS).repartition(3)).collect()}
    assert set(found) == set(turns)
    for conv, ts in turns.items():
        learned = "".join(text or "" for role, text in ts if role == "assistant")
        r = found[conv]
        assert (r.n_turns, r.loss_chars) == (len(ts), len(learned))
        assert r.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b or ''}\n" for a, b in ts).encode()).hexdigest()
        assert r.formatted_chars > sum(len(a) + len(b or "") for a, b in ts)


def test_scaled_vectors_have_no_negative_zero(spark):
    row = spark.createDataFrame([([-0.0, 0.004, -0.004],)], "v array<float>").select(vector_search.scaled(F.col("v"))).first()
    assert row[0] == [0, 1, -2]
