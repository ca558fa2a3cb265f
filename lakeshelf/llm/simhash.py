"""Near-duplicate documents by SimHash, found with vantage-point trees.

Every document gets a 64-bit fingerprint: a bit is set when more than half of
its word shingles have it set in their hash.  Documents whose fingerprints
differ in few bits are near copies.

All close pairs of fingerprints are found exactly.  If two fingerprints differ
in at most ``max_bits`` bits, they differ in at most ``max_bits // 3`` bits in
one of three groups of about 21 bits.  For each group a vantage-point tree,
built from a bounded sample, deals all fingerprints into shards by their
Hamming distance to the tree's vantage points.  By the triangle inequality a
fingerprint can have partners only in shards whose boundary lies within that
smaller distance, so it is sent there too and the rest is pruned.  Small
distances prune far better than large ones: a split sends about a third of the
fingerprints both ways, not two thirds.

Each shard then compares whole fingerprints.  The number of shards is bounded by
the sample, so with billions of fingerprints shards grow.  A large shard is
divided again where it lies, by a tree built from its own fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshelf.llm.common import limit_batches, pick_rows, row_key, stored
from lakeshelf.llm.components import connected_components

#: Fingerprints that trees are built from, and those that a leaf needs at least to be divided.
#: Only the balance of shards depends on them.
SAMPLE = 1 << 16
LEAF_SAMPLE = 8
#: Fingerprints that a shard should hold; one with over ``DIVIDE`` times as many is divided again.
SHARD = 2048
DIVIDE = 16
GROUPS = [np.uint64((1 << 21) - 1), np.uint64(((1 << 21) - 1) << 21), np.uint64(((1 << 22) - 1) << 42)]


def fingerprint(text: bytes, words: int = 4) -> int:
    """SimHash of a text's word shingles; 0 for a text without words."""
    parts = text.lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(parts) - words + 1)
    starts, ends = starts[:n].tolist(), ends[-n:].tolist()
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, n, 1 << 16):
        stretch = map(joined.__getitem__, map(slice, starts[at:at + (1 << 16)], ends[at:at + (1 << 16)]))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, stretch, repeat(42)), dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def _fingerprints(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(x.as_buffer().to_pybytes(), words) for x in batch.column("data")]
            yield pa.RecordBatch.from_pydict({
                "id": batch.column("id"), "key": batch.column("key"),
                "bits": np.array(prints, dtype=np.uint64).view(np.int64)})
    return run


def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b)


def build_tree(sample: np.ndarray, reach: int, shard: float) -> tuple:
    """A vantage-point tree as nested tuples; ``sample`` is masked to a group of bits.

    Inner nodes are (vantage, radius, inside, outside).  Leaves are (number,
    slices): a leaf too dense to divide by distance is cut into slices.
    """
    numbers = iter(range(len(sample) + 1))
    rng = np.random.default_rng(7)

    def grow(points: np.ndarray) -> tuple:
        if len(points) > shard:
            vantage = points[rng.integers(len(points))]
            far = distance(points, vantage)
            radius = int(np.median(far))
            if (far <= radius).all():
                radius -= 1
            astride = ((far > radius - reach) & (far <= radius + reach)).mean()
            if (far <= radius).any() and astride < 0.7:
                return vantage, radius, grow(points[far <= radius]), grow(points[far > radius])
        return next(numbers), max(1, int(np.ceil(len(points) / shard / 2)))

    return grow(sample)


def _tree(sample: np.ndarray, reach: int, total: int) -> tuple:
    """A tree that deals ``total`` fingerprints to shards of about ``SHARD``, or larger ones if the sample is too small."""
    return build_tree(sample, reach, max(LEAF_SAMPLE, SHARD * len(sample) / max(1, total)))


def _reached(tree: tuple, bits: np.ndarray, reach: int) -> Iterator[tuple[tuple, np.ndarray, np.ndarray]]:
    """Leaves with the rows that belong there or may have partners there, and which of them belong there.

    Of two leaves that hold partners, only the later one gets both.
    """
    def visit(node: tuple, rows: np.ndarray, own: np.ndarray) -> None:
        if not len(rows):
            return
        if len(node) == 2:
            found.append((node, rows, own))
            return
        vantage, radius, inside, outside = node
        far = distance(bits[rows], vantage).astype(np.int64)
        near = far - reach <= radius
        visit(inside, rows[near], (own & (far <= radius))[near])
        away = far + reach > radius
        visit(outside, rows[away], (own & (far > radius))[away])

    found: list = []
    visit(tree, np.arange(len(bits)), np.ones(len(bits), dtype=bool))
    home = np.zeros(len(bits), dtype=np.int64)
    for (leaf, _), rows, own in found:
        home[rows[own]] = leaf
    for node, rows, own in found:
        wanted = own | (home[rows] < node[0])
        yield node, rows[wanted], own[wanted]


def _deal(trees: list[tuple], reach: int):
    """Send each fingerprint to its own shard and to later ones that may hold partners."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch.column("bits").to_numpy().view(np.uint64)
            for group, (mask, tree) in enumerate(zip(GROUPS, trees, strict=True)):
                for (leaf, slices), rows, own in _reached(tree, bits & mask, reach):
                    place = (bits[rows] * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)) % np.uint64(slices)
                    for part in range(slices):
                        yield pa.RecordBatch.from_pydict({
                            "shard": np.full(len(rows), (group << 60) + (leaf << 24) + part),
                            "bits": bits[rows].view(np.int64), "own": own & (place == part)})
    return run


def _join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked rows one label, the least; labels point at rows."""
    while len(a):
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        open_ = low != high
        a, b = a[open_], b[open_]
        np.minimum.at(labels, high[open_], low[open_])
        while (labels != labels[labels]).any():
            labels[:] = labels[labels]


def _link_rows(bits: np.ndarray, rows: np.ndarray, own: np.ndarray, labels: np.ndarray, max_bits: int) -> None:
    """Compare the rows a shard owns with each other and with its visitors."""
    rows, n = np.concatenate([rows[own], rows[~own]]), own.sum()
    near, targets = bits[rows], bits[rows[:n]]
    step = max(1, (1 << 17) // max(1, n))
    edges = [*range(0, n, step), *range(n, len(rows), step), len(rows)]
    for at, until in zip(edges[:-1], edges[1:], strict=True):
        # Rows of the shard's own meet each other once; all others meet every one of them.
        offset = at if at < n else 0
        a, b = np.nonzero(distance(near[at:until, None], targets[None, offset:]) <= max_bits)
        _join_labels(labels, rows[a + at], rows[b + offset])


def _link_shard(max_bits: int):
    """Links that connect the close fingerprints of a shard; at most one per fingerprint."""
    def run(key: tuple, table: pa.Table) -> pa.Table:
        bits = table.column("bits").to_numpy().view(np.uint64)
        own, labels = table.column("own").to_numpy(), np.arange(len(bits))
        if len(bits) <= DIVIDE * SHARD:
            _link_rows(bits, labels.copy(), own, labels, max_bits)
        else:
            masked, reach = bits & GROUPS[key[0].as_py() >> 60], max_bits // len(GROUPS)
            sample = np.random.default_rng(7).permutation(masked)[:SAMPLE]
            for _, rows, _ in _reached(_tree(sample, reach, len(bits)), masked, reach):
                _link_rows(bits, rows, own[rows], labels, max_bits)
        linked = np.flatnonzero(labels != np.arange(len(bits)))
        return pa.table({"a": bits[linked].view(np.int64), "b": bits[labels[linked]].view(np.int64)})
    return run


def close_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all distinct ``bits`` differing in ``max_bits`` or fewer."""
    total = prints.count()
    # A hash below this bound picks about SAMPLE of the distinct fingerprints, or all if there are fewer.
    bound = min((1 << 63) - 1, (SAMPLE << 64) // max(1, total) - (1 << 63))
    sample = np.sort(prints.where(F.xxhash64("bits") <= bound).toPandas()["bits"].to_numpy(np.int64)).view(np.uint64)
    reach = max_bits // len(GROUPS)
    trees = [_tree(sample & mask, reach, total) for mask in GROUPS]
    return (prints.mapInArrow(_deal(trees, reach), "shard long, bits long, own boolean")
            .groupBy("shard").applyInArrow(_link_shard(max_bits), "a long, b long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4,
                    max_bits: int = 4) -> DataFrame:
    """Id, ``fingerprint`` and ``component_id`` (least id reachable) for every row.

    Texts are lower-cased from A to Z and split at ASCII white space.  A text
    with fewer than ``words`` words is one shingle.  NULL and wordless texts
    have fingerprint zero and are linked like any other.  Rows with a NULL id
    take part; ``component_id`` is NULL where no row of a group has an id.
    The last column, ``key``, is the row's ``row_key``.
    """
    limit_batches(docs.sparkSession)
    data = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = docs.select(F.col(id_col).alias("id"), row_key(id_col, text_col).alias("key"), data.alias("data"))
    types = {f.name: f.dataType.simpleString() for f in rows.schema}
    prints = stored(rows.mapInArrow(_fingerprints(words), f"id {types['id']}, key {types['key']}, bits long"),
                    "fingerprints")
    distinct = stored(prints.groupBy("bits").agg(F.min("id").alias("least_id")), "distinct-fingerprints")
    stars = connected_components(close_fingerprints(distinct.select("bits"), max_bits))
    placed = distinct.join(stars.withColumnRenamed("node", "bits"), "bits", "left").select(
        "bits", "least_id", F.coalesce("root", "bits").alias("root"))
    roots = placed.groupBy("root").agg(F.min("least_id").alias("component_id"))
    groups = stored(placed.join(roots, "root").select("bits", "component_id"), "fingerprint-groups")
    return prints.join(groups, "bits").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id", "key")


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4,
                            max_bits: int = 4) -> DataFrame:
    """``docs`` with one document of each group of near copies, the one with the least id.

    Columns stay as they are.  A row without an id stays only if no row of its group has one,
    and then the least text hash decides.
    """
    found = near_duplicates(docs, id_col, text_col, words, max_bits).select(
        "key", F.coalesce(F.col("component_id").cast("string"), F.concat(F.lit("?"), "fingerprint")).alias("group"),
        F.col(id_col).isNull().alias("unnamed"))
    first = found.groupBy("group").agg(F.min(F.struct("unnamed", "key")).alias("first")).select("first.key")
    chosen = stored(found.join(first, "key", "left_semi").groupBy("key").agg(F.count("*").alias("twins")), "near-kept")
    return pick_rows(docs, chosen, id_col, text_col)
