"""Exact duplicates through a cuckoo-filter index of live text digests.

Texts are reduced to digests, and digests are dealt to shards.  Each shard
keeps a cuckoo filter: a compact table of short tags that answers "never seen"
for certain and supports deletion.  A hit is verified against the full digests
stored under the same bucket, so false positives cost a look-up and never a
document.  When a shard overflows, its filter is rebuilt larger from the
stored keys.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshelf.llm.common import limit_batches, pick_rows, row_key, stored

#: Digests for which a shard is laid out; more of them make it resize.
SHARD_KEYS = 50_000


class CuckooIndex:
    """Live digests with a value each: a cuckoo filter before bucketed keys."""

    SLOTS = 4
    KICKS = 200

    def __init__(self, capacity: int = 1024):
        self._lay_out(capacity)
        self.values: dict[bytes, list] = {}

    def _lay_out(self, capacity: int) -> None:
        self.buckets = 1 << max(2, (capacity * 5 // 4 // self.SLOTS).bit_length())
        self.tags: list[list[int]] = [[] for _ in range(self.buckets)]
        self.keys: list[list[bytes]] = [[] for _ in range(self.buckets)]

    def _places(self, key: bytes) -> tuple[int, int, int]:
        tag = int.from_bytes(key[8:10], "little") or 1
        home = int.from_bytes(key[:8], "little") % self.buckets
        return tag, home, self._other(home, tag)

    def _other(self, bucket: int, tag: int) -> int:
        return bucket ^ (tag * 0x5BD1E995 % self.buckets)

    def _bucket_of(self, key: bytes) -> int | None:
        tag, home, other = self._places(key)
        for bucket in (home, other):
            if tag in self.tags[bucket] and key in self.keys[bucket]:
                return bucket
        return None

    def __contains__(self, key: bytes) -> bool:
        return self._bucket_of(key) is not None

    def __len__(self) -> int:
        return len(self.values)

    def _place(self, key: bytes) -> bool:
        tag, home, other = self._places(key)
        bucket = home if len(self.tags[home]) < self.SLOTS else other
        for kick in range(self.KICKS):
            if len(self.tags[bucket]) < self.SLOTS:
                self.tags[bucket].append(tag)
                self.keys[bucket].append(key)
                return True
            slot = kick % self.SLOTS
            self.tags[bucket][slot], tag = tag, self.tags[bucket][slot]
            self.keys[bucket][slot], key = key, self.keys[bucket][slot]
            bucket = self._other(bucket, tag)
        return False

    def add(self, key: bytes, value: list) -> None:
        """Store a digest that the index doesn't hold yet."""
        self.values[key] = value
        if not self._place(key):
            size = 2 * self.buckets * self.SLOTS
            while True:
                self._lay_out(size)
                if all(map(self._place, self.values)):
                    return
                size *= 2

    def remove(self, key: bytes) -> bool:
        bucket = self._bucket_of(key)
        if bucket is None:
            return False
        slot = self.keys[bucket].index(key)
        del self.keys[bucket][slot], self.tags[bucket][slot], self.values[key]
        return True


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [hashlib.sha256(x.as_buffer().to_pybytes().lower()).digest() for x in batch.column("data")]
        yield pa.RecordBatch.from_pydict({
            "id": batch.column("id"), "key": batch.column("key"), "digest": pa.array(found, pa.binary())})


def _combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each digest of a batch, so that mass copies stay where they are read."""
    for batch in batches:
        if len(batch):
            groups = pa.Table.from_batches([batch]).group_by("digest").aggregate([("id", "max"), ("copies", "sum")])
            yield from groups.rename_columns(["digest", "id", "copies"]).combine_chunks().to_batches()


def _index_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    index, withdrawn = CuckooIndex(SHARD_KEYS), []
    schema = None
    for batch in batches:
        schema = batch.schema
        for key, last, copies in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
            if copies == 0:
                withdrawn.append(key)
            elif key in index:
                held = index.values[key]
                held[0] = last if held[0] is None else held[0] if last is None else max(held[0], last)
                held[1] += copies
            else:
                index.add(key, [last, copies])
    for key in withdrawn:
        index.remove(key)
    if len(index):
        last, copies = zip(*index.values.values(), strict=True)
        yield pa.RecordBatch.from_arrays([pa.array(list(index.values), pa.binary()), pa.array(last, schema.field(1).type),
                                          pa.array(copies, pa.int64())], ["digest", "id", "copies"])


def text_digests(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Id, row key and SHA-256 of each text, lower-cased from A to Z; NULL counts as empty."""
    limit_batches(docs.sparkSession)
    data = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = docs.select(F.col(id_col).alias("id"), row_key(id_col, text_col).alias("key"), data.alias("data"))
    types = {f.name: f.dataType.simpleString() for f in rows.schema}
    return rows.mapInArrow(_digests, f"id {types['id']}, key {types['key']}, digest binary")


def live_digests(digests: DataFrame, withdrawn: DataFrame | None = None) -> DataFrame:
    """The index's content: each digest with its greatest id and number of copies.

    Digests in ``withdrawn`` (column digest) are deleted, with all their copies.
    """
    id_type = digests.schema["id"].dataType.simpleString()
    schema = f"digest binary, id {id_type}, copies long"
    rows = digests.select("digest", "id", F.lit(1).cast("long").alias("copies")).mapInArrow(_combine, schema)
    if withdrawn is not None:
        rows = rows.unionByName(withdrawn.select(
            "digest", F.lit(None).cast(id_type).alias("id"), F.lit(0).cast("long").alias("copies")))
    shards = max(int(digests.sparkSession.conf.get("spark.sql.shuffle.partitions")), digests.count() // SHARD_KEYS + 1)
    return rows.repartition(shards, "digest").mapInArrow(_index_shard, schema)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row the copy that stays: id, keep_id, group_size, kept, text_sha256.

    Texts are equal when identical after lower-casing A to Z; NULL equals the
    empty text.  The row with the greatest id stays.  NULL ids rank lowest, so
    they stay only in groups without any id.  Rows that agree in id and text
    are all marked as kept; ``without_exact_duplicates`` keeps one of them.
    The last column, ``key``, is the row's ``row_key``.
    """
    digests = stored(text_digests(docs, id_col, text_col), "text-digests")
    groups = stored(live_digests(digests).withColumnRenamed("id", "keep_id"), "live-digests")
    return digests.join(groups, "digest").select(
        F.col("id").alias(id_col), "keep_id", F.col("copies").alias("group_size"),
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"), "key")


def without_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts; columns stay as they are."""
    kept = exact_duplicates(docs, id_col, text_col).where("kept")
    chosen = stored(kept.groupBy("text_sha256").agg(F.min("key").alias("key"), F.count("*").alias("rows")), "exact-kept")
    twins = kept.join(chosen.select("key"), "key", "left_semi").groupBy("key").agg(F.count("*").alias("twins"))
    return pick_rows(docs, stored(twins, "exact-twins"), id_col, text_col)
