"""Remove long byte strings that occur more than once in a corpus.

A byte goes when it lies in a string of ``length`` bytes that also starts
anywhere else, in the same text or in another.  This is the question a suffix
array with common-prefix lengths answers: neighbours in suffix order that agree
on ``length`` bytes are repeats.  Sorting every suffix of a large corpus is far
more work than the answer needs, so the order is built from samples:

1. Each text is cut into runs of windows that share an anchor (see
   ``suffixes``).  One tuple per run holds the hash of the anchor's gram and
   the hash of all bytes under the run.
2. Spark's external shuffle, which spills to disk, brings equal tuples together.
   Runs equal in all their bytes are repeats as a whole.
3. Runs that share half a window around their anchor, but not all bytes, can be
   repeated in part.  They are divided into shorter runs, for which the same
   question is asked again, down to single windows.

Each step counts hashes, so rows grow with the text, and a passage with millions
of copies or surroundings is reduced within each task before it is shuffled.
Copies within a batch are counted before that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshelf.llm.common import limit_batches, row_key, stored
from lakeshelf.llm.suffixes import divided_runs, merged_spans, suffix_runs

MIN_LENGTH = 32
#: Windows in a run after the first division, and after the second.
WIDTHS = (16, 1)


def _bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column without copying them, and where each value starts."""
    wide = pa.types.is_large_binary(column.type)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
    bounds = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
    return data, bounds - bounds[0]


def _once_each(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value how often it occurs here; and which rows are the first of theirs."""
    _, first, inverse, counts = np.unique(values, return_index=True, return_inverse=True, return_counts=True)
    leading = np.zeros(len(values), dtype=bool)
    leading[first] = True
    return counts[inverse], leading


def _rows(keys: pa.Array, **columns: np.ndarray | None) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"key": keys, **columns})


def _find_runs(length: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = _bytes_of(batch.column("data"))
            parts = list(suffix_runs(data, bounds, length))
            if not parts:
                continue
            own, first, last, anchor, gram, content, before, after = (np.concatenate(x) for x in zip(*parts, strict=True))
            copies, leading = _once_each(content)
            # Repeats within the batch are settled here; one tuple of each goes on.
            text, start, end = (x[copies > 1] for x in (own, first, last + length))
            text, start, end = merged_spans(text, start, end)
            none = pa.nulls(len(text), pa.int64())
            yield _rows(batch.column("key").take(pa.array(text)), first=start.astype(np.int32),
                        last=(end - length).astype(np.int32), anchor=np.zeros(len(text), np.int32),
                        copies=np.zeros(len(text), np.int32), gram=none, content=none, before=none, after=none)
            yield _rows(batch.column("key").take(pa.array(own[leading])),
                        **{name: x[leading].astype(np.int32) for name, x in (
                            ("first", first), ("last", last), ("anchor", anchor), ("copies", np.minimum(copies, 2)))},
                        **{name: x[leading].view(np.int64) for name, x in (
                            ("gram", gram), ("content", content), ("before", before), ("after", after))})
    return find


def _divide(length: int, width: int):
    def divide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, last, anchor, copies = (batch.column(c).to_numpy() for c in ("first", "last", "anchor", "copies"))
            for run, begin, end, core, content in divided_runs(
                    *_bytes_of(batch.column("data")), first, last, anchor, length, width):
                yield _rows(batch.column("key").take(pa.array(run)),
                            first=begin.astype(np.int32), last=end.astype(np.int32), anchor=anchor[run], copies=copies[run],
                            run=first[run], content=content.view(np.int64), core=core.view(np.int64))
    return divide


def _settle(runs: DataFrame, cores: list[str]) -> tuple[DataFrame, DataFrame]:
    """Runs that are repeated as a whole, and those that may be repeated in part.

    Of the second kind one run stands for all with the same bytes; ``copies``
    tells whether it is known to be repeated.
    """
    contents = stored(runs.groupBy("content").agg(
        F.sum("copies").alias("copies"), F.min(F.struct("key", "run", "first", "last", "anchor")).alias("one"),
        *[F.first(c).alias(c) for c in cores]), "suffix-contents")
    whole = runs.where("copies = 1").join(contents.where("copies > 1").select("content"), "content", "left_semi")
    held = contents.select("content", "copies", F.explode(F.array(*cores)).alias("core")).where("core != 0")
    shared = held.groupBy("core").agg(F.count("*").alias("members"), F.min("copies").alias("least")).where(
        "members > 1 AND least = 1")
    partial = held.join(shared, "core", "left_semi").select("content").distinct()
    return whole.select("key", "first", "last"), contents.join(partial, "content").select(
        "one.*", F.least("copies", F.lit(2)).cast("int").alias("copies"))


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """Spans of repeated bytes for ``texts`` (key, data): columns key, start, end.

    Spans of one text may overlap and come in any order.
    """
    if length < MIN_LENGTH:
        raise ValueError(f"length must be at least {MIN_LENGTH} bytes")
    limit_batches(texts.sparkSession)
    key = texts.schema["key"].dataType.simpleString()
    places = f"key {key}, first int, last int, anchor int, copies int"
    long_texts = texts.where(F.length("data") >= length)
    runs = stored(long_texts.mapInArrow(
        _find_runs(length), f"{places}, gram long, content long, before long, after long"), "suffix-runs")
    tuples = runs.where("gram IS NOT NULL")
    recurring = tuples.groupBy("gram").agg(F.sum("copies").alias("n")).where("n > 1").select("gram")
    shared = stored(tuples.join(recurring, "gram", "left_semi").withColumn("run", F.col("first")), "shared-suffixes")
    whole, partial = _settle(shared, ["before", "after"])
    found = runs.where("gram IS NULL").select("key", "first", "last").unionByName(whole)

    def bytes_under(start: Column) -> Column:
        return F.substring("data", start + 1, F.col("run.last") - F.col("run.first") + length)

    wanted = partial.groupBy("key").agg(F.collect_list(F.struct("first", "last", "anchor", "copies")).alias("runs"))
    stretches = stored(long_texts.join(wanted, "key").select("key", "data", F.explode("runs").alias("run")).select(
        "key", "run.*", bytes_under(F.col("run.first")).alias("data")), "partial-suffixes")
    for width in WIDTHS:
        pieces = stored(stretches.mapInArrow(
            _divide(length, width), f"{places}, run int, content long, core long"), "divided-suffixes")
        whole, partial = _settle(pieces, ["core"])
        found = found.unionByName(whole)
        if width > 1:
            left = partial.select("key", F.col("run").alias("of"), F.struct("first", "last", "anchor", "copies").alias("run"))
            held = stretches.select("key", F.col("first").alias("of"), "first", "data")
            stretches = held.join(left, ["key", "of"]).select(
                "key", "run.*", bytes_under(F.col("run.first") - F.col("first")).alias("data"))
    return found.select("key", F.col("first").alias("start"), (F.col("last") + F.lit(length)).alias("end"))


def _strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, bounds = _bytes_of(batch.column("data"))
        lists = batch.column("found")
        spans = lists.flatten()
        own = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
        start, end = spans.field(0).to_numpy(), spans.field(1).to_numpy()
        order = np.lexsort((start, own))
        own, start, end = own[order], start[order], np.maximum.accumulate(
            end[order].astype(np.int64) + own[order] * (1 << 32)) - own[order] * (1 << 32)
        own, start, end = merged_spans(own, start, end)
        keep = np.ones(len(data), dtype=bool)
        for a, b in zip(bounds[own] + start, bounds[own] + end, strict=True):
            keep[a:b] = False
        removed = np.bincount(own, weights=end - start, minlength=len(batch)).astype(np.int64)
        kept_until = np.concatenate([[0], np.cumsum(np.diff(bounds) - removed)])
        rest = data[keep]
        edges = np.searchsorted(own, np.arange(len(batch) + 1))
        found = pa.StructArray.from_arrays([pa.array(start, pa.int32()), pa.array(end, pa.int32())], ["start", "end"])
        yield pa.RecordBatch.from_pydict({
            "id": batch.column("id"),
            "n_bytes": np.diff(bounds),
            "kept": pa.Array.from_buffers(pa.binary(), len(batch), [
                None, pa.py_buffer(kept_until.astype(np.int32)), pa.py_buffer(rest)]),
            "spans": pa.ListArray.from_arrays(pa.array(edges, pa.int32()), found)})


def remove_repeated_substrings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                               length: int = 200) -> DataFrame:
    """Each text's bytes without those of strings that occur elsewhere too.

    Returns one row per input row: the id, ``n_bytes`` (bytes of the text),
    ``kept`` (the remaining bytes, which need not be valid UTF-8) and
    ``spans`` (the removed stretches, in order and not touching).  A NULL text
    counts as empty.  Texts shorter than ``length`` are kept whole.  A repeated
    row is a repeated text, so both copies lose everything.  Other columns of
    ``docs`` are not read.
    """
    data = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    texts = docs.select(F.col(id_col).alias("id"), row_key(id_col, text_col).alias("key"), data.alias("data"))
    found = repeated_spans(texts.select("key", "data"), length)
    # Stored, so that what was shuffled to find the spans is gone before all texts are shuffled again.
    found = stored(found.groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("found")), "repeated-spans")
    joined = texts.join(found, "key", "left").select(
        "id", "data", F.coalesce("found", F.array().cast("array<struct<start:int,end:int>>")).alias("found"))
    id_type = docs.schema[id_col].dataType.simpleString()
    return joined.mapInArrow(
        _strip, f"id {id_type}, n_bytes long, kept binary, spans array<struct<start:int,end:int>>"
    ).withColumnRenamed("id", id_col)
