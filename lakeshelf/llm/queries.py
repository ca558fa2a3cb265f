"""The corpus operators with production settings, each over a whole table."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.llm import (
    bpe,
    exact,
    html_text,
    lines,
    mixing,
    reply_trees,
    secret_scan,
    simhash,
    substrings,
    toxicity,
    turn_repair,
    vector_search,
    whitening,
)

#: Rank file of the vocabulary, within the folder of tokenizers.
RANK_FILE = "byte_bpe_50k.tiktoken"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of near copies for every document."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents")).drop("key")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages that occur elsewhere too."""
    found = substrings.remove_repeated_substrings(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    return token_digests(spark, _table(spark, tables_dir, "documents"), tokenizer_dir)


def token_digests(spark: SparkSession, docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    coder = bpe.ByteBPE(spark, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
    coded = coder.encode(docs.select("doc_id", "text"), "text").withColumnRenamed("text", "ids")
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(coder.decode(F.col("ids")), 256).alias("decoded_sha256"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix to source weights takes."""
    return mixing.mix_plan(_table(spark, tables_dir, "documents")).drop("key")


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the copy of its text that stays."""
    return exact.exact_duplicates(_table(spark, tables_dir, "documents")).drop("key")


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that the classifier chain finds toxic, with the probability of each category."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    chain = toxicity.fit_chain(docs, labels, ["quality", "toxic"])
    scores = F.col("toxicity_scores")
    return toxicity.toxicity_scores(docs.select("doc_id", "text"), chain).where(F.element_at(scores, -1) >= 0.5).select(
        "doc_id", F.element_at(scores, 1).alias("p_quality"), F.element_at(scores, -1).alias("p_toxic"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every fiftieth vector the five others with the highest inner product."""
    vectors = _table(spark, tables_dir, "embeddings").select(
        F.col("vec_id").alias("id"), vector_search.scaled(F.col("embedding")).alias("vector"))
    return vector_search.top_products(vectors, vectors.where("id % 50 = 0"), 5)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.main_text(_table(spark, tables_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document, by kind and place."""
    return secret_scan.secret_report(secret_scan.find_secrets(_table(spark, tables_dir, "documents")))


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that many sources repeat."""
    return lines.remove_site_boilerplate(_table(spark, tables_dir, "documents"))


def whitened_vectors(spark: SparkSession, tables_dir: str, components: int = 4) -> DataFrame:
    """Every vector's leading whitened components."""
    vectors = _table(spark, tables_dir, "embeddings").select(
        "vec_id", vector_search.scaled(F.col("embedding")).alias("vector"))
    fitted = whitening.fit_whitening(vectors, components)
    if fitted is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    explained = F.array(*map(F.lit, fitted.explained))
    return whitening.whiten(vectors, fitted).select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation",
        "whitened", explained[F.col("place")].alias("explained"), F.lit(fitted.identity_error).alias("identity_error"))


def _turn_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 for each conversation, fed turn by turn."""
    current, digest, ids, found = None, None, [], []
    for batch in batches:
        ids.append(batch.column("conv_id").slice(0, 0))
        for row, (position, role, text) in enumerate(zip(
                *(batch.column(c).to_pylist() for c in ("position", "role", "text")), strict=True)):
            if position == 0:
                if digest:
                    found.append(digest.hexdigest())
                    ids.append(current)
                current, digest = batch.column("conv_id").slice(row, 1), hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
    if digest:
        found.append(digest.hexdigest())
        ids.append(current)
    if ids:
        yield pa.RecordBatch.from_arrays([pa.concat_arrays(ids), pa.array(found, pa.string())], ["conv_id", "sha256"])


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, edits and a digest of the repaired turns for every conversation."""
    audits, repaired = turn_repair.repair_conversations(turns, conversations)
    kind = turns.schema["conv_id"].dataType.simpleString()
    digests = repaired.mapInArrow(_turn_digests, f"conv_id {kind}, sha256 string").withColumnRenamed("conv_id", "conv")
    return audits.join(digests, audits["conv_id"].eqNullSafe(digests["conv"]), "left").select(
        *audits.columns, F.coalesce("sha256", F.sha2(F.lit(b""), 256)).alias("repaired_sha256"))


def format_report(conversations: DataFrame) -> DataFrame:
    """What can be read back from every formatted conversation: its turns and the text to learn."""
    branches = reply_trees.best_branches(reply_trees.conversation_messages(conversations))
    found = reply_trees.formatted(branches).select("tree", "segments", reply_trees.whole_text(F.col("segments")).alias("text"))
    read = found.select("tree", F.length("text").cast("long").alias("formatted_chars"),
                        reply_trees.read_turns(F.col("text")).alias("turns"),
                        reply_trees.learned_text(F.col("segments")).alias("learned"))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select(F.col("tree").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(turns, 256).alias("turns_sha256"), F.length("learned").cast("long").alias("loss_chars"),
                       F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars")
