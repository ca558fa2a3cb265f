"""Remove lines that many sites repeat, with DataFrame functions only.

A line found on many distinct sites is boilerplate: a licence, a notice, a
navigation text.  How many sites hold a line is estimated with a HyperLogLog
sketch per line, merged by aggregation; the sketch stays small however many
copies a line has.  Only lines whose estimate lies near the threshold are
counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshelf.llm.common import row_key, stored

#: Relative error that an estimate keeps to in practice (over four standard errors).
ERROR = 0.08


def widespread_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """Lines of (line, site) that at least ``min_sites`` distinct sites hold."""
    spread = stored(lines.groupBy("line").agg(F.hll_sketch_agg("site").alias("sites"))
                    .select("line", F.hll_sketch_estimate("sites").alias("estimate"))
                    .where(F.col("estimate") >= min_sites * (1 - ERROR) - 1), "line-spread")
    certain = F.col("estimate") > min_sites * (1 + ERROR) + 1
    near = lines.join(spread.where(~certain), "line", "left_semi").distinct()
    exact = near.groupBy("line").agg(F.count("*").alias("n")).where(F.col("n") >= min_sites)
    return spread.where(certain).select("line").unionByName(exact.select("line"))


def remove_site_boilerplate(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            site_col: str = "source", min_sites: int = 6) -> DataFrame:
    """Each text without the lines that ``min_sites`` or more sites hold.

    Returns one row per input row: the id, ``n_lines``, ``n_removed`` and
    ``text``, the remaining lines in order.  Lines end at a line feed and are
    equal if identical.  Blank lines are never removed.  A NULL text counts as
    empty and a NULL site as a site of its own.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), row_key(id_col, text_col).alias("key"), text.alias("text"),
                       F.struct(F.col(site_col)).cast("string").alias("site"))
    hashes = F.transform(F.filter(F.split("text", "\n"), lambda x: F.trim(x) != ""), lambda x: F.xxhash64(x))
    lines = rows.select("key", "site", F.explode(F.array_distinct(hashes)).alias("line"))
    common = stored(widespread_lines(lines.select("line", "site"), min_sites), "common-lines")
    hits = lines.join(common, "line").groupBy("key").agg(F.collect_set("line").alias("hits"))
    all_lines = F.split("text", "\n")
    kept = F.filter(all_lines, lambda x: ~F.array_contains("hits", F.xxhash64(x)))
    cleaned = rows.join(hits, "key", "left").select(
        "id", F.size(all_lines).cast("long").alias("n_lines"),
        F.when(F.col("hits").isNull(), all_lines).otherwise(kept).alias("kept"))
    return cleaned.select(F.col("id").alias(id_col), "n_lines", (F.col("n_lines") - F.size("kept")).alias("n_removed"),
                          F.array_join("kept", "\n").alias("text"))
