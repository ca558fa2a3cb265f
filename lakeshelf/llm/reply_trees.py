"""Reply trees to training conversations: pick each tree's best branches and format them.

A tree's messages point to the message they answer.  Self-joins follow these
links in steps of 1, 2, 4, ... messages, so a branch of a thousand replies takes
ten joins.  On the way up they add the scores between each message and its
root; on the way down they list the messages of the chosen branches.  Joins
carry ids only, and texts are read once, for the branches that were chosen.

Control strings begin with ``<|``.  Texts and roles get a backslash after each
``<`` that would begin one, so nothing in them can open or close a turn, and
taking the backslash away gives the text back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshelf.llm.common import stored

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
#: Stands for a line break in a role, which ends at the first one.
ROLE_BREAK = "<|line|>"
LEARNED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    """Text in which no control string can begin; see ``unescaped``."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _paths_to_root(messages: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Links over 1, 2, 4, ... messages, and the sum of scores from each message up to its root."""
    above = messages.select(F.col("node").alias("parent"), F.col("node").alias("up"))
    links = stored(messages.join(above, "parent", "left").select(
        "node", "up", F.coalesce("score", F.lit(0.0)).cast("double").alias("total")), "reply-links")
    n, steps = links.count(), []
    while not (going := links.where("up IS NOT NULL")).isEmpty():
        if 1 << len(steps) > n:
            raise ValueError("some messages answer one another in a circle")
        steps.append(going.select("node", "up"))
        further = links.select(F.col("node").alias("up"), F.col("up").alias("next"), F.col("total").alias("more"))
        links = stored(links.where("up IS NULL").unionByName(going.join(further, "up").select(
            "node", F.col("next").alias("up"), (F.col("total") + F.col("more")).alias("total"))), "reply-links")
    return steps, links.select("node", "total")


def best_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The turns of each tree's ``branches`` best branches: tree, branch, score, turns.

    ``messages`` has tree, id, parent, role, text and score; ids are unique within
    a tree.  A branch leads from a root to a message without replies; its score
    is the sum of its messages' scores, NULL as 0.  ``branch`` counts from 1, the
    best first, ties to the smaller id.  ``turns`` holds role and text in order,
    NULL as empty text.  A message whose parent is missing is a root.  Messages
    without a tree form one.  Messages that answer one another in a circle raise
    a ValueError.
    """
    def node(id_col: str) -> Column:
        return F.struct("tree", F.col(id_col).alias("id"))

    narrow = messages.select(node("id").alias("node"), F.when(F.col("parent").isNotNull(), node("parent")).alias("parent"), "score")
    steps, totals = _paths_to_root(narrow)
    leaves = totals.join(steps[0].select(F.col("up").alias("node")), "node", "left_anti") if steps else totals
    order = Window.partitionBy("node.tree").orderBy(F.desc("total"), "node.id")
    chosen = leaves.withColumn("branch", F.row_number().over(order)).where(F.col("branch") <= branches)

    # From each leaf, every distance to the root is one sum of falling powers of two.
    places = chosen.select("node", "branch", F.col("total").alias("score"), F.lit(0).cast("long").alias("above"))
    for power in reversed(range(len(steps))):
        here = F.struct("node", "above")
        further = F.struct(F.col("up").alias("node"), (F.col("above") + F.lit(1 << power)).alias("above"))
        places = places.join(steps[power], "node", "left").select("branch", "score", F.explode(
            F.when(F.col("up").isNull(), F.array(here)).otherwise(F.array(here, further))).alias("place")).select(
            "branch", "score", "place.*")
    texts = messages.select(node("id").alias("node"), F.coalesce("role", F.lit("")).alias("role"),
                            F.coalesce("text", F.lit("")).alias("text"))
    turn = F.struct((-F.col("above")).alias("place"), "role", "text")
    return (places.join(texts, "node").groupBy(F.col("node.tree").alias("tree"), "branch")
            .agg(F.first("score").alias("score"), F.array_sort(F.collect_list(turn)).alias("turns"))
            .withColumn("turns", F.transform("turns", lambda t: F.struct(t.role.alias("role"), t.text.alias("text")))))


def formatted(branches: DataFrame) -> DataFrame:
    """Replace ``turns`` by ``segments``, the pieces of the formatted conversation in order.

    Each piece has its ``text`` and whether it is under the ``loss`` mask, which
    covers what the assistant says.  ``whole_text`` joins the pieces.
    """
    def pieces(turn: Column) -> Column:
        role = F.replace(escaped(turn.role), F.lit("\n"), F.lit(ROLE_BREAK))
        parts = [(F.concat(F.lit(TURN_START), role, F.lit("\n")), F.lit(False)),
                 (escaped(turn.text), turn.role == LEARNED_ROLE), (F.lit(TURN_END), F.lit(False))]
        return F.array(*[F.struct(text.alias("text"), loss.alias("loss")) for text, loss in parts])
    return branches.withColumn("segments", F.flatten(F.transform("turns", pieces))).drop("turns")


def whole_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s.text), "")


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before it was formatted."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s.loss), lambda s: unescaped(s.text)), "")


def read_turns(text: Column) -> Column:
    """Roles and texts of a formatted conversation."""
    def turn(part: Column) -> Column:
        head = F.substring_index(part, "\n", 1)
        role = unescaped(F.replace(F.substr(head, F.lit(len(TURN_START) + 1)), F.lit(ROLE_BREAK), F.lit("\n")))
        return F.struct(role.alias("role"), unescaped(F.substr(part, F.length(head) + 2)).alias("text"))
    ends = F.split(text, r"<\|im_end\|>\n")
    return F.transform(F.slice(ends, F.lit(1), F.size(ends) - 1), turn)


def conversation_messages(conversations: DataFrame) -> DataFrame:
    """Plain conversations (conv_id, turn, role, text) as trees of one branch.

    Each turn answers the one before it.  Equal turn numbers go by role, then
    by a digest of the text, so repeated rows stay.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", F.xxhash64("text"))
    return conversations.select(
        F.col("conv_id").alias("tree"), F.row_number().over(order).alias("id"), "role", "text").withColumn(
        "parent", F.when(F.col("id") > 1, F.col("id") - 1)).withColumn("score", F.lit(0.0))
