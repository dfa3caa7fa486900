"""Chat training texts from reply trees.

Messages point to the one that they answer. Self-joins that double their reach each time find the
path from every leaf to its root, branches are ranked by the mean score of their messages, and
each chosen branch becomes one conversation:

    <|im_start|>ROLE
    TEXT<|im_end|>

Inside roles and texts every ``<|`` gets a backslash after the ``<``, one more than it has, so
that control strings in them are plain text and can be restored exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitwatch.session import shared_work_dir

START, END = "<|im_start|>", "<|im_end|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<\\$1|")


def restore(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    """A role ends at the end of its line, so its own line ends are written ``<|n>``."""
    return F.regexp_replace(escape(role), "\n", "<|n>")


def _restore_role(role: Column) -> Column:
    return restore(F.regexp_replace(role, r"<\|n>", "\n"))


def reply_paths(messages: DataFrame) -> DataFrame:
    """Every root-to-leaf path of the trees (``tree_id``, ``message_id``, ``parent_id``): rows
    ``tree_id``, ``leaf_id``, ``message_id`` and ``above`` (steps up from the leaf).

    A message whose parent is NULL or absent is a root. Messages that answer each other in a
    circle have no root and are left out. Of repeated ids in a tree one row counts. Rows are joined
    by ``tree_id``, so it must not be NULL.
    """
    shared_work_dir(messages.sparkSession)
    nodes = (messages.groupBy("tree_id", "message_id").agg(F.min("parent_id").alias("parent_id"))
             .where(F.col("message_id").isNotNull()))
    parents = nodes.select("tree_id", F.col("message_id").alias("parent_id"))
    jumps = (nodes.join(parents, ["tree_id", "parent_id"])
             .select("tree_id", "message_id", F.col("parent_id").alias("up")).checkpoint())
    answered = jumps.select("tree_id", F.col("up").alias("message_id")).distinct()
    roots = nodes.select("tree_id", "message_id").join(jumps, ["tree_id", "message_id"], "left_anti")
    paths = (nodes.join(answered, ["tree_id", "message_id"], "left_anti")
             .select("tree_id", F.col("message_id").alias("leaf_id"), "message_id",
                     F.lit(0).alias("above")).checkpoint())
    largest = nodes.groupBy("tree_id").count().agg(F.coalesce(F.max("count"), F.lit(0))).first()[0]
    reach = 1
    # No path is longer than its tree, so the loop also ends where messages form a circle.
    while reach < largest and not jumps.isEmpty():
        step = jumps.select("tree_id", "message_id", "up")
        paths = paths.unionByName(
            paths.join(step, ["tree_id", "message_id"])
            .select("tree_id", "leaf_id", F.col("up").alias("message_id"),
                    (F.col("above") + reach).alias("above"))).checkpoint()
        further = step.select("tree_id", F.col("message_id").alias("up"), F.col("up").alias("next"))
        jumps = (step.join(further, ["tree_id", "up"])
                 .select("tree_id", "message_id", F.col("next").alias("up")).checkpoint())
        reach *= 2
    rooted = paths.join(roots, ["tree_id", "message_id"], "left_semi").select("tree_id", "leaf_id")
    return paths.join(rooted.distinct(), ["tree_id", "leaf_id"], "left_semi")


def format_best_branches(messages: DataFrame, branches: int = 1,
                         learn_from: str = "assistant") -> DataFrame:
    """One text for each of the ``branches`` best paths of every tree.

    ``messages`` has ``tree_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``;
    a NULL score counts as 0, a NULL role or text is empty, other columns are not read. Messages
    with a NULL ``tree_id`` form one tree. Of rows with the same ids the first one counts as a
    whole, ordered by parent, role, text and score, NULL before all. Equal branches are ordered by
    leaf. Texts of any length are kept whole. Returns ``tree_id``, ``leaf_id``, ``score``,
    ``formatted`` and ``loss_spans``: start (from 0) and length of every text by ``learn_from`` in
    ``formatted``.
    """
    # Joins find a NULL inside a struct equal to another.
    messages = messages.withColumn("tree_id", F.struct(F.col("tree_id").alias("id")))
    messages = (messages.groupBy("tree_id", "message_id").agg(F.min(F.struct(
        "parent_id", "role", "text", F.coalesce("score", F.lit(0.0)).cast("double").alias("score")))
        .alias("first")).select("tree_id", "message_id", "first.*"))
    content = messages.drop("parent_id")
    paths = reply_paths(messages)
    scores = (paths.join(content.select("tree_id", "message_id", "score"), ["tree_id", "message_id"])
              .groupBy("tree_id", "leaf_id").agg(F.avg("score").alias("branch_score")))
    ranked = Window.partitionBy("tree_id").orderBy(F.desc("branch_score"), "leaf_id")
    best = scores.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= branches)

    opening = F.concat(F.lit(START), _escape_role(F.col("role")), F.lit("\n"))
    turns = (paths.join(best, ["tree_id", "leaf_id"]).join(
        content.drop("score"), ["tree_id", "message_id"])
        .withColumns({"role": F.coalesce("role", F.lit("")), "body": escape(F.col("text"))})
        .withColumn("turn", F.concat(opening, "body", F.lit(END + "\n"))))
    before = (Window.partitionBy("tree_id", "leaf_id").orderBy(F.desc("above"))
              .rowsBetween(Window.unboundedPreceding, -1))
    turns = turns.withColumn("start", F.coalesce(F.sum(F.length("turn")).over(before), F.lit(0))
                             + F.length(opening))
    span = F.when(F.col("role") == learn_from,
                  F.struct("start", F.length("body").cast("long").alias("length")))
    in_order = F.array_sort(F.collect_list(F.struct((-F.col("above")).alias("at"), "turn")))
    return (turns.groupBy("tree_id", "leaf_id").agg(
        F.first("branch_score").alias("score"),
        F.array_join(in_order["turn"], "").alias("formatted"),
        F.array_sort(F.collect_list(span)).alias("loss_spans"))
        .withColumn("tree_id", F.col("tree_id.id")))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of ``role`` and ``text``."""
    parts = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda p: p != "")
    return F.transform(parts, lambda p: F.struct(
        _restore_role(F.substring_index(p, "\n", 1)).alias("role"),
        restore(F.regexp_extract(p, r"(?s)^[^\n]*\n(.*)<\|im_end\|>\n$", 1)).alias("text")))


def read_loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(spans, lambda s: restore(
        F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Checksums of what a reader finds in the formatted conversations, one row per branch."""
    turns = read_turns(F.col("formatted"))
    return (formatted.withColumn("turns", turns)
            .withColumn("loss", read_loss_text(F.col("formatted"), F.col("loss_spans")))
            .select(F.col("tree_id").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(
                        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256)
                    .alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"),
                    F.sha2("loss", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
