"""Chat training text from reply trees: the best branches, one conversation each.

Every turn is written as ``<|im_start|>role``, a line break, the text and
``<|im_end|>`` with a line break. Inside roles and texts each ``<|`` is written
``<||``, so they can never contain a marker, and reading undoes it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradeflow.llm.storage import stored

START, END = "<|im_start|>", "<|im_end|>\n"
_LINE_BREAK_IN_ROLE = "<|br|>"


def _escaped(text: Column) -> Column:
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("<||"))


def _unescaped(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def _ancestor_steps(messages: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Self-joins that double their reach: each message's ancestor 1, 2, 4, ... replies up.

    Also returns, for messages whose ancestors lead to a root, the number of
    messages from there and their summed score.
    """
    reach = messages.select("tree", "message", F.col("parent").alias("ancestor"), F.lit(1).cast("long").alias("depth"), "score")
    steps, furthest = [], messages.count()
    while True:
        reach = stored(reach, "reply-steps")
        if 2 ** len(steps) > furthest or not reach.where("ancestor is not null").take(1):
            return steps, reach.where("ancestor is null")
        steps.append(reach.where("ancestor is not null").select("tree", "message", "ancestor"))
        above = reach.select(
            F.col("tree").alias("t"), F.col("message").alias("m"), F.col("ancestor").alias("next"), F.col("depth").alias("d"), F.col("score").alias("s")
        )
        climbing = reach.where("ancestor is not null")
        climbed = climbing.join(above, F.col("tree").eqNullSafe(F.col("t")) & (F.col("ancestor") == F.col("m")), "left").select(
            "tree",
            "message",
            F.col("next").alias("ancestor"),
            (F.col("depth") + F.coalesce("d", F.lit(0))).alias("depth"),
            (F.col("score") + F.coalesce("s", F.lit(0.0))).alias("score"),
        )
        reach = climbed.union(reach.where("ancestor is null"))


def format_reply_trees(messages: DataFrame, branches: int = 1, trained_role: str = "assistant") -> DataFrame:
    """The best root-to-leaf paths of every reply tree, each as one conversation.

    ``messages`` needs ``tree_id``, ``message_id`` (unique within its tree),
    ``parent_id``, ``role``, ``text`` and ``score``; other columns are ignored.
    Paths rank by their messages' mean score, then by length, then by the leaf's
    id. Returns ``tree_id, leaf_id, path_score, conversation`` and
    ``trained``, the spans ``start, length`` (in characters) of the texts of
    ``trained_role`` that a training loss covers.

    Null roles, texts and scores count as empty or 0, a null tree id names a
    tree of its own, and a parent that is not in the tree makes its reply a
    root. Messages without an id, and those whose parents form a ring, lie on
    no path from a root and are left out. No rows give no rows.
    """
    rows = messages.where("message_id is not null").select(
        F.col("tree_id").alias("tree"),
        F.col("message_id").alias("message"),
        F.col("parent_id").alias("parent"),
        F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"),
        "role",
        "text",
    )
    links = rows.select("tree", "message", "parent", "score")
    steps, rooted = _ancestor_steps(links)
    replied = links.where("parent is not null").select(F.col("tree").alias("t"), F.col("parent").alias("p")).distinct()
    leaves = rooted.join(replied, F.col("tree").eqNullSafe(F.col("t")) & (F.col("message") == F.col("p")), "left_anti")
    best = Window.partitionBy("tree").orderBy(F.desc("path_score"), F.desc("depth"), "message")
    chosen = (
        leaves.withColumn("path_score", F.col("score") / F.col("depth"))
        .withColumn("place", F.row_number().over(best))
        .where(F.col("place") <= branches)
        .select("tree", F.col("message").alias("leaf"), "path_score", "message")
    )
    on_path = stored(chosen, "reply-paths")
    for step in reversed(steps):
        up = step.select(F.col("tree").alias("t"), F.col("message").alias("m"), "ancestor")
        higher = on_path.join(up, F.col("tree").eqNullSafe(F.col("t")) & (F.col("message") == F.col("m")))
        on_path = stored(on_path.union(higher.select("tree", "leaf", "path_score", F.col("ancestor").alias("message"))), "reply-paths")

    depths = rooted.select(F.col("tree").alias("t"), F.col("message").alias("m"), "depth")
    texts = rows.select(F.col("tree").alias("t"), F.col("message").alias("m"), "role", "text").join(
        depths.withColumnsRenamed({"t": "dt", "m": "dm"}), F.col("t").eqNullSafe(F.col("dt")) & (F.col("m") == F.col("dm"))
    )
    head = F.concat(F.lit(START), F.replace(_escaped(F.col("role")), F.lit("\n"), F.lit(_LINE_BREAK_IN_ROLE)), F.lit("\n"))
    before = Window.partitionBy("tree", "leaf", "path_score").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    turns = (
        on_path.join(texts, F.col("tree").eqNullSafe(F.col("t")) & (F.col("message") == F.col("m")))
        .select("tree", "leaf", "path_score", "depth", head.alias("head"), _escaped(F.col("text")).alias("body"), (F.col("role") == trained_role).alias("own"))
        .withColumn("turn", F.concat("head", "body", F.lit(END)))
        .withColumn("start", F.coalesce(F.sum(F.length("turn")).over(before), F.lit(0)) + F.length("head"))
    )
    span = F.when(F.col("own"), F.struct("start", F.length("body").cast("long").alias("length")))
    return (
        turns.groupBy("tree", "leaf", "path_score")
        .agg(F.array_sort(F.collect_list(F.struct("depth", "turn"))).alias("turns"), F.array_sort(F.collect_list(span)).alias("trained"))
        .select(
            F.col("tree").alias("tree_id"),
            F.col("leaf").alias("leaf_id"),
            "path_score",
            F.array_join("turns.turn", "").alias("conversation"),
            "trained",
        )
    )


def conversation_turns(conversation: Column) -> Column:
    """The turns of a formatted conversation as an array of ``role, text``."""

    def turn(part: Column) -> Column:
        inner = F.substring(part, len(START) + 1, 2**31 - 1)
        line_break = F.instr(inner, "\n")
        role = F.substring(inner, F.lit(1), line_break - 1)
        return F.struct(
            _unescaped(F.replace(role, F.lit(_LINE_BREAK_IN_ROLE), F.lit("\n"))).alias("role"),
            _unescaped(F.substring(inner, line_break + 1, F.length(inner))).alias("text"),
        )

    parts = F.split(conversation, r"<\|im_end\|>\n")
    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def trained_text(conversation: Column, trained: Column) -> Column:
    """All text that the loss covers, span after span, as it was before escaping."""
    spans = F.transform(trained, lambda span: _unescaped(F.substring(conversation, span["start"] + 1, span["length"])))
    return F.array_join(spans, "")


def thread_messages(rows: DataFrame) -> DataFrame:
    """Linear conversations (``conv_id, turn, role, text``) as reply trees of one branch.

    Each row answers the one before it by ``turn``, then role and text, so rows
    that repeat a turn all stay.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return rows.withColumn("message_id", F.row_number().over(order)).select(
        F.col("conv_id").alias("tree_id"),
        "message_id",
        F.when(F.col("message_id") > 1, F.col("message_id") - 1).alias("parent_id"),
        "role",
        "text",
        F.lit(0.0).alias("score"),
    )


def formatted_digests(rows: DataFrame) -> DataFrame:
    """Format linear conversations and report, read back from the text, their turns and trained text."""
    formatted = format_reply_trees(thread_messages(rows)).withColumn("turns", conversation_turns(F.col("conversation")))
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learnt = formatted.withColumn("learnt", trained_text(F.col("conversation"), F.col("trained")))
    return learnt.select(
        F.col("tree_id").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2(F.col("learnt").cast("binary"), 256).alias("loss_sha256"),
        F.length("conversation").cast("long").alias("formatted_chars"),
    )
