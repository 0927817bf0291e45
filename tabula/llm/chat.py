"""Reply trees to training conversations.

Every path from a root message to a leaf is a branch. Branches are ranked by their mean message score
and the chosen ones are written out as one conversation each. Paths are found by self-joins that
double their reach: after k joins a message knows its ancestor 2^k replies up, so a thread of a
thousand replies takes ten joins, and no row ever holds a whole path but the finished conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabula.llm.storage import stored

#: A message is ``START role newline text END``; only what the assistant says is trained on.
START, END, TRAINED_ROLE = "<|im_start|>", "<|im_end|>\n", "assistant"
#: Strings that chat templates use as marks. Inside a text a backslash goes behind their first character.
MARKS = r"(\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\])"


def escaped(text: Column) -> Column:
    """``text`` without any mark; backslashes already in that place are kept and counted."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + MARKS, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + MARKS, "$1$2$3")


def reply_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """``tree_id``, ``branch_id``, ``place``, ``message_id``: the messages, root first, of the
    ``branches`` best paths of each tree. A branch is named by its leaf.

    ``messages`` has ``tree_id``, ``message_id`` (unique in its tree), ``parent_id`` and ``score``. A
    message whose parent is null or absent is a root. A null score counts as 0; ties go to the smaller
    leaf. Messages that reply to each other in a circle lead to no root and are left out, as are messages
    without a ``tree_id``.
    """
    of = messages.select("tree_id", "message_id", "parent_id", F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("total"))
    known = of.select("tree_id", F.col("message_id").alias("parent_id"), F.lit(True).alias("known"))
    reach = of.join(known, ["tree_id", "parent_id"], "left").select(
        "tree_id", "message_id", F.when(F.col("known"), F.col("parent_id")).alias("up"), F.lit(1).alias("steps"), "total"
    )
    reach = stored(reach, "replies")
    size, hops = reach.count(), []
    rooted, climbing = reach.where("up is null"), reach.where("up is not null")
    while len(hops) <= size.bit_length() and not climbing.isEmpty():
        hops.append(climbing.select("tree_id", "message_id", "up"))
        above = rooted.unionByName(climbing).select("tree_id", F.col("message_id").alias("up"), F.col("up").alias("next"), F.col("steps").alias("more"), F.col("total").alias("sum"))
        steps, total = F.col("steps") + F.col("more"), F.col("total") + F.col("sum")
        joined = climbing.join(above, ["tree_id", "up"])
        reach = stored(joined.select("tree_id", "message_id", F.col("next").alias("up"), steps.alias("steps"), total.alias("total")), "replies")
        rooted, climbing = rooted.unionByName(reach.where("up is null")), reach.where("up is not null")

    parents = of.select("tree_id", F.col("parent_id").alias("message_id")).distinct()
    leaves = rooted.join(parents, ["tree_id", "message_id"], "left_anti")
    order = Window.partitionBy("tree_id").orderBy(F.desc(F.col("total") / F.col("steps")), "message_id")
    chosen = leaves.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= branches)
    path = chosen.select("tree_id", F.col("message_id").alias("branch_id"), F.col("steps").alias("place"), "message_id")
    for k, hop in reversed(list(enumerate(hops))):
        higher = path.join(hop, ["tree_id", "message_id"]).select("tree_id", "branch_id", (F.col("place") - 2**k).alias("place"), F.col("up").alias("message_id"))
        path = stored(path.union(higher), "reply-paths")
    return path


def formatted(messages: DataFrame, paths: DataFrame) -> DataFrame:
    """``tree_id``, ``branch_id``, ``parts``: each branch as one conversation. ``parts`` are the pieces
    of the formatted text in order, ``trained`` marking those under the loss mask.

    Roles are percent-encoded and texts escaped, so `read_turns` gives back exactly what went in. A null
    role or text is empty.
    """
    role = F.url_encode(F.coalesce("role", F.lit("")))
    turns = paths.join(messages.select("tree_id", "message_id", "role", "text"), ["tree_id", "message_id"])
    turns = turns.select("tree_id", "branch_id", F.struct("place", role.alias("role"), escaped(F.coalesce("text", F.lit(""))).alias("text")).alias("turn"))
    part = lambda text, trained: F.struct(text.alias("text"), trained.alias("trained"))

    def pieces(turn: Column) -> Column:
        spoken = turn["role"] == TRAINED_ROLE
        head = F.concat(F.lit(START), turn["role"], F.lit("\n"))
        return F.array(part(head, F.lit(False)), part(turn["text"], spoken), part(F.lit(END), F.lit(False)))

    ordered = F.array_sort(F.collect_list("turn"))
    return turns.groupBy("tree_id", "branch_id").agg(ordered.alias("turns")).select("tree_id", "branch_id", F.flatten(F.transform("turns", pieces)).alias("parts"))


def whole_text(parts: Column) -> Column:
    """The formatted conversation."""
    return F.array_join(F.transform(parts, lambda p: p["text"]), "")


def trained_text(parts: Column) -> Column:
    """What the loss mask covers, as it was before escaping."""
    return F.array_join(F.transform(F.filter(parts, lambda p: p["trained"]), lambda p: unescaped(p["text"])), "")


def read_turns(text: Column) -> Column:
    """The (role, text) turns of a formatted conversation."""
    marked = F.filter(F.split(text, r"<\|im_end\|>\n"), lambda turn: turn != "")

    def turn(one: Column) -> Column:
        newline = F.position(F.lit("\n"), one)
        return F.struct(F.url_decode(F.substr(one, F.lit(len(START) + 1), newline - len(START) - 1)).alias("role"), unescaped(F.substr(one, newline + 1)).alias("text"))

    return F.transform(marked, turn)


def conversation_messages(conversations: DataFrame) -> DataFrame:
    """Conversations stored turn by turn (``conv_id``, ``turn``, ``role``, ``text``) as reply trees in
    which every turn answers the one before it. Turns with equal numbers follow each other by role and
    text, nulls first; every row stays a turn. Turns without a ``conv_id`` are one conversation: a tree is
    named by the id as text behind a sign, or by nothing."""
    tree = F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit(""))
    turns = conversations.select(tree.alias("tree_id"), "turn", "role", "text")
    place = F.row_number().over(Window.partitionBy("tree_id").orderBy("turn", "role", "text"))
    return turns.select("tree_id", place.alias("message_id"), (place - 1).alias("parent_id"), "role", "text", F.lit(0.0).alias("score"))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``parts`` for each conversation (see `conversation_messages`)."""
    messages = stored(conversation_messages(conversations), "messages")
    conv_id = F.when(F.col("tree_id") != "", F.substring("tree_id", 2, 1 << 30)).cast(conversations.schema["conv_id"].dataType)
    return formatted(messages, reply_branches(messages)).select(conv_id.alias("conv_id"), "parts")
