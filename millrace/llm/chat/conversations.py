"""Build reply-ordered conversations from linked messages, using only built-in Spark functions.

Replies form a tree. The first reply to a message continues that message's branch, and every other
reply starts a new branch. Within a branch, each message therefore replies to the one before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    lit,
    replace,
    sort_array,
    struct,
    transform,
)

from millrace.llm.chat.quotations import MESSAGE_KEY, find_parents, parse_messages
from millrace.operators.common.frames import union_all
from millrace.scratch import TemporaryFolder

MAX_MESSAGES = 64


def build_conversations(
    messages: DataFrame, follow_previous: bool = True, max_messages: int = MAX_MESSAGES
) -> DataFrame:
    """Return one row per branch of the reply trees found by ``link_replies``, splitting long branches.

    Output columns:

    - ``conv_id``: the conversation id.
    - ``branch``: the number of the branch's first message.
    - ``part``: the zero-based chunk index. A branch continues in a new row after ``max_messages``.
    - ``reply_to``: the parent of the row's first message.
    - ``messages``: the messages in reply order, with quotations removed.
    - ``text``: the messages formatted as ChatML.

    Every message appears in exactly one row. Quote-only messages are retained with empty text.
    Duplicates and nulls are handled as in ``link_replies``.
    """
    parsed = parse_messages(messages)
    replies = find_parents(parsed, follow_previous)
    message = struct("number", "turn", "role", "text", "parent", "quote_level")
    return (
        parsed.join(replies, MESSAGE_KEY)
        .join(_assign_branch_positions(replies), MESSAGE_KEY)
        .groupBy(
            "thread.conv_id", "branch", floor(col("depth") / max_messages).alias("part")
        )
        .agg(sort_array(collect_list(message)).alias("messages"))
        .select(
            "conv_id",
            "branch",
            "part",
            col("messages")[0]["parent"].alias("reply_to"),
            "messages",
            format_chatml(col("messages")).alias("text"),
        )
    )


def format_chatml(messages: Column) -> Column:
    """Format an array of messages with ``role`` and ``text`` fields as ChatML.

    A null role becomes "unknown". Each ``<|`` in the data is escaped as ``< |`` to prevent special token injection.
    """

    def format_message(message: Column) -> Column:
        content = concat(
            coalesce(message["role"], lit("unknown")), lit("\n"), message["text"]
        )
        return concat(
            lit("<|im_start|>"),
            replace(content, lit("<|"), lit("< |")),
            lit("<|im_end|>\n"),
        )

    return array_join(transform(messages, format_message), "")


def _assign_branch_positions(replies: DataFrame) -> DataFrame:
    """Compute each message's ``branch`` and its ``depth`` within that branch using pointer jumping.

    Each message points to its ancestor ``depth`` levels up, and every iteration doubles that distance
    until it reaches the branch root. Until then, no two messages point to the same ancestor, so the
    joins have no hot keys.
    """
    temp_folder = TemporaryFolder(replies.sparkSession, "branches")
    first_replies = (
        replies.dropna(subset="parent")
        .groupBy("thread", "parent")
        .agg(F.min("number").alias("number"))
    )
    is_branch_root = col("parent").isNull()
    pointers = temp_folder.save(
        replies.select(*MESSAGE_KEY)
        .join(first_replies, MESSAGE_KEY, "left")
        .select(
            *MESSAGE_KEY,
            coalesce("parent", "number"),
            (~is_branch_root).cast("bigint"),
            is_branch_root,
        )
        .toDF(*MESSAGE_KEY, "branch", "depth", "at_top")
    )
    resolved = []
    while not (unresolved := pointers.filter(~col("at_top"))).isEmpty():
        ancestors = union_all([*resolved, pointers]).toDF(
            "thread", "branch", "next_branch", "next_depth", "next_at_top"
        )
        resolved.append(pointers.filter("at_top"))
        pointers = temp_folder.save(
            unresolved.join(ancestors, ["thread", "branch"])
            .select(
                *MESSAGE_KEY,
                "next_branch",
                col("depth") + col("next_depth"),
                "next_at_top",
            )
            .toDF(*pointers.columns)
        )
    return union_all([*resolved, pointers]).drop("at_top")
