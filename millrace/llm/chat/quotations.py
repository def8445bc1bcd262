"""Link each reply to its parent message by matching quoted text.

Quoted text is split into passages per quote level, which are normalised and hashed. Each message's
unquoted text is processed the same way, and a join on the hashes matches quotations to their sources.
Both sentences and lines are used as passages, so rewrapped or truncated quotations still match. Only
built-in Spark functions are used. Quoted text is hashed before the first shuffle, and conversations
too large for one task are split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    btrim,
    coalesce,
    col,
    concat,
    inline,
    length,
    lit,
    lower,
    max_by,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from millrace.llm.common.columns import normalise_whitespace
from millrace.operators.common.ordered import OrderedGroups, WindowFrame, total
from millrace.operators.common.skew import lookup
from millrace.scratch import TemporaryFolder, materialize, releasing_shuffles

MESSAGE_KEY = ["thread", "number"]

# The prefix of a quoted line, with one ">" per quote level.
_QUOTE_PREFIX_PATTERN = r"(?:[ \t]*+>)++"

# Consecutive lines with the same quote prefix.
_QUOTE_BLOCK_PATTERN = rf"(?md)^({_QUOTE_PREFIX_PATTERN}).*+(?:\n\1(?![ \t]*+>).*+)*+"

# A line such as "On Monday, Kim wrote:" just above a quotation, in English, German, French or Spanish.
_ATTRIBUTION_PATTERN = r"(?md)^(?=.*:[ \t]*+\n\s*+>)(?=.*(?:wrote|writes|schrieb|a écrit|escribió)).*+\n(?:[ \t]*+\n)*+"

# A sentence or paragraph boundary.
_SENTENCE_BREAK_PATTERN = r"(?<=[.!?])\s++|\n[ \t]*+\n"


def link_replies(messages: DataFrame, follow_previous: bool = True) -> DataFrame:
    """Return ``conv_id``, ``number``, ``turn``, ``role``, ``text``, ``parent`` and ``quote_level`` for each message.

    The input has ``conv_id``, ``turn``, ``role`` and ``text`` columns. ``number`` is the one-based position
    within the conversation, ordered by turn (nulls first), role and text. Quotations and their attribution
    lines are removed from ``text``.

    ``parent`` is the number of the earlier message in which the quoted text first appeared. Candidates are
    ranked by lowest ``quote_level``, then most quoted characters, then latest message. If no quotation
    matches, the level is null and the parent is the previous message, or null if ``follow_previous`` is false.

    Duplicate rows are dropped, null text is treated as empty, and all rows with a null ``conv_id`` form
    one conversation.
    """
    parsed = parse_messages(messages)
    linked = parsed.join(find_parents(parsed, follow_previous), MESSAGE_KEY)
    return linked.select(
        "thread.conv_id", "number", "turn", "role", "text", "parent", "quote_level"
    )


def parse_messages(messages: DataFrame) -> DataFrame:
    """Materialize distinct messages keyed by ``thread`` and ``number``, with unquoted ``text`` and ``quoted`` blocks."""
    text = regexp_replace(coalesce(col("text").cast("string"), lit("")), r"\r\n?", "\n")
    body = regexp_replace(text, _ATTRIBUTION_PATTERN, "")
    normalised = messages.select(
        struct("conv_id"), col("turn").cast("bigint"), col("role").cast("string"), body
    )
    parsed = normalised.toDF("thread", "turn", "role", "body").select(
        "thread",
        "turn",
        "role",
        _strip_quoted_lines(col("body")).alias("text"),
        xxhash64("body").alias("body_hash"),
        transform(
            regexp_extract_all("body", lit(_QUOTE_BLOCK_PATTERN), 0), _parse_quote_block
        ).alias("quoted"),
    )
    ordered = OrderedGroups(parsed, ["thread"], ["turn", "role", "text", "body_hash"])
    # Unless a conversation has to be split, deduplication and row numbering share a single shuffle.
    deduplicated = (
        parsed if ordered.splits_groups else parsed.repartition("thread")
    ).distinct()
    with releasing_shuffles(messages.sparkSession):
        return materialize(
            ordered.scan(deduplicated, number=total(lit(1), WindowFrame.THROUGH)),
            "messages",
        )


def find_parents(parsed: DataFrame, follow_previous: bool) -> DataFrame:
    """Compute and materialize the ``parent`` and ``quote_level`` of each parsed message."""
    spark = parsed.sparkSession
    number = col("number")
    authored_passages = parsed.select(*MESSAGE_KEY, inline(_hash_passages(col("text"))))
    first_occurrences = authored_passages.groupBy("thread", "hash").agg(
        F.min(number).alias("original")
    )
    quotations = parsed.select(*MESSAGE_KEY, inline("quoted"))
    match_priority = struct(-col("level"), "chars", "original")
    with TemporaryFolder(spark, "quotations") as temp_folder, releasing_shuffles(spark):
        quoted_passages = temp_folder.save(
            quotations.select(*MESSAGE_KEY, "level", inline("passages"))
        )
        best_matches = (
            lookup(
                quoted_passages,
                first_occurrences,
                ["thread", "hash"],
                ["number"],
                "inner",
            )
            .filter(col("original") < number)
            .groupBy(*MESSAGE_KEY, "level", "original")
            .agg(F.sum("chars").alias("chars"))
            .groupBy(*MESSAGE_KEY)
            .agg(
                max_by("original", match_priority).alias("original"),
                F.min("level").alias("quote_level"),
            )
        )
        parent = coalesce(
            "original", when(lit(follow_previous) & (number > 1), number - 1)
        ).alias("parent")
        linked = parsed.select(*MESSAGE_KEY).join(best_matches, MESSAGE_KEY, "left")
        return materialize(
            linked.select(*MESSAGE_KEY, parent, "quote_level"), "parents"
        )


def _strip_quoted_lines(body: Column) -> Column:
    """Remove quoted lines, the blank lines after them, and leading and trailing whitespace."""
    unquoted = regexp_replace(
        body, rf"(?md)^{_QUOTE_PREFIX_PATTERN}.*+\n?(?:[ \t]*+\n)*+", ""
    )
    return btrim(unquoted, lit(" \t\n"))


def _parse_quote_block(lines: Column) -> Column:
    """Parse consecutive lines with the same quote prefix into a struct of ``level`` and ``passages``."""
    level = regexp_count(
        regexp_extract(lines, f"^{_QUOTE_PREFIX_PATTERN}", 0), lit(">")
    )
    return struct(
        level.alias("level"),
        _hash_passages(
            regexp_replace(lines, f"(?md)^{_QUOTE_PREFIX_PATTERN}", "")
        ).alias("passages"),
    )


def _hash_passages(text: Column) -> Column:
    """Return the ``hash`` and length (``chars``) of each distinct sentence and line, normalising case and whitespace."""
    segments = concat(split(text, _SENTENCE_BREAK_PATTERN), split(text, "\n"))
    passages = array_remove(
        array_distinct(
            transform(segments, lambda x: lower(trim(normalise_whitespace(x))))
        ),
        "",
    )
    return transform(
        passages, lambda x: struct(xxhash64(x).alias("hash"), length(x).alias("chars"))
    )
