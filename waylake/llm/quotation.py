"""Convert threads of quoted replies into chat transcripts using only built-in Spark functions.

A quoted line starts with one ``>`` per nesting level. Quoted text identifies a message's parent,
so the quotes can be stripped once every reply is ordered after its parent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    floor,
    format_string,
    length,
    lit,
    lower,
    ltrim,
    regexp_count,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from waylake.functions.columns import with_columns_computed_once
from waylake.llm.forest import depth_first_order
from waylake.operators.salting import salted_join
from waylake.session import checkpoint

# A fenced code block, where ">" is not a quote marker.
_CODE_BLOCK = r"^```(?s:.*?)^```"
_QUOTED_LINE = r"^[ \t]*+>.*\n?"
# A line such as "On Monday, Ann wrote:" before a quote, in English, German, French or Spanish.
_ATTRIBUTION = (
    r"^(?=.*:[ \t]*+\n\s*+>).*\b(?:wrote|writes|schrieb|a écrit|escribió).*\n"
)
_END_OF_SENTENCE = r"(?<=[.!?])\s|(?<=[。！？])|\n[ \t]*+\n"


def thread_messages(messages: DataFrame) -> DataFrame:
    """Reconstruct reply trees from the quotes in rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns those four columns, with quotes stripped from ``text``, plus ``reply_to`` (the parent's
    turn), ``depth`` and ``position``. Positions give the zero-based depth-first preorder within
    each conversation. Siblings and root messages are ordered by turn.

    Passages (sentences and lines) are matched on their lowercased letters and digits, so a quote
    may be partial or rewrapped. A passage's source is the first message in the conversation that
    contains it unquoted. A reply's parent is chosen from the shallowest quote level that has an
    earlier source: the source with the most quoted text, with ties broken by the latest message.

    Null texts are treated as empty, and texts are never truncated. Rows with a null ``conv_id`` are
    dropped, null turns sort first, and null roles are preserved. Identical rows are deduplicated,
    and distinct rows with the same turn are ordered by content hash. Other columns are ignored, and
    empty input returns no rows.
    """
    text = regexp_replace(coalesce(col("text").cast("string"), lit("")), "\r\n?", "\n")
    content_hash = xxhash64(col("role").isNull(), "role", "text").alias("content")
    keyed = (
        messages.filter(col("conv_id").isNotNull())
        .select("conv_id", "turn", col("role").cast("string"), text.alias("text"))
        .select(struct("conv_id", "turn", content_hash).alias("id"), "role", "text")
    )
    nodes = keyed.select("id").distinct().join(_find_reply_parents(keyed), "id", "left")
    ordered = depth_first_order(
        nodes.withColumn("conv_id", col("id.conv_id")), "conv_id"
    )
    unquoted = keyed.dropDuplicates(["id"]).withColumn(
        "text", strip_quotes(col("text"))
    )
    return unquoted.join(ordered, "id").select(
        "conv_id",
        "id.turn",
        "role",
        "text",
        col("parent.turn").alias("reply_to"),
        "depth",
        "position",
    )


def build_conversations(messages: DataFrame, messages_per_part: int = 256) -> DataFrame:
    """Render the output of :func:`thread_messages` as a ChatML ``chat``, omitting empty messages.

    Long conversations are split into multiple rows, numbered by ``part``, to bound row size.
    ``turns`` and ``reply_to`` list all messages of a part in order.
    """
    message = struct("position", "turn", "reply_to", "role", "text")

    def render_message(entry: Column) -> Column:
        role = coalesce(entry.role, lit("unknown"))
        chatml = format_string("<|im_start|>%s\n%s<|im_end|>\n", role, entry.text)
        return when(entry.text != "", chatml)

    return (
        thread_messages(messages)
        .groupBy("conv_id", floor(col("position") / messages_per_part).alias("part"))
        .agg(sort_array(collect_list(message)).alias("messages"))
        .select(
            "conv_id",
            "part",
            col("messages.turn").alias("turns"),
            col("messages.reply_to").alias("reply_to"),
            array_join(transform("messages", render_message), "").alias("chat"),
        )
    )


def strip_quotes(text: Column) -> Column:
    """Remove quoted lines, their attribution lines, and leading and trailing blank lines."""
    unquoted = regexp_replace(
        text, f"(?md)({_CODE_BLOCK})|{_QUOTED_LINE}|{_ATTRIBUTION}", "$1"
    )
    return btrim(unquoted, lit("\n"))


def _extract_quote_levels(df: DataFrame) -> DataFrame:
    """Return each message's quoted ``text`` per nesting ``level`` (from 1), with other lines blanked."""

    def parse_line(line: Column) -> Column:
        quote_prefix = regexp_extract(line, r"\A[ \t>]*", 0)
        return struct(
            regexp_count(quote_prefix, lit(">")).alias("level"),
            ltrim(line, lit(" \t>")).alias("body"),
        )

    text_without_code = regexp_replace("text", f"(?md){_CODE_BLOCK}", "")
    lines = with_columns_computed_once(
        df.filter(col("text").contains(">")),
        lines=transform(split(text_without_code, "\n"), parse_line),
    )
    bodies = transform(
        "lines", lambda line: when(line.level == col("level"), line.body)
    )
    levels = array_remove(array_distinct("lines.level"), 0)
    return lines.withColumn("level", explode(levels)).select(
        "id", "level", array_join(bodies, "\n", "").alias("text")
    )


def _hash_passages(df: DataFrame) -> DataFrame:
    """Explode ``text`` into the hash and length of each distinct normalized sentence and line."""
    parts = concat(split("text", _END_OF_SENTENCE), split("text", "\n"))
    normalized = transform(
        parts, lambda part: regexp_replace(lower(part), r"[^\p{L}\p{N}]+", "")
    )
    passages = df.withColumn("plain", explode(array_distinct(normalized)))
    return passages.filter(col("plain") != "").select(
        *(name for name in df.columns if name != "text"),
        col("id.conv_id").alias("conv_id"),
        xxhash64("plain").alias("passage"),
        length("plain").alias("n_chars"),
    )


def _find_reply_parents(df: DataFrame) -> DataFrame:
    """Return the ``parent`` of each message ``id`` that quotes an earlier message."""
    join_keys = ["conv_id", "passage"]
    unquoted_passages = _hash_passages(
        df.select("id", strip_quotes(col("text")).alias("text"))
    )
    sources = unquoted_passages.groupBy(*join_keys).agg(F.min("id").alias("parent"))
    rank = struct(-col("level"), "n_chars", "parent")
    return (
        salted_join(
            checkpoint(_hash_passages(_extract_quote_levels(df))),
            sources,
            join_keys,
            "id",
            "inner",
        )
        .filter(col("parent") < col("id"))
        .groupBy("id", "level", "parent")
        .agg(F.sum("n_chars").alias("n_chars"))
        .groupBy("id")
        .agg(F.max(rank)["parent"].alias("parent"))
    )
