"""Rebuild conversations from their event logs and render them as training text.

Only built-in Spark functions are used. A turn is rendered as::

    <turn>### assistant: The text.</turn>

followed by a newline. Control strings in roles and texts are escaped, so message content cannot
inject a turn and :func:`parse_turns` recovers the original losslessly.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlytics.llm.frames import text_or_empty
from barlytics.operators.series import Series

MESSAGES_PER_PART = 256

# Event kinds that overwrite a message's text, and the kind that appends to it.
RESTARTS = ("message", "edit", "regenerate")
DELTA = "delta"

_OPEN, _AFTER_ROLE, _CLOSE = "<turn>### ", ": ", "</turn>\n"
# Control strings and their escapes. The backslash must be escaped first and unescaped last.
_TEXT_ESCAPES = {
    "\\": r"\{bs}",
    "<turn>": r"\{open}",
    "</turn>": r"\{close}",
    "###": r"\{hashes}",
}
_ROLE_ESCAPES = _TEXT_ESCAPES | {":": r"\{colon}"}


def number_turns(turns: DataFrame) -> DataFrame:
    """Return ``conv_id, message_no, role, text``, numbering messages from 1 in ``turn`` order.

    Every row becomes a message, including duplicates. Null turns sort last, and ties are broken by
    role and text. Null text is treated as empty, and other columns are ignored. Long conversations
    are numbered in segments.
    """
    turn = F.col("turn")
    sort_key = F.struct(
        turn.isNull().alias("is_last"), turn, "role", text_or_empty().alias("text")
    )
    series = Series.of(
        turns.select("conv_id", sort_key.alias("place")), ["conv_id"], "place"
    )
    numbered = series.with_row_numbers("message_no").rows
    return numbered.select("conv_id", "message_no", "place.role", "place.text")


def replay_events(events: DataFrame) -> DataFrame:
    """Replay an event log and return the final ``conv_id, message_no, role, text`` per message.

    Events have these four columns plus ``kind`` and ``seq``, the sequence number within the
    conversation. Other columns are ignored. A ``message``, ``edit`` or ``regenerate`` event
    overwrites the text, and each later ``delta`` appends to it. The latest non-null role is used.

    Null text is treated as empty, and events with a null or unknown kind are dropped. A null
    ``seq`` sorts first. Each message's events are deduplicated on ``seq``, keeping the greatest by
    kind, text and role, so replay is idempotent under redelivery. Null ids are treated as ordinary
    keys. Messages are replayed independently, so a long conversation is spread across many tasks.
    """
    by_message = Window.partitionBy("conv_id", "message_no")
    newest_first = by_message.orderBy(*map(F.desc, ("seq", "kind", "text", "role")))
    newer_window = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    full_window = newest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_duplicate = F.struct("seq").eqNullSafe(F.lag(F.struct("seq")).over(newest_first))
    text_chunks = F.sort_array(F.collect_list(F.struct("seq", "text")))["text"]
    string_cols = (
        F.col(name).cast("string").alias(name) for name in ("kind", "role", "text")
    )
    return (
        events.select("conv_id", "message_no", "seq", *string_cols)
        .where(F.col("kind").isin(*RESTARTS, DELTA))
        .withColumn("redelivered", is_duplicate)
        .where(~F.col("redelivered"))
        .withColumns(
            {
                "later_restarts": F.count_if(F.col("kind") != DELTA).over(newer_window),
                "last_role": F.first("role", ignorenulls=True).over(full_window),
            }
        )
        .where(F.col("later_restarts") == 0)
        .groupBy("conv_id", "message_no", F.col("last_role").alias("role"))
        .agg(F.array_join(text_chunks, "").alias("text"))
    )


def render_conversations(
    messages: DataFrame,
    trained_role: str = "assistant",
    messages_per_part: int = MESSAGES_PER_PART,
) -> DataFrame:
    """Render the output of :func:`replay_events` as ``conv_id, part, text, loss_spans``.

    Concatenating the parts in order gives the full conversation. Each part covers
    ``messages_per_part`` message numbers, so row size does not grow with conversation length. A
    null message number goes in the last part. Loss spans give the zero-based ``start`` and the
    ``length``, in code points, of each ``trained_role`` text. A null role is rendered as an empty
    string. Empty input produces no rows.
    """
    message_no = F.coalesce(F.col("message_no").cast("bigint"), F.lit(2**63 - 1))
    role = _escape(F.coalesce("role", F.lit("")), _ROLE_ESCAPES)
    turns = messages.select(
        "conv_id",
        F.floor(message_no / messages_per_part).alias("part"),
        message_no.alias("number"),
        F.concat(F.lit(_OPEN), role, F.lit(_AFTER_ROLE)).alias("head"),
        _escape(F.col("text"), _TEXT_ESCAPES).alias("body"),
        (F.col("role") == trained_role).alias("trained"),
    )
    turn = F.concat("head", "body", F.lit(_CLOSE))
    body_length = F.length("body")
    running_window = Window.partitionBy("conv_id", "part").orderBy("number")
    start = F.sum(F.length(turn)).over(running_window) - len(_CLOSE) - body_length
    span = F.struct(start.cast("int").alias("start"), body_length.alias("length"))
    sorted_turns = F.sort_array(F.collect_list(F.struct("number", turn.alias("turn"))))
    return (
        turns.withColumn("span", F.when(F.col("trained"), span))
        .groupBy("conv_id", "part")
        .agg(
            F.array_join(sorted_turns["turn"], "").alias("text"),
            F.sort_array(F.collect_list("span")).alias("loss_spans"),
        )
    )


def parse_turns(text: Column) -> Column:
    """Parse rendered text into an array with the unescaped ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        header = F.substring_index(turn, _AFTER_ROLE, 1)
        role = _unescape(F.substr(header, F.lit(len(_OPEN) + 1)), _ROLE_ESCAPES)
        body = _unescape(
            F.substr(turn, F.length(header) + len(_AFTER_ROLE) + 1), _TEXT_ESCAPES
        )
        return F.struct(role.alias("role"), body.alias("text"))

    return F.transform(F.array_remove(F.split(text, _CLOSE), ""), parse_turn)


def extract_loss_texts(text: Column, loss_spans: Column) -> Column:
    """Return the unescaped substring of the rendered text for each loss span."""
    return F.transform(
        loss_spans,
        lambda span: _unescape(
            text.substr(span["start"] + 1, span["length"]), _TEXT_ESCAPES
        ),
    )


def conversation_digests(parts: DataFrame) -> DataFrame:
    """Parse the rendered parts and compute per-conversation counts and hashes for auditing.

    SHA-256 digests cannot be merged across parts, so unlike the other steps in this module, this
    one requires each conversation to fit in a single task.
    """
    turns = F.transform(
        parse_turns(F.col("text")),
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    loss_texts = extract_loss_texts(F.col("text"), F.col("loss_spans"))
    parsed_part = F.struct("part", turns.alias("turns"), loss_texts.alias("masked"))
    conversations = parts.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(parsed_part)).alias("parts"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    turns = F.flatten("parts.turns")
    full_loss_text = F.array_join(F.flatten("parts.masked"), "")
    return conversations.select(
        "conv_id",
        F.size(turns).cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.length(full_loss_text).cast("bigint").alias("loss_chars"),
        F.sha2(full_loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _escape(text: Column, escapes: dict[str, str]) -> Column:
    for control, escape in escapes.items():
        text = F.replace(text, F.lit(control), F.lit(escape))
    return text


def _unescape(text: Column, escapes: dict[str, str]) -> Column:
    return _escape(
        text, {escape: control for control, escape in reversed(escapes.items())}
    )
