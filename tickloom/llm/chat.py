"""Convert chat logs to training text by reconstructing final messages from events and rendering them.

Each event has a ``conv_id``, a ``turn`` and ``part`` that identify and order its message, a sequence
number ``seq``, a ``kind``, a ``role`` and a ``text``. This module uses only DataFrame expressions.

Every step groups within a conversation and turn segment. A log partitioned by those two keys needs no
further shuffle, and a very long conversation is still distributed across many tasks.

A turn is rendered as ``### role: text</turn>`` followed by a newline. Roles and texts are escaped by
inserting a backslash before every backslash and inside every delimiter, so delimiters never appear in
the content and escaping is reversible.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MESSAGE = "message"
DELTA = "delta"
EDIT = "edit"
REGENERATE = "regenerate"
DELETE = "delete"
OPEN, COLON, CLOSE = "### ", ": ", "</turn>\n"
TEXT_ESCAPE_PATTERN = r"\\|(?<=#)#|(?<=<)/(?=turn>)"
ROLE_ESCAPE_PATTERN = TEXT_ESCAPE_PATTERN + "|(?<=:) "
MESSAGE_KEY = ["conv_id", "turn", "part"]
SEGMENT_TURNS = 256


def turn_segment_id(segment_turns: int = SEGMENT_TURNS) -> Column:
    """Bucket ``turn`` into segments of ``segment_turns`` turns; null turns go in a final segment."""
    return F.coalesce(F.floor(F.col("turn") / segment_turns), F.lit(2**63 - 1))


def turns_to_events(turns: DataFrame) -> DataFrame:
    """Convert completed turns (``conv_id``, ``turn``, ``role``, ``text``) to one message event per row.

    Rows with the same turn, including duplicates, remain separate messages, ordered by role and text.
    """
    normalized = turns.select(
        "conv_id", "turn", "role", F.coalesce("text", F.lit("")).alias("text")
    )
    partition_keys = ("conv_id", turn_segment_id())
    part = F.row_number().over(
        Window.partitionBy(*partition_keys, "turn").orderBy("role", "text")
    )
    return normalized.repartition(*partition_keys).withColumns(
        {"part": part, "seq": F.lit(0), "kind": F.lit(MESSAGE)}
    )


def reconstruct_messages(events: DataFrame) -> DataFrame:
    """Replay events into final messages with columns ``conv_id``, ``turn``, ``part``, ``role`` and ``text``.

    Events apply in ``seq`` order, nulls first. A delta appends text; a message, edit or regeneration replaces
    it; and a delete removes the message until the next replacement. Duplicate events are applied once.
    When ``seq`` ties, deltas sort last, with text or role as the next tiebreaker.

    Null and unknown kinds are ignored, and null text is treated as empty. The role is the latest non-null
    value, or empty if there is none. Null keys are grouped like any other key, and other columns are dropped.

    Events are grouped by message, and only the latest non-delta event is kept during aggregation. A task
    therefore holds only one message's deltas at a time, regardless of conversation length or edit count.
    """
    valid_events = events.filter(
        F.col("kind").isin(MESSAGE, DELTA, EDIT, REGENERATE, DELETE)
    )
    is_delta = F.col("kind") == DELTA
    sort_keys = ("seq", is_delta.alias("appends"))
    event = F.struct(*sort_keys, "text", "kind")
    aggregated = valid_events.groupBy(*MESSAGE_KEY, turn_segment_id()).agg(
        F.max(F.when(~is_delta, event)).alias("restart"),
        F.sort_array(F.collect_set(F.when(is_delta, event))).alias("deltas"),
        F.max(F.when(F.isnotnull("role"), F.struct(*sort_keys, "role"))).alias(
            "speaker"
        ),
    )
    active_deltas = F.filter(
        "deltas", lambda delta: F.isnull("restart") | (delta > F.col("restart"))
    )
    return aggregated.filter(~F.col("restart.kind").eqNullSafe(DELETE)).select(
        *MESSAGE_KEY,
        F.coalesce("speaker.role", F.lit("")).alias("role"),
        F.concat_ws("", "restart.text", active_deltas.text).alias("text"),
    )


def render_conversations(
    messages: DataFrame,
    target_role: str = "assistant",
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Render the ``formatted`` text and its loss mask, ``loss_spans``, for each ``conv_id`` and ``segment``.

    A segment covers ``segment_turns`` consecutive turn numbers, which keeps rows small for long conversations.
    Concatenating the segments in order gives the full conversation. Null turns form a final segment. Each span
    is the zero-based ``start`` and ``length``, in code points, of one escaped text from ``target_role``.
    Null roles and texts are treated as empty, and empty input produces empty output.
    """
    header = F.concat(F.lit(OPEN), _escape("role", ROLE_ESCAPE_PATTERN), F.lit(COLON))
    body = _escape("text", TEXT_ESCAPE_PATTERN)
    turns = messages.fillna("", ["role", "text"]).select(
        *MESSAGE_KEY,
        turn_segment_id(segment_turns).alias("segment"),
        F.concat(header, body, F.lit(CLOSE)).alias("rendered"),
        F.when(F.col("role") == target_role, F.length(body)).alias("length"),
    )
    segment_window = Window.partitionBy("conv_id", "segment").orderBy(
        "turn", "part", "rendered"
    )
    end_offset = F.sum(F.length("rendered")).over(
        segment_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    span = F.struct(
        (F.col("end") - len(CLOSE) - F.col("length")).cast("int").alias("start"),
        "length",
    )
    rendered = F.sort_array(F.collect_list(F.struct("end", "rendered"))).rendered
    return (
        turns.withColumn("end", end_offset)
        .groupBy("conv_id", "segment")
        .agg(
            F.array_join(rendered, "").alias("formatted"),
            F.sort_array(
                F.collect_list(F.when(F.col("length").isNotNull(), span))
            ).alias("loss_spans"),
        )
    )


def parse_turns(formatted: Column) -> Column:
    """Parse rendered text into an array with the ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        colon_pos = F.instr(turn, COLON)
        return F.struct(
            _unescape(
                F.substr(turn, F.lit(len(OPEN) + 1), colon_pos - len(OPEN) - 1)
            ).alias("role"),
            _unescape(F.substr(turn, colon_pos + len(COLON))).alias("text"),
        )

    return F.transform(F.array_remove(F.split(formatted, CLOSE), ""), parse_turn)


def extract_masked_texts(formatted: Column, spans: Column) -> Column:
    """Extract and unescape the text covered by each loss mask span."""
    return F.transform(
        spans,
        lambda span: _unescape(F.substr(formatted, span.start + 1, span["length"])),
    )


def _escape(column: str, pattern: str) -> Column:
    return F.regexp_replace(column, pattern, r"\\$0")


def _unescape(escaped: Column) -> Column:
    return F.regexp_replace(escaped, r"\\(.)", "$1")
