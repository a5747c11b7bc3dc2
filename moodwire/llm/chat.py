r"""Format conversations as training text with a loss mask, using only native Spark expressions.

    <s>[SYS]be brief[/SYS][INST]hello[NEXT]anyone there?[/INST]yes</s>[ROLE]tool[TEXT]42[/ROLE]

Consecutive turns with the same role are merged into one block, separated by ``[NEXT]``. Assistant
blocks have no opening marker. Control strings in the input are escaped by inserting a backslash
after the first character, as in ``<\/s>``, even if backslashes are already there. This prevents
turn injection, keeps the escaping reversible, and leaves all other text unchanged.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.folders import materialize
from moodwire.frames import broadcast_if_small, with_running_total

BEGIN, NEXT = "<s>", "[NEXT]"
ASSISTANT = "assistant"
# Opening and closing block markers for the standard roles.
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    ASSISTANT: ("", "</s>"),
}
# Markers for custom roles, whose blocks include the role name.
ROLE = "[ROLE]"
TEXT = "[TEXT]"
END_ROLE = "[/ROLE]"
CONTROL_STRINGS = (
    *(marker for markers in ROLE_MARKERS.values() for marker in markers if marker),
    *(BEGIN, NEXT, ROLE, TEXT, END_ROLE),
)

PART_BYTES = 2**20
# Fixed per-turn overhead added to a part's size. It also caps the number of turns per part.
_TURN_BYTES = 1024
_TURN_ORDER = ("no_turn", "turn", "role", "text")


def format_conversations(turns: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training text.

    Returns ``conv_id``, ``part``, ``text``, ``n_blocks`` and ``loss_spans``, which holds the
    ``start`` and exclusive ``end`` of each assistant turn in code points. Each conversation yields
    one row with part 0, unless it exceeds ``part_bytes``. Larger conversations are split into
    parts at turn boundaries, so no task collects more than one part at a time.

    Null texts and roles are treated as empty strings. Null turn numbers sort last, ties are broken
    by role and text, and duplicate rows are kept. Rows with a null ``conv_id`` form a single
    conversation. Extra columns are ignored, and empty input returns no rows.
    """
    normalized = turns.select(
        "conv_id",
        F.isnull("turn").alias("no_turn"),
        "turn",
        *(
            F.coalesce(F.make_valid_utf8(name), F.lit("")).alias(name)
            for name in ("role", "text")
        ),
    )
    blocks = _collect_parts(normalized, part_bytes).withColumn(
        "blocks", _merge_turns_by_role(F.col("turns"))
    )
    rendered_turns = F.transform(
        "marked", lambda turn: F.concat(turn.before, turn.text, turn.after)
    )
    return blocks.withColumn(
        "marked", F.flatten(F.transform("blocks", _add_turn_markers))
    ).select(
        "conv_id",
        "part",
        F.concat(F.lit(BEGIN), F.array_join(rendered_turns, "")).alias("text"),
        F.size("blocks").alias("n_blocks"),
        _compute_loss_spans(F.col("marked")).alias("loss_spans"),
    )


def audit_formatted(formatted: DataFrame) -> DataFrame:
    r"""Compute counts and checksums from each conversation's formatted text and loss mask.

    ``turns_sha256`` covers ``role\ntext\n`` for every turn, and ``loss_sha256`` covers the unescaped
    text in the loss spans. Partial SHA-256 digests cannot be combined, so this function collects
    all parts of a conversation into one row.
    """
    text = F.col("text")
    lines = F.transform(
        parse_turns(text),
        lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit("")),
    )
    loss_texts = extract_loss_texts(text, F.col("loss_spans"))
    parsed_part = F.struct("part", lines.alias("lines"), loss_texts.alias("losses"))
    conversations = formatted.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(parsed_part)).alias("parts"),
        F.sum(F.length(text)).alias("formatted_chars"),
        F.sum("n_blocks").alias("n_blocks"),
    )
    turns = F.flatten("parts.lines")
    loss_text = F.array_join(F.flatten("parts.losses"), "")
    return conversations.select(
        "conv_id",
        F.size(turns).cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("bigint").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        "n_blocks",
    )


def parse_turns(text: Column) -> Column:
    """Parse formatted text back into the original ``role`` and ``text`` of each turn."""
    end_markers = [end_marker for _, end_marker in ROLE_MARKERS.values()] + [END_ROLE]
    blocks = F.split(
        F.substr(text, F.lit(len(BEGIN) + 1)), "|".join(map(re.escape, end_markers))
    )
    return F.flatten(F.transform(F.slice(blocks, 1, F.size(blocks) - 1), _parse_block))


def extract_loss_texts(text: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each loss span."""
    return F.transform(
        loss_spans,
        lambda span: unescape(F.substr(text, span.start + 1, span.end - span.start)),
    )


def escape(text: Column) -> Column:
    """Escape each control string by inserting a backslash after its first character."""
    return F.regexp_replace(text, _control_start_pattern(backslashes=0), r"$1\\")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, _control_start_pattern(backslashes=1) + r"\\", "$1")


def _collect_parts(turns: DataFrame, part_bytes: int) -> DataFrame:
    """Collect the sorted ``turns`` of each part. Only oversized conversations need a running total."""
    sorted_turns = F.sort_array(F.collect_list(F.struct(*_TURN_ORDER))).alias("turns")

    def collect_single_part(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("conv_id")
            .agg(sorted_turns)
            .withColumn("part", F.lit(0).cast("bigint"))
        )

    turn_bytes = (
        F.octet_length("text").cast("bigint") + F.octet_length("role") + _TURN_BYTES
    )
    conv_sizes = turns.groupBy(F.col("conv_id").alias("long_id")).agg(
        F.sum(turn_bytes).alias("size")
    )
    oversized_ids = materialize(
        conv_sizes.filter(F.col("size") > part_bytes).select("long_id")
    )
    if oversized_ids.isEmpty():
        return collect_single_part(turns)
    oversized_ids = broadcast_if_small(oversized_ids)
    join_condition = F.col("conv_id").eqNullSafe(F.col("long_id"))
    oversized_rows = materialize(turns.join(oversized_ids, join_condition, "left_semi"))
    with_offsets = with_running_total(
        oversized_rows, "offset", turn_bytes, _TURN_ORDER, group="conv_id"
    )
    parts = with_offsets.groupBy(
        "conv_id", F.expr(f"offset div {part_bytes}").alias("part")
    ).agg(sorted_turns)
    return collect_single_part(
        turns.join(oversized_ids, join_condition, "left_anti")
    ).unionByName(parts)


def _merge_turns_by_role(turns: Column) -> Column:
    """Merge consecutive turns with the same role into blocks of ``role`` and escaped ``texts``."""

    def merge_turn(blocks: Column, turn: Column) -> Column:
        def make_block(texts: Column) -> Column:
            return F.array(F.struct(turn.role.alias("role"), texts.alias("texts")))

        previous_blocks = F.slice(blocks, 1, F.size(blocks) - 1)
        last_block = F.try_element_at(blocks, F.lit(-1))
        text = F.array(escape(turn.text))
        merged = F.concat(previous_blocks, make_block(F.concat(last_block.texts, text)))
        return F.when(last_block.role == turn.role, merged).otherwise(
            F.concat(blocks, make_block(text))
        )

    empty_blocks = F.array().cast("array<struct<role: string, texts: array<string>>>")
    return F.aggregate(turns, empty_blocks, merge_turn)


def _add_turn_markers(block: Column) -> Column:
    """Expand a block into turns, each with its surrounding markers and a loss flag."""
    start_marker, end_marker = F.concat(
        F.lit(ROLE), escape(block.role), F.lit(TEXT)
    ), F.lit(END_ROLE)
    for role, (prefix, suffix) in ROLE_MARKERS.items():
        start_marker = F.when(block.role == role, prefix).otherwise(start_marker)
        end_marker = F.when(block.role == role, suffix).otherwise(end_marker)
    return F.transform(
        block.texts,
        lambda text, index: F.struct(
            F.when(index == 0, start_marker).otherwise(NEXT).alias("before"),
            text.alias("text"),
            F.when(index == F.size(block.texts) - 1, end_marker)
            .otherwise("")
            .alias("after"),
            (block.role == ASSISTANT).alias("has_loss"),
        ),
    )


def _compute_loss_spans(marked_turns: Column) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc.position + F.length(turn.before)
        end = start + F.length(turn.text)
        extended_spans = F.concat(
            acc.spans, F.array(F.struct(start.alias("start"), end.alias("end")))
        )
        spans = F.when(turn.has_loss, extended_spans).otherwise(acc.spans)
        return F.struct(
            (end + F.length(turn.after)).alias("position"), spans.alias("spans")
        )

    empty_spans = F.array().cast("array<struct<start: int, end: int>>")
    initial_state = F.struct(
        F.lit(len(BEGIN)).alias("position"), empty_spans.alias("spans")
    )
    return F.aggregate(
        marked_turns, initial_state, accumulate_spans, lambda acc: acc.spans
    )


def _parse_block(block: Column) -> Column:
    custom_role = F.substring_index(F.substr(block, F.lit(len(ROLE) + 1)), TEXT, 1)
    role = F.when(block.startswith(ROLE), unescape(custom_role))
    body = F.when(block.startswith(ROLE), F.substring_index(block, TEXT, -1))
    for name, (start_marker, _) in ROLE_MARKERS.items():
        role = role.when(block.startswith(start_marker), name)
        body = body.when(
            block.startswith(start_marker),
            F.substr(block, F.lit(len(start_marker) + 1)),
        )
    return F.transform(
        F.split(body, re.escape(NEXT)),
        lambda text: F.struct(role.alias("role"), unescape(text).alias("text")),
    )


def _control_start_pattern(backslashes: int) -> str:
    """Build a regex that captures the first character of a control string.

    The character must be followed by at least ``backslashes`` backslashes.
    """
    patterns = (
        rf"{re.escape(marker[0])}\\{{{backslashes},}}+{re.escape(marker[1:])}"
        for marker in CONTROL_STRINGS
    )
    return rf"(?=[<\[])(?={'|'.join(patterns)})(.)"
