"""Format a table of turns in bounded chunks, so a conversation never has to fit in memory."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type

from reelsift.functions.columns import named
from reelsift.llm.batches import map_rows, sanitize_text
from reelsift.llm.chat.compiler import ChatTemplate, TurnContext
from reelsift.operators.ordering import SLICE_ROWS, with_row_index
from reelsift.runtime import materialize

PART_TURNS = 1_024


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate,
    conv_id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    part_turns: int = PART_TURNS,
) -> DataFrame:
    """Render one row per turn into rows of (conv_id, first_turn, n_turns, text, loss_spans).

    A conversation with at most `part_turns` turns, all numbered in [0, `part_turns`), produces one
    row. Any other may produce several rows, which are rendered independently; concatenating them in
    `first_turn` order gives the full conversation. `loss_spans` are (start, end) code point offsets
    into the row's text.

    Turns are ordered by turn number, nulls last, with ties broken by role and text. Duplicate rows
    count as separate turns. A null role or text is treated as empty, rows with a null id form one
    conversation, and other columns are ignored.
    """
    turn_number = named(turn).cast("bigint")
    part_key = struct(
        named(conv_id).alias("conv_id"), floor(turn_number / part_turns).alias("range")
    )
    rows = turns.select(
        part_key.alias("part"),
        turn_number.alias("turn"),
        struct(
            sanitize_text(role).alias("role"), sanitize_text(text).alias("text")
        ).alias("message"),
    )
    chunks = _chunk_messages(rows, part_turns).select(
        "part.conv_id",
        expr("earlier + place"),
        "total",
        "messages.role",
        "messages.text",
    )

    def render_chunks(chunk_rows: Iterator[tuple]) -> Iterator[tuple]:
        for conversation_id, first_turn, total_turns, roles, texts in chunk_rows:
            messages = enumerate(zip(roles, texts), first_turn)
            rendered = template.render(
                TurnContext(*message, position, total_turns)
                for position, message in messages
            )
            yield conversation_id, first_turn, len(roles), *rendered

    schema = {
        "conv_id": to_arrow_type(chunks.schema["conv_id"].dataType),
        "first_turn": pa.int64(),
        "n_turns": pa.int64(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
    return map_rows(chunks, render_chunks, pa.schema(schema))


def _chunk_messages(rows: DataFrame, part_turns: int) -> DataFrame:
    """Split each part into ordered chunks of at most `part_turns` messages.

    Each chunk has its `messages`, the index of its first message within the part (`place`), and
    the columns from `_with_turn_offsets`.

    Turn numbers may be duplicated or null, so a single range can contain any number of turns. If a
    part is too large for one task, a distributed sort is used. Both paths produce the same chunks.
    """
    sort_keys = [asc_nulls_last("turn"), "message"]
    part_sizes = rows.groupBy("part").count()

    def group_into_chunks(df: DataFrame) -> DataFrame:
        return df.groupBy("part", floor(col("place") / part_turns).alias("piece")).agg(
            F.min("place").alias("place"),
            sort_array(collect_list(struct("place", "message")))["message"].alias(
                "messages"
            ),
        )

    if part_sizes.where(col("count") > SLICE_ROWS).isEmpty():
        row_index = (
            row_number().over(Window.partitionBy("part").orderBy(*sort_keys)) - 1
        )
        return group_into_chunks(rows.withColumn("place", row_index)).join(
            _with_turn_offsets(part_sizes), "part"
        )

    # A unique tiebreaker lets range partitioning split duplicate rows across partitions.
    rows_with_id = materialize(rows.withColumn("serial", monotonically_increasing_id()))
    indexed = with_row_index(
        rows_with_id, [*sort_keys, "serial"], by=["part"], name="place"
    )
    chunk_ids = sequence(lit(0), ceil(col("count") / part_turns) - 1)
    turn_offsets = _with_turn_offsets(part_sizes).withColumn(
        "piece", explode(chunk_ids)
    )
    return group_into_chunks(indexed).join(turn_offsets, ["part", "piece"])


def _with_turn_offsets(part_sizes: DataFrame) -> DataFrame:
    """Add the turn counts of the preceding parts (`earlier`) and of the conversation (`total`)."""
    conversation_window = Window.partitionBy("part.conv_id")
    cumulative_window = conversation_window.orderBy(asc_nulls_last("part.range"))
    return part_sizes.select(
        "*",
        (F.sum("count").over(cumulative_window) - col("count")).alias("earlier"),
        F.sum("count").over(conversation_window).alias("total"),
    )
