"""A built-in template with parseable output, and a round-trip audit of that output."""

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type

from reelsift.llm.batches import map_rows
from reelsift.llm.chat.compiler import ChatTemplate, unescape

TAGGED_TURNS = ChatTemplate(
    """
    {%- for message in messages -%}
        {{ turn_start + message.role + text_start }}
        {%- if message.role == trained_role -%}
            {% generation %}{{ message.content }}{% endgeneration %}
        {%- else -%}
            {{ message.content }}
        {%- endif -%}
        {{ turn_end + '\n' }}
    {%- endfor -%}
    """,
    control_strings=["<turn>", "<text>", "</turn>"],
    constants={
        "turn_start": "<turn>",
        "text_start": "<text>",
        "turn_end": "</turn>",
        "trained_role": "assistant",
    },
)
_TAGGED_TURN = re.compile("<turn>(.*?)<text>(.*?)</turn>\n", re.S)


def parse_tagged_turns(text: str) -> Iterator[tuple[str, str]]:
    """Yield (role, text) for each turn in the output of `TAGGED_TURNS`."""
    offset = 0
    while offset < len(text):
        match = _TAGGED_TURN.match(text, offset)
        if not match:
            raise ValueError(f"No turn starts at character {offset}.")
        yield unescape(match[1]), unescape(match[2])
        offset = match.end()


def audit_tagged_turns(formatted: DataFrame) -> DataFrame:
    """Parse `TAGGED_TURNS` output into per-conversation checksums to compare with the source.

    Each conversation gets `n_turns` and `turns_sha256`, computed over every turn's role and text,
    each followed by a newline; `loss_chars` and `loss_sha256`, computed over the unescaped text
    under the loss mask; and `formatted_chars`. SHA-256 is sequential, so a conversation's chunks
    are streamed through a single task, one chunk at a time.
    """

    def compute_checksums(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conversation_id, chunks in groupby(rows, itemgetter(0)):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            for _, text, spans in chunks:
                for role, content in parse_tagged_turns(text):
                    turns_hash.update(f"{role}\n{content}\n".encode())
                    n_turns += 1
                loss_text = "".join(
                    unescape(text[span["start"] : span["end"]]) for span in spans
                )
                loss_hash.update(loss_text.encode())
                loss_chars = loss_chars + len(loss_text)
                formatted_chars = formatted_chars + len(text)
            yield conversation_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars

    schema = {
        "conv_id": to_arrow_type(formatted.schema["conv_id"].dataType),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
    ordered = formatted.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    return map_rows(
        ordered.select("conv_id", "text", "loss_spans"),
        compute_checksums,
        pa.schema(schema),
    )
