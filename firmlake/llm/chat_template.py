"""Render canonical turns as training text with a loss mask, and parse that text back into turns."""

import re
from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from firmlake.llm.arrays import extend_schema

ROWS_PER_BATCH = 256


class ChatTemplate:
    """Renders a turn as ``opening, role, separator, text, closing``: by default ``<|user|>``, newline, text, ``</s>``.

    Roles and texts are escaped to prevent delimiter injection. Each occurrence of a string in ``controls``, even with
    backslashes between its characters, gets an extra backslash after its first character, which parsing removes.
    All other text is unchanged. ``separator`` and ``closing`` must each start with a control string.
    """

    def __init__(
        self,
        opening: str = "<|",
        separator: str = "|>\n",
        closing: str = "</s>\n",
        controls: Sequence[str] = (
            "<|",
            "|>",
            "<s>",
            "</s>",
            "[INST]",
            "[/INST]",
            "<<SYS>>",
            "<</SYS>>",
        ),
        trained_role: str = "assistant",
    ) -> None:
        if any(len(control) < 2 or "\\" in control for control in controls):
            raise ValueError(
                "a control string needs two characters and may not hold a backslash"
            )
        if not all(
            delimiter.startswith(tuple(controls)) for delimiter in (separator, closing)
        ):
            raise ValueError(
                "the separator and the closing must begin with a control string"
            )
        self._opening = opening
        self._separator = separator
        self._closing = closing
        self._trained_role = trained_role
        escape_pattern = "|".join(
            "(?<={})(?={})".format(
                re.escape(first),
                "".join(r"\\*" + re.escape(character) for character in rest),
            )
            for first, *rest in controls
        )
        self._to_escape = re.compile(escape_pattern)
        self._escaped = re.compile(rf"(?:{escape_pattern})\\")
        self._turn = re.compile(
            "(.*?)".join(map(re.escape, (opening, separator, closing))), re.DOTALL
        )

    def escape(self, text: str) -> str:
        """Escape all control strings in the text."""
        return self._to_escape.sub(r"\\", text)

    def unescape(self, text: str) -> str:
        """Undo ``escape``."""
        return self._escaped.sub("", text) if "\\" in text else text

    def render(
        self, turns: Sequence[Mapping[str, str | None] | None]
    ) -> tuple[str, list[tuple[int, int]]]:
        """Return the rendered text and the loss spans covering the trained role's messages."""
        rendered_turns, spans, offset = [], [], 0
        for turn in filter(None, turns):
            header = self._opening + self.escape(turn["role"] or "") + self._separator
            text = self.escape(turn["text"] or "")
            if turn["role"] == self._trained_role:
                spans.append((offset + len(header), offset + len(header) + len(text)))
            rendered_turns.append(header + text + self._closing)
            offset += len(rendered_turns[-1])
        return "".join(rendered_turns), spans

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse text produced by ``render`` back into ``(role, text)`` pairs."""
        return [
            (self.unescape(role), self.unescape(text))
            for role, text in self._turn.findall(formatted)
        ]


def format_chats(chats: DataFrame, template: ChatTemplate) -> DataFrame:
    """Render ``conv_id, turns`` as ``conv_id, formatted, loss_spans``; spans are end-exclusive code point offsets.

    A null ``turns`` array yields null outputs and an empty array yields an empty string. Null elements are skipped,
    and a null role or text is treated as empty. Other columns are ignored, null and duplicate ids pass through, and
    empty input returns no rows.
    """
    output_ddl = "formatted string, loss_spans array<struct<start: long, end: long>>"
    return _map_chats(chats.select("conv_id", "turns"), template.render, output_ddl)


def parse_chats(formatted: DataFrame, template: ChatTemplate) -> DataFrame:
    """Parse ``format_chats`` output into ``conv_id, turns, loss_text, formatted_chars``; ``loss_text`` is unescaped."""

    def parse_row(text: str, spans: Sequence[Mapping[str, int]]) -> tuple:
        loss_text = "".join(
            template.unescape(text[span["start"] : span["end"]]) for span in spans
        )
        return template.parse(text), loss_text, len(text)

    output_ddl = "turns array<struct<role: string, text: string>>, loss_text string, formatted_chars long"
    return _map_chats(
        formatted.select("conv_id", "formatted", "loss_spans"), parse_row, output_ddl
    )


def _map_chats(
    chats: DataFrame, convert: Callable[..., tuple], output_ddl: str
) -> DataFrame:
    """Replace the columns after ``conv_id`` with the per-row output of ``convert``, or nulls if any input is null."""
    schema = extend_schema(chats.select("conv_id"), output_ddl)
    result_type = pa.struct(list(to_arrow_schema(schema))[1:])

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), ROWS_PER_BATCH):
                ids, *columns = batch.slice(start, ROWS_PER_BATCH).columns
                rows = zip(*(column.to_pylist() for column in columns), strict=True)
                converted = pa.array(
                    [None if None in row else convert(*row) for row in rows],
                    result_type,
                )
                yield pa.record_batch([ids, *converted.flatten()], names=schema.names)

    return chats.mapInArrow(convert_batches, schema)
