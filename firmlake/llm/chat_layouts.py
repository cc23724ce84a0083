"""Normalise chat and instruction records with different layouts into canonical turns.

Each record is fingerprinted by hashing its nested field paths, and matched to the first layout whose required paths
it contains. A layout is a declarative mapping from fields to turns, applied as a column expression. Supporting a new
dataset only takes a new entry, and ``count_record_layouts`` shows which schemas are still unmatched.

Conversion is a single scan with no shuffle, so it is unaffected by fingerprint skew.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.functions.conditions import code_label
from firmlake.operators.relate import count_by


@dataclass(frozen=True)
class Turn:
    """Maps fixed fields to a single turn, joining their non-empty values with a blank line."""

    role: str
    fields: Sequence[str]
    optional: bool = False

    def turns(self, record: Column) -> Column:
        """Return an array containing this turn, or an empty array if it is ``optional`` and has no text."""
        text = F.concat_ws(
            "\n\n",
            *(
                F.nullif(_get_variant_field(record, path), F.lit(""))
                for path in self.fields
            ),
        )
        turns = F.array(F.struct(F.lit(self.role).alias("role"), text.alias("text")))
        return (
            F.filter(turns, lambda turn: turn["text"] != "") if self.optional else turns
        )


@dataclass(frozen=True)
class TurnList:
    """Maps each element of the list at ``path`` to a turn. Content is a string or a list of parts with ``text``."""

    path: str
    role: str
    text: str
    role_names: Mapping[str, str] = field(default_factory=dict)

    def turns(self, record: Column) -> Column:
        """Return an array with one turn per list element."""

        def to_turn(message: Column) -> Column:
            role = _get_variant_field(message, self.role)
            parts = F.transform(
                _get_variant_field(message, self.text, "array<variant>"),
                lambda part: _get_variant_field(part, "text"),
            )
            return F.struct(
                F.coalesce(code_label(role, self.role_names), role, F.lit("")).alias(
                    "role"
                ),
                F.coalesce(
                    F.array_join(parts, ""),
                    _get_variant_field(message, self.text),
                    F.lit(""),
                ).alias("text"),
            )

        return F.transform(
            _get_variant_field(record, self.path, "array<variant>"), to_turn
        )


@dataclass(frozen=True)
class ChatLayout:
    """Maps records containing all ``paths`` to the turns of ``parts``, in order. ``[]`` denotes list elements."""

    name: str
    paths: Sequence[str]
    parts: Sequence[Turn | TurnList]


SYSTEM = Turn("system", ["system", "system_prompt"], optional=True)


def build_message_layout(
    path: str, role: str, text: str, **role_names: str
) -> ChatLayout:
    """Build a layout for an optional system prompt followed by a list of messages."""
    return ChatLayout(
        path,
        [f"{path}[].{role}", f"{path}[].{text}"],
        [SYSTEM, TurnList(path, role, text, role_names)],
    )


def build_exchange_layout(
    prompt_field: str, response_field: str, *context_fields: str
) -> ChatLayout:
    """Build a layout for one prompt and response, with an optional system prompt and optional ``context_fields``."""
    turns = [
        SYSTEM,
        Turn("user", [prompt_field, *context_fields]),
        Turn("assistant", [response_field]),
    ]
    return ChatLayout(
        f"{prompt_field}_{response_field}", [prompt_field, response_field], turns
    )


LAYOUTS = (
    build_message_layout("messages", "role", "content"),
    build_message_layout(
        "conversations", "from", "value", human="user", gpt="assistant"
    ),
    build_message_layout("dialog.turns", "role", "text"),
    build_exchange_layout("instruction", "output", "input"),
    build_exchange_layout("instruction", "response", "context"),
    build_exchange_layout("prompt", "completion"),
    build_exchange_layout("prompt", "response"),
    build_exchange_layout("question", "answer"),
)


def parse_turns(
    records: DataFrame, layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """Parse ``conv_id`` and the JSON string ``record`` into ``conv_id, fingerprint, layout, turns``.

    Each turn has a role and a text, with nulls replaced by empty strings. Null, malformed or unmatched records are
    retained with null turns. Other columns are ignored, null and duplicate ids pass through, and empty input returns
    no rows.
    """
    matched = _with_detected_layout(records.select("conv_id", "record"), layouts)
    turns = [
        F.when(
            F.col("layout") == layout.name,
            F.concat(*(part.turns(F.col("parsed")) for part in layout.parts)),
        )
        for layout in layouts
    ]
    parsed = matched.withColumn("parsed", F.try_parse_json("record"))
    return parsed.select(
        "conv_id", "fingerprint", "layout", F.coalesce(*turns).alias("turns")
    )


def count_record_layouts(
    records: DataFrame, layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """Count records per JSON schema as ``fingerprint, paths, records, layout``; ``layout`` is null if unmatched."""
    counts = count_by(
        _with_detected_layout(records.select("record"), layouts),
        ["fingerprint", "paths", "layout"],
        "records",
    )
    return counts.select("fingerprint", "paths", "records", "layout")


def collect_turns(df: DataFrame) -> DataFrame:
    """Aggregate ``conv_id, turn, role, text`` rows into ``conv_id, turns``. Each conversation must fit in one array.

    Null roles and texts become empty strings, null turn numbers sort last, and ties are broken by role and text.
    Duplicate rows are retained, and rows with a null id are grouped into one conversation.
    """
    turn = F.struct(
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    )
    sorted_turns = F.sort_array(
        F.collect_list(F.struct(F.isnull("turn"), "turn", turn.alias("said")))
    )
    return df.groupBy("conv_id").agg(sorted_turns["said"].alias("turns"))


def extract_field_paths(record: str | None) -> list[str]:
    """Return the sorted field paths of a JSON string at any depth, or an empty list if it cannot be parsed."""
    try:
        return sorted(set(_iter_nested_paths(json.loads(record or "null"), "")))
    except (ValueError, RecursionError):
        return []


def _iter_nested_paths(value: object, path: str) -> Iterator[str]:
    if isinstance(value, dict):
        for name, child in value.items():
            segment = name if name.isidentifier() else json.dumps(name)
            yield (child_path := f"{path}.{segment}" if path else segment)
            yield from _iter_nested_paths(child, child_path)
    elif isinstance(value, list):
        for element in value:
            yield from _iter_nested_paths(element, f"{path}[]")


def _with_detected_layout(
    records: DataFrame, layouts: Sequence[ChatLayout]
) -> DataFrame:
    """Add ``fingerprint, paths, layout`` columns. Layout lookups are cached by fingerprint within each batch."""
    layout_paths = [(layout.name, set(layout.paths)) for layout in layouts]
    result_type = pa.struct(
        {
            "fingerprint": pa.string(),
            "paths": pa.list_(pa.string()),
            "layout": pa.string(),
        }
    )

    @F.arrow_udf("struct<fingerprint: string, paths: array<string>, layout: string>")
    def detect_layouts(texts: pa.Array) -> pa.Array:
        results, cache = [], {}
        for text in texts:
            paths = extract_field_paths(text.as_py())
            fingerprint = sha256("\n".join(paths).encode()).hexdigest()
            if fingerprint not in cache:
                cache[fingerprint] = next(
                    (
                        name
                        for name, required in layout_paths
                        if required.issubset(paths)
                    ),
                    None,
                )
            results.append((fingerprint, paths, cache[fingerprint]))
        return pa.array(results, result_type)

    return records.withColumn("shape", detect_layouts("record")).select(
        *records.columns, "shape.*"
    )


def _get_variant_field(variant: Column, path: str, data_type: str = "string") -> Column:
    return F.try_variant_get(variant, f"$.{path}", data_type)
