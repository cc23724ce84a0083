import json
import random

from firmlake.llm.chat_layouts import (
    parse_turns,
    extract_field_paths,
    collect_turns,
    count_record_layouts,
)
from firmlake.llm.chat_template import ChatTemplate, format_chats, parse_chats
from firmlake.llm.queries import compute_chat_digests
from tests.llm.corpora import sha256, with_conflicting_columns
from tests.support import make_df, get_query_plan, collect_sorted_rows

# All conversations in this module are synthetic test data.
EXCHANGE = [("user", "Hi"), ("assistant", "Ho")]
CONVERSIONS = [
    (
        {
            "messages": [
                {"role": "user", "content": "Hi"},
                {"content": "Ho", "role": "assistant"},
            ],
            "prompt": "x",
        },
        EXCHANGE,
    ),
    (
        {
            "messages": [
                {
                    "role": "user",
                    "content": [{"text": "H"}, {"image": 1}, {"text": "i"}],
                }
            ]
        },
        EXCHANGE[:1],
    ),
    (
        {"messages": [{"role": None, "content": '[{"text": 1}]'}, {"role": "tool"}]},
        [("", '[{"text": 1}]'), ("tool", "")],
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "Hi"},
                {"from": "gpt", "value": "Ho"},
            ]
        },
        EXCHANGE,
    ),
    (
        {
            "dialog": {"turns": [{"role": "user", "text": "Hi"}]},
            "meta": {"deep": [[{"a": 1}]]},
        },
        EXCHANGE[:1],
    ),
    (
        {"instruction": "Add", "input": "1 1", "output": 2},
        [("user", "Add\n\n1 1"), ("assistant", "2")],
    ),
    ({"instruction": "Hi", "context": "", "response": "Ho"}, EXCHANGE),
    (
        {"system": "Be brief", "prompt": "Hi", "completion": "Ho"},
        [("system", "Be brief"), *EXCHANGE],
    ),
    ({"question": "Hi", "answer": None}, [("user", "Hi"), ("assistant", "")]),
    ({"title": "No chat"}, None),
    ([1, 2], None),
]


def make_records_df(spark, rows):
    return with_conflicting_columns(make_df(spark, "conv_id long, record string", rows))


def test_parse_turns_normalizes_each_layout_and_keeps_unrecognized_records(spark):
    texts = [
        *(json.dumps(record) for record, _ in CONVERSIONS),
        None,
        "",
        "{cut",
        "[" * 100_000,
    ]
    converted = collect_sorted_rows(
        parse_turns(make_records_df(spark, enumerate(texts))).select("conv_id", "turns")
    )
    assert [turns for _, turns in converted] == [turns for _, turns in CONVERSIONS] + [
        None
    ] * 4


def test_fingerprint_depends_only_on_field_paths(spark):
    assert extract_field_paths('{"b": [{"c": 1}, {"d": null}], "a.b": 2}') == [
        '"a.b"',
        "b",
        "b[].c",
        "b[].d",
    ]
    texts = [
        '{"prompt": "a", "completion": "b"}',
        '{"completion": null, "prompt": 1}',
        '{"prompt": {"completion": 1}}',
    ]
    layout_counts = count_record_layouts(make_records_df(spark, enumerate(texts)))
    assert collect_sorted_rows(layout_counts.select("records", "layout")) == [
        (1, None),
        (2, "prompt_completion"),
    ]


def test_records_are_converted_in_one_pass_without_a_shuffle(spark):
    records_df = spark.range(9).selectExpr(
        "id AS conv_id", "to_json(struct(id AS prompt, id AS completion)) AS record"
    )
    plan = get_query_plan(parse_turns(records_df), "simple")
    assert plan.count("shapes_of(") == 1 and "Exchange" not in plan


def test_text_and_roles_cannot_inject_template_markers():
    rng, template = random.Random(0), ChatTemplate()
    parts = [
        *"<>|/s\\\n[]😀",
        "<|",
        "|>",
        "</s>",
        "<s>",
        "[INST]",
        "[/INST]",
        "<</SYS>>",
        "<\\/s>",
        "assistant",
    ]

    def make_adversarial_text(part_limit: int) -> str:
        return "".join(rng.choices(parts, k=rng.randrange(part_limit)))

    for _ in range(3000):
        turns = [
            (
                rng.choice(["assistant", make_adversarial_text(4)]),
                make_adversarial_text(9),
            )
            for _ in range(3)
        ]
        formatted, spans = template.render(
            [{"role": role, "text": text} for role, text in turns]
        )
        assert template.parse(formatted) == turns
        assert formatted.count("</s>") == 3 and "[INST]" not in formatted
        assistant_texts = [
            template.unescape(formatted[start:end]) for start, end in spans
        ]
        assert assistant_texts == [text for role, text in turns if role == "assistant"]
    assert template.escape(r"C:\dir \\ <b> [1]") == r"C:\dir \\ <b> [1]"


def test_formats_and_parses_null_and_empty_turns(spark):
    rows = [(1, None), (2, []), (3, [None, (None, None)]), (None, EXCHANGE)]
    chats = with_conflicting_columns(
        make_df(
            spark, "conv_id long, turns array<struct<role: string, text: string>>", rows
        )
    )
    formatted = format_chats(chats, ChatTemplate())
    assert collect_sorted_rows(formatted)[0] == (
        None,
        "<|user|>\nHi</s>\n<|assistant|>\nHo</s>\n",
        [(30, 32)],
    )
    expected = [
        (None, EXCHANGE, "Ho", 37),
        (1, None, None, None),
        (2, [], "", 0),
        (3, [("", "")], "", 10),
    ]
    assert collect_sorted_rows(parse_chats(formatted, ChatTemplate())) == expected


def test_collect_turns_orders_rows_with_ties_nulls_and_duplicates(spark):
    rows = [
        (1, None, "z", "last"),
        (1, 2, "b", None),
        (1, 2, "a", "x"),
        (1, 2, "a", "x"),
        (None, 0, None, "y"),
    ]
    chats = collect_turns(
        make_df(spark, "conv_id long, turn long, role string, text string", rows)
    )
    assert collect_sorted_rows(chats) == [
        (None, [("", "y")]),
        (1, [("a", "x"), ("a", "x"), ("b", ""), ("z", "last")]),
    ]


def test_chat_digests_handle_duplicate_and_very_long_records(spark):
    answer = "😀</s>\\" * 200_000
    record = json.dumps({"prompt": "Hi", "completion": answer})
    expected = (
        7,
        2,
        sha256(f"user\nHi\nassistant\n{answer}\n"),
        len(answer),
        sha256(answer),
        35 + 7 * 200_000,
    )
    assert (
        collect_sorted_rows(
            compute_chat_digests(make_records_df(spark, [(7, record)] * 2))
        )
        == [expected] * 2
    )
    assert compute_chat_digests(make_records_df(spark, [])).isEmpty()
