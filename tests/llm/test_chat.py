"""Test that formatted conversations round-trip exactly. All turns and attachments are synthetic."""

from hashlib import sha256

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, regexp_count

from draftlens.llm import chat, queries
from draftlens.llm.chat_template import (
    CONTROL_STRINGS,
    Flattener,
    ContentPart,
    Template,
    escape,
    parse,
    unescape,
)
from draftlens.llm.corpus import SCHEMAS
from draftlens.portable_sql import load_statement
from tests.builders import frame, rows_of
from tests.comparison import assert_matches_sql

FRAGMENTS = [
    *CONTROL_STRINGS,
    "\\",
    "<",
    "[",
    "/s>",
    "INST]",
    "|image|>",
    "\n",
    "é😀",
    "assistant",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=6).map("".join)


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant", "system"]) | TEXTS,
            st.lists(TEXTS, max_size=3),
        )
    )
)
def test_escaping_prevents_control_string_injection(turns):
    flattener = Flattener(Template())
    for role, texts in turns:
        flattener.add_turn(role, [ContentPart(text=text) for text in texts])
        assert not any(control in escape("".join(texts)) for control in CONTROL_STRINGS)
    assert parse(flattener.text) == [(role, "".join(texts)) for role, texts in turns]
    loss_texts = [
        unescape(flattener.text[span["start"] : span["end"]])
        for span in flattener.loss_spans
    ]
    assert loss_texts == [
        "".join(texts) for role, texts in turns if role == "assistant"
    ]


def test_renders_attachments_as_ordered_placeholders_with_uris_and_token_counts(spark):
    question = [
        ContentPart("text", "See <|image|>"),
        ContentPart("image", uri="a.png", width=57, height=28),
        None,
    ]
    question += [
        ContentPart("audio", uri="b.wav", seconds=1.5),
        ContentPart("document", uri="c.pdf", pages=2),
        ContentPart("video"),
    ]
    part_schema = "type string, text string, uri string, width int, height int, seconds double, pages int"
    turns_df = spark.createDataFrame(
        [
            (1, 1, "assistant", [ContentPart(text="Yes")]),
            (1, 0, "user", question),
            (1, 2, "tool", None),
        ],
        f"conv_id int, turn int, role string, content array<struct<{part_schema}>>",
    )
    (row,) = chat.format_conversations(
        turns_df, "content", Template(loss_on_end_mark=True)
    ).collect()
    assert row.text == (
        "<s>[INST]See <\\|image|><|image|><|audio|><|document|><|document|>[/INST][RESP]Yes</s>[ROLE]tool[SAYS][/ROLE]"
    )
    assert [tuple(attachment) for attachment in row.attachments] == [
        ("image", "a.png", 23, 3),
        ("audio", "b.wav", 32, 38),
        ("document", "c.pdf", 41, 1_024),
        ("document", None, 53, 256),
    ]
    assert row.attachment_tokens == 1_321
    assert [row.text[start:end] for start, end in row.loss_spans] == ["Yes</s>"]


def test_edge_cases_and_long_conversation_round_trip_in_order(spark):
    long_conversation = [
        (7, turn, ("user", "assistant")[turn % 2], f"t{turn}") for turn in range(5_000)
    ]
    long_conversation.append((7, 10**12, "user", "x" * 10**6))
    edge_cases = [
        (1, None, "user", "a"),
        (1, 0, None, None),
        *[(1, 0, "assistant", "b")] * 5,
        (1, 0, "assistant", "c"),
    ]
    conversations = {
        None: [(None, -3, "assistant", "")],
        1: edge_cases,
        7: long_conversation,
    }
    turns_df = frame(
        spark,
        SCHEMAS["conversations"],
        [row for rows in conversations.values() for row in rows[::-1]],
    )
    formatted_df = chat.format_conversations(turns_df.withColumn("parts", lit(1)))
    bos_counts_df = formatted_df.select("conv_id", regexp_count("text", lit("<s>")))
    assert rows_of(bos_counts_df) == [(None, 1), (1, 1), (7, 1)]

    role_markers = {
        "user": "[INST][/INST]",
        "assistant": "[RESP]</s>",
        None: "[ROLE][SAYS][/ROLE]",
    }
    expected = []
    for conv_id, rows in conversations.items():
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for *_, role, text in rows)
        loss_text = "".join(text for *_, role, text in rows if role == "assistant")
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        length = len("<s>") + sum(
            len(role_markers[role] + (text or "")) for *_, role, text in rows
        )
        expected.append(
            (conv_id, len(rows), digests[0], len(loss_text), digests[1], length)
        )
    assert rows_of(chat.compute_conversation_digests(formatted_df)) == expected


def test_turn_numbers_only_affect_order_and_plan_has_one_shuffle(spark):
    rows = [
        (1, 0, "user", "Q"),
        (1, 1, "assistant", "A"),
        (2, 1_000, "user", "Q"),
        (2, 2_000, "assistant", "A"),
    ]
    turns_df = frame(spark, SCHEMAS["conversations"], rows)
    assert (
        rows_of(chat.format_conversations(turns_df), "text")
        == [("<s>[INST]Q[/INST][RESP]A</s>",)] * 2
    )
    assert (
        queries.chat_digests(turns_df)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange")
        == 1
    )


def test_chat_digests_match_sql_on_generated_conversations(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    digests_df = queries.chat_digests(
        queries.read_input(spark, data_dir, "conversations")
    )
    assert assert_matches_sql(digests_df, data_dir, load_statement("chat_digests")) > 0


def test_empty_input_returns_no_rows(spark):
    assert (
        chat.compute_conversation_digests(
            chat.format_conversations(frame(spark, SCHEMAS["conversations"], []))
        ).collect()
        == []
    )
