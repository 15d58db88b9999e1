"""Tests for chat event log replay and reversible rendering. All turns are synthetic."""

import random
from hashlib import sha256

import pandas as pd
from pyspark.sql import functions as F

from barlytics.llm import chat
from barlytics.llm.frames import read_corpus_table
from barlytics.session import setting
from tests.support import create_df, task_rows

EVENT_SCHEMA = "conv_id bigint, message_no bigint, seq bigint, kind string, role string, text string"
MESSAGE_SCHEMA = "conv_id bigint, message_no bigint, role string, text string"

EVENT_LOG = [
    (1, 0, 0, "message", "user", "Helo"),
    (1, 1, 1, "message", "assistant", None),
    (1, 1, 2, "delta", None, "Wh"),
    (1, 1, 3, "delta", None, "at?"),
    (1, 0, 4, "edit", None, "Hello"),
    (1, 1, 5, "regenerate", None, ""),
    (1, 1, 6, "delta", None, "Hi "),
    (1, 1, 6, "delta", None, "Hi "),
    (1, 1, 7, "typing", "system", "ignored"),
    (1, 1, 8, None, None, "ignored"),
    (1, 1, 9, "delta", None, None),
    (1, 1, 10, "delta", None, "🙂"),
    (None, None, None, "delta", None, "no "),
    (None, None, 0, "delta", None, "ids"),
]


def test_replays_events_and_renders_final_messages(spark):
    events_df = create_df(spark, EVENT_LOG[::-1], EVENT_SCHEMA).withColumns(
        {"part": F.lit(3), "head": F.lit("x")}
    )
    rendered_df = chat.render_conversations(chat.replay_events(events_df))
    first, second = (
        rendered_df.orderBy("conv_id").select("conv_id", "text", "loss_spans").collect()
    )
    assert first == (None, "<turn>### : no ids</turn>\n", [])
    expected_text = "<turn>### user: Hello</turn>\n<turn>### assistant: Hi 🙂</turn>\n"
    assert second == (1, expected_text, [(expected_text.index("Hi"), 4)])
    assert "Python" not in rendered_df._jdf.queryExecution().executedPlan().toString()


def test_adversarial_texts_round_trip_through_bounded_parts(spark):
    rng = random.Random(0)
    fragments = [
        "\\",
        "#",
        "###",
        "<turn>",
        "</turn>",
        "</tu",
        "rn>",
        "\n",
        ": ",
        "{bs}",
        "{open}",
        "🙂",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(300)]
    roles = rng.choices(["user", "assistant", "", "a: b</turn>\n"], k=301)
    turns = list(zip(roles, [*texts, "long " * 100_000]))
    messages_df = create_df(
        spark,
        [(7, message_no, *turn) for message_no, turn in enumerate(turns)],
        MESSAGE_SCHEMA,
    )
    text_col = F.col("text")
    spans_col = F.col("loss_spans")
    parts_df = chat.render_conversations(messages_df, messages_per_part=50).orderBy(
        "part"
    )
    rows = parts_df.select(
        chat.parse_turns(text_col),
        chat.extract_loss_texts(text_col, spans_col),
        text_col,
    ).collect()

    assert len(rows) == 7
    assert [turn for row in rows for turn in row[0]] == turns
    replies = [text for role, text in turns if role == "assistant"]
    assert [loss_text for row in rows for loss_text in row[1]] == replies
    for control_token in "<turn>", "</turn>", "###":
        assert sum(row.text.count(control_token) for row in rows) == len(turns)


def test_empty_input_returns_no_rows(spark):
    rendered_df = chat.render_conversations(
        chat.replay_events(create_df(spark, [], EVENT_SCHEMA))
    )
    assert chat.conversation_digests(rendered_df).collect() == []


def turns_to_event_log(turns_df):
    return chat.number_turns(turns_df).withColumns(
        {"seq": F.lit(0), "kind": F.lit("message")}
    )


def test_long_conversation_is_processed_across_multiple_partitions(spark):
    turns = [(1, index // 2, "user", f"{index:04d}") for index in range(600)]
    turns += [
        (1, 300, None, None),
        *[(1, None, "assistant", "last")] * 2,
        (2, 0, "user", "hi"),
    ]
    turns_df = create_df(
        spark, turns[::-1], "conv_id bigint, turn bigint, role string, text string"
    )
    with task_rows(spark, 100), setting(spark, "spark.sql.adaptive.enabled", False):
        events_df = turns_to_event_log(turns_df.withColumn("place", F.lit("mine")))
        parts_df = chat.render_conversations(
            chat.replay_events(events_df), messages_per_part=20
        )
        for df in events_df, parts_df:
            assert (
                df.where("conv_id = 1")
                .select(F.spark_partition_id())
                .distinct()
                .count()
                > 2
            )
    parsed_df = parts_df.orderBy("conv_id", "part").select(
        F.inline(chat.parse_turns(F.col("text")))
    )
    assert parsed_df.collect() == [(role or "", text or "") for *_, role, text in turns]


def test_sample_conversations_round_trip(spark, data_dir):
    events_df = turns_to_event_log(read_corpus_table(spark, data_dir, "conversations"))
    digests_df = chat.conversation_digests(
        chat.render_conversations(chat.replay_events(events_df))
    )
    source_pdf = (
        pd.read_parquet(f"{data_dir}/conversations.parquet")
        .sort_values("turn")
        .fillna("")
    )
    rows = sorted(digests_df.collect())
    for row, (conv_id, turns_pdf) in zip(
        rows, source_pdf.groupby("conv_id"), strict=True
    ):
        full_text = "".join(turns_pdf["role"] + "\n" + turns_pdf["text"] + "\n")
        loss_text = "".join(turns_pdf["text"][turns_pdf["role"] == "assistant"])
        full_digest, loss_digest = (
            sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        )
        assert row[:5] == (
            conv_id,
            len(turns_pdf),
            full_digest,
            len(loss_text),
            loss_digest,
        )
