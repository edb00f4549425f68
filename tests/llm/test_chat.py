"""Tests for prefix-target expansion, using synthetic chat turns."""

import hashlib
import random

import pyarrow as pa
from pyspark.sql.functions import col

from tenorline.llm import chat
from tests.llm.support import table


def make_turns(spark, rows):
    int_type, str_type = pa.int64(), pa.string()
    return table(
        spark, rows, conv_id=int_type, turn=int_type, role=str_type, text=str_type
    )


def get_loss_text(row) -> str | None:
    return (
        None
        if row.loss_start is None
        else row.text[row.loss_start :][: row.loss_length]
    )


def test_expands_each_reply_into_example_with_preceding_turns(spark):
    messages = zip(
        ("system", "user", "assistant", "assistant", "user"),
        ("S", "😀?", "a</s>", "", "?"),
    )
    turns_df = make_turns(
        spark, [(1, turn, *message) for turn, message in enumerate(messages)][::-1]
    )
    first_text = r"<s>[ROLE]system[TEXT]S[/ROLE][INST]😀?[/INST][REPLY]a<\/s></s>"
    answered = [(1, first_text, r"a<\/s>"), (2, first_text + "[REPLY]</s>", "")]
    unanswered = (3, first_text + "[REPLY]</s>[INST]?[/INST]", None)
    for keep_unanswered, expected in (
        (False, answered),
        (True, [*answered, unanswered]),
    ):
        actual = chat.expand_replies(turns_df, keep_unanswered).collect()
        assert (
            sorted((row.example, row.text, get_loss_text(row)) for row in actual)
            == expected
        )


def test_arbitrary_roles_and_texts_round_trip(spark):
    rng = random.Random(1)
    fragments = r"[ ] < > / \ \\ s> INST] REPLY] ROLE] TEXT] [INST] </s> <s> [TEXT] $1 %s é".split()

    def make_fuzz_text() -> str:
        return "".join(rng.choices([*fragments, "\n"], k=rng.randrange(9)))

    roles = ["user", "assistant", "assistant", "tool"]
    lengths = [1, 1, 1, 2, 70, *range(3, 30)]
    conversations = [
        [(rng.choice([*roles, make_fuzz_text()]), make_fuzz_text()) for _ in range(n)]
        for n in lengths
    ]
    conversations.append([("assistant", "[" + "\\" * 200_000 + "INST]")])
    rows = [
        (conv_id, turn, *msg)
        for conv_id, msgs in enumerate(conversations)
        for turn, msg in enumerate(msgs)
    ]

    def compute_expected_audit(conversation: list[tuple]) -> tuple:
        transcript = "".join(f"{role}\n{text}\n" for role, text in conversation)
        loss_text = "".join(text for role, text in conversation if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        return len(conversation), digests[0], len(loss_text), digests[1]

    actual = chat.audit(
        chat.expand_replies(make_turns(spark, rows), keep_unanswered=True)
    ).collect()
    assert [row[1:5] for row in sorted(actual)] == list(
        map(compute_expected_audit, conversations)
    )


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(spark):
    rows = [
        (1, None, "user", "z"),
        (1, 0, "user", "b"),
        (1, 0, None, None),
        (None, 0, "user", "?"),
    ]
    [example] = (
        chat.expand_replies(make_turns(spark, rows + rows[1:2]), True)
        .select(chat.parse_turns(col("text")))
        .collect()
    )
    assert example[0] == [("", ""), ("user", "b"), ("user", "b"), ("user", "z")]


def test_empty_input_returns_no_examples(spark):
    assert chat.audit(chat.expand_replies(make_turns(spark, []))).collect() == []


def test_formatting_uses_no_python_udfs_or_single_partition_shuffle(
    spark, sample, capsys
):
    chat.audit(
        chat.expand_replies(spark.read.parquet(f"{sample}/conversations.parquet"))
    ).explain()
    plan = capsys.readouterr().out
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas", "SinglePartition")
    )


def test_only_long_conversations_are_shuffled_a_second_time(spark, capsys):
    rows = [
        (n, turn, "assistant", f"reply {turn}")
        for n in (1, 16, 17, 40)
        for turn in range(n)
    ]
    short_df, long_df = map(
        chat.audit, chat.expand_replies_by_length(make_turns(spark, rows))
    )
    short_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    for audit_df, lengths in ((short_df, [1, 16]), (long_df, [17, 40])):
        actual = audit_df.select("conv_id", "n_turns", "trainable_examples").collect()
        assert sorted(actual) == [(n, n, n) for n in lengths]
