"""Conversations: the template, its escapes, and turns read back from it. All turns are made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

from salesmart.llm.conversations import format_conversations, loss_text, read_turns, training_text

COLUMNS = "conv_id long, turn long, role string, text string"


def _read(turns, **options):
    made = format_conversations(turns, **options)
    rows = made.select("conv_id", training_text(F.col("segments")).alias("whole"), loss_text(F.col("segments")).alias("loss"))
    return {r["conv_id"]: r for r in rows.withColumn("turns", read_turns(F.col("whole"))).collect()}


def test_template(spark):
    rows = [(1, 2, "assistant", "Hello."), (1, 0, "user", "Hi"), (1, 1, "user", "there"), (1, 3, "user", "Bye")]
    read = _read(spark.createDataFrame(rows, COLUMNS))[1]
    assert read["whole"] == (
        "<|im_start|>user\nHi<|im_next|>there<|im_end|>\n<|im_start|>assistant\nHello.<|im_end|>\n<|im_start|>user\nBye<|im_end|>\n"
    )
    assert read["loss"] == "Hello."


@pytest.mark.parametrize("seed", range(3))
def test_round_trip(spark, seed):
    rng = random.Random(seed)
    parts = ["<", "|", ">", "\n", "<|im_end|>", "<|im_start|>", "<|im_next|>", "<|im_end|>\n", "<||", "<|n|>", "assistant", " ", "é😀", "\\", "$1"]
    text = lambda: "".join(rng.choices(parts, k=rng.randrange(7)))
    expected = {}
    for conv in range(60):
        roles = ["assistant", "user", "system", text()]
        expected[conv] = [(rng.choice(roles), text()) for _ in range(rng.randrange(1, 9))]
    rows = [(c, i, role, t) for c, turns in expected.items() for i, (role, t) in enumerate(turns)]
    rng.shuffle(rows)
    read = _read(spark.createDataFrame(rows, COLUMNS))
    assert {c: [tuple(t) for t in r["turns"]] for c, r in read.items()} == expected
    for conv, turns in expected.items():
        assert read[conv]["loss"] == "".join(t for role, t in turns if role == "assistant")


def test_odd_rows(spark):
    long = "word " * 100_000
    rows = [(1, None, None, None), (1, 5, "assistant", long), (1, 5, "assistant", long), (None, 0, "user", "x"), (2, 0, "assistant", "")]
    turns = spark.createDataFrame(rows, COLUMNS)
    for name in ("segments", "role_", "loss", "__turns"):
        turns = turns.withColumn(name, F.lit("taken"))
    read = _read(turns)
    assert [tuple(t) for t in read[1]["turns"]] == [("", ""), ("assistant", long), ("assistant", long)]
    assert read[1]["loss"] == long * 2
    assert [tuple(t) for t in read[None]["turns"]] == [("user", "x")]
    assert read[2]["whole"] == "<|im_start|>assistant\n<|im_end|>\n" and read[2]["loss"] == ""
    assert _read(turns.limit(0)) == {}


def test_other_names(spark):
    turns = spark.createDataFrame([(7, 1, "bot", "b"), (7, 0, "me", "a")], "chat long, nr long, who string, said string")
    made = format_conversations(turns, "chat", "nr", "who", "said", trained_role="bot")
    assert made.columns == ["chat", "segments"]
    assert made.select(loss_text(F.col("segments"))).first()[0] == "b"
