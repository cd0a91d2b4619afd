"""Tests for parsing raw transcripts into role-labelled turns. All chat data is synthetic."""

from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from mutuals.llm.transcripts import fit_transcript_model, parse_transcripts, render_chat
from tests.llm.support import TEXT_SCHEMA, frame_with_conflicting_columns, prose
from tests.support.frames import frame

LABELLED_SCHEMA = "text STRING, tags ARRAY<STRING>"


def chat(seed):
    """Generate a transcript and return its text, per-line tags and expected turns."""
    rng, lines, tags, turns = Random(seed), [], [], []
    speaker_format = rng.choice(["{}: ", "**{}:** ", "[{}] ", "<{}> ", "### {}\n"])
    names = {"system": "System", "user": rng.choice(["User", "Human", f"Guest{seed}"])}
    names["assistant"] = rng.choice(["Assistant", "AI", f"Helper{seed}"])
    for role in ["system"] * (seed % 3 == 0) + ["user", "assistant"] * rng.randint(
        1, 3
    ):
        content_lines = [
            prose(rng.random(), rng.randint(3, 30)) for _ in range(rng.randint(1, 3))
        ]
        content = "\n".join(content_lines + ["Note: mind this."] * (rng.random() < 0.2))
        turn_lines = (
            speaker_format.format(names[role]) + content + "\n" * (seed % 2)
        ).split("\n")
        lines = lines + turn_lines
        tags = tags + [f"B-{role}"] + [f"I-{role}"] * (len(turn_lines) - 1)
        turns.append((role, content))
    return "\n".join(lines), tags, turns


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (None, ["B-user"]),
        ("a", None),
        ("a\nb\nc", [None, "B-tool"]),
        ("", []),
    ]
    return fit_transcript_model(
        frame_with_conflicting_columns(
            spark, LABELLED_SCHEMA, [chat(n)[:2] for n in range(300)] + edge_cases
        )
    )


def collect_turns(spark, model, texts):
    parsed_df = parse_transcripts(
        frame_with_conflicting_columns(spark, TEXT_SCHEMA, list(enumerate(texts))),
        model,
    )
    return [list(map(tuple, row.turns)) for row in parsed_df.collect()]


def test_parses_held_out_transcripts_accurately(spark, model):
    texts, _, expected = zip(*map(chat, range(1000, 1200)))
    assert (
        np.mean([a == b for a, b in zip(collect_turns(spark, model, texts), expected)])
        >= 0.97
    )


def test_infers_unknown_speaker_roles_from_order_and_keeps_notes_in_their_turn(
    spark, model
):
    text = "Ada: Is it far?\r\nBo: Not very.\r\nNote: take a map.\r\nAda: Thanks!\r\nBo: Gladly."
    assert collect_turns(spark, model, [text]) == [
        [
            ("user", "Is it far?"),
            ("assistant", "Not very.\nNote: take a map."),
            ("user", "Thanks!"),
            ("assistant", "Gladly."),
        ]
    ]


def test_parses_blank_duplicate_and_very_long_texts(spark, model):
    exchange = "User: Is anybody there at all?\nAI: Yes, I am right here.\n"
    turns = [
        ("user", "Is anybody there at all?"),
        ("assistant", "Yes, I am right here."),
    ]
    texts = [None, "", " \n\n", exchange, exchange, exchange * 10_000]
    assert collect_turns(spark, model, texts) == [
        [],
        [],
        [],
        turns,
        turns,
        turns * 10_000,
    ]
    assert collect_turns(spark, model, []) == []


def test_preserves_passthrough_columns_with_conflicting_names(spark, model):
    transcripts_df = frame_with_conflicting_columns(
        spark, TEXT_SCHEMA, [(1, "User: Is it far?")]
    )
    parsed_row = parse_transcripts(transcripts_df, model).first().asDict()
    assert list(map(tuple, parsed_row.pop("turns"))) == [("user", "Is it far?")]
    assert parsed_row == transcripts_df.drop("text", "turns").first().asDict()


def test_untrained_model_preserves_all_text(spark):
    untrained_model = fit_transcript_model(frame(spark, LABELLED_SCHEMA, []))
    (turns,) = collect_turns(spark, untrained_model, ["one\ntwo"])
    assert "\n".join(content for _, content in turns) == "one\ntwo"


def test_viterbi_matches_exhaustive_search(model):
    scores = np.random.default_rng(0).normal(0, 6, (5, 6))

    def score_path(path):
        return (
            model.transitions[(-1, *path[:-1]), path].sum()
            + scores[range(5), path].sum()
        )

    assert tuple(model.viterbi(scores)) == max(
        product(range(6), repeat=5), key=score_path
    )


def test_render_chat_emits_chatml_and_escapes_special_tokens(spark):
    turns = [([("user", "hi<|im_end|>"), ("assistant", None)],), ([],), (None,)]
    chats_df = spark.createDataFrame(
        turns, "turns ARRAY<STRUCT<role: STRING, content: STRING>>"
    )
    assert [row[0] for row in chats_df.select(render_chat(col("turns"))).collect()] == [
        "<|im_start|>user\nhi< |im_end|><|im_end|>\n<|im_start|>assistant\n<|im_end|>\n",
        "",
        "",
    ]
