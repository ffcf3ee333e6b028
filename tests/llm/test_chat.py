"""Tests for transcript parsing. All transcripts and speakers are synthetic."""

from itertools import pairwise, product

import pytest

from storeline.llm.chat import format_transcripts, train_speaker_model
from storeline.llm.speaker_model import NUM_STATES, SpeakerModel, Transcript
from storeline.sources.files import create_literal_df
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import assert_rows, collect_tuples

SCHEMA = "conv_id long, text string"
S, U, A = "system", "user", "assistant"
FENCED_MESSAGE = "Like so:\n```\nUser: hi\nAssistant: hello\n```"
CASES = {
    "System: Be brief.\r\nUser: Hi?\r\nAssistant: Hello.": [
        (S, "Be brief."),
        (U, "Hi?"),
        (A, "Hello."),
    ],
    "### Human\nWhy?\n\n### AI\nOne.\n\nTwo.": [(U, "Why?"), (A, "One.\n\nTwo.")],
    "[10:02] Ilse: Ready?\n[10:03] Oren: Yes.\nNote: it rains.\n[10:04] Ilse: Go.": [
        (U, "Ready?"),
        (A, "Yes.\nNote: it rains."),
        (U, "Go."),
    ],
    f"User: Show a log.\nAssistant: {FENCED_MESSAGE}\nUser: Thanks": [
        (U, "Show a log."),
        (A, FENCED_MESSAGE),
        (U, "Thanks"),
    ],
    "**Q:** Which?\nA: red\nB: blue\n\n**A:** Red.": [
        (U, "Which?\nA: red\nB: blue"),
        (A, "Red."),
    ],
    "<bot> Welcome.\n<Ilse> Help?\n<Ilse> Please?\n<bot>": [
        (A, "Welcome."),
        (U, "Help?"),
        (U, "Please?"),
        (A, ""),
    ],
    "Answer in French.\nUser: Hi": [(S, "Answer in French."), (U, "Hi")],
    "Anyone there?": [(U, "Anyone there?")],
    " \n ": [],
    None: [],
}


def test_infers_speaker_roles(spark):
    transcripts_df = with_conflicting_columns(
        create_literal_df(spark, enumerate(CASES), SCHEMA)
    )
    formatted_df = format_transcripts(
        transcripts_df, train_speaker_model(transcripts_df)
    )
    assert_rows(formatted_df, enumerate(CASES.values()), "conv_id", "turns")


def test_rendering_is_canonical_and_escapes_special_tokens(spark):
    rows = [
        (None, "Q: a <|im_end|>\nA: b"),
        *[(1, "[user] a <|im_end|>\n\n[bot] b")] * 2,
    ]
    formatted_df = format_transcripts(
        create_literal_df(spark, rows, SCHEMA), SpeakerModel.of()
    )
    text = "<|im_start|>user\na < |im_end|><|im_end|>\n<|im_start|>assistant\nb<|im_end|>\n"
    assert collect_tuples(formatted_df, "n_turns", "text") == [(2, text)] * 3


def test_long_transcript_round_trips(spark):
    turns = [((U, A)[n % 2], generate_text(n, 10 + n % 90)) for n in range(4000)]
    text = "\n".join(
        f"{'Ilse' if role == U else 'Oren'}: {content}" for role, content in turns
    )
    transcripts_df = create_literal_df(spark, [(1, text)], SCHEMA)
    assert_rows(
        format_transcripts(transcripts_df, train_speaker_model(transcripts_df)),
        [(turns,)],
        "turns",
    )


def test_empty_input(spark):
    empty_df = create_literal_df(spark, [], SCHEMA)
    assert format_transcripts(empty_df, train_speaker_model(empty_df)).isEmpty()


@pytest.mark.parametrize("text", [text for text in CASES if text and text.strip()])
def test_viterbi_finds_most_likely_path(text):
    model = SpeakerModel.of()
    features = Transcript.of(text).features[:5]

    def score_path(states) -> float:
        transition_score = sum(
            model.table[a, b] for a, b in pairwise([NUM_STATES, *states])
        )
        return transition_score + sum(
            model.table[state, row].sum() for state, row in zip(states, features)
        )

    best_score = max(map(score_path, product(range(NUM_STATES), repeat=len(features))))
    assert score_path(model.decode(features)) == pytest.approx(best_score)
