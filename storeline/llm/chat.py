"""Convert plain-text transcripts to a canonical conversation format.

Each transcript is decoded independently with the model from ``speaker_model``, so there is no
shuffle. Training is unsupervised: the model starts from a prior and is refitted on its own output.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeline.llm.speaker_model import (
    COUNTS_SHAPE,
    ROLES,
    NUM_STATES,
    SpeakerModel,
    Transcript,
)
from storeline.llm.tasks import (
    Batches,
    map_batches,
    aggregate_counts,
    rebatch_by_text_size,
)

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
_TURNS_TYPE = pa.list_(pa.struct([("role", pa.string()), ("content", pa.string())]))


def train_speaker_model(
    transcripts: DataFrame, num_iterations: int = 2
) -> SpeakerModel:
    """Run Viterbi training: repeatedly decode ``text`` and refit on state and feature counts."""
    model = SpeakerModel.of()
    for _ in range(num_iterations):
        counts = aggregate_counts(
            transcripts.select("text"),
            partial(_count_states_and_features, model),
            COUNTS_SHAPE,
        )
        model = SpeakerModel.of(counts)
    return model


def format_transcripts(transcripts: DataFrame, model: SpeakerModel) -> DataFrame:
    """Parse each row of ``transcripts`` (conv_id, text) into conv_id, n_turns, turns and text.

    ``turns`` holds each turn's role and content, stripped of its speaker marker and surrounding
    whitespace. ``text`` is the turns rendered as ChatML. Lines before the first marker form their
    own turn, and a marker with no content produces an empty turn. A null or blank transcript
    produces no turns and an empty string.

    Null and duplicate ids are passed through. Other columns are ignored, and empty input produces
    empty output.
    """
    turns_ddl = "turns array<struct<role: string, content: string>>"
    schema = f"{transcripts.select('conv_id').schema.toDDL()}, {turns_ddl}"
    parsed_df = map_batches(
        transcripts.select("conv_id", "text"),
        partial(_parse_transcripts, model),
        schema,
    )
    n_turns = F.size("turns").cast("long").alias("n_turns")
    return parsed_df.select(
        "conv_id", n_turns, "turns", render_turns(F.col("turns")).alias("text")
    )


def render_turns(turns: Column) -> Column:
    """Render turns as ChatML, escaping embedded delimiters with a space to prevent injection."""

    def render_turn(turn: Column) -> Column:
        content = F.regexp_replace(turn["content"], r"<(?=\|im_(start|end)\|>)", "< ")
        return F.format_string(f"{TURN_START}%s\n%s{TURN_END}\n", turn["role"], content)

    return F.array_join(F.transform(turns, render_turn), "")


def _count_states_and_features(model: SpeakerModel, batches: Batches) -> np.ndarray:
    counts = np.zeros(COUNTS_SHAPE, np.int64)
    for batch in rebatch_by_text_size(batches):
        for text in batch["text"].to_pylist():
            features = Transcript.of(text).features
            states = model.decode(features)
            np.add.at(counts, (np.append(NUM_STATES, states)[:-1], states), 1)
            np.add.at(counts, (states[:, None], features), 1)
    return counts


def _split_turns(model: SpeakerModel, text: str | None) -> list[tuple[str, str]]:
    transcript = Transcript.of(text)
    is_continuation, roles = np.divmod(model.decode(transcript.features), len(ROLES))
    turn_starts = [i for i in range(len(roles)) if not i or not is_continuation[i]]
    turns = []
    for start, end in pairwise([*turn_starts, len(roles)]):
        marker_end = 0 if is_continuation[start] else transcript.marker_ends[start]
        turns.append(
            (
                ROLES[roles[start]],
                "\n".join(transcript.lines[start:end])[marker_end:].strip(),
            )
        )
    return turns


def _parse_transcripts(model: SpeakerModel, batches: Batches) -> Batches:
    for batch in rebatch_by_text_size(batches):
        turns = pa.array(
            [_split_turns(model, text) for text in batch["text"].to_pylist()],
            _TURNS_TYPE,
        )
        yield pa.record_batch({"conv_id": batch["conv_id"], "turns": turns})
