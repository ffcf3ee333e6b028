"""A hidden Markov model that assigns a speaker role to each line of a transcript.

A line's hidden state is its role and whether it starts or continues a turn. The observations are
its speaker marker, if any, and a few line-level features. Markers alone are ambiguous: speakers
may be labelled by name instead of role, and a turn may quote a marker or contain "Note:".
"""

import re
from collections import Counter
from collections.abc import Hashable, Iterable
from dataclasses import dataclass

import numpy as np

ROLES = ("system", "user", "assistant")
# State ``r`` starts a turn of role ``r``, and state ``r + len(ROLES)`` continues it.
NUM_STATES = 2 * len(ROLES)

# Speaker labels that identify a role, in English, German, French and Spanish.
ROLE_LABELS = {
    "system": "system sys instructions context developer système sistema",
    "user": "user human q question customer client me you nutzer kunde frage utilisateur usuario",
    "assistant": "assistant ai a answer agent bot model support assistent antwort asistente",
}
_ROLE_BY_LABEL = {
    label: r for r, role in enumerate(ROLES) for label in ROLE_LABELS[role].split()
}

_NAME_PATTERN = r"[^\W\d_][\w.'-]{0,23}(?:[ ][\w.'-]{1,16})?"
_MARKER_PATTERN = re.compile(
    rf"""(?P<time>[\[(]?\d\d?:\d\d(?::\d\d)?[\])]?[ ])?
    (?: \#{{1,6}}[ ]({_NAME_PATTERN})(?::|\s*$)
      | \*\*({_NAME_PATTERN})(?::\*\*|\*\*:)
      | \[({_NAME_PATTERN})\]:?
      | <\|?({_NAME_PATTERN})\|?>:?
      | ({_NAME_PATTERN}):
    )(?:[ \t]|$)""",
    re.VERBOSE,
)

# Prior emission weights per feature, with one column per value and one row per state: first each
# role's turn-start state, then each role's continuation state.
_PRIOR_EMISSIONS = {
    # No marker; a label for each role; first named speaker; second named speaker; any other.
    "speaker": [
        [0, 900, 0.1, 0.1, 2, 0.1, 0.1],
        [0, 0.1, 500, 0.1, 450, 10, 20],
        [0, 0.1, 0.1, 500, 20, 450, 20],
        *[[970, 1, 1, 1, 2, 2, 23]] * 3,
    ],
    # No marker; the transcript's most common marker style; any other style.
    "style": [*[[1, 990, 9]] * 3, *[[600, 100, 300]] * 3],
    # Outside or inside a closed code fence.
    "fenced": [*[[1000, 0]] * 3, *[[900, 100]] * 3],
    # Whether the line matches most markers in having, or not having, a preceding blank line.
    "spacing": [*[[10, 990]] * 3, *[[500, 500]] * 3],
    # Blank; ending in a question mark; short; long.
    "shape": [[10, 2, 50, 38], [10, 25, 40, 25], [10, 5, 35, 50]] * 2,
}
# Prior transition weights from row state to column state. The last row is for the initial state.
_PRIOR_TRANSITIONS = [
    *[[2, 45, 3, 50, 0, 0], [0.5, 3, 46.5, 0, 50, 0], [0.5, 36.5, 3, 0, 0, 60]] * 2,
    [25, 68, 5, 1, 1, 0],
]
_PRIOR_LINES = 2000
_OFFSETS = np.cumsum(
    [NUM_STATES, *(len(table[0]) for table in _PRIOR_EMISSIONS.values())]
)
# One row per state plus a start row. Columns hold transitions, then each feature's emissions.
COUNTS_SHAPE = (NUM_STATES + 1, int(_OFFSETS[-1]))


@dataclass(frozen=True)
class Transcript:
    """A parsed transcript, with a marker end offset and a feature row for each line."""

    lines: list[str]
    marker_ends: list[int]
    features: np.ndarray

    @classmethod
    def of(cls, text: str | None) -> "Transcript":
        """Split a text into lines and extract their features. Null or blank text has no lines."""
        lines = re.split(r"\r?\n", text.strip()) if text and not text.isspace() else []
        markers = [_MARKER_PATTERN.match(line) for line in lines]
        marker_ends = [marker.end() if marker else 0 for marker in markers]
        fence_counts = np.cumsum(
            [
                False,
                *(line.startswith("```", end) for line, end in zip(lines, marker_ends)),
            ]
        )
        in_code_block = ((fence_counts % 2 == 1) & (fence_counts < fence_counts[-1]))[
            :-1
        ].tolist()
        follows_blank = [True, *(not line.strip() for line in lines)]
        candidates = [
            i for i, marker in enumerate(markers) if marker and not in_code_block[i]
        ]
        common_style = _most_common(_get_marker_style(markers[i]) for i in candidates)
        candidates = [
            i for i in candidates if _get_marker_style(markers[i]) == common_style
        ]
        common_spacing = _most_common(follows_blank[i] for i in candidates if i)
        labels = [
            _get_marker_label(markers[i])
            for i in candidates
            if not i or follows_blank[i] == common_spacing
        ]
        speaker_codes = _encode_speakers(labels)
        features = [
            (
                speaker_codes.get(_get_marker_label(marker), 6) if marker else 0,
                (
                    (1 if _get_marker_style(marker) == common_style else 2)
                    if marker
                    else 0
                ),
                in_code_block[i],
                not i or follows_blank[i] == common_spacing,
                _classify_body(line[marker_ends[i] :].strip()),
            )
            for i, (line, marker) in enumerate(zip(lines, markers, strict=True))
        ]
        feature_matrix = np.array(features, np.int64).reshape(-1, len(_PRIOR_EMISSIONS))
        return cls(lines, marker_ends, feature_matrix + _OFFSETS[:-1])


@dataclass(frozen=True)
class SpeakerModel:
    """Transition and emission log probabilities, laid out as ``COUNTS_SHAPE``."""

    table: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray | int = 0) -> "SpeakerModel":
        """Build a model from the prior and the counts observed in decoded lines."""
        priors = [
            _PRIOR_TRANSITIONS,
            *([*rows, rows[0]] for rows in _PRIOR_EMISSIONS.values()),
        ]
        smoothed_counts = (
            np.hstack([_normalize_rows(np.array(prior, float)) for prior in priors])
            * _PRIOR_LINES
            + counts
        )
        probs = np.hstack(
            [
                _normalize_rows(block)
                for block in np.hsplit(smoothed_counts, _OFFSETS[:-1])
            ]
        )
        return cls(np.log(probs, out=np.full(COUNTS_SHAPE, -np.inf), where=probs > 0))

    def decode(self, features: np.ndarray) -> np.ndarray:
        """Return the most likely state sequence (Viterbi). Ties resolve to the lower state."""
        emissions = self.table[:NUM_STATES].T[features].sum(axis=1)
        transitions = self.table[:NUM_STATES, :NUM_STATES]
        backpointers = np.zeros(emissions.shape, np.int8)
        path_scores = self.table[NUM_STATES:, :NUM_STATES]
        for i, emission in enumerate(emissions):
            backpointers[i] = path_scores.argmax(axis=0)
            best_scores = path_scores.max(axis=0) + emission
            path_scores = best_scores[:, None] + transitions
        states = np.zeros(len(features), np.int64)
        for i in reversed(range(len(states))):
            is_last = i == len(states) - 1
            states[i] = (
                best_scores.argmax() if is_last else backpointers[i + 1, states[i + 1]]
            )
        return states


def _normalize_rows(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=1, keepdims=True)


def _get_marker_label(marker: re.Match) -> str:
    return marker[marker.lastindex].lower()


def _get_marker_style(marker: re.Match) -> tuple[int, bool]:
    return marker.lastindex, bool(marker["time"])


def _most_common(values: Iterable[Hashable]) -> Hashable:
    """Return the most frequent value, breaking ties by first occurrence."""
    return next((value for value, _ in Counter(values).most_common(1)), None)


def _encode_speakers(labels: list[str]) -> dict[str, int]:
    """Map labels to speaker feature values. Names only fill roles that have no explicit label."""
    role_codes = {label: role + 1 for label, role in _ROLE_BY_LABEL.items()}
    available_codes = [
        role + 3 for role in (1, 2) if role not in map(_ROLE_BY_LABEL.get, labels)
    ]
    name_counts = Counter(label for label in labels if label not in role_codes)
    top_names = dict(name_counts.most_common(len(available_codes)))
    return role_codes | dict(
        zip([name for name in name_counts if name in top_names], available_codes)
    )


def _classify_body(body: str) -> int:
    return 0 if not body else 1 if body.endswith("?") else 2 if len(body) < 160 else 3
