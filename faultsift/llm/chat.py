"""Parse raw chat transcripts into canonical turns, inferring roles with a hidden Markov model.

Each non-blank line has a hidden state: it starts or continues a turn for one role. Observations are
the line's speaker marker and shape. Viterbi decoding weighs these against typical turn order to
assign roles to unknown speakers, handle missing markers and ignore a ``Note:`` inside a reply.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from faultsift.llm.arrays import lengths_to_offsets
from faultsift.llm.frames import sanitize_text, with_text_results
from faultsift.operators.batches import sum_over_batches

# Common speaker names for each role.
ROLE_ALIASES = {
    "system": ("system", "sys", "context"),
    "user": ("user", "human", "customer", "question", "q", "instruction", "prompt"),
    "assistant": (
        "assistant",
        "ai",
        "bot",
        "agent",
        "answer",
        "a",
        "response",
        "model",
    ),
}
ROLES = tuple(ROLE_ALIASES)

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

# State r starts a turn for role r, and state r + len(ROLES) continues it.
_NUM_STATES = 2 * len(ROLES)

_ALIAS_TO_ROLE = {
    name: role for role, names in enumerate(ROLE_ALIASES.values()) for name in names
}
_SPEAKER_PATTERN = r"([^\W\d][\w.-]{0,23}(?: \w{1,16})?)"
_MARKER_STYLES = (
    rf"#{{1,4}} ?{_SPEAKER_PATTERN}(?::|\s*$)",
    rf"\*\*{_SPEAKER_PATTERN}(?::\*\*|\*\*:)",
    rf"\[{_SPEAKER_PATTERN}\]:?",
    rf"<\|?{_SPEAKER_PATTERN}\|?>",
    rf"{_SPEAKER_PATTERN}:(?=\s|$)",
)
_MARKER = re.compile(rf"(?:\[\d[\d:. -]{{3,22}}\] )?(?:{'|'.join(_MARKER_STYLES)})")
_CONTROL_TOKEN = re.compile(r"<\|(im_start|im_end)\|>")
_END_PUNCTUATION = "?.:!"

# Feature cardinalities: marker, length, last character, preceding blank line, inside a code block.
_FEATURE_SIZES = (1 + 4 * (len(ROLES) + 1), 13, len(_END_PUNCTUATION) + 1, 2, 2)
_FEATURE_OFFSETS = lengths_to_offsets(np.array(_FEATURE_SIZES))

_FIELDS = (
    "turns array<struct<role: string, text: string>>, rendered string, "
    "assistant_spans array<struct<start: int, end: int>>"
)
_TRANSCRIPT_TYPE = pa.struct(
    {
        "turns": pa.list_(pa.struct({"role": pa.string(), "text": pa.string()})),
        "rendered": pa.string(),
        "assistant_spans": pa.list_(
            pa.struct({"start": pa.int32(), "end": pa.int32()})
        ),
    }
)


class _Line(NamedTuple):
    start: int
    # Start offset of the line's text, assuming its marker is a true speaker marker.
    body: int
    end: int
    features: tuple[int, ...]


@dataclass(frozen=True)
class RoleModel:
    """Hidden Markov model with initial-state, transition and emission log probabilities."""

    first: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "RoleModel":
        """Estimate the model from initial, transition and emission counts, with one row per state.

        Uses add-one smoothing for valid events, plus ten pseudocounts for each role's aliases, so
        clearly marked transcripts are parsed correctly even without training examples.
        """
        num_roles = len(ROLES)
        initial, transitions, emissions = np.split(
            counts + 1, [1, 1 + _NUM_STATES], axis=1
        )
        initial[num_roles:] = 0
        transitions[:, num_roles:] *= np.tile(np.eye(num_roles), (2, 1))
        emissions[num_roles:, 0] += 40
        for role in range(num_roles):
            emissions[role, 1 + 4 * role : 5 + 4 * role] += 10
        features = np.split(emissions, _FEATURE_OFFSETS[1:-1], axis=1)
        emissions = np.hstack([_log_probabilities(feature) for feature in features])
        return cls(
            _log_probabilities(initial.T)[0], _log_probabilities(transitions), emissions
        )

    def decode(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the most likely states of concatenated line sequences using batched Viterbi."""
        scores = self.emissions.T[features + _FEATURE_OFFSETS[:-1]].sum(axis=1)
        longest_first = np.argsort(-lengths)[: np.count_nonzero(lengths)]
        starts = lengths_to_offsets(lengths)[longest_first]
        lengths = lengths[longest_first]
        active_counts = np.searchsorted(-lengths, -np.arange(1, lengths.max(initial=0)))
        steps = [starts[:count] + step for step, count in enumerate(active_counts, 1)]

        scores[starts] += self.first
        backpointers = np.zeros(scores.shape, np.int8)
        for line_indices in steps:
            path_scores = scores[line_indices - 1, :, None] + self.transitions
            backpointers[line_indices] = path_scores.argmax(axis=1)
            scores[line_indices] += path_scores.max(axis=1)
        states = scores.argmax(axis=1)
        for line_indices in reversed(steps):
            states[line_indices - 1] = backpointers[line_indices, states[line_indices]]
        return states


def fit_role_model(examples: DataFrame, segments_col: str = "segments") -> RoleModel:
    """Fit the role model from state and feature counts over all labeled ``examples``.

    ``segments_col`` is an array of ``role`` and raw ``text`` structs, speaker markers included.
    Joining the texts with newlines gives the transcript. Null arrays and texts are treated as
    empty. Lines with a null or unknown role are skipped. Duplicate rows are counted each time.
    """
    shape = (_NUM_STATES, 1 + _NUM_STATES + _FEATURE_OFFSETS[-1])

    def count_events(batch: pa.RecordBatch) -> np.ndarray:
        events = [
            event
            for example in batch[0]
            for event in _iter_training_events(example.as_py() or [])
        ]
        events = np.array(events, np.int64).reshape(-1, 3 + len(_FEATURE_SIZES))
        states = events[:, 0]
        is_first = events[:, 1]
        prev_states = events[:, 2]
        features = events[:, 3:]
        counts = np.zeros(shape)
        np.add.at(counts, (states, 0), is_first)
        np.add.at(
            counts, (prev_states[prev_states >= 0], 1 + states[prev_states >= 0]), 1
        )
        np.add.at(
            counts,
            (states[:, None], 1 + _NUM_STATES + _FEATURE_OFFSETS[:-1] + features),
            1,
        )
        return counts

    return RoleModel.from_counts(
        sum_over_batches(examples.select(segments_col), count_events, shape)
    )


def format_transcripts(
    df: DataFrame, model: RoleModel, text_col: str = "transcript"
) -> DataFrame:
    """Parse each full transcript and add ``turns``, ``rendered`` and ``assistant_spans`` columns.

    A turn has a ``role`` and a ``text`` stripped of its marker and surrounding whitespace. It is
    rendered as ``<|im_start|>role``, a newline, the text, ``<|im_end|>`` and a newline. Control
    tokens within the text are escaped by removing their pipes. The spans, in code points, define
    the training loss mask: each assistant text plus its end token.

    A null or blank transcript has no turns and renders as an empty string. Role ties are broken in
    the order system, user, assistant. Rows, including duplicates, are parsed independently without
    a shuffle. Existing columns with the three output names are overwritten.
    """
    return with_text_results(
        df, partial(_parse_transcripts, model), _FIELDS, sanitize_text(text_col)
    )


def _log_probabilities(counts: np.ndarray) -> np.ndarray:
    probs = counts / counts.sum(axis=1, keepdims=True)
    return np.log(probs, out=np.full(probs.shape, -np.inf), where=probs > 0)


def _featurize_lines(transcript: str) -> list[_Line]:
    """Extract features for each non-blank line, ignoring markers inside fenced code blocks."""
    parsed_lines, start, after_blank, in_code = [], 0, False, False
    remaining_fences = transcript.count("\n```") + transcript.startswith("```")
    for line in transcript.split("\n"):
        if content := line.rstrip():
            shape = (
                min(len(content).bit_length(), _FEATURE_SIZES[1] - 1),
                _END_PUNCTUATION.find(content[-1]) + 1,
                after_blank,
                in_code,
            )
            parsed_lines.append(
                (
                    start,
                    len(content),
                    None if in_code else _MARKER.match(content),
                    shape,
                )
            )
        if line.startswith("```"):
            remaining_fences -= 1
            in_code = not in_code and remaining_fences > 0
        start, after_blank = start + len(line) + 1, not content

    markers = [marker for _, _, marker, _ in parsed_lines if marker]
    speaker_counts = Counter(marker[marker.lastindex].lower() for marker in markers)

    def encode_marker(marker: re.Match) -> int:
        """Encode the role, whether the name repeats and whether it has the first marker's style."""
        name = marker[marker.lastindex].lower()
        same_style = marker.lastindex == markers[0].lastindex
        return (
            1
            + 4 * _ALIAS_TO_ROLE.get(name, len(ROLES))
            + 2 * (speaker_counts[name] > 1)
            + same_style
        )

    return [
        (
            _Line(
                start,
                start + marker.end(),
                start + length,
                (encode_marker(marker), *shape),
            )
            if marker
            else _Line(start, start, start + length, (0, *shape))
        )
        for start, length, marker, shape in parsed_lines
    ]


def _iter_training_events(segments: Sequence[dict | None]) -> Iterator[tuple[int, ...]]:
    """Yield ``(state, is_first, prev_state, *features)`` for each line with a known role."""
    segments = [segment for segment in segments if segment and segment["text"]]
    ends = np.cumsum([len(segment["text"]) + 1 for segment in segments])
    lines = _featurize_lines("\n".join(segment["text"] for segment in segments))
    segment_ids = np.searchsorted(
        ends, [line.start for line in lines], "right"
    ).tolist()
    prev_state = -1
    for index, (line, segment_id) in enumerate(zip(lines, segment_ids)):
        role, state = segments[segment_id]["role"], -1
        if role in ROLES:
            is_continuation = index > 0 and segment_ids[index - 1] == segment_id
            state = ROLES.index(role) + len(ROLES) * is_continuation
            yield state, index == 0, prev_state, *line.features
        prev_state = state


def _parse_transcripts(model: RoleModel, texts: pa.Array) -> pa.StructArray:
    transcripts = texts.to_pylist()
    batch_lines = [_featurize_lines(transcript) for transcript in transcripts]
    features = np.array(
        [line.features for lines in batch_lines for line in lines], np.int64
    )
    lengths = np.array([len(lines) for lines in batch_lines])
    states = model.decode(features.reshape(-1, len(_FEATURE_SIZES)), lengths)
    batch_turns = map(
        _extract_turns,
        transcripts,
        batch_lines,
        np.split(states, np.cumsum(lengths)[:-1]),
    )
    return pa.array(
        [(turns, *_render(turns)) for turns in batch_turns], _TRANSCRIPT_TYPE
    )


def _extract_turns(
    transcript: str, lines: list[_Line], states: np.ndarray
) -> list[tuple[str, str]]:
    turn_starts = np.flatnonzero(states < len(ROLES)).tolist()
    return [
        (
            ROLES[states[start]],
            transcript[lines[start].body : lines[end - 1].end].strip(),
        )
        for start, end in zip(turn_starts, [*turn_starts[1:], len(lines)])
    ]


def _render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    parts, spans, offset = [], [], 0
    for role, text in turns:
        header = f"{TURN_START}{role}\n"
        body = _CONTROL_TOKEN.sub(r"<\1>", text) + TURN_END
        if role == "assistant":
            spans.append((offset + len(header), offset + len(header) + len(body)))
        parts.append(f"{header}{body}\n")
        offset += len(parts[-1])
    return "".join(parts), spans
