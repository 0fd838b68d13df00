"""Parse raw chat logs into role-tagged turns with a hidden Markov model and render them as ChatML.

Each line's hidden state is the speaker's role and whether the line starts or continues a turn. The
observations are an optional leading speaker marker and a few layout features. Markers are only
treated as evidence, so a quoted "User:" does not necessarily start a turn, and a turn with a
missing or unknown marker is still assigned a role from its layout and neighbouring lines.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_position,
    array_repeat,
    array_size,
    array_sort,
    arrays_zip,
    col,
    concat,
    count,
    count_if,
    desc,
    flatten,
    format_string,
    get,
    inline_outer,
    lit,
    nullif,
    posexplode_outer,
    regexp_replace,
    transform,
    zip_with,
)

from gridseries.llm.batches import apply_text_udf
from gridseries.llm.runtime import checkpoint_to_parquet

ROLES = ("system", "user", "assistant")
MAX_MARKERS = 1000

# States are encoded as 2 * role index, plus 1 if the line continues a turn.
_NUM_STATES = 2 * len(ROLES)
_SMOOTHING = 0.5
# Rarer markers are treated as unknown, which provides training data for the unknown value.
_MIN_OCCURRENCES = 3
_UNKNOWN = "?unknown"

_NAME = r"[^\W\d_][\w .-]{0,23}"
# An optional timestamp, then `<|name|>`, `[name]`, `**name:**`, `### name:` or `name:`.
_MARKER = re.compile(
    r"(?:\[?\d\d:\d\d(?::\d\d)?\]? )?"
    rf"(?:<\|?({_NAME})\|?>:?|\[({_NAME})\]:?|\*\*({_NAME})(?::\*\*|\*\*:)"
    rf"|(?:#{{1,4}} )?({_NAME}):)"
    r"(?: |$)"
)


class _Line(NamedTuple):
    """A line's raw text, its content without the speaker marker, and its model features."""

    text: str
    content: str
    features: tuple[str, ...]


_FEATURES = ("marker", "length", "spacing", "ending")


@dataclass(frozen=True)
class TranscriptModel:
    """Initial, transition and per-feature emission log probabilities of the HMM."""

    initial: np.ndarray
    transitions: np.ndarray
    emissions: list[dict[str, np.ndarray]]

    def likelihoods(self, lines: list[_Line]) -> np.ndarray:
        """Return the log-likelihood of each line under each state."""
        return sum(
            np.array([table.get(value, table[_UNKNOWN]) for value in values])
            for table, values in zip(
                self.emissions, zip(*(line.features for line in lines))
            )
        )

    def turns(self, transcript: bytes) -> list[dict[str, str]]:
        """Split a transcript into turns using the most likely state sequence."""
        lines = _parse_lines(transcript)
        if not any(line.text.strip() for line in lines):
            return []
        turns: list[tuple[str, list[str]]] = []
        states = viterbi(self.initial, self.transitions, self.likelihoods(lines))
        for line, state in zip(lines, states):
            if state % 2:
                turns[-1][1].append(line.text)
            else:
                turns.append((ROLES[state // 2], [line.content]))
        return [
            {"role": role, "content": "\n".join(parts).strip("\n")}
            for role, parts in turns
        ]


def viterbi(
    initial: np.ndarray, transitions: np.ndarray, likelihoods: np.ndarray
) -> list[int]:
    """Return the most likely state path from log probabilities. Ties resolve to the lower state."""
    best_scores = initial + likelihoods[0]
    backpointers = np.zeros(likelihoods.shape, np.int8)
    for step in range(1, len(likelihoods)):
        candidate_scores = best_scores[:, None] + transitions
        backpointers[step] = candidate_scores.argmax(axis=0)
        best_scores = candidate_scores.max(axis=0) + likelihoods[step]
    path = [int(best_scores.argmax())]
    for prev_states in backpointers[:0:-1].tolist():
        path.append(prev_states[path[-1]])
    return path[::-1]


def fit_transcript_model(
    annotated: DataFrame, max_markers: int = MAX_MARKERS
) -> TranscriptModel:
    """Fit the HMM from state and feature counts over all annotated transcripts.

    Each row has the raw `text` and its `openings`: an array with one `(line, role)` per turn, using
    zero-based line numbers. Lines before the first opening are ignored, as are lines whose role is
    null or not in `ROLES`. The model keeps the `max_markers` most frequent markers. With no
    training examples, all allowed paths have the same prior probability.
    """
    line_features = apply_text_udf(
        annotated.sparkSession,
        lambda texts: {
            "lines": [[line.features for line in _parse_lines(text)] for text in texts]
        },
        "lines array<array<string>>",
    )
    features = annotated.select(line_features["lines"].alias("features"), "openings")
    states = features.select(
        "features", _label_line_states(array_size("features")).alias("state")
    )
    prev_states = concat(array(lit(_NUM_STATES)), "state").alias("before")
    lines = states.select(inline_outer(arrays_zip("features", "state", prev_states)))
    # Count transitions by treating the previous state as an extra feature.
    feature_values = array_append("features", col("before").cast("string"))
    counts = checkpoint_to_parquet(
        lines.select(
            "state", posexplode_outer(feature_values).alias("feature", "value")
        )
        .dropna()
        .groupBy("feature", "value")
        .agg(
            count("*").alias("total"),
            array(*(count_if(col("state") == n) for n in range(_NUM_STATES))).alias(
                "by_state"
            ),
        ),
        "line-counts",
    )
    is_marker = col("feature") == _FEATURES.index("marker")
    markers = counts.filter(is_marker & (col("total") >= _MIN_OCCURRENCES))
    top_markers = markers.orderBy(desc("total"), "value").limit(max_markers)
    count_tables: list[dict[str, np.ndarray]] = [{} for _ in range(len(_FEATURES) + 1)]
    for row in top_markers.unionByName(counts.filter(~is_marker)).collect():
        count_tables[row.feature][row.value] = np.array(row.by_state, float)
    return _estimate_model(count_tables[:-1], count_tables[-1])


def parse_transcripts(transcripts: DataFrame, model: TranscriptModel) -> DataFrame:
    """Parse the raw transcript in `text` and add `turns`, an array of `(role, content)`.

    Content has its speaker marker and surrounding empty lines stripped, and uses LF line endings.
    Null or blank transcripts have no turns. Rows are not shuffled or deduplicated.
    """
    parsed = apply_text_udf(
        transcripts.sparkSession,
        lambda texts: {"turns": list(map(model.turns, texts))},
        "turns array<struct<role: string, content: string>>",
    )
    return transcripts.withColumn("turns", parsed["turns"])


def render_chat(turns: Column | str) -> Column:
    """Render turns as ChatML, escaping control tokens in the content to prevent injection."""

    def render_turn(turn: Column) -> Column:
        content = regexp_replace(
            turn["content"], r"<\|(im_start|im_end)\|>", "< |$1| >"
        )
        return format_string("<|im_start|>%s\n%s<|im_end|>\n", turn["role"], content)

    return array_join(transform(turns, render_turn), "")


def _parse_lines(transcript: bytes) -> list[_Line]:
    raw_lines = transcript.decode(errors="replace").replace("\r\n", "\n").split("\n")
    # If the log separates turns with blank lines, a line directly after text rarely starts a turn.
    spacing_after_text = (
        "close" if any(not text.strip() for text in raw_lines[:-1]) else "dense"
    )
    lines, spacing = [], "first"
    for text in raw_lines:
        marker = _MARKER.match(text)
        content = text[marker.end() :] if marker else text
        speaker = marker[marker.lastindex].casefold() if marker else ""
        last_char = content.rstrip()[-1:]
        length_bucket = str(min(len(content).bit_length(), 12))
        lines.append(
            _Line(
                text,
                content,
                (
                    speaker,
                    length_bucket,
                    spacing,
                    last_char if last_char in ".?!:" else "a",
                ),
            )
        )
        spacing = spacing_after_text if last_char else "marker" if marker else "apart"
    return lines


def _label_line_states(n_lines: Column) -> Column:
    """Derive each line's state from `openings`, or null where the role is unknown."""
    valid_openings = F.filter(
        "openings", lambda opening: opening["line"].between(0, n_lines - 1)
    )
    openings = array_sort(valid_openings)
    starts = openings["line"]
    stops = F.slice(array_append(starts, n_lines), 2, array_size(starts))

    def build_turn_states(opening: Column, stop: Column) -> Column:
        role_index = (
            nullif(array_position(lit(list(ROLES)), opening["role"]), lit(0)) - 1
        )
        state = (2 * role_index).cast("int")
        length = (stop - opening["line"]).cast("int")
        return F.slice(concat(array(state), array_repeat(state + 1, length)), 1, length)

    leading_nulls = array_repeat(lit(None).cast("int"), get(starts, 0).cast("int"))
    return concat(leading_nulls, flatten(zip_with(openings, stops, build_turn_states)))


def _estimate_model(
    feature_counts: list[dict[str, np.ndarray]],
    transition_counts: dict[str, np.ndarray],
) -> TranscriptModel:
    zeros = np.zeros(_NUM_STATES)
    state_counts = sum(feature_counts[_FEATURES.index("length")].values(), zeros)
    emissions = []
    for table in feature_counts:
        table = table | {_UNKNOWN: state_counts - sum(table.values(), zeros)}
        total = state_counts + _SMOOTHING * len(table)
        emissions.append(
            {value: np.log((n + _SMOOTHING) / total) for value, n in table.items()}
        )

    # The last row is the start state. Any role can start a turn; only the current one can continue.
    prev_state, next_state = np.indices((_NUM_STATES + 1, _NUM_STATES))
    allowed = (next_state % 2 == 0) | (next_state // 2 == prev_state // 2)
    counts = np.array(
        [transition_counts.get(str(state), zeros) for state in range(_NUM_STATES + 1)]
    )
    weights = (counts + _SMOOTHING) * allowed
    probs = weights / weights.sum(axis=1, keepdims=True)
    log_probs = np.log(probs, out=np.full(probs.shape, -np.inf), where=allowed)
    return TranscriptModel(log_probs[-1], log_probs[:-1], emissions)
