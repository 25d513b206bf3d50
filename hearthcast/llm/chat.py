"""Parse raw chat transcripts into a canonical turn format using a line-level hidden Markov model.

Each line's hidden state encodes its role and whether it starts a turn. Speaker markers are noisy signals:
a marker may be missing or use an unknown name, and text like "Note:" inside an answer is a false positive.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    concat,
    lit,
    make_valid_utf8,
    regexp_replace,
    transform,
)

from hearthcast.llm.arrays import slice_batches, values

ROLES = ("system", "user", "assistant", "tool")

# Common speaker names for each role, in the order of ROLES.
ROLE_ALIASES = (
    "context instruction instructions sys system",
    "client customer human me prompt q question user",
    "a agent ai answer assistant bot model response",
    "function observation tool",
)

# ChatML turn delimiters.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

# A speaker marker is a ChatML turn header, or an optional timestamp and a one- or two-word name with delimiters.
_TIMESTAMP_PATTERN = r"[\[(]?(?:\d{1,4}[-/.]\d\d?[-/.]\d{1,4},?[ T])?\d\d?:\d\d(?::\d\d)?(?: ?[AP]M)?[\])]? (?:- )?"
_MARKER_PATTERN = re.compile(
    rf"[ \t]{{0,8}}(?:{_TIMESTAMP_PATTERN})?(?P<before>(?P<chatml>{re.escape(TURN_START)})|#{{1,4}} ?|\*\*|\[|<\|?|)"
    r"(?P<name>[^\W\d_][\w-]{0,19}(?: [A-Z][\w-]{0,19})?)"
    r"(?P<after>(?(chatml)$|(?::\*\*|\*\*:|\]:?|\|?>:?|:)))(?: |$)"
)
_LINE_END_PATTERN = re.compile(r"\r\n|\r|\n")
_ROLE_BY_ALIAS = {
    name: role for role, names in enumerate(ROLE_ALIASES) for name in names.split()
}

# State 2r starts a turn of role r, and state 2r + 1 continues it.
_NUM_STATES = 2 * len(ROLES)
_UNKNOWN_NAME = len(ROLES)
_FIRST_NAME = len(ROLES) + 1
_NO_MARKER = 2 * (len(ROLES) + 2)
_NUM_LENGTH_BUCKETS = 12
_END_PUNCTUATION = "?.:!"

# Cardinality of each line feature: marker type, length bucket, last character and preceding context.
_FEATURE_SIZES = (_NO_MARKER + 1, _NUM_LENGTH_BUCKETS, len(_END_PUNCTUATION) + 1, 3)
_TRANSITIONS_INDEX = len(_FEATURE_SIZES)
_PRIOR_WEIGHT = 20


class TranscriptModel(NamedTuple):
    """HMM parameters as log probabilities.

    The last row of ``transitions`` is the initial state distribution. ``emissions`` has one table per feature.
    """

    transitions: np.ndarray
    emissions: list[np.ndarray]

    def viterbi(self, features: np.ndarray) -> list[int]:
        """Return the most likely state sequence, one state per line. Ties resolve to the lower state index."""
        emission_scores = sum(
            table.T[column] for table, column in zip(self.emissions, features.T)
        )
        best_scores = self.transitions[-1] + emission_scores[0]
        backpointers = []
        for line_scores in emission_scores[1:]:
            path_scores = best_scores[:, None] + self.transitions[:-1]
            backpointers.append(path_scores.argmax(axis=0))
            best_scores = path_scores.max(axis=0) + line_scores
        states = [int(best_scores.argmax())]
        for prev_states in reversed(backpointers):
            states.append(int(prev_states[states[-1]]))
        return states[::-1]


class _LineFeatures(NamedTuple):
    """All lines of a transcript, plus the line number, features and marker end offset of each non-blank line."""

    texts: list[str]
    numbers: list[int]
    features: np.ndarray
    marker_ends: list[int]


def _extract_line_features(transcript: str | None) -> _LineFeatures:
    lines = _LINE_END_PATTERN.split(transcript or "")
    line_numbers, features, marker_ends = [], [], []
    first_marker, in_code_block = None, False
    for line_number, line in enumerate(lines):
        if not line.strip():
            continue
        in_code_block &= not line.startswith(TURN_START)
        marker = (
            None if in_code_block or line == TURN_END else _MARKER_PATTERN.match(line)
        )
        marker_type = _NO_MARKER
        if marker:
            first_marker = first_marker or marker
            name = marker["name"].lower()
            name_type = _ROLE_BY_ALIAS.get(
                name,
                _FIRST_NAME if name == first_marker["name"].lower() else _UNKNOWN_NAME,
            )
            marker_type = 2 * name_type + (
                marker.group("before", "after") != first_marker.group("before", "after")
            )
        length_bucket = min(len(line).bit_length(), _NUM_LENGTH_BUCKETS - 1)
        context = (
            2
            if in_code_block
            else int(line_number == 0 or not lines[line_number - 1].strip())
        )
        line_numbers.append(line_number)
        features.append(
            (
                marker_type,
                length_bucket,
                _END_PUNCTUATION.find(line.rstrip()[-1]) + 1,
                context,
            )
        )
        marker_ends.append(marker.end() if marker else 0)
        in_code_block ^= line.count("```") % 2 == 1
    return _LineFeatures(
        lines,
        line_numbers,
        np.array(features, np.intp).reshape(-1, len(_FEATURE_SIZES)),
        marker_ends,
    )


def _prior_counts() -> list[np.ndarray]:
    """Return prior pseudocounts that favor markers starting a turn of their role and speakers alternating."""
    emissions = [np.ones((_NUM_STATES, size)) for size in _FEATURE_SIZES]
    transitions = np.zeros((_NUM_STATES + 1, _NUM_STATES))
    transitions[:, 0::2] = 1
    transitions[-1, 2 * ROLES.index("user")] += _PRIOR_WEIGHT / 4
    for role, name in enumerate(ROLES):
        start_state = 2 * role
        continue_state = 2 * role + 1
        emissions[0][start_state, 2 * role] += 10 * _PRIOR_WEIGHT
        emissions[0][start_state, 2 * role + 1] += _PRIOR_WEIGHT
        emissions[0][
            start_state, [2 * _UNKNOWN_NAME, 2 * _FIRST_NAME]
        ] += _PRIOR_WEIGHT * (name != "tool")
        emissions[0][continue_state, _NO_MARKER] += 20 * _PRIOR_WEIGHT
        transitions[[start_state, continue_state], continue_state] += _PRIOR_WEIGHT
        next_role = "assistant" if name in ("user", "tool") else "user"
        transitions[
            [start_state, continue_state], 2 * ROLES.index(next_role)
        ] += _PRIOR_WEIGHT
    return [*emissions, transitions]


def _count_transitions_and_emissions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "transcript"):
        counts = Counter()
        for transcript, turn_starts in zip(
            values(batch["transcript"]), values(batch["openings"])
        ):
            lines = _extract_line_features(transcript)
            role_by_line = {
                turn["line"]: turn["role"] for turn in turn_starts or [] if turn
            }
            state = _NUM_STATES
            for line_number, features in zip(lines.numbers, lines.features.tolist()):
                prev_state = state
                if line_number in role_by_line:
                    state = (
                        2 * ROLES.index(role_by_line[line_number])
                        if role_by_line[line_number] in ROLES
                        else None
                    )
                else:
                    state = None if state in (None, _NUM_STATES) else state | 1
                if state is not None:
                    counts.update(
                        (table_index, state, value)
                        for table_index, value in enumerate(features)
                    )
                    if prev_state is not None:
                        counts[_TRANSITIONS_INDEX, prev_state, state] += 1
        columns = (
            np.array([(*key, count) for key, count in counts.items()], np.int64)
            .reshape(-1, 4)
            .T.copy()
        )
        yield pa.record_batch(list(columns), names=["table", "state", "value", "count"])


def fit_transcript_model(labelled_transcripts: DataFrame) -> TranscriptModel:
    """Estimate the HMM probabilities from the ``transcript`` and ``openings`` columns of all rows.

    ``openings`` lists each turn's zero-based start ``line`` and ``role``. Turns with a null or unknown
    role are ignored. Without training data, the model uses priors based on common speaker names and
    alternating turns.
    """
    examples = labelled_transcripts.select(
        make_valid_utf8("transcript").alias("transcript"), "openings"
    )
    partial_counts = examples.mapInArrow(
        _count_transitions_and_emissions,
        "table long, state long, value long, count long",
    )
    count_tables = _prior_counts()
    for table, state, value, count in (
        partial_counts.groupBy("table", "state", "value").sum("count").collect()
    ):
        count_tables[table][state, value] += count
    *emissions, transitions = (
        np.log(
            table / table.sum(axis=1, keepdims=True),
            np.full(table.shape, -math.inf),
            where=table > 0,
        )
        for table in count_tables
    )
    return TranscriptModel(transitions, emissions)


def _decode_turns(transcript: str | None, model: TranscriptModel) -> list[dict]:
    lines = _extract_line_features(transcript)
    if not lines.numbers:
        return []
    states = model.viterbi(lines.features)
    turn_starts = [
        (line_number, state, marker_end)
        for line_number, state, marker_end in zip(
            lines.numbers, states, lines.marker_ends
        )
        if state % 2 == 0
    ]
    turn_ends = [line_number for line_number, _, _ in turn_starts[1:]] + [
        len(lines.texts)
    ]
    turns = []
    for (line_number, state, marker_end), turn_end in zip(turn_starts, turn_ends):
        content = "\n".join(lines.texts[line_number:turn_end])[marker_end:].strip()
        if lines.texts[line_number].startswith(TURN_START):
            content = content.removesuffix(TURN_END).rstrip()
        turns.append(
            {"role": ROLES[state // 2], "content": content, "line": line_number}
        )
    return turns


def parse_turns(transcript: Column | str, model: TranscriptModel) -> Column:
    """Parse a transcript into an array of turns, each with a ``role``, ``content`` and start ``line``."""

    @arrow_udf("array<struct<role:string,content:string,line:int>>")
    def parse(transcripts: pa.Array) -> pa.Array:
        turn_type = pa.struct(
            {"role": pa.string(), "content": pa.string(), "line": pa.int32()}
        )
        return pa.array(
            [_decode_turns(text, model) for text in values(transcripts)],
            pa.list_(turn_type),
        )

    return parse(make_valid_utf8(transcript))


def render_chatml(turns: Column | str) -> Column:
    """Render turns as ChatML, escaping embedded delimiters with a space after ``<`` to prevent turn injection."""

    def render_turn(turn: Column) -> Column:
        content = regexp_replace(turn["content"], r"<(?=\|im_(start|end)\|>)", "< ")
        return concat(
            lit(TURN_START), turn["role"], lit("\n"), content, lit(TURN_END + "\n")
        )

    return array_join(transform(turns, render_turn), "")


def format_transcripts(transcripts: DataFrame, model: TranscriptModel) -> DataFrame:
    """Add each ``transcript``'s parsed ``turns`` and their ChatML rendering, ``chat``, without a shuffle.

    Existing columns with those names are overwritten. A null or blank transcript produces no turns and
    an empty chat. Otherwise each line belongs to exactly one turn; only the turn's marker, its leading
    timestamp and surrounding whitespace are removed. Text with no marker or an unknown speaker also
    forms a turn and is assigned the most likely role in ``ROLES``. Duplicate rows get identical
    results. Time and memory scale linearly with the number of lines in a transcript.
    """
    return transcripts.withColumn("turns", parse_turns("transcript", model)).withColumn(
        "chat", render_chatml("turns")
    )
