"""Observations, training counts and Viterbi decoding for a hidden Markov model over transcript lines.

A line's hidden state is ``2 * role`` if it starts a turn of that role, and ``2 * role + 1`` if it continues one.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

ROLES = ("system", "user", "assistant")
NUM_STATES = 2 * len(ROLES)

# Keywords that transcripts commonly use for each role.
ROLE_WORDS = (
    "system sys developer context",
    "user human customer client question q prompt instruction",
    "assistant ai bot agent model answer a response",
)
_NO_MARKER = len(ROLES)
_OTHER_NAME = len(ROLES) + 1
_ROLE_BY_WORD = {
    word: role for role, words in enumerate(ROLE_WORDS) for word in words.split()
}

# Patterns for a speaker marker at the start of a line. Each captures the speaker name.
_SPEAKER_NAME_PATTERN = r"([^\W\d_]{1,20}(?: ?\d{1,2})?)"
MARKER_STYLES = (
    rf"<\|im_start\|>{_SPEAKER_NAME_PATTERN}$",
    rf"<\|{_SPEAKER_NAME_PATTERN}\|>",
    rf"\[{_SPEAKER_NAME_PATTERN}\]:?(?!\S)",
    rf"\*\*{_SPEAKER_NAME_PATTERN}(?::\*\*|\*\*:)",
    rf"#{{1,4}} {_SPEAKER_NAME_PATTERN}(?::|$)",
    rf"{_SPEAKER_NAME_PATTERN}:(?!\S)",
)
_MARKER_REGEX = re.compile("|".join(MARKER_STYLES))
_TURN_END = "<|im_end|>"

# A line's cue combines its marker, whether that matches the first line's style, the first line's marker type (role
# keyword, none, or another name), and whether the line follows a blank line or is inside a fenced code block.
CUE_SHAPE = (len(ROLES) + 2, 2, 3, 3)
_NUM_SIZE_BINS = 14
# Model tables: initial state, transitions, and per-state emissions for cue, line length and paragraph length.
TABLE_SHAPES = (
    (1, NUM_STATES),
    (NUM_STATES, NUM_STATES),
    (NUM_STATES, np.prod(CUE_SHAPE)),
    *[(NUM_STATES, _NUM_SIZE_BINS)] * 2,
)
_PLAIN, _AFTER_BLANK, _INERT = range(3)
_BY_ROLES, _UNMARKED, _BY_NAMES = range(3)
_RARE, _OCCASIONAL = 0.001, 0.2


@dataclass(frozen=True)
class PartContext:
    """Context for one part from the rest of its transcript. The defaults describe a single-part transcript."""

    # The marker on the transcript's first line, empty if there is none, or None if no text precedes the part.
    first_marker: str | None = None
    after_blank: bool = True
    goes_on: bool = False
    fences_before: int = 0
    fences_after: int = 0
    state_before: int | None = None
    last_state: int | None = None
    all_states_known: bool = True


SINGLE_PART_CONTEXT = PartContext()


def link_of(fields: dict | None) -> PartContext:
    return PartContext(**fields) if fields else SINGLE_PART_CONTEXT


def summarize_part(text: str | None) -> dict:
    """Return the summary used to build the context of the transcript's other parts. A blank part has no ``marker``."""
    lines = (text or "").split("\n")
    first_line = _split_lines(text, SINGLE_PART_CONTEXT)[:1]
    markers = [
        match[0] if match else "" for match in map(_MARKER_REGEX.match, first_line)
    ]
    fence_count = sum(line.count("```") % 2 for line in lines)
    return {
        "marker": markers[0] if markers else None,
        "ends_blank": not lines[-1].strip(),
        "fences": fence_count,
    }


def extract_observations(
    lines: Sequence[str], link: PartContext = SINGLE_PART_CONTEXT
) -> tuple[np.ndarray, list[int]]:
    """Return each line's observations (cue, line length bin, paragraph length bin) and its marker's end offset."""
    matches = [_MARKER_REGEX.match(line) for line in lines]
    markers, styles = zip(*map(_parse_marker, matches))
    first_match = (
        matches[0]
        if link.first_marker is None
        else _MARKER_REGEX.match(link.first_marker)
    )
    first_marker, first_style = _parse_marker(first_match)
    fence_counts = link.fences_before + np.cumsum(
        [line.count("```") % 2 for line in lines]
    )
    # An unclosed fence does not start a code block.
    is_closed = fence_counts <= (fence_counts[-1] + link.fences_after) // 2 * 2
    in_code_block = (
        np.append(link.fences_before, fence_counts[:-1]) % 2 == 1
    ) & is_closed
    is_blank = np.array([not line.strip() for line in lines])
    after_blank = np.append(link.after_blank, is_blank[:-1])
    line_types = np.where(
        in_code_block | is_blank, _INERT, np.where(after_blank, _AFTER_BLANK, _PLAIN)
    )
    first_marker_type = {_NO_MARKER: _UNMARKED, _OTHER_NAME: _BY_NAMES}.get(
        first_marker, _BY_ROLES
    )
    cues = np.ravel_multi_index(
        (
            markers,
            [style == first_style for style in styles],
            first_marker_type,
            line_types,
        ),
        CUE_SHAPE,
    )

    lengths = list(map(len, lines))
    starts_paragraph = (line_types == _AFTER_BLANK) | (line_types == _PLAIN) & (
        np.array(markers) != _NO_MARKER
    )
    paragraph_ids = np.cumsum(starts_paragraph)
    sizes = [lengths, np.bincount(paragraph_ids, lengths)[paragraph_ids]]
    size_bins = np.minimum(
        np.log2(np.add(sizes, 1)).astype(np.int64), _NUM_SIZE_BINS - 1
    )
    return np.column_stack([cues, *size_bins]), [
        match.end() if match else 0 for match in matches
    ]


def prior_counts() -> list[np.ndarray]:
    """Return the prior pseudocounts: a role keyword starts that role's turn, and users and assistants alternate."""
    initial, transitions, cues, *size_tables = (
        np.full(shape, _RARE) for shape in TABLE_SHAPES
    )
    initial[0, ::2] = 1, 3, 0.1
    initial[0, 1::2] = transitions[:, 1::2] = 0
    for role, next_role in enumerate((1, 2, 1)):
        transitions[2 * role : 2 * role + 2, ::2] = 0.05
        transitions[2 * role : 2 * role + 2, [2 * role + 1, 2 * next_role]] = 2, 1
        cues[2 * role : 2 * role + 2] = np.transpose(
            [_cue_prior_counts(role, *cue) for cue in np.ndindex(CUE_SHAPE)]
        )
    return [initial, transitions, cues, *(table + 1 for table in size_tables)]


def _cue_prior_counts(
    role: int, marker: int, same_style: int, first_marker_type: int, line_type: int
) -> tuple[float, float]:
    """Return a cue's prior counts for a line that starts a turn of ``role`` and for a line that continues one."""
    if line_type == _INERT:
        return _RARE**2, _OCCASIONAL
    if marker == _NO_MARKER:
        return (
            (1, _RARE)
            if first_marker_type == _UNMARKED and line_type == _AFTER_BLANK
            else (_RARE, 1)
        )
    if marker == _OTHER_NAME:
        return (
            (1, _RARE)
            if first_marker_type == _BY_NAMES and same_style
            else (_RARE, _OCCASIONAL)
        )
    if same_style or first_marker_type == _UNMARKED:
        return 1 if marker == role else _RARE, _RARE
    return _RARE, _OCCASIONAL


def last_state(turns: Sequence[dict] | None) -> int | None:
    """Return the state of an example's last line, or None if it has no turns or a role is not in ``ROLES``."""
    if not turns or any(not turn or turn["role"] not in ROLES for turn in turns):
        return None
    return 2 * ROLES.index(turns[-1]["role"]) + ("\n" in (turns[-1]["text"] or ""))


def accumulate_counts(
    turns: Sequence[dict] | None,
    tables: list[np.ndarray],
    link: PartContext = SINGLE_PART_CONTEXT,
) -> None:
    """Add the counts from labelled ``turns`` to ``tables`` in place, unless a role is not in ``ROLES``."""
    if last_state(turns) is None or not link.all_states_known:
        return
    lines, states = [], []
    for turn in turns:
        turn_lines = (turn["text"] or "").replace("\r\n", "\n").split("\n")
        lines += turn_lines
        states += [
            2 * ROLES.index(turn["role"]) + (i > 0) for i in range(len(turn_lines))
        ]
    initial, transitions, *emission_tables = tables
    (initial[0] if link.state_before is None else transitions[link.state_before])[
        states[0]
    ] += 1
    np.add.at(transitions, (np.array(states)[:-1], np.array(states)[1:]), 1)
    for table, observed in zip(emission_tables, extract_observations(lines, link)[0].T):
        np.add.at(table, (states, observed), 1)


def viterbi(
    initial: np.ndarray, transitions: np.ndarray, emissions: np.ndarray
) -> list[int]:
    """Return the most likely state sequence given log probabilities. ``emissions`` has one row per step.

    ``transitions`` is either a single matrix or one matrix per step, for the transition into that step.
    """
    transitions = np.broadcast_to(transitions, (*emissions.shape, len(initial)))
    scores = initial + emissions[0]
    backpointers = np.zeros(emissions.shape, np.int8)
    for step in range(1, len(emissions)):
        candidate_scores = scores[:, None] + transitions[step]
        backpointers[step], scores = (
            candidate_scores.argmax(axis=0),
            candidate_scores.max(axis=0) + emissions[step],
        )
    path = [int(scores.argmax())]
    for row in backpointers[:0:-1].tolist():
        path.append(row[path[-1]])
    return path[::-1]


def crossing(
    text: str | None, log_tables: Sequence[np.ndarray], link: PartContext
) -> np.ndarray | None:
    """Return a part's best path score for each (preceding state, last state) pair, or None if the part is blank."""
    lines = _split_lines(text, link)
    if not lines:
        return None
    initial, transitions, *emission_tables = log_tables
    emissions = _emission_log_probs(
        emission_tables, extract_observations(lines, link)[0]
    )
    scores = (
        initial.repeat(NUM_STATES, axis=0)
        if link.first_marker is None
        else _turn_start_transitions(transitions)
    ) + emissions[0]
    for emission in emissions[1:]:
        scores = (scores[:, :, None] + transitions).max(axis=1) + emission
    return scores.ravel()


def decode_last_states(part_scores: np.ndarray) -> list[int]:
    """Return the last state of each part on the best path through the whole transcript."""
    part_scores = part_scores.reshape(-1, NUM_STATES, NUM_STATES)
    return viterbi(
        part_scores[0, 0], part_scores, np.zeros((len(part_scores), NUM_STATES))
    )


def parse(
    text: str | None,
    log_tables: Sequence[np.ndarray],
    link: PartContext = SINGLE_PART_CONTEXT,
) -> list[dict]:
    """Parse a transcript, or one part of it, into turns, stripping markers and surrounding whitespace."""
    lines = _split_lines(text, link)
    if not lines:
        return []
    initial, transitions, *emission_tables = log_tables
    observations, marker_ends = extract_observations(lines, link)
    emissions = _emission_log_probs(emission_tables, observations)
    if link.last_state is not None:
        emissions[-1, np.arange(NUM_STATES) != link.last_state] = -np.inf
    start_log_probs = (
        initial[0]
        if link.state_before is None
        else _turn_start_transitions(transitions)[link.state_before]
    )
    states = viterbi(start_log_probs, transitions, emissions)
    turn_starts = [i for i, state in enumerate(states) if state % 2 == 0]
    return [
        {
            "role": ROLES[states[start] // 2],
            "text": "\n".join(lines[start:stop])[marker_ends[start] :]
            .strip()
            .removesuffix(_TURN_END)
            .rstrip(),
        }
        for start, stop in pairwise([*turn_starts, len(lines)])
    ]


def _split_lines(text: str | None, link: PartContext) -> list[str]:
    """Split a part into lines, stripping whitespace only at the ends of the transcript. A blank part has no lines."""
    if not text or text.isspace():
        return []
    text = text.lstrip() if link.first_marker is None else text
    return (text if link.goes_on else text.rstrip()).replace("\r\n", "\n").split("\n")


def _parse_marker(found: re.Match | None) -> tuple[int, int | None]:
    return (
        (
            _ROLE_BY_WORD.get(found[found.lastindex].lower(), _OTHER_NAME),
            found.lastindex,
        )
        if found
        else (_NO_MARKER, None)
    )


def _emission_log_probs(
    emission_tables: Sequence[np.ndarray], observations: np.ndarray
) -> np.ndarray:
    return sum(
        table.T[observed] for table, observed in zip(emission_tables, observations.T)
    )


def _turn_start_transitions(transitions: np.ndarray) -> np.ndarray:
    """Mask out transitions into continuation states, since a part's first line always starts a turn."""
    return np.where(np.arange(NUM_STATES) % 2 == 0, transitions, -np.inf)
