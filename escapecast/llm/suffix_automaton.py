"""Build the suffix automaton of a reference text (Blumer et al. 1985) and cross-parse other texts against it."""

from typing import NamedTuple

import numpy as np

PADDING = 0

# Parses of the same text from different states almost always synchronize within this many bytes.
_WARMUP_BYTES = 128


class SuffixAutomaton(NamedTuple):
    """Accepts exactly the substrings of a reference text of ``length`` bytes, with at most three transitions per byte."""

    length: int
    sources: np.ndarray
    symbols: np.ndarray
    targets: np.ndarray


def build_automaton(reference: bytes) -> SuffixAutomaton:
    """Build the automaton of a non-empty reference text in linear time. State 0 is the initial state."""
    transitions = [{}]
    suffix_links = [-1]
    max_lengths = [0]
    last = 0
    for symbol in reference:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        max_lengths.append(max_lengths[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        suffix_links[last] = next_state = transitions[state][symbol]
        if max_lengths[next_state] > max_lengths[state] + 1:
            transitions.append(dict(transitions[next_state]))
            suffix_links.append(suffix_links[next_state])
            max_lengths.append(max_lengths[state] + 1)
            suffix_links[next_state] = suffix_links[last] = clone = len(transitions) - 1
            while state >= 0 and transitions[state][symbol] == next_state:
                transitions[state][symbol] = clone
                state = suffix_links[state]
    edges = [
        (state, symbol, target)
        for state, outgoing in enumerate(transitions)
        for symbol, target in outgoing.items()
    ]
    return SuffixAutomaton(len(reference), *np.array(edges, np.int32).T)


def cross_parse(
    automaton: SuffixAutomaton,
    lanes: np.ndarray,
    is_continuation: np.ndarray | bool = False,
) -> tuple[np.ndarray, np.ndarray]:
    """Greedily split each column of bytes into the longest substrings of the reference, vectorized across columns.

    A column flagged by ``is_continuation`` starts in the previous column's final state. That state is predicted from
    a warm-up window, and mispredicted columns are reparsed, so the phrases match those of the unsplit text.
    Returns the number of new phrases per column, and how many of those are single bytes absent from the reference.
    ``PADDING`` bytes are not counted.
    """
    alphabet = np.unique(automaton.symbols)
    unknown_index = len(alphabet)
    padding_index = len(alphabet) + 1
    width = padding_index + 1
    byte_to_index = np.full(256, unknown_index, np.int32)
    byte_to_index[alphabet], byte_to_index[PADDING] = (
        np.arange(len(alphabet)),
        padding_index,
    )

    # Each transition table entry is twice the next state's row offset, plus 1 if a new phrase starts.
    # On a mismatch, the byte is consumed from the initial state instead.
    table = np.ones((automaton.targets.max() + 1, width), np.int32)
    from_root = automaton.sources == 0
    table[0, byte_to_index[automaton.symbols[from_root]]] += (
        2 * width * automaton.targets[from_root]
    )
    table[0, padding_index] = 0
    table[1:] = table[0]
    table[
        automaton.sources[~from_root], byte_to_index[automaton.symbols[~from_root]]
    ] = (2 * width * automaton.targets[~from_root])

    encoded_lanes = byte_to_index.take(lanes)
    warmup_states, _ = _parse_vectorized(
        table, encoded_lanes[-_WARMUP_BYTES:], np.zeros(lanes.shape[1], np.int32)
    )
    start_states = np.roll(warmup_states, 1) * is_continuation
    end_states, phrase_counts = _parse_vectorized(table, encoded_lanes, start_states)
    for lane in np.flatnonzero(
        start_states != np.roll(end_states, 1) * is_continuation
    ):
        while (
            lane < len(start_states)
            and is_continuation[lane]
            and start_states[lane] != end_states[lane - 1]
        ):
            start_states[lane] = end_states[lane - 1]
            end_states[lane], phrase_counts[lane] = _parse_scalar(
                table.ravel().data,
                encoded_lanes[:, lane].tolist(),
                int(start_states[lane]),
            )
            lane += 1
    return phrase_counts, (encoded_lanes == unknown_index).sum(axis=0)


def _parse_vectorized(
    table: np.ndarray, encoded_lanes: np.ndarray, states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    phrase_counts = np.zeros_like(states)
    for symbols in encoded_lanes:
        entries = table.take(states + symbols)
        states = entries >> 1
        phrase_counts += entries & 1
    return states, phrase_counts


def _parse_scalar(table: memoryview, symbols: list[int], state: int) -> tuple[int, int]:
    phrase_count = 0
    for symbol in symbols:
        state, starts_phrase = divmod(table[state + symbol], 2)
        phrase_count += starts_phrase
    return state, phrase_count
