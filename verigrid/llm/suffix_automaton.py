"""An array-backed generalised suffix automaton (Blumer et al. 1985) for matching token streams."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np

from verigrid.llm import arrays

# Long streams are split into lanes of this many tokens, which are processed in lockstep to vectorise matching.
_LANE_LENGTH = 64


class SuffixAutomaton(NamedTuple):
    """State 0 is the empty string. `edges` holds sorted `state << 32 | token` keys, aligned with `targets`."""

    edges: np.ndarray
    targets: np.ndarray
    links: np.ndarray
    longest: np.ndarray


def build_automaton(sequences: Iterable[Sequence[int]]) -> SuffixAutomaton:
    """Build an automaton that recognises every substring of the given sequences. Tokens must be non-negative."""
    transitions: list[dict[int, int]] = [{}]
    links, max_lengths = [-1], [0]

    def add_state(outgoing: dict[int, int], link: int, length: int) -> int:
        transitions.append(outgoing)
        links.append(link)
        max_lengths.append(length)
        return len(transitions) - 1

    def get_or_clone_target(state: int, token: int) -> int:
        """Return the state whose longest string is that of `state` plus `token`, cloning the target if needed."""
        target = transitions[state][token]
        if max_lengths[target] == max_lengths[state] + 1:
            return target
        links[target] = clone = add_state(
            dict(transitions[target]), links[target], max_lengths[state] + 1
        )
        while state >= 0 and transitions[state].get(token) == target:
            transitions[state][token] = clone
            state = links[state]
        return clone

    for sequence in sequences:
        last = 0
        for token in sequence:
            if token in transitions[last]:
                last = get_or_clone_target(last, token)
                continue
            state, last = last, add_state({}, 0, max_lengths[last] + 1)
            while state >= 0 and token not in transitions[state]:
                transitions[state][token] = last
                state = links[state]
            if state >= 0:
                links[last] = get_or_clone_target(state, token)

    edges = np.fromiter(
        (
            state << 32 | token
            for state, outgoing in enumerate(transitions)
            for token in outgoing
        ),
        np.int64,
    )
    targets = np.fromiter(
        (target for outgoing in transitions for target in outgoing.values()), np.int32
    )
    order = np.argsort(edges)
    return SuffixAutomaton(
        edges[order],
        targets[order],
        np.array(links, np.int32).clip(0),
        np.array(max_lengths, np.int32),
    )


def find_longest_matches(
    automaton: SuffixAutomaton, tokens: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the length and state of the longest match ending at each token of the given streams.

    Every token must occur in the automaton. A lane continues into the next one while its match begins
    before that lane's start, overwriting that lane's results so that lengths are exact. Lanes that are
    fully overtaken are deactivated, so a long match is traversed only once.
    """
    n_lanes = -(-np.diff(offsets) // _LANE_LENGTH)
    pos = (
        np.repeat(offsets[:-1], n_lanes)
        + arrays.ranges(np.zeros_like(n_lanes), n_lanes) * _LANE_LENGTH
    )
    next_lane, end = pos + _LANE_LENGTH, np.repeat(offsets[1:], n_lanes)
    state, length = np.zeros_like(pos), np.zeros_like(pos)
    lengths = np.zeros(len(tokens), np.int64)
    states = np.zeros(len(tokens), np.int64)
    while len(pos):
        pending = np.arange(len(pos))
        while len(pending):
            edge_keys = state[pending] << 32 | tokens[pos[pending]]
            edge_indices = np.searchsorted(automaton.edges, edge_keys).clip(
                max=len(automaton.edges) - 1
            )
            has_edge = automaton.edges[edge_indices] == edge_keys
            matched = pending[has_edge]
            pending = pending[~has_edge]
            state[matched] = automaton.targets[edge_indices[has_edge]]
            length[matched] += 1
            state[pending] = automaton.links[state[pending]]
            length[pending] = automaton.longest[state[pending]]
        lengths[pos], states[pos] = length, state
        pos += 1
        is_leading = np.append(True, pos[:-1] < next_lane[1:])
        next_lane[is_leading] = next_lane[np.roll(is_leading, -1)]
        is_active = is_leading & (pos < end) & (pos - length < next_lane)
        pos, next_lane, end, state, length = (
            values[is_active] for values in (pos, next_lane, end, state, length)
        )
    return lengths, states


def suffix_states(automaton: SuffixAutomaton, length: int) -> np.ndarray:
    """Map each state with a string of at least `length` tokens to the state of its last `length` tokens."""
    states = np.arange(len(automaton.links), dtype=np.int32)
    ancestors = np.where(
        automaton.longest[automaton.links] >= length, automaton.links, states
    )
    while not np.array_equal(next_ancestors := ancestors[ancestors], ancestors):
        ancestors = next_ancestors
    return ancestors
