"""Compile multiple regular expressions into one minimal deterministic finite automaton (DFA) over UTF-8 bytes.

Patterns may use literals, byte classes, groups, alternation, greedy quantifiers and ``(?i)``, which
case-folds ASCII letters. Anchors, lookarounds and backreferences are unsupported and raise an error.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import count
from re import _compiler, _parser

import numpy as np

# This byte never occurs in UTF-8 and no pattern matches it, so it is a safe delimiter between texts.
SEPARATOR = 0xFF

_LANE_BYTES = 256
_MAX_STATES = 1 << 16


@dataclass(frozen=True)
class Automaton:
    """A DFA with start state 0.

    ``transitions[state, byte]`` is the next state, and ``accepts[state, pattern]`` indicates a match.
    """

    transitions: np.ndarray
    accepts: np.ndarray

    def states_along(self, data: np.ndarray) -> np.ndarray:
        """Return the DFA state after each byte.

        The input is split into vectorized lanes, each run speculatively from the start state. Each lane
        is then rescanned from the previous lane's actual end state until the two runs converge.
        """
        table = self.transitions.ravel()
        padded = np.pad(data, (0, -len(data) % _LANE_BYTES))
        lanes = np.ascontiguousarray(padded.reshape(-1, _LANE_BYTES).T)
        lane_states = np.empty(lanes.shape, table.dtype)
        state = 0
        for step, column in enumerate(lanes):
            state = lane_states[step] = table.take(
                (state << 8) + column.astype(table.dtype)
            )
        states = memoryview(lane_states.T.ravel())
        table_view = memoryview(table)
        data_view = memoryview(padded)
        for lane_start in range(_LANE_BYTES, len(padded), _LANE_BYTES):
            for pos in range(lane_start, lane_start + _LANE_BYTES):
                state = table_view[(states[pos - 1] << 8) + data_view[pos]]
                if state == states[pos]:
                    break
                states[pos] = state
        return np.asarray(states)[: len(data)]

    def can_accept(self) -> np.ndarray:
        """Return, for each state and pattern, whether an accepting state is reachable in zero or more bytes."""
        live = self.accepts
        while ((next_live := live | live[self.transitions].any(axis=1)) != live).any():
            live = next_live
        return live


def compile_patterns(
    patterns: Sequence[str], search_backwards: bool = False
) -> Automaton:
    """Build a DFA that accepts a pattern when the bytes consumed so far match it.

    With ``search_backwards``, the DFA scans the text in reverse and accepts wherever a match starts.
    """
    nfa = _Nfa(search_backwards)
    start = nfa.node()
    if search_backwards:
        nfa.steps[start].append((frozenset(range(256)), start))
    accept_nodes = []
    for pattern in patterns:
        parsed = _parser.parse(pattern.encode())
        accept_nodes.append(
            nfa.sequence(parsed, nfa.node(after=[start]), parsed.state.flags)
        )
    return _minimise(_determinise(nfa, start, accept_nodes))


class _Nfa:
    """Builder for a nondeterministic finite automaton (NFA), using Thompson's construction (1968)."""

    def __init__(self, backwards: bool):
        self.steps: dict[int, list[tuple[frozenset[int], int]]] = defaultdict(list)
        self._skips: dict[int, list[int]] = defaultdict(list)
        self._numbers = count()
        self._backwards = backwards

    def node(self, after: Iterable[int] = ()) -> int:
        node_id = next(self._numbers)
        for predecessor in after:
            self._skips[predecessor].append(node_id)
        return node_id

    def closure(self, nodes: Iterable[int]) -> frozenset[int]:
        visited, stack = set(), list(nodes)
        while stack:
            if (node := stack.pop()) not in visited:
                visited.add(node)
                stack += self._skips[node]
        return frozenset(visited)

    def sequence(self, items: _parser.SubPattern, tail: int, flags: int) -> int:
        """Append the parsed ``items`` after the node ``tail`` and return the new tail node."""
        for opcode, operand in reversed(items) if self._backwards else items:
            match opcode.name, operand:
                case (("LITERAL" | "NOT_LITERAL" | "IN" | "ANY"), _):
                    atom = _compiler.compile(
                        _parser.SubPattern(_parser.State(), [(opcode, operand)]), flags
                    )
                    source, tail = tail, self.node()
                    self.steps[source].append(
                        (
                            frozenset(b"".join(atom.findall(bytes(range(SEPARATOR))))),
                            tail,
                        )
                    )
                case "SUBPATTERN", (_, add_flags, del_flags, body):
                    tail = self.sequence(body, tail, (flags | add_flags) & ~del_flags)
                case "BRANCH", (_, branches):
                    tail = self.node(
                        after=[
                            self.sequence(branch, tail, flags) for branch in branches
                        ]
                    )
                case "MAX_REPEAT", (min_count, max_count, body):
                    tail = self._repeat(body, min_count, max_count, tail, flags)
                case _:
                    raise re.error(f"An automaton can't express {opcode.name}.")
        return tail

    def _repeat(
        self,
        body: _parser.SubPattern,
        min_count: int,
        max_count: int,
        tail: int,
        flags: int,
    ) -> int:
        for _ in range(min_count):
            tail = self.sequence(body, tail, flags)
        exits = [self.node(after=[tail])]
        if max_count == _parser.MAXREPEAT:
            self._skips[self.sequence(body, exits[0], flags)].append(exits[0])
        else:
            for _ in range(max_count - min_count):
                exits.append(self.sequence(body, exits[-1], flags))
        return self.node(after=exits)


def _determinise(nfa: _Nfa, start: int, accept_nodes: Sequence[int]) -> Automaton:
    """Convert an NFA to a DFA by subset construction, computing transitions once per byte equivalence class."""
    byte_sets = {allowed for edges in nfa.steps.values() for allowed, _ in edges} | {
        frozenset()
    }
    membership = [[byte in allowed for allowed in byte_sets] for byte in range(256)]
    _, representatives, byte_to_class = np.unique(
        membership, axis=0, return_index=True, return_inverse=True
    )
    subsets = [nfa.closure([start])]
    state_ids, transitions = {subsets[0]: 0}, []
    for subset in subsets:
        edges = [edge for node in subset for edge in nfa.steps[node]]
        moves = [
            tuple(target for allowed, target in edges if byte in allowed)
            for byte in representatives.tolist()
        ]
        closures = {move: nfa.closure(move) for move in dict.fromkeys(moves)}
        for next_subset in closures.values():
            if state_ids.setdefault(next_subset, len(subsets)) == len(subsets):
                subsets.append(next_subset)
        if len(subsets) > _MAX_STATES:
            raise re.error(
                f"The patterns need over {_MAX_STATES} states; use fewer counted repeats."
            )
        transitions.append([state_ids[closures[move]] for move in moves])
    accepts = np.array(
        [[accept_node in subset for accept_node in accept_nodes] for subset in subsets],
        bool,
    )
    return Automaton(np.array(transitions, np.int32)[:, byte_to_class], accepts)


def _minimise(automaton: Automaton) -> Automaton:
    """Minimise a DFA by partition refinement on accepted patterns and transitions (Moore, 1956)."""

    def factorize_rows(rows: np.ndarray) -> np.ndarray:
        row_ids = {}
        return np.array(
            [row_ids.setdefault(row.tobytes(), len(row_ids)) for row in rows], np.int32
        )

    blocks = factorize_rows(automaton.accepts)
    while (
        refined := factorize_rows(
            np.column_stack([blocks, blocks[automaton.transitions]])
        )
    ).max() > blocks.max():
        blocks = refined
    _, representatives = np.unique(blocks, return_index=True)
    return Automaton(
        np.ascontiguousarray(blocks[automaton.transitions[representatives]]),
        automaton.accepts[representatives],
    )
