"""Compile license templates into word-level automata.

A template is literal text with markup from the SPDX matching guidelines:

``<<beginOptional>> ... <<endOptional>>``
    A region that may be omitted as a whole. Regions may be nested.
``<<var>>``, ``<<var;words=20>>``
    A replaceable region matching zero or more arbitrary words, up to the given limit (default 8).
``<<var;match="licence|license">>``
    A replaceable region that must match one of the listed alternatives.

Case and all ASCII punctuation and whitespace are ignored; all other text must match exactly.
"""

import re
from collections import defaultdict
from collections.abc import Sequence

_MARKUP = re.compile(r"<<(.*?)>>", re.DOTALL)
_ANY_WORD = None
_MAX_VARIABLE_WORDS = 8
_SEPARATORS_TO_SPACE = bytes(
    code if code > 127 or chr(code).isalnum() else ord(" ") for code in range(256)
).lower()


def split_words(text: bytes) -> list[bytes]:
    """Tokenize into runs of digits, ASCII letters and non-ASCII characters, lowercasing A to Z."""
    return text.translate(_SEPARATORS_TO_SPACE).split()


class Automaton:
    """A nondeterministic finite automaton with one state per template word and start state 0."""

    def __init__(self, template: str):
        self._moves: list[dict[bytes | None, list[int]]] = [defaultdict(list)]
        self._fixed_words = [0]
        end_states, optional_stack = [0], []
        for idx, part in enumerate(_MARKUP.split(template)):
            if idx % 2 == 0:
                end_states = self._add_wording(end_states, part)
            elif part == "beginOptional":
                optional_stack.append(end_states)
            elif part == "endOptional" and optional_stack:
                end_states = sorted({*end_states, *optional_stack.pop()})
            elif part.split(";")[0] == "var":
                end_states = self._add_variable(end_states, part)
            else:
                raise ValueError(f"unexpected markup <<{part}>>")
        if optional_stack:
            raise ValueError("an optional region is not closed")
        self._accepting = frozenset(end_states)
        self.openings = self._openings()

    def match(self, words: Sequence[bytes], start: int) -> tuple[int, float] | None:
        """Return the exclusive end and template coverage of the best match at ``start``, if any."""
        best_match, active_states = None, {0: 0}
        for pos in range(start, len(words)):
            next_states: dict[int, int] = {}
            for state, num_literals in active_states.items():
                for label, gain in ((words[pos], 1), (_ANY_WORD, 0)):
                    for target in self._moves[state].get(label, ()):
                        next_states[target] = max(
                            next_states.get(target, 0), num_literals + gain
                        )
            for state in self._accepting.intersection(next_states):
                if best_match is None or next_states[state] > best_match[1]:
                    best_match = pos + 1, next_states[state]
            if not next_states:
                break
            active_states = next_states
        return best_match and (best_match[0], best_match[1] / max(self._fixed_words))

    def _add_word(self, end_states: list[int], word: bytes | None) -> list[int]:
        for state in end_states:
            self._moves[state][word].append(len(self._moves))
        self._moves.append(defaultdict(list))
        max_literals = max(self._fixed_words[state] for state in end_states)
        self._fixed_words.append(max_literals + (word is not _ANY_WORD))
        return [len(self._moves) - 1]

    def _add_wording(self, end_states: list[int], text: str) -> list[int]:
        for word in split_words(text.encode()):
            end_states = self._add_word(end_states, word)
        return end_states

    def _add_variable(self, end_states: list[int], markup: str) -> list[int]:
        if match_attr := re.search(r'match="(.*?)"', markup, re.DOTALL):
            alternatives = match_attr[1].split("|")
            return sorted(
                {
                    state
                    for text in alternatives
                    for state in self._add_wording(end_states, text)
                }
            )
        words_attr = re.search(r"words=(\d+)", markup)
        exit_states = list(end_states)
        for _ in range(int(words_attr[1]) if words_attr else _MAX_VARIABLE_WORDS):
            end_states = self._add_word(end_states, _ANY_WORD)
            exit_states += end_states
        return exit_states

    def _openings(self) -> set[tuple[bytes, bytes]]:
        """Return the word bigrams that can start a match."""
        start_edges = [
            (word, state) for word, states in self._moves[0].items() for state in states
        ]
        bigrams = {
            (word, next_word)
            for word, state in start_edges
            for next_word in self._moves[state]
        }
        too_short = self._accepting.intersection(
            [0, *(state for _, state in start_edges)]
        )
        if too_short or any(_ANY_WORD in bigram for bigram in bigrams):
            raise ValueError(
                "every match of a template must begin with two given words"
            )
        return bigrams
