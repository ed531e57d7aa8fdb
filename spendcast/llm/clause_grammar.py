"""Weighted finite-state grammar for scoring abusive clauses.

A lexicon maps a clause's tokens to symbols, which are fed to a composition of five transducers.
The first two mark one insult or threat as abuse, and the other three weight it by whether it has a
target, is negated or is reported speech. Weights multiply along a path, and a clause's score is
the sum over its accepting paths, one per insult or threat.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import reduce

INSULT = "insult"
VIOLENCE = "violence"
INTENT = "intent"
TARGET = "target"
NEGATOR = "negator"
REPORT = "report"
QUOTE = "quote"
OTHER = "other"
ABUSE = "abuse"
# A lexicon entry with this suffix is a stem and matches words by prefix.
STEM_WILDCARD = "*"

# English cue words, keyed by grammar symbol.
CUE_WORDS = {
    VIOLENCE: "kill murder stab shoot strangle choke punch slap hurt torture lynch destroy",
    INTENT: "will i'll we'll shall gonna going should wanna",
    TARGET: "you you're your yours yourself u he he's him she she's her they they're them",
    NEGATOR: "not never no nobody nor isn't aren't wasn't weren't ain't don't won't wouldn't",
    REPORT: "said says wrote writes claimed claims called told shouted yelled quoted alleged",
    QUOTE: '" “ ” „ « »',
}
# Seed lexicon of common English insults, used until more are learned from labelled documents.
COMMON_INSULTS = (
    """asshole bastard bitch cretin dimwit dumb dumbass idiot idiots imbecile jerk
loser losers moron morons scumbag stupid""".split()
)

UNAIMED = 0.5
WITHOUT_INTENT = 0.5
NEGATED = 0.05
REPORTED = 0.15
THREAT_WEIGHT = 2.0
# Number of tokens for which a cue word stays in scope.
CONTEXT_WINDOW = 4

WORD_PATTERN = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
_TOKEN_PATTERN = re.compile(rf'{WORD_PATTERN.pattern}|["“”„«»]')
# A clause ends at terminal punctuation, a newline or "but"; short quotations are never split.
_CLAUSE_PATTERN = re.compile(r'(?:["“„«][^"“”»\n]{0,400}["“”»]|(?!\bbut\b)[^.!?;\n])++')

Arc = tuple[Hashable, str, float]


@dataclass(frozen=True)
class Transducer:
    """Weighted finite-state transducer.

    ``arcs(state, symbol)`` yields ``(next_state, output, weight)`` tuples, and ``final(state)``
    returns a state's final weight.
    """

    start: Hashable
    arcs: Callable[[Hashable, str], Iterable[Arc]]
    final: Callable[[Hashable], float] = lambda state: 1.0

    def compose(self, other: "Transducer") -> "Transducer":
        """Return the composition that feeds this transducer's output into ``other``."""

        def composed_arcs(state: tuple, symbol: str) -> Iterator[Arc]:
            for left_state, intermediate_symbol, left_weight in self.arcs(
                state[0], symbol
            ):
                for right_state, output, right_weight in other.arcs(
                    state[1], intermediate_symbol
                ):
                    yield (left_state, right_state), output, left_weight * right_weight

        def composed_final(state: tuple) -> float:
            return self.final(state[0]) * other.final(state[1])

        return Transducer((self.start, other.start), composed_arcs, composed_final)


def _insult_arcs(marked: bool, symbol: str) -> Iterator[Arc]:
    """Mark at most one insult as abuse."""
    yield marked, symbol, 1.0
    if symbol == INSULT and not marked:
        yield True, ABUSE, 1.0


def _threat_arcs(state: tuple[int, bool], symbol: str) -> Iterator[Arc]:
    """Mark a violent verb as abuse if a target follows, with a higher weight after an intent cue."""
    intent_window, expects_target = state
    if expects_target and symbol != TARGET:
        return
    yield (_advance_window(intent_window, symbol == INTENT), False), symbol, 1.0
    if symbol == VIOLENCE:
        yield (0, True), ABUSE, (
            THREAT_WEIGHT if intent_window else THREAT_WEIGHT * WITHOUT_INTENT
        )


def _target_arcs(state: tuple[bool, int], symbol: str) -> Iterator[Arc]:
    """Accept exactly one abuse symbol, at full weight only if a target is within the window."""
    matched, reach = state
    if symbol == ABUSE:
        if not matched:
            yield (
                ((True, 0), symbol, 1.0)
                if reach
                else ((True, CONTEXT_WINDOW), symbol, UNAIMED)
            )
    elif matched and reach and symbol == TARGET:
        yield (True, 0), symbol, 1 / UNAIMED
    else:
        yield (
            matched,
            _advance_window(reach, symbol == TARGET and not matched),
        ), symbol, 1.0


def _negation_arcs(reach: int, symbol: str) -> Iterator[Arc]:
    """Down-weight abuse within the context window after a negator."""
    weight = NEGATED if reach and symbol == ABUSE else 1.0
    yield _advance_window(reach, symbol == NEGATOR), symbol, weight


def _reported_speech_arcs(state: tuple[bool, bool], symbol: str) -> Iterator[Arc]:
    """Down-weight abuse after a reporting verb or inside quotation marks."""
    is_reported, in_quotes = state
    weight = REPORTED if symbol == ABUSE and (is_reported or in_quotes) else 1.0
    yield (
        is_reported or symbol == REPORT,
        in_quotes != (symbol == QUOTE),
    ), symbol, weight


def _advance_window(reach: int, reset: bool) -> int:
    return CONTEXT_WINDOW if reset else max(reach - 1, 0)


def build_abuse_grammar() -> Transducer:
    """Compose the insult, threat, target, negation and reported speech transducers, in order."""
    cascade = [
        Transducer(False, _insult_arcs),
        Transducer((0, False), _threat_arcs, lambda state: float(not state[1])),
        Transducer((False, 0), _target_arcs, lambda state: float(state[0])),
        Transducer(0, _negation_arcs),
        Transducer((False, False), _reported_speech_arcs),
    ]
    return reduce(Transducer.compose, cascade)


class ClauseScorer:
    """Scores clauses using the abuse grammar and a lexicon of weighted insult words or stems."""

    def __init__(self, insult_weights: Mapping[str, float]) -> None:
        self._grammar = build_abuse_grammar()
        self._arcs: dict[tuple, list[Arc]] = {}
        self._stems = {
            term[:-1]: w
            for term, w in insult_weights.items()
            if term.endswith(STEM_WILDCARD)
        }
        self._longest_first = tuple(sorted(self._stems, key=len, reverse=True))
        self._roots = [stem for stem in self._stems if stem[:-1] not in self._stems]
        self._words = {
            term: (INSULT, w)
            for term, w in insult_weights.items()
            if not term.endswith(STEM_WILDCARD)
        }
        for symbol, words in CUE_WORDS.items():
            self._words |= dict.fromkeys(words.split(), (symbol, 1.0))
        self._triggers = {
            word
            for word, entry in self._words.items()
            if entry[0] in (INSULT, VIOLENCE)
        }

    def read(self, text: str) -> tuple[int, list[float]]:
        """Return the word count of ``text`` and the score of each matching clause."""
        text = normalize_text(text)
        words = WORD_PATTERN.findall(text)
        if not self._could_match(text, words):
            return len(words), []
        scores = []
        for clause in _CLAUSE_PATTERN.findall(text):
            tokens = _TOKEN_PATTERN.findall(clause)
            if self._could_match(clause, tokens) and (score := self._score(tokens)):
                scores.append(score)
        return len(words), scores

    def _could_match(self, text: str, words: list[str]) -> bool:
        return not self._triggers.isdisjoint(words) or any(
            stem in text for stem in self._roots
        )

    def _look_up(self, token: str) -> tuple[str, float]:
        if token in self._words or not token.startswith(self._longest_first):
            return self._words.get(token, (OTHER, 1.0))
        return INSULT, self._stems[next(filter(token.startswith, self._longest_first))]

    def _score(self, tokens: list[str]) -> float:
        """Sum the weights of all accepting paths using the forward algorithm."""
        state_weights = {self._grammar.start: 1.0}
        for symbol, term_weight in map(self._look_up, tokens):
            next_weights = defaultdict(float)
            for state, weight in state_weights.items():
                if (state, symbol) not in self._arcs:
                    self._arcs[state, symbol] = list(self._grammar.arcs(state, symbol))
                for next_state, output, arc_weight in self._arcs[state, symbol]:
                    next_weights[next_state] += (
                        weight * arc_weight * (term_weight if output == ABUSE else 1)
                    )
            state_weights = next_weights
        return sum(
            weight * self._grammar.final(state)
            for state, weight in state_weights.items()
        )


def normalize_text(text: str) -> str:
    """Lowercase the text and replace curly apostrophes with straight ones."""
    return text.lower().replace("’", "'")
