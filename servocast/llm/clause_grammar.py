"""A weighted finite-state grammar for scoring abusive clauses.

Six small transducers read a text's word classes. Each emits a symbol for the next transducer and a weight
factor. They are composed into a single transition table, where an arc's weight is the product of its factors
and a clause's weight is the sum of the weights of its arcs that emit a match.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator
from enum import IntEnum, auto
from functools import reduce
from typing import NamedTuple

SCOPE_WORDS = 4
REPORTED = 0.2
NEGATED = 0.1
AIMED = 2.0
PILED_UP = 1.5
THREAT, ANNOUNCED_THREAT = 1.0, 3.0


class Symbol(IntEnum):
    """Token classes for words and punctuation."""

    WORD = 0
    INSULT = auto()
    VIOLENCE = auto()
    KILLING = auto()
    DYING = auto()
    INTENT = auto()
    WISH = auto()
    TARGET = auto()
    OBJECT = auto()
    SELF = auto()
    SPEAKER = auto()
    FILLER = auto()
    NEGATOR = auto()
    REPORTER = auto()
    QUOTE = auto()
    PAUSE = auto()
    CLAUSE_END = auto()
    LINE_END = auto()
    MATCH = auto()


_END_SYMBOLS = (Symbol.CLAUSE_END, Symbol.LINE_END)
_VIOLENCE_SYMBOLS = (Symbol.VIOLENCE, Symbol.KILLING)
_PERSON_SYMBOLS = (Symbol.TARGET, Symbol.OBJECT)
# A clause can only match if it contains an insult or a word from one of these classes.
CUE_CLASSES = (*_VIOLENCE_SYMBOLS, Symbol.WISH)
QUOTES = '"“”„«»'

# Closed word classes in English, German, French and Spanish. An object may precede its verb.
FUNCTION_WORDS = {
    Symbol.VIOLENCE: "stab shoot strangle hurt punch rape",
    Symbol.KILLING: "kill murder lynch töten umbringen tuer matar",
    Symbol.DYING: "die rot choke",
    Symbol.INTENT: "will i'll we'll gonna going shall werde werden vais allons voy vamos",
    Symbol.WISH: "hope wish should deserve deserves",
    Symbol.TARGET: "you you're your u him her them they they're she he du ihr toi tu tú eres",
    Symbol.OBJECT: "dich euch te vous os",
    Symbol.SELF: "yourself yourselves",
    Symbol.SPEAKER: "i we ich wir j'ai yo",
    Symbol.FILLER: "all both every one of to a alle tous todos",
    Symbol.NEGATOR: (
        "not no never nobody isn't aren't wasn't don't doesn't won't wouldn't nicht kein keine nie pas jamais nunca"
    ),
    Symbol.REPORTER: (
        "said says wrote writes called calls calling claimed shouted sagte schrieb nannte dit écrit dijo llamó"
    ),
    Symbol.QUOTE: " ".join(QUOTES),
    Symbol.PAUSE: ", : but just only aber nur mais seulement pero solo",
    Symbol.CLAUSE_END: ". ! ? ;",
}

Arc = tuple[Hashable, Symbol, float]


class Transducer(NamedTuple):
    """A deterministic weighted transducer: ``step`` maps (state, symbol) to (next state, output symbol, factor)."""

    start: Hashable
    step: Callable[[Hashable, Symbol], Arc]

    def then(self, other: Transducer) -> Transducer:
        """Compose with ``other``, which takes this transducer's output as its input."""

        def step(states: tuple, symbol: Symbol) -> Arc:
            next_state, intermediate_symbol, factor = self.step(states[0], symbol)
            other_next_state, output_symbol, other_factor = other.step(
                states[1], intermediate_symbol
            )
            return (next_state, other_next_state), output_symbol, factor * other_factor

        return Transducer((self.start, other.start), step)


def _step_reported_speech(state: tuple[bool, bool, bool], symbol: Symbol) -> Arc:
    """Down-weight quoted text, and the rest of a clause after a reporting verb that is not in the first person."""
    quoted, reported, after_speaker = state
    factor = REPORTED if quoted or reported else 1.0
    quoted = symbol != Symbol.LINE_END and quoted != (symbol == Symbol.QUOTE)
    reported = symbol not in _END_SYMBOLS and (
        reported or symbol == Symbol.REPORTER and not after_speaker
    )
    return (quoted, reported, symbol == Symbol.SPEAKER), symbol, factor


def _step_negation(scope: int, symbol: Symbol) -> Arc:
    """Down-weight up to ``SCOPE_WORDS`` words after a negator, stopping at the next pause or clause end."""
    next_scope = (
        SCOPE_WORDS
        if symbol == Symbol.NEGATOR
        else 0 if symbol in (Symbol.PAUSE, *_END_SYMBOLS) else max(scope - 1, 0)
    )
    return next_scope, symbol, NEGATED if scope else 1.0


def _step_target(scope: int, symbol: Symbol) -> Arc:
    """Up-weight an insult that closely follows a reference to the person it targets."""
    next_scope = (
        SCOPE_WORDS
        if symbol in (*_PERSON_SYMBOLS, Symbol.SELF)
        else 0 if symbol in _END_SYMBOLS else max(scope - 1, 0)
    )
    return next_scope, symbol, AIMED if scope and symbol == Symbol.INSULT else 1.0


def _step_threat(state: tuple[int, Symbol | None], symbol: Symbol) -> Arc:
    """Match a violent verb whose object is a person, with a higher weight after an intent word.

    ``pending`` is the verb or object that has not been paired yet.
    """
    intent_scope, pending = state
    if (
        pending in _VIOLENCE_SYMBOLS
        and symbol in _PERSON_SYMBOLS
        or pending == Symbol.OBJECT
        and symbol in _VIOLENCE_SYMBOLS
    ):
        return (0, None), Symbol.MATCH, ANNOUNCED_THREAT if intent_scope else THREAT
    if pending == Symbol.KILLING and symbol == Symbol.SELF:
        return (0, None), Symbol.MATCH, ANNOUNCED_THREAT
    if symbol == Symbol.FILLER:
        return state, symbol, 1.0
    if symbol in (Symbol.INTENT, Symbol.WISH):
        return (SCOPE_WORDS, pending if pending == Symbol.OBJECT else None), symbol, 1.0
    next_scope = 0 if symbol in _END_SYMBOLS else max(intent_scope - 1, 0)
    return (
        (next_scope, symbol if symbol in (*_VIOLENCE_SYMBOLS, Symbol.OBJECT) else None),
        symbol,
        1.0,
    )


def _step_death_wish(state: tuple[bool, bool], symbol: Symbol) -> Arc:
    """Match a verb of dying that directly follows a wish word and a target, in either order."""
    has_wish, has_target = state
    if has_wish and has_target and symbol == Symbol.DYING:
        return (False, False), Symbol.MATCH, ANNOUNCED_THREAT
    if symbol not in (Symbol.WISH, Symbol.TARGET, Symbol.FILLER):
        return (False, False), symbol, 1.0
    return (
        (has_wish or symbol == Symbol.WISH, has_target or symbol == Symbol.TARGET),
        symbol,
        1.0,
    )


def _step_insult(after_insult: bool, symbol: Symbol) -> Arc:
    """Match an insult, with a higher weight if it directly follows another."""
    if symbol == Symbol.INSULT:
        return True, Symbol.MATCH, PILED_UP if after_insult else 1.0
    return False, symbol, 1.0


CASCADE = (
    Transducer((False, False, False), _step_reported_speech),
    Transducer(0, _step_negation),
    Transducer(0, _step_target),
    Transducer((0, None), _step_threat),
    Transducer((False, False), _step_death_wish),
    Transducer(False, _step_insult),
)


class Grammar(NamedTuple):
    """The transition table of a composed cascade: ``arcs[state][symbol]`` is (next state, match weight)."""

    arcs: list[list[tuple[int, float]]]

    @classmethod
    def compose(cls, cascade: Iterable[Transducer] = CASCADE) -> Grammar:
        """Compose the transducers and number the reachable states, with the start state as 0."""
        composed = reduce(Transducer.then, cascade)
        states = [composed.start]
        state_ids = {composed.start: 0}
        arcs = []
        for state in states:
            arcs.append([])
            for symbol in Symbol:
                next_state, output_symbol, weight = composed.step(state, symbol)
                if state_ids.setdefault(next_state, len(states)) == len(states):
                    states.append(next_state)
                arcs[-1].append(
                    (
                        state_ids[next_state],
                        weight if output_symbol == Symbol.MATCH else 0.0,
                    )
                )
        return cls(arcs)

    def clause_weights(self, tokens: Iterable[tuple[Symbol, float]]) -> Iterator[float]:
        """Yield the weight of each clause that has a match, given each token's class and lexicon weight."""
        arcs, state, total = self.arcs, 0, 0.0
        for symbol, lexicon_weight in tokens:
            state, weight = arcs[state][symbol]
            total += weight * lexicon_weight
            if total and symbol in _END_SYMBOLS:
                yield total
                total = 0.0
        if total:
            yield total
