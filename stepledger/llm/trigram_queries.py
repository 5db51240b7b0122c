"""Derive the trigrams that a text must contain to match a regular expression.

Queries apply to case-folded text: lowercase, with each non-ASCII character replaced by ``?``. See
Cox, "Regular expression matching with a trigram index" (2012).
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser as syntax

_MAX_EXACT_STRINGS = 32
_MAX_CHAR_CLASS_SIZE = 8
# Spark uses Java regexes, which interpret nested classes and these escapes differently from Python.
_JAVA_ONLY_SYNTAX = re.compile(r"&&|\[(?:\\.|[^\]\\])*\[|\\[v0]|\\u[dD]")


@dataclass(frozen=True)
class AllOf:
    parts: frozenset[Query]


@dataclass(frozen=True)
class AnyOf:
    parts: frozenset[Query]


Query = str | AllOf | AnyOf
#: Matches every text. Used for patterns with no required trigrams.
MATCH_ALL = AllOf(frozenset())

# The result of analyzing a subpattern: either the exact set of strings it can match, or a query.
_MatchInfo = set[str] | Query


def build_trigram_query(pattern: str) -> Query:
    """Return a query that all matching texts satisfy, or ``MATCH_ALL`` if none can be derived."""
    if _JAVA_ONLY_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        nodes = syntax.parse(pattern, re.ASCII)
    except (re.error, ValueError):
        return MATCH_ALL
    return _as_query(_analyze_sequence(nodes))


def trigrams_in(query: Query) -> set[str]:
    """Return all trigrams referenced by a query."""
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_in, query.parts))
    )


def _analyze_sequence(nodes: Iterable[tuple]) -> _MatchInfo:
    return _analyze_concatenation(
        info for node in nodes for info in _analyze_node(*node)
    )


def _analyze_concatenation(infos: Iterable[_MatchInfo]) -> _MatchInfo:
    exact_strings, required = {""}, []
    for info in infos:
        if not isinstance(info, set):
            required += [_as_query(exact_strings), info]
            exact_strings = {""}
        elif len(exact_strings) * len(info) > _MAX_EXACT_STRINGS:
            required.append(_as_query(exact_strings))
            exact_strings = info
        else:
            exact_strings = {left + right for left in exact_strings for right in info}
    return _all_of([*required, _as_query(exact_strings)]) if required else exact_strings


def _analyze_node(opcode: int, operand) -> list[_MatchInfo]:
    match opcode:
        case syntax.LITERAL:
            return [{_fold_code_point(operand)}]
        case syntax.IN:
            return [_analyze_character_class(operand)]
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return []
        case syntax.SUBPATTERN:
            return [_analyze_sequence(operand[-1])]
        case syntax.BRANCH:
            return [
                _analyze_alternation(
                    [_analyze_sequence(branch) for branch in operand[-1]]
                )
            ]
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_count, max_count, body = operand
            if (min_count, max_count) == (0, 1):
                return [_analyze_alternation([_analyze_sequence(body), {""}])]
            required = [_analyze_sequence(body)] * min(min_count, 3)
            return (
                required
                if max_count == len(required)
                else [*required, MATCH_ALL, *required]
            )
    return [MATCH_ALL]


def _analyze_character_class(members: list[tuple]) -> _MatchInfo:
    characters = set()
    for opcode, operand in members:
        if opcode not in (syntax.LITERAL, syntax.RANGE):
            return MATCH_ALL
        low, high = operand if opcode == syntax.RANGE else (operand, operand)
        characters.update(
            map(_fold_code_point, range(min(low, 128), min(high, 128) + 1))
        )
    return characters if len(characters) <= _MAX_CHAR_CLASS_SIZE else MATCH_ALL


def _analyze_alternation(branches: list[_MatchInfo]) -> _MatchInfo:
    if all(isinstance(branch, set) for branch in branches):
        return set().union(*branches)
    return _any_of(map(_as_query, branches))


def _as_query(known: _MatchInfo) -> Query:
    if not isinstance(known, set):
        return known
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in known
    )


def _all_of(queries: Iterable[Query]) -> Query:
    parts = frozenset(queries) - {MATCH_ALL}
    return next(iter(parts)) if len(parts) == 1 else AllOf(parts)


def _any_of(queries: Iterable[Query]) -> Query:
    parts = frozenset(queries)
    if MATCH_ALL in parts:
        return MATCH_ALL
    return next(iter(parts)) if len(parts) == 1 else AnyOf(parts)


def _fold_code_point(code_point: int) -> str:
    return chr(code_point).lower() if code_point < 128 else "?"
