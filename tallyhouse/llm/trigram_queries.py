"""Derive the trigrams a text must contain for a regular expression to match anywhere in it.

See Cox, "Regular Expression Matching with a Trigram Index" (2012). The pattern is analyzed left to right, tracking the
possible two-character suffixes of the text matched so far. When those suffixes and the next character allow only a few
trigrams, one of them is required. Trigrams are lowercase ASCII, so queries are also valid for case-insensitive matches.
Unsupported syntax adds no constraint, which can cause false positives but never false negatives.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_
from re import _parser as syntax
from typing import TypeVar

T = TypeVar("T")

_MAX_CHAR_CLASS_SIZE = 8
_MAX_ALTERNATIVES = 16
_ANY_SUFFIX = frozenset([""])

# Patterns are executed in Java but parsed in Python, and the two dialects differ on nested character classes,
# \v and octal escapes, and the comment and Unicode case flags.
_DIALECT_SPECIFIC_SYNTAX = re.compile(
    r"\[\^?\]?(?:\\.|[^\]\\])*?(?:\[|&&|--|~~|\|\|)|\\[v0-9]|\(\?[a-zA-Z-]*[xuU]",
    re.DOTALL,
)


@dataclass(frozen=True)
class TrigramQuery:
    """An AND of `terms` (trigrams or subqueries), or an OR if `any_of` is set. An empty query matches every text."""

    terms: frozenset[str | TrigramQuery] = frozenset()
    any_of: bool = False

    @property
    def trigrams(self) -> frozenset[str]:
        return frozenset().union(
            *([term] if isinstance(term, str) else term.trigrams for term in self.terms)
        )

    def evaluate(self, get_postings: Callable[[str], T]) -> T:
        """Combine the trigrams' postings by intersection and union. Postings may be sets, bitmaps or booleans."""
        operands = (
            get_postings(term) if isinstance(term, str) else term.evaluate(get_postings)
            for term in self.terms
        )
        return reduce(or_ if self.any_of else and_, operands)


def required_trigrams(pattern: str) -> TrigramQuery:
    """Return a query satisfied by every text that matches `pattern`. It is empty if no trigram is required."""
    if _DIALECT_SPECIFIC_SYNTAX.search(pattern):
        return TrigramQuery()
    try:
        return _analyze_sequence(syntax.parse(pattern), _ANY_SUFFIX)[0]
    except re.error:
        return TrigramQuery()


def _analyze_sequence(
    nodes: Iterable[tuple], suffixes: frozenset[str]
) -> tuple[TrigramQuery, frozenset[str]]:
    """Return the query for a sequence of regex nodes preceded by one of `suffixes`, and the updated suffixes."""
    terms: set[str | TrigramQuery] = set()
    for opcode, argument in nodes:
        query, suffixes = _analyze_node(opcode, argument, suffixes)
        terms |= {query} if query.any_of else query.terms
    return TrigramQuery(frozenset(terms)), suffixes


def _analyze_node(
    opcode: int, argument: object, suffixes: frozenset[str]
) -> tuple[TrigramQuery, frozenset[str]]:
    if characters := _expand_char_class(opcode, argument):
        ngrams = frozenset(
            suffix + character for suffix in suffixes for character in characters
        )
        is_selective = len(ngrams) <= _MAX_ALTERNATIVES and all(
            len(ngram) == 3 for ngram in ngrams
        )
        query = (
            TrigramQuery(ngrams, any_of=len(ngrams) > 1)
            if is_selective
            else TrigramQuery()
        )
        return query, frozenset(ngram[-2:] for ngram in ngrams)
    if opcode is syntax.SUBPATTERN:
        return _analyze_sequence(argument[-1], suffixes)
    if opcode is syntax.BRANCH:
        branch_queries, branch_suffixes = zip(
            *(_analyze_sequence(branch, suffixes) for branch in argument[1])
        )
        is_selective = all(branch_query.terms for branch_query in branch_queries)
        return (
            TrigramQuery(frozenset(branch_queries), any_of=True)
            if is_selective
            else TrigramQuery()
        ), reduce(or_, branch_suffixes)
    if opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT):
        min_repeats, max_repeats, body = argument
        unrolled_repeats = min(min_repeats, 3)
        query, suffixes = _analyze_sequence([*body] * unrolled_repeats, suffixes)
        # A suffix is two characters long, so at most two more repetitions can affect it.
        for _ in range(min(max_repeats - unrolled_repeats, 2)):
            suffixes |= _analyze_sequence(body, suffixes)[1]
        return query, suffixes
    is_zero_width = opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT)
    return TrigramQuery(), suffixes if is_zero_width else _ANY_SUFFIX


def _expand_char_class(opcode: int, argument: object) -> set[str]:
    """Return the lowercased characters an ASCII literal or small ASCII class can match, or else an empty set."""
    code_points: list[int] = []
    for member_opcode, value in (
        argument if opcode is syntax.IN else [(opcode, argument)]
    ):
        if member_opcode not in (syntax.LITERAL, syntax.RANGE):
            return set()
        first, last = value if member_opcode is syntax.RANGE else (value, value)
        if not chr(last).isascii():
            return set()
        code_points += range(first, last + 1)
    characters = {chr(code_point).lower() for code_point in code_points}
    return characters if len(characters) <= _MAX_CHAR_CLASS_SIZE else set()
