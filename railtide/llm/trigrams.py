"""Find candidate texts for a regular expression using an inverted trigram index (after Cox, 2012).

A pattern implies a Boolean query over byte trigrams that every matching text satisfies. Both the index and the queries
are ASCII-lowercased, so one index serves patterns of either case.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import partial, reduce
from re import _parser as syntax
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from railtide.llm.arrays import to_utf8_buffers

# Character classes and exact string sets beyond these sizes are not selective enough to be worth enumerating.
_MAX_CHAR_CLASS_SIZE = 8
_MAX_EXACT_STRINGS = 64


class Query(NamedTuple):
    """An AND of its terms, or an OR if ``either`` is set. A term is a trigram or a nested query."""

    terms: tuple[bytes | Query, ...]
    either: bool = False

    def trigrams(self) -> set[bytes]:
        return set().union(
            *(
                {term} if isinstance(term, bytes) else term.trigrams()
                for term in self.terms
            )
        )


MATCH_ALL = Query(())


def build_trigram_query(pattern: str) -> Query:
    """Return the query implied by a pattern under ``re.ASCII``, or ``MATCH_ALL`` if no trigram is required."""
    return _as_query(_analyze_sequence(syntax.parse(pattern, re.ASCII)))


class TrigramIndex:
    """An inverted index from each requested trigram to the sorted indices of the texts that contain it."""

    def __init__(self, texts: pa.Array, trigrams: Iterable[bytes]) -> None:
        data, offsets = to_utf8_buffers(pc.ascii_lower(texts))
        data_u32 = data.astype(np.uint32)
        codes = (data_u32[:-2] << 16) | (data_u32[1:-1] << 8) | data_u32[2:]
        is_indexed = np.zeros(1 << 24, bool)
        is_indexed[[int.from_bytes(trigram) for trigram in trigrams]] = True
        positions = np.flatnonzero(is_indexed[codes])
        text_indices = np.searchsorted(offsets, positions, "right") - 1
        in_bounds = positions + 3 <= offsets[text_indices + 1]
        self._size = len(texts)
        self._postings = np.unique(
            (codes[positions].astype(np.int64) * self._size + text_indices)[in_bounds]
        )

    def candidates(self, query: bytes | Query) -> np.ndarray:
        """Return the indices of the texts that satisfy a query, by intersection and union of posting lists."""
        if isinstance(query, bytes):
            base = int.from_bytes(query) * self._size
            start, end = np.searchsorted(self._postings, [base, base + self._size])
            return self._postings[start:end] - base
        if not query.terms:
            return np.arange(self._size)
        combine = (
            np.union1d if query.either else partial(np.intersect1d, assume_unique=True)
        )
        return reduce(combine, sorted(map(self.candidates, query.terms), key=len))


# The result of analyzing a subpattern: the exact set of strings that it can match, or else a query.
_MatchInfo = set[bytes] | Query


def _analyze_sequence(nodes: Iterable[tuple]) -> _MatchInfo:
    """Expand consecutive nodes into exact strings where possible; each run that is cut off becomes a required query."""
    required, exact_strings = [], {b""}
    for info in (_analyze_node(*node) for node in nodes):
        if isinstance(info, Query):
            required += [_as_query(exact_strings), info]
            exact_strings = {b""}
        elif len(exact_strings) * len(info) > _MAX_EXACT_STRINGS:
            required.append(_as_query(exact_strings))
            exact_strings = info
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in info
            }
    return _all_of([*required, _as_query(exact_strings)]) if required else exact_strings


def _analyze_node(opcode: int, value) -> _MatchInfo:
    match opcode:
        case syntax.LITERAL:
            return {chr(value).encode(errors="surrogatepass").lower()}
        case syntax.RANGE if value[1] - value[0] < _MAX_CHAR_CLASS_SIZE:
            return _analyze_alternation(
                [
                    _analyze_node(syntax.LITERAL, code)
                    for code in range(value[0], value[1] + 1)
                ]
            )
        case syntax.IN:
            members = _analyze_alternation([_analyze_node(*member) for member in value])
            return (
                members
                if isinstance(members, set) and len(members) <= _MAX_CHAR_CLASS_SIZE
                else MATCH_ALL
            )
        case syntax.BRANCH:
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in value[1]]
            )
        case syntax.SUBPATTERN if not value[1] & re.UNICODE:
            return _analyze_sequence(value[3])
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_count, max_count, body = value
            if max_count == 1:
                return (
                    _analyze_sequence(body)
                    if min_count
                    else _analyze_alternation([_analyze_sequence(body), {b""}])
                )
            return _as_query(_analyze_sequence(list(body) * min(min_count, 3)))
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {b""}
    return MATCH_ALL


def _analyze_alternation(branches: list[_MatchInfo]) -> _MatchInfo:
    if all(isinstance(branch, set) for branch in branches):
        return set().union(*branches)
    return _any_of([_as_query(branch) for branch in branches])


def _as_query(info: _MatchInfo) -> Query:
    if isinstance(info, Query):
        return info
    return _any_of(
        [
            _all_of([text[i : i + 3] for i in range(len(text) - 2)])
            for text in sorted(info)
        ]
    )


def _all_of(terms: list[bytes | Query]) -> Query:
    return Query(tuple(dict.fromkeys(term for term in terms if term != MATCH_ALL)))


def _any_of(terms: list[Query]) -> Query:
    if MATCH_ALL in terms:
        return MATCH_ALL
    return terms[0] if len(terms) == 1 else Query(tuple(terms), either=True)
