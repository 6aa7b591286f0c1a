"""Recognise licences by their sentences (after German et al., 2010), in DataFrame functions only and with no shuffle.

A text is cut into sentences, each is normalised and mapped to the identifiers of the known licence sentences in it,
and the sequence of these identifiers is matched against ordered rules.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    col,
    concat,
    flatten,
    left,
    lit,
    lower,
    position,
    regexp_instr,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    trim,
    when,
)

from railtide.llm.frames import select_document_columns, text_or_empty
from railtide.llm.license_rules import (
    CATEGORIES,
    CONTEXT_PATTERNS,
    PREFILTER_KEYWORDS,
    RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)

# Notices are wrapped and commented out, so a line break ends a sentence only before a line without words.
_SENTENCE_END = r"[.!?](?<!\bv\.)\s|\n[^\p{L}\p{N}\n]*+\n"
_SEPARATOR = "[^a-z0-9]+"
_VERSION_PLUS = r"((?:gpl|gfdl)[^a-z0-9]*v?[0-9][0-9.]*)\+"


def scan_licenses(
    docs: DataFrame,
    sentences: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
    cues: Sequence[str] | None = None,
    carry: bool = False,
) -> DataFrame:
    """One row per input row: ``doc_id``, ``licenses``, ``category``, ``evidence`` and ``unknown_sentences``.

    ``licenses`` names each licence once, in the order of the rules, and ``category`` is the most restrictive of
    theirs. It is ``unknown`` if there are only licence sentences that no rule explains, and otherwise ``none``.
    ``evidence`` lists the ``sentence`` number (from 0) and ``id`` of every known sentence; other prose between them
    does not break a sequence. ``unknown_sentences`` numbers those that speak of a licence but match no pattern.

    ``cues`` only save time, so every sentence that a pattern matches must hold one. The built-in ``sentences`` have
    their own; with other patterns and no cues, every sentence is looked at.

    Texts of any length are read whole, and null or empty ones have the category ``none``. Null ids and repeated rows
    are scanned like any other. Other columns are ignored, and no rows give no rows.
    """
    if cues is None:
        cues = PREFILTER_KEYWORDS if sentences is SENTENCE_PATTERNS else ()

    def has_cue(text: Column) -> Column:
        return (
            reduce(or_, (_contains_keyword(text, cue) for cue in cues))
            if cues
            else lit(True)
        )

    def identified(sentence: Column) -> Column:
        return sentence.withField("ids", _match_sentence_ids(sentence.text, sentences))

    def evidence_of(sentence: Column) -> Column:
        return transform(
            sentence.ids,
            lambda known: struct(sentence.number.alias("sentence"), known.alias("id")),
        )

    parts = when(has_cue(col("text")), split("text", _SENTENCE_END)).otherwise(array())
    numbered = transform(
        parts, lambda text, number: struct(number.alias("number"), text.alias("text"))
    )
    legal = F.filter(numbered, lambda sentence: has_cue(sentence.text))
    normalised = transform(
        legal,
        lambda sentence: sentence.withField("text", _normalise_sentence(sentence.text)),
    )
    unknown = F.filter(
        "legal",
        lambda sentence: (size(sentence.ids) == 0) & sentence.text.contains("license"),
    )

    severity = array_max("matched.severity")
    unexplained = (size("evidence") > 0) | (size("unknown_sentences") > 0)
    category = when(severity.isNotNull(), lit(list(CATEGORIES))[severity]).when(
        unexplained, "unknown"
    )
    return (
        select_document_columns(docs, lower(text_or_empty()).alias("text"), carry=carry)
        .withColumn("legal", transform(normalised, identified))
        .withColumns(
            {
                "evidence": flatten(transform("legal", evidence_of)),
                "unknown_sentences": unknown.number,
            }
        )
        .withColumn("matched", _match_rules(col("evidence.id"), rules))
        .select(
            "doc_id",
            array_distinct("matched.license").alias("licenses"),
            category.otherwise("none").alias("category"),
            "evidence",
            "unknown_sentences",
            *(["doc"] if carry else []),
        )
    )


def _contains_keyword(text: Column, cue: str) -> Column:
    """Whether a text has the words of a cue in a row, however they are spaced or punctuated."""
    words = cue.split()
    if len(words) < 2:
        return text.contains(cue)
    return text.contains(words[0]) & text.rlike(_SEPARATOR.join(map(re.escape, words)))


def _normalise_sentence(sentence: Column) -> Column:
    spelled = replace(
        replace(sentence, lit("licence"), lit("license")), lit("©"), lit(" copyright ")
    )
    return trim(
        regexp_replace(
            regexp_replace(spelled, _VERSION_PLUS, "$1 or later "), _SEPARATOR, " "
        )
    )


def _match_sentence_ids(sentence: Column, patterns: Mapping[str, str]) -> Column:
    """The identifiers of the known sentences that a normalised one holds, in the order in which they start."""
    by_context = defaultdict(list)
    for name, pattern in patterns.items():
        start = regexp_instr(sentence, lit(rf"\b(?:{pattern})\b"))
        by_context[CONTEXT_PATTERNS.get(name, "")].append(
            struct(start.alias("place"), lit(name).alias("id"))
        )
    tried = (
        when(sentence.rlike(context), array(*places))
        for context, places in by_context.items()
    )
    return sort_array(
        F.filter(flatten(array_compact(array(*tried))), lambda known: known.place > 0)
    ).id


def _match_rules(ids: Column, rules: Sequence[LicenseRule]) -> Column:
    """The rules that hold for a sequence of identifiers. Each uses up its sentences before the next is tried."""
    table = array(
        *(
            struct(
                lit(rule.name).alias("license"),
                lit(CATEGORIES.index(rule.category)).alias("severity"),
                lit(f"<{'><'.join(rule.sentences.split())}>").alias("sequence"),
                lit(rule.fallback).alias("fallback"),
                lit(f"<(?:{rule.quotes})>").alias("quotes"),
            )
            for rule in rules
        )
    )

    def state(rest: Column, matched: Column) -> Column:
        return struct(rest.alias("rest"), matched.alias("matched"))

    def apply(so_far: Column, rule: Column) -> Column:
        holds = so_far.rest.contains(rule.sequence) & ~(
            rule.fallback & (size(so_far.matched) > 0)
        )
        start = position(rule.sequence, so_far.rest)
        unquoted = regexp_replace(substr(so_far.rest, start), rule.quotes, lit("|"))
        used_up = concat(
            left(so_far.rest, start - 1), replace(unquoted, rule.sequence, lit("|"))
        )
        return when(
            holds, state(used_up, concat(so_far.matched, array(rule)))
        ).otherwise(so_far)

    nothing = F.slice(table, 1, 0)
    sequence = concat(lit("<"), array_join(ids, "><"), lit(">"))
    return when(
        size(ids) > 0, aggregate(table, state(sequence, nothing), apply).matched
    ).otherwise(nothing)
