"""Find and redact credentials, using a trigram index to select the candidate texts for each rule's regex.

The inverted index is partitioned by document, like the corpus: each task indexes its own texts one segment at a time,
queries the segment for each rule's candidates and verifies them locally. Neither postings nor texts are shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from railtide.llm.arrays import chunk_texts
from railtide.llm.frames import select_document_columns, text_or_empty
from railtide.llm.trigrams import TrigramIndex, build_trigram_query

REDACTION_PLACEHOLDER = "[REDACTED]"
SEGMENT_BYTES = 2 << 20

_FINDINGS_SCHEMA = "spans array<struct<kind string, start long, end long, match_start long, match_end long>>, text string"


@dataclass(frozen=True)
class SecretRule:
    """Detection rule for one kind of secret.

    The secret is capture ``group`` of each leftmost, non-overlapping match, if at least ``min_length`` characters long.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = (
    SecretRule("assign", _ASSIGNMENT_PATTERN, group=2, min_length=6),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Publicly documented formats of keys and tokens.
_KEY_LABEL = "[A-Z ]{0,16}PRIVATE KEY-----"
FORMAT_RULES = (
    SecretRule(
        "private_key", f"-----BEGIN {_KEY_LABEL}(?:[^-]|-(?!-))++-----END {_KEY_LABEL}"
    ),
    SecretRule("github", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{60,})"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{20,}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{20,}"),
    SecretRule("google", r"\bAIza[\w-]{35}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule(
        "bearer",
        r"(?i)authorization:\x20*bearer\x20+([\w.~+/=-]+)",
        group=1,
        min_length=16,
    ),
    SecretRule(
        "url_password", r"://[^\s:/@]++:([^\s:/@\[\]]++)@", group=1, min_length=3
    ),
)


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = BASE_RULES + FORMAT_RULES,
    carry: bool = False,
) -> DataFrame:
    """Return ``doc_id``, the detected ``spans`` and the redacted ``text`` for each input row.

    A span has its ``kind``, the ``start`` and ``end`` of the secret, and the offsets of the enclosing match. Offsets
    are zero-based, end-exclusive and in code points. Spans are sorted by start, then by rule order. Spans of different
    kinds may overlap and are merged for redaction. A rule with no required trigrams runs on every text. Texts are never
    truncated, and null text is treated as empty. Rows with null ids and duplicate rows are scanned normally. Other
    columns are ignored, and empty input gives an empty result.
    """
    queries = [build_trigram_query(rule.pattern) for rule in rules]
    query_trigrams = set().union(*(query.trigrams() for query in queries))
    arrow_type = to_arrow_type(DataType.fromDDL(_FINDINGS_SCHEMA))

    @arrow_udf(_FINDINGS_SCHEMA)
    def scan_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for segment in (
            chunk for batch in batches for chunk in chunk_texts(batch, SEGMENT_BYTES)
        ):
            index = TrigramIndex(segment, query_trigrams)
            texts = [
                text.decode(errors="replace")
                for text in segment.cast(pa.large_binary()).to_pylist()
            ]
            spans = [[] for _ in texts]
            for rule, query in zip(rules, queries):
                for text_index in index.candidates(query):
                    spans[text_index] += _find_rule_spans(rule, texts[text_index])
            yield pa.array(map(_redact, texts, spans), arrow_type)

    scanned = select_document_columns(
        docs, text_or_empty().alias("text"), carry=carry
    ).withColumn("found", scan_udf("text"))
    passthrough_cols = ["doc"] if carry else []
    return scanned.select(
        "doc_id",
        "found.spans",
        coalesce("found.text", "text").alias("text"),
        *passthrough_cols,
    )


def _find_rule_spans(rule: SecretRule, text: str) -> list[tuple]:
    matches = re.finditer(rule.pattern, text, re.ASCII)
    valid_matches = (
        match for match in matches if len(match[rule.group] or "") >= rule.min_length
    )
    return [
        (rule.kind, *match.span(rule.group), *match.span()) for match in valid_matches
    ]


def _redact(text: str, spans: list[tuple]) -> tuple[list[tuple], str | None]:
    """Return the sorted spans and the redacted text. An unchanged text is None, to avoid sending it back to the JVM."""
    if not spans:
        return [], None
    spans = sorted(spans, key=itemgetter(1))
    parts = []
    last_end = 0
    for _, start, end, *_ in spans:
        if start >= last_end:
            parts += [text[last_end:start], REDACTION_PLACEHOLDER]
        last_end = max(last_end, end)
    return spans, "".join(parts) + text[last_end:]
