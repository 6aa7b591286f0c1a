"""Small synthetic corpora for the tests."""

from __future__ import annotations

import io
import random
import re
from collections.abc import Iterable
from contextlib import redirect_stdout
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import make_df

Document = tuple[int | None, str | None]

WORDS = [
    "".join(parts)
    for parts in product(["ba", "ko", "mi", "ré", "tu", "sel", "an", "ör"], repeat=3)
]

# Output and intermediate column names used by the operators, added to their inputs to test for name collisions.
CONFLICTING_COLUMN_NAMES = (
    *(
        "doc",
        "row_key",
        "origin",
        "word",
        "bits",
        "count",
        "kept",
        "keep_id",
        "text_sha256",
        "fingerprint",
        "root",
    ),
    *(
        "first",
        "lines",
        "dropped_lines",
        "n_lines",
        "spans",
        "found",
        "score",
        "toxic",
        "threshold",
        "label",
        "ids",
    ),
    *(
        "piece",
        "start",
        "length",
        "tree",
        "leaf",
        "copies",
        "legal",
        "evidence",
        "matched",
        "host",
        "path",
        "a.b",
    ),
    *(
        "row",
        "identity",
        "block",
        "words",
        "stays",
        "prefix",
        "hit",
        "shard",
        "site",
        "has_words",
    ),
)


def prose(rng: random.Random, n_words: int) -> str:
    """Generate sentences of synthetic words mixed with a few stop words."""
    vocabulary = WORDS + ["the", "of", "and", "in"] * 60
    return (
        " ".join(
            rng.choice(vocabulary) + "." * (index % 9 == 8) for index in range(n_words)
        ).capitalize()
        + "."
    )


def make_edge_case_documents() -> list[Document]:
    """Return documents covering null ids, null, empty, blank and very long texts, and duplicate rows and ids."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\n"),
        (None, "A row without an id."),
        (None, None),
        (9004, "A row that was delivered twice."),
        (9004, "A row that was delivered twice."),
        (9005, "One text under this id."),
        (9005, "Quite another: ÄÖÜ, ΣΟΦΙΑ, 漢字, 🙂 and a NUL \x00."),
        (-7, prose(random.Random(7), 60_000)),
    ]


def make_documents_df(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Build a multi-partition corpus with extra columns whose names collide with those the operators use."""
    docs = make_df(spark, rows, "doc_id long, text string").repartition(3)
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra")))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching ``tests.helpers.collect_sorted``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def lower_ascii(text: str | None) -> str:
    return "".join(char.lower() if "A" <= char <= "Z" else char for char in text or "")


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffled_rows(df: DataFrame) -> list[int]:
    """Return the row count of each shuffle stage. The DataFrame must already have been collected."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return [
        round(float(row_count))
        for row_count in re.findall(
            r"ShuffleQueryStage .*rowCount=([\d.E+]+)", plan.getvalue()
        )
    ]
