"""Parse timestamps and numbers from strings with no declared format."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import concat, concat_ws, regexp_replace, when

# Candidate date formats in tie-break order, and the strings treated as null.
DATE_FORMATS = ("yyyy-MM-dd", "yyyy/MM/dd", "MM/dd/yyyy", "dd/MM/yyyy")
NULL_MARKERS = ("", "n/a", "NA", "NaN")

PLAIN_DECIMAL = r"\A-?[0-9]+(?:\.[0-9]+)?\z"


def null_if_missing(text: Column) -> Column:
    """Replace values listed in ``NULL_MARKERS`` with null."""
    return when(~text.isin(*NULL_MARKERS), text)


def parse_timestamp(text: Column, date_format: str) -> Column:
    """Parse a date in ``date_format`` followed by a space and HH:mm or HH:mm:ss. Return null if it is invalid."""
    date_regex = re.sub("[yMd]", "[0-9]", date_format.replace("yyyy", "(?!0000)yyyy"))
    iso_date = concat_ws(
        "-",
        *(
            text.substr(date_format.index(part) + 1, len(part))
            for part in ("yyyy", "MM", "dd")
        ),
    )
    normalized = concat(iso_date, text.substr(len(date_format) + 1, len(" HH:mm:ss")))
    return when(
        text.rlike(rf"\A{date_regex} [0-9]{{2}}(?::[0-9]{{2}}){{1,2}}\z"),
        normalized.try_cast("timestamp_ntz"),
    )


def parse_timestamp_lenient(text: Column, date_format: str) -> Column:
    """Like ``parse_timestamp``, but accept spreadsheet-style values that omit the time, seconds or leading zeros.

    A ``T`` separator and fractional seconds are also accepted.
    """
    parts = re.findall("[yMd]+", date_format)
    date_regex = re.sub(
        "[yMd]+",
        lambda match: "([0-9]{4})" if match[0] == "yyyy" else "([0-9]{1,2})",
        date_format,
    )
    pattern = rf"\A\s*{date_regex}(?=[ T]|\z)"
    replacement = "-".join(f"${parts.index(part) + 1}" for part in ("yyyy", "MM", "dd"))
    return when(
        text.rlike(pattern),
        regexp_replace(text, pattern, replacement).try_cast("timestamp_ntz"),
    )
