"""Sentence patterns for common licence notices, and the rules that map sentence sequences to licences.

Patterns are Java regular expressions matched against normalised sentences: lower case, ``license`` spelled with an s,
and each run of non-alphanumeric characters replaced by one space, so ``Version 2.0`` becomes ``version 2 0``. The plus
in ``GPL-2.0+`` is expanded to ``or later``.
"""

from __future__ import annotations

from typing import NamedTuple

# Ordered from least to most restrictive for reuse as training data.
CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "noncommercial",
    "proprietary",
)

_GRANT_KEYWORDS = ("under", "governed by", "subject to")

# Every known sentence contains one of these keywords, so texts and sentences with none can be skipped. A space matches
# any whitespace or punctuation. Grants are detected by their leading keywords, regardless of the licence they name.
PREFILTER_KEYWORDS = (
    *_GRANT_KEYWORDS,
    "licen",
    "copyright",
    "©",
    "reserved",
    "permission",
    "redistribut",
    "provided",
    "liable",
    "advertising",
    "endorse",
    "misrepresented",
    "domain",
    "commons",
    "proprietary",
    "unencumbered",
    "later",
    "cc0",
    "cc by",
    "cc attribution",
)

# "isn't" normalises to "isn t". A negation's scope is up to four words, and ends early at a word such as "except".
_NEGATION = r"(?:\b(?:(?:can)?not|never|no longer)|n t)"
_NEGATION_SCOPE = r"(?: (?!(?:and|but|except|only|than|unless)\b)[a-z]{1,13})?" * 4
_GRANT_KEYWORD_PATTERN = f"(?:{'|'.join(_GRANT_KEYWORDS)})"
_NON_NEGATED_GRANT = f"{_GRANT_KEYWORD_PATTERN}(?<!{_NEGATION}{_NEGATION_SCOPE} {_GRANT_KEYWORD_PATTERN})"
_NAME_PREFIX = "(?: either)?(?:(?: [a-z0-9]+){1,6}? or)??(?: the| an?)?(?: terms(?: and conditions)? of(?: the)?)? "
# Lookahead that disambiguates licence names that are also institutions or common words.
_NAME_END = r"(?=$| (?:license|terms|or|and|see|copyright|[0-9]+)s?\b)"
_VERSION_PREFIX = "(?: license)?(?: version | ?v ?| )?"
_FSF_CLAUSE = "(?: as published by the free software foundation)?(?: either)?"

_GNU_NAMES = {
    "gpl": "general public license|gpl",
    "lgpl": "(?:lesser|library) general public license|lgpl",
    "agpl": "affero general public license|agpl",
    "gfdl": "free documentation license|gfdl",
}
_GNU_VERSIONS = (
    ("gpl", "1.0"),
    ("gpl", "2.0"),
    ("gpl", "3.0"),
    ("lgpl", "2.0"),
    ("lgpl", "2.1"),
    ("lgpl", "3.0"),
    ("agpl", "3.0"),
    ("gfdl", "1.2"),
    ("gfdl", "1.3"),
)
_MPL_VERSIONS = ("1.1", "2.0")
_CC_TERMS = {
    "NC": "(?:nc|non ?commercial)",
    "ND": "(?:nd|no ?deriv(?:ative)?s)",
    "SA": "(?:sa|share ?alike)",
}
_CC_CATEGORIES = {
    "BY": "permissive",
    "BY-SA": "copyleft",
    "BY-ND": "no_derivatives",
    "BY-NC": "noncommercial",
    "BY-NC-SA": "noncommercial",
    "BY-NC-ND": "noncommercial",
}
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")
_CC_NAME = "(?:cc|creative commons) (?:by|attribution)"
_ANY_CC_TERM = f" (?:{'|'.join(_CC_TERMS.values())})"


def _version_pattern(version: str) -> str:
    major, minor = version.split(".")
    return rf"{major}(?: 0|(?! 1\b))" if minor == "0" else f"{major} {minor}"


def _grant_pattern(name: str, suffix: str = "") -> str:
    """Build a regex for a grant by licence name: "License: X", "licensed under X", "under X" or "is X licensed"."""
    return (
        f"(?:license(?: identifier)?|licensed {_NON_NEGATED_GRANT}){_NAME_PREFIX}(?:{name})"
        f"|{_NON_NEGATED_GRANT}{_NAME_PREFIX}(?:{name}){suffix}"
        rf"|(?:^|(?:is|are|s|as)(?: an?)? )(?:{name}) licensed(?! (?:the|its?|an?|this)\b)"
    )


def _gnu_name_pattern(family: str, version: str) -> str:
    name = f"(?:gnu )?(?:{_GNU_NAMES[family]})"
    return f"{name}{_FSF_CLAUSE}{_VERSION_PREFIX}{_version_pattern(version)}|version {_version_pattern(version)} of the {name}"


def _cc_grant_pattern(terms: str) -> str:
    """A grant by name, or a credit such as "Photo: CC BY 4.0", which needs only the short name and a version."""
    conditions = "".join(f" {_CC_TERMS[term]}" for term in terms.split("-")[1:])
    credit_pattern = f"cc (?<!(?:{_NEGATION}|{_GRANT_KEYWORD_PATTERN}|terms of)(?: the| an?)? cc )(?:by|attribution){conditions}(?= [1-4] [05])"
    return "|".join(
        [_grant_pattern(rf"{_CC_NAME}{conditions}(?!{_ANY_CC_TERM}\b)"), credit_pattern]
    )


_GRANT_PATTERNS = {
    "mit_name": _grant_pattern("mit|expat", _NAME_END),
    "isc_name": _grant_pattern("isc", _NAME_END),
    "bsd_2_name": _grant_pattern("bsd 2 clause|2 clause bsd|simplified bsd"),
    "bsd_3_name": _grant_pattern(
        "bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd"
    ),
    "apache_name": _grant_pattern(f"apache(?: software)?{_VERSION_PREFIX}2(?: 0)?"),
    "boost_name": _grant_pattern("boost software license|bsl 1 0"),
    "epl_name": _grant_pattern(f"(?:eclipse public|epl){_VERSION_PREFIX}2(?: 0)?"),
    **{
        f"mpl_{version}": _grant_pattern(
            f"(?:mozilla public|mpl){_VERSION_PREFIX}{_version_pattern(version)}"
        )
        for version in _MPL_VERSIONS
    },
    **{
        f"{family}_{version}": _grant_pattern(_gnu_name_pattern(family, version))
        for family, version in _GNU_VERSIONS
    },
    **{
        f"{family}_any": _grant_pattern(
            f"(?:gnu )?(?:{names})(?!{_FSF_CLAUSE}{_VERSION_PREFIX}[0-9])"
        )
        for family, names in _GNU_NAMES.items()
    },
    **{f"cc_{terms.lower()}": _cc_grant_pattern(terms) for terms in _CC_CATEGORIES},
    "cc0_name": _grant_pattern("cc0|creative commons (?:zero|cc0)"),
    "unlicense": f"free and unencumbered software released|{_grant_pattern('unlicense')}",
}

# Titles of full licence texts.
_TITLE_PATTERNS = {
    **{
        f"title_{family}_{version}": f"^gnu (?:{_GNU_NAMES[family]}) version {_version_pattern(version)}"
        for family, version in _GNU_VERSIONS
    },
    **{
        f"title_mpl_{version}": f"^mozilla public license version {_version_pattern(version)}$"
        for version in _MPL_VERSIONS
    },
    "title_apache": "^apache license version 2 0(?: january 2004|$)",
    "title_cc0": "^(?:creative commons legal code )?cc0 1 0 universal$",
}

SENTENCE_PATTERNS = {
    **_GRANT_PATTERNS,
    **_TITLE_PATTERNS,
    "copyright": "copyright(?: c)? (?:19|20)[0-9]{2}",
    "rights_reserved": "all rights reserved",
    "confidential": "proprietary and confidential|confidential and proprietary",
    "as_is": "software is provided(?: by(?: [a-z0-9]+){1,12}?)? as is",
    "no_liability": "in no event (?:shall|will)(?: [a-z0-9]+){1,12}? liable",
    "mit_permission": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": "copyright notice and this permission notice shall be included",
    "isc_permission": "permission to use copy modify and(?: or)? distribute this software for any purpose",
    "isc_notice": "provided that the above copyright notice and this permission notice appear in all copies",
    "bsd_permission": "redistribution and use in source and binary forms",
    "bsd_source": "redistributions of source code must retain",
    "bsd_binary": "redistributions in binary form must reproduce",
    "bsd_advertising": "all advertising materials mentioning features",
    "bsd_endorsement": "be used to endorse or promote products",
    "zlib_permission": "permission is granted to anyone to use this software for any purpose",
    "zlib_origin": "origin of this software must not be misrepresented",
    "or_later": "or(?: at your option)?(?: any)? later",
    **{
        f"cc_v{version}": f"{_CC_NAME}(?:{_ANY_CC_TERM}){{0,2}}{_VERSION_PREFIX}{version.replace('.', ' ')}"
        for version in _CC_VERSIONS
    },
    "public_domain": (
        f"(?:(?:released|placed|dedicated)(?<!{_NEGATION}(?: be| been)? [a-z]{{6,9}}) (?:in|into|to)|work is in)"
        " the public domain"
    ),
}

_LICENSING_VERBS = "released|(?:re)?distribute[ds]?|published|available|shared|provided|offered|used?|governed|subject"

# Context that a sentence must also match for an ambiguous phrase to count. This avoids false positives such as
# "Needs Python 3.8 or later" (not an or-later clause) and "It runs under Apache 2.0" (not a licence grant).
CONTEXT_PATTERNS = {
    "or_later": f"licen|gpl|at your option|{_CC_NAME}",
    **dict.fromkeys(
        _GRANT_PATTERNS,
        rf"licen|^under|\b(?:{_LICENSING_VERBS}|terms|(?:is|are) under)\b|{_CC_NAME}",
    ),
}


class LicenseRule(NamedTuple):
    """A licence and the sequence of consecutive sentence ids that identifies it.

    A ``fallback`` rule applies only if no earlier rule matched, since open licences often begin with "All rights
    reserved". ``quotes`` is a regex for sentence ids that occur within the licence's own text, such as in its sample
    notice. These ids are ignored when they appear after the rule's sentences.
    """

    name: str
    category: str
    sentences: str
    fallback: bool = False
    quotes: str = ""


_BSD_CLAUSES = "bsd_permission bsd_source bsd_binary"
_ANY_GPL = "[al]?gpl_[^>]+"
_GNU_QUOTED_LICENSES = dict.fromkeys(_GNU_NAMES, _ANY_GPL) | {
    "gfdl": "gfdl_[^>]+|cc_by-sa"
}

# Rules run in order and consume the sentences they match, so titles come first and sequences precede their subsequences.
RULES = (
    *(
        LicenseRule(
            f"{family.upper()}-{version}",
            "copyleft",
            f"title_{family}_{version}",
            quotes=_GNU_QUOTED_LICENSES[family],
        )
        for family, version in _GNU_VERSIONS
    ),
    *(
        LicenseRule(
            f"MPL-{version}",
            "copyleft",
            f"title_mpl_{version}",
            quotes=f"mpl_{version}|{_ANY_GPL}",
        )
        for version in _MPL_VERSIONS
    ),
    LicenseRule("Apache-2.0", "permissive", "title_apache"),
    LicenseRule("CC0-1.0", "public_domain", "title_cc0"),
    LicenseRule(
        "BSD-4-Clause", "permissive", f"{_BSD_CLAUSES} bsd_advertising bsd_endorsement"
    ),
    LicenseRule("BSD-3-Clause", "permissive", f"{_BSD_CLAUSES} bsd_endorsement"),
    LicenseRule("BSD-2-Clause", "permissive", _BSD_CLAUSES),
    LicenseRule("BSD-3-Clause", "permissive", "bsd_3_name"),
    LicenseRule("BSD-2-Clause", "permissive", "bsd_2_name"),
    LicenseRule("MIT", "permissive", "mit_permission mit_notice"),
    LicenseRule("MIT-0", "permissive", "mit_permission as_is"),
    LicenseRule("MIT", "permissive", "mit_name"),
    LicenseRule("ISC", "permissive", "isc_permission isc_notice"),
    LicenseRule("0BSD", "permissive", "isc_permission as_is"),
    LicenseRule("ISC", "permissive", "isc_name"),
    LicenseRule("Zlib", "permissive", "zlib_permission zlib_origin"),
    LicenseRule("Apache-2.0", "permissive", "apache_name"),
    LicenseRule("BSL-1.0", "permissive", "boost_name"),
    *(
        LicenseRule(f"MPL-{version}", "copyleft", f"mpl_{version}")
        for version in _MPL_VERSIONS
    ),
    LicenseRule("EPL-2.0", "copyleft", "epl_name"),
    *(
        LicenseRule(
            f"{family.upper()}-{version}-{scope}",
            "copyleft",
            f"{family}_{version}{extra_ids}",
        )
        for family, version in _GNU_VERSIONS
        for scope, extra_ids in (("or-later", " or_later"), ("only", ""))
    ),
    *(
        LicenseRule(family.upper(), "copyleft", f"{family}_any")
        for family in _GNU_NAMES
    ),
    *(
        LicenseRule(
            f"CC-{terms}-{version}", category, f"cc_{terms.lower()} cc_v{version}"
        )
        for terms, category in _CC_CATEGORIES.items()
        for version in _CC_VERSIONS
    ),
    *(
        LicenseRule(f"CC-{terms}", category, f"cc_{terms.lower()}")
        for terms, category in _CC_CATEGORIES.items()
    ),
    LicenseRule("CC0-1.0", "public_domain", "cc0_name"),
    LicenseRule("Unlicense", "public_domain", "unlicense public_domain"),
    LicenseRule("Unlicense", "public_domain", "unlicense"),
    LicenseRule("Public-Domain", "public_domain", "public_domain"),
    LicenseRule("Proprietary", "proprietary", "confidential"),
    LicenseRule("All-Rights-Reserved", "proprietary", "rights_reserved", fallback=True),
)
