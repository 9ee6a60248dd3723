"""Patterns for known licence sentences, and rules that map sentence sequences to licences.

Patterns are Java regular expressions matched against a normalised sentence: lower case, "licence" spelt
"license", and punctuation replaced by a single space, except for the dot in a version number. A capturing
group, if present, extracts the version.
"""

from typing import NamedTuple


class LicenceRule(NamedTuple):
    """A licence and the ordered sentence ids that identify it. Ids ending in ``?`` are optional."""

    licence: str
    category: str
    sentences: str


# Ordered from least to most restrictive.
CATEGORIES = [
    "public_domain",
    "permissive",
    "copyleft",
    "unknown",
    "no_derivatives",
    "non_commercial",
    "proprietary",
]

# Case-insensitive prefilter: sentences without a keyword are skipped, so every pattern match must contain one.
# Keywords are checked before normalisation, when word separators are arbitrary, so they must not span words.
LICENCE_KEYWORDS = [
    *(
        "licen",
        "reserved",
        "domain",
        "permission",
        "redistribut",
        "warrant",
        "advertis",
    ),
    *("endorse", "commons", "cc"),
    # Together with "licen", these cover every form of grant, regardless of the licence it names.
    *("under", "governed", "subject"),
]

_NOT_NEGATED_PATTERN = r"(?<!not )(?<!not be )(?<!n t )(?<!never )(?<!no longer )\b"
_GRANT_PATTERN = (
    rf"(?:{_NOT_NEGATED_PATTERN}(?:licensed|released|distributed|published|available|provided|modify it)(?: \w+){{0,3}} under"
    r"|governed by|subject to the terms of|license identifier|^license)\b.{0,160}?\b"
)
_VERSION_PATTERN = (
    r"(?:(?: license)?(?: as published by the free software foundation)?(?: either)?(?: version| ?v)?"
    r" ?(\d(?:\.\d)?))?\b"
)
_CC_BY_PATTERN = r"(?<!not )(?<!not licensed under )\b(?:cc by|creative commons attribution|creativecommons org licenses by)"
_NC = " (?:nc|non ?commercial)"
_SA = " (?:sa|share ?alike)"
_ND = r" (?:nd|no ?deriv\w*)"
_CC_TERMS_END_PATTERN = rf"(?!(?:{_NC}|{_SA}|{_ND})\b){_VERSION_PATTERN}"

SENTENCE_PATTERNS = {
    "reserved": "all rights reserved",
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit_notice": "this permission notice(?: including the next paragraph)? shall be included in all copies",
    "mit_as_is": "the software is provided as is without warranty of any kind",
    "isc_grant": "permission to use copy modify and(?: or)? distribute this software for any purpose",
    "isc_as_is": "the software is provided as is and .{1,60} disclaims? all warranties",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": "redistributions of source code must retain the above copyright notice",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd_advertising": "all advertising materials mentioning features or use of this software must display",
    "bsd_endorsement": "be used to endorse or promote products derived from this software without specific prior",
    "bsd_as_is": "this software is provided by .{1,80} as is and any express(?:ed)? or implied warranties",
    "unlicense": "free and unencumbered software released into the public domain",
    "mit": rf"{_GRANT_PATTERN}mit\b",
    "isc": rf"{_GRANT_PATTERN}isc\b",
    "bsd_2": rf"{_GRANT_PATTERN}(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "bsd_3": rf"{_GRANT_PATTERN}(?:bsd 3 clause|3 clause bsd|new bsd)",
    "apache": rf"{_GRANT_PATTERN}apache(?! software foundation)(?: software)?{_VERSION_PATTERN}",
    "apache_copy": "you may obtain a copy of the license at",
    "apache_as_is": "software distributed under the license is distributed on an as is basis",
    "mpl": rf"{_GRANT_PATTERN}(?:mozilla public|mpl){_VERSION_PATTERN}",
    "epl": rf"{_GRANT_PATTERN}(?:eclipse public|epl){_VERSION_PATTERN}",
    "agpl": rf"{_GRANT_PATTERN}(?:affero general public|agpl){_VERSION_PATTERN}",
    "lgpl": rf"{_GRANT_PATTERN}(?:(?:lesser|library) general public|lgpl){_VERSION_PATTERN}",
    "gpl": rf"{_GRANT_PATTERN}(?<!affero )(?<!lesser )(?<!library )(?:general public license|gpl){_VERSION_PATTERN}",
    "gfdl": rf"{_GRANT_PATTERN}(?:gnu free documentation|gfdl){_VERSION_PATTERN}",
    "gnu_as_is": "distributed in the hope that it will be useful but without any warranty",
    "cc0": r"\b(?:cc0|creative commons zero)\b",
    "cc_by": _CC_BY_PATTERN + _CC_TERMS_END_PATTERN,
    "cc_by_sa": _CC_BY_PATTERN + _SA + _CC_TERMS_END_PATTERN,
    "cc_by_nd": _CC_BY_PATTERN + _ND + _CC_TERMS_END_PATTERN,
    "cc_by_nc": _CC_BY_PATTERN + _NC + _CC_TERMS_END_PATTERN,
    "cc_by_nc_sa": _CC_BY_PATTERN + _NC + _SA + _CC_TERMS_END_PATTERN,
    "cc_by_nc_nd": _CC_BY_PATTERN + _NC + _ND + _CC_TERMS_END_PATTERN,
    "public_domain": rf"{_NOT_NEGATED_PATTERN}(?:is in|placed in|released into|dedicated to) the public domain",
}

# Fallback id and pattern for a licence grant that matches none of the patterns above.
OTHER_GRANT = ("other_grant", rf"{_GRANT_PATTERN}license\b")

# Order matters: each rule consumes the sentences it matches, so longer rules precede the shorter ones they contain.
RULES = [
    LicenceRule(
        "BSD-4-Clause",
        "permissive",
        "reserved? bsd_grant bsd_source bsd_binary bsd_advertising bsd_endorsement",
    ),
    LicenceRule(
        "BSD-3-Clause",
        "permissive",
        "reserved? bsd_grant bsd_source bsd_binary bsd_endorsement bsd_as_is?",
    ),
    LicenceRule(
        "BSD-2-Clause",
        "permissive",
        "reserved? bsd_grant bsd_source bsd_binary bsd_as_is?",
    ),
    LicenceRule("MIT", "permissive", "reserved? mit_grant mit_notice mit_as_is?"),
    LicenceRule("MIT-0", "permissive", "mit_grant mit_as_is"),
    LicenceRule("ISC", "permissive", "reserved? isc_grant isc_as_is?"),
    LicenceRule("Unlicense", "public_domain", "unlicense public_domain"),
    LicenceRule("MIT", "permissive", "reserved? mit"),
    LicenceRule("ISC", "permissive", "reserved? isc"),
    LicenceRule("BSD-2-Clause", "permissive", "reserved? bsd_2"),
    LicenceRule("BSD-3-Clause", "permissive", "reserved? bsd_3"),
    LicenceRule("Apache", "permissive", "reserved? apache apache_copy? apache_as_is?"),
    LicenceRule("MPL", "copyleft", "reserved? mpl"),
    LicenceRule("EPL", "copyleft", "reserved? epl"),
    LicenceRule("AGPL", "copyleft", "reserved? agpl gnu_as_is?"),
    LicenceRule("LGPL", "copyleft", "reserved? lgpl gnu_as_is?"),
    LicenceRule("GPL", "copyleft", "reserved? gpl gnu_as_is?"),
    LicenceRule("GFDL", "copyleft", "gfdl"),
    LicenceRule("CC0-1.0", "public_domain", "cc0 public_domain?"),
    LicenceRule("CC-BY", "permissive", "cc_by"),
    LicenceRule("CC-BY-SA", "copyleft", "cc_by_sa"),
    LicenceRule("CC-BY-ND", "no_derivatives", "cc_by_nd"),
    LicenceRule("CC-BY-NC", "non_commercial", "cc_by_nc"),
    LicenceRule("CC-BY-NC-SA", "non_commercial", "cc_by_nc_sa"),
    LicenceRule("CC-BY-NC-ND", "non_commercial", "cc_by_nc_nd"),
    LicenceRule("Public-Domain", "public_domain", "public_domain"),
    LicenceRule("Unknown", "unknown", "reserved? mit_grant"),
    LicenceRule("Unknown", "unknown", "reserved? bsd_grant"),
    LicenceRule("Unknown", "unknown", "other_grant"),
    LicenceRule("All-Rights-Reserved", "proprietary", "reserved"),
]
