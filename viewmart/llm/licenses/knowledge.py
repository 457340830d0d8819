"""Known license sentence patterns and the rules that map sentence sequences to licenses."""

from collections.abc import Iterator
from typing import NamedTuple

# A sentence containing any of these counts as legal text, even if it matches no known pattern.
# A space in a keyword matches any run of separator characters.
KEYWORDS = (
    "licen",
    "copyright",
    "©",
    "reserved",
    "permission",
    "redistribut",
    "warrant",
    "liable",
    "advertising",
    "commons",
    "domain",
    "released under",
    "distributed under",
    "gpl",
    "cc-by",
    "cc by",
    "cc0",
)

_GRANT_VERBS = ("released", "distributed", "available", "published", "provided")

# Every known sentence contains a keyword or a hint word, so text with neither can be skipped.
# Hint words also occur in ordinary prose, so they do not mark a sentence as legal text.
HINT_WORDS = (*_GRANT_VERBS, "modify", "governed", "subject", "endorse")

# (pattern, replacement) pairs, applied in order to a lowercase sentence with punctuation removed.
NORMALIZATION_RULES = (
    (r"\blicenc", "licens"),
    (r"\b(?:gnu )?(?:lesser|library) general public license\b", "lgpl"),
    (r"\b(?:gnu )?affero general public license\b", "agpl"),
    (r"\b(?:gnu )?general public license\b", "gpl"),
    (r"\bmozilla public license\b", "mpl"),
    (r"\bcreative ?commons(?: org licenses)?\b", "cc"),
    (r"\battribution\b", "by"),
    (r"\bnon ?commercial\b", "nc"),
    (r"\bshare ?alike\b", "sa"),
    (r"\bno ?deriv(?:ative)?s\b", "nd"),
    (r"gplv(?=[0-9])", "gpl "),
    (r"\b(?:version |v ?)(?=[0-9])", ""),
)

# Matches wording that grants a license, as opposed to merely mentioning one.
_LICENSED_UNDER_PATTERN = (
    rf"(?<!not )\b(?:licensed|{'|'.join(_GRANT_VERBS)}|modify it|governed)"
    r" (?:under|by) (?:\w+ ){0,8}?"
)
# Matches attributions such as "published by MIT Press", which name a publisher, not a license.
_ATTRIBUTION_PATTERN = (
    rf"(?:{'|'.join(_GRANT_VERBS)}) by (?!(?:\w+ ){{0,12}}?(?:under\b|licens|terms\b))"
)
_PUBLISHED_BY_FSF_PATTERN = (
    "(?:license |as published by the free software foundation (?:either )?)?"
)

# Supported GNU license versions, and Creative Commons variants and versions.
_GNU_LICENSES = ("GPL-2.0", "GPL-3.0", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0")
_CC_VARIANTS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")


def _build_gnu_grant_pattern(name: str) -> str:
    family, version = name.lower().split("-")
    version_pattern = version.replace(".0", "(?! [1-9]\\b)").replace(".", " ")
    return rf"{_LICENSED_UNDER_PATTERN}{family} {_PUBLISHED_BY_FSF_PATTERN}{version_pattern}\b"


def _normalize_license_name(name: str) -> str:
    return name.lower().replace("-", " ").replace(".", " ")


# Sentence ID -> regex for the normalized sentence, based on the published license texts.
SENTENCE_PATTERNS = {
    "copyright": r"\bcopyright (?:c )?(?:19|20)[0-9]{2}\b",
    "rights-reserved": r"\ball rights reserved\b",
    "as-is": r"\b(?:provided|distributed) (?:\w+ ){0,8}?as is\b",
    "no-warranty": "in the hope that it will be useful but without any warranty",
    "no-liability": r"\bin no event shall (?:\w+ ){1,12}?be liable\b",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": r"copyright notice and this permission notice (?:\w+ ){0,5}?shall be included",
    "mit-named": rf"(?!{_ATTRIBUTION_PATTERN}){_LICENSED_UNDER_PATTERN}mit\b",
    "isc-grant": "permission to use copy modify and (?:or )?distribute this software for any",
    "isc-notice": "provided that the above copyright notice and this permission notice appear",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification",
    "bsd-source": "redistributions of source code must retain the above copyright notice",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd-advertising": "all advertising materials mentioning features or use of this software",
    "bsd-endorsement": "be used to endorse or promote products derived from this software",
    "bsd-2-named": rf"{_LICENSED_UNDER_PATTERN}(?:bsd 2 clause|2 clause bsd|simplified bsd)\b",
    "bsd-3-named": rf"{_LICENSED_UNDER_PATTERN}(?:bsd 3 clause|3 clause bsd|new bsd)\b",
    "apache-named": rf"{_LICENSED_UNDER_PATTERN}apache (?:software )?(?:license )?2\b",
    "apache-compliance": "you may not use this file except in compliance with the license",
    "apache-copy": "you may obtain a copy of the license at",
    "mpl-named": rf"(?:{_LICENSED_UNDER_PATTERN}|subject to the terms of the )mpl 2\b",
    "unlicense-grant": "free and unencumbered software released into the public domain",
    "public-domain": r"(?<!not )\b(?:is in|placed in|released into|dedicated to) the public domain",
    "cc0-named": rf"{_LICENSED_UNDER_PATTERN}(?:cc0|cc zero)\b",
    "or-later": r"\bor (?:at your option )?(?:any )?later\b",
    **{name.lower(): _build_gnu_grant_pattern(name) for name in _GNU_LICENSES},
    **{
        f"cc-{variant.lower()}": rf"{_LICENSED_UNDER_PATTERN}cc {_normalize_license_name(variant)}\b(?! (?:nc|nd|sa)\b)"
        for variant in _CC_VARIANTS
    },
    **{
        f"cc-{version}": rf"\b(?:by|nc|nd|sa) {_normalize_license_name(version)}\b"
        for version in _CC_VERSIONS
    },
}

# These only count within a legal sentence. Alone they match ordinary prose, e.g. "sooner or later".
QUALIFIERS = ("or-later", *(f"cc-{version}" for version in _CC_VERSIONS))


class LicenseRule(NamedTuple):
    """A license, its category, and its ordered sentence IDs; a ``?`` suffix marks an optional ID."""

    license: str
    category: str
    sentences: str


# Ordered from least to most restrictive.
CATEGORIES = ("public-domain", "permissive", "copyleft", "restricted", "proprietary")


def _build_gnu_rules() -> Iterator[LicenseRule]:
    for name in _GNU_LICENSES:
        yield LicenseRule(
            f"{name}-or-later", "copyleft", f"{name.lower()} or-later no-warranty?"
        )
        yield LicenseRule(f"{name}-only", "copyleft", f"{name.lower()} no-warranty?")


def _build_cc_rules() -> Iterator[LicenseRule]:
    for variant in _CC_VARIANTS:
        category = {"BY": "permissive", "BY-SA": "copyleft"}.get(variant, "restricted")
        for version in _CC_VERSIONS:
            yield LicenseRule(
                f"CC-{variant}-{version}",
                category,
                f"cc-{variant.lower()} cc-{version}",
            )
        yield LicenseRule(f"CC-{variant}", category, f"cc-{variant.lower()}")


_BSD_CLAUSES = "bsd-grant bsd-source bsd-binary"
_DISCLAIMER_CLAUSES = "as-is? no-liability?"

# Evaluated in order. A match consumes its sentences, so a rule must precede any rule it extends.
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        f"{_BSD_CLAUSES} bsd-advertising bsd-endorsement {_DISCLAIMER_CLAUSES}",
    ),
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        f"{_BSD_CLAUSES} bsd-endorsement {_DISCLAIMER_CLAUSES}",
    ),
    LicenseRule("BSD-2-Clause", "permissive", f"{_BSD_CLAUSES} {_DISCLAIMER_CLAUSES}"),
    LicenseRule("BSD-3-Clause", "permissive", "bsd-3-named"),
    LicenseRule("BSD-2-Clause", "permissive", "bsd-2-named"),
    LicenseRule("MIT", "permissive", f"mit-grant mit-notice {_DISCLAIMER_CLAUSES}"),
    LicenseRule("MIT-0", "permissive", "mit-grant as-is no-liability?"),
    LicenseRule("MIT", "permissive", "mit-named"),
    LicenseRule("ISC", "permissive", f"isc-grant isc-notice {_DISCLAIMER_CLAUSES}"),
    LicenseRule("0BSD", "permissive", "isc-grant as-is no-liability?"),
    LicenseRule(
        "Apache-2.0",
        "permissive",
        "apache-named apache-compliance? apache-copy? as-is?",
    ),
    LicenseRule("MPL-2.0", "copyleft", "mpl-named"),
    *_build_gnu_rules(),
    *_build_cc_rules(),
    LicenseRule("CC0-1.0", "public-domain", "cc0-named"),
    LicenseRule("Unlicense", "public-domain", "unlicense-grant public-domain"),
    LicenseRule("Public-Domain", "public-domain", "public-domain"),
)

# Applies only when no other rule matches, since most licenses also say "all rights reserved".
FALLBACK_RULE = LicenseRule("All-Rights-Reserved", "proprietary", "rights-reserved")
