"""Sentence patterns for licence detection, and rules that map sequences of them to licences."""

from typing import NamedTuple

_LICENSING_WORDS = (
    "licen",
    "copyright",
    "reserved",
    "permi",
    "distribut",
    "warrant",
    "commons",
    "domain",
    "released",
    "gpl",
    "cc0",
    "bsd",
    "attribution",
)

# Pre-filter: every sentence pattern contains a cue, so texts and sentences without one are skipped.
# Cues are matched before normalisation: words as substrings, and phrases as regexes in which a
# space matches any separator.
CUE_WORDS = (
    *_LICENSING_WORDS,
    "apache",
    "endorse",
    "gnu",
    "later",
    "commercial",
    "alike",
    "deriv",
)
CUE_PHRASES = (
    "cc by",
    "(under|identifier|or|and|the|an?) (mit|isc)",
    "[me]pl [v2]",
    "(by|nc) (nc|sa|nd)",
    "[34] 0",
)

# Licence phrases that also occur in ordinary text, as in "Harvard and MIT" or "up by 4.0 percent".
# They only count if the sentence also matches an unambiguous pattern or `LICENSING_CONTEXT_PATTERN`.
AMBIGUOUS_PATTERN = (
    r"\b((or|and) (the |an? )?(mit|isc)|[23]( [01])? or later|by (version |v ?)?[34] 0"
    r"|apache 2 [1-9])\b"
)
LICENSING_CONTEXT_PATTERN = "|".join(
    (*_LICENSING_WORDS, "apache(?! 2 [1-9])", "cc by", r"\b[me]pl\b")
)

# Matches negated licence statements, which are not assigned a sentence pattern id.
NEGATION_PATTERN = r"\b(not|never|no longer|isn t) (be )?(licensed|released|distributed|available|covered)\b"

_VERSION_PREFIX = "(version |v ?)?"
_CC = "(creative commons (license )?attribution|cc by|creativecommons org licenses by)"
_NC = "(non ?commercial|nc)"
_SA = "(share ?alike|sa)"
_ND = "(no ?deriv[a-z]*( works)?|nd)"
_GPL = "(general public license|gpl)"
_GRANT_PREFIX = "(under|license|identifier|or|and) (the |an? )?(terms of the )?"

# Regexes for phrases from public licence texts and notices. They match normalised sentences: lower
# case, "license" spelled with an s, and only letters and digits separated by single spaces.
SENTENCE_PATTERNS = {
    "copyright": r"copyright (c )?[12][0-9]{3}",
    "rights_reserved": "all rights reserved",
    "apache_2": f"apache (software )?(license )?{_VERSION_PREFIX}2( 0)?",
    "apache_obtain": "you may obtain a copy of the license at",
    "apache_url": "apache org licenses license 2 0",
    "apache_as_is": "software distributed under the license is distributed on an as is basis",
    "mit_name": f"mit license|{_GRANT_PREFIX}mit",
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": "the above copyright notice and this permission notice shall be included",
    "mit_as_is": "the software is provided as is without warranty of any kind",
    "isc_name": f"isc license|{_GRANT_PREFIX}isc",
    "isc_grant": "permission to use copy modify and( or)? distribute this software for any purpose",
    "bsd_2_name": "bsd 2 clause|(2 clause|simplified) bsd",
    "bsd_3_name": "bsd 3 clause|(3 clause|new|modified|revised) bsd",
    "bsd_grant": "redistribution and use in source and binary forms",
    "bsd_source": "redistributions of source code must retain the above copyright notice",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd_endorse": "to endorse or promote products derived from this software",
    "gnu_affero": f"affero {_GPL}|agpl(v[0-9])?",
    "gnu_lesser": f"(lesser|library) {_GPL}|lgpl(v[0-9])?",
    "gnu_general": f"(?<!affero |lesser |library ){_GPL}(v[0-9])?",
    "gnu_3": f"(general public license |[al]?gpl ?){_VERSION_PREFIX}3( 0)?|version 3 of the (gnu|license)",
    "gnu_2_1": f"(general public license |lgpl ?){_VERSION_PREFIX}2 1|version 2 1 of the (gnu|license)",
    "gnu_2": f"(general public license |l?gpl ?){_VERSION_PREFIX}2(?! 1)|version 2 of the (gnu|license)",
    "or_later": "any later version|[23]( [01])? or later",
    "mpl_2": f"(mozilla public license|mpl) {_VERSION_PREFIX}2( 0)?",
    "epl_2": f"(eclipse public license|epl) {_VERSION_PREFIX}2( 0)?",
    "boost": "boost software license",
    "unlicense": "the unlicense|free and unencumbered software released into the public domain",
    "cc_zero": "cc0|creative commons zero",
    "cc_by": _CC,
    "cc_nc": f"(attribution|by) {_NC}",
    "cc_sa": f"(attribution|by|{_NC}) {_SA}",
    "cc_nd": f"(attribution|by|{_NC}) {_ND}",
    "cc_3": f"(attribution|by|{_NC}|{_SA}|{_ND}) (license )?{_VERSION_PREFIX}3 0",
    "cc_4": f"(attribution|by|{_NC}|{_SA}|{_ND}) (license )?{_VERSION_PREFIX}4 0",
    "public_domain": "(is in|released (in)?to|dedicated to|placed in(to)?) the public domain",
}


class LicenseRule(NamedTuple):
    """Maps a `sequence` of consecutive sentence ids, each with an optional ?, * or +, to a licence."""

    license: str
    category: str
    sequence: str


# Ordered from most to least restrictive.
CATEGORIES = (
    "proprietary",
    "non_commercial",
    "no_derivatives",
    "copyleft",
    "permissive",
    "public_domain",
)

_GNU_VERSIONS = {
    ("AGPL", "gnu_affero"): {"3.0": "gnu_3"},
    ("LGPL", "gnu_lesser"): {"3.0": "gnu_3", "2.1": "gnu_2_1", "2.0": "gnu_2"},
    ("GPL", "gnu_general"): {"3.0": "gnu_3", "2.0": "gnu_2"},
}
_CC_TERMS = (
    LicenseRule("CC-BY-NC-ND", "non_commercial", "cc_by cc_nc cc_nd"),
    LicenseRule("CC-BY-NC-SA", "non_commercial", "cc_by cc_nc cc_sa"),
    LicenseRule("CC-BY-NC", "non_commercial", "cc_by cc_nc"),
    LicenseRule("CC-BY-ND", "no_derivatives", "cc_by cc_nd"),
    LicenseRule("CC-BY-SA", "copyleft", "cc_by cc_sa"),
    LicenseRule("CC-BY", "permissive", "cc_by"),
)

# A rule consumes the sentence ids it matches, so longer rules must come before their prefixes.
RULES = (
    LicenseRule(
        "BSD-3-Clause", "permissive", "bsd_grant bsd_source bsd_binary bsd_endorse"
    ),
    LicenseRule("BSD-2-Clause", "permissive", "bsd_grant bsd_source bsd_binary"),
    LicenseRule("BSD-3-Clause", "permissive", "bsd_3_name"),
    LicenseRule("BSD-2-Clause", "permissive", "bsd_2_name"),
    LicenseRule("MIT", "permissive", "mit_grant mit_notice mit_as_is?"),
    LicenseRule("MIT-0", "permissive", "mit_grant mit_as_is"),
    LicenseRule("MIT", "permissive", "mit_name"),
    LicenseRule("ISC", "permissive", "isc_grant"),
    LicenseRule("ISC", "permissive", "isc_name"),
    LicenseRule(
        "Apache-2.0", "permissive", "apache_2 apache_obtain? apache_url? apache_as_is?"
    ),
    LicenseRule("Apache-2.0", "permissive", "apache_obtain? apache_url apache_as_is?"),
    *(
        LicenseRule(
            f"{family}-{version}-{scope}",
            "copyleft",
            f"{family_id} {version_id} {scope_id}",
        )
        for (family, family_id), versions in _GNU_VERSIONS.items()
        for version, version_id in versions.items()
        for scope, scope_id in (("or-later", "or_later"), ("only", ""))
    ),
    LicenseRule("MPL-2.0", "copyleft", "mpl_2"),
    LicenseRule("EPL-2.0", "copyleft", "epl_2"),
    LicenseRule("BSL-1.0", "permissive", "boost"),
    *(
        LicenseRule(
            f"{base_rule.license}{version}",
            base_rule.category,
            f"{base_rule.sequence} {version_id}",
        )
        for base_rule in _CC_TERMS
        for version, version_id in (("-4.0", "cc_4"), ("-3.0", "cc_3"), ("", ""))
    ),
    *(
        LicenseRule(family, "copyleft", family_id)
        for family, family_id in _GNU_VERSIONS
    ),
    LicenseRule("CC0-1.0", "public_domain", "public_domain? cc_zero public_domain?"),
    LicenseRule("Unlicense", "public_domain", "unlicense public_domain?"),
    LicenseRule("Public-Domain", "public_domain", "public_domain"),
    LicenseRule("All-Rights-Reserved", "proprietary", "rights_reserved"),
)
