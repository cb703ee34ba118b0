"""Sentence patterns for common licence notices, and rules that map sentence sequences to licences.

Patterns are matched against normalised sentences: lowercased, whitespace collapsed, punctuation removed except for dots
in version numbers, "licence" replaced with "license", and "v3" or "version 3.0" shortened to "3".
"""

_GRANT_VERBS = (
    "licensed",
    "released",
    "distributed",
    "available",
    "published",
    "provided",
    "offered",
    "modify it",
    "covered",
    "governed",
)

# Prefilter substrings: every sentence matched below contains one, so texts without any can be skipped. The prefilter
# runs before normalisation, so a cue must not span two words. Every grant contains "licen" or its verb, regardless of
# the licence, and every copyright line contains the first two digits of its year.
CUES = (
    "licen",
    "19",
    "20",
    "reserved",
    "vorbehalten",
    "réservés",
    "reservados",
    "permission",
    "redistribution",
    "advertising",
    "endorse",
    "warranty",
    "domain",
    "gpl",
    *(verb.split()[0] for verb in _GRANT_VERBS),
)

_GRANT_VERB_PATTERN = rf"(?:{'|'.join(_GRANT_VERBS)})"
_GRANT_PATTERN = rf"(?:{_GRANT_VERB_PATTERN}(?: \S+){{0,8}}? (?:under|by)(?: \S+){{0,7}}?|^license|spdx license identifier(?: \S+){{0,6}}?)"
_GNU = r"(?:gnu )?"
_VERSION = r"(?: as published by the free software foundation)?(?: either)? "
_CC = r"(?:cc by|creative commons attribution)"
_NC = r"(?:nc|non ?commercial)"
_ND = r"(?:nd|no ?deriv\w*)"
_SA = r"(?:sa|share ?alike)"
_GPL = rf"(?<!lesser |library |affero ){_GNU}(?:general public license|gpl)"
_LGPL = rf"{_GNU}(?:(?:lesser|library) general public license|lgpl)"

# Patterns for the licence name in a grant sentence, keyed by SPDX identifier. The first match takes precedence.
LICENSE_NAME_PATTERNS = {
    "Apache-2.0": r"apache(?: software)?(?: license)? 2",
    "MIT": r"(?:mit|expat)(?= license| or | and |$)",
    "BSD-3-Clause": r"(?:bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd)",
    "BSD-2-Clause": r"(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "ISC": r"isc(?= license| or | and |$)",
    "MPL-2.0": r"(?:mozilla public license|mpl) 2",
    "EPL-2.0": r"(?:eclipse public license|epl) 2",
    "AGPL-3.0": rf"{_GNU}(?:affero general public license|agpl){_VERSION}3",
    "LGPL-3.0": rf"{_LGPL}{_VERSION}3",
    "LGPL-2.1": rf"{_LGPL}{_VERSION}2\.1",
    "GPL-3.0": rf"{_GPL}{_VERSION}3",
    "GPL-2.0": rf"{_GPL}{_VERSION}2",
    "GFDL-1.3": rf"{_GNU}(?:free documentation license|gfdl) 1\.3",
    "CC0-1.0": r"(?:cc0|creative commons zero)",
    "Unlicense": r"unlicense",
    **{
        f"CC-BY{suffix}-{version}.0": rf"{_CC}{terms}(?: license)? {version}"
        for version in (4, 3)
        for suffix, terms in (
            ("-NC-ND", f" {_NC} {_ND}"),
            ("-NC-SA", f" {_NC} {_SA}"),
            ("-NC", f" {_NC}"),
            ("-ND", f" {_ND}"),
            ("-SA", f" {_SA}"),
            ("", ""),
        )
    },
}
_GNU_FAMILY = [
    spdx_id
    for spdx_id in LICENSE_NAME_PATTERNS
    if "GPL" in spdx_id or spdx_id.startswith("GFDL")
]

# Matches a sentence stating that a licence does not apply. Such a sentence is assigned no other identifier.
NEGATED_GRANT_PATTERN = rf"\b(?:not|never|no longer|isn t|wasn t)(?: been| yet)? {_GRANT_VERB_PATTERN} (?:under|by)\b"

# Patterns keyed by sentence identifier. A sentence is assigned every matching identifier, in this order.
SENTENCE_PATTERNS = {
    "Copyright": r"(?:^|\bcopyright )(?:copyright|c) (?:19|20)\d\d\b",
    "AllRights": r"\b(?:all rights reserved|alle rechte vorbehalten|tous droits réservés|derechos reservados)",
    **{
        f"Grant:{spdx_id}": rf"{_GRANT_PATTERN} {pattern}(?![\w.])"
        for spdx_id, pattern in LICENSE_NAME_PATTERNS.items()
    },
    "OrLater": r"(?:license|gpl).* or (?:at your option )?(?:any )?later\b",
    "MitPermission": r"permission is hereby granted free of charge to any person obtaining a copy",
    "MitNotice": r"the above copyright notice and this permission notice (?:\S+ ){0,5}shall be included in all copies",
    "IscPermission": r"permission to use copy modify and(?: or)? distribute this software for any purpose with or with",
    "AsIs": r"(?:software|program|work) is provided (?:by (?:\S+ ){1,10})?as is\b",
    "BsdPermission": r"redistribution and use in source and binary forms with or without modification are permitted",
    "BsdSource": r"redistributions of source code must retain the above copyright notice",
    "BsdBinary": r"redistributions in binary form must reproduce the above copyright notice",
    "BsdAdvertising": r"all advertising materials mentioning features or use of this software must display",
    "BsdEndorsement": r"be used to endorse or promote products derived from this software",
    "MplSubject": r"this source code form is subject to the terms of the mozilla public license",
    "GnuWarranty": r"distributed in the hope that it will be useful but without any warranty",
    "GnuCopy": r"you should have received a copy of the gnu (?:\S+ ){0,2}public license",
    "UnlicenseRelease": r"this is free and unencumbered software released into the public domain",
    "PublicDomain": r"(?:dedicated to|released into|placed in(?:to)?|(?:work|file|text) is in) the public domain",
    "Grant": rf"\blicensed under\b|{_GRANT_VERB_PATTERN} under (?:\S+ ){{1,8}}license\b|spdx license identifier",
}

# (licence, consecutive sentence identifiers) pairs; "?" marks an optional identifier. Rules are applied in order and
# consume the sentences they match, so a BSD-3-Clause notice is not also reported as BSD-2-Clause.
RULES = (
    (
        "BSD-4-Clause",
        "BsdPermission BsdSource BsdBinary BsdAdvertising Other? BsdEndorsement AsIs?",
    ),
    ("BSD-3-Clause", "BsdPermission BsdSource BsdBinary BsdEndorsement AsIs?"),
    ("BSD-2-Clause", "BsdPermission BsdSource BsdBinary AsIs?"),
    ("MIT", "MitPermission MitNotice AsIs?"),
    ("MIT-0", "MitPermission AsIs"),
    ("ISC", "IscPermission AsIs"),
    ("MPL-2.0", "MplSubject"),
    ("Unlicense", "UnlicenseRelease PublicDomain"),
    *(
        (f"{spdx_id}-or-later", f"Grant:{spdx_id} OrLater Grant? GnuWarranty?")
        for spdx_id in _GNU_FAMILY
    ),
    *(
        (f"{spdx_id}-only", f"Grant:{spdx_id} Grant? GnuWarranty?")
        for spdx_id in _GNU_FAMILY
    ),
    *(
        (spdx_id, f"Grant:{spdx_id} Grant?")
        for spdx_id in LICENSE_NAME_PATTERNS
        if spdx_id not in _GNU_FAMILY
    ),
    ("LicenseRef-Public-Domain", "PublicDomain"),
    ("LicenseRef-All-Rights-Reserved", "AllRights"),
    *(
        ("LicenseRef-Unknown", unmatched)
        for unmatched in ("Grant", "MitPermission", "IscPermission", "BsdPermission")
    ),
)

# Grants for which a preceding "All rights reserved" is boilerplate and adds no restriction.
GRANTS_AFTER_RIGHTS_RESERVED = ("BsdPermission", "MitPermission", "IscPermission")

# Licence identifier patterns by category, ordered from most to least restrictive.
CATEGORIES = {
    "proprietary": r"All-Rights-Reserved",
    "non_commercial": r"-NC-",
    "no_derivatives": r"-ND-",
    "unknown": r"Unknown",
    "copyleft": r"GPL|GFDL|MPL|EPL|-SA-",
    "permissive": r"Apache|MIT|BSD|ISC|CC-BY",
    "public_domain": r"CC0|Unlicense|Public-Domain",
}
