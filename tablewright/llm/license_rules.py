"""Default license sentence patterns and rules for ``scan_licenses``.

Patterns are Java regular expressions matched against normalized sentences: lowercased, with
"licence" rewritten as "license" and punctuation collapsed to single spaces, except for dots in
version numbers. They follow the published license texts. Names are SPDX identifiers where available.
"""

_GRANT_VERBS = (
    "licensed|released|distributed|available|published|provided|covered|modify it"
)

# Prefilter keywords. Any text matching SENTENCE_PATTERNS or UNKNOWN_TERMS must contain one, so
# that prefiltering speeds up the scan without changing its results.
KEYWORDS = (
    *(f"{verb} under" for verb in _GRANT_VERBS.split("|")),
    "subject to",
    "governed by",
    "licen",
    "copyright",
    "rights reserved",
    "permission",
    "redistribut",
    "warrant",
    "software",
    "advertising",
    "public domain",
    "creative commons",
    "source distribution",
    "later version",
    "gpl",
    "cc0",
    "cc by",
    " nc ",
    "commercial",
    "plainly marked",
    "compile sell",
)

# Lookbehinds are slow, so patterns guard them with a lookahead for the text to match.
_GRANT = rf"(?:{_GRANT_VERBS}) under "
_GRANT_PREFIX = (
    rf"(?<![a-z])(?:(?={_GRANT})(?<!not |not be |never |no longer |n t ){_GRANT}"
    r"|subject to |governed by |spdx license identifier |^license )"
    r"(?:either )?(?:the terms of )?(?:[a-z0-9. ]{1,60}? (?:or|and) (?:under )?)??(?:the |an? )?"
)
_VERSION_PREFIX = (
    r" ?(?:license )?(?:as published by the free software foundation )?(?:either )?"
)
_VERSION_PREFIX += r"(?:version |v ?)?"
_GPL = _GRANT_PREFIX + r"(?:gnu )?(?:general public license(?: gpl)?|gpl)"
_LGPL = (
    _GRANT_PREFIX
    + r"(?:gnu )?(?:(?:lesser|library) general public license(?: lgpl)?|lgpl)"
)
_AGPL = _GRANT_PREFIX + r"(?:gnu )?(?:affero general public license(?: agpl)?|agpl)"
_CC_BY = r"(?:cc by|creative commons attribution)"
_NC = r" (?:nc|non ?commercial)"
_SA = r" (?:sa|share ?alike)"
_ND = r" (?:nd|no ?deriv[a-z]*)"
_CC_BY_VARIANTS = rf"{_CC_BY}(?:{_NC})?(?:{_SA}|{_ND})?"
# Require a nearby licensing term to avoid matching "Python 3 or later" or "subject to zero tax".
_LICENSING = r"(?:licen|gpl|copyright|creative commons|public domain)"
_IN_NOTICE = rf"(?:(?<={_LICENSING}.{{0,200}})|(?=.{{0,200}}{_LICENSING}))"

# Sentence ID -> pattern.
SENTENCE_PATTERNS = {
    "ALL_RIGHTS": r"\ball rights reserved\b",
    "MIT_NAMED": _GRANT_PREFIX + r"mit(?: style)?(?: license\b|$| or | and )",
    "MIT_GRANT": r"permission is hereby granted free of charge to any person obtaining a copy",
    "MIT_NOTICE": r"copyright notice and this permission notice .{0,40}shall be included in all",
    "ISC_NAMED": _GRANT_PREFIX + r"isc\b",
    "ISC_GRANT": r"permission to use copy modify and (?:or )?distribute this software for any",
    "ISC_NOTICE": r"copyright notice and this permission notice appear in all copies",
    "BSD_2_NAMED": _GRANT_PREFIX + r"(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "BSD_3_NAMED": _GRANT_PREFIX
    + r"(?:bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd)",
    "BSD_GRANT": r"redistribution and use in source and binary forms with or without modification",
    "BSD_SOURCE": r"redistributions of source code must retain the above copyright notice",
    "BSD_BINARY": r"redistributions in binary form must reproduce the above copyright notice",
    "BSD_ADVERTISING": r"all advertising materials mentioning features or use of this software",
    "BSD_ENDORSEMENT": r"be used to endorse or promote products derived from this software",
    "ZLIB_GRANT": r"permission is granted to anyone to use this software for any purpose",
    "ZLIB_ORIGIN": r"the origin of this software must not be misrepresented",
    "ZLIB_ALTERED": r"altered source versions must be plainly marked as such",
    "ZLIB_NOTICE": r"this notice may not be removed or altered from any source distribution",
    "APACHE_2": _GRANT_PREFIX + r"apache(?: software)?" + _VERSION_PREFIX + r"2\b",
    "APACHE_2_TITLE": r"apache license version 2\.0 january 2004",
    "MPL_2": _GRANT_PREFIX
    + r"(?:mozilla public license|mpl)"
    + _VERSION_PREFIX
    + r"2\b",
    "EPL_2": _GRANT_PREFIX
    + r"(?:eclipse public license|epl)"
    + _VERSION_PREFIX
    + r"2\b",
    "BOOST_1": _GRANT_PREFIX
    + r"(?:boost software license|bsl)"
    + _VERSION_PREFIX
    + r"1\.0",
    "GPL": _GPL + r"\b(?!(?: gpl)?" + _VERSION_PREFIX + r"[23]\b)",
    "GPL_2": _GPL + _VERSION_PREFIX + r"2\b",
    "GPL_3": _GPL + _VERSION_PREFIX + r"3\b",
    "LGPL_2_1": _LGPL + _VERSION_PREFIX + r"2\.1\b",
    "LGPL_3": _LGPL + _VERSION_PREFIX + r"3\b",
    "AGPL_3": _AGPL + _VERSION_PREFIX + r"3\b",
    "OR_LATER": r"(?<=[0-9] |license )or (?:at your option )?(?:any )?later\b"
    + rf"(?: version|{_IN_NOTICE})",
    "CC_BY": _GRANT_PREFIX + _CC_BY + r"\b",
    "CC_NC": rf"(?={_NC}\b)(?<={_CC_BY})",
    "CC_SA": rf"(?={_SA}\b)(?<={_CC_BY}|{_NC})",
    "CC_ND": rf"(?={_ND}\b)(?<={_CC_BY}|{_NC})",
    "CC_3": _CC_BY_VARIANTS + _VERSION_PREFIX + r"3\.0",
    "CC_4": _CC_BY_VARIANTS + _VERSION_PREFIX + r"4\.0",
    "CC_ZERO": _GRANT_PREFIX + rf"(?:creative commons )?(?:cc0\b|zero\b{_IN_NOTICE})",
    "UNLICENSE_NAMED": _GRANT_PREFIX + r"unlicense\b",
    "UNLICENSE_GRANT": r"anyone is free to copy modify publish use compile sell or distribute",
    "PUBLIC_DOMAIN": r"(?<!not )\b(?:released into|dedicated to|placed in|is in) the public domain",
}

# Generic licensing phrases. Sentences that match these but no pattern above are tagged UNKNOWN.
UNKNOWN_TERMS = (
    r"\blicensed under\b|\bunder .{0,80}\blicense\b|\bspdx license identifier\b"
)
UNKNOWN_TERMS += (
    r"|\bpermission is (?:hereby )?granted\b|\bredistributions? .{0,80}\bmust\b"
)

# (license, consecutive sentence IDs). Longer rules must precede any shorter rules they contain.
RULES = (
    ("BSD-4-Clause", "BSD_GRANT BSD_SOURCE BSD_BINARY BSD_ADVERTISING BSD_ENDORSEMENT"),
    ("BSD-3-Clause", "BSD_GRANT BSD_SOURCE BSD_BINARY BSD_ENDORSEMENT"),
    ("BSD-2-Clause", "BSD_GRANT BSD_SOURCE BSD_BINARY"),
    ("BSD-3-Clause", "BSD_3_NAMED"),
    ("BSD-2-Clause", "BSD_2_NAMED"),
    ("MIT", "MIT_GRANT MIT_NOTICE"),
    ("MIT", "MIT_NAMED"),
    ("ISC", "ISC_GRANT ISC_NOTICE"),
    ("0BSD", "ISC_GRANT"),
    ("ISC", "ISC_NAMED"),
    ("Zlib", "ZLIB_GRANT ZLIB_ORIGIN ZLIB_ALTERED ZLIB_NOTICE"),
    ("Apache-2.0", "APACHE_2"),
    ("Apache-2.0", "APACHE_2_TITLE"),
    ("MPL-2.0", "MPL_2"),
    ("EPL-2.0", "EPL_2"),
    ("BSL-1.0", "BOOST_1"),
    *(
        (f"{name}-{name_suffix}", f"{sentence_id}{rule_suffix}")
        for name, sentence_id in [
            ("GPL-2.0", "GPL_2"),
            ("GPL-3.0", "GPL_3"),
            ("LGPL-2.1", "LGPL_2_1"),
            ("LGPL-3.0", "LGPL_3"),
            ("AGPL-3.0", "AGPL_3"),
        ]
        for name_suffix, rule_suffix in [("or-later", " OR_LATER"), ("only", "")]
    ),
    ("GPL-1.0-or-later", "GPL"),
    *(
        (
            "-".join(["CC-BY", *terms]) + version,
            " CC_".join([f"CC_BY{version_id}", *terms]),
        )
        for version, version_id in [("-4.0", " CC_4"), ("-3.0", " CC_3"), ("", "")]
        for terms in [("NC", "SA"), ("NC", "ND"), ("NC",), ("SA",), ("ND",), ()]
    ),
    ("CC0-1.0", "CC_ZERO"),
    ("Unlicense", "PUBLIC_DOMAIN UNLICENSE_GRANT"),
    ("Unlicense", "UNLICENSE_NAMED"),
    ("LicenseRef-Public-Domain", "PUBLIC_DOMAIN"),
    ("LicenseRef-All-Rights-Reserved", "ALL_RIGHTS"),
)
