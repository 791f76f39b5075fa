"""Sentence patterns and sequence rules for licence detection."""

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A rule that detects ``license`` when its sentence patterns match in sequence."""

    name: str
    license: str
    sentences: tuple[str, ...]


_LICENSED_UNDER = (
    "(?:(?<!not )(?:licensed|released|distributed|available|published|modify it) under"
    "(?: the terms of)?(?: the| an?)?|spdx license identifier)"
)
_VERSION = (
    "(?: as published by the free software foundation)?(?: either)? ?(?:version |v)?"
)
_ATTRIBUTION = "(?:cc by|creative commons attribution)"
_NON_COMMERCIAL = "(?:nc|non ?commercial)"
_SHARE_ALIKE = "(?:sa|share ?alike)"
_NO_DERIVATIVES = "(?:nd|no ?derivatives)"

# Regexes for public licence texts and their standard notices. They match normalised sentences:
# lower-case words and numbers separated by single spaces.
SENTENCE_PATTERNS = {
    "rights_reserved": "all rights reserved",
    "mit_notice": f"{_LICENSED_UNDER} mit",
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_condition": "this permission notice shall be included in all copies",
    "isc_notice": f"{_LICENSED_UNDER} isc",
    "isc_grant": "permission to use copy modify and(?: or)? distribute this software for any",
    "isc_warranty": "the author disclaims all warranties with regard to this software",
    "apache_notice": f"{_LICENSED_UNDER} apache(?: license)?{_VERSION}2",
    "apache_title": "apache license version 2 0 january 2004",
    "apache_terms": "terms and conditions for use reproduction and distribution",
    "bsd2_notice": f"{_LICENSED_UNDER} (?:bsd 2 clause|2 clause bsd)",
    "bsd3_notice": f"{_LICENSED_UNDER} (?:bsd 3 clause|3 clause bsd)",
    "bsd_grant": "redistribution and use in source and binary forms",
    "bsd_source": "redistributions of source code must retain",
    "bsd_binary": "redistributions in binary form must reproduce",
    "bsd_endorsement": "derived from this software without specific prior written permission",
    "mpl_notice": f"{_LICENSED_UNDER} (?:mozilla public license|mpl){_VERSION}2",
    "mpl_subject": "this source code form is subject to the terms of the mozilla public license",
    "mpl_copy": "if a copy of the mpl was not distributed with this file",
    "gpl2_notice": f"{_LICENSED_UNDER} (?:gnu general public license|(?:gnu )?gpl){_VERSION}2",
    "gpl3_notice": f"{_LICENSED_UNDER} (?:gnu general public license|(?:gnu )?gpl){_VERSION}3",
    "gpl2_title": "gnu general public license version 2 june 1991",
    "gpl3_title": "gnu general public license version 3 29 june 2007",
    "gnu_verbatim": "everyone is permitted to copy and distribute verbatim copies",
    "lgpl2_notice": f"{_LICENSED_UNDER} (?:gnu lesser general public license|lgpl){_VERSION}2 1",
    "lgpl3_notice": f"{_LICENSED_UNDER} (?:gnu lesser general public license|lgpl){_VERSION}3",
    "agpl3_notice": f"{_LICENSED_UNDER} (?:gnu affero general public license|agpl){_VERSION}3",
    "cc0_notice": f"{_LICENSED_UNDER} (?:cc0|creative commons zero)",
    "cc_by_notice": f"{_LICENSED_UNDER} {_ATTRIBUTION} 4",
    "cc_by_sa_notice": f"{_LICENSED_UNDER} {_ATTRIBUTION} {_SHARE_ALIKE} 4",
    "cc_by_nd_notice": f"{_LICENSED_UNDER} {_ATTRIBUTION} {_NO_DERIVATIVES} 4",
    "cc_by_nc_notice": f"{_LICENSED_UNDER} {_ATTRIBUTION} {_NON_COMMERCIAL} 4",
    "cc_by_nc_sa_notice": f"{_LICENSED_UNDER} {_ATTRIBUTION} {_NON_COMMERCIAL} {_SHARE_ALIKE} 4",
    "cc_by_nc_nd_notice": f"{_LICENSED_UNDER} {_ATTRIBUTION} {_NON_COMMERCIAL} {_NO_DERIVATIVES} 4",
    "unlicense_release": "this is free and unencumbered software released into the public domain",
    "unlicense_grant": "anyone is free to copy modify publish use compile sell or distribute",
}

# Prefilter: every pattern match contains one of these, so texts and sentences with none are skipped.
KEYWORDS = (
    "licen",
    "releas",
    "distribut",
    "under",
    "permission",
    "reserved",
    "warrant",
)

RULES = (
    LicenseRule("mit_text", "MIT", ("mit_grant", "mit_condition")),
    LicenseRule("isc_text", "ISC", ("isc_grant", "isc_warranty")),
    LicenseRule("apache_text", "Apache-2.0", ("apache_title", "apache_terms")),
    LicenseRule("bsd2_text", "BSD-2-Clause", ("bsd_grant", "bsd_source", "bsd_binary")),
    LicenseRule(
        "bsd3_text",
        "BSD-3-Clause",
        ("bsd_grant", "bsd_source", "bsd_binary", "bsd_endorsement"),
    ),
    LicenseRule("mpl_header", "MPL-2.0", ("mpl_subject", "mpl_copy")),
    LicenseRule("gpl2_text", "GPL-2.0", ("gpl2_title", "gnu_verbatim")),
    LicenseRule("gpl3_text", "GPL-3.0", ("gpl3_title", "gnu_verbatim")),
    LicenseRule(
        "unlicense_text", "Unlicense", ("unlicense_release", "unlicense_grant")
    ),
    LicenseRule("mit_notice", "MIT", ("mit_notice",)),
    LicenseRule("isc_notice", "ISC", ("isc_notice",)),
    LicenseRule("apache_notice", "Apache-2.0", ("apache_notice",)),
    LicenseRule("bsd2_notice", "BSD-2-Clause", ("bsd2_notice",)),
    LicenseRule("bsd3_notice", "BSD-3-Clause", ("bsd3_notice",)),
    LicenseRule("mpl_notice", "MPL-2.0", ("mpl_notice",)),
    LicenseRule("gpl2_notice", "GPL-2.0", ("gpl2_notice",)),
    LicenseRule("gpl3_notice", "GPL-3.0", ("gpl3_notice",)),
    LicenseRule("lgpl2_notice", "LGPL-2.1", ("lgpl2_notice",)),
    LicenseRule("lgpl3_notice", "LGPL-3.0", ("lgpl3_notice",)),
    LicenseRule("agpl3_notice", "AGPL-3.0", ("agpl3_notice",)),
    LicenseRule("cc0_notice", "CC0-1.0", ("cc0_notice",)),
    LicenseRule("cc_by_notice", "CC-BY-4.0", ("cc_by_notice",)),
    LicenseRule("cc_by_sa_notice", "CC-BY-SA-4.0", ("cc_by_sa_notice",)),
    LicenseRule("cc_by_nd_notice", "CC-BY-ND-4.0", ("cc_by_nd_notice",)),
    LicenseRule("cc_by_nc_notice", "CC-BY-NC-4.0", ("cc_by_nc_notice",)),
    LicenseRule("cc_by_nc_sa_notice", "CC-BY-NC-SA-4.0", ("cc_by_nc_sa_notice",)),
    LicenseRule("cc_by_nc_nd_notice", "CC-BY-NC-ND-4.0", ("cc_by_nc_nd_notice",)),
    LicenseRule("rights_reserved", "All-Rights-Reserved", ("rights_reserved",)),
)

# In priority order: a document gets the first category that contains one of its detected licences.
# "All rights reserved" comes last because open licences often begin with that phrase.
CATEGORIES = {
    "non_commercial": ("CC-BY-NC-4.0", "CC-BY-NC-SA-4.0", "CC-BY-NC-ND-4.0"),
    "no_derivatives": ("CC-BY-ND-4.0",),
    "copyleft": ("AGPL-3.0", "GPL-2.0", "GPL-3.0", "CC-BY-SA-4.0"),
    "weak_copyleft": ("LGPL-2.1", "LGPL-3.0", "MPL-2.0"),
    "permissive": (
        "Apache-2.0",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "CC-BY-4.0",
        "ISC",
        "MIT",
    ),
    "public_domain": ("CC0-1.0", "Unlicense"),
    "proprietary": ("All-Rights-Reserved",),
}
