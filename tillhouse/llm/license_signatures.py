"""License detection signatures, ordered from strongest to weakest evidence.

Patterns match whole words in text that has been lowercased and joined by single spaces, so
`CC BY-NC 4.0` becomes `cc by nc 4 0`. Labels follow SPDX short identifiers where available.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple


class Signature(NamedTuple):
    """A license `pattern` whose matches always contain the word `keyword`.

    A signature without a label only suppresses other matches.
    """

    label: str | None
    keyword: str
    pattern: str
    confidence: float


Entry = tuple[str | None, str, str]

LICENSE = "licen[cs]e"

# Phrases that contain a license name but do not grant a license.
FALSE_POSITIVES = [
    (None, "mit", f"mit {LICENSE} (plates?|office)"),
    (None, "apache", f"apache {LICENSE} plates?"),
    (
        None,
        "mit",
        f"(not|never|no longer) (licen[cs]ed|released) under the mit( {LICENSE})?",
    ),
    (None, "domain", "(not|never|no longer) in the public domain"),
    (None, "domain", "public domain (names?|registry|registrar|suffix)"),
    (None, "cc", "cc by (e ?mail|mistake|default|accident)"),
]

# Phrases unique to one license's text or standard notice.
LICENSE_TEXT_PHRASES = [
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    ("mit", "substantial", "shall be included in all copies or substantial portions"),
    (
        "isc",
        "fee",
        "distribute this software for any purpose with or without fee is hereby",
    ),
    ("bsd", "redistribution", "redistribution and use in source and binary forms"),
    (
        "bsd-3-clause",
        "endorse",
        "contributors may be used to endorse or promote products",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use",
    ),
    (
        "apache-2.0",
        "asf",
        "licensed to the apache software foundation asf under one or more",
    ),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    (
        "mpl-2.0",
        "secondary",
        "source code form is incompatible with secondary licenses",
    ),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    ("zlib", "misrepresented", "origin of this software must not be misrepresented"),
    (
        "bsl-1.0",
        "organization",
        "free of charge to any person or organization obtaining a copy",
    ),
    ("cc0-1.0", "waived", "waived all copyright and related or neighbou?ring rights"),
    ("gfdl", "invariant", "with no invariant sections no front cover texts"),
    ("ofl", "font", "with reserved font names?"),
    ("json", "evil", "software shall be used for good not evil"),
    ("beerware", "beer", "you can buy me a beer in return"),
    ("artistic", "perl", "under the same terms as perl( 5)? itself"),
    ("ruby", "ruby", "under the same terms as ruby( itself)?"),
    (
        "postgresql",
        "agreement",
        "without fee and without a written agreement is hereby granted",
    ),
    ("fsfap", "royalty", "are permitted in any medium without royalty provided"),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    ("ncsa", "deal", "to deal with the software without restriction"),
    ("openssl", "openssl", "includes software developed by the openssl project"),
    ("php", "php", "this product includes php software"),
    ("commons-clause", "clause", f"commons clause {LICENSE} condition"),
    ("classpath-exception", "classpath", "classpath exception"),
    ("llvm-exception", "llvm", "llvm exceptions?"),
    ("gcc-exception", "gcc", "gcc runtime library exception"),
    ("ogl-uk", "sector", "contains public sector information licensed under"),
    (
        "us-government-work",
        "government",
        "is a work of the (united states|u s) government",
    ),
]

# License names with an optional version suffix, and their published versions.
VERSIONED_NAMES = [
    ("agpl", "affero", f"(gnu )?affero (general public {LICENSE}|gpl)", "1.0 3.0"),
    ("lgpl", "lesser", f"(gnu )?lesser (general public {LICENSE}|gpl)", "2.1 3.0"),
    ("lgpl", "library", f"(gnu )?library general public {LICENSE}", "2.0"),
    ("gpl", "general", f"(gnu )?general public {LICENSE}", "1.0 2.0 3.0"),
    ("gfdl", "documentation", f"(gnu )?free documentation {LICENSE}", "1.1 1.2 1.3"),
    ("apache", "apache", f"apache( software)? {LICENSE}", "1.1 1.0 2.0"),
    ("mpl", "mozilla", f"mozilla public {LICENSE}", "1.1 1.0 2.0"),
    ("epl", "eclipse", f"eclipse public {LICENSE}", "1.0 2.0"),
    ("cpl", "common", f"common public {LICENSE}", "1.0"),
    (
        "cddl",
        "distribution",
        f"common development and distribution {LICENSE}",
        "1.1 1.0",
    ),
    ("eupl", "european", f"european union public {LICENSE}", "1.1 1.2"),
    ("artistic", "artistic", f"(the|perl) artistic {LICENSE}", "1.0 2.0"),
    ("afl", "academic", f"academic free {LICENSE}", "2.1 3.0"),
    ("osl", "software", f"open software {LICENSE}", "2.1 3.0"),
    ("ecl", "educational", f"educational community {LICENSE}", "1.0 2.0"),
    ("bsl", "boost", f"boost software {LICENSE}", "1.0"),
    ("busl", "business", f"business source {LICENSE}", "1.1"),
    ("sspl", "server", f"server side public {LICENSE}", "1.0"),
    ("elastic", "elastic", f"elastic {LICENSE}", "2.0"),
    ("lppl", "latex", f"latex project public {LICENSE}", "1.2 1.3c"),
    ("ofl", "font", f"(sil )?open font {LICENSE}", "1.1 1.0"),
    ("odbl", "database", f"open database {LICENSE}", "1.0"),
    ("odc-by", "commons", f"open data commons attribution {LICENSE}", "1.0"),
    ("pddl", "dedication", f"public domain dedication and {LICENSE}", "1.0"),
    ("ogl-uk", "government", f"open government {LICENSE}", "2.0 3.0"),
    ("upl", "permissive", f"universal permissive {LICENSE}", "1.0"),
    ("zpl", "zope", f"zope public {LICENSE}", "2.1 2.0"),
    ("psf", "python", f"python software foundation {LICENSE}", "2.0"),
    ("apsl", "apple", f"apple public source {LICENSE}", "2.0"),
    ("cecill", "cecill", f"cecill( free software)?( {LICENSE})?", "2.1 2.0"),
    ("mulanpsl", "mulan", f"mulan (permissive software {LICENSE}|psl)", "2.0"),
    (
        "cdla-permissive",
        "permissive",
        f"community data {LICENSE} agreement permissive",
        "1.0 2.0",
    ),
    ("cdla-sharing", "sharing", f"community data {LICENSE} agreement sharing", "1.0"),
]

# Abbreviations that identify a license when followed by one of the listed versions.
VERSIONED_ABBREVIATIONS = {
    "agpl": "3.0",
    "lgpl": "2.1 2.0 3.0",
    "gpl": "2.0 3.0",
    "gfdl": "1.2 1.3",
    "mpl": "1.1 2.0",
    "epl": "1.0 2.0",
    "cddl": "1.1 1.0",
    "eupl": "1.1 1.2",
    "ofl": "1.1",
    "odbl": "1.0",
    "sspl": "1.0",
    "busl": "1.1",
}

# Spelled-out Creative Commons conditions, their valid combinations and versions.
CC_CONDITIONS = {
    "by": "attribution",
    "nc": "non ?commercial",
    "sa": "share ?alike",
    "nd": "no ?deriv(ative works|atives|s)",
}
CC_COMBINATIONS = ("by nc nd", "by nc sa", "by nc", "by nd", "by sa", "by")
CC_VERSIONS = "2.5 2.0 3.0 4.0"

# Identifiers that are too ambiguous to match outside an SPDX tag or license URL.
SPDX_IDS = (
    "mit-0",
    "mit",
    "isc",
    "0bsd",
    "zlib",
    "unlicense",
    "ncsa",
    "apache-2.0",
    "bsl-1.0",
)

NAMES = [
    ("mit", "mit", "mit license"),
    ("apache", "apache", "apache license"),
    ("gpl", "general", "general public license"),
    ("mit-0", "mit", f"mit no attribution( {LICENSE})?"),
    ("mit", "mit", "mit (licence|licen[cs]ed|lizenz)"),
    ("mit", "mit", f"mit (style|x11|expat) {LICENSE}"),
    ("mit", "mit", "(licen[cs]ed under|sous licence|licencia) mit"),
    ("mit", "expat", f"expat {LICENSE}"),
    ("x11", "x11", f"x11 {LICENSE}"),
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("apache-2.0", "apache", "apache v?2( 0)? (licen[cs]ed?|lizenz)"),
    ("apache-2.0", "apache", "(under|licen[cs]e|licencia) apache v?2 0"),
    ("apache", "apache", "apache (licen[cs]ed|lizenz)"),
    ("apache", "apache", "(sous licence|licencia) apache"),
    ("bsd-2-clause", "bsd", f"(bsd (2|two) clause|(2|two) clause bsd)( {LICENSE})?"),
    (
        "bsd-3-clause",
        "bsd",
        f"(bsd (3|three) clause|(3|three) clause bsd)( {LICENSE})?",
    ),
    ("bsd-4-clause", "bsd", f"(bsd (4|four) clause|(4|four) clause bsd)( {LICENSE})?"),
    ("0bsd", "bsd", f"(bsd zero clause|zero clause bsd)( {LICENSE})?"),
    ("bsd-2-clause", "bsd", f"simplified bsd {LICENSE}"),
    ("bsd-2-clause", "freebsd", f"freebsd {LICENSE}"),
    ("bsd-3-clause", "bsd", f"(new|revised|modified) bsd {LICENSE}"),
    ("bsd-3-clause", "eclipse", f"eclipse distribution {LICENSE}"),
    ("bsd", "bsd", "bsd( style| like)? (licen[cs]ed?|lizenz)"),
    ("agpl", "agpl", "gnu( org licenses)? agpl|agpl licen[cs]ed?"),
    ("lgpl", "lgpl", "gnu( org licenses)? lgpl|lgpl licen[cs]ed?"),
    ("gpl", "gpl", "gnu( org licenses)? gpl|gpl licen[cs]ed?"),
    ("gpl", "publique", "licence publique générale( gnu)?"),
    ("gpl", "licencia", "licencia pública general( de)?( gnu)?"),
    ("gfdl", "fdl", "gnu( org licenses)? fdl"),
    ("gfdl", "dokumentation", "gnu lizenz für freie dokumentation"),
    ("isc", "isc", "isc licen[cs]ed?"),
    ("zlib", "zlib", f"zlib( libpng)? {LICENSE}"),
    ("unlicense", "unlicense", "the unlicense|unlicense org"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("beerware", "license", "beer ?ware license"),
    ("ncsa", "ncsa", f"ncsa open source {LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {LICENSE}"),
    ("openssl", "openssl", f"openssl {LICENSE}"),
    ("oldap", "openldap", f"openldap public {LICENSE}"),
    ("php", "php", f"php {LICENSE}"),
    ("ruby", "ruby", f"ruby {LICENSE}"),
    ("vim", "vim", f"vim {LICENSE}"),
    ("w3c", "w3c", f"w3c software( and document)?( notice and)? {LICENSE}"),
    ("unicode", "unicode", f"unicode( inc)? {LICENSE}"),
    ("ms-pl", "microsoft", f"microsoft public {LICENSE}"),
    ("ms-rl", "microsoft", f"microsoft reciprocal {LICENSE}"),
    ("ipl", "ibm", f"ibm public {LICENSE}"),
    ("npl", "netscape", f"netscape public {LICENSE}"),
    ("qpl", "q", f"q public {LICENSE}"),
    ("cpal", "attribution", f"common public attribution {LICENSE}"),
    ("sleepycat", "sleepycat", f"sleepycat( public)? {LICENSE}"),
    ("blueoak", "oak", f"blue oak model {LICENSE}"),
    ("hippocratic", "hippocratic", f"hippocratic {LICENSE}"),
    ("polyform-noncommercial", "polyform", "polyform non ?commercial"),
    ("polyform-small-business", "polyform", "polyform small business"),
    ("openrail", "openrail", "openrail( m)?"),
    ("openrail", "responsible", f"responsible ai {LICENSE}"),
    ("cern-ohl", "cern", f"cern (open hardware {LICENSE}|ohl)"),
    ("nasa", "nasa", "nasa open source agreement"),
    ("lal", "art", f"free art {LICENSE}|licence art libre"),
    ("etalab", "ouverte", "licence ouverte"),
    ("dl-de", "datenlizenz", "datenlizenz deutschland"),
    ("opl", "publication", f"open publication {LICENSE}"),
    ("cc0-1.0", "cc0", "cc0( 1 0)?( universal)?( public domain dedication)?"),
    ("cc0-1.0", "commons", "creative commons zero"),
    ("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero 1 0"),
    ("public-domain", "creativecommons", "creativecommons org publicdomain mark 1 0"),
    (
        "public-domain",
        "domain",
        "(released|placed|dedicated) (into|in|to) the public domain",
    ),
]

# Rights statements that do not name a specific license.
HINTS = [
    ("all-rights-reserved", "reserved", "all rights reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "droits", "tous droits r[ée]serv[ée]s"),
    ("all-rights-reserved", "derechos", "todos los derechos reservados"),
    ("all-rights-reserved", "direitos", "todos os direitos reservados"),
    ("all-rights-reserved", "diritti", "tutti i diritti( sono)? riservati"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("proprietary", "agreement", f"end user {LICENSE} agreement"),
    (
        "proprietary",
        "reproduced",
        "no part of this (publication|book|work) may be reproduced",
    ),
    (
        "proprietary",
        "prohibited",
        "unauthori[sz]ed (copying|reproduction)( [^ ]+){0,9} prohibited",
    ),
    ("non-commercial", "only", "for non ?commercial (use|purposes) only"),
    ("non-commercial", "commercial", "not for commercial (use|purposes)"),
    ("research-only", "research", "for (academic )?research (use|purposes) only"),
    ("no-ai-training", "train", "not be used to train (ai|artificial intelligence)"),
    ("no-ai-training", "train", "not be used to train language models"),
    (
        "no-ai-training",
        "mining",
        "text and data mining( rights)?( are| is)? (reserved|prohibited)",
    ),
    ("creative-commons", "commons", f"creative commons ({LICENSE}|lizenz)"),
    ("creative-commons", "commons", "(licence|licencia) creative commons"),
    ("creative-commons", "reserved", "some rights reserved"),
    ("public-domain", "domain", "in the public domain"),
    ("public-domain", "gemeinfrei", "gemeinfrei"),
    ("public-domain", "domaine", "dans le domaine public"),
    ("public-domain", "dominio", "(de|en el) dominio público"),
]


def _version_pattern(version: str) -> str:
    """Build a regex for a tokenized version. `2.0` also matches `2`, but not the start of `2.1`."""
    major, minor = version.split(".")
    return f"{major}( 0|(?! [0-9](?![^ ])))" if minor == "0" else f"{major} {minor}"


def _creative_commons_names() -> Iterator[tuple[str, str, str, str]]:
    for codes in CC_COMBINATIONS:
        label = f"cc {codes}".replace(" ", "-")
        long_form = " ".join(CC_CONDITIONS[code] for code in codes.split())
        yield label, "cc", f"cc {codes}", CC_VERSIONS
        yield label, "commons", f"creative commons ({long_form}|{codes})", CC_VERSIONS
        yield label, "creativecommons", f"creativecommons org licenses {codes}", CC_VERSIONS


def _versioned_entries(
    families: Iterable[tuple[str, str, str, str]],
) -> Iterator[Entry]:
    publisher = "( as published by the free software foundation( either)?)?"
    for label, keyword, name, versions in families:
        for version in versions.split():
            pattern = f"{name}{publisher} (version |v ?)?{_version_pattern(version)}"
            yield f"{label}-{version}", keyword, pattern


def _abbreviation_entries() -> Iterator[Entry]:
    for abbreviation, versions in VERSIONED_ABBREVIATIONS.items():
        for version in versions.split():
            label = f"{abbreviation}-{version}"
            version_regex = _version_pattern(version)
            yield label, abbreviation, f"{abbreviation} (version |v ?)?{version_regex}"
            if abbreviation.endswith("gpl"):
                yield label, f"{abbreviation}v{version[0]}", f"{abbreviation}v{version_regex}"


def _spdx_entries() -> Iterator[Entry]:
    for label in SPDX_IDS:
        words = label.split("-")
        prefix = "(spdx license identifier|(spdx|opensource) org licenses?)"
        yield label, words[0], f"{prefix} {' '.join(words)}"


_FAMILIES = [*VERSIONED_NAMES, *_creative_commons_names()]

SIGNATURES = tuple(
    Signature(*entry, confidence)
    for confidence, entries in (
        (0.0, FALSE_POSITIVES),
        (1.0, _spdx_entries()),
        (0.95, LICENSE_TEXT_PHRASES),
        (0.9, _versioned_entries(_FAMILIES)),
        (0.8, _abbreviation_entries()),
        (0.7, (family[:3] for family in _FAMILIES)),
        (0.7, NAMES),
        (0.5, HINTS),
    )
    for entry in entries
)
