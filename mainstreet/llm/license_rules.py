"""Hand-written license detection rules, in order of precedence.

Patterns match whole words in text normalized to lowercase words separated by single spaces, so
"GPL-2.0+" becomes ``gpl 2 0``. Keywords act as a prefilter: a rule only runs on text containing
one of them as a whole word, so every match of its pattern must include a keyword.
"""

from typing import NamedTuple


class LicenseRule(NamedTuple):
    label: str
    keywords: tuple[str, ...]
    pattern: str
    confidence: float


_LICENSE = "licen[cs]e"
_VERSION_PREFIX = "(?:version |ver |v |v)?"
_OPTIONAL_VERSION_PREFIX = f"(?: {_VERSION_PREFIX}|v)?"
_GPL = f"general public {_LICENSE}"
_FSF = "as published by the free software foundation (?:either )?"
_CC = "creative commons attribution"
_NC = "non ?commercial"
_SA = "share ?alike"
_ND = "no ?deriv(?:s|atives|ative works)"

# Excerpts from license texts and their standard notices.
_LICENSE_TEXT_RULES = [
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
    ),
    (
        "mit",
        "substantial",
        "this permission notice shall be included in all copies or substantial portions",
    ),
    (
        "bsl-1.0",
        "organization",
        "free of charge to any person or organization obtaining a copy of the software",
    ),
    ("ncsa", "deal", "to deal with the software without restriction"),
    (
        "x11",
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    (
        "isc",
        "fee",
        "for any purpose with or without fee is hereby granted provided that the above copyright",
    ),
    (
        "0bsd",
        "fee",
        "for any purpose with or without fee is hereby granted the software is provided",
    ),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without modification",
    ),
    (
        "bsd",
        "redistributions",
        "redistributions of source code must retain the above copyright notice",
    ),
    (
        "bsd",
        "redistributions",
        "redistributions in binary form must reproduce the above copyright notice",
    ),
    (
        "bsd-3-clause",
        "endorse",
        "may be used to endorse or promote products derived from this software",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "apache-2.0",
        "apache",
        f"licen[cs]ed under the apache {_LICENSE} {_VERSION_PREFIX}2 0",
    ),
    (
        "apache-2.0",
        "apache",
        "licensed to the apache software foundation (?:asf )?under one or more contributor",
    ),
    (
        "apache-2.0",
        "reproduction",
        "terms and conditions for use reproduction and distribution 1 definitions",
    ),
    (
        "apache-1.1",
        "apache",
        "this product includes software developed by the apache software foundation",
    ),
    ("gpl", "gnu", f"you should have received a copy of the gnu {_GPL}"),
    ("gpl-2.0", "gnu", f"gnu {_GPL} {_FSF}version 2"),
    ("gpl-3.0", "gnu", f"gnu {_GPL} {_FSF}version 3"),
    (
        "gpl-3.0",
        "copyleft",
        f"the gnu {_GPL} is a free copyleft {_LICENSE} for software",
    ),
    (
        "lgpl",
        "gnu",
        f"you should have received a copy of the gnu (?:lesser|library) {_GPL}",
    ),
    ("lgpl-2.0", "library", f"library {_GPL} {_FSF}version 2"),
    ("lgpl-2.1", "lesser", f"lesser {_GPL} {_FSF}version 2 1"),
    ("lgpl-3.0", "lesser", f"lesser {_GPL} {_FSF}version 3"),
    ("agpl", "affero", f"you should have received a copy of the gnu affero {_GPL}"),
    ("agpl-3.0", "affero", f"affero {_GPL} {_FSF}version 3"),
    ("gfdl", "invariant", "with no invariant sections (?:with )?no front cover texts"),
    (
        "mpl-2.0",
        "mozilla",
        "this source code form is subject to the terms of the mozilla public",
    ),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    (
        "mpl-1.1",
        "mozilla",
        f"contents of this file are subject to the mozilla public {_LICENSE} {_VERSION_PREFIX}1 1",
    ),
    (
        "epl",
        "eclipse",
        "accompanying materials are made available under the terms of the eclipse public",
    ),
    ("cddl", "cddl", "when distributing covered code include this cddl header"),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    ("zlib", "plainly", "altered source versions must be plainly marked as such"),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    ("cc0-1.0", "waived", "waived all copyright and related or neighbou?ring rights"),
    (
        "cc0-1.0",
        "dedicated",
        "dedicated all copyright and related and neighbou?ring rights",
    ),
    (
        "ofl-1.1",
        "font",
        "neither the font software nor any of its individual components",
    ),
    (
        "postgresql",
        "fee",
        "for any purpose without fee and without a written agreement is hereby granted",
    ),
    (
        "hpnd",
        "supporting",
        "copyright notice and this permission notice appear in supporting documentation",
    ),
    ("json", "evil", "the software shall be used for good not evil"),
    ("beerware", "beer", "you can buy (?:me|us) a beer in return"),
    (
        "openssl",
        "openssl",
        "this product includes software developed by the openssl project",
    ),
    (
        "psf-2.0",
        "python",
        f"this {_LICENSE} agreement is between the python software foundation",
    ),
    (
        "artistic",
        "perl",
        "under the same terms as (?:the )?perl (?:5 programming language system )?itself",
    ),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    (
        "fsfap",
        "royalty",
        "are permitted in any medium without royalty provided the copyright notice",
    ),
    (
        "fsful",
        "unlimited",
        "gives unlimited permission to copy (?:and or distribute|distribute and modify) it",
    ),
    (
        "ogl-uk",
        "government",
        f"public sector information licensed under the open government {_LICENSE}",
    ),
    (
        "cc-by",
        "unrestricted",
        "permits unrestricted use distribution and reproduction in any medium provided",
    ),
    (
        "proprietary",
        "prohibited",
        "unauthori[sz]ed (?:copying|reproduction|distribution) (?:[a-z]+ ){1,8}strictly prohibited",
    ),
    (
        "proprietary",
        "reproduced",
        "no part of this (?:book|publication|document|work) may be reproduced",
    ),
    (
        "proprietary",
        "rewritten",
        "may not be published broadcast rewritten or redistributed",
    ),
]

# License URLs.
_URL_RULES = [
    ("cc-by-nc-sa", "creativecommons", "creativecommons org licenses by nc sa"),
    (
        "cc-by-nc-nd",
        "creativecommons",
        "creativecommons org licenses by (?:nc nd|nd nc)",
    ),
    ("cc-by-nc", "creativecommons", "creativecommons org licenses by nc"),
    ("cc-by-sa", "creativecommons", "creativecommons org licenses by sa"),
    ("cc-by-nd", "creativecommons", "creativecommons org licenses by nd"),
    ("cc-by", "creativecommons", "creativecommons org licenses by"),
    ("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero"),
    (
        "public-domain",
        "creativecommons",
        "creativecommons org (?:publicdomain mark|licenses publicdomain)",
    ),
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("gpl-2.0", "gnu", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl-3.0", "gnu", "gnu org licenses gpl 3 0"),
    ("gpl", "gnu", "gnu org (?:licenses|copyleft) gpl"),
    ("lgpl-2.1", "gnu", "gnu org licenses (?:old licenses )?lgpl 2 1"),
    ("lgpl-3.0", "gnu", "gnu org licenses lgpl 3 0"),
    ("agpl-3.0", "gnu", "gnu org licenses agpl"),
    ("gfdl", "gnu", "gnu org (?:licenses|copyleft) fdl"),
    ("mit", "opensource", "opensource org licenses? mit"),
    ("isc", "opensource", "opensource org licenses? isc"),
    ("mpl-2.0", "mozilla", "mozilla org (?:en us )?mpl 2 0"),
    ("epl-1.0", "eclipse", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    ("bsl-1.0", "boost", "boost org license 1 0"),
    ("unlicense", "unlicense", "unlicense org"),
    ("ofl", "sil", "scripts sil org ofl"),
    ("odbl", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by", "opendatacommons", "opendatacommons org licenses by"),
    ("pddl", "opendatacommons", "opendatacommons org licenses pddl"),
    ("lppl", "lppl", "latex project org lppl"),
    ("php", "php", "php net license"),
    ("unicode", "unicode", "unicode org (?:copyright|license)"),
]

# License names that identify a specific version or variant.
_EXACT_NAME_RULES = [
    ("agpl-3.0", "affero", f"(?:gnu )?affero (?:{_GPL}|gpl) {_VERSION_PREFIX}3"),
    ("agpl-3.0", "agpl agplv3 agpl3", f"agpl{_OPTIONAL_VERSION_PREFIX}3"),
    ("lgpl-2.0", "library", f"(?:gnu )?library {_GPL} {_VERSION_PREFIX}2"),
    ("lgpl-2.1", "lesser", f"(?:gnu )?lesser (?:{_GPL}|gpl) {_VERSION_PREFIX}2 1"),
    ("lgpl-3.0", "lesser", f"(?:gnu )?lesser (?:{_GPL}|gpl) {_VERSION_PREFIX}3"),
    ("lgpl-2.1", "lgpl lgplv2 lgpl2", f"lgpl{_OPTIONAL_VERSION_PREFIX}2 1"),
    ("lgpl-2.0", "lgpl lgplv2 lgpl2", f"lgpl{_OPTIONAL_VERSION_PREFIX}2"),
    ("lgpl-3.0", "lgpl lgplv3 lgpl3", f"lgpl{_OPTIONAL_VERSION_PREFIX}3"),
    ("gpl-1.0", "gnu", f"gnu (?:{_GPL}|gpl) {_VERSION_PREFIX}1"),
    ("gpl-2.0", "gnu", f"gnu {_GPL} (?:gpl )?{_VERSION_PREFIX}2"),
    ("gpl-3.0", "gnu", f"gnu {_GPL} (?:gpl )?{_VERSION_PREFIX}3"),
    ("gpl-2.0", "gnu", f"version 2 of the gnu (?:{_GPL}|gpl)"),
    ("gpl-3.0", "gnu", f"version 3 of the gnu (?:{_GPL}|gpl)"),
    ("gpl-2.0", "gpl gplv2 gpl2", f"(?:gnu )?gpl{_OPTIONAL_VERSION_PREFIX}2"),
    ("gpl-3.0", "gpl gplv3 gpl3", f"(?:gnu )?gpl{_OPTIONAL_VERSION_PREFIX}3"),
    (
        "gfdl-1.2",
        "gnu gfdl",
        f"(?:gnu free documentation {_LICENSE}|gfdl) {_VERSION_PREFIX}1 2",
    ),
    (
        "gfdl-1.3",
        "gnu gfdl",
        f"(?:gnu free documentation {_LICENSE}|gfdl) {_VERSION_PREFIX}1 3",
    ),
    ("apache-2.0", "apache", f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}2"),
    ("apache-2.0", "apache", f"apache {_VERSION_PREFIX}2 (?:0 )?{_LICENSE}d?"),
    ("apache-2.0", "apache", f"(?:identifier|{_LICENSE}|under) apache 2 0"),
    ("apache-1.1", "apache", f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}1 1"),
    ("mit", "spdx", "spdx license identifier mit"),
    ("mit-0", "mit", "spdx license identifier mit 0|mit no attribution"),
    ("isc", "spdx", "spdx license identifier isc"),
    ("zlib", "spdx", "spdx license identifier zlib"),
    ("0bsd", "0bsd bsd", "0bsd|bsd zero clause|zero clause bsd"),
    (
        "bsd-2-clause",
        "bsd",
        f"(?:bsd (?:2|two) clause|(?:2|two) clause bsd)(?: {_LICENSE})?",
    ),
    ("bsd-2-clause", "bsd freebsd", f"(?:simplified bsd|freebsd) {_LICENSE}"),
    (
        "bsd-3-clause",
        "bsd",
        f"(?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: {_LICENSE})?",
    ),
    ("bsd-3-clause", "bsd", f"(?:new|modified|revised) bsd {_LICENSE}"),
    (
        "bsd-4-clause",
        "bsd",
        f"(?:bsd (?:4|four) clause|(?:4|four) clause bsd)(?: {_LICENSE})?",
    ),
    ("bsd-4-clause", "bsd", f"(?:original|old) bsd {_LICENSE}"),
    (
        "mpl-1.1",
        "mozilla mpl",
        f"(?:mozilla public {_LICENSE}|mpl) {_VERSION_PREFIX}1 1",
    ),
    (
        "mpl-2.0",
        "mozilla mpl",
        f"(?:mozilla public {_LICENSE}|mpl) {_VERSION_PREFIX}2 0",
    ),
    (
        "epl-1.0",
        "eclipse epl",
        f"(?:eclipse public {_LICENSE}|epl) {_VERSION_PREFIX}1 0",
    ),
    (
        "epl-2.0",
        "eclipse epl",
        f"(?:eclipse public {_LICENSE}|epl) {_VERSION_PREFIX}2 0",
    ),
    ("cddl-1.0", "cddl", f"cddl {_VERSION_PREFIX}1 0"),
    ("cddl-1.1", "cddl", f"cddl {_VERSION_PREFIX}1 1"),
    (
        "eupl-1.1",
        "european eupl",
        f"(?:european union public {_LICENSE}|eupl) {_VERSION_PREFIX}1 1",
    ),
    (
        "eupl-1.2",
        "european eupl",
        f"(?:european union public {_LICENSE}|eupl) {_VERSION_PREFIX}1 2",
    ),
    ("artistic-1.0", "artistic", f"artistic (?:{_LICENSE} )?{_VERSION_PREFIX}1 0"),
    ("artistic-2.0", "artistic", f"artistic (?:{_LICENSE} )?{_VERSION_PREFIX}2 0"),
    ("bsl-1.0", "boost bsl", f"boost software {_LICENSE}|bsl 1 0"),
    ("busl-1.1", "business busl", f"business source {_LICENSE}|busl 1 1"),
    ("ofl-1.1", "font ofl", f"(?:open font {_LICENSE}|ofl) {_VERSION_PREFIX}1 1"),
    (
        "afl-3.0",
        "academic afl",
        f"(?:academic free {_LICENSE}|afl) {_VERSION_PREFIX}3 0",
    ),
    (
        "osl-3.0",
        "software osl",
        f"(?:open software {_LICENSE}|osl) {_VERSION_PREFIX}3 0",
    ),
    (
        "ecl-2.0",
        "educational ecl",
        f"(?:educational community {_LICENSE}|ecl) {_VERSION_PREFIX}2 0",
    ),
    ("elastic-2.0", "elastic", f"elastic {_LICENSE} {_VERSION_PREFIX}2"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    (
        "cdla-permissive",
        "cdla agreement",
        f"(?:cdla|community data {_LICENSE} agreement) permissive",
    ),
    (
        "cdla-sharing",
        "cdla agreement",
        f"(?:cdla|community data {_LICENSE} agreement) sharing",
    ),
    ("polyform-noncommercial", "polyform", f"polyform {_NC}"),
    ("polyform-small-business", "polyform", "polyform small business"),
    ("cc-by-nc-sa", "cc", "cc by nc sa"),
    ("cc-by-nc-nd", "cc", "cc by nc nd"),
    ("cc-by-nc", "cc", "cc by nc"),
    ("cc-by-sa", "cc", "cc by sa"),
    ("cc-by-nd", "cc", "cc by nd"),
    ("cc-by", "cc", "cc by [1-4] [05]"),
    ("cc-by-nc-sa", "commons", f"{_CC} {_NC} {_SA}"),
    ("cc-by-nc-nd", "commons", f"{_CC} {_NC} {_ND}"),
    ("cc-by-nc", "commons", f"{_CC} {_NC}"),
    ("cc-by-sa", "commons", f"{_CC} {_SA}"),
    ("cc-by-nd", "commons", f"{_CC} {_ND}"),
    ("cc-by", "commons", f"{_CC} [1-4] [05]"),
    ("cc0-1.0", "cc0 commons", "cc0(?: 1 0)?|creative commons zero"),
    (
        "cc-by-sa",
        "namensnennung",
        "namensnennung weitergabe unter gleichen bedingungen",
    ),
    (
        "cc-by-nc",
        "namensnennung",
        "namensnennung (?:nicht ?kommerziell|keine kommerzielle nutzung)",
    ),
    ("cc-by-nd", "namensnennung", "namensnennung keine bearbeitung(?:en)?"),
    (
        "cc-by-sa",
        "partage",
        "(?:attribution|paternité) partage (?:dans les mêmes conditions|à l identique)",
    ),
    (
        "cc-by-nc",
        "commerciale",
        "(?:attribution|paternité) pas d[ ’]utilisation commerciale",
    ),
    ("cc-by-nd", "modification", "(?:attribution|paternité) pas de modification"),
    (
        "cc-by-sa",
        "atribución reconocimiento",
        "(?:atribución|reconocimiento) compartir ?igual",
    ),
    (
        "cc-by-nc",
        "atribución reconocimiento",
        "(?:atribución|reconocimiento) no ?comercial",
    ),
    (
        "cc-by-nd",
        "atribución reconocimiento",
        "(?:atribución|reconocimiento) sin ?(?:obra ?derivada|derivadas)",
    ),
    ("classpath-exception", "classpath", "classpath exception"),
    ("llvm-exception", "llvm", "llvm exceptions?"),
    ("gcc-exception", "gcc", "gcc runtime library exception"),
]

# Names of licenses or license families.
_NAME_RULES = [
    ("agpl", "affero", f"(?:gnu )?affero (?:{_GPL}|gpl)"),
    ("lgpl", "lesser library", f"(?:gnu )?(?:lesser|library) (?:{_GPL}|gpl)"),
    ("gpl", "gnu", f"gnu (?:{_GPL}|public {_LICENSE}|gpl)"),
    ("gpl", "gnu", "licence publique générale gnu"),
    ("gpl", "gnu", "licencia pública general (?:de )?gnu"),
    ("gfdl", "gnu", f"gnu free documentation {_LICENSE}"),
    ("gfdl", "gnu", "gnu lizenz für freie dokumentation"),
    ("apache", "apache", f"apache (?:software )?{_LICENSE}"),
    ("apache", "apache", "apache lizenz|licen(?:ce|cia) apache"),
    ("mit", "mit expat", f"(?:mit|expat) (?:style )?{_LICENSE}d?"),
    ("mit", "mit", "unter der mit lizenz|licen(?:se|ce|cia) mit"),
    ("x11", "x11", f"x11 {_LICENSE}"),
    ("bsd", "bsd", f"bsd (?:style )?(?:{_LICENSE}d?|lizenz)"),
    ("isc", "isc", f"isc {_LICENSE}"),
    ("mpl", "mozilla", f"mozilla public {_LICENSE}"),
    ("npl", "netscape", f"netscape public {_LICENSE}"),
    ("epl", "eclipse", f"eclipse public {_LICENSE}"),
    ("edl", "eclipse", f"eclipse distribution {_LICENSE}"),
    ("cpl", "common", f"common public {_LICENSE}"),
    ("cpal", "attribution", f"common public attribution {_LICENSE}"),
    ("ipl", "ibm", f"ibm public {_LICENSE}"),
    ("cddl", "distribution", f"common development and distribution {_LICENSE}"),
    ("eupl", "european", f"european union public {_LICENSE}"),
    (
        "artistic",
        "artistic",
        f"(?:perl|clarified|under the|terms of the) artistic {_LICENSE}",
    ),
    ("zlib", "zlib", f"zlib (?:libpng )?{_LICENSE}"),
    ("unlicense", "unlicense", "(?:the|identifier) unlicense"),
    ("ofl", "font", f"open font {_LICENSE}"),
    ("afl", "academic", f"academic free {_LICENSE}"),
    ("ms-pl", "microsoft", f"microsoft (?:public|permissive) {_LICENSE}"),
    ("ms-rl", "microsoft", f"microsoft reciprocal {_LICENSE}"),
    ("apsl", "apple", f"apple public source {_LICENSE}"),
    ("psf-2.0", "python psf", f"(?:python software foundation|psf) {_LICENSE}"),
    ("php", "php", f"php {_LICENSE}"),
    ("ruby", "ruby", f"ruby (?:s )?{_LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("openssl", "openssl", f"openssl {_LICENSE}"),
    ("oldap", "openldap", f"openldap public {_LICENSE}"),
    ("ncsa", "ncsa", f"ncsa open source {_LICENSE}"),
    ("lppl", "latex", f"latex project public {_LICENSE}"),
    ("zpl", "zope", f"zope public {_LICENSE}"),
    ("upl", "permissive", f"universal permissive {_LICENSE}"),
    ("sspl", "server", f"server side public {_LICENSE}"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{_LICENSE}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software (?:and document )?(?:notice and )?|document ){_LICENSE}",
    ),
    ("unicode", "unicode", f"unicode (?:inc )?{_LICENSE}"),
    ("nasa", "nasa", "nasa open source agreement"),
    ("mulanpsl", "mulan", f"mulan (?:psl|permissive software {_LICENSE})"),
    ("blueoak", "oak", f"blue oak model {_LICENSE}"),
    ("cern-ohl", "cern", f"cern (?:ohl|open hardware {_LICENSE})"),
    ("odbl", "database", f"open database {_LICENSE}"),
    ("odc-by", "commons odc", f"open data commons attribution {_LICENSE}|odc by"),
    ("pddl", "dedication", f"public domain dedication and {_LICENSE}"),
    ("ogl", "government", f"open government {_LICENSE}"),
    ("etalab", "ouverte", "licence ouverte"),
    ("dl-de", "datenlizenz", "datenlizenz deutschland"),
    ("lal", "art", f"free art {_LICENSE}|licence art libre"),
    ("opl", "publication", f"open publication {_LICENSE}"),
    ("openrail", "openrail responsible", f"openrail|responsible ai {_LICENSE}"),
    ("commons-clause", "commons", f"commons clause {_LICENSE} condition"),
    (
        "cc-by",
        "commons",
        "creative commons (?:attribution|namensnennung|paternité|atribución|reconocimiento)",
    ),
    ("cc-by", "cc", "cc by"),
    (
        "public-domain",
        "domain",
        "(?:released|placed|dedicated|put) (?:in|into|to) the public domain",
    ),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("proprietary", "agreement", f"end user {_LICENSE} agreement"),
]

# Abbreviations and boilerplate phrases, which may mention a license without applying it.
_HINT_RULES = [
    ("agpl", "agpl", "agpl"),
    ("lgpl", "lgpl", "lgpl"),
    ("gpl", "gpl", "gpl"),
    ("gfdl", "gfdl", "gfdl"),
    ("cddl", "cddl", "cddl"),
    ("eupl", "eupl", "eupl"),
    ("cecill", "cecill", "cecill"),
    ("odbl", "odbl", "odbl"),
    ("sspl", "sspl", "sspl"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("creative-commons", "commons", "creative commons"),
    ("creative-commons", "reserved", "some rights reserved"),
    ("public-domain", "domain", "(?:is|are) in the public domain"),
    ("public-domain", "gemeinfrei", "gemeinfrei"),
    ("public-domain", "domaine dominio", "dans le domaine public|de dominio público"),
    ("all-rights-reserved", "reserved", "all rights reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "réservés", "tous droits réservés"),
    ("all-rights-reserved", "reservados", "todos los derechos reservados"),
]

_CONFIDENCE_TIERS = (
    (1.0, _LICENSE_TEXT_RULES),
    (0.95, _URL_RULES),
    (0.9, _EXACT_NAME_RULES),
    (0.7, _NAME_RULES),
    (0.4, _HINT_RULES),
)

RULES = tuple(
    LicenseRule(label, tuple(keywords.split()), pattern, confidence)
    for confidence, tier in _CONFIDENCE_TIERS
    for label, keywords, pattern in tier
)

# Phrases counted wherever they occur, independently of rule matches.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
