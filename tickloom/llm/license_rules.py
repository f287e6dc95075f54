"""Regex patterns for detecting licenses and rights notices.

Patterns match normalized text, in which A-Z are lowercased and non-alphanumeric ASCII characters are
replaced with spaces. A space in a pattern matches any run of whitespace, and matches cover whole words.
A number that starts a sentence or list item is preceded by a newline so it is not parsed as a version.
"""

import re
from dataclasses import dataclass
from enum import IntEnum
from functools import cached_property


class MatchType(IntEnum):
    """The kind of evidence a pattern matches. The value is both its priority and its confidence in percent."""

    HINT = 30
    PHRASE = 50
    NAME = 70
    VARIANT = 75
    VERSION = 85
    LINK = 90
    WORDING = 95


@dataclass(frozen=True)
class LicensePattern:
    """A license regex that only runs on texts containing the word ``keyword``, which every match must include."""

    label: str
    keyword: str
    pattern: str
    evidence: MatchType

    @cached_property
    def regex(self) -> re.Pattern[bytes]:
        return re.compile(
            rb"(?<!\S)(?:%s)(?!\S)" % self.pattern.replace(" ", r"\s++").encode()
        )


# Each line has a label, a keyword and a pattern.
PHRASES = """
cc-by               cc            cc by
gpl                 general       general public license
reserved            reserved      all rights reserved
"""

HINTS = r"""
copyright           copyright     copyright( c |( )?©( )?| )(19|20)\d\d
copyright           ©             ©( )?(19|20)\d\d
copyright           copyright     protected by (international )?copyright
copyright           copyrighted   copyrighted (material|work|by)
copyright           geschützt     urheberrechtlich geschützt
copyright           auteur        protégée?s? par le droit d auteur
copyright           autor         protegid[oa]s? por derechos de autor
creative-commons    commons       creative commons
creative-commons    reserved      some rights reserved
copyleft            copyleft      copyleft
dual-licensed       dual          dual licen[cs]ed
fair-use            fair          fair use (notice|disclaimer|doctrine)
open-access         access        open access article distributed under
public-domain       domain        (is|are) in the public domain
trademark           trademark     is a (registered )?trademark of
patent              pending       patents? pending
"""

# Licenses that are usually cited with a version; each also gets a pattern for "name, version".
VERSIONED_NAMES = """
afl                 academic      academic free licen[cs]e
agpl                affero        (gnu )?affero (general public licen[cs]e|gpl)
agpl                agpl          (gnu )?agpl
apache              apache        apache (software )?licen[cs]e
apsl                apple         apple public source licen[cs]e
artistic            artistic      (perl )?artistic licen[cs]e
blue-oak            oak           blue oak model licen[cs]e
boost               boost         boost software licen[cs]e
busl                business      business source licen[cs]e
cc-by               commons       creative commons (attribution|namensnennung|atribución|paternité)
cc0                 cc0           cc0
cc0                 zero          (creative commons|cc) zero
cddl                cddl          cddl
cddl                distribution  common development and distribution licen[cs]e
cdla-permissive     permissive    (cdla|community data licen[cs]e agreement) permissive
cdla-sharing        sharing       (cdla|community data licen[cs]e agreement) sharing
cecill              cecill        cecill
cern-ohl            cern          cern (ohl|open hardware licen[cs]e)
cpal                attribution   common public attribution licen[cs]e
cpl                 common        common public licen[cs]e
cpol                project       code project open licen[cs]e
dl-de               datenlizenz   datenlizenz deutschland( namensnennung| zero)?
ecl                 educational   educational community licen[cs]e
edl                 eclipse       eclipse distribution licen[cs]e
efl                 eiffel        eiffel forum licen[cs]e
elastic             elastic       elastic licen[cs]e
epl                 eclipse       eclipse public licen[cs]e
erlang              erlang        erlang public licen[cs]e
etalab              ouverte       licence ouverte
eupl                eupl          eupl
eupl                european      european union public licen[cs]e
free-art            art           free art licen[cs]e|licence art libre
fsl                 functional    functional source licen[cs]e
gfdl                documentation (gnu )?free documentation licen[cs]e
gfdl                gfdl          gfdl
gpl                 general       gnu general public licen[cs]e|general public licence
gpl                 gpl           (gnu )?gpl
gpl                 générale      licence publique générale( gnu)?
gpl                 pública       licencia pública general( de)?( gnu)?
hippocratic         hippocratic   hippocratic licen[cs]e
ibm-pl              ibm           ibm public licen[cs]e
ipa                 ipa           ipa font licen[cs]e
lgpl                lesser        (gnu )?lesser (general public licen[cs]e|gpl)
lgpl                library       (gnu )?library general public licen[cs]e
lgpl                lgpl          (gnu )?lgpl
lppl                latex         latex project public licen[cs]e
lucent              lucent        lucent public licen[cs]e
mpl                 mozilla       mozilla public licen[cs]e
mulan               mulan         mulan (psl|permissive software licen[cs]e)
nasa                nasa          nasa open source agreement
nlod                norwegian     norwegian licen[cs]e for open government data
npl                 netscape      netscape public licen[cs]e
odbl                database      open database licen[cs]e
odbl                odbl          odbl
odc-by              commons       open data commons attribution licen[cs]e
ofl                 font          (sil )?open font licen[cs]e
ogl                 government    open government licen[cs]e
open-game           game          open game licen[cs]e
open-publication    publication   open publication licen[cs]e
openldap            openldap      openldap public licen[cs]e
osl                 software      open software licen[cs]e
pddl                dedication    public domain dedication and licen[cs]e
php                 php           php licen[cs]e
polyform            polyform      polyform (noncommercial|strict|shield|small business) licen[cs]e
python              python        python software foundation licen[cs]e
qpl                 q             q public licen[cs]e
rpl                 reciprocal    reciprocal public licen[cs]e
sissl               sun           sun industry standards source licen[cs]e
sspl                server        server side public licen[cs]e
sun-pl              sun           sun public licen[cs]e
upl                 permissive    universal permissive licen[cs]e
zpl                 zope          zope public licen[cs]e
"""

NAMES = """
beerware            beer          beer ware licen[cs]e
beerware            beerware      beerware
bsd                 bsd           bsd (style )?licen[cs]ed?
commons-clause      clause        commons clause
confidential        confidential  (proprietary|private) and confidential|confidential and proprietary
curl                curl          curl licen[cs]e
eula                agreement     end user licen[cs]e agreement
freetype            freetype      freetype (project )?licen[cs]e
hpnd                historical    historical permission notice and disclaimer
icu                 icu           icu licen[cs]e
imagemagick         imagemagick   imagemagick licen[cs]e
isc                 isc           isc licen[cs]ed?
libpng              libpng        libpng licen[cs]e
miros               miros         miros licen[cs]e
mit                 mit           mit (style )?licen[cs]ed?|licen[cs]ed under (the )?mit
mit                 expat         expat licen[cs]e
ms-pl               microsoft     microsoft public licen[cs]e
ms-rl               microsoft     microsoft reciprocal licen[cs]e
ncsa                ncsa          ncsa open source licen[cs]e
no-ai-training      noai          noai
no-ai-training      training      not be used for (the )?(ai training|training (of )?(ai|machine learning))
no-ai-training      mining        text and data mining (is prohibited|rights (are )?reserved)
no-reproduction     reproduced    (may|must|shall) not be (copied or )?reproduced
no-reproduction     unauthorized  unauthorized (copying|reproduction|distribution) is (strictly )?prohibited
no-reproduction     permission    without (the )?(prior|express) written permission
no-reproduction     nachdruck     nachdruck (verboten|nur mit genehmigung)
no-reproduction     interdite     reproduction interdite
no-reproduction     prohibida     prohibida (su|la) reproducción
non-commercial      commercial    for non commercial (use|purposes) only|not for commercial use
non-commercial      personal      for personal use only
non-commercial      research      for (academic )?research (use|purposes) only
openrail            openrail      (creativeml )?openrail
openssl             openssl       openssl licen[cs]e
postgresql          postgresql    postgresql licen[cs]e
public-domain       domain        (released|dedicated|placed) (in|into|to) the public domain
public-domain       domain        public domain mark
public-domain       gemeinfrei    gemeinfrei
reserved            vorbehalten   alle rechte vorbehalten
reserved            réservés      tous droits réservés
reserved            reservados    todos (los derechos|os direitos) reservados
reserved            riservati     tutti i diritti (sono )?riservati
reserved            voorbehouden  alle rechten voorbehouden
reserved            zastrzeżone   wszelkie prawa zastrzeżone
reserved            защищены      (Все|все) права защищены
ruby                ruby          ruby licen[cs]e
sleepycat           sleepycat     sleepycat licen[cs]e
unicode             unicode       unicode (inc )?licen[cs]e
unlicense           unlicense     unlicense
vim                 vim           vim licen[cs]e
w3c                 w3c           w3c (software|document) (notice and |and document )?licen[cs]e
wtfpl               wtfpl         wtfpl
x11                 x11           x11 licen[cs]e
zlib                zlib          zlib (libpng )?licen[cs]e
"""

# Names that extend another license's name and must take precedence over it. They may also have a version.
VARIANTS = """
0bsd                0bsd          0bsd
0bsd                bsd           (bsd zero clause|zero clause bsd)( licen[cs]e)?
bsd-2-clause        bsd           (bsd (2|two) clause|((2|two) clause|simplified) bsd)( licen[cs]e)?
bsd-3-clause        bsd           (bsd (3|three) clause|((3|three) clause|new|modified) bsd)( licen[cs]e)?
bsd-4-clause        bsd           (bsd (4|four) clause|((4|four) clause|original) bsd)( licen[cs]e)?
cc-by-nc            nc            cc by nc
cc-by-nc-nd         nc            cc by nc nd
cc-by-nc-sa         nc            cc by nc sa
cc-by-nd            cc            cc by nd
cc-by-sa            cc            cc by sa
cc-by-nc            commons       creative commons attribution non( )?commercial
cc-by-nc-nd         commons       creative commons attribution non( )?commercial no( )?deriv(ative)?s
cc-by-nc-sa         commons       creative commons attribution non( )?commercial share( )?alike
cc-by-nd            commons       creative commons attribution no( )?deriv(ative)?s
cc-by-sa            commons       creative commons attribution share( )?alike
cc-by-sa            commons       creative commons namensnennung weitergabe unter gleichen bedingungen
cecill-b            cecill        cecill b
cecill-c            cecill        cecill c
classpath-exception classpath     classpath exception
llvm-exception      llvm          llvm exceptions?
mit-0               attribution   mit no attribution( licen[cs]e)?
nposl               profit        non profit open software licen[cs]e
"""

VERSION = r"(?<!\n)(?P<major>\d)( (?<!\n)(?P<minor>\d))?"

VERSIONS = f"""
agpl-3.0            agplv3        agplv3
apache              apache        apache (?<!\\n)(?P<major>[12]) (?P<minor>[01])( licen[cs]e)?
cc-by               cc            cc by {VERSION}
epl                 epl           epl {VERSION}
gpl-2.0             gplv2         gplv2
gpl-3.0             gplv3         gplv3
lgpl-2.1            lgplv2        lgplv2 1
lgpl-3.0            lgplv3        lgplv3
mpl                 mpl           mpl {VERSION}
ofl                 ofl           ofl {VERSION}
"""

LINKS = f"""
agpl                gnu           gnu org licenses agpl( {VERSION})?
apache              apache        apache org licenses license {VERSION}
boost-1.0           boost         boost org license 1 0
bsd-2-clause        opensource    opensource org licenses? bsd 2 clause
bsd-3-clause        opensource    opensource org licenses? bsd 3 clause
cc-by               licenses      creativecommons org licenses by {VERSION}
cc-by-nc            licenses      creativecommons org licenses by nc {VERSION}
cc-by-nc-nd         licenses      creativecommons org licenses by nc nd {VERSION}
cc-by-nc-sa         licenses      creativecommons org licenses by nc sa {VERSION}
cc-by-nd            licenses      creativecommons org licenses by nd {VERSION}
cc-by-sa            licenses      creativecommons org licenses by sa {VERSION}
cc0                 publicdomain  creativecommons org publicdomain zero {VERSION}
epl                 eclipse       eclipse org legal epl( {VERSION})?
gfdl                gnu           gnu org (licenses|copyleft) fdl( {VERSION})?
gpl                 gnu           gnu org (licenses|copyleft) gpl( {VERSION})?
isc                 spdx          spdx license identifier isc
lgpl                gnu           gnu org licenses lgpl( {VERSION})?
mit                 opensource    opensource org licenses? mit
mit                 spdx          spdx license identifier mit
mit-0               spdx          spdx license identifier mit 0
mpl                 mozilla       mozilla org mpl( {VERSION})?
odbl                odbl          opendatacommons org licenses odbl( {VERSION})?
ofl                 sil           scripts sil org ofl
public-domain       publicdomain  creativecommons org publicdomain mark
unlicense           unlicense     unlicense org
zlib                spdx          spdx license identifier zlib
"""

LICENSE_TEXTS = """
apache              compliance    you may not use this file except in compliance with the license
beerware            beer          you can buy me a beer in return
boost               organization  permission is hereby granted free of charge to any person or organization
bsd                 binary        redistribution and use in source and binary forms
bsd-3-clause        endorse       be used to endorse or promote products derived from this software
bsd-4-clause        advertising   all advertising materials mentioning features or use of this software
cc0                 waived        has waived all copyright and related or neighboring rights
gfdl                invariant     with no invariant sections no front cover texts
gpl                 foundation    gnu general public license as published by the free software foundation
isc                 fee           distribute this software for any purpose with or without fee
mit                 obtaining     permission is hereby granted free of charge to any person obtaining a copy
mpl                 mpl           if a copy of the mpl was not distributed with this file
no-reproduction     reproduced    no part of this (book|publication|work|document) may be reproduced
openssl             openssl       includes software developed by the openssl project
unlicense           unencumbered  free and unencumbered software released into the public domain
zlib                origin        the origin of this software must not be misrepresented
"""

# GNU license headers state the version after the publisher, not directly after the license name.
GNU_HEADERS = """
agpl                affero        gnu affero general public license
gpl                 general       gnu general public license
lgpl                lesser        gnu lesser general public license
lgpl                library       gnu library general public license
"""
GNU_HEADER_TEMPLATE = (
    "{} as published by the free software foundation (either )?version "
)


def _signatures(
    table: str, match_type: MatchType, template: str = "{}"
) -> list[LicensePattern]:
    rows = (line.split(maxsplit=2) for line in table.strip().splitlines())
    return [
        LicensePattern(label, keyword, template.format(pattern), match_type)
        for label, keyword, pattern in rows
    ]


LICENSE_PATTERNS = (
    *_signatures(GNU_HEADERS, MatchType.WORDING, GNU_HEADER_TEMPLATE + VERSION),
    *_signatures(LICENSE_TEXTS, MatchType.WORDING),
    *_signatures(LINKS, MatchType.LINK),
    *_signatures(VERSIONS, MatchType.VERSION),
    *_signatures(VARIANTS, MatchType.VERSION, "({}) (version |v |v)?" + VERSION),
    *_signatures(VERSIONED_NAMES, MatchType.VERSION, "({}) (version |v |v)?" + VERSION),
    *_signatures(VARIANTS, MatchType.VARIANT),
    *_signatures(VERSIONED_NAMES, MatchType.NAME),
    *_signatures(NAMES, MatchType.NAME),
    *_signatures(PHRASES, MatchType.PHRASE),
    *_signatures(HINTS, MatchType.HINT),
)
