"""Signatures of license notices, most specific first.

Each rule is a label, a keyword without which the text cannot match, and an
expression over the text's words: lower case, one space between words, no
punctuation, so "Version 2.0" reads "version 2 0".
"""

from __future__ import annotations

#: Opening or characteristic words of license texts and notices.
TEXTS = r"""
apache-2.0 | apache | licensed under the apache license version 2 0
apache-2.0 | apache | apache license version 2 0 january 2004
apache-2.0 | contributor | each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license
apache-2.0 | compliance | you may not use this file except in compliance with the license
apache-1.1 | apache | this product includes software developed by the apache software foundation
mit | permission | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
mit | merchantability | the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability
mit | copies | the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software
mit-0 | mit | mit no attribution
x11 | x consortium | except as contained in this notice the name of the x consortium shall not be used
bsd-4-clause | advertising | all advertising materials mentioning features or use of this software must display the following acknowledge?ment
bsd-3-clause | endorse | neither the name of (?:\S+ ){1,12}nor the names of (?:its|their) contributors may be used to endorse or promote products
bsd-3-clause | endorse | the name of the author may not be used to endorse or promote products derived from this software
bsd-2-clause | redistribution | redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met
0bsd | permission | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted$
isc | permission | permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice
agpl-3.0 | affero | gnu affero general public license version 3
agpl-3.0 | affero | gnu affero general public license
agpl-1.0 | affero | affero general public license version 1
lgpl-3.0 | lesser | gnu lesser general public license (?:as published by the free software foundation )?(?:either )?version 3
lgpl-2.1 | lesser | gnu lesser general public license (?:as published by the free software foundation )?(?:either )?version 2 1
lgpl-2.0 | library | gnu library general public license (?:as published by the free software foundation )?(?:either )?version 2
lgpl | lesser | lesser general public license
gpl-3.0-or-later | later | gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version
gpl-2.0-or-later | later | gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version
gpl-3.0 | general public | gnu general public license (?:v|version )3
gpl-3.0 | copyleft | the gnu general public license is a free copyleft license for software and other kinds of works
gpl-2.0 | general public | gnu general public license (?:v|version )2
gpl-1.0 | general public | gnu general public license (?:v|version )1
gpl-classpath | linking | linking this library statically or dynamically with other modules is making a combined work
mpl-2.0 | mozilla | this source code form is subject to the terms of the mozilla public license v 2 0
mpl-2.0 | mozilla | mozilla public license (?:v |version )?2 0
mpl-1.1 | mozilla | mozilla public license (?:v |version )?1 1
mpl-1.0 | mozilla | mozilla public license (?:v |version )?1 0
epl-2.0 | eclipse | eclipse public license (?:v |version )?2 0
epl-1.0 | eclipse | eclipse public license (?:v |version )?1 0
edl-1.0 | eclipse | eclipse distribution license (?:v |version )?1 0
cddl-1.1 | common development | common development and distribution license (?:cddl )?(?:v |version )?1 1
cddl-1.0 | common development | common development and distribution license (?:cddl )?(?:v |version )?1 0
cpl-1.0 | common public | common public license (?:v |version )?1 0
ipl-1.0 | ibm | ibm public license (?:v |version )?1 0
eupl-1.2 | european | european union public licen[cs]e (?:v |version )?1 2
eupl-1.1 | european | european union public licen[cs]e (?:v |version )?1 1
cecill-2.1 | cecill | cecill (?:free software license agreement )?(?:v |version )?2 1
cecill-b | cecill | cecill b free software license
cecill-c | cecill | cecill c free software license
artistic-2.0 | artistic | (?:the )?artistic license 2 0
artistic-1.0 | artistic | (?:the )?artistic license(?: 1 0)?
perl | perl | under the same terms as perl itself
python-2.0 | python | python software foundation license version 2
python-2.0 | python | psf license agreement for python
cnri-python | cnri | cnri open source license agreement
ruby | bsdl | you can redistribute it and or modify it under either the terms of the 2 clause bsdl
php-3.01 | php | php license version 3 01
zlib | misrepresented | the origin of this software must not be misrepresented you must not claim that you wrote the original software
zlib | altered | altered source versions must be plainly marked as such
libpng | libpng | libpng license version 2
bsl-1.0 | boost | boost software license version 1 0
bsl-1.0 | organization | permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license
unlicense | unencumbered | this is free and unencumbered software released into the public domain
wtfpl | do what the | do what the f\w*k you want to public license
beerware | beer | the beer ?ware license
cc0-1.0 | cc0 | cc0 1 0 universal
cc0-1.0 | waived | has waived all copyright and related or neighboring rights
cc-by-nc-nd-4.0 | commons | creative commons attribution non ?commercial no ?deriv(?:ative)?s 4 0
cc-by-nc-sa-4.0 | commons | creative commons attribution non ?commercial share ?alike 4 0
cc-by-nc-4.0 | commons | creative commons attribution non ?commercial 4 0
cc-by-nd-4.0 | commons | creative commons attribution no ?deriv(?:ative)?s 4 0
cc-by-sa-4.0 | commons | creative commons attribution share ?alike 4 0
cc-by-4.0 | commons | creative commons attribution 4 0
cc-by-sa-3.0 | commons | creative commons attribution share ?alike 3 0
cc-by-3.0 | commons | creative commons attribution 3 0
cc-by-nc-nd | creativecommons | creativecommons org licenses by nc nd
cc-by-nc-sa | creativecommons | creativecommons org licenses by nc sa
cc-by-nc | creativecommons | creativecommons org licenses by nc
cc-by-nd | creativecommons | creativecommons org licenses by nd
cc-by-sa | creativecommons | creativecommons org licenses by sa
cc-by | creativecommons | creativecommons org licenses by
cc0-1.0 | creativecommons | creativecommons org publicdomain zero
cc-by-nc-nd | cc by | cc by nc nd(?: [1-4] 0)?
cc-by-nc-sa | cc by | cc by nc sa(?: [1-4] 0)?
cc-by-nc | cc by | cc by nc(?: [1-4] 0)?
cc-by-nd | cc by | cc by nd(?: [1-4] 0)?
cc-by-sa | cc by | cc by sa(?: [1-4] 0)?
creative-commons | commons | (?:licensed|released|available|distributed) under (?:a |the )?creative commons(?: \S+){0,4} licen[cs]e
gfdl-1.3 | documentation | gnu free documentation license (?:v |version )?1 3
gfdl-1.2 | documentation | gnu free documentation license (?:v |version )?1 2
gfdl | documentation | gnu free documentation license
odbl-1.0 | database | open (?:data commons open )?database license
odc-by-1.0 | commons | open data commons attribution license
pddl-1.0 | public domain | open data commons public domain dedication
ogl-3.0 | government | open government licence v(?:ersion )?3 0
ogl | government | open government licence
ofl-1.1 | font | sil open font license version 1 1
ofl | font | sil open font license
ms-pl | microsoft | microsoft public license
ms-rl | microsoft | microsoft reciprocal license
ncsa | illinois | university of illinois ncsa open source license
openssl | openssl | this product includes software developed by the openssl project
unicode-dfs | unicode | unicode license agreement data files and software
upl-1.0 | universal permissive | universal permissive license (?:v |version )?1 0
postgresql | postgresql | postgresql license
afl-3.0 | academic | academic free license (?:v |version )?3 0
osl-3.0 | open software | open software license (?:v |version )?3 0
rpl-1.5 | reciprocal | reciprocal public license (?:v |version )?1 5
sspl-1.0 | server side | server side public license
busl-1.1 | business | business source license(?: 1 1)?
elastic-2.0 | elastic | elastic license (?:v |version )?2 0
commons-clause | clause | commons clause license condition
json | evil | the software shall be used for good not evil
openrail | rail | (?:creativeml |bigscience )?open ?rail(?: m)? license
llama | llama | llama \d?(?: \d)? ?community license
public-domain | public domain | (?:is|are|was|were|been) (?:placed |released |dedicated )?(?:in|into|to) the public domain
public-domain | no rights | no rights reserved
proprietary | confidential | proprietary and confidential
proprietary | written | (?:may not|must not) be (?:reproduced|copied|redistributed)(?: \S+){0,12} without (?:the )?(?:prior )?written (?:permission|consent)
proprietary | rewritten | this material may not be published broadcast rewritten or redistributed
"""

#: Names that notices give to licenses, by label; ``NOTICES`` turns each into expressions.
NAMES = r"""
apache-2.0 | apache | apache(?: software)?(?: license)?(?: version)?(?: v)? 2(?: 0)?
apache | apache | apache(?: software)? license
mit | mit | mit(?: open source)?(?: license)?
mit | expat | expat(?: open source)?(?: license)?
bsd-3-clause | bsd | (?:bsd 3 clause|3 clause bsd|new bsd|revised bsd|modified bsd)(?: license)?
bsd-2-clause | bsd | (?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd)(?: license)?
bsd | bsd | bsd(?: style)?(?: license)?
isc | isc | isc(?: license)?
agpl-3.0 | agpl | agpl(?: ?v?3(?: 0)?)?
lgpl-3.0 | lgpl | lgpl ?v?3(?: 0)?
lgpl-2.1 | lgpl | lgpl ?v?2 1
lgpl | lgpl | (?:gnu )?lgpl
gpl-3.0 | gpl | (?:gnu )?gpl ?v?3(?: 0)?
gpl-2.0 | gpl | (?:gnu )?gpl ?v?2(?: 0)?
gpl | gpl | (?:gnu )?gpl
mpl-2.0 | mpl | mpl ?v?2(?: 0)?
epl-2.0 | epl | epl ?v?2(?: 0)?
epl-1.0 | epl | epl ?v?1(?: 0)?
cddl | cddl | cddl(?: 1 [01])?
eupl | eupl | eupl(?: v?1 [12])?
zlib | zlib | zlib(?: license)?
bsl-1.0 | boost | boost(?: software)? license(?: 1 0)?
unlicense | unlicense | unlicense
wtfpl | wtfpl | wtfpl
cc0-1.0 | cc0 | cc0(?: 1 0)?
artistic-2.0 | artistic | artistic(?: license)? 2 0
ofl-1.1 | ofl | (?:sil )?ofl(?: 1 1)?
postgresql | postgresql | postgresql(?: license)?
python-2.0 | psf | psf(?: license)?
ms-pl | ms pl | ms pl
odbl-1.0 | odbl | odbl(?: 1 0)?
"""

#: How notices refer to a license by its name.
NOTICES = (
    "spdx license identifier {}",
    "(?:licensed|released|distributed|published|available|provided|covered) (?:under|by)"
    " (?:the )?(?:terms of (?:the )?)?{}",
    "(?:under|see|subject to) the (?:terms of the )?{} license",
    "license {}$",
)

#: Phrases reported wherever they stand, whatever else is found around them.
PHRASES = r"""
cc-by | cc by | cc by
gpl | general public license | general public license
reserved | all rights reserved | all rights reserved
"""


def parsed(table: str) -> list[tuple[str, str, str]]:
    """Label, keyword and expression of each line of a table."""
    return [tuple(x.strip() for x in line.split(" | ", 2)) for line in table.strip().splitlines()]
