"""The signature rules of the license scan, most important first.

A rule is (label, keyword, pattern).  Patterns are matched against lower-case
words with single spaces between them, so ``Apache-2.0`` reads ``apache 2 0``.
They begin and end with whole words.  ``<v>`` stands for an optional
``version`` or ``v`` before a number, ``<gnu>`` for an optional ``gnu``.  A text without the keyword is never
searched for the pattern.
"""

from __future__ import annotations

#: Sentences of the licenses' own texts.
TEXTS = [
    ("mit", "permission is hereby granted free of charge", r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mit", "the software is provided as is", r"the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability"),
    ("isc", "permission to use copy modify and", r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided that"),
    ("0bsd", "permission to use copy modify and", r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software"),
    ("bsd-4-clause", "all advertising materials", r"all advertising materials mentioning features or use of this software must display"),
    ("bsd-3-clause", "endorse or promote products", r"neither the names? of (?:\S+ ){1,20}may be used to endorse or promote products derived from this software"),
    ("bsd-2-clause", "redistributions in binary form", r"redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer"),
    ("bsd", "redistribution and use in source", r"redistribution and use in source and binary forms with or without modification are permitted provided that"),
    ("json", "used for good not evil", r"the software shall be used for good not evil"),
    ("beerware", "you can buy me a beer", r"you think this stuff is worth it you can buy me a beer"),
    ("wtfpl", "you just do what the", r"you just do what the fuck you want to"),
    ("unlicense", "free and unencumbered software", r"this is free and unencumbered software released into the public domain"),
    ("zlib", "the origin of this software", r"the origin of this software must not be misrepresented you must not claim that you wrote the original software"),
    ("bsl-1.0", "obtaining a copy of the software", r"to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"),
    ("gpl", "gnu general public license", r"you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("lgpl", "lesser general public license", r"you can redistribute it and or modify it under the terms of the gnu lesser general public license"),
    ("agpl", "affero general public license", r"you can redistribute it and or modify it under the terms of the gnu affero general public license"),
    ("apache-2.0", "you may not use this file except", r"you may not use this file except in compliance with the license"),
    ("mpl-2.0", "source code form is subject to", r"this source code form is subject to the terms of the mozilla public license <v>2 0"),
    ("mpl-1.1", "mozilla public license", r"the contents of this file are subject to the mozilla public license <v>1 1"),
    ("epl-1.0", "eclipse public license", r"made available under the terms of the eclipse public license <v>1 0"),
    ("epl-2.0", "eclipse public license", r"made available under the terms of the eclipse public license <v>2 0"),
    ("cddl-1.0", "common development and distribution", r"the contents of this file are subject to the terms of the common development and distribution license"),
    ("gfdl", "free documentation license", r"permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license"),
    ("cc0-1.0", "waived all copyright", r"has waived all copyright and related or neighboring rights"),
    ("ofl-1.1", "open font license", r"this font software is licensed under the sil open font license <v>1 1"),
    ("openssl", "openssl toolkit", r"this product includes software developed by the openssl project for use in the openssl toolkit"),
    ("apache-1.1", "apache software foundation", r"this product includes software developed by the apache software foundation"),
    ("php-3.01", "this product includes php", r"this product includes php software freely available from"),
    ("ncsa", "deal with the software", r"to deal with the software without restriction including without limitation the rights"),
    ("postgresql", "without a written agreement", r"for any purpose without fee and without a written agreement is hereby granted"),
    ("proprietary", "confidential and proprietary", r"(?:is|are) the confidential and proprietary (?:information|property) of"),
]

#: Names with a version or another detail that settles the terms.
VERSIONS = [
    ("agpl-3.0-or-later", "affero", r"<gnu>affero general public license <v>3(?: 0)? or (?:\S+ ){0,4}later"),
    ("agpl-3.0", "affero", r"<gnu>affero general public license <v>3(?: 0)?"),
    ("agpl-1.0", "affero", r"<gnu>affero general public license <v>1(?: 0)?"),
    ("agpl-3.0", "agpl", r"agpl ?<v>3(?: 0)?|agplv3"),
    ("lgpl-3.0-or-later", "lesser", r"<gnu>lesser general public license <v>3(?: 0)? or (?:\S+ ){0,4}later"),
    ("lgpl-3.0", "lesser", r"<gnu>lesser general public license <v>3(?: 0)?"),
    ("lgpl-2.1-or-later", "lesser", r"<gnu>lesser general public license <v>2 1 or (?:\S+ ){0,4}later"),
    ("lgpl-2.1", "lesser", r"<gnu>lesser general public license <v>2 1"),
    ("lgpl-2.0", "library general", r"<gnu>library general public license <v>2(?: 0)?"),
    ("lgpl-3.0", "lgpl", r"lgpl ?<v>3(?: 0)?|lgplv3"),
    ("lgpl-2.1", "lgpl", r"lgpl ?<v>2 1|lgplv2 1"),
    ("gpl-3.0-or-later", "general public", r"<gnu>general public license <v>3(?: 0)? or (?:\S+ ){0,4}later"),
    ("gpl-3.0", "general public", r"<gnu>general public license <v>3(?: 0)?"),
    ("gpl-2.0-or-later", "general public", r"<gnu>general public license <v>2(?: 0)? or (?:\S+ ){0,4}later"),
    ("gpl-2.0", "general public", r"<gnu>general public license <v>2(?: 0)?"),
    ("gpl-1.0", "general public", r"<gnu>general public license <v>1(?: 0)?"),
    ("gpl-2.0-classpath", "classpath exception", r"<gnu>general public license (?:\S+ ){0,6}with (?:the )?classpath exception"),
    ("gpl-3.0", "gpl", r"gpl ?<v>3(?: 0)?|gplv3"),
    ("gpl-2.0", "gpl", r"gpl ?<v>2(?: 0)?|gplv2"),
    ("apache-2.0", "apache", r"apache (?:software |public )?licen[sc]e <v>2(?: 0)?"),
    ("apache-2.0", "apache", r"apache <v>2(?: 0)?(?: licen[sc]e)?"),
    ("apache-2.0", "apache org licenses", r"(?:www )?apache org licenses license 2 0"),
    ("apache-1.1", "apache", r"apache (?:software )?licen[sc]e <v>1 1"),
    ("apache-1.0", "apache", r"apache (?:software )?licen[sc]e <v>1 0"),
    ("bsd-4-clause", "clause", r"(?:4|four) clause bsd|bsd (?:4|four) clause"),
    ("bsd-3-clause", "clause", r"(?:3|three) clause bsd|bsd (?:3|three) clause"),
    ("bsd-2-clause", "clause", r"(?:2|two) clause bsd|bsd (?:2|two) clause"),
    ("bsd-3-clause", "bsd", r"(?:new|modified|revised) bsd(?: licen[sc]e)?"),
    ("bsd-2-clause", "bsd", r"(?:simplified|freebsd) (?:bsd )?licen[sc]e"),
    ("0bsd", "bsd", r"zero clause bsd|bsd zero clause"),
    ("mpl-2.0", "mozilla", r"mozilla public licen[sc]e <v>2(?: 0)?"),
    ("mpl-1.1", "mozilla", r"mozilla public licen[sc]e <v>1 1"),
    ("mpl-1.0", "mozilla", r"mozilla public licen[sc]e <v>1 0"),
    ("mpl-2.0", "mpl", r"mpl <v>2(?: 0)?"),
    ("epl-2.0", "eclipse", r"eclipse public licen[sc]e <v>2(?: 0)?"),
    ("epl-1.0", "eclipse", r"eclipse public licen[sc]e <v>1(?: 0)?"),
    ("cddl-1.1", "distribution license", r"common development and distribution license <v>1 1"),
    ("cddl-1.0", "distribution license", r"common development and distribution license <v>1 0"),
    ("eupl-1.2", "european union public", r"european union public licen[sc]e <v>1 2"),
    ("eupl-1.1", "european union public", r"european union public licen[sc]e <v>1 1"),
    ("artistic-2.0", "artistic", r"artistic licen[sc]e <v>2(?: 0)?"),
    ("artistic-1.0", "artistic", r"artistic licen[sc]e <v>1(?: 0)?"),
    ("osl-3.0", "open software license", r"open software license <v>3(?: 0)?"),
    ("afl-3.0", "academic free license", r"academic free license <v>3(?: 0)?"),
    ("gfdl-1.3", "free documentation", r"<gnu>free documentation license <v>1 3"),
    ("gfdl-1.2", "free documentation", r"<gnu>free documentation license <v>1 2"),
    ("cecill-2.1", "cecill", r"cecill(?: free software license agreement)? <v>2 1"),
    ("bsl-1.0", "boost", r"boost software licen[sc]e <v>1(?: 0)?"),
    ("ofl-1.1", "open font license", r"open font license <v>1 1"),
    ("php-3.01", "php", r"php licen[sc]e <v>3 01"),
    ("lppl-1.3c", "latex project public", r"latex project public license <v>1 3c?"),
    ("ms-pl", "microsoft public", r"microsoft public licen[sc]e"),
    ("ms-rl", "microsoft reciprocal", r"microsoft reciprocal licen[sc]e"),
    ("upl-1.0", "universal permissive", r"universal permissive license(?: <v>1(?: 0)?)?"),
    ("cc-by-nc-nd-4.0", "nd", r"cc by nc nd <v>4(?: 0)?"),
    ("cc-by-nc-nd-3.0", "nd", r"cc by nc nd <v>3(?: 0)?"),
    ("cc-by-nc-sa-4.0", "sa", r"cc by nc sa <v>4(?: 0)?"),
    ("cc-by-nc-sa-3.0", "sa", r"cc by nc sa <v>3(?: 0)?"),
    ("cc-by-nc-4.0", "cc by nc", r"cc by nc <v>4(?: 0)?"),
    ("cc-by-nc-3.0", "cc by nc", r"cc by nc <v>3(?: 0)?"),
    ("cc-by-nd-4.0", "cc by nd", r"cc by nd <v>4(?: 0)?"),
    ("cc-by-nd-3.0", "cc by nd", r"cc by nd <v>3(?: 0)?"),
    ("cc-by-sa-4.0", "cc by sa", r"cc by sa <v>4(?: 0)?"),
    ("cc-by-sa-3.0", "cc by sa", r"cc by sa <v>3(?: 0)?"),
    ("cc-by-sa-2.5", "cc by sa", r"cc by sa <v>2 5"),
    ("cc-by-4.0", "cc by", r"cc by <v>4(?: 0)?"),
    ("cc-by-3.0", "cc by", r"cc by <v>3(?: 0)?"),
    ("cc-by-2.5", "cc by", r"cc by <v>2 5"),
    ("cc-by-2.0", "cc by", r"cc by <v>2(?: 0)?"),
    ("cc-by-nc-nd-4.0", "creative commons", r"creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?(?: international)? <v>4(?: 0)?"),
    ("cc-by-nc-sa-4.0", "creative commons", r"creative commons attribution non ?commercial share ?alike(?: international)? <v>4(?: 0)?"),
    ("cc-by-nc-4.0", "creative commons", r"creative commons attribution non ?commercial(?: international)? <v>4(?: 0)?"),
    ("cc-by-nd-4.0", "creative commons", r"creative commons attribution no ?deriv(?:ative)?s?(?: international)? <v>4(?: 0)?"),
    ("cc-by-sa-4.0", "creative commons", r"creative commons attribution share ?alike(?: international)? <v>4(?: 0)?"),
    ("cc-by-sa-3.0", "creative commons", r"creative commons attribution share ?alike(?: unported)? <v>3(?: 0)?"),
    ("cc-by-4.0", "creative commons", r"creative commons attribution(?: international)? <v>4(?: 0)?"),
    ("cc-by-3.0", "creative commons", r"creative commons attribution(?: unported)? <v>3(?: 0)?"),
    ("cc0-1.0", "cc0", r"cc0(?: <v>1(?: 0)?)?(?: universal)?"),
    ("cc0-1.0", "creative commons zero", r"creative commons zero(?: <v>1(?: 0)?)?(?: universal)?"),
    ("cc-by-4.0", "creativecommons org", r"creativecommons org licenses by 4 0"),
    ("cc-by-sa-4.0", "creativecommons org", r"creativecommons org licenses by sa 4 0"),
    ("cc-by-nc-4.0", "creativecommons org", r"creativecommons org licenses by nc 4 0"),
    ("cc0-1.0", "creativecommons org", r"creativecommons org publicdomain zero 1 0"),
]

#: Names of families whose version is not given.
NAMES = [
    ("agpl", "affero", r"<gnu>affero general public licen[sc]e|gnu affero gpl"),
    ("agpl", "agpl", r"agpl"),
    ("lgpl", "general public", r"<gnu>(?:lesser|library) general public licen[sc]e"),
    ("lgpl", "lgpl", r"lgpl"),
    ("gpl", "general public", r"<gnu>general public licen[sc]e"),
    ("gpl", "gpl", r"<gnu>gpl"),
    ("gfdl", "documentation license", r"<gnu>free documentation license"),
    ("apache", "apache", r"apache (?:software |public )?licen[sc]e"),
    ("mit", "mit", r"mit (?:x11 |expat )?licen[sc]ed?|licen[sc]ed under (?:the )?mit"),
    ("mit", "expat", r"expat licen[sc]e"),
    ("x11", "x11", r"x11 licen[sc]e"),
    ("isc", "isc", r"isc licen[sc]e"),
    ("bsd", "bsd", r"(?:original )?bsd (?:style )?licen[sc]ed?"),
    ("mpl", "mozilla", r"mozilla public licen[sc]e"),
    ("epl", "eclipse", r"eclipse public licen[sc]e"),
    ("cddl", "distribution license", r"common development and distribution license"),
    ("cpl-1.0", "common public", r"common public license"),
    ("eupl", "european union public", r"european union public licen[sc]e"),
    ("eupl", "eupl", r"eupl"),
    ("artistic", "artistic", r"artistic licen[sc]e"),
    ("zlib", "zlib", r"zlib(?: libpng)? licen[sc]e"),
    ("libpng", "libpng", r"libpng licen[sc]e"),
    ("bsl-1.0", "boost", r"boost software licen[sc]e"),
    ("unlicense", "unlicense", r"(?:the )?unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("ofl-1.1", "open font", r"(?:sil )?open font licen[sc]e"),
    ("psf", "python", r"python (?:software foundation )?licen[sc]e"),
    ("ruby", "ruby", r"ruby licen[sc]e"),
    ("php-3.01", "php", r"php licen[sc]e"),
    ("openssl", "openssl", r"openssl licen[sc]e"),
    ("postgresql", "postgresql", r"postgresql licen[sc]e"),
    ("ncsa", "illinois", r"university of illinois(?: ncsa)? open source license"),
    ("w3c", "w3c", r"w3c (?:software )?(?:notice and )?licen[sc]e"),
    ("vim", "vim", r"vim licen[sc]e"),
    ("zpl-2.1", "zope", r"zope public licen[sc]e"),
    ("qpl-1.0", "q public", r"q public licen[sc]e"),
    ("sleepycat", "sleepycat", r"sleepycat licen[sc]e"),
    ("apsl-2.0", "apple public", r"apple public source licen[sc]e"),
    ("cecill", "cecill", r"cecill"),
    ("lppl", "latex project public", r"latex project public licen[sc]e"),
    ("odbl-1.0", "open database", r"open database licen[sc]e|open data commons open database licen[sc]e"),
    ("odc-by-1.0", "open data commons", r"open data commons attribution licen[sc]e"),
    ("pddl-1.0", "public domain dedication", r"public domain dedication and licen[sc]e"),
    ("ogl-uk-3.0", "open government", r"open government licen[sc]e"),
    ("etalab-2.0", "licence ouverte", r"licence ouverte"),
    ("dl-de-by-2.0", "datenlizenz deutschland", r"datenlizenz deutschland"),
    ("sspl-1.0", "server side public", r"server side public licen[sc]e"),
    ("busl-1.1", "business source", r"business source licen[sc]e"),
    ("elastic-2.0", "elastic license", r"elastic license"),
    ("commons-clause", "commons clause", r"commons clause"),
    ("openrail", "openrail", r"(?:creativeml )?openrail(?: m)?"),
    ("cc-by-nc-nd", "nd", r"cc by nc nd"),
    ("cc-by-nc-sa", "sa", r"cc by nc sa"),
    ("cc-by-nc", "cc by nc", r"cc by nc"),
    ("cc-by-nd", "cc by nd", r"cc by nd"),
    ("cc-by-sa", "cc by sa", r"cc by sa"),
    ("cc-by", "cc by", r"cc by"),
    ("cc-by-nc", "creative commons", r"creative commons attribution non ?commercial"),
    ("cc-by-sa", "creative commons", r"creative commons attribution share ?alike"),
    ("cc-by", "creative commons", r"creative commons attribution"),
    ("cc", "creative commons", r"creative commons(?: licen[sc]ed?)?"),
]

#: Wording that says something about the terms, but names none.
MENTIONS = [
    ("proprietary", "all rights reserved", r"all rights reserved"),
    ("proprietary", "alle rechte vorbehalten", r"alle rechte vorbehalten"),
    ("proprietary", "tous droits", r"tous droits réservés"),
    ("proprietary", "todos los derechos", r"todos los derechos reservados"),
    ("proprietary", "may not be reproduced", r"may not be reproduced (?:\S+ ){0,12}without (?:\S+ ){0,4}permission"),
    ("public-domain", "public domain", r"(?:in|into|to) the public domain"),
    ("public-domain", "gemeinfrei", r"gemeinfrei(?:e|er|es|en)?"),
    ("royalty-free", "royalty free", r"royalty free(?: licen[sc]e)?"),
    ("non-commercial", "commercial", r"(?:for )?non ?commercial (?:use|purposes) only"),
]
