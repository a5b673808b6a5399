"""Which licences a text declares, recognised sentence by sentence.

Licence texts and notices vary in line breaks, comment signs, names and years, but
their sentences are few. Text is first normalised to lower-case words; each known
sentence in it becomes an identifier, in order; and ordered rules turn runs of
identifiers into licences (longer runs first, each identifier used once). Sentences
that no rule uses are reported as loose ends, so a shortened or altered licence text
is seen rather than guessed.

Everything runs as built-in Spark functions on each row; no rows are shuffled.

Defined cases: a missing or empty text declares nothing; a licence named several times
is listed once; texts are searched whole; other columns are kept as they are.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# SPDX identifiers and the names by which notices refer to them, as normalised words
NAMES = {
    "0BSD": ["zero clause bsd license", "0bsd license"],
    "AGPL-3.0": ["gnu affero general public license version 3", "gnu affero general public license v3", "agpl 3 0", "agplv3"],
    "Apache-2.0": ["apache license version 2 0", "apache license 2 0", "apache 2 0 license", "apache 2 0", "apache license v2 0"],
    "Apache-1.1": ["apache license version 1 1", "apache software license 1 1", "apache license 1 1"],
    "Artistic-1.0": ["artistic license 1 0"],
    "Artistic-2.0": ["artistic license 2 0"],
    "BSD-2-Clause": ["bsd 2 clause license", "2 clause bsd license", "simplified bsd license", "bsd 2 clause"],
    "BSD-3-Clause": ["bsd 3 clause license", "3 clause bsd license", "new bsd license", "revised bsd license", "bsd 3 clause"],
    "BSD-4-Clause": ["bsd 4 clause license", "4 clause bsd license", "original bsd license", "bsd 4 clause"],
    "BSL-1.0": ["boost software license version 1 0", "boost software license 1 0", "bsl 1 0"],
    "CC0-1.0": ["creative commons zero v1 0 universal", "cc0 1 0 universal", "cc0 1 0", "cc0"],
    "CC-BY-3.0": ["creative commons attribution 3 0", "cc by 3 0"],
    "CC-BY-4.0": ["creative commons attribution 4 0 international", "creative commons attribution 4 0", "cc by 4 0"],
    "CC-BY-NC-4.0": ["creative commons attribution noncommercial 4 0 international", "creative commons attribution noncommercial 4 0", "cc by nc 4 0"],
    "CC-BY-NC-ND-4.0": ["creative commons attribution noncommercial noderivatives 4 0", "cc by nc nd 4 0"],
    "CC-BY-NC-SA-4.0": ["creative commons attribution noncommercial sharealike 4 0", "cc by nc sa 4 0"],
    "CC-BY-ND-4.0": ["creative commons attribution noderivatives 4 0", "cc by nd 4 0"],
    "CC-BY-SA-3.0": ["creative commons attribution sharealike 3 0", "cc by sa 3 0"],
    "CC-BY-SA-4.0": ["creative commons attribution sharealike 4 0 international", "creative commons attribution sharealike 4 0", "cc by sa 4 0"],
    "CDDL-1.0": ["common development and distribution license version 1 0", "common development and distribution license 1 0", "cddl 1 0"],
    "CDDL-1.1": ["common development and distribution license version 1 1", "common development and distribution license 1 1", "cddl 1 1"],
    "CPL-1.0": ["common public license version 1 0", "common public license 1 0", "cpl 1 0"],
    "EPL-1.0": ["eclipse public license version 1 0", "eclipse public license 1 0", "eclipse public license v 1 0", "epl 1 0"],
    "EPL-2.0": ["eclipse public license version 2 0", "eclipse public license 2 0", "eclipse public license v 2 0", "epl 2 0"],
    "EUPL-1.2": ["european union public licence version 1 2", "european union public license version 1 2", "european union public licence 1 2", "eupl 1 2", "eupl v1 2"],
    "GPL-2.0": ["gnu general public license version 2", "gnu general public license v2", "gnu gpl version 2", "gpl version 2", "gpl 2 0", "gplv2"],
    "GPL-3.0": ["gnu general public license version 3", "gnu general public license v3", "gnu gpl version 3", "gpl version 3", "gpl 3 0", "gplv3"],
    "ISC": ["isc license"],
    "LGPL-2.1": ["gnu lesser general public license version 2 1", "gnu lesser general public license v2 1", "lgpl 2 1", "lgplv2 1"],
    "LGPL-3.0": ["gnu lesser general public license version 3", "gnu lesser general public license v3", "lgpl 3 0", "lgplv3"],
    "MIT": ["mit license", "expat license", "mit"],
    "MIT-0": ["mit no attribution license", "mit 0 license", "mit 0"],
    "MPL-1.1": ["mozilla public license version 1 1", "mozilla public license v 1 1", "mozilla public license 1 1", "mpl 1 1"],
    "MPL-2.0": ["mozilla public license version 2 0", "mozilla public license v 2 0", "mozilla public license 2 0", "mpl 2 0"],
    "MS-PL": ["microsoft public license", "ms pl"],
    "NCSA": ["university of illinois ncsa open source license", "ncsa open source license"],
    "ODbL-1.0": ["open data commons open database license v1 0", "open database license version 1 0", "open database license 1 0", "odbl 1 0", "odbl"],
    "OFL-1.1": ["sil open font license version 1 1", "sil open font license 1 1", "ofl 1 1"],
    "PDDL-1.0": ["open data commons public domain dedication and license", "pddl 1 0"],
    "PostgreSQL": ["postgresql license"],
    "Python-2.0": ["python software foundation license version 2", "psf license version 2", "python 2 0"],
    "UPL-1.0": ["universal permissive license version 1 0", "universal permissive license 1 0", "universal permissive license v 1 0", "upl 1 0"],
    "Unlicense": ["unlicense"],
    "WTFPL": ["do what the fuck you want to public license", "wtfpl"],
    "Zlib": ["zlib license"],
}
# the GNU notices put the publisher between a licence's name and its version
for _key, _name, _version in [("AGPL-3.0", "affero general", "3"), ("GPL-2.0", "general", "2"), ("GPL-3.0", "general", "3"),
                              ("LGPL-2.1", "lesser general", "2 1"), ("LGPL-3.0", "lesser general", "3")]:
    NAMES[_key] += [f"gnu {_name} public license as published by the free software foundation {either}version {_version} of the license"
                    for either in ("either ", "")]
# GNU licences say whether later versions count too; without a word on it the plain name stands
for _key in [k for k in NAMES if "GPL-" in k]:
    NAMES[f"{_key}-only"] = [f"{n} only" for n in NAMES[_key]]
    NAMES[f"{_key}-or-later"] = [f"{n} {later}" for n in NAMES[_key] for later in ("or later", "or any later version", "or at your option any later version")]
# how a notice points at a licence, before its name; what is published by MIT has no licence by that
POINTERS = (
    r"(?:licen[sc]ed|released|distributed|available|provided|published|covered|redistribute it and or modify it|dedicated to the public domain) "
    r"(?:under|by(?! (?:the )?mit (?!licen[sc]e )))|under the terms of|subject to the terms of|spdx license identifier|licen[sc]e"
)
# words that turn a pointer right behind them into its opposite
DENIALS = "(?:not|never|neither|nor|no longer|isn t|aren t|wasn t|can t|cannot)(?: (?:be|been|being|yet|currently|itself|to be))*"
# titles of full licence texts, which end with their date
TITLES = {
    "AGPL-3.0": "gnu affero general public license version 3 19 november 2007",
    "Apache-2.0": "apache license version 2 0 january 2004",
    "BSL-1.0": "boost software license version 1 0 august 17th 2003",
    "GPL-2.0": "gnu general public license version 2 june 1991",
    "GPL-3.0": "gnu general public license version 3 29 june 2007",
    "LGPL-2.1": "gnu lesser general public license version 2 1 february 1999",
    "LGPL-3.0": "gnu lesser general public license version 3 29 june 2007",
}
# sentences of full licence texts: identifier and normalised words
SENTENCES = {
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
    "mit_notice": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "mit_as_is": "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement",
    "isc_grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
    "isc_notice": "provided that the above copyright notice and this permission notice appear in all copies",
    "isc_as_is": "the software is provided as is and the author disclaims all warranties with regard to this software",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd_source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd_names": "may be used to endorse or promote products derived from this software without specific prior written permission",
    "bsd_as_is": "any express or implied warranties including but not limited to the implied warranties of merchantability and fitness for a particular purpose are disclaimed",
    "apache_comply": "you may not use this file except in compliance with the license",
    "apache_copy": "you may obtain a copy of the license at",
    "apache_as_is": "distributed under the license is distributed on an as is basis without warranties or conditions of any kind",
    "gpl_hope": "is distributed in the hope that it will be useful but without any warranty",
    "gpl_copy": "you should have received a copy of the gnu general public license along with this program",
    "lgpl_copy": "you should have received a copy of the gnu lesser general public license along with this library",
    "agpl_copy": "you should have received a copy of the gnu affero general public license along with this program",
    "public_domain": "this is free and unencumbered software released into the public domain",
    "boost_grant": "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license",
    "zlib_as_is": "this software is provided as is without any express or implied warranty",
    "zlib_origin": "the origin of this software must not be misrepresented",
    **{f"title:{k}": v for k, v in TITLES.items()},
}
# ordered rules: a run of identifiers and the licence it stands for
RULES = [
    (["mit_grant", "mit_notice", "mit_as_is"], "MIT"),
    (["bsd_grant", "bsd_source", "bsd_binary", "bsd_names", "bsd_as_is"], "BSD-3-Clause"),
    (["bsd_grant", "bsd_source", "bsd_binary", "bsd_as_is"], "BSD-2-Clause"),
    (["isc_grant", "isc_notice", "isc_as_is"], "ISC"),
    (["isc_grant", "isc_as_is"], "0BSD"),
    (["boost_grant"], "BSL-1.0"),
    (["zlib_as_is", "zlib_origin"], "Zlib"),
    (["public_domain"], "Unlicense"),
    *[([f"title:{k}"], k) for k in TITLES],
    *[([f"ref:{k}", *more], k) for k in NAMES for more in (
        ["apache_comply", "apache_copy", "apache_as_is"], ["gpl_hope", "gpl_copy"], ["gpl_hope", "lgpl_copy"],
        ["gpl_hope", "agpl_copy"], ["gpl_hope"], [])],
]


def _any_name() -> str:
    return "|".join(sorted((n for v in NAMES.values() for n in v), key=len, reverse=True))


def _sentence_pattern() -> str:
    """A sentence of a licence text, or a pointer with the one or more names it offers. After
    "either of" a few words, such as a link, may stand between the names."""
    texts = "|".join(sorted(SENTENCES.values(), key=len, reverse=True))
    name, the = f"(?:{_any_name()})", "(?:the |a |an )?"
    more = f"(?: (?:or|and) {the}{name}(?= ))*"
    either = rf"either (?:of )?(?:the following )?{the}{name}(?: [^ ]++){{0,15}}? {name}"
    return rf"(?<= )(?:{texts}|(?:{DENIALS} )?(?:{POINTERS}) (?:{either}|(?:terms of )?{the}(?:terms of the )?(?:either )?{name}(?= ){more}))(?= )"


def _normal(text: Column) -> Column:
    """Lower-case words, one blank apart; comment signs and punctuation go."""
    return F.concat(F.lit(" "), F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "), F.lit(" "))


def _identifiers(sentence: Column) -> Column:
    """The identifier of a known sentence, or those of all names that a pointer offers; none
    if it is denied."""
    table = F.create_map(*[F.lit(x) for i, s in SENTENCES.items() for x in (s, i)])
    names = F.create_map(*[F.lit(x) for i, v in NAMES.items() for n in v for x in (n, f"ref:{i}")])
    offered = F.regexp_extract_all(F.concat(F.lit(" "), sentence, F.lit(" ")), F.lit(rf"(?<= )(?:{_any_name()})(?= )"), F.lit(0))
    known = F.element_at(table, sentence)
    denied = sentence.rlike(f"^{DENIALS} ")
    return F.when(known.isNotNull(), F.array(known)).when(denied, F.array().cast("array<string>")).otherwise(F.transform(offered, lambda n: F.element_at(names, n)))


def scan_licences(docs: DataFrame) -> DataFrame:
    """``docs`` with ``sentences`` (identifiers in order), ``licences`` (SPDX identifiers,
    sorted) and ``loose_ends`` (identifiers that no rule used)."""
    found = F.regexp_extract_all(_normal(F.col("text")), F.lit(_sentence_pattern()), F.lit(0))
    named = F.flatten(F.transform(found, _identifiers))
    none = F.array().cast("array<string>")
    docs = docs.withColumn("sentences", F.coalesce(named, none))
    ordered = sorted(RULES, key=lambda r: -len(r[0]))
    runs = {" ".join(ids): licence for ids, licence in ordered}
    any_rule = rf"(?<= )(?:{'|'.join(re.escape(r) for r in runs)})(?= )"
    joined = F.concat(F.lit(" "), F.array_join("sentences", " "), F.lit(" "))
    table = F.create_map(*[F.lit(x) for pair in runs.items() for x in pair])
    used = F.regexp_extract_all(joined, F.lit(any_rule), F.lit(0))
    some = F.size("sentences") > 0
    left = F.filter(F.split(F.regexp_replace(joined, any_rule, ""), " "), lambda x: x != "")
    return docs.withColumns({
        "licences": F.when(some, F.array_sort(F.array_distinct(F.transform(used, lambda r: F.element_at(table, r))))).otherwise(none),
        "loose_ends": F.when(some, left).otherwise(none),
    })
