"""Licence identification by the digest of a canonical text.

Case, punctuation, white space, copyright statements and equivalent spellings
don't change a licence.  After removing them, a text is that licence if and only
if its digest is known, so one hash join finds the licences of a whole corpus.
Whole texts are looked up, and so is each of their lines and paragraphs, which
finds notices such as "Released under the MIT License."
"""

from __future__ import annotations

import json
from functools import reduce
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from switchboard.llm.columns import let

# Spellings that mean the same in a licence, each with the one it is replaced by.
SPELLINGS = {
    "acknowledgement": "acknowledgment", "analogue": "analog", "analyse": "analyze", "artefact": "artifact",
    "authorisation": "authorization", "authorised": "authorized", "calibre": "caliber", "cancelled": "canceled",
    "capitalisations": "capitalizations", "catalogue": "catalog", "categorise": "categorize", "centre": "center",
    "emphasised": "emphasized", "favour": "favor", "favourite": "favorite", "fulfil": "fulfill",
    "fulfilment": "fulfillment", "initialise": "initialize", "judgement": "judgment", "labelling": "labeling",
    "labour": "labor", "licence": "license", "licenced": "licensed", "licences": "licenses", "maximise": "maximize",
    "modelled": "modeled", "modelling": "modeling", "offence": "offense", "optimise": "optimize",
    "organisation": "organization", "organise": "organize", "practise": "practice", "programme": "program",
    "realise": "realize", "recognise": "recognize", "signalling": "signaling", "utilisation": "utilization",
    "whilst": "while", "wilful": "willful",
}

# Where a licence begins; a copyright statement on the same line ends there.
OPENING = (r"(?= ?(?:permission is (?:hereby )?granted|permission to use copy|redistribution and use|everyone is permitted"
           r"|this source code form is subject|this (?:program|library) is free software"
           r"|(?:this \w+ is )?(?:available|distributed|licensed|released) under))")
# The end of a copyright statement, which may go on in the next line.
RESERVED = r"(?:\ball\s+rights\s+reserved\b[^\n]*?)?"

# Copyright statements in a text of lower-case words.  "Copyright" alone doesn't make one: licences speak of copyright
# notices and holders, and any of their words can begin a line.
STATEMENT = "(?m)" + "|".join([
    # The publisher of the GNU licences, whose address changes, and the places to fill in.
    r"(?:(?:^ ?)?\bcopyright\s+c\s+[\d\s]+)?\bfree\s+software\s+foundation\s+inc\b(?:\s+https?\s+fsf\s+org|(?:\s+\w+){5,14}?\s+usa\b)?",
    r"\bcopyright\s+(?:c\s+)?(?:year|yyyy|19yy)\s+(?:your\s+name|name\s+of\s+(?:copyright\s+owner|author))",
    # A year, the sign or "by" after the word, up to the end of the line.
    r"^ ?(?:portions )?(?:copyright (?:c |© ?|by |(?=(?:19|20)\d\d|yyyy|year))|© ?|c (?=(?:19|20)\d\d))[^\n]*?" + RESERVED + "(?:$|" + OPENING + ")",
    r"\bcopyright (?:c|©|(?:19|20)\d\d) [^\n]{0,300}?" + OPENING,
    # A name after the word, if a paragraph begins so.
    r"(?:\A|(?<=\n ?\n)) ?copyright (?!(?:also|and|are|disclaimer|doctrines|holders?|if|in|interest|is|laws?|licenses?|like|notices?"
    r"|of|on|or|owners?|ownership|permission|rights?|statement|to|treaty)\b)[^\n]*?" + RESERVED + "(?:$|" + OPENING + ")",
    r"\ball\s+rights\s+reserved\b(?: by [^\n]*)?",
])

# What a statement needs to have; most texts have none of these and skip the search for statements.
MARKS = ["copyright", "©", "all rights reserved", "free software"]
MARKED_YEAR = r"(?m)^ ?(?:portions )?c (?:19|20)\d\d"

# The names by which notices call a licence, by SPDX identifier.
NAMES = {
    "AGPL-3.0-only": ["GNU Affero General Public License, version 3", "GNU AGPLv3", "AGPL-3.0"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0 License", "Apache-2.0",
                   'Apache License, Version 2.0 (the "License")'],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License"],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-NC-ND-4.0": ["CC BY-NC-ND 4.0", "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License"],
    "CC-BY-SA-3.0": ["CC BY-SA 3.0", "Creative Commons Attribution-ShareAlike 3.0 Unported License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License, Version 2.0", "Eclipse Public License v2.0"],
    "GPL-2.0-only": ["GNU General Public License, version 2", "GNU General Public License v2.0", "GNU GPLv2", "GPLv2", "GPL-2.0"],
    "GPL-3.0-only": ["GNU General Public License, version 3", "GNU General Public License v3.0", "GNU GPLv3", "GPLv3", "GPL-3.0"],
    "ISC": ["ISC License"],
    "LGPL-2.1-only": ["GNU Lesser General Public License, version 2.1", "GNU LGPLv2.1", "LGPL-2.1"],
    "LGPL-3.0-only": ["GNU Lesser General Public License, version 3", "GNU LGPLv3", "LGPL-3.0"],
    "MIT": ["MIT License", "MIT"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, version 2.0", "Mozilla Public License, v. 2.0"],
    "Unlicense": ["Unlicense"],
}
VERBS = ["available", "distributed", "licensed", "released"]
SUBJECTS = ["", "this code is ", "this file is ", "this project is ", "this software is ", "this work is "]

# Notices in fixed words.  GNU ones name the kind of work, the licence and its version.
NOTICES = [
    ("LicenseRef-all-rights-reserved", "All rights reserved."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
                   "with the License. You may obtain a copy of the License at"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
                "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
]
GNU_NOTICE = ("This {} is free software{} you can redistribute it and/or modify it under the terms of the GNU {} as published by the "
              "Free Software Foundation; either version {} of the License, or (at your option) any later version.")
GNU = [("AGPL-3.0-or-later", "program", "Affero General Public License", "3"), ("GPL-2.0-or-later", "program", "General Public License", "2"),
       ("GPL-3.0-or-later", "program", "General Public License", "3"), ("LGPL-2.1-or-later", "library", "Lesser General Public License", "2.1"),
       ("LGPL-3.0-or-later", "library", "Lesser General Public License", "3")]

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""

BSD_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""

BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

LICENCES = [
    ("MIT", MIT),
    ("MIT", f"MIT License\n\n{MIT}"),
    ("MIT", f"The MIT License (MIT)\n\n{MIT}"),
    ("ISC", ISC),
    ("ISC", f"ISC License\n\n{ISC}"),
    ("BSD-2-Clause", BSD_CONDITIONS + BSD_DISCLAIMER),
    ("BSD-2-Clause", f"BSD 2-Clause License\n\n{BSD_CONDITIONS}{BSD_DISCLAIMER}"),
    ("BSD-3-Clause", BSD_CONDITIONS + BSD_ENDORSEMENT + BSD_DISCLAIMER),
    ("BSD-3-Clause", f"BSD 3-Clause License\n\n{BSD_CONDITIONS}{BSD_ENDORSEMENT}{BSD_DISCLAIMER}"),
]


def notices() -> list[tuple[str, str]]:
    """Pairs of identifier and notice: the fixed ones, and each name alone or behind words such as "released under"."""
    named = [(licence, f"{opening}{name}") for licence, names in NAMES.items() for name in names
             for opening in ["", *(f"{subject}{verb} under {the}" for subject in SUBJECTS for verb in VERBS for the in ("", "the "))]
             if opening or " " in name]
    return named + NOTICES + [(licence, GNU_NOTICE.format(work, ":", name, version)) for licence, work, name, version in GNU]


def full_texts() -> list[tuple[str, str]]:
    """Pairs of identifier and text: short licences, and the files in ``licences`` with and without their appendices."""
    found = list(LICENCES)
    for file in sorted(resources.files("switchboard.llm").joinpath("licences").iterdir(), key=lambda f: f.name):
        text, end = file.read_text("utf-8"), "END OF TERMS AND CONDITIONS"
        terms = text.split(end)[0]
        found += [(file.name.removesuffix(".txt"), t) for t in dict.fromkeys((text, terms, terms + end if terms != text else text))]
    return found


def known_licences(spark: SparkSession) -> DataFrame:
    """``license_id`` and ``text`` of common licences and of the notices that name one."""
    return spark.createDataFrame([*full_texts(), *notices()], "license_id string, text string")


def lines(text: Column) -> Column:
    """The words of a text in lower case and one spelling, with single blanks; line breaks and © stay."""
    found = F.create_map(*(F.lit(x) for pair in SPELLINGS.items() for x in pair))

    def spelled(plain: Column) -> Column:
        each = F.split(F.replace(plain, F.lit("\n"), F.lit(" \n ")), " ")
        # The set tells at once that a word has one spelling; only the others go through the map.
        one = F.transform(each, lambda w: F.when(w.isin(list(SPELLINGS)), found[w]).otherwise(w))
        return F.replace(F.array_join(one, " "), F.lit(" \n "), F.lit("\n"))

    return spelled(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\n©]+", " "))


def without_copyright(plain: Column) -> Column:
    """The result of ``lines`` as one line, without copyright statements unless it has nothing else."""
    def joined(text: Column) -> Column:
        return F.btrim(F.regexp_replace(text, r"[ \n©]{2,}|[\n©]", " "))

    marked = reduce(lambda a, b: a | b, (plain.contains(mark) for mark in MARKS)) | plain.rlike(MARKED_YEAR)
    return F.when(marked, let(joined(F.regexp_replace(plain, STATEMENT, " ")), lambda rest: F.when(rest != "", rest).otherwise(
        joined(plain)))).otherwise(joined(plain))


def canonical(text: Column) -> Column:
    """The words of a licence text in lower case, without copyright statements, in one spelling."""
    return let(lines(text), without_copyright)


def hashed(plain: Column) -> Column:
    """SHA-256 of a canonical text; null for an empty one."""
    return let(plain, lambda p: F.when(p != "", F.sha2(p, 256)))


def digest(text: Column) -> Column:
    """SHA-256 of the canonical text; null if it has no words."""
    return hashed(canonical(text))


def scanned(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``doc_id``, ``text_digest``, ``license_id`` of the whole text, and ``notices``, those of its lines and paragraphs.

    One row per row of ``docs``.  Null, blank and unknown texts have a null
    ``license_id``; ``notices`` is sorted, without repeats, and empty if no
    line or paragraph is known.  Lines of any length are looked up.  Where
    ``known`` has a text twice, its smallest identifier counts.  ``known`` has
    at most a few thousand rows.
    """
    names = (known.select("license_id", digest(F.col("text")).alias("text_digest")).dropna()
             .groupBy("text_digest").agg(F.min("license_id").alias("license_id")))
    pairs = sorted(map(tuple, names.select("text_digest", "license_id").collect()))
    names = docs.sparkSession.createDataFrame(pairs, names.schema)
    table = F.from_json(F.lit(json.dumps(dict(pairs))), "map<string,string>")

    def found(plain: Column) -> Column:
        paragraphs = F.filter(F.split(plain, r"\n ?(?=\n)"), lambda part: F.btrim(part, F.lit(" \n")).contains("\n"))
        digests = F.transform(F.concat(F.split(plain, "\n"), paragraphs), lambda part: hashed(without_copyright(part)))
        # A set finds the few known digests; only these go through the map, which is searched in order.
        hits = F.filter(digests, lambda d: d.isin([d for d, _ in pairs]))
        return F.sort_array(F.array_distinct(F.transform(hits, lambda d: table[d])))

    looked_up = let(lines(F.col("text")), lambda plain: F.struct(
        hashed(without_copyright(plain)).alias("text_digest"), found(plain).alias("notices")))
    return (docs.select("doc_id", looked_up.alias("found")).select("doc_id", "found.*")
            .join(F.broadcast(names), "text_digest", "left")
            .select("doc_id", "text_digest", "license_id", F.coalesce("notices", F.array().cast("array<string>")).alias("notices")))
