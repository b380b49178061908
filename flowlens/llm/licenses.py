"""Licence scans by canonical digests.

A text is brought to a canonical form: case, punctuation, white space, copyright lines
and equivalent spellings don't count.  Its digest is then joined with the digests of
known licence texts.  Each line of a document is looked up as well, since notices such
as "Licensed under the MIT License." stand on lines of their own.  All steps are
built-in SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spellings that mean the same in licence texts.
EQUIVALENT = {
    "licence": "license", "licenced": "licensed", "licences": "licenses", "sublicence": "sublicense",
    "organisation": "organization", "authorised": "authorized", "favour": "favor", "honour": "honor",
    "merchantibility": "merchantability", "noninfringement": "non infringement", "whilst": "while",
    "acknowledgement": "acknowledgment", "v2": "version 2", "v3": "version 3", "https": "http",
}

MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE
IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE."""

APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

#: Known texts: SPDX identifier and text, whole licences and short notices.
KNOWN_TEXTS = [
    ("MIT", MIT_GRANT),
    ("MIT", "MIT License " + MIT_GRANT),
    ("MIT", "The MIT License (MIT) " + MIT_GRANT),
    ("ISC", ISC_GRANT),
    ("ISC", "ISC License " + ISC_GRANT),
    ("Apache-2.0", APACHE_NOTICE),
    *((spdx, f"{opening} {name}.")
      for spdx, names in {
          "MIT": ["MIT License"],
          "ISC": ["ISC License"],
          "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
          "GPL-2.0-only": ["GNU General Public License, version 2", "GNU GPL v2"],
          "GPL-3.0-only": ["GNU General Public License, version 3", "GNU GPL v3"],
          "LGPL-3.0-only": ["GNU Lesser General Public License, version 3", "GNU LGPL v3"],
          "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
          "BSD-2-Clause": ["BSD 2-Clause License"],
          "BSD-3-Clause": ["BSD 3-Clause License"],
          "CC0-1.0": ["CC0 1.0"],
          "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
          "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
          "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
      }.items()
      for name in names
      for opening in ("Licensed under", "Licensed under the", "Released under the", "This work is licensed under the",
                      "This work is licensed under", "Released under", "Distributed under the")),
]


#: Lines that state a copyright, not those of licence prose that begin with the word.
COPYRIGHT_LINE = r"(?m)^[\s*#/;-]*(?:copyright[ \t:,]*(?:\(c\)|©|[<\[{]?(?:\d{4}|year|yyyy)\b)|©|\(c\)(?=.*\b(?:19|20)\d\d\b)).*$"


def canonical(text: str | Column) -> Column:
    """The canonical form of a licence text; '' for null."""
    lines = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), COPYRIGHT_LINE, " ")
    words = F.concat(F.lit(" "), F.regexp_replace(lines, r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    spelled = F.regexp_replace(words, " (" + "|".join(EQUIVALENT) + ")(?= )", " \u0001$1\u0001")
    for spelling, usual in EQUIVALENT.items():
        spelled = F.replace(spelled, F.lit(f"\u0001{spelling}\u0001"), F.lit(usual))
    return F.trim(F.regexp_replace(spelled, " +", " "))


def known_digests(spark: SparkSession, texts: list[tuple[str, str]] = KNOWN_TEXTS) -> DataFrame:
    """(license, digest) of known texts, one row per digest."""
    return (spark.createDataFrame(texts, "license string, text string")
            .groupBy(F.sha2(canonical(F.col("text")), 256).alias("digest")).agg(F.min("license").alias("license")))


def scan(documents: DataFrame, known: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row (id, digest, license, notices) per document.

    ``license`` is that of the known text which the whole document equals, or null.
    ``notices`` lists the licences of the lines that equal a known text, sorted and
    distinct.  Null and empty texts have no licence.  Rows with equal ids stay apart.
    """
    text = F.col(text_column)
    # Only lines with a word that every known notice has are brought to canonical form.
    telling = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike("(?i)licen[cs]e|released under|distributed under"))
    rows = documents.select(F.col(id_column).alias("_id"), F.sha2(canonical(text), 256).alias("digest"),
                            F.transform(telling, lambda line: F.sha2(canonical(line), 256)).alias("_lines"))
    # The known texts are a fixed list, which bounds both the broadcast and this map.
    licenses = F.map_from_entries(F.array(*(F.struct(F.lit(row.digest), F.lit(row.license)) for row in known.collect())))
    notices = F.transform("_lines", lambda digest: F.try_element_at(licenses, digest))
    return (rows.join(F.broadcast(known), "digest", "left")
            .select(F.col("_id").alias(id_column), "digest", "license", F.array_sort(F.array_distinct(F.array_compact(notices))).alias("notices")))
