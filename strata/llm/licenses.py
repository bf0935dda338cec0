"""Licence detection by canonical digest.

A text and a known licence are the same when they agree after case,
punctuation, copyright lines and equivalent spellings are evened out.  Both
sides are reduced to a digest of that canonical form, so texts of any length
meet in a hash join on 64 characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import let, read

#: Spellings that mean the same in licences, as (written, canonical), both without punctuation.
EQUIVALENT = (
    ("licence", "license"), ("sub license", "sublicense"), ("non commercial", "noncommercial"),
    ("organisation", "organization"), ("favour", "favor"), (" http ", " https "),
    ("copyright holder", "copyright owner"), ("per cent", "percent"),
)

_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY
SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH
THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_BSD_TAIL = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT,
INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE
GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_BSD_HEAD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

#: Known texts as (licence, text): full licences and the notices that stand for one.
KNOWN = (
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("ISC", f"""Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
{_WARRANTY}"""),
    ("0BSD", f"""Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted.
{_WARRANTY}"""),
    ("BSD-2-Clause", f"{_BSD_HEAD}\n{_BSD_TAIL}"),
    ("BSD-3-Clause", f"""{_BSD_HEAD}
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
{_BSD_TAIL}"""),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("all-rights-reserved", "All rights reserved."),
)

#: Headings that may stand above a licence text.
TITLES = {
    "MIT": ("MIT License", "The MIT License", "The MIT License (MIT)"),
    "ISC": ("ISC License", "The ISC License"),
    "0BSD": ("Zero-Clause BSD", "BSD Zero Clause License"),
    "BSD-2-Clause": ("BSD 2-Clause License", "The BSD 2-Clause License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "The BSD 3-Clause License"),
}
_NOTICE_CHARS = 100  # known texts up to this length are notices, which have no heading

#: A line that names the copyright owner, with the "all rights reserved" that may follow it.  Licence
#: texts speak of "copyright holders" or "copyright notice", and such a phrase may begin a line too.
_COPYRIGHT_LINE = (r"(?m)^[^\p{L}\p{N}©(\n]*(copyright\b(?!\s*($|(holders?|owners?|notices?|and|or|laws?|licen[cs]es?)\b))"
                   r"|\(c\)|©).*$(\n\W*all rights reserved\W*$)?")


def canonical(text: Column) -> Column:
    """``text`` in lower case without copyright lines and punctuation, with
    equivalent spellings replaced and words one space apart."""
    out = F.regexp_replace(F.lower(text), _COPYRIGHT_LINE, "")
    out = F.regexp_replace(F.replace(out, F.lit("&"), F.lit(" and ")), r"[^\p{L}\p{N}]+", " ")
    for written, meant in EQUIVALENT:
        out = F.replace(out, F.lit(written), F.lit(meant))
    return F.trim(out)


def digest(text: Column) -> Column:
    """SHA-256 of the canonical form; empty if nothing is left of the text.
    Never null, so joins on it need not compute it a second time to filter."""
    form = F.coalesce(canonical(text), F.lit(""))
    return F.coalesce(let(form, lambda f: F.when(f != "", F.sha2(f, 256))), F.lit(""))


def find_licenses(docs: DataFrame, known: tuple[tuple[str, str], ...] = KNOWN) -> DataFrame:
    """Look up ``docs`` (``doc_id, text``) among ``known`` licence texts.

    Returns one row per input row: ``doc_id``, ``text_digest``, ``license``
    (the licence that the entire text is, with or without its heading, or null) and ``notices`` (licences
    whose entire text is one of its lines, in order).  Null or empty texts and
    texts of punctuation have no digest and no licence; rows that share a
    ``doc_id`` share their notices; other columns are ignored.
    """
    spark = docs.sparkSession
    headed = [(name, f"{title}\n{text}") for name, text in known if len(text) > _NOTICE_CHARS
              for title in TITLES.get(name, ())]
    table = (spark.createDataFrame([*known, *headed], "license string, text string")
                  .select("license", digest(F.col("text")).alias("text_digest")).dropDuplicates(["text_digest"]))
    table = F.broadcast(table)  # as long as ``known``
    lines = docs.select("doc_id", F.explode(F.split("text", "\n")).alias("text"))
    notices = (lines.select("doc_id", digest(F.col("text")).alias("text_digest")).join(table, "text_digest")
                    .groupBy("doc_id").agg(F.sort_array(F.collect_set("license")).alias("notices")))
    whole = docs.select("doc_id", digest(F.col("text")).alias("text_digest")).join(table, "text_digest", "left")
    return whole.join(notices, "doc_id", "left").select(
        "doc_id", F.nullif("text_digest", F.lit("")).alias("text_digest"), "license",
        F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence of every document, and the licence notices among its lines."""
    return find_licenses(read(spark, data_dir, "documents"))
