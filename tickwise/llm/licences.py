"""Licence texts and notices in documents, found by digest.

A text is brought into one canonical form (case, punctuation, line breaks,
statements of copyright and equivalent spellings do not matter) and its digest is looked up among the
digests of known licences. The whole document is looked up, and so is each of
its lines, which is how short notices appear.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.text import whole_text

#: Spellings that count as one, in lower case and without punctuation.
EQUIVALENT = {
    "licence": "license",
    "sub license": "sublicense",
    "noninfringement": "non infringement",
    "organisation": "organization",
    "favour": "favor",
    "whilst": "while",
    "per cent": "percent",
    "https": "http",
}

MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""

APACHE_NOTICE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License.
"""

END_OF_TERMS = "END OF TERMS AND CONDITIONS"
#: The postal address in GNU licences, and the one that older copies hold.
ADDRESS = re.compile(r"51 Franklin St(reet)?, Fifth Floor, Boston,? MA\s+02110-1301")
OLD_ADDRESS = "59 Temple Place, Suite 330, Boston, MA 02111-1307"


def full_texts() -> Iterator[tuple[str, str]]:
    """Identifier and text of each licence in ``licence_texts``, in the forms in which copies occur.

    Copies may lack the advice after the terms, hold the older address, have
    no numbers before their clauses, or be one long line. A file is named by
    the identifier; what follows an underscore tells wordings apart.
    """
    for file in sorted(files("tickwise.llm").joinpath("licence_texts").iterdir(), key=lambda f: f.name):
        name, text = file.name.removesuffix(".txt").split("_")[0], file.read_text(encoding="utf-8")
        terms = text.split(END_OF_TERMS)[0]
        forms = {text, terms, terms + END_OF_TERMS} if END_OF_TERMS in text else {text}
        forms |= {ADDRESS.sub(OLD_ADDRESS, form) for form in forms}
        if name.startswith("BSD"):
            forms |= {re.sub(r"(?m)^\s*[0-9]\. ", "", form) for form in forms}
            title = name.replace("-", " ")
            forms |= {f"{head}\n{form}" for form in forms for head in (f"{title} License", f"The {title} License")}
        for form in sorted(forms | {" ".join(form.split()) for form in forms}):
            yield name, form


#: Known texts: SPDX identifier and text. Full licences first, then one-line notices.
KNOWN = (
    *full_texts(),
    ("MIT", "MIT License\n" + MIT),
    ("MIT", "The MIT License (MIT)\n" + MIT),
    ("MIT", MIT),
    ("ISC", "ISC License\n" + ISC),
    ("ISC", ISC),
    ("ISC", "ISC License\n" + ISC.replace("and/or", "and")),
    ("ISC", ISC.replace("and/or", "and")),
    ("Apache-2.0", APACHE_NOTICE),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0-only"),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "SPDX-License-Identifier: GPL-2.0-only"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-3-Clause", "SPDX-License-Identifier: BSD-3-Clause"),
    ("MPL-2.0", "Licensed under the Mozilla Public License, Version 2.0."),
    ("MPL-2.0", "SPDX-License-Identifier: MPL-2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Released into the public domain under CC0 1.0."),
)


#: What follows a statement of copyright, in canonical form: the first words of a licence's text or notice.
OPENINGS = (
    "permission is hereby granted free",
    "permission to use copy",
    "redistribution and use in source",
    "everyone is permitted to copy",
    "permission is granted to copy",
    "this software is provided as is without any express",
    "licensed under the apache license",
    "this program is free software",
    "this library is free software",
)
#: Titles that may stand between a statement at a text's start and the licence.
TITLES = ("gnu ", "apache license", "mozilla public license", "creative commons", "boost software license")
#: Statements of copyright, those before a title first. Their length is bounded, so texts between them and a licence are not skipped.
STATEMENTS = (
    r"^(?:copyright|c [0-9]{4})\b.{0,400}?(?=\b(?:" + "|".join(TITLES) + "))",
    r"\b(?:copyright|c [0-9]{4})\b.{0,400}?(?=\b(?:" + "|".join(OPENINGS) + "))",
    r" copyright (?:c )?[0-9]{4}\b.{0,100}$",
)
#: Wordings of BSD licences that name the owner of the software, and the one that stands for all.
OWNERS = (
    (r"neither the names? of .{1,200}? nor the names? of (?:its|any|their|the) contributors", "neither the name of the owner nor its contributors"),
    (r"copyright (?:owners?|holders?) (and|or) contributors", "copyright holder $1 contributors"),
)


def one_spelling(text: Column) -> Column:
    for other, one in EQUIVALENT.items():
        text = F.replace(text, F.lit(other), F.lit(one))
    return text


def canonical_lines(text: Column) -> Column:
    """The lines of a text in canonical form.

    Lower case; everything but letters and digits turned into single spaces;
    equivalent spellings made one; empty lines left out.
    """
    text = F.regexp_replace(F.replace(F.lower(text), F.lit("©"), F.lit("copyright ")), r"[^\p{L}\p{N}\n]+", " ")
    return F.filter(F.transform(F.split(one_spelling(text), "\n"), lambda x: F.trim(x)), lambda x: x != "")


def canonical_text(lines: Column) -> Column:
    """The canonical lines as one text without statements of copyright, in which the owner's name does not matter.

    Nothing here looks at where lines end. Spellings are made one again, as a
    line may have ended inside one.
    """
    text = one_spelling(F.array_join(lines, " "))
    for statement in STATEMENTS:
        text = F.regexp_replace(text, statement, "")
    for owner, one in OWNERS:
        text = F.regexp_replace(text, owner, one)
    return F.trim(text)


def known_digests(spark: SparkSession, known=KNOWN) -> DataFrame:
    """Digest and identifier of each known licence text."""
    texts = spark.createDataFrame(list(known), "licence string, text string")
    return texts.select(F.sha2(canonical_text(canonical_lines(F.col("text"))), 256).alias("digest"), "licence").distinct()


def find_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", known=KNOWN) -> DataFrame:
    """Licences of every document.

    Returns one row per input row: the id, ``text_licence`` (the licence whose
    text the whole document is, else null), ``licences`` (sorted identifiers
    found in the document or its lines) and ``n_notices`` (matching lines).

    Null, empty and unmatched texts have no licences. Rows that share an id
    share what is found in any of them.
    """
    digests = known_digests(docs.sparkSession, known)
    base = docs.select(F.col(id_col).alias("id"), canonical_lines(whole_text(F.col(text_col))).alias("lines"))
    # The whole text stands first, at position 0.
    units = base.select("id", F.posexplode(F.concat(F.array(canonical_text(F.col("lines"))), "lines")).alias("at", "unit")).select(
        "id", (F.col("at") == 0).alias("whole"), F.sha2("unit", 256).alias("digest")
    )
    # One row per known text, whatever the corpus.
    found = (
        units.join(F.broadcast(digests), "digest")
        .groupBy("id")
        .agg(
            F.max(F.when(F.col("whole"), F.col("licence"))).alias("text_licence"),
            F.sort_array(F.collect_set("licence")).alias("licences"),
            F.count(F.when(~F.col("whole"), 1)).alias("n_notices"),
        )
        .withColumnRenamed("id", "found_id")
    )
    return (
        docs.select(F.col(id_col).alias("id"))
        .join(found, F.col("id").eqNullSafe(F.col("found_id")), "left")
        .select(
            F.col("id").alias(id_col),
            "text_licence",
            F.coalesce("licences", F.array().cast("array<string>")).alias("licences"),
            F.coalesce("n_notices", F.lit(0)).alias("n_notices"),
        )
    )
