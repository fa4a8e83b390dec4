"""Licences of documents, by the digests of whole normalised texts."""

from __future__ import annotations

import re
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spellings that licence texts use for the same word, from the matching guidelines for licences.
SPELLINGS = {
    "licence": "license",
    "licences": "licenses",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "sub license": "sublicense",
    "acknowledgement": "acknowledgment",
    "organisation": "organization",
    "favour": "favor",
    "fulfil": "fulfill",
    "merchantibility": "merchantability",
    "non commercial": "noncommercial",
    "copyright holder": "copyright owner",
    "copyright holders": "copyright owners",
    "v 2 0": "version 2 0",
    "v2": "version 2",
    "v3": "version 3",
    "https": "http",
}

_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE
COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE
GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON
ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY
OF SUCH DAMAGE."""

_TWO_CLAUSES = """Redistribution and use in source and binary forms, with or without modification,
are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""

_NO_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD
TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL
THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE."""

#: Short licence texts and the notices that stand for a licence, with SPDX identifiers.
KNOWN_LICENCES = [
    (
        "MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    ),
    ("BSD-2-Clause", f"{_TWO_CLAUSES}\n{_DISCLAIMER}"),
    (
        "BSD-3-Clause",
        f"""{_TWO_CLAUSES}
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
{_DISCLAIMER}""",
    ),
    (
        "ISC",
        f"""Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies.
{_NO_WARRANTY}""",
    ),
    (
        "0BSD",
        f"""Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted.
{_NO_WARRANTY}""",
    ),
    (
        "Apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.""",
    ),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "MPL-2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
copy of the MPL was not distributed with this file, You can obtain one at
http://mozilla.org/MPL/2.0/.""",
    ),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-2.1-only", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-3.0-only", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
]


#: Titles that may stand above these licence texts.
TITLES = {
    "MIT": ("MIT License", "The MIT License", "The MIT License (MIT)"),
    "BSD-2-Clause": ("BSD 2-Clause License", "BSD 2-Clause \"Simplified\" License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "BSD 3-Clause \"New\" or \"Revised\" License"),
    "ISC": ("ISC License", "The ISC License"),
    "0BSD": ("BSD Zero Clause License", "Zero-Clause BSD"),
}

#: The publisher's address in the GNU licences, and those that other printings have in its place.
_ADDRESS = r"51 Franklin St(?:reet)?, Fifth Floor, Boston,? MA\s+02110-1301,? USA?"
_ADDRESSES = (
    "51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA",
    "51 Franklin St, Fifth Floor, Boston, MA 02110-1301 USA",
    "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA",
    "675 Mass Ave, Cambridge, MA 02139, USA",
    "https://fsf.org/",
)
#: The advice on using a licence that may follow its terms.
_ADVICE = r"(?i)\n[ \t]*(?:(?:appendix|addendum): )?how to (?:apply|use) (?:these terms|th[ei]s? (?:apache )?license)[^\n]*\n"
_GNU_NOTICE = r"(?s)This (?:program|library) is free software[;:] you.*?(?=\s+Also add information)"

_COPYRIGHT_LINE = r"(?im)^[^\p{L}\n]*(?:copyright\b|\(c\)|©)[^\n]*(?:[0-9]{4}|\(c\)|©)[^\n]*$"


def _plain_lines(text: Column) -> Column:
    """Words in lower case with spaces between them, on the lines of the text.

    Copyright lines become empty.
    """
    text = F.when(text.rlike(_COPYRIGHT_LINE), F.regexp_replace(text, _COPYRIGHT_LINE, "")).otherwise(text)
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\n]+", " ")


def _one_spelling(words: Column) -> Column:
    """Words with one spelling for those of ``SPELLINGS``."""
    replaced = words
    for variant, word in SPELLINGS.items():
        replaced = F.regexp_replace(replaced, rf"\b{variant}\b", word)
    return F.when(words.rlike(rf"\b(?:{'|'.join(SPELLINGS)})\b"), replaced).otherwise(words)


def _digest(plain: Column) -> Column:
    """The digest of the words in plain lines; where they break does not count."""
    return F.sha2(_one_spelling(F.trim(F.regexp_replace(plain, r"\s+", " "))), 256)


def _printings(text: str) -> set[str]:
    """A licence text as it is published: with and without advice, and with each address."""
    terms = re.split(_ADVICE, text)[0]
    forms = {text, terms, re.sub(r"\s*END OF TERMS AND CONDITIONS\s*$", "", terms)}
    # Lines that users of the licence replace by their own copyright line, or leave out.
    forms |= {re.sub(r"(?im)^.*(?:\[yyyy\]|all rights reserved\.?$).*$", "", form) for form in forms}
    return {re.sub(_ADDRESS, address, form) for form in forms for address in _ADDRESSES}


def _gnu_notices(licence: str, text: str) -> list[tuple[str, str]]:
    """The notices for source files that a GNU licence gives in its advice, by what they permit."""
    found = re.search(_GNU_NOTICE, text)
    if not found:
        return []
    later = " ".join(found[0].split())
    only = re.sub(r"either (version [^,]+), or \(at your option\) any later version", r"\1", later)
    notices = [(licence.replace("-only", "-or-later"), later), (licence, only)]
    if licence == "GPL-3.0-only":  # The lesser licence refers to this one and has no advice.
        lesser = [("L" + name, notice.replace("GNU General", "GNU Lesser General")) for name, notice in notices]
        notices += lesser + [(name, notice.replace("program", "library")) for name, notice in lesser]
    return [(name, re.sub(_ADDRESS, address, notice)) for name, notice in notices for address in _ADDRESSES]


def _whole_licences() -> list[tuple[str, str]]:
    """The licences of the package's text files, in all printings, and their notices."""
    found = set()
    for file in resources.files("tablekit.llm.licence_texts").iterdir():
        if file.name.endswith(".txt"):
            licence, text = file.name[:-4].split("_")[0], file.read_text(encoding="utf-8")
            found.update((licence, form) for form in _printings(text))
            found.update(_gnu_notices(licence, text))
    return sorted(found)


def known_licences(spark: SparkSession) -> DataFrame:
    """The built-in licence texts: ``licence`` (SPDX identifier) and ``text``."""
    titled = [
        (licence, f"{title}\n{text}")
        for licence, text in KNOWN_LICENCES
        if "\n" in text
        for title in TITLES.get(licence, ())
    ]
    return spark.createDataFrame(KNOWN_LICENCES + titled + _whole_licences(), "licence string, text string")


def document_licences(
    documents: DataFrame,
    known: DataFrame | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """The licence that a document is, and the licence notices that stand in it as lines.

    Texts are normalised (case, punctuation, line breaks, copyright lines and equivalent spellings)
    and looked up by digest among the ``known`` licences (``licence``, ``text``), by default the
    built-in ones; a list of licences is small, up to some thousand texts. Whole texts are joined
    with it, and so is each line, as a text of its own. Returns one row per document: its id,
    ``licence`` (null if the text is no licence), ``notices`` (licences of its lines, each once, in
    order) and ``text_digest``. Null, empty and wordless texts have no licence. Repeated rows are
    looked up like any other. An empty table gives no rows.
    """
    known = known if known is not None else known_licences(documents.sparkSession)
    plain = _plain_lines(F.coalesce(F.col("text"), F.lit("")))
    digests = (
        known.where(F.trim(F.translate(plain, "\n", " ")) != "")
        .groupBy(_digest(plain).alias("text_digest"))
        .agg(F.min("licence").alias("licence"))
    )
    by_digest = [F.lit(value) for row in digests.collect() for value in row]
    lookup = F.create_map(*by_digest) if by_digest else F.expr("map('', '')")
    lines = F.transform(F.split("plain", "\n"), lambda line: lookup[_digest(line)])
    return (
        documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
        .select("id", plain.alias("plain"))
        .select(
            "id",
            _digest(F.col("plain")).alias("text_digest"),
            F.array_distinct(F.filter(lines, lambda licence: licence.isNotNull())).alias("notices"),
        )
        .join(F.broadcast(digests), "text_digest", "left")
        .select(F.col("id").alias(id_column), "licence", "notices", "text_digest")
    )


def run_document_licences(spark: SparkSession, tables: str) -> DataFrame:
    """The licences and licence notices of all documents."""
    return document_licences(spark.read.parquet(f"{tables}/documents.parquet"))
