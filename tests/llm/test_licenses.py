"""Whole licences are found by their text."""

import re
import textwrap

import pytest

from cleanlens.llm import licenses
from cleanlens.llm.license_texts import TEXTS


def found(spark, texts):
    """The licence that each whole text was found to be."""
    docs = spark.createDataFrame(list(texts.items()), "doc_id string, text string")
    got = licenses.find_licenses(docs, licenses.known_digests(spark))
    return {r.doc_id: r.license for r in got.collect() if r.line is None}


@pytest.mark.parametrize("name", ["Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0"])
def test_long_licences_are_known(name):
    assert len(TEXTS[name]) > 5000


def test_every_known_text_is_found(spark):
    assert found(spark, TEXTS) == {name: name for name in TEXTS}


TITLE = {
    "MIT": "MIT License", "BSD-2-Clause": "BSD 2-Clause License", "BSD-3-Clause": "BSD 3-Clause License", "ISC": "ISC License",
    "0BSD": "BSD Zero Clause License", "Zlib": "zlib License", "Apache-2.0": "Apache License\nVersion 2.0, January 2004\nhttp://www.apache.org/licenses/",
    "Artistic-1.0-Perl": 'The "Artistic License"', "CC0-1.0": "Creative Commons Legal Code\n\nCC0 1.0 Universal",
    "GFDL-1.2": "GNU Free Documentation License\nVersion 1.2, November 2002", "GFDL-1.3": "GNU Free Documentation License\nVersion 1.3, 3 November 2008",
    "GPL-1.0": "GNU GENERAL PUBLIC LICENSE\nVersion 1, February 1989", "GPL-2.0": "GNU GENERAL PUBLIC LICENSE\nVersion 2, June 1991",
    "GPL-3.0": "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007", "LGPL-2.0": "GNU LIBRARY GENERAL PUBLIC LICENSE\nVersion 2, June 1991",
    "LGPL-2.1": "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 2.1, February 1999", "LGPL-3.0": "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007",
    "MPL-1.1": "MOZILLA PUBLIC LICENSE\nVersion 1.1", "MPL-2.0": "Mozilla Public License Version 2.0",
}


def body(name):
    """The known text without its title."""
    title = r"\W+".join(re.findall(r"\w+", TITLE[name]))
    return re.sub(rf"^\W*{title}[^\w(]*", "", TEXTS[name])


def wrapped(text, width):
    return "\n\n".join(textwrap.fill(" ".join(p.split()), width) for p in re.split(r"\n\s*\n", text))


@pytest.mark.parametrize("width", [60, 72, 79])
def test_line_breaks_titles_and_holders_do_not_count(spark, width):
    texts = {}
    for name in TEXTS:
        plain = wrapped(body(name), width)
        texts |= {f"{name} bare": plain, f"{name} titled": f"{TITLE[name]}\n\n{plain}",
                  f"{name} held": f"{TITLE[name]}\n\nCopyright (c) 2020 Example Authors\nCopyright Example Company\n\n{plain}"}
    got = found(spark, texts)
    assert {k: got.get(k) for k in texts} == {k: k.split()[0] for k in texts}


def test_changed_licence_is_not_found(spark):
    texts = {name: wrapped(TEXTS[name].replace("copyright notice", "notice"), 72) for name in ("MIT", "ISC", "BSD-3-Clause")}
    assert found(spark, texts) == {}
