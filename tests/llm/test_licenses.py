"""Licence templates against plain searches and against wording that was changed."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from terroir.llm.license_templates import NOTICES, PHRASES
from terroir.llm.licenses import LicenseAutomaton, Template, find_licenses, words
from terroir.llm.queries import document_licenses

FILLED = {"any 0-1": "1.", "any 1-12": "Example & Co", "any 1-3": "this file", "any 3-12": "http://example.org/licenses/2", "any 0-2": "4.0"}


def _filled(markup: str, optional: bool) -> str:
    text = re.sub(r"<<optional>>(.*?)<<end>>", r"\1" if optional else "", markup, flags=re.S)
    return re.sub("<<(any .*?)>>", lambda m: FILLED[m[1]], text)


@pytest.mark.parametrize("optional", [True, False])
def test_notices_are_found_unless_a_mandatory_word_differs(optional):
    templates = [Template(str(k), *notice) for k, notice in enumerate(NOTICES)]
    automaton = LicenseAutomaton(templates)
    for k, (_, markup) in enumerate(NOTICES):
        text = words("Some words before. " + _filled(markup, optional).upper() + " And after.")
        assert k in {t for t, *_ in automaton.find(text)}, markup
        mandatory = words(re.sub("<<optional>>.*?<<end>>|<<any .*?>>", " ", markup, flags=re.S))
        place = text.index(mandatory[len(mandatory) // 2])
        assert k not in {t for t, *_ in automaton.find([*text[:place], b"else", *text[place + 1 :]])} or text.count(text[place]) > 1


def test_matches_equal_regular_expressions():
    markups = ["a <<optional>> b <<any 0-2>> <<end>> c", "b <<any 1-3>> b", "a a", "c <<optional>> a <<optional>> b <<end>> <<end>> a <<any 0-1>>"]
    any_word = "(?:[a-d] )"
    patterns = [f"a (?:b {any_word}{{0,2}})?c ", f"b {any_word}{{1,3}}b ", "a a ", f"c (?:a (?:b )?)?a {any_word}?"]
    automaton = LicenseAutomaton(Template(m, m, m) for m in markups)
    chance = random.Random(3)
    for _ in range(300):
        text = "".join(f"{chance.choice('abcd')} " for _ in range(chance.randrange(1, 15)))
        ends = [(t, k // 2, e // 2) for k in range(0, len(text), 2) for t, p in enumerate(patterns) for e in [max((e for e in range(k + 2, len(text) + 1, 2) if re.fullmatch(p, text[k:e])), default=0)] if e]
        assert automaton.find(words(text)) == ends, text


def test_templates_that_could_begin_anywhere_are_refused():
    for markup in ("", "<<any 0-3>> a", "<<optional>> a <<end>>", "a <<optional>> b"):
        with pytest.raises(ValueError):
            LicenseAutomaton([Template("x", "x", markup)])


def test_licenses_of_documents(spark, tmp_path):
    # Texts made up for the test.
    texts = [
        "Released UNDER the MIT-License. Apache License, Version 2.0! under the mit license",
        None, "", "...", "under the mit licenses, cc-by-ncé", "x " * 200_000 + "CC BY-NC", "K under the GNU General Public License version 3",
    ]
    docs = spark.createDataFrame([(k, t, 1, "y") for k, t in enumerate(texts)], "doc_id long, text string, n_words int, licenses string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = [tuple(r)[1:7] for r in document_licenses(spark, str(tmp_path)).orderBy("doc_id").collect()]
    nothing = (0, 0, None, None, "", "")
    assert rows == [
        (14, 3, 1, 10, "apache-2,mit", "apache-2,mit"), nothing, nothing, nothing, (7, 0, None, None, "", ""),
        (200_003, 1, 200_000, 200_000, "cc-by-nc", "cc-by-nc"), (9, 0, None, None, "", "gpl-3"),
    ]
    scores = [r["score"] for r in document_licenses(spark, str(tmp_path)).collect()]
    assert all(0 <= s <= 1 for s in scores)
    assert find_licenses(docs.limit(0), [Template("x", *p) for p in PHRASES.items()]).where(F.lit(True)).collect() == []
