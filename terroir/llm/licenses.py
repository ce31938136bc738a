"""Finding licences in texts by templates with optional and replaceable parts.

All templates are compiled into one automaton over words. Its states are made
when a text first needs them, so that long replaceable parts cost nothing
until then, and each worker keeps them for later texts. A template is found
where all its mandatory words stand in order, with nothing between them but
what the markup allows.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from terroir.llm.arrow import with_column

#: Words of lower-cased UTF-8: ASCII letters and digits, and all beyond ASCII.
_WORDS = re.compile(rb"[0-9a-z\x80-\xff]+").findall
_MARKUP = re.compile(r"<<(optional|end|any (\d+)-(\d+))>>")
#: States that a worker keeps before it starts afresh.
MOST_STATES = 50_000


def words(text: str | None) -> list[bytes]:
    """The words of a text, with A to Z in lower case."""
    return _WORDS((text or "").encode().lower())


class Template(NamedTuple):
    """Wording that shows a licence; ``name`` tells templates of one label apart."""

    name: str
    label: str
    markup: str


class _State:
    """A set of places in the templates that the words so far may have led to."""

    __slots__ = ("ended", "following", "places")

    def __init__(self, places: frozenset[int], ended: tuple[int, ...]):
        self.places, self.ended, self.following = places, ended, {}


class LicenseAutomaton:
    """The templates as one deterministic automaton, made as far as texts need it."""

    def __init__(self, templates: Iterable[Template]):
        self.templates = list(templates)
        # By place: the word that leads on (None: any word), places to go on from without one, and the template that ends there.
        self.needed: list[bytes | None] = []
        self.skips: list[list[int]] = []
        self.ends: dict[int, int] = {}
        entries = [self._compiled(k, template) for k, template in enumerate(self.templates)]
        self.known = {word for word in self.needed if word}
        self.states: dict[frozenset[int], _State] = {}
        self.entry = self._reached(entries)
        self.openings = {self.needed[p] for p in self.entry if p not in self.ends}
        if None in self.openings or any(p in self.ends for p in self.entry):
            raise ValueError("a template must begin with a mandatory word")

    def _place(self, word: bytes | None) -> int:
        self.needed.append(word)
        self.skips.append([])
        return len(self.needed) - 1

    def _compiled(self, number: int, template: Template) -> int:
        """The first place of a template; each place leads to the next."""
        first, opened, at = len(self.needed), [], 0
        for mark in [*_MARKUP.finditer(template.markup), None]:
            for word in words(template.markup[at : mark.start() if mark else None]):
                self._place(word)
            if mark is None:
                break
            at = mark.end()
            if mark[1] == "optional":
                opened.append(len(self.needed))
            elif mark[1] == "end":
                self._skip(opened.pop(), len(self.needed))
            else:
                least, most = int(mark[2]), int(mark[3])
                for _ in range(least):
                    self._place(None)
                for k in range(least, most):
                    self._skip(self._place(None), len(self.needed) + most - k - 1)
        if opened:
            raise ValueError(f"an optional part of {template.name} has no end")
        self.ends[self._place(None)] = number
        return first

    def _skip(self, place: int, to: int) -> None:
        if place < to:
            self.skips[place].append(to)

    def _reached(self, places: Iterable[int]) -> frozenset[int]:
        found, waiting = set(), list(places)
        while waiting:
            place = waiting.pop()
            if place not in found:
                found.add(place)
                waiting += self.skips[place]
        return frozenset(found)

    def _state(self, places: frozenset[int]) -> _State:
        if places not in self.states:
            if len(self.states) > MOST_STATES:
                self.states.clear()
            self.states[places] = _State(places, tuple(self.ends[p] for p in places if p in self.ends))
        return self.states[places]

    def _next(self, state: _State, word: bytes) -> _State:
        key = word if word in self.known else None
        if key not in state.following:
            led = (p + 1 for p in state.places if p not in self.ends and self.needed[p] in (None, key))
            state.following[key] = self._state(self._reached(led))
        return state.following[key]

    def find(self, text: list[bytes]) -> list[tuple[int, int, int]]:
        """``(template, start, end)`` of the longest match of each template from each word, in order."""
        if self.openings.isdisjoint(text):
            return []
        found = []
        for start in (k for k, word in enumerate(text) if word in self.openings):
            state, longest = self._state(self.entry), {}
            for k in range(start, len(text)):
                state = self._next(state, text[k])
                for template in state.ended:
                    longest[template] = k + 1
                if not state.places:
                    break
            found += [(template, start, end) for template, end in sorted(longest.items())]
        return found


_MATCH = T.StructType([T.StructField("template", T.StringType()), T.StructField("label", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
_FOUND = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("n_covered", T.LongType()), T.StructField("matches", T.ArrayType(_MATCH))])
_ARROW = pa.struct([
    ("n_words", pa.int64()),
    ("n_covered", pa.int64()),
    ("matches", pa.list_(pa.struct([("template", pa.string()), ("label", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))),
])


def find_licenses(docs: DataFrame, templates: list[Template], text_column: str = "text", name: str = "licenses") -> DataFrame:
    """``docs`` with what the templates find in each whole text.

    ``n_words`` counts the words of the text, ``n_covered`` those inside a
    match, and ``matches`` lists template, label, first word and end
    (exclusive, words from 0) in the order of the text. A null text has no
    words. An existing column ``name`` is replaced.
    """

    def finder() -> Callable[[str | None], dict]:
        automaton = LicenseAutomaton(templates)

        def found(text: str | None) -> dict:
            all_words = words(text)
            covered = upto = 0
            matches = []
            for number, start, end in automaton.find(all_words):
                covered += max(0, end - max(start, upto))
                upto = max(upto, end)
                template = automaton.templates[number]
                matches.append({"template": template.name, "label": template.label, "start": start, "end": end})
            return {"n_words": len(all_words), "n_covered": covered, "matches": matches}

        return found

    return with_column(docs, text_column, name, _FOUND, finder, _ARROW)
