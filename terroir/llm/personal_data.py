"""Personal data in texts: fixed patterns, and a semi-Markov CRF for what they miss.

The patterns find well-formed email addresses, IP addresses, card numbers and
phone numbers. They fail where items stand side by side (a phone number and a
card number read as one long number) or are written unusually. Such stretches
go to the model: it splits them into tokens, scores every short run of tokens
as an item of each kind by features of the whole run, and picks the best way
to cut the stretch into items and other tokens. The model is fitted on
examples that it composes itself from formats of the four kinds and of
numbers that are none of them.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from terroir.llm.arrow import with_column

KINDS = ("email", "ip", "card", "phone")
#: An item has at most so many tokens.
LONGEST = 12
#: Examples that the model is fitted on, and how often it sees them.
EXAMPLES, PASSES = 500, 40

Span = tuple[str, int, int]

_DIGIT = re.compile(r"[0-9]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can't begin inside a number that one could begin with.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBERS = re.compile(r"[+(]?[0-9](?:[ ().+-]{0,3}[0-9])*+")
_SPELLED_DOMAIN = re.compile(r"(?:@|[(\[]at[)\]]) ?[A-Za-z0-9-]++(?: ?(?:\.|[(\[]dot[)\]]) ?[A-Za-z0-9-]++)++")
_TOKEN = re.compile(r"[(\[](?:at|dot)[)\]]|@|[0-9]+|[A-Za-z_%]+")


def passes_luhn(digits: str) -> bool:
    """Whether the digits add up as card numbers do: every second one from the right counts double."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(2 * v - 9 * (v > 4) for v in values[1::2])) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def _name_start(text: str, at: int, least: int) -> int:
    """Where the name before an @ begins, not before ``least``."""
    while at > least and (text[at - 1].isascii() and text[at - 1].isalnum() or text[at - 1] in "._%+-"):
        at -= 1
    return at


def _emails(text: str) -> Iterator[Span]:
    end = 0
    at = text.find("@")
    while at >= 0:
        begin = _name_start(text, at, end)
        domain = _DOMAIN.match(text, at)
        if begin < at and domain:
            end = domain.end()
            yield "email", begin, end
        at = text.find("@", max(end, at + 1))


def pattern_spans(text: str) -> list[Span]:
    """Well-formed items by kind, then place: the leftmost that don't overlap others of their kind."""
    spans = list(_emails(text))
    if _DIGIT.search(text):
        spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 16 and 16 <= len(digits := _digits(m[0])) <= 19 and passes_luhn(digits):
                spans.append(("card", *m.span()))
        spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return spans


class Stretch:
    """Tokens of a piece of text and the features of every run of them."""

    def __init__(self, text: str):
        self.tokens = [m.span() for m in _TOKEN.finditer(text)]
        self.text = text

    def runs(self) -> Iterator[list[tuple[int, np.ndarray]]]:
        """First token and features of the runs that end after each token."""
        for j in range(1, len(self.tokens) + 1):
            yield [(i, self._features(i, j)) for i in range(max(0, j - LONGEST), j)]

    def bounds(self, i: int, j: int) -> tuple[int, int]:
        """Where a run begins and ends; an opening + or bracket belongs to it."""
        begin, end = self.tokens[i][0], self.tokens[j - 1][1]
        while begin and self.text[begin - 1] in "+(" and (i == 0 or begin > self.tokens[i - 1][1]):
            begin -= 1
        return begin, end

    def _features(self, i: int, j: int) -> np.ndarray:
        begin, end = self.bounds(i, j)
        text = self.text[begin:end]
        parts = [self.text[a:b] for a, b in self.tokens[i:j]]
        between = {self.text[a[1] : b[0]] for a, b in zip(self.tokens[i:j], self.tokens[i + 1 : j])}
        digits = _digits(text)
        numbers = all(p.isdigit() for p in parts)
        lengths = [len(p) for p in parts]
        marks = sum(p in ("@", "(at)", "[at]") for p in parts)
        dots = text.count(".") + text.count("dot)") + text.count("dot]")
        even = numbers and (len(lengths) == 1 or set(lengths[:-1]) == {4} and between in ({" "}, {"-"}))
        return np.array(
            [
                1,
                j - i > 1,
                even and 16 <= len(digits) <= 19 and passes_luhn(digits),
                numbers and len(digits) > 15,
                even,
                numbers and len(parts) == 4 and between == {"."} and all(len(p) < 4 and int(p) < 256 for p in parts),
                numbers and text[:1] == "+",
                "+" in text[1:],
                numbers and 10 <= len(digits) <= 15,
                numbers and re.search(r"\([0-9]{3}\) ?[0-9]{3}[ -][0-9]{4}\Z", text) is not None,
                numbers and len(digits) < 8,
                text.count("(") == text.count(")"),
                marks == 1 and not numbers,
                marks == 1 and parts[0] not in ("@", "(at)", "[at]") and dots > 0 and parts[-1].isalpha() and len(parts[-1]) > 1,
                marks == 1 and j == len(self.tokens) and i == 0,
                len(between) > 2,
            ],
            dtype=float,
        )


class SpanModel:
    """A semi-Markov CRF: weights of run features for each kind. Tokens outside items stand alone and score 0."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights

    def items(self, text: str) -> list[Span]:
        """The best cut of a stretch, as items with their places in it."""
        stretch = Stretch(text)
        best, back = [0.0], [None]
        for runs in stretch.runs():
            score, step = best[-1], None
            for i, features in runs:
                values = self.weights @ features
                kind = int(values.argmax())
                if best[i] + values[kind] > score:
                    score, step = best[i] + values[kind], (i, kind)
            best.append(score)
            back.append(step)
        found, j = [], len(stretch.tokens)
        while j:
            if back[j] is None:
                j -= 1
            else:
                i, kind = back[j]
                found.append((KINDS[kind], *stretch.bounds(i, j)))
                j = i
        return found[::-1]

    @classmethod
    def fit(cls, examples: list[tuple[str, list[Span]]], passes: int = PASSES) -> SpanModel:
        """Maximum likelihood of the examples' cuts, with a small penalty on the weights."""
        prepared = []
        for text, spans in examples:
            stretch = Stretch(text)
            runs = [(i, j, f) for j, ends in enumerate(stretch.runs(), 1) for i, f in ends]
            place = {stretch.bounds(i, j): k for k, (i, j, _) in enumerate(runs)}
            gold = [(KINDS.index(kind), place[a, b]) for kind, a, b in spans]
            prepared.append((len(stretch.tokens), runs, np.array([f for _, _, f in runs]), gold))
        weights = np.zeros((len(KINDS), prepared[0][2].shape[1]))
        squares = np.full_like(weights, 1e-6)
        for _ in range(passes):
            slope = -0.01 * weights
            for count, runs, features, gold in prepared:
                scores = features @ weights.T
                slope -= _expected(count, runs, scores).T @ features
                for kind, k in gold:
                    slope[kind] += features[k]
            squares += slope**2
            weights += 2 * slope / np.sqrt(squares)
        return cls(weights)


def _expected(count: int, runs: list, scores: np.ndarray) -> np.ndarray:
    """Chance of every run and kind under the model: sums over all cuts, forwards and backwards."""
    whole = np.logaddexp.reduce(scores, axis=1).tolist()
    before = [0.0] + [-np.inf] * count
    after = [-np.inf] * count + [0.0]
    by_end: list[list] = [[] for _ in range(count + 1)]
    by_start: list[list] = [[] for _ in range(count + 1)]
    for k, (i, j, _) in enumerate(runs):
        by_end[j].append((i, whole[k]))
        by_start[i].append((j, whole[k]))
    for j in range(1, count + 1):
        before[j] = np.logaddexp.reduce([before[j - 1], *(before[i] + s for i, s in by_end[j])])
    for i in range(count - 1, -1, -1):
        after[i] = np.logaddexp.reduce([after[i + 1], *(after[j] + s for j, s in by_start[i])])
    around = np.array([before[i] + after[j] - before[count] for i, j, _ in runs])
    return np.exp(scores + around[:, None])


def made_up_examples(count: int, seed: int = 5) -> list[tuple[str, list[Span]]]:
    """Stretches composed from random items; every number and name in them is made up."""
    chance = random.Random(seed)
    number = lambda n: "".join(chance.choice("0123456789") for _ in range(n))

    def card(valid: bool) -> str:
        while passes_luhn(digits := number(16)) != valid:
            pass
        mark = chance.choice(["", "", " ", "-"])
        return mark.join(digits[i : i + 4] for i in range(0, 16, 4))

    def phone() -> str:
        a, b, c = number(3), number(3), number(4)
        return chance.choice([f"+{number(1)} ({a}) {b}-{c}", f"+{number(2)} {a} {b} {c}", f"({a}) {b}-{c}", f"+{number(2)}{a}{b}{c}"])

    def email() -> str:
        at, dot = chance.choice([("(at)", "(dot)"), ("[at]", "[dot]"), ("(at)", "."), (" @ ", ".")])
        gap = chance.choice(["", " "]) if at != " @ " else ""
        return f"{chance.choice(['ann', 'bo.lee', 'kim_x'])}{gap}{at}{gap}mail{dot}{chance.choice(['org', 'example.com'])}"

    address = lambda: ".".join(str(chance.randrange(256)) for _ in range(4))
    others = [
        lambda: card(False),
        lambda: f"{chance.randrange(1900, 2030)}-{chance.randrange(10, 13)}-{chance.randrange(10, 29)}",
        lambda: number(chance.randrange(1, 15)),
        lambda: f"{number(3)}.{number(2)}",
        lambda: f"{number(1)}.{number(1)}.{number(2)}",
        lambda: " ".join(number(chance.randrange(1, 5)) for _ in range(chance.randrange(2, 7))),
        lambda: f"{chance.randrange(300, 999)}.{number(3)}.{number(2)}.{number(1)}",
    ]
    out = []
    for _ in range(count):
        if chance.random() < 0.15:
            text = email()
            out.append((text, [("email", 0, len(text))]))
            continue
        text, spans = "", []
        for _ in range(chance.randrange(1, 4)):
            text += " " if text else ""
            kind = chance.choice(["card", "phone", "ip", None, None])
            item = {"card": lambda: card(True), "phone": phone, "ip": address}.get(kind, chance.choice(others))()
            if kind:
                spans.append((kind, len(text), len(text) + len(item)))
            text += item
        out.append((text, spans))
    return out


@cache
def default_model() -> SpanModel:
    return SpanModel.fit(made_up_examples(EXAMPLES))


def stretches(text: str) -> Iterator[tuple[int, int]]:
    """Pieces of text that may hold items: numbers with what joins them, and addresses however their signs are written."""
    end = 0
    numbers = _NUMBERS.finditer(text)
    number = next(numbers, None)
    for domain in _SPELLED_DOMAIN.finditer(text):
        name_end = domain.start() - (text[domain.start() - 1 : domain.start()] == " ")
        begin = _name_start(text, name_end, end)
        while number and number.start() <= begin:
            yield number.span()
            begin, end = max(begin, number.end()), number.end()
            number = next(numbers, None)
        if begin < name_end:
            yield begin, domain.end()
            end = domain.end()
            while number and number.start() < end:
                number = next(numbers, None) if number.end() <= end else _NUMBERS.search(text, end)
                if number and number.start() >= end:
                    numbers = _NUMBERS.finditer(text, number.end())
    while number:
        yield number.span()
        number = next(numbers, None)


def added_spans(text: str, found: list[Span], model: SpanModel) -> list[Span]:
    """Items in stretches that the patterns left open, none of them over a pattern's span."""
    if not ("@" in text or "at)" in text or "at]" in text or _DIGIT.search(text)):
        return []
    taken = sorted((a, b) for _, a, b in found)
    starts, reach = [a for a, _ in taken], [0, *accumulate((b for _, b in taken), max)]
    # The furthest end of the spans that begin before a place.
    reached = lambda place: reach[bisect_left(starts, place)]
    added = []
    for start, end in stretches(text):
        if end - start < 7 or reached(start + 2) >= end:
            continue
        for kind, a, b in model.items(text[start:end]):
            if reached(b + start) <= a + start:
                added.append((kind, a + start, b + start))
    return added


SPANS = T.ArrayType(
    T.StructType(
        [
            T.StructField("kind", T.StringType()),
            T.StructField("start", T.LongType()),
            T.StructField("end", T.LongType()),
            T.StructField("by_pattern", T.BooleanType()),
        ]
    )
)
_ARROW_SPANS = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_pattern", pa.bool_())])
)


def _all_spans(text: str, model: SpanModel) -> list[tuple[str, int, int, bool]]:
    found = pattern_spans(text)
    spans = [(*s, True) for s in found] + [(*s, False) for s in added_spans(text, found, model)]
    return sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))


def find_personal_data(docs: DataFrame, text_column: str = "text", name: str = "spans") -> DataFrame:
    """``docs`` with the spans of personal data in each whole text, by kind, then place.

    Places count code points, the end is exclusive. ``by_pattern`` tells the
    patterns' spans from the model's. Null and empty texts have none. An
    existing column ``name`` is replaced.
    """
    model = default_model()

    def finder() -> Callable[[str | None], list[dict]]:
        fields = ("kind", "start", "end", "by_pattern")
        return lambda text: [dict(zip(fields, s)) for s in _all_spans(text or "", model)]

    return with_column(docs, text_column, name, SPANS, finder, _ARROW_SPANS)


def mask_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with every span of personal data in the texts replaced by its kind in angle brackets; null stays null."""
    model = default_model()

    def masked(text: str | None) -> str | None:
        if text is None:
            return None
        parts, end = [], 0
        for kind, a, b, _ in sorted(_all_spans(text, model), key=lambda s: (s[1], -s[2])):
            if b > end:  # spans of different kinds may overlap
                parts += [text[end:a], f"<{kind}>"] if a >= end else []
                end = b
        return "".join([*parts, text[end:]])

    columns = docs.columns
    return (
        with_column(docs, text_column, "_masked", T.StringType(), lambda: masked, pa.string())
        .drop(text_column)
        .withColumnRenamed("_masked", text_column)
        .select(*columns)
    )
