"""Token counts, token ids and their decoding, for tables of texts.

Texts are cut into units at spaces, where no token can reach across, and each
unit goes through a transducer of :mod:`terroir.llm.bpe` once per worker;
after that a lookup gives its count or ids. Very long texts are cut anywhere
into chunks. What a chunk does to the count depends on the text before it
only up to its first such space, so a chunk becomes a small map (what comes
before that space, a count, what is left open at the end), and maps compose
in a tree, in any grouping.
"""

from __future__ import annotations

import codecs
import gc
import hashlib
import re
import struct
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from terroir.llm.arrow import with_column
from terroir.llm.bpe import SPLIT, CountTransducer, TokenTransducer, Vocabulary

#: Longer texts are counted and encoded in chunks of so many characters.
CHUNK = 1 << 16
#: Ids decoded at once.
DECODED_AT_ONCE = 1 << 16
#: Units remembered by each worker before it starts afresh.
MOST_UNITS = 300_000


class _Irregular(Exception):
    """White space stands beside a space, so the text can't be cut there blindly."""


class _Units(dict):
    """What each unit (the characters from one space to the next) comes to; made on first use."""

    def __init__(self, of_piece: Callable, combine: Callable):
        super().__init__()
        self.of_piece, self.combine = of_piece, combine
        self.split = regex.compile(SPLIT).findall

    def __missing__(self, unit: str):
        if not unit or unit[0].isspace() or unit[-1].isspace():
            raise _Irregular
        if len(self) > MOST_UNITS:
            self.clear()
        if unit[-1] in ",." and unit[-2:-1].isalnum():  # a piece of its own, and most words come with and without
            value = self.combine([self[unit[:-1]], self.of_piece(unit[-1].encode())])
        else:
            value = self.of_text(f" {unit}")
        self[unit] = value
        return value

    def of_text(self, text: str):
        return self.combine([self.of_piece(piece.encode()) for piece in self.split(text)])

    def whole(self, text: str):
        """The value of any text."""
        first, *units = text.split(" ")
        if first and first[-1].isspace():
            return self.of_text(text)
        try:
            return self.combine([self.of_text(first), *map(self.__getitem__, units)])
        except _Irregular:
            return self.of_text(text)


class ChunkMap(NamedTuple):
    """What a stretch of text adds, whatever stands around it.

    ``head`` ends at the first space that follows a visible character and
    ``tail`` begins at the last; ``value`` is for what lies between. Without
    such a space, ``value`` is None and ``head`` is the whole stretch.
    """

    head: str
    value: object
    tail: str


_RESET = re.compile(r"(?<=\S)\s")


def chunk_map(text: str, units: _Units) -> ChunkMap:
    first = _RESET.search(text)
    if first is None:
        return ChunkMap(text, None, "")
    last = len(text) - 1
    while not (text[last].isspace() and not text[last - 1].isspace()):
        last -= 1
    return ChunkMap(text[: first.start()], units.whole(text[first.start() : last]), text[last:])


def compose(a: ChunkMap, b: ChunkMap, units: _Units) -> ChunkMap:
    """The map of two neighbouring stretches as one."""
    if a.value is None and b.value is None:
        return chunk_map(a.head + b.head, units)
    if a.value is None:
        joined = chunk_map(a.head + b.head, units)
        if joined.value is None:
            return ChunkMap(joined.head, b.value, b.tail)
        return ChunkMap(joined.head, units.combine([joined.value, units.whole(joined.tail), b.value]), b.tail)
    if b.value is None:
        joined = chunk_map(a.tail + b.head, units)
        if joined.value is None:
            return ChunkMap(a.head, a.value, joined.head)
        return ChunkMap(a.head, units.combine([a.value, units.whole(joined.head), joined.value]), joined.tail)
    return ChunkMap(a.head, units.combine([a.value, units.whole(a.tail + b.head), b.value]), b.tail)


def of_long_text(text: str, units: _Units, chunk: int = CHUNK):
    """The value of a text by composing the maps of its chunks level by level."""
    maps = [chunk_map(text[i : i + chunk], units) for i in range(0, len(text), chunk)]
    while len(maps) > 1:
        maps = [compose(*pair, units) if len(pair) == 2 else pair[0] for pair in (maps[i : i + 2] for i in range(0, len(maps), 2))]
    head, value, tail = maps[0]
    return units.whole(head) if value is None else units.combine([units.whole(head), value, units.whole(tail)])


_workers: dict[tuple, _Units] = {}


def _ids_of(piece: bytes, machine: TokenTransducer) -> bytes:
    ids = machine.encode(piece)
    return struct.pack(f"<{len(ids)}I", *ids)


def _units(kind: str, name: str, vocabulary: Vocabulary) -> _Units:
    """This worker's machine and memory for a vocabulary."""
    if (kind, name) not in _workers:
        collecting = gc.isenabled()
        gc.disable()
        try:
            if kind == "count":
                _workers[kind, name] = _Units(CountTransducer(vocabulary).count, sum)
            else:
                _workers[kind, name] = _Units(partial(_ids_of, machine=TokenTransducer(vocabulary)), b"".join)
            # The machines are large and hold no cycles: the collector needn't look through them again.
            gc.freeze()
        finally:
            if collecting:
                gc.enable()
    return _workers[kind, name]


def _shared(docs: DataFrame, vocabulary: Vocabulary):
    name = hashlib.sha256(repr((sorted(vocabulary.ids.items()), vocabulary.special)).encode()).hexdigest()
    return name, docs.sparkSession.sparkContext.broadcast(vocabulary)


def count_tokens(docs: DataFrame, vocabulary: Vocabulary, text_column: str = "text", name: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of each whole text.

    Special strings in a text count as one token each. A null text counts as
    empty, with 0 tokens. An existing column ``name`` is replaced.
    """
    key, shared = _shared(docs, vocabulary)

    def counter() -> Callable[[str | None], int]:
        units = _units("count", key, shared.value)
        special = re.compile("|".join(map(re.escape, shared.value.special)) or r"(?!)")

        def count(text: str | None) -> int:
            sections = special.split(text or "")
            return len(sections) - 1 + sum(of_long_text(s, units) if len(s) > CHUNK else units.whole(s) for s in sections)

        return count

    return with_column(docs, text_column, name, T.LongType(), counter, pa.int64())


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, text_column: str = "text", name: str = "ids") -> DataFrame:
    """``docs`` with each whole text's token ids, as packed little-endian unsigned 32-bit integers.

    Special strings are ordinary text. A null text has no ids (an empty
    value). An existing column ``name`` is replaced.
    """
    key, shared = _shared(docs, vocabulary)

    def encoder() -> Callable[[str | None], bytes]:
        units = _units("ids", key, shared.value)
        return lambda text: of_long_text(text, units) if len(text or "") > CHUNK else units.whole(text or "")

    return with_column(docs, text_column, name, T.BinaryType(), encoder, pa.binary())


def decode_stream(ids: np.ndarray, tokens: dict[int, bytes]) -> Iterator[str]:
    """Text of a stream of ids, as far as whole characters are known after each block.

    A character whose bytes are spread over several tokens waits in the
    decoder's state; bytes that can't be UTF-8 become U+FFFD.
    """
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    for i in range(0, len(ids), DECODED_AT_ONCE):
        yield decoder.decode(b"".join(map(tokens.__getitem__, ids[i : i + DECODED_AT_ONCE].tolist())))
    yield decoder.decode(b"", final=True)


def decode_ids(docs: DataFrame, vocabulary: Vocabulary, ids_column: str = "ids", name: str = "decoded") -> DataFrame:
    """``docs`` with the text of each row's packed token ids; null ids give an empty text."""
    _, shared = _shared(docs, vocabulary)

    def decoder() -> Callable[[bytes | None], str]:
        tokens = {i: token for token, i in shared.value.ids.items()}
        return lambda ids: "".join(decode_stream(np.frombuffer(ids or b"", "<u4"), tokens))

    return with_column(docs, ids_column, name, T.StringType(), decoder, pa.string())
