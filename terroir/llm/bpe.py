"""Byte-pair merges compiled into finite-state transducers.

A merge list says how a piece of text falls into tokens. Two facts turn it
into a machine that reads from left to right: the tokens of a prefix are those
of a shorter prefix plus one more token, and a sequence of tokens is the right
one exactly when every two neighbours stay apart if they are encoded alone.
States and transitions are made when a text first needs them, and kept.

:class:`TokenTransducer` finds the tokens, :class:`CountTransducer` carries only
their number on its transitions.
"""

from __future__ import annotations

import base64
import json
from dataclasses import dataclass, field

#: How text is split before merging, for byte-level vocabularies.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: States kept before a machine starts afresh; bounds its memory.
MOST_STATES = 200_000


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes with their ids and merge ranks, and strings that stand for one token each.

    ``halves`` has the two tokens that each longer token is joined from.
    Tokens that no merging leads to are not in it.
    """

    ids: dict[bytes, int]
    ranks: dict[bytes, int]
    halves: dict[bytes, tuple[bytes, bytes]]
    special: tuple[str, ...] = ()


def _vocabulary(ids: dict[bytes, int], ranks: dict[bytes, int], special: tuple[str, ...] = ()) -> Vocabulary:
    halves = {t: tuple(parts) for t in ids if len(t) > 1 and len(parts := merge(t, ranks, 2)) == 2}
    late = lambda part, t: ranks.get(part, -1) >= ranks[t]
    if odd := next((t for t, parts in halves.items() if any(late(p, t) for p in parts if len(p) > 1)), None):
        raise ValueError(f"the merge of {odd!r} comes before that of its parts")
    return Vocabulary(ids, ranks, halves, special)


def read_ranks(path: str) -> Vocabulary:
    """A vocabulary from a file of base64 tokens and ranks, one pair a line."""
    with open(path, "rb") as lines:
        ids = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return _vocabulary(ids, ids)


def read_merges(path: str) -> Vocabulary:
    """A byte-level vocabulary from a JSON file with a ``model`` of ``vocab`` and ``merges``."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    # Visible Latin-1 characters stand for their own byte, U+0100 and up for the others in order.
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in visible}
    byte_of |= {chr(0x100 + k): b for k, b in enumerate(b for b in range(256) if b not in visible)}
    special = tuple(t["content"] for t in content["added_tokens"])
    to_bytes = lambda token: bytes(byte_of[c] for c in token)
    ids = {to_bytes(t): i for t, i in content["model"]["vocab"].items() if t not in special}
    ranks: dict[bytes, int] = {}
    for rank, pair in enumerate(content["model"]["merges"]):
        ranks.setdefault(to_bytes("".join(pair if isinstance(pair, list) else pair.split(" "))), rank)
    return _vocabulary(ids, ranks, special)


def merge(piece: bytes, ranks: dict[bytes, int], least: int = 1) -> list[bytes]:
    """Join the lowest-ranked neighbours in a piece until none can be joined or ``least`` parts are left."""
    parts = [piece[i : i + 1] for i in range(len(piece))]
    while len(parts) > least:
        rank, at = min([(ranks.get(a + b, 1 << 31), i) for i, (a, b) in enumerate(zip(parts, parts[1:]))])
        if rank == 1 << 31:
            break
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return parts


class _Neighbours:
    """The tokens of a vocabulary, and which of them stay apart side by side."""

    def __init__(self, vocabulary: Vocabulary):
        self.ranks = vocabulary.ranks
        self.halves = vocabulary.halves
        self.tokens = [t for t in vocabulary.ids if len(t) == 1 or t in vocabulary.halves]
        self.id_of = [vocabulary.ids[t] for t in self.tokens]
        self.apart: dict[int, bool] = {}
        self.edges: tuple[dict, dict] = ({}, {})

    def _edge(self, token: int, side: int) -> list[tuple[bytes, int]]:
        """The parts at one end of a token as it is joined, each with the rank of the join that takes it up."""
        edge = self.edges[side].get(token)
        if edge is None:
            part, edge = self.tokens[token], []
            taken = 1 << 31
            while True:
                edge.append((part, taken))
                if len(part) == 1:
                    break
                taken = self.ranks[part]
                part = self.halves[part][side]
            edge.reverse()
            self.edges[side][token] = edge
        return edge

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether two tokens, encoded together, stay these two tokens.

        Both are joined from their bytes in the order of ranks. They stay
        apart if the parts that meet in the middle are never joined before
        one of them is taken up on its own side.
        """
        if len(self.apart) > 4 * MOST_STATES:
            self.apart.clear()
        lefts, rights = self._edge(left, 1), self._edge(right, 0)
        i = j = 0
        apart = True
        while apart:
            (a, a_taken), (b, b_taken) = lefts[i], rights[j]
            across = self.ranks.get(a + b)
            if across is not None and across < a_taken and across <= b_taken:
                apart = False
            elif i + 1 == len(lefts) and j + 1 == len(rights):
                break
            elif a_taken <= b_taken:
                i += 1
            else:
                j += 1
        self.apart[left << 32 | right] = apart
        return apart


class TokenTransducer(_Neighbours):
    """Puts out token ids. Its states are the tokens put out last, and its moves are the tokens that may follow.

    Whether a token may follow a state is found when a text first asks and
    then kept. From each state the machine tries the longest token ahead, and
    a token is final once a later one has been reached that nothing can undo.
    A place in the piece from which no token may follow is never entered
    again, so the time stays in proportion to the length.
    """

    def __init__(self, vocabulary: Vocabulary):
        super().__init__(vocabulary)
        self.number = {token: k for k, token in enumerate(self.tokens)}
        self.longest = max(map(len, self.tokens))
        # The longest shorter token that a token begins with; single bytes have none.
        self.shorter = [
            next((self.number[t[:k]] for k in range(len(t) - 1, 0, -1) if t[:k] in self.number), -1) for t in self.tokens
        ]
        self.lengths = list(map(len, self.tokens))

    def encode(self, piece: bytes) -> list[int]:
        number, apart, end = self.number, self.apart, len(piece)
        whole = number.get(piece)
        if whole is not None:
            return [self.id_of[whole]]
        path: list[int] = []  # tokens so far
        starts: list[int] = []  # and where they begin
        closed: set[int] = set()
        at, before, token = 0, -1, None
        while at < end:
            if token is None:  # the longest token ahead
                stop = min(end, at + self.longest)
                while (token := number.get(piece[at:stop])) is None:
                    stop -= 1
            while token >= 0:
                if at + self.lengths[token] not in closed:
                    alone = before < 0 or apart.get(before << 32 | token)
                    if alone is None:
                        alone = self._stay_apart(before, token)
                    if alone:
                        break
                token = self.shorter[token]
            if token >= 0:
                path.append(token)
                starts.append(at)
                at, before, token = at + self.lengths[token], token, None
            else:  # step back, and take a shorter token there
                closed.add(at)
                at, token = starts.pop(), self.shorter[path.pop()]
                before = path[-1] if path else -1
        return [self.id_of[token] for token in path]


class CountTransducer(_Neighbours):
    """Counts tokens byte by byte.

    A situation is a place from which a token may still grow: its node in the
    trie of tokens, the token before it, and how many tokens it is ahead by.
    States are tuples of situations, numbered as they are met. Each has its
    transitions by byte, with the number of tokens that all situations share.
    """

    start = ((0, -1, 0),)

    def __init__(self, vocabulary: Vocabulary):
        super().__init__(vocabulary)
        # A trie of the tokens: each node's children by byte, and the token that ends there (or -1).
        self.children: list[dict[int, int]] = [{}]
        self.token_at = [-1]
        for k, token in enumerate(self.tokens):
            node = 0
            for byte in token:
                following = self.children[node].get(byte)
                if following is None:
                    following = self.children[node][byte] = len(self.children)
                    self.children.append({})
                    self.token_at.append(-1)
                node = following
            self.token_at[node] = k
        self._reset()

    def _reset(self) -> None:
        self.states = [self.start]
        self.number = {self.start: 0}
        self.moves: list[dict[int, tuple[int, int]]] = [{}]

    def _move(self, state: int, byte: int) -> tuple:
        """Make the transition from a state by a byte: the next state and the tokens counted."""
        children, token_at, apart = self.children, self.token_at, self.apart
        kept, ended = [], None
        for situation in self.states[state]:
            node = children[situation[0]].get(byte)
            if node is None:
                continue
            token = token_at[node]
            if ended is None and token >= 0:
                before = situation[1]
                alone = before < 0 or apart.get(before << 32 | token)
                if alone is None:
                    alone = self._stay_apart(before, token)
                if alone:
                    ended = (0, token, situation[2] + 1)
            if children[node]:
                kept.append((node, situation[1], situation[2]))
        kept.append(ended)
        output = min([s[2] for s in kept])
        following = tuple([(node, before, ahead - output) for node, before, ahead in kept] if output else kept)
        number = self.number.get(following)
        if number is None:
            number = self.number[following] = len(self.states)
            self.states.append(following)
            self.moves.append({})
        move = self.moves[state][byte] = (number, output)
        return move

    def count(self, piece: bytes) -> int:
        if len(self.states) > MOST_STATES:
            self._reset()
        state, total, moves = 0, 0, self.moves
        for byte in piece:
            state, output = moves[state].get(byte) or self._move(state, byte)
            total += output
        return total + self.states[state][-1][2]
