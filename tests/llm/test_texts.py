"""Operators on texts against plain versions, with small rows that hold odd cases. All personal data is made up."""

from __future__ import annotations

import os
import random
import re
import time
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from terroir.llm import tokens
from terroir.llm.bpe import SPLIT, read_merges, read_ranks
from terroir.llm.mixing import mix_sources, sized_documents
from terroir.llm.personal_data import added_spans, default_model, find_personal_data, made_up_examples, mask_personal_data, pattern_spans
from terroir.llm.quality import fit_normal_texts, judge_texts, text_statistics
from terroir.llm.similar_texts import similar_groups, sketch

SCHEMA = "doc_id long, text string, lang string, source string, component string, n_words string"
#: Null, empty and repeated texts, repeated and null ids, a long text, and columns named like those the operators use.
ODD = [
    (1, None), (2, ""), (3, " \n\t"), (4, "one"), (5, "one"), (5, "two words"), (None, "one"), (6, "a b c\na b c\na b c d"),
    (7, "word " * 30_000), (8, "<|endoftext|> x  y\n"), (9, "é中\U0001f600 \x1c\x85.5"),
]


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, "en", None, "x", "y") for i, t in rows], SCHEMA)


def _word(chance):
    return "".join(chance.choice("abcdefgh") for _ in range(4))


def _groups(rows, percent=80):
    """Shingle set sizes and smallest ids by comparing all pairs."""
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = {i: i for i, _ in rows}

    def find(x):
        return x if root[x] == x else find(root[x])

    for (a, s), (b, t) in combinations(zip([i for i, _ in rows], sets), 2):
        if s and t and a is not None and b is not None and 100 * len(s & t) >= percent * len(s | t):
            x, y = find(a), find(b)
            root[max(x, y)] = min(x, y)
    return Counter((i, len(s), None if i is None else find(i)) for (i, _), s in zip(rows, sets))


def test_similar_groups_equal_all_pairs(spark):
    chance = random.Random(4)
    rows = list(ODD)
    for family in range(12):
        base = [_word(chance) for _ in range(chance.choice([3, 6, 9, 14, 60, 200]))]
        for _ in range(14):
            copy = [_word(chance) if chance.random() < 0.012 else w for w in base]
            rows.append((100 + len(rows), " ".join(copy)))
    found = similar_groups(_docs(spark, rows)).collect()
    assert Counter((r["id"], r["n_shingles"], r["component_id"]) for r in found) == _groups(rows)
    assert similar_groups(_docs(spark, [])).collect() == []


def test_quality_statistics_and_outliers(spark):
    chance = random.Random(5)
    good = [(100 + k, " ".join(_word(chance) for _ in range(chance.randrange(60, 200)))) for k in range(400)]
    bad = [(900 + k, " ".join(_word(chance) + "###" for _ in range(100))) for k in range(20)]
    rows = ODD + good + bad
    statistics = text_statistics(_docs(spark, rows)).cache()
    judged = judge_texts(statistics, fit_normal_texts(statistics)).collect()
    assert len(judged) == len(rows)
    kept = {r["doc_id"] for r in judged if r["kept"]}
    assert kept == {i for i, _ in good}
    six = next(r for r in judged if r["doc_id"] == 6)
    assert (six["n_words"], six["word_chars"], six["n_dup_lines"], six["n_repeat_words"]) == (10, 10, 1, 9)
    empty = text_statistics(_docs(spark, []))
    assert judge_texts(empty, fit_normal_texts(empty)).collect() == []


def test_quality_rejects_junk_that_is_two_fifths_of_a_source(spark):
    chance = random.Random(7)
    good = [(k, " ".join(_word(chance) for _ in range(chance.randrange(60, 200)))) for k in range(300)]
    # Texts with symbols strewn in, made up for the test.
    junk = [(1000 + k, " ".join(_word(chance) + "#" * chance.randrange(4) for _ in range(100))) for k in range(200)]
    statistics = text_statistics(_docs(spark, good + junk)).cache()
    judged = judge_texts(statistics, fit_normal_texts(statistics)).collect()
    assert {r["doc_id"] for r in judged if r["kept"]} == {i for i, _ in good}


def test_quality_of_small_sources_changes_smoothly(spark):
    """One more text never changes the verdicts of its source at once, and columns named like the results don't clash."""
    chance = random.Random(8)
    prose = lambda k: " ".join(_word(chance) for _ in range(chance.randrange(60, 200)))
    listing = lambda k: " ".join(_word(chance) * 2 + "|" * (chance.random() < 0.3) for _ in range(chance.randrange(60, 200)))
    rows = [(k, prose(k), "en", "a") for k in range(600)] + [(1000 + k, listing(k), "en", "b") for k in range(200)]
    table = spark.createDataFrame([(*r, "m", 1) for r in rows], "doc_id long, text string, lang string, source string, model string, kept int")
    verdicts = []
    for count in (30, 199, 200):
        statistics = text_statistics(table.where(f"doc_id < {1000 + count}")).cache()
        judged = judge_texts(statistics, fit_normal_texts(statistics)).where("doc_id >= 1000").collect()
        assert {r["model"] for r in judged} == {"m"}
        verdicts.append(sum(r["kept"] for r in judged) / count)
    assert min(verdicts) > 0.95 and abs(verdicts[1] - verdicts[2]) < 0.01


def test_sketches_never_differ_more_than_their_sets():
    chance = np.random.default_rng(9)
    for _ in range(200):
        both = chance.integers(0, 1 << 63, chance.integers(0, 400), dtype=np.uint64)
        a, b = (np.concatenate([both, chance.integers(0, 1 << 63, chance.integers(1, 60), dtype=np.uint64)]) for _ in range(2))
        bits = sum(((x ^ y) & (2**64 - 1)).bit_count() for x, y in zip(sketch(a), sketch(b)))
        assert bits <= len(np.setxor1d(a, b))


def test_similar_groups_of_texts_around_one_passage(spark):
    """Many texts that share most of one passage but differ too much from each other, and a few that don't."""
    chance = random.Random(10)
    passage = [_word(chance) for _ in range(80)]
    rows = []
    for k in range(120):
        copy = list(passage)
        for _ in range(chance.choice([1, 3, 4, 5])):
            copy[chance.randrange(80)] = _word(chance) * 2
        rows.append((k, " ".join(copy)))
    found = similar_groups(_docs(spark, rows)).collect()
    assert Counter((r["id"], r["n_shingles"], r["component_id"]) for r in found) == _groups(rows)


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ["TOKENIZER_DIR"]
    return read_ranks(f"{folder}/byte_bpe_multi_50k.tiktoken"), read_merges(f"{folder}/byte_bpe_50k.json")


def test_tokens_equal_the_libraries(spark, vocabularies):
    import tiktoken
    from tokenizers import Tokenizer

    ranks, merges = vocabularies
    encoding = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks.ids, special_tokens={})
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = _docs(spark, ODD)
    encoded = tokens.decode_ids(tokens.encode_texts(tokens.count_tokens(docs, merges), ranks), ranks).collect()
    assert len(encoded) == len(ODD)
    for row in encoded:
        text = row["text"] or ""
        assert np.frombuffer(row["ids"], "<u4").tolist() == encoding.encode_ordinary(text)
        assert row["decoded"] == text
        assert row["n_tokens"] == len(library.encode(text, add_special_tokens=False).ids)


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="abentho 'sS\n\t.,;12é中", max_size=60), st.integers(1, 9))
def test_chunks_compose_to_the_whole(text, size):
    folder = os.environ["TOKENIZER_DIR"]
    if "test" not in [k for _, k in tokens._workers]:
        tokens._units("ids", "test", read_ranks(f"{folder}/byte_bpe_multi_50k.tiktoken"))
    units = tokens._workers["ids", "test"]
    if text:
        assert tokens.of_long_text(text, units, size) == units.whole(text)


def test_personal_data_side_by_side_is_told_apart(spark):
    text = "é a.b@mail.example.com, +1 (555) 010-2000 4111111111111111 and 10.0.0.1 but 300.1.1.1"
    rows = find_personal_data(_docs(spark, [*ODD, (50, text)])).collect()
    spans = {r["doc_id"]: [(s["kind"], text[s["start"] : s["end"]], s["by_pattern"]) for s in r["spans"]] for r in rows if r["spans"]}
    assert spans == {
        50: [
            ("email", "a.b@mail.example.com", True),
            ("ip", "10.0.0.1", True),
            ("card", "4111111111111111", False),
            ("phone", "+1 (555) 010-2000", False),
        ]
    }
    masked = mask_personal_data(_docs(spark, [(1, None), (50, text)])).orderBy("doc_id").collect()
    assert masked[0]["text"] is None
    assert masked[1]["text"] == "é <email>, <phone> <card> and <ip> but 300.1.1.1"


def test_span_model_on_unseen_examples():
    examples = made_up_examples(300, seed=77)
    assert sum(default_model().items(text) == spans for text, spans in examples) >= 0.97 * len(examples)


def test_mix_comes_near_its_targets(spark):
    chance = random.Random(6)
    rows = [(k, " ".join("w" * chance.randrange(1, 60)), "en", chance.choice(["a", "a", "a", "b", "c", None])) for k in range(3000)]
    sizes = sized_documents(spark.createDataFrame(rows + [(None, None, None, "d")], "doc_id long, text string, lang string, source string"))
    mixed = mix_sources(sizes).collect()
    assert sorted(map(repr, mixed)) == sorted(map(repr, mix_sources(sizes).collect()))
    assert len(mixed) == 3001 and all(0 <= r["copies"] <= 3 for r in mixed)
    taken = Counter()
    for r in mixed:
        taken[r["source"], r["target"]] += r["copies"] * r["size"]
    assert all(abs(words - target) <= 60 for (_, target), words in taken.items())
    assert abs(sum(t for _, t in taken) - sum(r["size"] for r in mixed)) < 1e-3


def test_personal_data_in_long_texts_takes_little_time():
    model = default_model()
    log = "".join(f"10.0.{k // 256 % 256}.{k % 256} GET /x\n" for k in range(100_000))  # a made-up log
    for text, count in ((log, 100_000), ("a" * 1_000_000 + "@", 0), ("a@" * 300_000, 0)):
        start = time.monotonic()
        found = pattern_spans(text)
        assert (len(found), added_spans(text, found, model)) == (count, [])
        assert time.monotonic() - start < 20


@settings(max_examples=500, deadline=None)
@given(st.text(alphabet="a1.@-+ ()25", max_size=40))
def test_patterns_equal_plain_expressions(text):
    """Leftmost matches that don't overlap, of which those that fail the checks are dropped."""
    digits = lambda m: [int(c) for c in m if c.isdigit()]
    luhn = lambda d: sum(x if k % 2 == 0 else sum(divmod(2 * x, 10)) for k, x in enumerate(d[::-1])) % 10 == 0
    plain = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    }
    expected = [(kind, *m.span()) for kind, (pattern, holds) in plain.items() for m in re.finditer(pattern, text) if holds(m[0])]
    assert pattern_spans(text) == expected
