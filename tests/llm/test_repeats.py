"""Repeated passages against a search through every pair of places."""

import random

import numpy as np
import pytest

from hearth.llm.repeats import longest_previous_factors, remove_repeats


def brute_spans(texts: dict, length: int, keep_first: bool) -> dict:
    seen: dict = {}
    for name, text in sorted(texts.items()):
        for at in range(len(text) - length + 1):
            seen.setdefault(text[at:at + length], []).append((name, at))
    covered = {name: set() for name in texts}
    for places in seen.values():
        for name, at in places[1:] if keep_first else places * (len(places) > 1):
            covered[name].update(range(at, at + length))
    return covered


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    noise = lambda n: "".join(rng.choice("abcdefgh é") for _ in range(n))
    shared, long_shared = noise(60), noise(1500)
    return {1: noise(300), 2: noise(90) + shared + noise(80), 3: shared + noise(50), 4: noise(20) + shared[5:] + "x" * 300,
            5: None, 6: "", 7: "ab" * 700, 8: long_shared + noise(9), 9: noise(3) + long_shared, 10: noise(40) * 3,
            11: noise(30) + shared[:45] + noise(30), 12: "short"}


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize("most_variants", [4096, 1])
def test_spans_match_brute_force(spark, texts, keep_first, most_variants):
    rows = spark.createDataFrame([(i, t, "extra") for i, t in texts.items()], "doc_id long, text string, spans string")
    expected = brute_spans({i: (t or "").encode() for i, t in texts.items()}, 40, keep_first)
    for row in remove_repeats(rows, 40, keep_first, most_variants).collect():
        data = (texts[row.doc_id] or "").encode()
        covered = {b for s in row.spans for b in range(s.start, s.stop)}
        assert covered == expected[row.doc_id], row.doc_id
        assert bytes(row.kept) == bytes(b for i, b in enumerate(data) if i not in covered)
        assert row.n_bytes == len(data)


def test_repeated_rows_and_empty_table(spark):
    rows = spark.createDataFrame([(1, "abcdefgh" * 9), (1, "abcdefgh" * 9), (None, "z" * 10)], "doc_id long, text string")
    once = {(r.doc_id, bytes(r.kept)) for r in remove_repeats(rows, 40, keep_first=False).collect()}
    assert once == {(1, b""), (None, b"z" * 10)}
    assert remove_repeats(rows.limit(0), 40).count() == 0


def test_longest_previous_factors():
    data = np.frombuffer(b"banana bandana" + b"\0" * 12, np.uint8)
    starts = np.arange(14)
    found, source = longest_previous_factors(data, starts, 12)
    text = bytes(data)
    common = lambda a, b: next((k for k in range(12) if text[a + k] != text[b + k]), 12)
    for at in starts:
        assert found[at] == max([common(at, j) for j in range(at)], default=0)
        assert not found[at] or common(at, source[at]) == found[at] and source[at] < at
