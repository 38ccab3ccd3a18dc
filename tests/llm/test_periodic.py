"""Runs against a search of every period, over made-up words."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from hearth.llm.periodic import collapse_repeats, find_runs, longest_lyndon_words

words = st.lists(st.integers(0, 3), max_size=30)


def plain_runs(codes, least, times):
    found, covered = [], set()
    for period in range(1, len(codes) // times + 1):
        start = 0
        while start + period < len(codes):
            end = start + period
            while end < len(codes) and codes[end] == codes[end - period]:
                end += 1
            # A stretch found before has a smaller period.
            if end - start >= max(least, times * period) and not any(a <= start and end <= b for a, b in covered):
                found.append((start, end - start, period))
            start = end - period + 1
        covered |= {(s, s + n) for s, n, _ in found}
    return sorted(found)


@settings(deadline=None, max_examples=400)
@given(words, words, st.integers(1, 9), words)
def test_runs_equal_plain_search(before, root, rounds, after):
    codes = before + root * rounds + after
    for least, times in ((6, 4), (3, 3), (1, 5)):
        assert find_runs(np.array(codes, dtype=np.int64), least, times) == plain_runs(codes, least, times)


@settings(deadline=None)
@given(st.lists(st.integers(0, 3), min_size=1, max_size=40))
def test_longest_lyndon_words(codes):
    ranks = np.unique(codes, return_inverse=True)[1]
    # The word ends where the first smaller suffix starts.
    want = [next((j for j in range(i + 1, len(codes)) if codes[j:] < codes[i:]), len(codes)) - i for i in range(len(codes))]
    assert longest_lyndon_words(ranks).tolist() == want


def test_texts(spark):
    long_one = "\t".join(str(i) for i in range(400_000)) + " é b" * 50_000
    texts = {1: "x a b a b a b a b a y", 2: None, 3: "", 4: " \n ", 5: "no no no no", 6: "la " * 6, 7: "la " * 5, 8: long_one}
    docs = spark.createDataFrame([(i, t, "r", 0) for i, t in texts.items()] + [(None, texts[1], "r", 0)] * 2,
                                 "id long, text string, runs string, record int")
    found = [(r.record.id, [tuple(run) for run in r.runs], r.collapsed) for r in collapse_repeats(docs).collect()]
    got = {number: (runs, text) for number, runs, text in found}
    assert len(found) == 10
    assert got[1] == got[None] == ([(1, 9, 2)], "x a b y")
    assert got[2] == got[3] == got[4] == ([], "")
    assert got[5] == ([], "no no no no")
    assert got[6] == ([(0, 6, 1)], "la") and got[7] == ([], "la la la la la")
    assert got[8] == ([(400_000, 100_000, 2)], " ".join(str(i) for i in range(400_000)) + " é b")
    assert collapse_repeats(docs.limit(0)).count() == 0
    assert collapse_repeats(docs.select("text")).count() == 10
