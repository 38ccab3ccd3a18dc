"""Every stage of the corpus pipeline on small documents, odd ones included."""

import random
from collections import Counter

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key_a string"


def invented_text(rng, letters, n=80):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randrange(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Two invented languages; a null id, one id on two texts, repeated rows, null, empty and very long texts."""
    rng = random.Random(5)
    texts = [(invented_text(rng, "abcde"), "aa") if i % 2 else (invented_text(rng, "uvwxyz"), "uu") for i in range(40)]
    plain = [(i, text, lang, "s" if i % 4 else None, len(text), "x") for i, (text, lang) in enumerate(texts)]
    odd = [(None, invented_text(rng, "abcde"), "aa", "s", 1, None), (3, invented_text(rng, "uvwxyz"), None, "s", None, "x"),
           plain[7], plain[7], (50, plain[8][1], "uu", "t", 1, "x"), (51, None, "aa", "s", 0, "x"), (52, "", "aa", "s", 0, "x"),
           (53, invented_text(rng, "abcde", 40_000), "aa", "t", 1, "x")]
    return plain + odd


def texts_of(frame):
    return Counter(r.text for r in frame.collect())


def test_stages_keep_clean_documents(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    known = pipeline.keep_known_languages(spark, docs, "")
    assert texts_of(known) == Counter(r[1] for r in rows if r[1])
    assert texts_of(pipeline.remove_boilerplate(spark, docs, "")) == Counter(r[1] for r in rows)

    # One of each text; null and empty texts are copies of each other.
    single = pipeline.keep_one_of_near_duplicates(spark, docs, "")
    found = texts_of(single)
    assert found.pop(None, 0) + found.pop("", 0) == 1
    assert found == Counter({r[1] for r in rows if r[1]})
    assert known.columns == single.columns == docs.columns


def test_boilerplate_goes_from_short_pages_and_copies_stay(spark):
    rng = random.Random(6)
    footer = "all rights reserved by the owners of this page and of all others\nterms of use"
    pages = [(i, f"{invented_text(rng, 'abcde', 3)}\n{footer}", "aa", f"s{i % 12}", 1, "x") for i in range(96)]
    copy = "\n".join(invented_text(rng, "uvwxyz", 9) for _ in range(5))
    copies = [(100 + i, copy, "uu", f"s{i}", 1, "x") for i in range(12)]
    found = texts_of(pipeline.remove_boilerplate(spark, spark.createDataFrame(pages + copies, SCHEMA), ""))
    assert found == Counter([r[1].split("\n")[0] for r in pages] + [copy] * 12)


def test_mixture_counts_repeated_rows_once_each(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = pipeline.mix_to_weights(spark, docs, "")
    sizes = {source: sum(len((r[1] or "").split()) for r in rows if r[3] == source) for source in (None, "s", "t")}
    taken = Counter()
    for row in mixed.collect():
        taken[row.source] += len(row.text.split())
    # Weights: s 1, t 2, null 3; the null source stops at three times its size.
    rest = sum(sizes.values()) - 3 * sizes[None]
    assert taken[None] == 3 * sizes[None]
    assert abs(taken["s"] - min(rest / 3, 3 * sizes["s"])) <= 80
    assert mixed.columns == docs.columns


def test_run_and_empty_table(spark, rows, tmp_path):
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    encoded = pipeline.run(spark, str(tmp_path))
    assert encoded.where("size(pieces) = 0").count() == 0 < encoded.count()
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs.limit(0), "").count() == 0
