"""The manifest against a plain tree built in memory, over made-up records."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from hearth.llm import manifest as m


def digest(text):
    return sha256(text.encode()).hexdigest()


def plain_tree(leaves):
    """The root, and for each leaf its steps (digests before and after) up to the root."""
    steps, places, level = [[] for _ in leaves], list(range(len(leaves))), list(leaves)
    while len(level) > 1:
        for found, place in zip(steps, places):
            first = place // 8 * 8
            found.append(("".join(level[first:place]), "".join(level[place + 1:first + 8])))
        level = [digest("".join(level[i:i + 8])) for i in range(0, len(level), 8)]
        places = [place // 8 for place in places]
    return level[0], steps


def plain_manifest(rows):
    """``id -> (subroot, root, steps)`` for rows of group, id and digest."""
    groups = {}
    for group, number, leaf in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0, r[2])):
        groups.setdefault(group, []).append((number, leaf))
    trees = [plain_tree([leaf for _, leaf in found]) for found in groups.values()]
    root, above = plain_tree([subroot for subroot, _ in trees])
    return {number: (subroot, root, own + top) for found, (subroot, steps), top in zip(groups.values(), trees, above)
            for (number, _), own in zip(found, steps)}


def test_record_digest(spark):
    row = spark.range(1).select(m.record_digest(F.lit(-7), F.lit("é:"), F.lit(None), F.lit("")).alias("d")).first()
    assert row.d == digest("2:-73:é:-0:")


@pytest.mark.parametrize("run_levels", [1, 4])
def test_proofs_equal_plain_tree(spark, run_levels):
    sizes = {None: 1, "de": 8, "en": 530, "Ä": 9, "": 65, **{f"x{i}": 2 for i in range(9)}}
    names = [group for group, size in sizes.items() for _ in range(size)]
    rows = [(group, number * 3, digest(str(number))) for number, group in enumerate(names)]
    # Columns named like the operator's own ones do no harm.
    records = spark.createDataFrame([(*r, 1, "x", None) for r in rows], "lang string, id long, leaf string, place int, digest string, tree int")
    built = m.build_manifest(records.repartition(5), "leaf", "lang", "id", run_levels)  # short runs give trees of several tiers
    want = plain_manifest(rows)
    found = m.prove(built).select("record.id", "subroot", "root", "proof", m.folded_root("digest").alias("folded"),
                       m.folded_root(F.lit("f" * 64)).alias("forged")).collect()
    assert {r.id: (r.subroot, r.root, [tuple(step) for step in r.proof]) for r in found} == want
    assert len(found) == len(rows) and all(r.folded == r.root != r.forged for r in found)

    some = m.prove(built, F.col("record.id") % 11 == 0).collect()  # chosen leaves need leaves fetched too
    assert {r.record.id: (r.subroot, r.root, [tuple(step) for step in r.proof]) for r in some} == {i: p for i, p in want.items() if i % 11 == 0}


def test_few_odd_records(spark):
    schema = "lang string, id long, leaf string"
    assert m.prove(m.build_manifest(spark.createDataFrame([], schema), "leaf", "lang", "id")).count() == 0
    lone = m.prove(m.build_manifest(spark.createDataFrame([(None, None, None)], schema), "leaf", "lang", "id")).collect()
    assert [(r.subroot, r.root, r.proof) for r in lone] == [(digest("-"), digest("-"), [])]
    twice = m.prove(m.build_manifest(spark.createDataFrame([("a", None, digest("1"))] * 2, schema), "leaf", "lang", "id"))
    assert twice.where(m.folded_root("digest") == F.col("root")).count() == 2
