"""Line dedup across sites: lines that many sites share are boilerplate.

Each distinct line gets a HyperLogLog sketch of the sites it stands on; sketches of one line merge
wherever they meet, so a line on a third of all pages costs no more than others.  Only lines whose
estimate lies near the threshold are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.common import row_key

SKETCH_BITS = 8
#: Three standard errors of a sketch with 2**8 registers (1.04 / 16 each), rounded up.
SKETCH_MARGIN = 0.2
#: Documents that hold one line are looked up in so many parts, each with its own copy of the shared lines.
PARTS = 16
#: Characters of each line that tell texts apart.
START = 8


def _line_id(line: Column) -> Column:
    """Two hashes that stand for a line without the white space around it."""
    bare = F.trim(line, F.lit(" \t\r"))
    return F.struct(F.xxhash64(bare).alias("a"), F.hash(bare).alias("b"))


def _context(text: Column) -> list[Column]:
    """The smallest and greatest hash of a text's lines, which stand for the text.

    Copies with a few words changed mostly agree on them, different texts with some lines in common do
    not.  Only the starts of lines are hashed, so that changes further on do not matter.
    """
    bare = F.filter(F.transform(F.split(text, "\n"), lambda x: F.trim(x, F.lit(" \t\r"))), lambda x: x != "")
    starts = F.transform(bare, lambda x: F.xxhash64(F.substring(x, 1, START)))
    return [F.array_min(starts).alias("low"), F.array_max(starts).alias("high")]


def widespread_lines(documents: DataFrame, min_sites: int, text_col: str = "text", site_col: str = "source", min_contexts: int = 1) -> DataFrame:
    """``line`` ids of the lines found on at least ``min_sites`` sites (a null site is one).

    Above 1, ``min_contexts`` asks for so many different texts around them, too.
    """
    site = F.coalesce(F.xxhash64(F.col(site_col)), F.lit(0))
    context = _context(F.col(text_col)) if min_contexts > 1 else []
    least = {"site": min_sites} | ({"low": min_contexts, "high": min_contexts} if context else {})
    lines = (documents.select(site.alias("site"), *context, F.explode(F.split(text_col, "\n")).alias("text"))
             .where(F.trim("text", F.lit(" \t\r")) != "").select(*least, _line_id(F.col("text")).alias("line")))

    def enough(factor: float) -> Column:
        reached = {c: F.col(c) >= n * factor for c, n in least.items()}
        return reached["site"] & (reached["low"] | reached["high"]) if context else reached["site"]

    sketches = [F.hll_sketch_estimate(F.hll_sketch_agg(c, F.lit(SKETCH_BITS))).alias(c) for c in least]
    spread = lines.groupBy("line").agg(*sketches).where(enough(1 - SKETCH_MARGIN))
    is_clear = enough(1 + SKETCH_MARGIN)
    # Distinct before the join: a line then brings one row for each site and context, however many documents it is on.
    exact = (lines.distinct().join(spread.where(~is_clear).select("line"), "line", "left_semi")
             .groupBy("line").agg(*[F.count_distinct(c).alias(c) for c in least]).where(enough(1)))
    return spread.where(is_clear).select("line").unionByName(exact.select("line"))


def remove_shared_lines(documents: DataFrame, min_sites: int = 10, max_share: float = 1.0, id_col: str = "doc_id",
                        text_col: str = "text", site_col: str = "source", min_contexts: int = 1) -> DataFrame:
    """All columns of ``documents`` with widespread lines taken out of the text.

    Adds ``n_lines`` and ``n_removed`` (replacing columns of that name).  Lines are compared without the
    white space at their ends; blank lines never count as shared and stay.  A text of which widespread
    lines make up more than ``max_share`` of the characters is a copy rather than a page with
    boilerplate, and is left whole.  With ``min_contexts`` above 1, lines that fewer different texts hold
    belong to copies and stay.  Null texts stay null with 0 lines; rows are never dropped.
    """
    key_a, key_b = row_key(id_col, text_col)
    every = F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))
    shared = widespread_lines(documents, min_sites, text_col, site_col, min_contexts).select("line", every.alias("part"))
    lines = (documents.where(F.col(text_col).isNotNull())
             .select(key_a, key_b, F.explode(F.array_distinct(F.transform(F.split(text_col, "\n"), _line_id))).alias("line"))
             .withColumn("part", F.pmod("__key_a", F.lit(PARTS)).cast("int")))
    found = lines.join(shared, ["line", "part"]).groupBy("__key_a", "__key_b").agg(F.collect_set("line").alias("__shared"))

    parts = F.split(F.col(text_col), "\n")
    kept = F.filter(parts, lambda x: ~F.array_contains("__shared", _line_id(x)))
    share = 1 - F.try_divide(F.length(F.array_join("__kept", "")), F.length(F.array_join(parts, "")))
    columns = [c for c in documents.columns if c not in ("n_lines", "n_removed")]
    return (documents.select(*columns, key_a, key_b).join(found, ["__key_a", "__key_b"], "left")
            .withColumn("__kept", F.when(F.col("__shared").isNotNull(), kept))
            .withColumn("__kept", F.when(share <= max_share, F.col("__kept")))
            .select(*[F.coalesce(F.array_join("__kept", "\n"), F.col(c)).alias(c) if c == text_col else F.col(c) for c in columns],
                    F.coalesce(F.array_size(parts), F.lit(0)).alias("n_lines"),
                    F.coalesce(F.array_size(parts) - F.array_size("__kept"), F.lit(0)).alias("n_removed")))


def documents_without_boilerplate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the lines that ten or more sources share."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text", "source")
    return remove_shared_lines(documents).select("doc_id", "n_lines", "n_removed", "text")
