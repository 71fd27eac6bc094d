"""Remove boilerplate lines, those that many sites share.

Each distinct line gets a HyperLogLog sketch of the sites it appears on; the
sketches merge as part of one aggregation, so a line on every page of a huge site
costs one small row per task.  Lines whose estimate is near the threshold are
counted exactly.  A line that reaches the threshold stays in the document with
the smallest id that holds it and goes from all others, so the corpus keeps one
copy of everything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.tables import stored

# A line on at least this many distinct sites is boilerplate.
LEAST_SITES = 10
SKETCH_ERROR = 0.1
# Estimates within this factor of the threshold are replaced by exact counts.
# It is far beyond any error the sketch has in practice.
NEAR = 2.0


def _line_hash(line):
    return F.xxhash64(F.trim(line))


def _lines(docs: DataFrame, site: str) -> DataFrame:
    """Every non-blank line: its hash, site, document id and a key of its row."""
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(site).alias("site"),
                        F.xxhash64("doc_id", "text").alias("row_key"),
                        F.explode(F.split("text", "\n")).alias("line"))
                .where(F.trim("line") != "")
                .select("doc_id", "site", "row_key", _line_hash("line").alias("line_hash")))


def widespread_lines(docs: DataFrame, site: str = "source", least_sites: int = LEAST_SITES) -> DataFrame:
    """Hashes of the lines found on at least ``least_sites`` sites.

    Returns ``line_hash`` and ``first_id``, the smallest id that holds the line.
    A null site counts for nothing.
    """
    lines = _lines(docs, site)
    spread = stored(lines.groupBy("line_hash").agg(
        F.approx_count_distinct("site", SKETCH_ERROR).alias("sites"), F.count("*").alias("seen"),
        F.min("doc_id").alias("first_id")).where(F.col("seen") >= least_sites)
        .where(F.col("sites") >= least_sites / NEAR), "line-spread")
    clear = spread.where(F.col("sites") >= least_sites * NEAR).select("line_hash", "first_id")
    near = spread.where(F.col("sites") < least_sites * NEAR).select("line_hash", "first_id")
    # a line is reduced to its distinct sites, which are few, before anything is joined
    exact = (lines.select("line_hash", "site").distinct().join(near, "line_hash")
                  .groupBy("line_hash", "first_id").agg(F.count("site").alias("sites"))
                  .where(F.col("sites") >= least_sites).select("line_hash", "first_id"))
    return clear.unionByName(exact)


def remove_widespread_lines(docs: DataFrame, site: str = "source",
                            least_sites: int = LEAST_SITES,
                            counts: tuple[str, str] = ("n_lines", "n_removed")) -> DataFrame:
    """``docs`` without boilerplate lines, plus how many lines there were and went.

    Needs ``doc_id``, ``text`` and the site column; all columns are kept, and
    two columns count the non-blank lines before and the removed ones.  ``counts``
    names them; columns of ``docs`` with these names are replaced.  Lines are compared
    without surrounding spaces.  A document may end up with an empty text; a null
    text stays null.  Rows without an id lose a widespread line if any document
    with an id holds it.  Repeated rows are treated alike.
    """
    wide = stored(widespread_lines(docs, site, least_sites), "widespread-lines")
    later = F.col("first_id").isNotNull() & (F.col("doc_id").isNull() | (F.col("doc_id") > F.col("first_id")))
    removed = (_lines(docs, site).join(wide, "line_hash").where(later)
                                 .groupBy("row_key").agg(F.collect_set("line_hash").alias("__removed"))
                                 .withColumnRenamed("row_key", "__row_key"))
    all_lines = F.split("text", "\n")
    goes = lambda line: F.array_contains("__removed", _line_hash(line))
    worded = F.filter(all_lines, lambda line: F.trim(line) != "")
    changed = F.col("__removed").isNotNull()
    return (docs.withColumn("__row_key", F.xxhash64("doc_id", "text"))
                .join(removed, "__row_key", "left")
                .withColumns({
                    counts[0]: F.coalesce(F.array_size(worded), F.lit(0)).cast("long"),
                    counts[1]: F.when(changed, F.array_size(F.filter(worded, goes))).otherwise(0).cast("long"),
                    "text": F.when(changed, F.array_join(F.filter(all_lines, lambda line: ~goes(line)), "\n"))
                             .otherwise(F.col("text"))})
                .drop("__row_key", "__removed"))
