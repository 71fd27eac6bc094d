"""Find leaked credentials in files, with false alarms removed by a random forest.

Every long run of key-like characters is a candidate.  A forest trained on
labelled findings judges it by its length, the changes between letters, digits
and cases in it, how much of it is made of ordinary words, the path of the file
and the words around it.  Everything runs as DataFrame expressions.

How far a string is made of ordinary words is the share of its letter triples
that occur in dictionary words.  There are 26**3 triples, so the dictionary is a
table of fixed size, whatever the number of words.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml import Model
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.tables import stored

KEY_LIKE = r"[A-Za-z0-9+/_=-]{16,}"
SPACES = r"[\x20\x09-\x0D]+"
NEIGHBOURS = 3
TRIPLES = 26 ** 3
# Words near findings, and in their paths, that the forest is told about.
TELLING_WORDS = 200
TRAINING_ROWS = 20_000
FEATURES = ["length", "type_changes", "case_changes", "digit_share", "distinct_share",
            "word_share", "near_secret", "near_harmless", "path_secret", "path_harmless"]


class Detector(NamedTuple):
    # without findings of both labels there is no forest, and every string is as likely as they say
    forest: Model | None
    share: float
    triples: list[int]
    near: dict[bool, list[str]]
    path: dict[bool, list[str]]


def candidates(files: DataFrame) -> DataFrame:
    """Key-like strings in ``text`` with up to three words on each side.

    Returns ``doc_id, path, word_number, run_number, value, before, after``; a word
    such as a URL or minified JSON may hold several runs, numbered from 0.  A null
    text has none.  Values are compared as written; repeated ones are reported each.
    """
    words = F.split("text", SPACES)
    place = lambda i: lambda run, number: F.struct(
        i.alias("word_number"), number.alias("run_number"), run.alias("value"),
        F.slice("words", F.greatest(i - NEIGHBOURS + 1, F.lit(1)), F.least(i, F.lit(NEIGHBOURS))).alias("before"),
        F.slice("words", i + 2, F.lit(NEIGHBOURS)).alias("after"))
    runs = lambda i: F.transform(F.regexp_extract_all(F.get("words", i), F.lit(KEY_LIKE), F.lit(0)), place(i))
    long_words = F.filter(F.transform("words", lambda w, i: F.when(
        (F.length(w) >= 16) & w.rlike(KEY_LIKE), i)), lambda i: i.isNotNull())
    return (files.select("doc_id", "path", words.alias("words"))
                 .select("doc_id", "path", F.explode(F.flatten(F.transform(long_words, runs))).alias("c"))
                 .select("doc_id", "path", "c.*"))


def _plain(words: Column) -> Column:
    """Lower-case words without punctuation around them."""
    return F.transform(words, lambda w: F.lower(F.regexp_replace(w, r"^\W+|\W+$", "")))


def _triples(text: Column) -> Column:
    """Number of each letter triple of a lower-case text; null where it is not three letters."""
    letters = F.transform(F.split(text, ""), lambda c: F.when(c.rlike("^[a-z]$"), F.ascii(c) - 97))
    return F.transform(letters, lambda c, i: (c * 26 + F.get(letters, i + 1)) * 26 + F.get(letters, i + 2))


def _constant(values: list, kind: str) -> Column:
    """A constant array, written as one literal."""
    return F.split(F.lit(" ".join(map(str, values))), " ").cast(f"array<{kind}>")


def _features(found: DataFrame, triples: list[int], near: dict[bool, list[str]],
              path: dict[bool, list[str]]) -> DataFrame:
    """Add the numbers in ``FEATURES`` to candidates."""
    value, size = F.col("value"), F.length("value").cast("double")
    common = set(triples)
    table = _constant([int(i in common) for i in range(TRIPLES)], "int")
    ordinary = F.aggregate("triples", F.lit(0), lambda total, n: total + F.coalesce(F.get(table, n), F.lit(0)))
    share = lambda pattern: F.regexp_count(value, F.lit(pattern)) / size
    hits = lambda words, known: F.size(F.array_intersect(words, _constant(known, "string"))).cast("double")
    return (found.withColumns({"triples": _triples(F.lower(value)), "around": _around(), "folders": _folders()})
                 .withColumns({
                     "length": size,
                     "type_changes": share("(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])"),
                     "case_changes": share("(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[a-z])"),
                     "digit_share": share("[0-9]"),
                     "distinct_share": F.size(F.array_distinct(F.split(value, ""))) / size,
                     "word_share": ordinary / size,
                     "near_secret": hits("around", near[True]), "near_harmless": hits("around", near[False]),
                     "path_secret": hits("folders", path[True]), "path_harmless": hits("folders", path[False])})
                 .drop("triples", "around", "folders"))


def _around() -> Column:
    return _plain(F.concat(F.coalesce("before", F.array()), F.coalesce("after", F.array())))


def _folders() -> Column:
    return F.split(F.lower(F.coalesce("path", F.lit(""))), "[^a-z]+")


def _telling(findings: DataFrame, words: Column) -> dict[bool, list[str]]:
    """The most frequent words that go with secrets (True) and with false alarms (False)."""
    seen = (findings.select("label", F.explode(F.array_distinct(words)).alias("word")).where("word <> ''")
                    .groupBy("word").agg(F.count("*").alias("n"), F.avg("label").alias("share")).where("n >= 5"))
    top = lambda kind: [r[0] for r in seen.where(kind).orderBy(F.desc("n"), "word").limit(TELLING_WORDS)
                                          .select("word").collect()]
    return {True: top("share >= 0.8"), False: top("share <= 0.2")}


def train(findings: DataFrame, rows: int = TRAINING_ROWS, trees: int = 30, depth: int = 6) -> Detector:
    """Fit the forest on at most ``rows`` labelled findings.

    ``findings`` has the columns of :func:`candidates` and ``label``, 1 for a
    secret and 0 for a false alarm.  The dictionary is made of the ordinary words
    around the findings.  If all findings have one label, every string gets that one;
    without findings nothing counts as a secret.
    """
    sample = stored(findings.select("path", "value", "before", "after", F.col("label").cast("double").alias("label"))
                            .dropna(subset=["value", "label"])
                            .orderBy(F.xxhash64("value", "path"), "value", "path").limit(rows), "findings")
    share = sample.agg(F.avg("label")).first()[0] or 0.0
    if share in (0.0, 1.0):
        return Detector(None, share, [], {}, {})
    near, path = _telling(sample, _around()), _telling(sample, _folders())
    words = sample.select(F.explode(_around()).alias("word")).where(F.col("word").rlike("^[a-z]{3,15}$"))
    triples = [r[0] for r in words.select(F.explode(_triples(F.col("word"))).alias("t")).dropna()
                                  .groupBy("t").count().where("count >= 3").select("t").collect()]
    rows_in = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        _features(sample, triples, near, path))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=5).fit(
        rows_in.select("features", "label"))
    return Detector(forest, share, triples, near, path)


def scan(files: DataFrame, detector: Detector, threshold: float = 0.5) -> DataFrame:
    """All candidates in ``files`` (``doc_id``, ``path``, ``text``) with a verdict.

    Returns ``doc_id, path, word_number, run_number, value, probability, is_secret``;
    files without candidates have no row.  A null path or neighbour tells nothing.
    """
    columns = ["doc_id", "path", "word_number", "run_number", "value"]
    if detector.forest is None:
        return candidates(files).select(*columns, F.lit(detector.share).alias("probability"),
                                        F.lit(detector.share >= threshold).alias("is_secret"))
    described = _features(candidates(files), detector.triples, detector.near, detector.path)
    judged = detector.forest.transform(
        VectorAssembler(inputCols=FEATURES, outputCol="features").transform(described))
    return (judged.withColumn("chance", vector_to_array("probability")[1])
                  .select(*columns, F.col("chance").alias("probability"),
                          (F.col("chance") >= threshold).alias("is_secret")))
