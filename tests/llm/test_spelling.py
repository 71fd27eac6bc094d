"""Spelling variants against a comparison of every pair of words."""

from __future__ import annotations

import random

from salesmart.llm.spelling import count_words, group_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected(counts: dict[str, int], times: int) -> set[tuple]:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= times * counts[w]}

    def root(word):
        while word in form:
            word = form[word]
        return word
    return {(w, form.get(w), root(w), n, len(near[w]), counts[form[w]] if w in form else None) for w, n in counts.items()}


def test_groups_equal_a_comparison_of_all_pairs(spark):
    pick = random.Random(4)
    words = {"".join(pick.choices("abé", k=pick.randint(3, 7))) for _ in range(400)} | {"aaaa", "aaaaa", "aaaaaa", "ÿ" * 9}
    counts = {w: pick.choice([1, 1, 2, 5, 10, 30, 200, 5000]) for w in sorted(words)}
    table = spark.createDataFrame([(w, n, 1) for w, n in counts.items()] + [(None, 9, 1)], "word string, n long, near int")
    assert {tuple(r) for r in group_variants(table, times=3).collect()} == expected(counts, 3)


def test_very_long_words(spark):
    table = spark.createDataFrame([("x" * 300_000, 50), ("x" * 299_999, 5), ("x" * 299_998, 1)], "word string, n long")
    found = {len(r["word"]): (r["n_near"], r["form"] and len(r["form"]), len(r["root"])) for r in group_variants(table).collect()}
    assert found == {300_000: (1, None, 300_000), 299_999: (2, 300_000, 300_000), 299_998: (1, 299_999, 300_000)}


def test_words_are_longest_runs_of_letters(spark, no_docs):
    texts = ["Ärger ärger ÄRGER", "letter1letter_Letter", "letters", None, "", "short", "letter-letter"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    found = {r["word"]: r["n"] for r in count_words(docs, shortest=5, least=1).collect()}
    # only A to Z are lower-cased
    assert found == {"Ärger": 2, "ärger": 1, "letter": 5, "letters": 1, "short": 1}
    assert group_variants(count_words(no_docs)).count() == 0
