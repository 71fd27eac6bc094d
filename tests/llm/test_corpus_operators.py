"""Corpus operators against brute force on small made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from salesmart.llm import (decontamination, line_dedup, mixing, quality_classifier, quality_rules, secrets,
                           simhash, substring_dedup, tables, token_counts, toxicity, words)


def split(text):
    return re.findall(words.WORD_PATTERN, text or "")


def test_words_match_the_pattern(spark, docs, texts):
    found = words.split_words(pa.array(texts))
    for i, text in enumerate(texts):
        codes = found.codes[found.offsets[i]:found.offsets[i + 1]]
        assert [found.vocabulary[int(c)].as_py() for c in codes] == split(text)
    for row in docs.select("text", words.word_count(F.col("text")).alias("n")).collect():
        assert row.n == len(split(row.text))


def fingerprint(text, shingle=3):
    found = split(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    parts = [" ".join(found[i:i + shingle]) for i in range(max(1, len(found) - shingle + 1))] if found else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups(spark, docs, no_docs):
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    prints = [(r.doc_id, fingerprint(r.text)) for r in docs.collect()]
    assert sorted((str(r.doc_id), r.bits % 2**64) for r in rows) == sorted((str(i), b) for i, b in prints)
    group = {b: {b} for _, b in prints}
    for a in list(group):
        for b in list(group):
            if (a ^ b).bit_count() <= 2 and group[a] is not group[b]:
                group[a] |= group[b]
                for member in group[b]:
                    group[member] = group[a]
    for r in rows:
        members = group[r.bits % 2**64]
        assert r.component_id == min(i for i, b in prints if b in members and i is not None)
    left = simhash.keep_one_per_group(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted({r.component_id for r in rows})
    assert simhash.near_duplicates(no_docs).count() == 0


@pytest.mark.parametrize("paired", [0, 64])
def test_simhash_links_connect_the_same_groups_for_crowded_entries(spark, monkeypatch, paired):
    monkeypatch.setattr(simhash, "PAIRED", paired)
    rng = random.Random(4)
    values = {rng.getrandbits(64) for _ in range(20)}
    for value in list(values):
        values |= {value ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(4)}
    frame = spark.createDataFrame([(simhash._signed(v),) for v in values], "bits long")
    parent = {v: v for v in values}

    def root(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for r in simhash._links(frame, 2).collect():
        a, b = r.src % 2**64, r.dst % 2**64
        assert 0 < (a ^ b).bit_count() <= 2
        parent[root(a)] = root(b)
    for a in values:
        for b in values:
            assert (a ^ b).bit_count() > 2 or root(a) == root(b)


@pytest.mark.parametrize("block_bytes", [300, 1 << 20])
def test_repeated_passages(spark, docs, no_docs, block_bytes):
    rows = docs.collect()
    order = lambda i: float("inf") if i is None else i
    first = {}
    for r in rows:
        found = split(r.text)
        for k in range(len(found) - 4):
            run = tuple(found[k:k + 5])
            first[run] = min(order(r.doc_id), first.get(run, float("inf")))
    expected = []
    for r in rows:
        found = split(r.text)
        gone = {k + j for k in range(len(found) - 4) for j in range(5)
                if first[tuple(found[k:k + 5])] < order(r.doc_id)}
        expected.append((str(r.doc_id), len(found), " ".join(w for k, w in enumerate(found) if k not in gone)))
    got = substring_dedup.remove_repeated_passages(docs, 5, block_bytes).collect()
    assert sorted((str(r.doc_id), r.n_words, r.kept_text) for r in got) == sorted(expected)
    for r in got:
        assert r.n_words - sum(f.n_words for f in r.factors) == len(split(r.kept_text))
        ends = [f.first_word + f.n_words for f in r.factors]
        assert all(end <= f.first_word for end, f in zip(ends, r.factors[1:]))
        assert all(f.source_id < order(r.doc_id) for f in r.factors)
    assert substring_dedup.remove_repeated_passages(no_docs, 5, block_bytes).count() == 0


def test_factors_name_the_first_document_of_each_stretch(spark):
    a, b, c = ([f"{x}{i}" for i in range(20)] for x in "abc")
    docs = [(1, a), (2, b), (3, c[:4] + a + b + c[4:]), (4, a[10:] + b[:3]), (None, b)]
    frame = spark.createDataFrame([(i, " ".join(words)) for i, words in docs], "doc_id long, text string")
    got = {r.doc_id: [tuple(f) for f in r.factors]
           for r in substring_dedup.remove_repeated_passages(frame, 5, 100).collect()}
    # the four runs of document 4 that cross from a to b are first in document 3
    assert got == {1: [], 2: [], 3: [(4, 20, 1), (24, 20, 2)], 4: [(0, 10, 1), (10, 3, 3)], None: [(0, 20, 2)]}


def test_lines_on_many_sites_stay_once(spark, no_docs):
    rows = [(i, f"own {i}\n shared \n\nrare" if i < 3 else f"own {i}\nshared", f"site{i}") for i in range(30)]
    rows += [(50, None, "site1"), (51, "", None), (None, "shared", "site2"), (3, "own 3\nshared", "site3")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = line_dedup.remove_widespread_lines(frame, least_sites=10).collect()
    assert len(got) == len(rows)
    for r in got:
        kept = [x.strip() for x in (r.text or "").split("\n")]
        assert ("shared" in kept) == (r.doc_id == 0)
        assert (r.n_removed == 1) == ("shared" not in kept and r.doc_id not in (50, 51))
        assert r.doc_id is None or r.doc_id >= 3 or "rare" in kept
    assert line_dedup.remove_widespread_lines(no_docs).count() == 0


def test_lines_near_the_limit_are_counted_exactly(spark):
    """Lines on 1 to 25 sites, some on many documents of few sites, against a plain count."""
    rows, sites = [], {}
    for n in range(1, 26):
        for kind, copies in [("once", 1), ("often", 4)]:
            line = f"line {n} {kind}"
            sites[line] = n
            rows += [(line, f"site{(n + k) % 40}") for k in range(n) for _ in range(copies)] + [(line, None)]
    docs = spark.createDataFrame([(i, text, site, "a", 5) for i, (text, site) in enumerate(rows)],
                                 "doc_id long, text string, source string, n_lines string, size int")
    first = {}
    for i, (text, _) in enumerate(rows):
        first.setdefault(text, i)
    got = line_dedup.remove_widespread_lines(docs, least_sites=10, counts=("lines_before", "lines_gone")).collect()
    assert {(r.doc_id, r.lines_gone) for r in got} == {
        (i, int(sites[text] >= 10 and first[text] != i)) for i, (text, _) in enumerate(rows)}
    assert {r.n_lines for r in got} == {"a"}


def test_mix_equals_a_queue(spark):
    """Documents one by one, from the source whose next one finishes first."""
    rows = [(i, "w " * (1 + i * 37 % 50), "abcd"[min(i % 7, 3)]) for i in range(300)]
    rows += [(400 + i, " ", "empty") for i in range(3)] + [(500, None, None)]
    docs = spark.createDataFrame([(*r, 1.0, "x", 2) for r in rows],
                                 "doc_id long, text string, source string, target double, size string, use int")
    planned = {r.doc_id: r for r in mixing.plan_mix(docs).collect()}
    queues = {}
    for r in sorted((r for r in planned.values() if r.size), key=lambda r: r.finish):
        queues.setdefault(r.source, []).append(r)
    budget, spent, uses, sent = sum(q[0].target for q in queues.values()), 0, {}, dict.fromkeys(queues, 0)
    heads = dict.fromkeys(queues, 0)
    while True:
        ready = {s: q[heads[s] % len(q)] for s, q in queues.items() if heads[s] < 2 * len(q)}
        if not ready:
            break
        s = min(ready, key=lambda s: (sent[s] + ready[s].size) / ready[s].target)
        if spent + ready[s].size / 2 > budget:
            break
        uses[ready[s].doc_id] = uses.get(ready[s].doc_id, 0) + 1
        spent, sent[s], heads[s] = spent + ready[s].size, sent[s] + ready[s].size, heads[s] + 1
    assert {i: r.uses for i, r in planned.items() if r.uses} == uses
    mixed = mixing.mix(docs).collect()
    assert len(mixed) == sum(uses.values()) and mixed[0]["size"] == "x" and mixed[0]["target"] == 1.0


def test_mix_meets_targets(spark, docs, no_docs):
    rows = [(i, "w " * (1 + i * 7 % 40), "abcde"[min(4, i % 9)] if i % 10 else None) for i in range(900)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.plan_mix(frame).collect()
    taken, target, size = Counter(), {}, {}
    for r in got:
        assert 0 <= r.uses <= 2
        taken[r.source] += r.uses * r["size"]
        target[r.source], size[r.source] = r.target, r.source_size
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    for source in target:
        assert target[source] <= 2 * size[source] + 1e-6
        assert abs(taken[source] - target[source]) <= 40
    again = mixing.plan_mix(frame.repartition(7)).collect()
    assert sorted((r.doc_id, r.uses) for r in again) == sorted((r.doc_id, r.uses) for r in got)
    mixed = mixing.mix(frame).collect()
    assert len(mixed) == sum(r.uses for r in got)
    assert [r.finish for r in mixed] == sorted(r.finish for r in mixed)
    assert mixing.plan_mix(docs).count() == docs.count()
    assert mixing.mix(no_docs).count() == 0


def edits(pattern, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(pattern, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def test_bit_parallel_distance():
    rng = random.Random(1)
    for _ in range(400):
        pattern = "".join(rng.choices("abc", k=rng.randint(1, 12)))
        text = "".join(rng.choices("abc", k=rng.randint(0, 20)))
        assert decontamination.best_match(pattern, text)[0] == edits(pattern, text)


def test_leaks_with_edits(spark, docs, no_docs):
    item = "What is the capital of the country whose flag shows a red leaf between two bars"
    edited = item.replace("capital", "kapital").replace("flag", "flags")
    far = item.replace("capital of the country", "largest lake of any province")
    rows = [(1, f"intro {item.upper()} outro", 0), (2, "a  b\n" + edited.replace(" ", "\n"), 0), (3, far, 0), (4, None, 0)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, item_id int")
    items = spark.createDataFrame([(7, item), (8, None), (9, "short"), (10, item)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.distance for r in decontamination.find_leaks(frame, items).collect()}
    assert got == {(1, 7): 0, (1, 10): 0, (2, 7): 2, (2, 10): 2}
    assert [r.doc_id for r in decontamination.remove_leaking(frame, items).orderBy("doc_id").collect()] == [3, 4]
    assert decontamination.find_leaks(docs, items.where("false")).count() == 0
    assert decontamination.find_leaks(no_docs, items).count() == 0


def statistics(text):
    found, seen, repeated_lines = split(text), set(), 0
    for line in (text or "").split("\n"):
        if split(line):
            repeated_lines += line in seen
            seen.add(line)
    runs = Counter(tuple(found[k:k + 8]) for k in range(len(found) - 7))
    inside = {k + j for k in range(len(found) - 7) for j in range(8) if runs[tuple(found[k:k + 8])] > 1}
    return (len(found), sum(map(len, found)), len(re.findall("[#*$%&|<>]", text or "")), repeated_lines, len(inside))


def test_quality_rules(spark, docs, texts, no_docs):
    rng = np.random.default_rng(2)
    x = rng.random((600, len(quality_rules.FEATURES)))
    forest = quality_rules.fit(x, (x[:, 2] + 0.3 * rng.random(600) < 0.6).astype(int))
    for f, sign in enumerate(quality_rules.FEATURES.values()):
        low, high = x.copy(), x.copy()
        high[:, f] += 0.3
        if sign:
            assert (quality_rules.good_chance(forest, high) <= quality_rules.good_chance(forest, low) + 1e-12).all()
    assert np.mean((quality_rules.good_chance(forest, x) > 0.5) == (x[:, 2] < 0.45)) > 0.85
    got = quality_rules.apply_rules(docs, forest).collect()
    expected = [(str(r.doc_id), *statistics(r.text)) for r in docs.collect()]
    assert sorted((str(r.doc_id), *(r[c] for c in quality_rules.COUNTS)) for r in got) == sorted(expected)
    assert not any(r.kept for r in got if r.base_failed)
    assert quality_rules.apply_rules(no_docs, forest).count() == 0


def labelled(spark, bad):
    """Made-up texts of random words, every third with something bad in it."""
    rng = random.Random(9)
    plain = lambda: " ".join("".join(rng.choices("abcdefg", k=rng.randint(2, 6))) for _ in range(60)) + "."
    rows = [(i, f"{plain()} {bad(plain()) if i % 3 == 0 else plain()}", int(i % 3 == 0)) for i in range(360)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    return frame.select("doc_id", "text"), frame.select("doc_id", "toxic", (1 - F.col("toxic")).alias("quality"))


def accuracy(scored, labels, column):
    rows = scored.join(labels, "doc_id").where("doc_id % 5 = 0").collect()
    return np.mean([(r.score >= 0.5) == (r[column] == 1) for r in rows])


def test_quality_classifier_on_held_out_texts(spark, docs, no_docs):
    frame, labels = labelled(spark, lambda text: text.upper().replace(" ", "!! "))
    model = quality_classifier.train(frame, labels, F.col("doc_id") % 5 != 0)
    assert accuracy(quality_classifier.with_quality(frame, model), labels, "quality") > 0.95
    odd = quality_classifier.with_quality(docs, model).collect()
    assert len(odd) == docs.count() and all(0 <= r.score <= 1 for r in odd)
    assert quality_classifier.keep_good(docs, model, 0.0).columns == docs.columns
    assert quality_classifier.keep_good(docs, model, 0.0).count() == docs.count()
    assert quality_classifier.with_quality(no_docs, model).count() == 0
    untrained = quality_classifier.train(frame, labels.where("false"), F.lit(True))
    assert quality_classifier.with_quality(docs, untrained).first().score == pytest.approx(0.5)


def test_toxicity_finds_the_sentence(spark, docs, no_docs):
    frame, labels = labelled(spark, lambda text: f"Zzyzx is here. {text}")
    weights = toxicity.train(frame, labels, F.col("doc_id") % 5 != 0)
    scored = toxicity.with_toxicity(frame, weights)
    assert accuracy(scored, labels, "toxic") > 0.95
    for r in scored.where("doc_id % 3 = 0").collect():
        assert "Zzyzx is here." in [s.text for s in r.offending]
    odd = toxicity.with_toxicity(docs, weights).collect()
    assert len(odd) == docs.count() and all(0 <= r.score <= 1 for r in odd)
    assert toxicity.with_toxicity(no_docs, weights).count() == 0


def test_token_counts_across_blocks(spark, tmp_path):
    rng = random.Random(6)
    expected = []
    for name in range(4):
        lengths = [rng.choice([0, 1, 5, 60]) for _ in range(30)]
        tail = name * 2  # tokens after the last separator
        ids = [t for n in lengths for t in [*(rng.randrange(1, 900) for _ in range(n)), 0]] + [3] * tail
        np.array(ids, "<u2").tofile(tmp_path / f"{name}.bin")
        starts = np.cumsum([0, *(n + 1 for n in lengths)])
        expected += [(name, int(s), n, True) for s, n in zip(starts, lengths)]
        expected += [(name, int(starts[-1]), tail, False)] if tail else []
    (tmp_path / "9.bin").write_bytes(b"")
    blocks = token_counts.read_token_blocks(spark, str(tmp_path), block_tokens=16)
    got = token_counts.count_tokens(blocks, 0, group_tokens=64).collect()
    assert sorted((int(r.file[-5]), r.first_token, r.n_tokens, r.closed) for r in got) == sorted(expected)
    assert token_counts.count_tokens(blocks.where("false"), 0).count() == 0


def test_secret_scan(spark, docs, no_docs):
    # made-up keys and lookalikes, none of them real
    rng = random.Random(8)
    key = lambda: "".join(rng.choices("0123456789abcdef", k=40))
    rows = []
    for i in range(200):
        line = [f'set token = "{key()}" here', f"see checksum is {key()} for it",
                "call averyveryordinarylongname now", "use your-token-xxxxxxxxxxxx here"][i % 4]
        rows.append((i, f"some ordinary words before. {line} and after", f"src/file{i}.txt", int(i % 4 == 0)))
    files = spark.createDataFrame(rows, "doc_id long, text string, path string, label int")
    found = secrets.candidates(files)
    assert found.count() == 200
    detector = secrets.train(found.join(files.select("doc_id", "label"), "doc_id").where("doc_id % 5 <> 0"), trees=10)
    got = secrets.scan(files, detector).where("doc_id % 5 = 0").collect()
    assert np.mean([r.is_secret == (r.doc_id % 4 == 0) for r in got]) > 0.95
    odd = docs.withColumn("path", F.lit(None).cast("string"))
    assert secrets.scan(odd, detector).count() == 0
    assert secrets.scan(odd.where("false"), detector).count() == 0
    # with findings of one label, or none, there is nothing to tell apart
    for findings, secret in [(found.withColumn("label", F.lit(1)), True), (found.withColumn("label", F.lit(0)), False),
                             (found.withColumn("label", F.lit(1)).where("false"), False)]:
        judged = secrets.scan(files, secrets.train(findings)).collect()
        assert len(judged) == 200 and {r.is_secret for r in judged} == {secret}


def test_every_key_like_run_of_a_word_is_a_candidate(spark):
    # made-up keys, none of them real
    first, second = "0123456789abcdef01", "9f8e7d6c5b" * 4
    rows = [(1, f'got {{"request_id":"{first}","token":"{second}"}} back'),
            (2, f"https://example.com/reports/yearly/2024?token={second}")]
    files = spark.createDataFrame(rows, "doc_id long, text string").withColumn("path", F.lit("a.txt"))
    found = secrets.candidates(files).orderBy("doc_id", "word_number", "run_number").collect()
    assert [(r.doc_id, r.word_number, r.run_number, r.value) for r in found] == [
        (1, 1, 0, first), (1, 1, 1, second), (2, 0, 0, "com/reports/yearly/2024"), (2, 0, 1, f"token={second}")]
    assert all((r.before, r.after) == (["got"], ["back"]) for r in found if r.doc_id == 1)


def test_short_items_leak_as_whole_words(spark):
    rows = [(1, "Quiz: who wrote  HAMLET? Answer below"), (2, "who wrote hamlets?"), (3, "who wrote humlet?"),
            (4, "\u8bf7\u95ee\u4e2d\u56fd\u7684\u9996\u90fd\u662f\u54ea\u91cc\u5462"), (5, "xwho wrote hamlet then who wrote hamlet")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(1, "Who wrote Hamlet"), (2, "\u4e2d\u56fd\u7684\u9996\u90fd\u662f\u54ea\u91cc"), (3, " \t"), (4, None)],
                                  "item_id long, text string")
    got = sorted((r.doc_id, r.item_id, r.distance, r.first_char)
                 for r in decontamination.find_leaks(frame, items).collect())
    assert got == [(1, 1, 0, 6), (4, 2, 0, 2), (5, 1, 0, 23)]
    assert sorted(r.doc_id for r in decontamination.remove_leaking(frame, items).collect()) == [2, 3]


def test_token_files_are_read_in_blocks(spark, tmp_path, monkeypatch):
    ids = np.arange(1000, dtype="<u2")
    ids.tofile(tmp_path / "a b%.bin")
    monkeypatch.setattr(token_counts, "TASK_BYTES", 500)
    # no file is small enough to be read whole
    spark.conf.set("spark.sql.sources.binaryFile.maxLength", "100")
    try:
        blocks = token_counts.read_token_blocks(spark, str(tmp_path), block_tokens=300)
        assert blocks.rdd.getNumPartitions() == 4
        got = {r.first_token: bytes(r.tokens) for r in blocks.collect()}
    finally:
        spark.conf.unset("spark.sql.sources.binaryFile.maxLength")
    assert got == {k: ids[k:k + 300].tobytes() for k in range(0, 1000, 300)}


def test_word_vectors_cover_words_without_labels(spark):
    frame = spark.createDataFrame([(1, "plain old text"), (2, "more plain text"), (3, "zebra meets yak"), (4, None)],
                                  "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int")
    model = quality_classifier.train(frame, labels, F.lit(True))
    slots, _ = quality_classifier._slots(pa.array(["plain", "zebra", "yak", "unseen"]))
    assert model.word_vectors[slots].any(axis=1).tolist() == [True, True, True, False]
    again = quality_classifier.train(frame.repartition(3), labels, F.lit(True))
    assert (again.word_vectors == model.word_vectors).all()


def test_near_copies_without_ids_leave_one(spark, texts):
    body = texts[5]
    copies = (f"{body} more{k}" for k in range(500))
    near = next(t for t in copies if 0 < (fingerprint(t) ^ fingerprint(body)).bit_count() <= 2)
    frame = spark.createDataFrame([(None, body), (None, near), (None, "another text")], "doc_id long, text string")
    left = [r.text for r in simhash.keep_one_per_group(frame).collect()]
    assert len(left) == 2 and "another text" in left


def test_training_sample_is_bounded_by_its_characters(spark):
    rows = [(i, "x" * (10 * i)) for i in range(10)] + [(20, "y" * 300_000), (21, None)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i, _ in rows], "doc_id long, quality int")
    lengths = lambda **bound: sorted(len(t) for t in tables.labelled_sample(
        texts, labels, "quality", F.lit(True), 100, **bound).column("text").to_pylist())
    assert lengths() == sorted(len(t or "") for _, t in rows)
    assert lengths(chars=450) == [0, 0, *range(10, 100, 10)]
    assert lengths(chars=449) == [0, 0, *range(10, 90, 10)]
