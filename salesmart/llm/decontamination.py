"""Find benchmark items that leaked into documents, edits included.

An item may occur with a number of edits, its budget, a share of its length.
Cut into one piece more than the budget, at least one piece of any such
occurrence is untouched, so a document is searched for all pieces of all items
at once (Aho-Corasick), and each hit is verified by the edit distance of the
whole item to the text around it (Myers' bit-parallel algorithm).

In a short item a few edits make another sentence, and it may be part of longer
words, so it counts only where it stands unchanged between word boundaries.

Texts are compared in lower case (A-Z only), words joined by one space.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.words import filled, text_slices

# Edits allowed, as a share of the characters of an item.
EDIT_SHARE = 0.08
# Items with fewer characters than this are found only unchanged and as whole words.
SHORT_CHARS = 40
# Scripts written without spaces, where a word may end after any character: Thai, Lao,
# Tibetan, Burmese, Khmer, Japanese and Chinese.
UNSPACED = re.compile("[\u0e00-\u109f\u1780-\u17ff\u2e80-\u2fdf\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff"
                      "\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]")
# Characters of items searched for in one pass over the documents; what a task
# holds of the benchmark is bounded by it, further items take further passes.
PASS_CHARS = 4 << 20
FOUND = "doc_id long, text_hash long, item_id long, distance long, first_char long"


def plain(texts: pa.Array) -> list[str]:
    """Texts in lower case with single spaces between words."""
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(filled(texts))))
    return pc.binary_join(words, " ").to_pylist()


def pieces(text: str, count: int) -> list[tuple[int, str]]:
    """Cut a text into ``count`` pieces of nearly equal length, with their places."""
    cuts = [len(text) * i // count for i in range(count + 1)]
    return [(a, text[a:b]) for a, b in zip(cuts, cuts[1:])]


def best_match(pattern: str, text: str) -> tuple[int, int]:
    """Smallest edit distance of ``pattern`` to any part of ``text``, and where that part ends."""
    length = len(pattern)
    if not length:
        return 0, 0
    places: dict[str, int] = {}
    for i, char in enumerate(pattern):
        places[char] = places.get(char, 0) | 1 << i
    whole, last = (1 << length) - 1, 1 << (length - 1)
    up, down, distance = whole, 0, length
    best, end = length, 0
    for at, char in enumerate(text, 1):
        equal = places.get(char, 0)
        across = (((equal & up) + up) ^ up) | equal | down
        rise = (down | ~(across | up)) & whole
        fall = up & across
        distance += bool(rise & last) - bool(fall & last)
        rise, fall = rise << 1, fall << 1
        up = (fall | ~((equal | down) | rise)) & whole
        down = rise & (equal | down)
        if distance < best:
            best, end = distance, at
    return best, end


def _in_word(char: str) -> bool:
    """Whether a character belongs to a word that goes on to the next space or sign."""
    return (char.isalnum() or char == "_" or unicodedata.category(char)[0] == "M") and not UNSPACED.match(char)


def whole_words(text: str, start: int, end: int) -> bool:
    """Whether ``text[start:end]`` neither begins nor ends inside a word."""
    return not any(0 < cut < len(text) and _in_word(text[cut - 1]) and _in_word(text[cut]) for cut in (start, end))


class Searcher:
    """All pieces of a set of items, and the items to verify hits with."""

    def __init__(self, items: list[tuple[int, str]], edit_share: float):
        self.items = items
        self.short = [len(text) < SHORT_CHARS for _, text in items]
        self.budget = [0 if short else int(len(text) * edit_share) for short, (_, text) in zip(self.short, items)]
        homes: dict[str, list[tuple[int, int]]] = {}
        for i, (_, text) in enumerate(items):
            for place, piece in pieces(text, self.budget[i] + 1):
                homes.setdefault(piece, []).append((i, place + len(piece)))
        self.automaton = ahocorasick.Automaton()
        for piece, home in homes.items():
            self.automaton.add_word(piece, home)
        if homes:
            self.automaton.make_automaton()

    def search(self, text: str) -> Iterator[tuple[int, int, int]]:
        """Each item found in a text: id, edit distance and first character."""
        if not self.items:
            return
        starts: dict[int, set[int]] = {}
        for end, homes in self.automaton.iter(text):
            for i, place in homes:
                start = end + 1 - place
                if not self.short[i]:
                    starts.setdefault(i, set()).add(start)
                elif i not in starts and whole_words(text, start, end + 1):
                    starts[i] = {start}
        for i in sorted(starts):
            name, item = self.items[i]
            if self.short[i]:
                yield name, 0, min(starts[i])
                continue
            exact = text.find(item)
            if exact >= 0:
                yield name, 0, exact
                continue
            best = min(self._verify(i, text, sorted(starts[i])), default=(self.budget[i] + 1, 0))
            if best[0] <= self.budget[i]:
                yield name, best[0], max(0, best[1] - len(item))

    def _verify(self, i: int, text: str, starts: list[int]) -> Iterator[tuple[int, int]]:
        """Distance and end of the best match around the places where an item may start.

        Places whose surroundings overlap are looked at together.
        """
        item, budget = self.items[i][1], self.budget[i]
        reach = len(item) + budget
        low = high = None
        for start in [*starts, None]:
            if low is not None and (start is None or start - budget > high):
                distance, end = best_match(item, text[low:high])
                yield distance, low + end
                low = None
            if start is not None:
                low = max(0, start - budget) if low is None else low
                high = start + reach


def find_leaks(docs: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE) -> DataFrame:
    """Benchmark items in documents: one row per document and item found in it.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are ignored.  Returns ``doc_id, text_hash, item_id,
    distance, first_char``: the fewest edits of an occurrence and about where it
    starts in the plain text.  Items under ``SHORT_CHARS`` characters, single
    words too, are found only unchanged and as whole words.  Null and blank
    items are skipped; null and empty documents hold nothing.  Repeated
    documents are reported each, items of equal text under every id.
    """
    items = (benchmark.where(F.length(F.trim("text")) > 0)
                      .select(F.col("item_id").cast("long").alias("item_id"), "text").distinct())
    # a short item takes as much memory as one of SHORT_CHARS characters
    running = F.sum(F.greatest(F.length("text"), F.lit(SHORT_CHARS))).over(Window.orderBy("item_id", "text"))
    passes = items.withColumn("pass", F.floor(running / PASS_CHARS))
    count = (passes.agg(F.max("pass")).first()[0] or 0) + 1
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                         F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"))
    found = None
    for number in range(count):
        part = passes.where(F.col("pass") == number).orderBy("item_id", "text").toArrow()
        chosen = [(i, t) for i, t in zip(part.column("item_id").to_pylist(), plain(part.column("text"))) if t]
        one = _search_pass(source, chosen, edit_share)
        found = one if found is None else found.unionByName(one)
    return found


def _search_pass(source: DataFrame, items: list[tuple[int, str]], edit_share: float) -> DataFrame:
    shared = source.sparkSession.sparkContext.broadcast(items)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searcher = Searcher(shared.value, edit_share)
        for piece in text_slices(batches):
            ids, hashes = piece.column("doc_id").to_pylist(), piece.column("text_hash").to_pylist()
            rows = [(ids[k], hashes[k], *hit) for k, text in enumerate(plain(piece.column("text")))
                    for hit in searcher.search(text)]
            names = ["doc_id", "text_hash", "item_id", "distance", "first_char"]
            columns = list(zip(*rows)) or [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

    return source.mapInArrow(search, FOUND)


def remove_leaking(docs: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    leaking = find_leaks(docs, benchmark, edit_share).select(
        F.col("text_hash").alias("__text_hash")).distinct()
    return docs.withColumn("__text_hash", F.xxhash64(F.coalesce("text", F.lit("")))) \
               .join(leaking, "__text_hash", "left_anti").drop("__text_hash")
