"""Mix the sources of a corpus to target weights, by weighted fair queueing.

The documents of each source queue up in a shuffled order.  A document finishes
at a virtual time: the words its source has sent by then, divided by the target
of the source.  Virtual time runs alike for all sources, so the documents in the
order of their finishing times are a mix in which every source has its share at any
point.  The mix is that order, cut where the budget is spent.  A source with a target
above its size queues up again.

Running totals are taken in two steps, over slots of the shuffled order and then
inside each slot, so no source has to pass through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.tables import running_total, stored
from salesmart.llm.words import word_count

# Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
# Words in the mix, as a share of the words of the corpus.
SHARE = 1.5
# Times a document may be used.
MOST_USES = 2
SLOT_BITS = 10
# Put before the names of a document's own columns, so that they clash with no other.
OWN = "own "
SEED = 23


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                   most_uses: int = MOST_USES) -> DataFrame:
    """Words to take from each source, given ``source`` and its ``source_size``.

    The budget is shared out by weight; a source stops at ``most_uses`` times its
    size, and what it cannot use is shared among the others in the same way.
    Sources are taken in code-point order, null last.
    """
    if share > most_uses:
        raise ValueError("share must not exceed most_uses")
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    every = F.array(*[F.lit(float(w)) for w in weights])
    limit = F.col("source_size") * F.lit(float(most_uses))
    # sources in the order in which a rising level per unit of weight fills them
    filling = Window.orderBy("full_at", "place")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    total = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    budget = F.sum("source_size").over(total) * F.lit(share)
    ranked = (sizes.withColumn("place", F.row_number().over(by_name))
                   .withColumn("weight", F.element_at(every, (F.col("place") - 1) % len(weights) + 1))
                   .withColumn("limit", limit)
                   .withColumn("full_at", F.col("limit") / F.col("weight"))
                   .withColumn("budget", budget))
    level = (F.col("budget") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) \
        / (F.sum("weight").over(total) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    filled = ranked.withColumn("full", F.col("full_at") <= level)
    left = F.col("budget") - F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0.0)).over(total)
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight")).otherwise(0.0)).over(total)
    return filled.select("source", "source_size", F.when(F.col("full"), F.col("limit"))
                         .otherwise(left * F.col("weight") / open_weight).alias("target"))


def _queued(docs: DataFrame, source: str) -> DataFrame:
    """Documents with their size and their place in the shuffled order; their own columns begin with ``OWN``."""
    return (docs.select(*[F.col(f"`{c}`").alias(OWN + c) for c in docs.columns], F.col("doc_id").alias("id"), F.col(source).alias("source"),
                        word_count(F.col("text")).alias("size"), F.xxhash64("doc_id", "text", F.lit(SEED)).alias("place"))
                .withColumns({"slot": F.shiftrightunsigned("place", 64 - SLOT_BITS), "queue": _queue()}))


def _queue() -> Column:
    """A name for a source's queue that is never null."""
    return F.when(F.col("source").isNull(), "-").otherwise(F.concat(F.lit("+"), F.col("source")))


def _planned(docs: DataFrame, source: str = "source", weights: tuple[int, ...] = WEIGHTS,
             share: float = SHARE, most_uses: int = MOST_USES) -> DataFrame:
    """Each document, with what the mix needs to know and how often it is used."""
    queued = _queued(docs, source)
    slots = stored(queued.groupBy("source", "queue", "slot").agg(F.sum("size").alias("slot_size")), "mix-slots")
    sizes = slots.groupBy("source").agg(F.sum("slot_size").alias("source_size"))
    targets = source_targets(sizes, weights, share, most_uses).withColumn("queue", _queue()).drop("source")
    earlier = Window.partitionBy("queue").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored(slots.select("queue", "slot", F.coalesce(F.sum("slot_size").over(earlier), F.lit(0)).alias("before"))
                          .join(targets, "queue"), "mix-targets")
    in_slot = Window.partitionBy("queue", "slot").orderBy("place", "id") \
                    .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sent = queued.join(offsets, ["queue", "slot"]).withColumn("sent", F.col("before") + F.sum("size").over(in_slot))
    # a document's turns: when each of its uses finishes; null without words
    turns = [F.struct(F.try_divide(F.col("sent") + use * F.col("source_size"), F.col("target")).alias("finish"),
                      "place", "id", F.lit(use).alias("use")) for use in range(most_uses)]
    due = (sent.where("size > 0").select("size", "target", F.explode(F.array(*turns)).alias("turn"))
               .where(F.col("turn.finish") - F.col("size") / F.col("target") < 1).select("size", "turn.*"))
    order = ["finish", "place", "id", "use"]
    mixed = running_total(due, [F.col(c) for c in order], "size", "spent", "mix-order")
    budget = targets.agg(F.sum("target")).scalar()
    last = mixed.where(F.col("spent") + F.col("size") / 2 <= budget).agg(F.max(F.struct(*order))).scalar()
    uses = sum(F.coalesce(turn <= last, F.lit(False)).cast("int") for turn in turns)
    return sent.select(*[F.col(f"`{OWN}{c}`") for c in docs.columns], "id", "size", "source_size", "target",
                       F.when(F.col("size") > 0, uses).otherwise(0).alias("uses"), turns[0]["finish"].alias("finish"))


def plan_mix(docs: DataFrame, source: str = "source", **settings) -> DataFrame:
    """How often the mix uses each document.

    Keeps the columns of ``docs`` and adds ``size`` (words), ``source_size``,
    ``target`` (words to take from the source), ``uses`` and ``finish`` (virtual
    time at which the first use ends); they take the place of columns of these names.
    Whole documents are taken: the one that crosses the end of the budget is in if
    more than half of it lies before.  The same rows always give the same mix.  A null
    source is a source of its own, a null or empty text has size 0 and is never used.
    ``settings`` are those of :func:`source_targets`.
    """
    added = ["size", "source_size", "target", "uses", "finish"]
    return _planned(docs, source, **settings).select(*_own(docs, added), *added)


def _own(docs: DataFrame, but: list[str]) -> list[Column]:
    return [F.col(f"`{OWN}{c}`").alias(c) for c in docs.columns if c not in but]


def mix(docs: DataFrame, source: str = "source", **settings) -> DataFrame:
    """The mixed corpus: a row per use of a document, in the order of the mix.

    Keeps the columns of ``docs`` and adds ``use`` (0 for the first) and ``finish``,
    the virtual time by which the rows are sorted; they take the place of columns of
    these names.  Documents without words are left out, since they add nothing to a mix.
    """
    use = F.explode(F.sequence(F.lit(0), F.col("uses") - 1)).alias("use")
    uses = _planned(docs, source, **settings).where("uses > 0").select("*", use)
    return (uses.withColumn("finish", F.col("finish") + F.col("use") * F.col("source_size") / F.col("target"))
                .orderBy("finish", "id", "use")
                .select(*_own(docs, ["use", "finish"]), "use", "finish"))
