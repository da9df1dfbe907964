"""Mixing sources to target weights, in exact numbers of blocks per source and output shard.

Each source's documents fall into blocks by a seeded hash. A source gets its target by drawing its blocks
in a random order, again from the start where the target exceeds the source. How many of the drawn blocks
go to which shard is decided from the top down: every node of a binary tree splits its blocks in two halves
by a multivariate hypergeometric draw, so all shards are random parts of the same mix, none too short.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickrec.llm.text import filled, word_count
from clickrec.session import reliable_checkpoint

# Weights given to the sources in code point order, over and over.
WEIGHTS = (5, 2, 1)
# Size of the mix, and the most of any source, as a multiple of the words at hand.
SHARE = 1.5
MOST = 2
# Blocks per source: a task holds one block of one source at a time. More blocks for larger corpora.
BLOCKS = 1024
# The tree has this many levels below its root: 2 to the power of it is the number of shards.
LEVELS = 4
SEED = 42


def source_targets(sources: DataFrame) -> DataFrame:
    """Add each source's ``target`` in words to (source, source_size), one row a source.

    Targets share SHARE of all words by weight. None exceeds MOST times its source; what a source can't
    take is shared among the others by weight, until none is above. That leaves each source with its limit
    or with one level times its weight. The level is the largest that any prefix of the sources, sorted by
    limit per weight, would leave to the rest.
    """
    place = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.row_number().over(place) - 1) % len(WEIGHTS) + 1)
    limits = sources.withColumn("weight", weight).withColumn("limit", F.col("source_size") * MOST)
    full_first = Window.orderBy(F.col("limit") / F.col("weight"), "weight", F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("limit").over(full_first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum("weight").over(full_first.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    levels = limits.withColumn("level", (SHARE * F.sum("source_size").over(everything) - before) / rest)
    target = F.least(F.col("limit").cast("double"), F.max("level").over(everything) * F.col("weight"))
    return levels.select("source", "source_size", target.alias("target"))


def _chance(*parts: Column) -> Column:
    """A repeatable number in [0, 1) for these values."""
    return F.pmod(F.xxhash64(F.lit(SEED), *parts), F.lit(1 << 53)) / float(1 << 53)


def _half(quotas: Column, node: Column) -> Column:
    """One half of a node's blocks by source: a multivariate hypergeometric draw.

    Walks over all blocks and takes each with the chance (blocks still wanted) / (blocks still to come).
    """
    total = F.aggregate(quotas, F.lit(0), lambda a, q: a + q)

    def source(state: Column, entry: Column) -> Column:
        def block(s: Column, k: Column) -> Column:
            take = (_chance(node, entry["i"], k) * s["left"] < s["wanted"]).cast("int")
            return F.struct((s["wanted"] - take).alias("wanted"), (s["left"] - 1).alias("left"))

        blocks = F.when(entry["q"] > 0, F.sequence(F.lit(1), entry["q"])).otherwise(F.array().cast("array<int>"))
        after = F.aggregate(blocks, F.struct(state["wanted"].alias("wanted"), state["left"].alias("left")), block)
        return F.transform(F.array(after), lambda s: F.struct(
            s["wanted"].alias("wanted"), s["left"].alias("left"),
            F.concat(state["half"], F.array(state["wanted"] - s["wanted"])).alias("half")))[0]

    entries = F.transform(quotas, lambda q, i: F.struct(q.alias("q"), i.alias("i")))
    start = F.struct(F.floor(total / 2).cast("int").alias("wanted"), total.alias("left"),
                     F.array().cast("array<int>").alias("half"))
    return F.aggregate(entries, start, source, lambda state: state["half"])


def shard_quotas(quotas: DataFrame, levels: int = LEVELS) -> DataFrame:
    """Split (source_no, quota) over 2 ** levels shards: (source_no, shard, quota).

    source_no counts from 0 without gaps. Every shard gets the same number of blocks, give or take one a
    level, and each source's quotas add up to its whole.
    """
    ordered = F.transform(F.array_sort(F.collect_list(F.struct("source_no", "quota"))), lambda x: x["quota"].cast("int"))
    nodes = quotas.agg(ordered.alias("quotas")).select(F.lit(1).cast("long").alias("node"), "quotas")
    for _ in range(levels):
        halves = nodes.withColumn("half", _half(F.col("quotas"), F.col("node")))
        rest = F.zip_with("quotas", "half", lambda q, h: q - h)
        nodes = halves.select(F.explode(F.array(
            F.struct((F.col("node") * 2).alias("node"), F.col("half").alias("quotas")),
            F.struct((F.col("node") * 2 + 1).alias("node"), rest.alias("quotas")))).alias("n")).select("n.*")
    return nodes.select((F.col("node") - (1 << levels)).cast("int").alias("shard"),
                        F.posexplode("quotas").alias("source_no", "quota"))


def _draws(blocks: DataFrame, levels: int) -> DataFrame:
    """Each block with its source's figures and its draws: (shard, copy, room), room in words.

    ``blocks`` has source, block and words. A source's last draw has room for a part of the block only.
    """
    sources = source_targets(blocks.groupBy("source").agg(F.sum("words").alias("source_size")))
    sources = sources.withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    sources = reliable_checkpoint(sources)
    named = sources.withColumnRenamed("source", "name")
    known = blocks.join(named, F.col("source").eqNullSafe(F.col("name"))).drop("name")
    copies = known.where("words > 0").withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(MOST - 1))))
    turn = Window.partitionBy("source_no").orderBy("copy", _chance(F.col("copy"), F.col("source_no"), F.col("block")), "block")
    earlier = F.coalesce(F.sum("words").over(turn.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    drawn = (copies.withColumn("room", F.round("target").cast("long") - earlier).withColumn("draw", F.row_number().over(turn))
             .where("room > 0"))
    drawn = reliable_checkpoint(drawn.select("source_no", "block", "copy", "room", "draw"))
    quotas = sources.select("source_no").join(drawn.groupBy("source_no").count(), "source_no", "left").select(
        "source_no", F.coalesce("count", F.lit(0)).alias("quota"))
    shares = shard_quotas(quotas, levels).where("quota > 0")
    until = F.sum("quota").over(Window.partitionBy("source_no").orderBy("shard"))
    dealt = shares.withColumn("until", until).select(
        "source_no", "shard", F.explode(F.sequence(F.col("until") - F.col("quota") + 1, "until")).alias("draw"))
    pieces = drawn.join(dealt, ["source_no", "draw"]).groupBy("source_no", "block").agg(
        F.array_sort(F.collect_list(F.struct("copy", "shard", "room"))).alias("draws"))
    return known.drop("words").join(pieces, ["source_no", "block"], "left")


def mix(docs: DataFrame, payload: list[Column], blocks: int = BLOCKS, levels: int = LEVELS) -> DataFrame:
    """One row per row of ``docs``: the ``payload`` columns, size, source_size, target and pieces.

    size is the row's number of words, zero for a null text; a null source is a source of its own.
    pieces lists the copies that the mix takes: copy (0 or 1), shard and words, the number of words taken
    from the document's start. Words are fewer than size for one document a source and copy at most: the
    one that fills the target. Rows that share a doc_id are taken one by one. Repeated runs agree.
    """
    seeded = F.xxhash64(F.lit(SEED), F.col("doc_id"), F.col("text"))
    sized = docs.select(*payload, F.col("source").alias("__source"), word_count(filled()).alias("size"), seeded.alias("__key"))
    sized = sized.withColumn("__block", F.pmod("__key", F.lit(blocks)).cast("int"))
    totals = reliable_checkpoint(sized.groupBy(F.col("__source").alias("source"), F.col("__block").alias("block"))
                                 .agg(F.sum("size").alias("words")))
    draws = _draws(totals, levels).select(
        F.col("source").alias("__from"), F.col("block").alias("__at"), "source_size", "target", "draws")
    inside = Window.partitionBy("__source", "__block").orderBy("__key").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("__before", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    joined = placed.join(draws, F.col("__source").eqNullSafe(F.col("__from")) & (F.col("__block") == F.col("__at")))
    taken = F.transform(F.coalesce("draws", F.array().cast("array<struct<copy:int,shard:int,room:bigint>>")), lambda d: F.struct(
        d["copy"].alias("copy"), d["shard"].alias("shard"),
        F.least(F.col("size"), d["room"] - F.col("__before")).alias("words")))
    return joined.withColumn("pieces", F.filter(taken, lambda p: p["words"] > 0)).drop(
        "__source", "__key", "__block", "__before", "__from", "__at", "draws")


def mixed_documents(docs: DataFrame, blocks: int = BLOCKS, levels: int = LEVELS) -> DataFrame:
    """The mix itself, in the columns of ``docs``: documents taken twice come twice, others not at all.

    Rows are laid out by shard, shuffled within each. Texts stay whole: the document that fills a source's
    target comes whole or not at all, whichever is nearer to the target.
    """
    mixed = mix(docs, [F.struct("*").alias("__row")], blocks, levels)
    each = mixed.select("__row", "size", F.explode("pieces").alias("__piece")).where("2 * __piece.words >= size")
    order = F.xxhash64(F.lit(SEED), F.col("__piece"), F.col("__row.doc_id"), F.col("__row.text"))
    laid = each.repartitionByRange("__piece.shard", order).sortWithinPartitions("__piece.shard", order)
    return laid.select(*[F.col("__row")[c].alias(c) for c in docs.columns])
