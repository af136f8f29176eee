"""Mixing of sources to target weights, in DataFrame operations alone.

The words of each source are laid end to end and cut into blocks of fixed
length. The mix is a row of output shards, each with the same number of slots
for blocks. How many slots of a shard each source gets is a multinomial draw,
conditioned on every source reaching its target in the end. A source fills its
slots with its blocks in pseudorandom order, starting a new order whenever it
has used them all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablewatch.llm.staging import staged

WORD = r"[^\x20\x09-\x0D]+"
ROUNDS = 12
CHUNK_ROWS = 2000
SLOT_CHUNK = 4096


def shuffled_index(x: Column, n: Column, *key: Column, back: bool = False) -> Column:
    """The place of ``x`` in a pseudorandom order of 0 .. n-1 that ``key`` names.

    In each round of this swap-or-not shuffle an index either stays or changes
    places with its mirror image, as a hash of the pair decides; so the rounds
    in reverse (``back``) lead from the place to the index.
    """
    rounds = F.sequence(F.lit(ROUNDS - 1), F.lit(0)) if back else F.sequence(F.lit(0), F.lit(ROUNDS - 1))

    def step(at: Column, r: Column) -> Column:
        mirror = F.pmod(F.pmod(F.xxhash64(r, *key), n) - at, n)
        return F.when(F.xxhash64(F.greatest(at, mirror), r, *key) % 2 == 0, mirror).otherwise(at)

    return F.aggregate(rounds, x.cast("long"), step)


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most_repeats: int) -> DataFrame:
    """Words the mix takes from each source, given ``sizes(source, size)`` of all documents.

    Sources in order of their code points, null last, weigh ``weights``,
    repeating. They divide ``share`` times the total size by weight, but none
    gives more than ``most_repeats`` times its own size; the excess goes to
    the others by weight. Returns one row per source: ``source, number, docs,
    source_size, target``.
    """
    per_source = sizes.groupBy("source").agg(F.count("*").alias("docs"), F.sum("size").alias("source_size"))
    # These windows hold one row per source.
    named = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.col("number") % len(weights) + 1).cast("int"))
    per_source = per_source.withColumn("number", F.row_number().over(named) - 1).withColumn("weight", weight)
    per_source = per_source.withColumn("most", F.col("source_size") * float(most_repeats))
    # From the source that fills first on: what each weight unit gets if all before are full.
    filling = Window.orderBy(F.col("most") / F.col("weight"), "number")
    before = F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weights_left = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy(F.lit(0))
    unit = (F.sum("source_size").over(everything) * share - before) / weights_left
    per_source = per_source.withColumn("unit", unit)
    open_unit = F.min(F.when(F.col("unit") * F.col("weight") <= F.col("most"), F.struct(F.col("most") / F.col("weight"), "number", "unit")))
    level = F.coalesce(open_unit.over(everything)["unit"], F.lit(float("inf")))
    return per_source.select("source", "number", "docs", "source_size", F.least(level * F.col("weight"), "most").alias("target"))


def _slots(sources: DataFrame, block_words: int, shard_slots: int, seed: int) -> DataFrame:
    """Every slot of the mix: ``number, block, take, shard, slot``; ``take`` is how many words it uses from the block's start."""
    c = F.col
    order = lambda epoch: (F.lit(seed), c("number"), epoch)
    plan = (
        sources.where(c("source_size") > 0)
        .select("number", c("source_size").alias("size"), F.round("target").cast("long").alias("wanted"))
        .withColumn("blocks", F.greatest(F.ceil(c("size") / block_words), F.lit(1)))
        .withColumn("lacking", c("blocks") * block_words - c("size"))
        .withColumn("epochs", F.floor(F.try_divide(c("wanted"), c("size"))))
        .withColumn("rest", c("wanted") - c("epochs") * c("size"))
        # Where the last block, which may be short, comes in the order of the unfinished epoch.
        .withColumn("short_at", shuffled_index(c("blocks") - 1, c("blocks"), *order(c("epochs")), back=True))
        .withColumn("some", F.ceil(c("rest") / block_words))
        .withColumn("some", F.when(c("short_at") < c("some"), F.ceil((c("rest") + c("lacking")) / block_words)).otherwise(c("some")))
        .withColumn("slots", c("epochs") * c("blocks") + c("some"))
        .where(c("slots") > 0)
    )
    everything = Window.partitionBy(F.lit(0))
    plan = plan.withColumn("all", F.sum("slots").over(everything)).withColumn(
        "first", F.sum("slots").over(everything.orderBy("number").rowsBetween(Window.unboundedPreceding, -1))
    )
    # A large source's slots are made by many tasks; a fixed number keeps these few rows from being put together.
    tasks = int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = plan.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((c("slots") - 1) / SLOT_CHUNK)))).repartition(tasks, "number", "part")
    upto = F.least((c("part") + 1) * SLOT_CHUNK, "slots") - 1
    each = parts.withColumn("n", F.explode(F.sequence(c("part") * SLOT_CHUNK, upto)))
    each = each.withColumn("epoch", F.floor(F.try_divide("n", "blocks"))).withColumn("k", c("n") % c("blocks"))
    each = each.withColumn("block", shuffled_index(c("k"), c("blocks"), *order(c("epoch"))))
    used = c("k") * block_words - F.when(c("k") > c("short_at"), c("lacking")).otherwise(0)
    take = F.when(c("epoch") < c("epochs"), F.lit(block_words)).otherwise(F.least(F.lit(block_words), c("rest") - used))
    place = shuffled_index(F.coalesce("first", F.lit(0)) + c("n"), c("all"), F.lit(seed))
    return each.select("number", "block", take.alias("take"), place.alias("place")).select(
        "number", "block", "take", F.floor(c("place") / shard_slots).alias("shard"), (c("place") % shard_slots).alias("slot")
    )


def _split(text: Column) -> Column:
    """The words of a text, each with the white space after it."""
    return F.regexp_extract_all(text, F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0))


def _joined(words: Column, first: Column, n: Column) -> Column:
    return F.array_join(F.slice(words, (first + 1).cast("int"), n.cast("int")), "")


def _pieces(text: Column, start: Column, size: Column, block_words: int) -> Column:
    """The blocks that a document reaches into, each with its share of the text.

    ``start`` is the place of the document's first word in its source.
    """
    last = F.greatest(start, start + size - 1)
    blocks = F.sequence(F.floor(start / block_words), F.floor(last / block_words))

    def piece(words: Column, block: Column) -> Column:
        first = F.greatest(start, block * block_words)
        stop = F.least(start + size, (block + 1) * block_words)
        return F.struct(block.alias("block"), _joined(words, first - start, stop - first).alias("piece"))

    # The outer array of one element has the text split once, not once a block.
    cut = F.transform(F.array(_split(text)), lambda w: F.transform(blocks, lambda b: piece(w, b)))[0]
    whole = F.transform(blocks, lambda b: F.struct(b.alias("block"), text.alias("piece")))
    return F.when((F.size(blocks) == 1) | text.isNull(), whole).otherwise(cut)


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    most_repeats: int = 2,
    block_words: int = 1024,
    shard_slots: int = 1024,
    seed: int = 7,
    with_text: bool = True,
) -> DataFrame:
    """The mix of ``docs(text, source, ...)`` to target weights, as slices of documents.

    See :func:`source_targets` for the targets. Returns a row for every slice
    of a document in every slot that takes it: ``doc`` (a struct of all columns
    of ``docs``, its text null), ``text`` (the slice's part of the text; null
    without ``with_text``), ``size`` (the document's words), ``source_size``,
    ``target``, ``row`` (tells rows with equal doc_id apart), ``shard``,
    ``slot``, ``first_word`` and ``n_words``. A document taken whole keeps its
    text as it was; a part keeps the white space within.
    A document that the mix does not take has one row with 0 words and a null
    shard. Words are runs of characters other than ASCII white space; a null
    text has none. A null source is a source. Equal input gives an equal mix.
    An empty table gives an empty result.
    """
    c = F.col
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sources = staged(source_targets(docs.select("source", size.alias("size")), weights, share, most_repeats), "mix-sources")
    no_text = F.lit(None).cast("string")
    doc = F.struct(*(no_text.alias(x) if x.lower() == "text" else c(f"`{x}`") for x in docs.columns))
    rows = docs.select(doc.alias("doc"), (c("text") if with_text else no_text).alias("text"), size.alias("size"), c("source").alias("own_source"))
    rows = rows.join(sources, c("own_source").eqNullSafe(c("source"))).drop("source", "own_source")
    # Documents get their place in the source by chunks, so that no task orders a whole source.
    rows = rows.withColumn("chunk", F.pmod(F.xxhash64("doc.doc_id"), F.ceil(c("docs") / CHUNK_ROWS)))
    chunks = (
        docs.select(c("source").alias("own_source"), "doc_id", size.alias("size"))
        .join(sources, c("own_source").eqNullSafe(c("source")))
        .groupBy("number", F.pmod(F.xxhash64("doc_id"), F.ceil(c("docs") / CHUNK_ROWS)).alias("chunk"))
        .agg(F.sum("size").alias("words"))
    )
    before = Window.orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select("number", "chunk", F.coalesce(F.sum("words").over(before.partitionBy("number")), F.lit(0)).alias("offset"))
    own = Window.partitionBy("number", "chunk").orderBy("doc.doc_id", "size")
    rows = rows.withColumn("within", F.coalesce(F.sum("size").over(own.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    rows = rows.withColumn("nth", F.row_number().over(own)).join(chunks, ["number", "chunk"])
    rows = rows.withColumn("start", c("offset") + c("within")).withColumn("row", F.struct("number", "chunk", "nth"))
    # Texts are cut up before the blocks are dealt, lest a long one be sent whole to every block it reaches into.
    slices = rows.select("*", F.inline(_pieces(c("text"), c("start"), c("size"), block_words))).drop("text")
    slots = _slots(sources, block_words, shard_slots, seed)
    # Slots are generated from a few rows, so their size is underrated before they exist.
    joined = slices.join(slots.hint("merge"), ["number", "block"], "left")
    head = c("block") * block_words
    first = F.greatest("start", head)
    end = c("start") + c("size")
    n_words = F.greatest(F.least(end, head + F.coalesce("take", F.lit(0))) - first, F.lit(0))
    all_words = F.least(end, head + block_words) - first
    text = F.when(n_words == all_words, c("piece")).otherwise(_joined(_split(c("piece")), F.lit(0), n_words))
    return joined.select(
        "doc", text.alias("text"), "size", "source_size", "target", "row", "shard", "slot",
        (first - c("start")).alias("first_word"), n_words.alias("n_words"),
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix in the columns of ``docs``: a row per slice, whose text is the slice's words.

    ``n_chars``, where there is such a column, is the new length.
    """
    taken = mix_sources(docs, **options).where(F.col("n_words") > 0)
    return with_text(taken.select("doc", F.col("text").alias("new_text")), docs.columns)


def with_text(changed: DataFrame, columns: list[str]) -> DataFrame:
    """The fields of ``doc`` as ``columns``, with ``new_text`` for text and its length for n_chars."""
    new = {"text": F.col("new_text"), "n_chars": F.length("new_text").cast("long")}
    return changed.select(*(new.get(x, F.col(f"doc.`{x}`")).alias(x) for x in columns))
