"""Mixing sources to target weights in fixed-length blocks of words.

The documents of a source form one stream of words, cut into blocks of equal
length. Every source gets as many block slots as its target asks for; slots walk
through the blocks in a pseudorandom order, a new one for each pass, and a join
by block index turns them into spans of documents. Each slot draws its output
shard at random, so the counts of a source over the shards are multinomial while
its total stays exactly at the target, and the mixed documents are written shard by
shard. DataFrame functions do all the work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgestar.llm.tables import row_key, staged, with_new_text
from lodgestar.session import shuffle_partitions

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
MOST_REPEATS = 3
ROUNDS = 16
# Rows of the slot table are made in runs of this length, so that no single row
# expands into all slots of a large source.
SLOT_RUN = 10_000


def source_targets(sizes: DataFrame) -> DataFrame:
    """One row per source with its weight's share of all words.

    ``sizes`` has source and size. Sources take the weights 1, 2, 3 in turn, in
    code-point order with null last. A target stops at three times the source's
    size; the excess goes to the others by weight until none is above. The result
    has one row per distinct source, which is ordered in one task.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    place = F.row_number().over(by_name)
    weighed = totals.select("source", "source_size", place.cast("bigint").alias("source_id"),
                            F.element_at(F.array(*map(F.lit, WEIGHTS)),
                                         ((place - 1) % len(WEIGHTS) + 1).cast("int")).alias("weight"))
    # Sources reach their limit in the order of limit over weight. With all
    # earlier ones at their limit, the rest share what is left by weight; the
    # highest such share is the one at which nothing more has to be handed on.
    everything = Window.partitionBy()
    earlier = (Window.orderBy(F.col("source_size") / F.col("weight"), "source_id")
               .rowsBetween(Window.unboundedPreceding, -1))
    limit = MOST_REPEATS * F.col("source_size")
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(earlier), F.lit(0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    shared = weighed.withColumn("share", left / weight_left)
    level = F.max("share").over(everything)
    return shared.select("source", "source_id", "source_size",
                         F.least(limit.cast("double"), level * F.col("weight")).alias("target"))


def placed_documents(docs: DataFrame, bucket_rows: int = 10_000) -> DataFrame:
    """Each document's size, its source's target and its first word in the source's stream.

    Columns: row_key, doc_id, source_id, source_size, target, size, start. Running
    totals are taken within buckets of documents, then over the buckets, so a
    source of any size is spread over many tasks.
    """
    sized = staged(docs.select(row_key("doc_id", "text", "source").alias("row_key"), "doc_id", "source",
                               F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
                               .cast("bigint").alias("size")), "document-sizes")
    buckets = sized.count() // bucket_rows + 1
    targets = source_targets(sized)
    named = (sized.alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
             .select("row_key", "doc_id", "source_id", "source_size", "target", "size",
                     F.pmod("row_key", F.lit(buckets)).alias("bucket")))
    within = (Window.partitionBy("source_id", "bucket").orderBy("row_key")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    over_buckets = (Window.partitionBy("source_id").orderBy("bucket")
                    .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    bases = (named.groupBy("source_id", "bucket").agg(F.sum("size").alias("held"))
             .select("source_id", "bucket", (F.sum("held").over(over_buckets) - F.col("held")).alias("base")))
    local = named.withColumn("local", F.sum("size").over(within) - F.col("size"))
    return staged(local.join(bases, ["source_id", "bucket"])
                  .withColumn("start", F.col("base") + F.col("local")).drop("bucket", "base", "local"),
                  "placed-documents")


def block_slots(sources: DataFrame, block_words: int, shards: int, seed: int) -> DataFrame:
    """The slots of the mix: source_id, pass, block, words taken, shard and draw.

    ``sources`` has source_id, source_size and target. A pass visits every block
    of its source once; the last pass ends where the target is reached.
    """
    wanted = F.round("target").cast("bigint")
    passes = sources.where("source_size > 0").select(
        "source_id", "source_size", wanted.alias("wanted"),
        F.ceil(F.col("source_size") / block_words).alias("blocks"),
        F.floor(F.col("source_size") / block_words).alias("full"),
        F.expr(f"explode(sequence(0L, {MOST_REPEATS}L))").alias("pass"))
    taken = F.least("source_size", F.col("wanted") - F.col("pass") * F.col("source_size"))
    runs = (passes.withColumn("taken", taken).where("taken > 0")
            .withColumn("slots", F.ceil(F.col("taken") / block_words))
            .withColumn("run", F.explode(F.sequence(F.lit(0).cast("bigint"),
                                                    F.floor((F.col("slots") - 1) / SLOT_RUN))))
            .repartition(shuffle_partitions(sources.sparkSession), "source_id", "pass", "run"))
    slots = runs.withColumn("slot", F.explode(F.sequence(
        F.col("run") * SLOT_RUN, F.least("slots", (F.col("run") + 1) * SLOT_RUN) - 1)))
    # A swap-or-not shuffle: every round pairs the indexes off and swaps a pair or
    # leaves it, as a hash of the pair decides. It maps 0..full-1 onto itself.
    partner = f"pmod(pmod(xxhash64({seed}L, source_id, pass, round), full) - x, full)"
    shuffled = (f"aggregate(sequence(1, {ROUNDS}), slot, (x, round) -> "
                f"IF(xxhash64({seed}L, source_id, pass, round, greatest(x, {partner})) & 1 = 1, {partner}, x))")
    draw = F.xxhash64(F.lit(seed), F.lit("shard"), "source_id", "pass", "slot")
    return slots.select(
        "source_id", "pass", F.expr(f"IF(slot < full, {shuffled}, slot)").alias("block"),
        F.least(F.lit(block_words), F.col("taken") - F.col("slot") * block_words).alias("words"),
        F.pmod(draw, F.lit(shards)).alias("shard"), draw.alias("draw"))


def mixed_spans(placed: DataFrame, block_words: int = 256, shard_words: int = 1_000_000,
                seed: int = 7) -> DataFrame:
    """The mix as spans of documents.

    Columns: shard, draw (order within the shard), pass, row_key, doc_id, start
    (of the document in its source), first_word and words. Documents without
    words never appear.
    """
    sources = staged(placed.groupBy("source_id", "source_size", "target").agg(F.count("*").alias("documents")),
                     "mix-sources")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    slots = block_slots(sources, block_words, total // shard_words + 1, seed)
    first, last = F.floor(F.col("start") / block_words), F.floor((F.col("start") + F.col("size") - 1) / block_words)
    blocks = placed.where("size > 0").withColumn("block", F.explode(F.sequence(first, last)))
    begin = F.greatest("start", F.col("block") * block_words)
    end = F.least(F.col("start") + F.col("size"), F.col("block") * block_words + F.col("words"))
    # Few source rows make many slots, which the planner would take for a small table.
    return (blocks.join(slots.hint("merge"), ["source_id", "block"])
            .select("shard", "draw", "pass", "row_key", "doc_id", "start", "size",
                    (begin - F.col("start")).alias("first_word"), (end - begin).alias("words"))
            .where("words > 0"))


def taken_words(placed: DataFrame, spans: DataFrame) -> DataFrame:
    """Every placed document with ``taken``, the words that the mix takes from it."""
    taken = spans.groupBy("row_key", "start").agg(F.sum("words").alias("taken"))
    return (placed.join(taken, ["row_key", "start"], "left")
            .withColumn("taken", F.when(F.col("size") > 0, F.coalesce("taken", F.lit(0))).otherwise(F.lit(0))))


def mixed_documents(docs: DataFrame, spans: DataFrame, with_place: bool = False) -> DataFrame:
    """The mix as documents with the columns of ``docs``, dealt out by output shard.

    A document taken whole appears with its text unchanged, once per pass. Where a
    pass takes parts of it, every unbroken run of words becomes a row of its own. A
    row goes to the shard that its first block has drawn and stands there in the order
    of the draws; written files keep that order. ``with_place`` appends shard and draw.
    ``n_chars``, if there, is set to the new length.
    """
    order = Window.partitionBy("row_key", "start", "pass").orderBy("first_word")
    place = F.struct("first_word", "shard", "draw")
    runs = (spans.withColumn("run", F.col("first_word") - F.sum("words").over(order) + F.col("words"))
            .groupBy("row_key", "start", "pass", "size", "run")
            .agg(F.min(place).alias("first"), F.sum("words").alias("words"))
            .groupBy("row_key").agg(F.collect_list(F.struct("first.*", "words", "size")).alias("runs")))
    keyed = (docs.select(F.struct("*").alias("doc"), row_key("doc_id", "text", "source").alias("row_key"))
             .dropDuplicates(["row_key"]))
    rows = keyed.join(runs, "row_key").select("doc", F.explode("runs").alias("run"))
    pieces = F.regexp_extract_all("doc.text", F.lit(r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"), F.lit(0))
    part = F.rtrim(F.array_join(F.slice(pieces, (F.col("run.first_word") + 1).cast("int"),
                                        F.col("run.words").cast("int")), ""))
    text = F.when(F.col("run.words") == F.col("run.size"), F.col("doc.text")).otherwise(part)
    dealt = (rows.select("doc", text.alias("new_text"), "run.shard", "run.draw")
             .repartition(shuffle_partitions(docs.sparkSession), "shard").sortWithinPartitions("shard", "draw"))
    if not with_place:
        return with_new_text(dealt, "new_text", docs.columns)
    placed = dealt.withColumn("doc", F.col("doc").withField("shard", F.col("shard")).withField("draw", F.col("draw")))
    return with_new_text(placed, "new_text", [*docs.columns, "shard", "draw"])
