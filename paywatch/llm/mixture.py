"""Mixing of sources to target weights by a low-discrepancy schedule of equal blocks of words.

Every source is a shuffled stream of words, cut into blocks. The mix is a sequence of slots; the
slots' golden-ratio points fall into the sources' shares of the unit interval, so every stretch of
the sequence is mixed by the target weights. A source's slots take its blocks in turn and start
again when all are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from paywatch.session import checkpoint_root

BLOCK_WORDS = 128
WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
GOLDEN = 0.6180339887498949
RUN_ROWS = 1 << 13


def word_count(text: str = "text") -> Column:
    """Number of words between ASCII white space; 0 for null."""
    spaced = F.translate(text, "\t\n\x0b\f\r", " " * 5)
    return F.coalesce(F.size(F.array_remove(F.split(spaced, " "), "")), F.lit(0)).cast("long")


def running_total(rows: DataFrame, group: str, part: str, order: list[str], value: str,
                  name: str) -> DataFrame:
    """Adds the sum of `value` over the rows of the group that come before, as column `name`.

    `part` numbers stretches of a group in the same order as `order` sorts. Sums are first taken by
    stretch, so that no task sorts a whole group, however large.
    """
    parts = (rows.groupBy(group, part).agg(F.sum(value).alias("part_sum"))
             .withColumn("part_start", F.sum("part_sum").over(
                 Window.partitionBy(group).orderBy(part)) - F.col("part_sum")).drop("part_sum"))
    within = F.sum(value).over(Window.partitionBy(group, part).orderBy(*order)
                               .rowsBetween(Window.unboundedPreceding, 0)) - F.col(value)
    return (rows.withColumn("within", within).join(parts, [group, part])
            .withColumn(name, F.col("part_start") + F.col("within")).drop("part_start", "within"))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Target words, blocks and slots of each source; one row per source.

    Takes source, source_size and n_docs. Sources in code-point order, null last, get the weights in
    turn. No target exceeds `max_repeats` times its source: in order of size by weight, a source is
    held at that limit if an even share of what the sources before it leave would go beyond it.
    """
    everything = Window.partitionBy()
    before = Window.orderBy("reach", "source_no").rowsBetween(Window.unboundedPreceding, -1)
    limit = F.col("source_size") * max_repeats
    left = lambda c, w: F.sum(c).over(everything) - F.coalesce(F.sum(w).over(before), F.lit(0))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    held = (sizes.withColumn("source_no", number)
            .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                               (F.col("source_no") % len(weights) + 1).cast("int")))
            .withColumn("reach", limit / F.col("weight"))
            .withColumn("held", F.col("reach") * left("weight", "weight") <= left("source_size", limit)))
    free = lambda c: F.sum(F.when(~F.col("held"), F.col(c)).otherwise(0)).over(everything)
    spare = F.sum("source_size").over(everything) - F.sum(
        F.when(F.col("held"), limit).otherwise(0)).over(everything)
    target = F.when(F.col("held"), limit.cast("double")).otherwise(spare * F.col("weight") / free("weight"))
    blocks = F.ceil(F.col("source_size") / block_words)
    size = F.greatest("source_size", F.lit(1))
    rounds = F.floor(F.col("target") / size)
    slots = rounds * F.col("blocks") + F.round(
        (F.col("target") - rounds * F.col("source_size")) / block_words).cast("long")
    return (held.withColumn("target", target).withColumn("blocks", blocks)
            .withColumn("slots", F.least(slots, F.col("blocks") * max_repeats))
            .select("source", "source_no", "source_size", "n_docs", "target", "blocks", "slots"))


def schedule(spark: SparkSession, sources: DataFrame) -> DataFrame:
    """The mix as rows of slot, source_no, use and block.

    `use` counts the blocks that the source has given before. The points of a stretch miss a source's
    share by a few slots at most; what is beyond its number of slots is left out, and what is
    missing follows after the last slot.
    """
    total, n = sources.agg(F.coalesce(F.sum("slots"), F.lit(0)), F.count("*")).first()
    cells = 4 * max(n, 1)
    end = F.sum("slots").over(Window.orderBy("source_no"))
    shares = (sources.where("slots > 0").withColumn("end", end / F.lit(max(total, 1)))
              .withColumn("start", (end - F.col("slots")) / F.lit(max(total, 1)))
              .select("source_no", "start", "end", "slots", "blocks",
                      F.explode(F.sequence(F.floor(F.col("start") * cells), F.floor(F.col("end") * cells)))
                      .alias("cell")))
    point = F.col("slot") * F.lit(GOLDEN) % 1
    points = (spark.range(total).select(F.col("id").alias("slot"), F.floor(F.col("id") / RUN_ROWS).alias("run"),
                                        F.lit(1).cast("long").alias("one"))
              .withColumn("point", point).withColumn("cell", F.floor(F.col("point") * cells)))
    placed = points.join(shares, "cell").where("point >= start AND point < end").drop("cell", "point")
    ranked = running_total(placed, "source_no", "run", ["slot"], "one", "use")
    given = ranked.groupBy("source_no").agg(F.count("*").alias("given"))
    missing = (sources.join(given, "source_no", "left").withColumn("given", F.coalesce("given", F.lit(0)))
               .where("given < slots")
               .select(F.lit(total).alias("slot"), "source_no",
                       F.explode(F.expr("sequence(given, slots - 1)")).alias("use"), "blocks"))
    return (ranked.where("use < slots").select("slot", "source_no", "use", "blocks").unionByName(missing)
            .select("slot", "source_no", "use", (F.col("use") % F.col("blocks")).alias("block")))


def mix_sources(spark: SparkSession, docs: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                max_repeats: int = MAX_REPEATS, block_words: int = BLOCK_WORDS,
                seed: int = 17) -> DataFrame:
    """Mixes the documents' sources; returns how many words of each document the mix takes.

    One row per input row: doc_id, source, size, source_size, target and taken, all in words, with
    repeats counted in `taken`, and row_key, a hash of doc_id and text. The target of a source is met to half a block. The order of a
    source's documents depends on `seed` and the rows alone, so reruns agree. Texts without words
    take no part. Rows without a source form a source of their own.
    """
    checkpoint_root(spark)
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    sized = docs.select("doc_id", "source", key.alias("key"), word_count().alias("size"),
                        F.xxhash64("doc_id", "text").alias("row_key")).withColumn(
        "place", F.xxhash64(F.lit(seed), "row_key")).checkpoint()
    totals = sized.groupBy("key").agg(F.first("source").alias("source"), F.sum("size").alias("source_size"),
                                      F.count("*").alias("n_docs"))
    sources = source_targets(totals, weights, max_repeats, block_words).withColumn(
        "key", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).checkpoint()
    uses = schedule(spark, sources).groupBy("source_no", "block").agg(F.count("*").alias("uses"))

    runs = F.ceil(F.col("n_docs") / RUN_ROWS)
    run = F.floor((F.col("place") / F.lit(2.0 ** 64) + 0.5) * runs)
    placed = running_total(
        sized.join(sources.drop("source"), "key").withColumn("run", run)
        .withColumn("row", F.monotonically_increasing_id()).checkpoint(),
        "source_no", "run", ["place", "doc_id", "size", "row"], "size", "start")
    end = F.col("start") + F.col("size")
    pieces = (placed.where("size > 0").select("row", "source_no", "start", end.alias("end"), F.explode(
        F.sequence(F.floor(F.col("start") / block_words), F.floor((end - 1) / block_words))).alias("block"))
        .withColumn("words", F.least("end", (F.col("block") + 1) * block_words)
                    - F.greatest("start", F.col("block") * block_words)))
    taken = (pieces.join(uses, ["source_no", "block"]).groupBy("row")
             .agg(F.sum(F.col("words") * F.col("uses")).alias("taken")))
    return (placed.join(taken, "row", "left")
            .select("doc_id", "source", "size", "source_size", "target",
                    F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "row_key"))


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that the training mix takes of every document."""
    return mix_sources(spark, spark.read.parquet(f"{source_dir}/documents.parquet"))
