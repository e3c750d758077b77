"""Phrases of two to five words that belong together, from an FM-index over the words of each shard.

A shard holds the words of some documents of one language as numbers. Its Burrows-Wheeler transform
gives, for every phrase, an interval of suffixes that begin with it. The phrases one word longer are
found from the intervals of both their parts: the last-to-first step adds a word on the left, and the
part of an interval that shares one more word adds it on the right. Shards send the counts of the
phrases whose parts are frequent in the whole corpus, and the counts are summed. Most of these phrases
are rare, so they travel sorted and compressed, as the numbers of their words among the frequent ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.window import Window

from paywatch.llm.words import LOWER, byte_set, mix, span_hashes, text_chunks, word_spans
from paywatch.session import new_work_dir, ship_package

LONGEST = 5
COMMON = 100
TOP = 2000
SHARD_WORDS = 1 << 19
BLOCK_WORDS = 1 << 21
FILTER_BITS = 26
UNKNOWN = "und"

PIECE_ENDS = byte_set(*b".,;:!?", *range(0x0A, 0x0E))
WORD_BYTES = ~(PIECE_ENDS | byte_set(0x20, 0x09))

SHARDS = "lang string, n_words bigint, bwt binary, hashes binary, vocabulary array<string>"
COUNTS = "lang string, words binary, n bigint"
PACKED = "lang string, block bigint, size bigint, phrases binary"


def _strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    offsets = np.append(0, np.cumsum(ends - starts))
    at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[at]))


def _pieces(column: pa.Array) -> Iterator[tuple[np.ndarray, int, np.ndarray, pa.Array]]:
    """Word hashes with a 0 after each piece, the number of words, and the distinct words with their hashes."""
    for _, data, offsets in text_chunks(column):
        data = LOWER[data]
        starts, ends, firsts = word_spans(data, offsets, WORD_BYTES)
        hashes = span_hashes(data, starts, ends)
        breaks = np.append(0, np.cumsum(PIECE_ENDS[data]))[starts]
        last = np.append(breaks[1:] != breaks[:-1], True)[:len(starts)]
        last[firsts[1:][firsts[1:] > 0] - 1] = True
        found, at = np.unique(hashes, return_index=True)
        yield (np.insert(hashes, np.flatnonzero(last) + 1, 0), len(hashes), found,
               _strings(data, starts[at], ends[at]))


def _ranks(keys: np.ndarray) -> np.ndarray:
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    out = np.empty(len(keys), np.int64)
    out[order] = np.append(0, np.cumsum(keys[1:] != keys[:-1]))
    return out


def transform(symbols: np.ndarray, depth: int) -> np.ndarray:
    """The Burrows-Wheeler transform of a text that ends in 0, with suffixes sorted by `depth` symbols.

    Intervals of phrases up to that length are the same as with fully sorted suffixes.
    """
    order, length = symbols.astype(np.int64), 1
    while length < depth:
        step = min(length, depth - length)
        after = np.append(order[step:], np.zeros(step, np.int64))[:len(order)]
        order = _ranks(order * (order.max() + 1) + after)
        length += step
    return symbols[np.argsort(order, kind="stable") - 1]


def _shard(lang: str, parts: list[tuple], longest: int) -> pa.RecordBatch:
    hashes, symbols = np.unique(np.concatenate([p[0] for p in parts] + [np.zeros(1, np.uint64)]),
                                return_inverse=True)
    found, at = np.unique(np.concatenate([p[2] for p in parts]), return_index=True)
    vocabulary = pa.concat_arrays([p[3] for p in parts]).take(pa.array(at)).cast(pa.string())
    bwt = transform(symbols.astype(np.int32), longest)
    return pa.record_batch(
        [pa.array([lang]), pa.array([sum(p[1] for p in parts)]), pa.array([bwt.tobytes()], pa.binary()),
         pa.array([hashes.tobytes()], pa.binary()),
         pa.ListArray.from_arrays(pa.array([0, len(found)], pa.int32()), vocabulary)],
        names=["lang", "n_words", "bwt", "hashes", "vocabulary"])


def build_shards(docs: DataFrame, longest: int = LONGEST, shard_words: int = SHARD_WORDS) -> DataFrame:
    """One row per shard: its language, number of words, transform, and distinct words by hash.

    A task closes its shards when they hold `shard_words` words together, so memory depends on that
    and on the longest document.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_shards: dict[str, list[tuple]] = {}
        held = 0
        for batch in batches:
            langs = batch["lang"].dictionary_encode()
            for code, lang in enumerate(langs.dictionary.to_pylist()):
                for part in _pieces(batch["text"].filter(pc.equal(langs.indices, code))):
                    if part[1]:
                        open_shards.setdefault(lang, []).append(part)
                        held += part[1]
                    if held >= shard_words:
                        yield from (_shard(*shard, longest) for shard in open_shards.items())
                        open_shards, held = {}, 0
        yield from (_shard(*shard, longest) for shard in open_shards.items())

    return (docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text")
            .where("text IS NOT NULL").mapInArrow(run, SHARDS))


def _bits(words: np.ndarray, bits: int) -> np.ndarray:
    found = np.zeros(len(words), np.uint64)
    for column in words.T:
        found = mix(found + column)
    return (found >> np.uint64(64 - bits)).astype(np.int64)


def extend(bwt: np.ndarray, hashes: np.ndarray, known: np.ndarray,
           filters: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers and counts of the distinct phrases of two words more than there are filters, in order.

    `known` has a 0 and then the sorted hashes of the frequent words; a word's number is its place there.
    A filter is a bitmap of the phrases that may be frequent, for two words, three words and so on.
    Only phrases whose parts are all known or pass are returned.
    """
    numbers = np.searchsorted(known, hashes)
    numbers[known.take(numbers, mode="clip") != hashes] = 0
    numbers = numbers.astype(np.uint32)
    order = np.argsort(bwt, kind="stable").astype(np.int32)
    first = bwt[order]
    changed = np.append(True, first[1:] != first[:-1])
    starts = np.flatnonzero(changed)
    words = numbers[first[starts]]
    alive = words != 0
    words = words[alive][:, None]
    for bitmap in [None, *filters]:
        if bitmap is not None:
            place = _bits(known[words], len(bitmap).bit_length() + 2)
            frequent = (bitmap[place >> 3] >> (place & 7)) & 1 == 1
            alive[alive] = frequent
            words = words[frequent]
        slot = np.cumsum(alive, dtype=np.int32) - 1
        begins = np.zeros(len(bwt), np.int32)
        begins[starts[1:]] = 1
        group = np.cumsum(begins, dtype=np.int32)
        left = group[order]
        starts = np.flatnonzero(changed | np.append(True, left[1:] != left[:-1]))
        rest = left[starts]
        alive = alive[rest] & alive[group[starts]]
        words = np.column_stack([numbers[first[starts[alive]]], words[slot[rest[alive]]]])
    return words, np.diff(np.append(starts, len(bwt)))[alive]


def pack(words: np.ndarray, counts: np.ndarray) -> bytes:
    """Phrases in order and their counts, compressed. Neighbours differ little, so their differences are kept."""
    rows = np.column_stack([np.diff(words, axis=0, prepend=0), counts]).astype("<u4")
    return pa.compress(rows.view(np.uint8).T.tobytes(), "zstd", asbytes=True)


def unpack(packed: pa.Buffer, size: int, length: int) -> np.ndarray:
    """A row for each of `size` phrases of `length` words: its word numbers, then its count."""
    data = np.frombuffer(pa.decompress(packed, size * (length + 1) * 4, "zstd"), np.uint8)
    rows = np.ascontiguousarray(data.reshape(-1, size).T).view("<u4")
    np.cumsum(rows[:, :-1], axis=0, dtype=np.uint32, out=rows[:, :-1])
    return rows


def _keys(words: np.ndarray) -> pa.Array:
    """The word hashes of each phrase as one binary value."""
    offsets = np.arange(len(words) + 1, dtype=np.int32) * (words.shape[1] * 8)
    return pa.Array.from_buffers(pa.binary(), len(words),
                                 [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(words))])


def _word_counts(shards: DataFrame) -> DataFrame:
    """How often each word occurs in each language."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, bwt, hashes in zip(*(batch[c] for c in ("lang", "bwt", "hashes"))):
                words = np.frombuffer(hashes.as_buffer(), np.uint64)[1:, None]
                counts = np.bincount(np.frombuffer(bwt.as_buffer(), np.int32))[1:]
                yield pa.record_batch([pa.array([lang.as_py()] * len(words), pa.string()), _keys(words),
                                       pa.array(counts)], names=["lang", "words", "n"])

    return (shards.select("lang", "bwt", "hashes").mapInArrow(run, COUNTS)
            .groupBy("lang", "words").agg(F.sum("n").alias("n")))


def packed_counts(shards: DataFrame, known, filters: list, blocks: int) -> DataFrame:
    """The counts that `extend` finds in each shard, packed and dealt out over `blocks` blocks by phrase."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, bwt, hashes in zip(*(batch[c] for c in ("lang", "bwt", "hashes"))):
                words, counts = extend(np.frombuffer(bwt.as_buffer(), np.int32),
                                       np.frombuffer(hashes.as_buffer(), np.uint64),
                                       known.value, [f.value for f in filters])
                block = _bits(known.value[words], 32) % blocks
                order = np.argsort(block, kind="stable")
                words, counts = words[order], counts[order]
                found, starts = np.unique(block[order], return_index=True)
                ends = np.append(starts[1:], len(words))[:len(found)]
                yield pa.record_batch(
                    [pa.array([lang.as_py()] * len(found), pa.string()), pa.array(found), pa.array(ends - starts),
                     pa.array([pack(words[a:b], counts[a:b]) for a, b in zip(starts, ends)], pa.binary())],
                    names=["lang", "block", "size", "phrases"])

    return shards.select("lang", "bwt", "hashes").mapInArrow(run, PACKED)


def _common_phrases(packed: DataFrame, known, length: int, common: int) -> DataFrame:
    """Phrases of `length` words that occur at least `common` times in all shards together."""
    names = [f"word{i}" for i in range(length)]

    def run(key: tuple, parts: pa.Table) -> pa.Table:
        rows = np.concatenate([unpack(phrases.as_buffer(), size.as_py(), length)
                               for phrases, size in zip(parts["phrases"], parts["size"])])
        sums = (pa.table([pa.array(np.ascontiguousarray(column)) for column in rows.T], names=[*names, "n"])
                .group_by(names, use_threads=False).aggregate([("n", "sum")]).filter(pc.field("n_sum") >= common))
        words = np.column_stack([sums[name].to_numpy() for name in names])
        return pa.table([pa.array([key[0].as_py()] * len(words), pa.string()), _keys(known.value[words]),
                         sums["n_sum"].cast(pa.int64())], names=["lang", "words", "n"])

    return packed.groupBy("lang", "block").applyInArrow(run, COUNTS)


def _known(counts: DataFrame) -> np.ndarray:
    """A 0 and then the sorted hashes of the words."""
    words = counts.select("words").distinct().toArrow()["words"].cast(pa.binary(8)).combine_chunks()
    return np.sort(np.append(np.zeros(1, np.uint64), words.view(pa.uint64()).to_numpy()))


def _filter_of(frequent: DataFrame, bits: int) -> np.ndarray:
    """A bitmap of fixed size in which every frequent phrase has its bit set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [np.frombuffer(w.as_buffer(), np.uint64) for w in batch["words"]]
            if words:
                yield pa.record_batch([pa.array(_bits(np.stack(words), bits) + 1)], names=["place"])

    blocks = (frequent.select("words").mapInArrow(run, "place bigint")
              .groupBy(F.bitmap_bucket_number("place").alias("block"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bitmap")).collect())
    out = np.zeros((1 << bits) // 8, np.uint8)
    for block, bitmap in blocks:
        out[(block - 1) * len(bitmap):block * len(bitmap)] = np.frombuffer(bitmap, np.uint8)
    return out


def _names(shards: DataFrame, known) -> DataFrame:
    """The text of every known word, by its hash."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for hashes, vocabulary in zip(batch["hashes"], batch["vocabulary"]):
                found = np.frombuffer(hashes.as_buffer(), np.uint64)[1:]
                at = np.flatnonzero(known.value.take(np.searchsorted(known.value, found), mode="clip") == found)
                yield pa.record_batch([_keys(found[at, None]), vocabulary.values.take(pa.array(at))],
                                      names=["word", "text"])

    return shards.select("hashes", "vocabulary").mapInArrow(run, "word binary, text string").distinct()


def _unextended(phrases: DataFrame) -> DataFrame:
    """Phrases without a longer one that occurs as often."""
    longer = phrases.where("size > 2")
    inner = [longer.select("lang", F.expr(part).alias("words"), "a")
             for part in ("substring(words, 1, 8 * (size - 1))", "substring(words, 9)")]
    return phrases.join(inner[0].unionAll(inner[1]).distinct(), ["lang", "words", "a"], "left_anti")


def _scored(phrases: DataFrame, counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Phrases with the cut that gives the least score."""
    part = lambda name, n: counts.select("lang", F.col("words").alias(name), F.col("n").alias(n))
    cuts = (phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
            .withColumn("left", F.expr("substring(words, 1, 8 * k)"))
            .withColumn("right", F.expr("substring(words, 8 * k + 1)")))
    score = "CAST(a AS DECIMAL(19,0)) * n * 1000 DIV (CAST(l AS DECIMAL(19,0)) * r)"
    return (cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
            .join(totals, "lang").withColumn("score", F.expr(score))
            .groupBy("lang", "words", "size", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
            .select("lang", "words", "size", "a", "n", "cut.score", "cut.l", "cut.r"))


def _spelled(phrases: DataFrame, names: DataFrame) -> DataFrame:
    place = F.explode(F.expr("transform(sequence(0, size - 1), i -> struct(i, substring(words, 8 * i + 1, 8) AS word))"))
    texts = (phrases.select("lang", "words", place.alias("at")).select("lang", "words", "at.*").join(names, "word")
             .groupBy("lang", "words").agg(F.array_sort(F.collect_list(F.struct("i", "text"))).alias("texts"))
             .select("lang", "words", F.array_join("texts.text", " ").alias("phrase")))
    return phrases.join(texts, ["lang", "words"])


def mine_phrases(spark: SparkSession, docs: DataFrame, common: int = COMMON, top: int = TOP,
                 longest: int = LONGEST, shard_words: int = SHARD_WORDS,
                 filter_bits: int = FILTER_BITS) -> DataFrame:
    """The `top` phrases of each language by how much more often they occur than their parts suggest.

    `docs` has text and lang; null languages count as `und`, null and empty texts have no words, and
    other columns are ignored. Repeated rows count each time. Letters A to Z are taken in lower case.
    A phrase has 2 to `longest` words, lies between two punctuation marks or line ends and occurs at
    least `common` times. Its score is 1000 * a * n / (l * r), rounded down, for the cut into l and r
    occurrences that makes it least. A phrase that always continues in the same way gives way to the
    longer one. Returns lang, rank, phrase, a, l, r, n and score; ties go to the more frequent phrase,
    then to the first in byte order. Tables without phrases give no rows.

    The filter of frequent phrases has a fixed size of 2^`filter_bits` bits. When it fills up, more
    phrases are counted in vain, but none is missed. Each task also holds the hashes of all words that
    occur at least `common` times, 8 bytes each.
    """
    folder = new_work_dir(spark, "phrases")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    shards = stored(build_shards(docs, longest, shard_words), "shards")
    totals = shards.groupBy("lang").agg(F.sum("n_words").alias("n"))
    blocks = (totals.agg(F.sum("n")).first()[0] or 0) // BLOCK_WORDS + 1
    counts = stored(_word_counts(shards).where(F.col("n") >= common), "length=1")
    known = spark.sparkContext.broadcast(_known(counts))
    filters = []
    for k in range(2, longest + 1):
        if k > 2:
            last = spark.read.parquet(f"{folder}/length={k - 1}")
            filters.append(spark.sparkContext.broadcast(_filter_of(last, filter_bits)))
        packed = packed_counts(shards, known, filters, blocks)
        counts = counts.unionAll(stored(_common_phrases(packed, known, k, common), f"length={k}"))
    names = stored(_names(shards, known), "names")
    for used in [known, *filters]:
        used.unpersist()

    phrases = (counts.where("length(words) > 8")
               .select("lang", "words", (F.length("words") / 8).cast("int").alias("size"), F.col("n").alias("a")))
    ranked = _spelled(_scored(_unextended(phrases), counts, totals), names).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")))
    return ranked.where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def collocated_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The phrases of each language in all documents whose words belong together."""
    return mine_phrases(spark, spark.read.parquet(f"{source_dir}/documents.parquet"))
