"""Host-level quality rules: documents fail on their own text or with the host they come from.

Document rules find short and self-repeating texts. Their failures are counted per host, each
host's failure rate is shrunk towards the rate of all hosts, and the hosts' verdicts are joined
back to the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from paywatch.session import checkpoint_root

MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5
MAX_SYMBOL_SHARE = 0.1
MAX_REPEATED_LINE_SHARE = 0.3
MAX_HOST_FAILURE = 0.5

BLANKS = "\t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"


def _with_repeated_words(measured: DataFrame) -> DataFrame:
    """Replaces `words` by `n_repeat_words`, the words in three-word runs that occur again.

    Most texts hold no run twice and need only the run hashes. In the others the hashes are sorted
    with their positions, so equal runs are neighbours; the sorted positions of those then tell how
    many words each run adds to the runs before it.
    """
    runs = F.expr("CASE WHEN size(words) < 4 THEN array() ELSE transform(sequence(0, size(words) - 3), "
                  "i -> xxhash64(words[i], words[i + 1], words[i + 2])) END")
    placed = F.expr("CASE WHEN size(array_distinct(runs)) < size(runs) "
                    "THEN sort_array(transform(runs, (h, i) -> struct(h, i))) ELSE array() END")
    again = F.expr("sort_array(transform(filter(placed, (p, k) -> p.h = get(placed, k - 1).h "
                   "OR p.h = get(placed, k + 1).h), p -> p.i))")
    covered = F.expr("aggregate(again, struct(-3 AS last, 0L AS n), "
                     "(a, i) -> struct(i AS last, a.n + least(3, i - a.last) AS n), a -> a.n)")
    return (measured.withColumn("runs", runs).drop("words").withColumn("placed", placed).drop("runs")
            .withColumn("again", again).drop("placed")
            .withColumn("n_repeat_words", covered).drop("again"))


def measure_documents(docs: DataFrame) -> DataFrame:
    """Counts what the document rules look at: five totals besides doc_id, source and the text's hash.

    Words are separated by ASCII white space. `word_chars` counts the code points in them,
    `n_symbols` the characters that markup and tables leave behind, `n_dup_lines` the lines with a
    word that equal an earlier line, and `n_repeat_words` the words inside three-word runs that the
    text holds twice or more. A null text counts as an empty one. Other columns are left out.
    """
    spaced = F.translate("text", BLANKS, " " * len(BLANKS))
    lines = F.filter(F.split("text", "\n"), lambda x: F.btrim(x, F.lit(BLANKS + " ")) != "")
    return _with_repeated_words(
        docs.select("doc_id", "source", F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("text_key", F.xxhash64("text"))
        .withColumn("words", F.array_remove(F.split(spaced, " "), ""))
        .withColumn("lines", lines)
        .select("doc_id", "source", "text_key", F.size("words").cast("long").alias("n_words"),
                F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
                (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
                (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"), "words"))


def host_verdicts(judged: DataFrame, max_failure: float = MAX_HOST_FAILURE) -> DataFrame:
    """Rejects hosts by their shrunk failure rate; one row per host.

    Takes documents with `source` and the boolean `failed`. The prior is a beta distribution with
    the mean and variance of the hosts' rates, less the variance that sampling alone gives. A host
    with few documents is thus judged mostly by what is usual, a large one by its own documents.
    Documents without a source belong to no host.
    """
    hosts = (judged.where("source IS NOT NULL").groupBy("source")
             .agg(F.count("*").alias("n"), F.sum(F.col("failed").cast("long")).alias("bad"))
             .withColumn("rate", F.col("bad") / F.col("n")))
    usual = hosts.agg(F.avg("rate").alias("mean"),
                      F.coalesce(F.var_samp("rate"), F.lit(0.0)).alias("spread"),
                      F.avg(1 / F.col("n")).alias("per_doc"))
    noise = F.col("mean") * (1 - F.col("mean"))
    excess = F.greatest(F.col("spread") - noise * F.col("per_doc"), noise * 1e-3, F.lit(1e-9))
    weight = F.greatest(noise / excess - 1, F.lit(1.0))
    prior = usual.select((F.col("mean") * weight).alias("prior_bad"), weight.alias("prior_n"))
    shrunk = (F.col("bad") + F.col("prior_bad")) / (F.col("n") + F.col("prior_n"))
    return (hosts.crossJoin(F.broadcast(prior))
            .select("source", F.col("n").alias("host_documents"), shrunk.alias("host_failure"),
                    (shrunk > max_failure).alias("host_rejected")))


def judge_documents(spark: SparkSession, docs: DataFrame, min_words: int = MIN_WORDS,
                    max_repeated_share: float = MAX_REPEATED_SHARE,
                    max_host_failure: float = MAX_HOST_FAILURE) -> DataFrame:
    """Judges every document by its own rules and by its host; one row per input row.

    `base_failed` marks texts that are too short or repeat themselves. For the host's rate a text
    also counts as failed with many symbols or repeated lines. `kept` is false for a failed text and
    for all documents of a rejected host. Repeated rows are judged alike; a document without a
    source is judged by its text alone; an empty table gives no rows. `text_key`, a hash of the text,
    tells rows with equal ids apart.
    """
    checkpoint_root(spark)
    measured = measure_documents(docs).withColumn(
        "base_failed", (F.col("n_words") < min_words)
        | (F.col("n_repeat_words") > max_repeated_share * F.col("n_words"))).checkpoint()
    failed = (F.col("base_failed") | (F.col("n_symbols") > MAX_SYMBOL_SHARE * F.col("word_chars"))
              | (F.col("n_dup_lines") * MIN_WORDS > MAX_REPEATED_LINE_SHARE * F.col("n_words") * 10))
    verdicts = host_verdicts(measured.select("source", failed.alias("failed")),
                             max_host_failure).checkpoint()
    rejected = F.coalesce("host_rejected", F.lit(False))
    return (measured.join(verdicts, "source", "left")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", (~F.col("base_failed") & ~rejected).alias("kept"),
                    "host_failure", rejected.alias("host_rejected"), "text_key"))


def judged_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality verdict of every document, with the measures it rests on."""
    return judge_documents(spark, spark.read.parquet(f"{source_dir}/documents.parquet"))
