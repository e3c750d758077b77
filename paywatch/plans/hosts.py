"""Quality of crawled documents by web host."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paywatch.session import apply_job_settings
from paywatch.sources.feeds import table_path

BEFORE, AFTER = "2026-06", "2026-10"
LEAST_Z = 3.0


def host_of(url: Column) -> Column:
    """Host of an address in lower case, without user name and port; empty if there is none."""
    place = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.lower(F.regexp_replace(F.regexp_replace(place, r"(?s)\A.*@", ""), r"(?s):.*\z", ""))


def looks_damaged() -> Column:
    """True for texts that are missing, short or mostly without letters."""
    words = F.regexp_count("text", F.lit(r"[^ \t\r\n]++"))
    # From a word's first letter to its end, so each word with a letter counts once.
    with_letters = F.regexp_count("text", F.lit(r"\p{L}[^ \t\r\n]*+"))
    return F.col("text").isNull() | (words < 50) | (100 * with_letters < 80 * words)


def host_quality_drift(spark: SparkSession, source_dir: str, before: str = BEFORE, after: str = AFTER,
                       rejects: Column | None = None, least_z: float = LEAST_Z) -> DataFrame:
    """Hosts whose share of rejected documents changed between two crawls by more than chance.

    ``rejects`` is true for a rejected document; the default is ``looks_damaged``. A host's documents
    are counted before the shuffle, so the largest host costs no more than others.
    """
    apply_job_settings(spark)
    docs = spark.read.parquet(table_path(source_dir, "crawl_documents")).where(F.col("crawl").isin(before, after))
    marked = docs.select(host_of(F.col("url")).alias("host"), (F.col("crawl") == after).alias("later"),
                         F.coalesce(looks_damaged() if rejects is None else rejects, F.lit(False)).alias("rejected"))
    counts = marked.where("host != ''").groupBy("host").agg(
        F.count_if(~F.col("later")).alias("documents_before"), F.count_if(~F.col("later") & F.col("rejected")).alias("rejected_before"),
        F.count_if("later").alias("documents_after"), F.count_if(F.col("later") & F.col("rejected")).alias("rejected_after"))
    changed = counts.where("documents_before > 0 AND documents_after > 0 "
                           "AND rejected_before * documents_after != rejected_after * documents_before")
    p = (F.col("rejected_before") + F.col("rejected_after")) / (F.col("documents_before") + F.col("documents_after"))
    drift = F.col("rejected_after") / F.col("documents_after") - F.col("rejected_before") / F.col("documents_before")
    z = drift / F.sqrt(p * (1 - p) * (1 / F.col("documents_before") + 1 / F.col("documents_after")))
    return changed.withColumn("z", z).where(F.abs("z") >= least_z)


HOST_QUALITY_DRIFT_SQL = r"""
WITH d AS (
  SELECT lower(regexp_replace(regexp_replace(regexp_extract(url, '(?s)^.*?://([^/?#]*)', 1), '(?s)^.*@', ''), '(?s):.*$', '')) AS host,
         crawl, text, list_filter(string_split_regex(text, '[ \t\r\n]+'), lambda w: w <> '') AS words
  FROM crawl_documents WHERE crawl IN ('2026-06', '2026-10')
), r AS (
  SELECT host, crawl = '2026-10' AS later,
         text IS NULL OR len(words) < 50
         OR 100 * len(list_filter(words, lambda w: regexp_matches(w, '\p{L}'))) < 80 * len(words) AS bad
  FROM d WHERE host <> ''
), c AS (
  SELECT host, count(*) FILTER (NOT later) AS documents_before, count(*) FILTER (NOT later AND bad) AS rejected_before,
         count(*) FILTER (later) AS documents_after, count(*) FILTER (later AND bad) AS rejected_after
  FROM r GROUP BY host
), z AS (
  SELECT *, (rejected_before + rejected_after) / (documents_before + documents_after) AS p,
         rejected_after / documents_after - rejected_before / documents_before AS drift
  FROM c WHERE documents_before > 0 AND documents_after > 0
)
SELECT host, documents_before, rejected_before, documents_after, rejected_after,
       drift / sqrt(p * (1 - p) * (1 / documents_before + 1 / documents_after)) AS z
FROM z WHERE drift <> 0 AND abs(drift / sqrt(p * (1 - p) * (1 / documents_before + 1 / documents_after))) >= 3"""
