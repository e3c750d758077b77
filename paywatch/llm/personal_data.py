"""Personal data in texts: exact formats, and looser candidates that boosted trees judge.

E-mail addresses, IP addresses, payment cards and phone numbers of exact form always count. Three
generators also propose anything that resembles an address, a number or a secret. Many proposals can
be confirmed or not, by a check digit, value ranges or the word before them. Gradient-boosted trees
learn from these what confirmed ones look like and where they stand, without seeing the checks, and
so judge the proposals that no rule covers.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.window import Window

from paywatch.session import new_work_dir

PRECISION = 0.95
CONTEXT = 24
# Rows that one task holds while the trees are trained.
TRAINED_TOGETHER = 100_000

LOCAL, DOMAIN = "A-Za-z0-9._%+-", "A-Za-z0-9-"
# Possessive repeats and the look behind keep the time linear in the text's length.
EXACT = {
    "email": (rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[{DOMAIN}]++(?:\.[{DOMAIN}]++)++", "@"),
    "ip": (r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}", "."),
    "card": (r"[0-9](?:[ -]?[0-9])++", ""),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", "+"),
}
PROPOSED = {
    "address": (r"(?:\G|(?<![^\s@]))[^\s@]++@[^\s@]++", "@"),
    "number": (r"[+(]?[0-9](?:[ ().-]{0,2}[0-9])++", ""),
    "secret": (r"[A-Za-z0-9+/_-]{16,}+", ""),
}
KINDS = [*EXACT, *PROPOSED]

CREDENTIAL = r"(?i)(?:token|secret|password|passwd|api.?key|credential)\W{0,5}\z"
MATCHES = "array<struct<kind: string, match: string, gap: int, head: string, before: string>>"

COUNTED = {"digits": "[^0-9]", "letters": r"[^\p{L}]", "capitals": r"[^\p{Lu}]", "spaces": "[^ ]", "dots": r"[^.]",
           "hyphens": "[^-]", "brackets": "[^()]", "signs": r"[^+@/_]"}
FEATURES = [*COUNTED, "kind_number", "length", "side_before", "side_after", "assigned"]


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _octets(text: Column) -> Column:
    """Whether four numbers with dots between them are at most 255 each."""
    parts = F.transform(F.split(text, r"\."), lambda p: F.regexp_replace(p, "^0+(?=[0-9])", ""))
    return (F.size(parts) == 4) & F.forall(parts, lambda p: (F.length(p) <= 3) & (p.try_cast("int") <= 255))


def _card(text: Column) -> Column:
    digits = _digits(text)
    return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)


def _matches(text: Column, kind: str, pattern: str, sign: str) -> Column:
    """All matches, each with the text before it, and last the text behind them all without a match."""
    gaps = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    listed = F.zip_with(found, gaps, lambda match, gap: F.struct(
        F.lit(kind).alias("kind"), match.alias("match"), F.length(gap).alias("gap"), F.left(gap, F.lit(1)).alias("head"),
        F.right(gap, F.lit(CONTEXT)).alias("before")))
    possible = F.contains(text, F.lit(sign)) & text.rlike("[0-9@]")
    return F.coalesce(F.when(possible, listed), F.array().cast(MATCHES))


def _spans(docs: DataFrame) -> DataFrame:
    """Matches of all patterns as rows with their place in the text, end exclusive."""
    rows = docs.select("row", F.posexplode("found").alias("i", "at")).select("row", "i", "at.*")
    ordered = Window.partitionBy("row", "kind").orderBy("i")
    end = F.sum(F.col("gap") + F.coalesce(F.length("match"), F.lit(0))).over(ordered)
    return (rows.withColumn("end", end).withColumn("after", F.lead("head").over(ordered)).where("match IS NOT NULL")
            .select("row", "kind", "match", "before", "after", (F.col("end") - F.length("match")).alias("start"), "end"))


def _holds() -> Column:
    """Whether a match of an exact format passes its checks."""
    kind, match = F.col("kind"), F.col("match")
    return (F.when(kind == "email", True).when(kind == "ip", _octets(match)).when(kind == "card", _card(match))
            .when(kind == "phone", F.length(_digits(match)).between(9, 15)).otherwise(False))


def _confirmed() -> Column:
    """Whether a check outside the trees' features speaks for a proposal."""
    kind, match = F.col("kind"), F.col("match")
    number = _card(match) | (match.startswith("+") & F.length(_digits(match)).between(9, 15)) | _octets(match)
    return F.when(kind == "address", match.rlike(EXACT["email"][0])).when(kind == "number", number).otherwise(
        F.col("before").rlike(CREDENTIAL))


def _worth_judging() -> Column:
    """Leaves out short numbers and plain words, which nobody would call personal."""
    kind, match = F.col("kind"), F.col("match")
    return F.when(kind == "number", F.length(_digits(match)) >= 7).when(
        kind == "secret", match.rlike("[0-9]") & match.rlike("[A-Za-z]")).otherwise(True)


def _side(text: Column) -> Column:
    return F.when(text == "", 0).when(text.rlike(r"\s"), 1).when(text.rlike(r"\p{L}"), 2).when(
        text.rlike("[0-9]"), 3).otherwise(4)


def _with_features(proposals: DataFrame) -> DataFrame:
    counts = {name: F.length(F.regexp_replace("match", rest, "")) for name, rest in COUNTED.items()}
    return proposals.withColumns({
        **counts, "kind_number": F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int"),
        "length": F.length("match"), "side_before": _side(F.right("before", F.lit(1))), "side_after": _side(F.col("after")),
        "assigned": F.col("before").rlike(r"[=:]\s*[\"']?\z").cast("int")})


def _thresholds(scored: DataFrame, precision: float) -> DataFrame:
    """The least score of each kind from which on held-out proposals were confirmed often enough."""
    steps = scored.groupBy("kind", "score").agg(F.sum(F.col("label") * F.col("n")).alias("good"), F.sum("n").alias("n"))
    above = Window.partitionBy("kind").orderBy(F.desc("score"))
    return (steps.select("kind", "score", (F.sum("good").over(above) / F.sum("n").over(above)).alias("precision"))
            .where(F.col("precision") >= precision).groupBy("kind").agg(F.min("score").alias("threshold")))


def _likely(proposals: DataFrame, precision: float, folder: str) -> DataFrame:
    """The proposals that trees, fitted to four fifths of all of them, find likely enough.

    Proposals with equal features are one row to the trees, weighted by their number.
    """
    spark = proposals.sparkSession
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    held_out = F.pmod(F.xxhash64("match", "before", "after", "row", "start"), F.lit(5)) == 0
    (_with_features(proposals).groupBy("kind", *FEATURES, _confirmed().cast("int").alias("label"), held_out.alias("held_out"))
     .agg(F.count(F.lit(1)).cast("double").alias("n")).write.parquet(f"{folder}/known"))
    known = vectors.transform(spark.read.parquet(f"{folder}/known"))
    learned = known.where("NOT held_out")
    tasks = learned.count() // TRAINED_TOGETHER + 1
    # The same rows in the same order give the same trees.
    learned = learned.repartition(tasks, *FEATURES).sortWithinPartitions(*FEATURES, "label")
    if len(learned.select("label").distinct().take(2)) < 2:
        return proposals.where("false").withColumn("score", F.lit(0.0))
    trees = GBTClassifier(maxIter=20, maxDepth=4, seed=1, checkpointInterval=-1, weightCol="n").fit(learned)
    score = lambda rows: trees.transform(rows).withColumn("score", vector_to_array("probability")[1])
    thresholds = _thresholds(score(known.where("held_out")), precision)
    # One row for each kind of proposal.
    return (score(vectors.transform(_with_features(proposals))).join(F.broadcast(thresholds), "kind")
            .where("score >= threshold").select(*proposals.columns, "score"))


def _apart(spans: DataFrame) -> DataFrame:
    """Of proposals that overlap each other, the likeliest; none that overlaps an exact match."""
    by_start = Window.partitionBy("row").orderBy("start", "end", "kind")
    before = by_start.rowsBetween(Window.unboundedPreceding, -1)
    joined = spans.withColumn("new", F.coalesce(F.col("start") >= F.max("end").over(before), F.lit(True)).cast("int"))
    best = F.max_by(F.struct("kind", "start", "end"), F.struct("score", F.col("end") - F.col("start"), -F.col("start")))
    return (joined.withColumn("place", F.sum("new").over(by_start)).groupBy("row", "place")
            .agg(best.alias("best"), F.max("score").alias("score")).where("score <= 1").select("row", "best.*"))


def _joined(spans: DataFrame, name: str) -> DataFrame:
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    listed = F.array_sort(F.collect_list(F.struct("start", order.alias("order"), "end", "kind")))
    return spans.groupBy("row").agg(F.array_join(F.transform(
        listed, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",").alias(name))


def find_personal_data(spark: SparkSession, docs: DataFrame, precision: float = PRECISION) -> DataFrame:
    """Spans of personal data in every text; one row per input row.

    `docs` has doc_id and text; other columns are ignored. Null and empty texts have no spans. Ids may
    repeat or be null. Returns doc_id, the numbers of exact matches (`n_email`, `n_ip`, `n_card`,
    `n_phone`), the hash of their list and `spans`, the list with accepted proposals. A list holds
    `kind:start:end` in characters from 0, end exclusive, by start.

    The trees learn from four fifths of the proposals of all texts, chosen by hash. A proposal is accepted
    from the score on at which `precision` of the others were confirmed, unless it overlaps an exact match. Without both confirmed and other proposals to learn from, none is accepted.
    """
    folder = new_work_dir(spark, "personal-data")
    text = F.coalesce("text", F.lit(""))
    found = F.concat(*[_matches(text, kind, *how) for kind, how in {**EXACT, **PROPOSED}.items()])
    (docs.select("doc_id", F.monotonically_increasing_id().alias("row"), found.alias("found"))
     .write.parquet(f"{folder}/matches"))
    texts = spark.read.parquet(f"{folder}/matches")
    _spans(texts).write.parquet(f"{folder}/spans")
    spans = spark.read.parquet(f"{folder}/spans")
    exact = spans.where(F.col("kind").isin(*EXACT) & _holds()).select("row", "kind", "start", "end")
    proposals = spans.where(F.col("kind").isin(*PROPOSED) & _worth_judging())
    # Exact matches outrank every proposal, whose scores end at 1.
    likely = _likely(proposals, precision, folder).select("row", "kind", "start", "end", "score")
    added = _apart(likely.unionByName(exact.withColumn("score", F.lit(2.0))))
    counts = exact.groupBy("row").agg(*[F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in EXACT])
    return (texts.select("row", "doc_id").join(counts, "row", "left").join(_joined(exact, "base"), "row", "left")
            .join(_joined(exact.unionByName(added), "spans"), "row", "left")
            .select("doc_id", *[F.coalesce(f"n_{k}", F.lit(0)).cast("bigint").alias(f"n_{k}") for k in EXACT],
                    F.sha2(F.coalesce("base", F.lit("")), 256).alias("base_sha256"),
                    F.coalesce("spans", F.lit("")).alias("spans")))


def documents_with_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in all documents."""
    return find_personal_data(spark, spark.read.parquet(f"{source_dir}/documents.parquet"))
