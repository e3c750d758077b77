"""How likely a card transaction is to fail, learned from earlier ones.

A logistic regression weighs how often transactions of the same kind and of the same client failed
before, the amount, and the client's limit. A stored model consists of the weights and the shares they
go with, so new transactions are scored without reading old ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paywatch.operators.skew import lookup_join

KIND = ["operation_code", "tx_type"]
FEATURES = ["kind_odds", "client_odds", "amount_size", "over_limit", "overdraft"]
# Weights that give the share of the same kind of transaction, for when there is nothing to learn from.
PLAIN = [1.0, 0.0, 0.0, 0.0, 0.0]
# A share counts as if this many more transactions had failed at the usual rate.
KIND_WEIGHT, CLIENT_WEIGHT = 1.0, 20.0
RECENT = dt.timedelta(days=7)


def _usual(past: DataFrame) -> float:
    """The share of all transactions that failed; one half without any."""
    return past.agg(F.coalesce(F.avg(F.col("failed").cast("int")), F.lit(0.5))).first()[0]


def _shares(past: DataFrame, keys: list[str], weight: float, usual: float, name: str) -> DataFrame:
    share = (F.count_if("failed") + usual * weight) / (F.count(F.lit(1)) + weight)
    return past.groupBy(*keys).agg(share.alias(name))


def _odds(share: str, usual: float) -> Column:
    kept = F.least(F.greatest(F.coalesce(share, F.lit(usual)), F.lit(1e-4)), F.lit(1 - 1e-4))
    return F.log(kept / (1 - kept))


def _with_features(card_tx: DataFrame, clients: DataFrame, kinds: DataFrame, owners: DataFrame,
                   usual: float) -> DataFrame:
    """Transactions with their features; a client without history or record counts as usual."""
    records = clients.select(F.col("client_id").alias("__client"), "client_limit", "approved_overdraft").join(
        owners.withColumnRenamed("client_id", "__client"), "__client", "full")
    finite = F.when(F.abs("amount") < float("inf"), F.abs("amount")).otherwise(0.0)
    flag = lambda condition: F.coalesce(condition.cast("double"), F.lit(0.0))
    return lookup_join(card_tx.join(kinds, KIND, "left"), records, "client_id", "__client", "left", derived=True).withColumns({
        "kind_odds": _odds("kind_share", usual), "client_odds": _odds("client_share", usual),
        "amount_size": F.log1p(finite), "over_limit": flag(F.col("amount") > F.col("client_limit")),
        "overdraft": flag(F.col("approved_overdraft"))})


def train_failure_model(past: DataFrame, clients: DataFrame, until: dt.datetime, path: str) -> None:
    """Learn from ``past``, all of it before ``until``, and store the model at ``path``.

    ``past`` has client_id, transaction_date, operation_code, tx_type, amount and failed; ``clients`` has
    one record for each client. The weights come from the last week and shares of the time before, so
    that no transaction explains itself; the stored shares are those of all of ``past``.
    """
    spark = past.sparkSession
    recent = F.col("transaction_date") >= F.lit(until - RECENT)
    before, usual = past.where(~recent), _usual(past)
    learned = _with_features(past.where(recent), clients, _shares(before, KIND, KIND_WEIGHT, usual, "kind_share"),
                             _shares(before, ["client_id"], CLIENT_WEIGHT, usual, "client_share"), usual)
    examples = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(learned).select(
        "features", F.col("failed").cast("int").alias("label"))
    weights, intercept = PLAIN, 0.0
    if len(examples.select("label").distinct().take(2)) == 2:
        fitted = LogisticRegression(regParam=1e-4).fit(examples)
        weights, intercept = fitted.coefficients.toArray().tolist(), fitted.intercept
    _shares(past, KIND, KIND_WEIGHT, usual, "kind_share").write.parquet(f"{path}/kinds")
    _shares(past, ["client_id"], CLIENT_WEIGHT, usual, "client_share").write.parquet(f"{path}/clients")
    spark.createDataFrame([(usual, intercept, weights)], "usual double, intercept double, weights array<double>") \
        .write.parquet(f"{path}/weights")


def with_failure_risk(spark: SparkSession, card_tx: DataFrame, clients: DataFrame, path: str) -> DataFrame:
    """Adds ``risk``, from 0 to 1 and never NULL, by the model stored at ``path``."""
    model = spark.read.parquet(f"{path}/weights").first()
    rows = _with_features(card_tx, clients, spark.read.parquet(f"{path}/kinds"), spark.read.parquet(f"{path}/clients"),
                          model.usual)
    odds = sum((F.col(name) * weight for name, weight in zip(FEATURES, model.weights)), F.lit(model.intercept))
    return rows.select(*card_tx.columns, (1 / (1 + F.exp(-odds))).alias("risk"))
