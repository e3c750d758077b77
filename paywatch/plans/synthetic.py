"""Synthetic-table jobs, sized like the feeds they sit beside.

By default a job sizes its output from the topic dumps in the same folder (number
of distinct clients, number of transfer or card transaction rows), so a generated
data set grows with the real one and can stand in for it in load tests. With ``n``
given, the rows depend on the parameters alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from paywatch.operators import synthetic as syn
from paywatch.session import apply_job_settings
from paywatch.sources.feeds import read_feed, read_name_lists

SEED = 42
# Period the generated transactions cover (the feeds' own period).
PERIOD = syn.TimeWindow(dt.datetime(2026, 3, 2), dt.datetime(2026, 3, 30))
# How many transactions of a kind a client makes in a data set whose size is given.
TRANSACTIONS_PER_CLIENT = 16


def population_like(spark: SparkSession, source_dir: str, seed: int = SEED,
                    n: int | None = None) -> syn.Population:
    """``n`` clients, or as many as the client feed carries distinct keys (at least two)."""
    if n is None:
        n = max(read_feed(spark, source_dir, "client_feed").select("key").distinct().count(), 2)
    return syn.Population(n, seed)


def _traffic(spark: SparkSession, source_dir: str, table: str, n: int | None, seed: int,
             clients: int | None) -> tuple[syn.Population, int]:
    """Clients and number of transactions; a given ``n`` makes both independent of the feeds."""
    if n is None:
        n = read_feed(spark, source_dir, table).count()
    elif clients is None:
        clients = max(n // TRANSACTIONS_PER_CLIENT, 2)
    return population_like(spark, source_dir, seed, clients), n


def generate_clients(spark: SparkSession, source_dir: str, n: int | None = None,
                     seed: int = SEED) -> DataFrame:
    """``n`` synthetic clients, named from the word lists; by default as many as the client feed has."""
    apply_job_settings(spark)
    return syn.generate_clients(spark, read_name_lists(spark, source_dir),
                                population_like(spark, source_dir, seed, n))


def generate_accounts(spark: SparkSession, source_dir: str, n: int | None = None,
                      seed: int = SEED) -> DataFrame:
    """One to three synthetic accounts for each of ``n`` generated clients."""
    apply_job_settings(spark)
    return syn.generate_accounts(spark, population_like(spark, source_dir, seed, n))


def generate_cards(spark: SparkSession, source_dir: str, n: int | None = None,
                   seed: int = SEED) -> DataFrame:
    """One to three synthetic cards per account of ``n`` generated clients."""
    apply_job_settings(spark)
    return syn.generate_cards(spark, population_like(spark, source_dir, seed, n))


def generate_transfers(spark: SparkSession, source_dir: str, n: int | None = None, seed: int = SEED,
                       start: dt.datetime = PERIOD.start, end: dt.datetime = PERIOD.end,
                       clients: int | None = None) -> DataFrame:
    """``n`` synthetic transfers between generated accounts; by default as many as the transfer feed has."""
    apply_job_settings(spark)
    population, n = _traffic(spark, source_dir, "transfer_feed", n, seed, clients)
    return syn.generate_transfers(spark, population, n, syn.TimeWindow(start, end))


def generate_card_transactions(spark: SparkSession, source_dir: str, n: int | None = None, seed: int = SEED,
                               start: dt.datetime = PERIOD.start, end: dt.datetime = PERIOD.end,
                               clients: int | None = None) -> DataFrame:
    """``n`` synthetic card transactions with consistent error codes; by default as many as the card feed has."""
    apply_job_settings(spark)
    population, n = _traffic(spark, source_dir, "card_tx_feed", n, seed, clients)
    return syn.generate_card_transactions(spark, population, n, syn.TimeWindow(start, end))
