"""Topic messages with stand-ins for everything that names a person, account, card or transaction.

A stand-in is a keyed hash (HMAC-SHA-256) of the kind of name and its text. Equal texts get equal
stand-ins in all topics, so every join still works, and without the secret nobody can trace or even
guess-and-compare them. Only built-in functions run, and nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paywatch.functions.parsing import field, split_fields
from paywatch.sources.layouts import Layout

# The kind of name that a field holds.
KINDS = {"client_id": "client", "iban": "account", "creditor_iban": "account", "debtor_iban": "account",
         "card_number": "card", "tx_id": "transaction", "name": "name", "surname": "surname"}
REMOVED = {"cvv"}
# Texts that name nobody.
NOBODY = ("", "UNKNOWN")
BLOCK = 64


def stand_in(text: Column, kind: str, secret: bytes) -> Column:
    """A stand-in of 64 hexadecimal digits; empty text, ``UNKNOWN`` and NULL stay as they are."""
    if len(secret) > BLOCK:
        raise ValueError(f"a secret has at most {BLOCK} bytes")
    pad = lambda byte: F.lit(bytes(b ^ byte for b in secret.ljust(BLOCK, b"\0")))
    inner = F.unhex(F.sha2(F.concat(pad(0x36), F.concat(F.lit(f"{kind}:"), text).cast("binary")), 256))
    return F.when(text.isin(*NOBODY), text).otherwise(F.sha2(F.concat(pad(0x5C), inner), 256))


def pseudonymised(feed: DataFrame, layout: Layout, secret: bytes) -> DataFrame:
    """Messages of one topic with stand-ins in key and value; card codes become empty.

    Missing fields stay missing, and fields beyond the layout are dropped.
    """
    fields = split_fields(F.col("value").cast("string"))
    parts = []
    for i, name in enumerate(layout.names):
        part = field(fields, i)
        parts.append(stand_in(part, KINDS[name], secret) if name in KINDS
                     else F.when(part.isNotNull(), F.lit("")) if name in REMOVED else part)
    key = F.col("key").cast("string")
    return feed.select(
        (stand_in(key, KINDS[layout.key], secret) if layout.key else key).cast("binary").alias("key"),
        # Fields can only be missing at the end, where concat_ws leaves them out.
        F.concat_ws(",", *parts).cast("binary").alias("value"), "topic", "partition", "offset", "timestamp")
