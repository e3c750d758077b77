"""Record layouts of the six topics, declared once.

Each layout lists its fields in wire order with a kind. Decoding, encoding,
schemas and malformed-record checks are all derived from these declarations.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Topic names the jobs read from and route to.
CLIENT_TOPIC = "client-topic"
ACCOUNT_TOPIC = "account-topic"
CARD_TOPIC = "card-topic"
BLACKLIST_TOPIC = "blacklist-topic"
TRANSFER_TOPIC = "transaction-transfer-topic"
TRANSFER_VALID_TOPIC = "transaction-transfer-topic-valid"
TRANSFER_INVALID_TOPIC = "transaction-transfer-topic-invalid"
CARD_TX_TOPIC = "transaction-card-topic"
CARD_TX_VALID_TOPIC = "transaction-card-topic-valid"
CARD_TX_INVALID_TOPIC = "transaction-card-topic-invalid"

# Spark types of the field kinds.
KIND_TYPES = {
    "text": T.StringType(),
    "double": T.DoubleType(),
    "int": T.IntegerType(),
    "yes": T.BooleanType(),
    "minute": T.TimestampType(),
}


@dataclass(frozen=True)
class Layout:
    """A positional comma-separated record.

    ``checks`` lists, in order, the fields whose parse failure makes the record
    malformed, with the reason reported for each. A record shorter than its
    field count is malformed (``too_few_fields``) only if the layout has checks.
    """

    name: str
    topic: str
    table: str
    fields: tuple[tuple[str, str], ...]
    key: str | None
    checks: tuple[tuple[str, str], ...] = field(default_factory=tuple)

    @property
    def names(self) -> list[str]:
        return [n for n, _ in self.fields]

    @property
    def width(self) -> int:
        return len(self.fields)

    def kind(self, name: str) -> str:
        return dict(self.fields)[name]

    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, KIND_TYPES[k]) for n, k in self.fields])


COMMON_FIELDS = (
    ("tx_id", "text"),
    ("transaction_date", "minute"),
    ("posting_date", "minute"),
    ("amount", "double"),
    ("currency", "text"),
    ("tx_type", "text"),
    ("variable_code", "text"),
    ("specific_code", "text"),
    ("constant_code", "text"),
)

TX_CHECKS = (
    ("transaction_date", "bad_transaction_date"),
    ("posting_date", "bad_posting_date"),
    ("amount", "bad_amount"),
)

CLIENT = Layout(
    name="client", topic=CLIENT_TOPIC, table="client_feed", key="client_id",
    fields=(("client_id", "text"), ("name", "text"), ("surname", "text"), ("age", "int"),
            ("gender", "text"), ("approved_overdraft", "yes"), ("client_limit", "double")),
    checks=(("age", "bad_age"), ("client_limit", "bad_limit")),
)

ACCOUNT = Layout(
    name="account", topic=ACCOUNT_TOPIC, table="account_feed", key="iban",
    fields=(("iban", "text"), ("account_type", "text"), ("balance", "double"),
            ("client_id", "text")),
)

CARD = Layout(
    name="card", topic=CARD_TOPIC, table="card_feed", key="card_number",
    fields=(("card_number", "text"), ("expiration", "text"), ("cvv", "text"),
            ("issuer", "text"), ("card_type", "text"), ("iban", "text")),
)

BLACKLIST = Layout(
    name="blacklist", topic=BLACKLIST_TOPIC, table="blacklist_feed", key="iban",
    fields=(("iban", "text"), ("blacklisted", "text")),
)

TRANSFER = Layout(
    name="transfer", topic=TRANSFER_TOPIC, table="transfer_feed", key="tx_id",
    fields=COMMON_FIELDS + (("creditor_iban", "text"), ("debtor_iban", "text")),
    checks=TX_CHECKS,
)

CARD_TX = Layout(
    name="card_tx", topic=CARD_TX_TOPIC, table="card_tx_feed", key=None,
    fields=COMMON_FIELDS + (("card_number", "text"), ("operation_code", "text"),
                            ("error_code", "text"), ("merchant_code", "text"),
                            ("client_id", "text")),
    checks=TX_CHECKS,
)

LAYOUTS = {lay.table: lay for lay in (CLIENT, ACCOUNT, CARD, BLACKLIST, TRANSFER, CARD_TX)}
