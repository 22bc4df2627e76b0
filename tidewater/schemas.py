"""Schemas of the captured source tables, their change envelope and the broker record.

The four source tables are keyed by a text ``id``.  Their change records carry
row images whose timestamp fields are epoch microseconds.  A ``TableSpec``
describes one table; every operator takes specs as arguments, so a new table
needs a new spec, not new code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Server name that prefixes every topic: <server>.<schema>.<table>.
DEFAULT_SERVER = "lojadb"

# Length limit of the source tables' VARCHAR columns.
VARCHAR_LIMIT = 255

# Statuses a payment may hold (the source table's CHECK constraint).
PAYMENT_STATUSES = ("Pago", "Rejeitado", "Expirado")

# Operation codes of a change event: snapshot read, create, update, delete.
OPS = ("r", "c", "u", "d")

RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])
RECORD_COLUMNS = [f.name for f in RECORD_SCHEMA.fields]

SOURCE_SCHEMA = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("connector", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("snapshot", T.StringType()),
    T.StructField("db", T.StringType()),
    T.StructField("sequence", T.StringType()),
    T.StructField("schema", T.StringType()),
    T.StructField("table", T.StringType()),
    T.StructField("txId", T.LongType()),
    T.StructField("lsn", T.LongType()),
    T.StructField("xmin", T.LongType()),
])

TRANSACTION_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("total_order", T.LongType()),
    T.StructField("data_collection_order", T.LongType()),
])


@dataclass(frozen=True)
class TableSpec:
    """One captured table: where its changes arrive and what its rows hold."""

    schema: str
    table: str
    row: T.StructType
    key: str = "id"
    server: str = DEFAULT_SERVER
    # Columns whose export text must fit an INT, and those holding timestamps.
    int_columns: tuple = field(default=())
    ts_columns: tuple = field(default=())

    @property
    def name(self) -> str:
        return f"{self.schema}.{self.table}"

    @property
    def topic(self) -> str:
        return f"{self.server}.{self.schema}.{self.table}"

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.row.fields]

    @property
    def export_schema(self) -> T.StructType:
        """The table as a text export: every column a string."""
        return T.StructType([T.StructField(c, T.StringType()) for c in self.columns])


def _row(*cols) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in cols])


S, I, L = T.StringType(), T.IntegerType(), T.LongType()

USERS = TableSpec("usuario", "usuario", _row(
    ("id", S), ("nome", S), ("sobrenome", S), ("idade", I), ("telefone", S), ("email", S),
    ("created_at", L), ("updated_at", L)),
    int_columns=("idade",), ts_columns=("created_at", "updated_at"))

ADDRESSES = TableSpec("usuario", "endereco", _row(
    ("id", S), ("usuario_id", S), ("rua_logradouro", S), ("numero", I), ("cidade", S),
    ("estado", S), ("pais", S), ("created_at", L), ("updated_at", L)),
    int_columns=("numero",), ts_columns=("created_at", "updated_at"))

PURCHASES = TableSpec("compras", "compras", _row(
    ("id", S), ("usuario_id", S), ("valor", S), ("metodo_pagamento", S), ("status_pedido", S),
    ("status_pagamento", S), ("expira_em", L), ("created_at", L), ("updated_at", L)),
    ts_columns=("expira_em", "created_at", "updated_at"))

PAYMENTS = TableSpec("compras", "pagamento", _row(
    ("id", S), ("compra_id", S), ("status", S)))

ALL_TABLES = (USERS, ADDRESSES, PURCHASES, PAYMENTS)

# Export file name of each table, as the exports are laid out.
EXPORT_NAMES = {USERS: "usuario", ADDRESSES: "endereco", PURCHASES: "compras", PAYMENTS: "pagamento"}

# Foreign keys: (child spec, child column, parent spec).
FOREIGN_KEYS = (
    (ADDRESSES, "usuario_id", USERS),
    (PURCHASES, "usuario_id", USERS),
    (PAYMENTS, "compra_id", PURCHASES),
)

# Stands for topics without a declared table: only the envelope and the key are known.
ANY_TABLE = TableSpec("", "", _row(("id", S)))

# Publications group tables into feeds.
PUBLICATIONS = {
    "usuario_publication": ("usuario.usuario", "usuario.endereco"),
    "compras_publication": ("compras.compras", "compras.pagamento"),
}


def envelope_schema(spec: TableSpec) -> T.StructType:
    """Schema for one parse of a change value, wrapped or bare.

    The wrapper's ``schema`` member is left out: it only repeats the shape of
    the payload.  The bare-payload members sit at the top level beside
    ``payload`` so one parse serves both forms.  The value is parsed as the
    member ``value`` of an object put around it, which makes trailing text an
    error.  ``_corrupt`` receives the text of records that are broken or hold a
    number of the wrong JSON type.  Text fields of the row images are variants,
    because a parse to text would hide that a number or a list stood there.
    """
    row = T.StructType([T.StructField(f.name, T.VariantType() if isinstance(f.dataType, T.StringType) else f.dataType)
                        for f in spec.row.fields])
    payload = T.StructType([
        T.StructField("before", row),
        T.StructField("after", row),
        T.StructField("source", SOURCE_SCHEMA),
        T.StructField("op", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("transaction", TRANSACTION_SCHEMA),
    ])
    value = T.StructType([T.StructField("payload", payload)] + list(payload.fields))
    return T.StructType([T.StructField("value", value), T.StructField("_corrupt", T.StringType())])
