"""Declared schemas of the shop tables and a typed, validated reader.

``Shop`` bundles the twelve tables and two feeds a job may need.  It reads them lazily from
a folder of Parquet files (one ``<table>.parquet`` per table), from a JDBC
database, or takes DataFrames directly (tests and callers that already hold
the frames).  Reads check every declared column against the stored type and
fail on a missing or mistyped column instead of silently yielding nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Declared columns of every table, in storage order.
TABLE_SCHEMAS: dict[str, str] = {
    "condominiums": (
        "id bigint, name string, address string, syndic_name string, syndic_contact string, "
        "syndic_profit_percentage decimal(5,2), initial_investment decimal(10,2), "
        "monthly_fixed_cost decimal(10,2), fridge_id string, created_at timestamp"
    ),
    "users": (
        "id bigint, name string, cpf string, email string, birth_date date, condo_id bigint, "
        "wallet_balance decimal(10,2), apartment string, phone_number string, "
        "credit_limit decimal(10,2), credit_used decimal(10,2), credit_due_day int, "
        "is_active boolean, created_at timestamp"
    ),
    "products": (
        "id bigint, name string, description string, image_url string, "
        "purchase_price decimal(10,2), sale_price decimal(10,2), critical_stock_level int, "
        "category string, promotional_price decimal(10,2), promotion_start_date timestamp, "
        "promotion_end_date timestamp, created_at timestamp"
    ),
    "inventory": "id bigint, product_id bigint, condo_id bigint, quantity int, last_updated timestamp",
    "shop_orders": (
        "id bigint, user_id bigint, condo_id bigint, total_amount decimal(10,2), status string, "
        "payment_gateway_id string, payment_method string, fridge_id string, "
        "door_opened_at timestamp, created_at timestamp"
    ),
    "order_items": (
        "id bigint, order_id bigint, product_id bigint, quantity int, price_at_purchase decimal(10,2)"
    ),
    "wallet_transactions": (
        "id bigint, user_id bigint, type string, amount decimal(10,2), related_order_id bigint, "
        "description string, payment_gateway_id string, created_at timestamp"
    ),
    "credit_invoices": (
        "id bigint, user_id bigint, amount decimal(10,2), due_date date, status string, "
        "paid_at timestamp, related_payment_ref string"
    ),
    "user_tickets": (
        "id bigint, user_id bigint, sent_by_admin_id bigint, message string, is_read boolean, "
        "read_at timestamp, created_at timestamp"
    ),
    "unlock_commands": "id bigint, fridge_id string, created_at timestamp",
    "gateway_payments": (
        "payment_id string, status string, status_detail string, external_reference string, "
        "transaction_amount decimal(10,2), payment_method_id string, date_created timestamp, "
        "date_approved timestamp, payer_email string"
    ),
    "api_requests": (
        "request_id bigint, received_at timestamp, http_method string, path string, "
        "user_id bigint, admin_id bigint, query map<string,string>, body string"
    ),
}

# Reports from outside the database: the provider's answers to card checkouts,
# and the door openings that fridges confirm.
FEED_SCHEMAS: dict[str, str] = {
    "card_outcomes": "request_id bigint, payment_id string, status string, status_detail string, answered_at timestamp",
    "door_openings": "id bigint, order_id bigint, opened_at timestamp",
}

# Columns the database declares NOT NULL, per table.
NOT_NULL: dict[str, list[str]] = {
    "condominiums": ["id", "name"],
    "users": ["id", "name", "cpf", "email", "wallet_balance"],
    "products": ["id", "name", "purchase_price", "sale_price"],
    "inventory": ["id", "product_id", "condo_id", "quantity"],
    "shop_orders": ["id", "user_id", "condo_id", "total_amount", "status"],
    "order_items": ["id", "order_id", "product_id", "quantity", "price_at_purchase"],
    "wallet_transactions": ["id", "user_id", "type", "amount"],
    "credit_invoices": ["id"],
    "user_tickets": ["id"],
    "unlock_commands": ["id"],
    "gateway_payments": ["payment_id", "status", "date_created"],
    "api_requests": ["request_id", "received_at", "http_method", "path"],
}


# Tables behind the frames that ``Shop.with_ready`` holds.
READY_SOURCES = {"api_requests", "gateway_payments", "users"}


def schema_of(table: str) -> T.StructType:
    return T.StructType.fromDDL((TABLE_SCHEMAS | FEED_SCHEMAS)[table])


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def check_schema(table: str, stored: T.StructType) -> None:
    have = {f.name: f.dataType for f in stored.fields}
    for field in schema_of(table).fields:
        if field.name not in have:
            raise SchemaMismatch(f"{table}: missing column {field.name}")
        got = have[field.name]
        want = field.dataType
        if isinstance(want, T.MapType) and isinstance(got, T.MapType):
            same = got.keyType == want.keyType and got.valueType == want.valueType
        else:
            same = got == want
        if not same:
            raise SchemaMismatch(
                f"{table}.{field.name}: stored as {got.simpleString()}, declared {want.simpleString()}"
            )


def guard_union_partitioning(spark: SparkSession) -> None:
    """Stop a union from reporting its inputs' shared hash partitioning.

    With adaptive execution, the inputs of a union can be coalesced to
    different partition layouts, so a later join, aggregate or fold on the
    same key that trusts the union's reported partitioning may see one key
    in two partitions.  Spark then re-shuffles after unions instead."""
    try:
        spark.conf.set("spark.sql.unionOutputPartitioning", "false")
    except Exception:  # the setting does not exist in every Spark version
        pass


class Shop:
    """The shop tables a job reads, resolved lazily and cached per instance.

    ``Shop.at(spark, source)`` accepts a folder path, an existing ``Shop`` or a
    mapping of table name to DataFrame, so every job can be called with any of
    them.
    """

    def __init__(self, spark: SparkSession, path: str | None = None,
                 frames: dict[str, DataFrame] | None = None,
                 jdbc: dict | None = None):
        self.spark = spark
        guard_union_partitioning(spark)
        self.path = path.rstrip("/") if path else None
        self.jdbc = jdbc
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._ready: dict[str, DataFrame] = {}

    @classmethod
    def at(cls, spark: SparkSession, source) -> "Shop":
        if isinstance(source, Shop):
            return source
        if isinstance(source, dict):
            return cls(spark, frames=source)
        return cls(spark, path=str(source))

    @classmethod
    def from_jdbc(cls, spark: SparkSession, url: str, properties: dict,
                  partitions: int = 64) -> "Shop":
        """Read the live database; big tables are split on their id range."""
        return cls(spark, jdbc={"url": url, "properties": properties, "partitions": partitions})

    def with_tables(self, **frames: DataFrame) -> "Shop":
        """A copy of this bundle where the given tables are replaced."""
        out = Shop(self.spark, self.path, dict(self._frames), self.jdbc)
        out._frames.update(frames)
        # What was worked out from a table doesn't hold for another one.
        out._ready = {} if READY_SOURCES & set(frames) else dict(self._ready)
        return out

    def with_ready(self, **frames: DataFrame) -> "Shop":
        """A copy of this bundle that holds what some steps would work out from
        the tables, under the steps' names, for jobs that take these steps often."""
        out = self.with_tables()
        out._ready.update(frames)
        return out

    def ready(self, step: str) -> DataFrame | None:
        return self._ready.get(step)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self._read(name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_SCHEMAS or name in FEED_SCHEMAS:
            return self.table(name)
        raise AttributeError(name)

    def _read(self, name: str) -> DataFrame:
        cols = [f.name for f in schema_of(name).fields]
        if self.jdbc is not None:
            df = self._read_jdbc(name)
        elif self.path is not None:
            df = self.spark.read.parquet(f"{self.path}/{name}.parquet")
        else:
            raise KeyError(f"no source for table {name}")
        check_schema(name, df.schema)
        return df.select(*cols)

    def _read_jdbc(self, name: str) -> DataFrame:
        cfg = self.jdbc
        reader = self.spark.read
        key = "request_id" if name == "api_requests" else "id"
        if name in ("gateway_payments", "condominiums", "products", "unlock_commands"):
            return reader.jdbc(cfg["url"], name, properties=cfg["properties"])
        bounds = reader.jdbc(
            cfg["url"], f"(select min({key}) lo, max({key}) hi from {name}) b",
            properties=cfg["properties"]).first()
        lo, hi = (bounds[0] or 0), (bounds[1] or 0)
        return reader.jdbc(cfg["url"], name, column=key, lowerBound=lo, upperBound=hi + 1,
                           numPartitions=cfg["partitions"], properties=cfg["properties"])
