"""Writing changes: appending rows with new ids and publishing snapshots.

Parquet has neither sequences nor transactions, so appended rows take the
table's largest id plus a unique positive offset from the change (see
``functions.ids``), declared columns missing from the change are filled
with their defaults (null unless given), and every run writes complete
tables to a new folder instead of overwriting its inputs.  Publishing the
folder atomically is left to the table format in use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.ids import max_id, new_ids
from vitrine.sources.tables import TABLE_SCHEMAS, schema_of


def append_rows(table: str, existing: DataFrame, rows: DataFrame, offset: Column,
                defaults: dict[str, Column] | None = None, stride: int = 1,
                slot: Column | int = 0) -> tuple[DataFrame, DataFrame]:
    """(new table, appended rows): ``rows`` get ids ``max(id) + offset*stride +
    slot + 1`` and every declared column, missing ones from ``defaults`` or null."""
    base = max_id(existing)
    defaults = defaults or {}
    with_id = rows.withColumn("id", new_ids(base, offset, stride, slot))
    cols = []
    for field in schema_of(table).fields:
        if field.name in with_id.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(defaults.get(field.name, F.lit(None)).cast(field.dataType).alias(field.name))
    added = with_id.select(*cols)
    return existing.unionByName(added), added


def write_tables(tables: dict[str, DataFrame], folder: str) -> None:
    """Write complete tables as ``folder/<table>.parquet``; the folder must be new."""
    for name, df in tables.items():
        cols = [f.name for f in schema_of(name).fields] if name in TABLE_SCHEMAS else df.columns
        df.select(*cols).write.mode("errorifexists").parquet(f"{folder}/{name}.parquet")
