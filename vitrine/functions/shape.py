"""Give a result its declared column names, order and types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_columns(ddl: str) -> list[tuple[str, str]]:
    """Split ``"a bigint, b decimal(10,2), c array<struct<x:int,y:int>>"``
    into (name, type) pairs, respecting nested brackets."""
    out, depth, cur = [], 0, []
    for ch in ddl:
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        if ch == "," and depth == 0:
            out.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    if "".join(cur).strip():
        out.append("".join(cur))
    pairs = []
    for part in out:
        name, typ = part.strip().split(" ", 1)
        pairs.append((name, typ.strip()))
    return pairs


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """Project ``df`` onto the columns of ``ddl``, casting each to its type."""
    return df.select(*[F.col(n).cast(t).alias(n) for n, t in split_columns(ddl)])


def position(*order) -> "F.Column":
    """1-based position of a row among all rows by ``order``."""
    from pyspark.sql import Window
    return F.row_number().over(Window.orderBy(*order)).cast("bigint")
