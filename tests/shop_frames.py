"""Small shop tables for the tests."""

import datetime as dt

from vitrine.sources.tables import FEED_SCHEMAS, TABLE_SCHEMAS, Shop, schema_of


def table(spark, name, rows):
    """A DataFrame of ``name``'s declared schema from dicts; absent columns are null."""
    schema = schema_of(name)
    cols = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schema)


def shop_of(spark, **tables):
    """A Shop over small hand-built tables; unspecified tables are empty."""
    frames = {name: table(spark, name, tables.get(name, [])) for name in TABLE_SCHEMAS | FEED_SCHEMAS}
    return Shop(spark, frames=frames)


def ts(*args):
    """A UTC timestamp as Spark returns it with the session zone set to UTC."""
    return dt.datetime(*args)
