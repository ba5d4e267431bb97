"""The raw HTTP request log as typed, de-duplicated requests.

The log shipper sends about one row in a hundred twice (same ``request_id``,
identical content), and some rows arrive late.  Jobs pick the requests of
one route, which Spark pushes down to the Parquet scan as a filter on
``http_method`` and ``path``, and only then drop the copies, so the
de-duplication shuffle sees one route's rows, not the whole log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.sources.tables import Shop

# Path prefixes whose next segment names a fridge rather than a number.
_FRIDGE_PATH = r"^/api/(fridge/poll-unlock|admin/fridges)/"


def route_target_index(path: Column) -> Column:
    """0-based index of the variable segment of ``path`` in ``split(path, '/')``,
    or -1 when the path has none: a fridge id after the fridge prefixes,
    else the first all-digit segment."""
    segs = F.split(path, "/")
    numeric = F.array_position(F.transform(segs, lambda s: s.rlike(r"^[0-9]+$")), True) - 1
    return F.when(path.rlike(_FRIDGE_PATH), F.lit(4)).otherwise(numeric)


def route_of(method: Column, path: Column) -> Column:
    """``'<METHOD> <path>'`` with the variable segment replaced by ``:id``."""
    idx = route_target_index(path)
    segs = F.split(path, "/")
    templ = F.array_join(
        F.transform(segs, lambda s, i: F.when(i == idx, F.lit(":id")).otherwise(s)), "/")
    return F.concat(method, F.lit(" "), templ)


def target_of(path: Column) -> Column:
    """The variable path segment, percent-decoded, or null."""
    idx = route_target_index(path)
    seg = F.when(idx >= 0, F.get(F.split(path, "/"), idx))
    return F.coalesce(F.try_url_decode(seg), seg)


def body_status(body: Column) -> Column:
    """'ok' for a JSON object, 'none' for no body, 'bad_json' otherwise.

    JSON functions stop reading where the first value ends.  Put inside a list
    and inside an object, a body is only valid if nothing follows that value."""
    in_list = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    in_object = F.json_object_keys(F.concat(F.lit('{"body":'), body, F.lit("}"))).isNotNull()
    return (F.when(body.isNull(), F.lit("none"))
            .when(F.json_object_keys(body).isNotNull() & in_list & in_object, F.lit("ok"))
            .otherwise(F.lit("bad_json")))


def literal_prefix(pattern: str) -> str:
    """The literal text an anchored pattern starts with (used as a cheap
    ``startswith`` filter that Parquet can push down)."""
    out = []
    for ch in pattern.lstrip("^"):
        if ch in "[(.*+?$\\|{":
            break
        out.append(ch)
    return "".join(out)


def parsed_log(shop: Shop) -> DataFrame:
    """The whole log without copies, with the columns that ``requests`` adds."""
    return _parsed(shop.api_requests.dropDuplicates(["request_id"]))


def _parsed(log: DataFrame) -> DataFrame:
    return (log.withColumn("target", target_of(F.col("path")))
            .withColumn("body_ok", body_status(F.col("body")) == "ok"))


def requests(shop: Shop, method: str, pattern: str, distinct: bool = True) -> DataFrame:
    """Distinct requests with ``http_method == method`` and ``path`` matching
    the anchored regular expression ``pattern``, with ``target`` and
    ``body_ok`` columns added.  A stream that recognises copies by itself
    takes them all, with ``distinct`` off."""
    ready = shop.ready("parsed_log") if distinct else None
    prefix = literal_prefix(pattern)
    cond = (F.col("http_method") == method) & F.col("path").rlike(pattern)
    if prefix:
        cond = F.col("path").startswith(prefix) & cond
    if ready is not None:
        return ready.where(cond)
    picked = shop.api_requests.where(cond)
    return _parsed(picked.dropDuplicates(["request_id"]) if distinct else picked)


def field(name: str, body: str = "body") -> Column:
    """Text of a top-level (or dotted) JSON body field; null when absent or null.
    Numbers come back as their literal text, objects and lists as JSON text."""
    return F.get_json_object(F.col(body), "$." + name)


# Text that is entirely a decimal number, as JSON numbers and numeric strings write it.
NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def number(text: Column, typ: str = "decimal(20,4)") -> Column:
    """``text`` as a number when it is entirely a decimal number, else null."""
    return F.when(text.rlike(NUMBER_TEXT), text.try_cast(typ))


def blank(text: Column) -> Column:
    """Missing, null or empty text (a JavaScript falsy string)."""
    return text.isNull() | (text == "")


def falsy(text: Column) -> Column:
    """Missing, null, empty or a zero number."""
    return blank(text) | (number(text) == 0) | (text == "false")
