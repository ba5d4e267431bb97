"""Formats conversations into training windows within a token budget.

Prefix sums of turn tokens cut a conversation into spans of whole turns.  Every
window repeats the system turn and the last turns before its span, up to a
limit, and its loss mask covers the text of the span's assistant turns only, so
each is learned once.  Spans follow from the sums alone, so a long conversation
is cut by many tasks.  Tokens are counted with the model's vocabulary.  The system
turn stays in every window, so a window goes over the budget only where the
system turn and one other turn do by themselves; it then has no other turns.

Turns are marked by control strings; where a text contains these, they are
escaped, and unescaping gives the text back.  Null texts and roles are empty.
Turns with one number are ordered by role and text, and repeated rows are turns
of their own.  A null turn comes first.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.byte_bpe import build_model, codec, read_vocabulary
from vitrine.llm.text import pieces

HEAD, COLON, END = "### ", ": ", "</turn>\n"
#: What stands for control strings in texts and roles; the backslash goes first.
ESCAPES = {"\\": "\\\\", "</turn>": "\\e", "###": "\\h", ":": "\\c"}
#: Turns whose tokens are summed up together first.
CHUNK = 256


def _escaped(text: Column, marks: list[str]) -> Column:
    for mark in marks:
        text = F.replace(text, F.lit(mark), F.lit(ESCAPES[mark]))
    return text


def unescape(text: str) -> str:
    back = {code: mark for mark, code in ESCAPES.items()}
    return re.sub(r"\\.", lambda m: back[m[0]], text)


def _counted(turns: DataFrame, vocabulary: str) -> DataFrame:
    """Turns with the tokens that each takes in a window, its marks included.  A
    turn ends with a line feed, so tokens never reach from one into the next."""
    model = turns.sparkSession.sparkContext.broadcast(build_model(read_vocabulary(vocabulary)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model.value)
        for batch in pieces(batches, "formatted"):
            tokens = [len(own.encode(text)) // 4 for text in batch["formatted"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(tokens, pa.int64())], ["conv_id", "turn", "role", "text", "tokens"])

    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    piece = _piece(F.col("role"), F.col("text"))
    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    return rows.withColumn("formatted", F.concat(piece["head"], piece["body"], F.lit(END))).mapInArrow(run, f"{types}, tokens long")


def _placed(turns: DataFrame, vocabulary: str) -> DataFrame:
    """Turns with their own tokens, those before them and those of the conversation."""
    rows = _counted(turns, vocabulary)
    rows = rows.withColumn("chunk", F.coalesce(F.floor(F.col("turn") / CHUNK), F.lit(-(1 << 60))))
    own = Window.partitionBy("conv_id", "chunk").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    rows = rows.withColumn("inside", F.sum("tokens").over(own.rowsBetween(Window.unboundedPreceding, 0)) - F.col("tokens"))
    whole = Window.partitionBy("_conv")
    sums = rows.groupBy(F.col("conv_id").alias("_conv"), F.col("chunk").alias("_chunk")).agg(F.sum("tokens").alias("_sum"))
    sums = sums.select("_conv", "_chunk", (F.sum("_sum").over(whole.orderBy("_chunk")) - F.col("_sum")).alias("_before"), F.sum("_sum").over(whole).alias("total"))
    return (rows.join(sums, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("chunk") == F.col("_chunk")))
            .select("conv_id", "role", "text", "tokens", (F.col("_before") + F.col("inside")).alias("place"), "total"))


def _piece(role: Column, text: Column) -> Column:
    """A formatted turn: everything before its text, its text, and the end mark."""
    return F.struct(F.concat(F.lit(HEAD), _escaped(role, list(ESCAPES)), F.lit(COLON)).alias("head"),
                    _escaped(text, list(ESCAPES)[:3]).alias("body"))


def format_windows(turns: DataFrame, vocabulary: str, budget: int = 2048, history: int = 256) -> DataFrame:
    """Windows of the conversations (conv_id, turn, role, text): their ``start``
    in tokens, ``formatted`` text, ``repeated``, the number of leading turns that
    an earlier window has, and ``loss``, the character spans to learn.
    ``vocabulary`` is the file of byte-level tokens that the budget is counted in."""
    rows = _placed(turns, vocabulary)
    opening = (F.col("place") == 0) & (F.col("role") == "system") & (F.col("tokens") < F.col("total"))
    systems = rows.where(opening).select(F.col("conv_id").alias("_conv"), F.col("tokens").alias("kept"), _piece(F.col("role"), F.col("text")).alias("system"))
    rows = rows.where(~opening).join(systems.drop("system"), F.col("conv_id").eqNullSafe(F.col("_conv")), "left").drop("_conv")
    # Spans start in steps of half of what the system turn and the history leave,
    # and a turn above a step stands alone, so a span of several turns fits.
    step = F.greatest(F.lit(1), F.floor((F.lit(budget - history) - F.coalesce("kept", F.lit(0))) / 2))
    rows = rows.withColumn("place", F.col("place") - F.coalesce("kept", F.lit(0))).withColumn("total", F.col("total") - F.coalesce("kept", F.lit(0)))
    span = Window.partitionBy("conv_id", F.floor(F.col("place") / step), F.col("tokens") > step)
    rows = rows.select("*", F.min("place").over(span).alias("start"), F.max(F.col("place") + F.col("tokens")).over(span).alias("next"))
    again = (F.col("next") < F.col("total")) & (F.col("next") - F.col("place") <= history)
    own, later = F.struct("start", F.lit(True).alias("new")), F.struct(F.col("next").alias("start"), F.lit(False).alias("new"))
    rows = rows.select("conv_id", "place", "role", "tokens", "kept", _piece(F.col("role"), F.col("text")).alias("piece"),
                       F.explode(F.when(again, F.array(own, later)).otherwise(F.array(own))).alias("at"))
    rows = rows.select("conv_id", "place", "role", "tokens", "kept", "at.*", "piece.*")
    new = F.sum(F.when(F.col("new"), F.col("tokens"))).over(Window.partitionBy("conv_id", "start"))
    room = rows.withColumn("room", F.lit(budget) - F.coalesce("kept", F.lit(0)) - new)
    rows = room.where(F.col("new") | (F.col("start") - F.col("place") <= F.col("room")))
    size = F.length("head") + F.length("body") + len(END)
    order = Window.partitionBy("conv_id", "start").orderBy("place")
    rows = rows.withColumn("from", F.sum(size).over(order) - F.length("body") - len(END))
    learned = F.when(F.col("new") & (F.col("role") == "assistant"), F.struct("from", (F.col("from") + F.length("body")).alias("to")))
    windows = rows.groupBy("conv_id", "start").agg(
        F.array_sort(F.collect_list(F.struct("place", F.concat("head", "body", F.lit(END)).alias("text")))).alias("turns"),
        F.array_sort(F.collect_list(learned)).alias("loss"), F.count_if(~F.col("new")).alias("repeated"))
    opened = F.coalesce(F.concat("system.head", "system.body", F.lit(END)), F.lit(""))
    shifted = F.transform("loss", lambda x: F.struct((x["from"] + F.length("opened")).alias("from"), (x["to"] + F.length("opened")).alias("to")))
    return (windows.join(systems.drop("kept"), F.col("conv_id").eqNullSafe(F.col("_conv")), "left").withColumn("opened", opened)
            .select("conv_id", "start", F.concat("opened", F.array_join(F.col("turns.text"), "")).alias("formatted"),
                    (F.col("repeated") + (F.col("system").isNotNull() & (F.col("start") > 0)).cast("int")).alias("repeated"), shifted.alias("loss")))


def read_window(formatted: str, repeated: int, loss: list[dict]) -> tuple[list[tuple[str, str]], list[str]]:
    """The new turns of a window as role and text, and the texts to learn."""
    turns = [turn[len(HEAD):].partition(COLON) for turn in formatted.split(END)[repeated:-1]]
    return [(unescape(role), unescape(text)) for role, _, text in turns], [unescape(formatted[x["from"]:x["to"]]) for x in loss]


def conversation_digests(turns: DataFrame, vocabulary: str, budget: int = 2048, history: int = 256) -> DataFrame:
    """Per conversation, read back from its windows: its turns and what is
    learned of it, as numbers and digests, and the characters of its windows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        schema = pa.schema([(n, pa.string() if n.endswith("256") else pa.int64()) for n in names])
        now, done = None, []

        def digest() -> tuple:
            return (now[0], now[1], now[2].hexdigest(), now[3], now[4].hexdigest(), now[5])

        for row in (row for batch in batches for row in batch.to_pylist()):
            if now is None or now[0] != row["conv_id"]:
                if now is not None:
                    done.append(digest())
                now = [row["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            found, learned = read_window(row["formatted"], row["repeated"], row["loss"])
            now[1] += len(found)
            now[3] += sum(map(len, learned))
            now[5] += len(row["formatted"])
            for turn in found:
                now[2].update("".join(f"{part}\n" for part in turn).encode())
            for text in learned:
                now[4].update(text.encode())
            if len(done) >= 1000:
                yield pa.RecordBatch.from_pylist([dict(zip(names, x, strict=True)) for x in done], schema)
                done = []
        if now is not None:
            done.append(digest())
        if done:
            yield pa.RecordBatch.from_pylist([dict(zip(names, x, strict=True)) for x in done], schema)

    windows = format_windows(turns.withColumn("conv_id", F.col("conv_id").cast("long")), vocabulary, budget, history)
    return windows.repartition("conv_id").sortWithinPartitions("conv_id", "start").mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
