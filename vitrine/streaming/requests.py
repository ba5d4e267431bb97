"""The request log split by route as a stream: one typed table per route and
a quarantine of unusable bodies, written per micro-batch so a restart
neither loses nor repeats requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.intake import SPLIT_COLUMNS, split_frame
from vitrine.streaming.common import BATCH, latest_versions, read_before, request_log_stream, write_part

_COLUMNS = [c.split(" ")[0] for c in SPLIT_COLUMNS.split(", ")]


class SplitStream:
    def __init__(self, out: str):
        self.out = out

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = read_before(spark, f"{self.out}/requests", batch_id, "request_id bigint")
        split = split_frame(batch).join(seen.select("request_id"), "request_id", "left_anti")
        write_part(split.select(*_COLUMNS, "body"), f"{self.out}/requests", batch_id)
        write_part(split.where(F.col("body_status") == "bad_json").select("request_id", "received_at", "route", "body"),
                   f"{self.out}/quarantine", batch_id)


def run_split_stream(spark: SparkSession, log_folder: str, out: str,
                     pattern: str = "api_requests*.parquet", files_per_batch: int = 1) -> None:
    """Split the request log stream in ``log_folder`` into ``out/requests``
    (typed rows with their route) and ``out/quarantine`` (bad JSON bodies)."""
    stream = request_log_stream(spark, log_folder, pattern, files_per_batch)
    query = (stream.writeStream.foreachBatch(SplitStream(out))
             .option("checkpointLocation", f"{out}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def split_requests(spark: SparkSession, out: str) -> DataFrame:
    """The split requests written so far, one row per request."""
    return latest_versions(spark.read.parquet(f"{out}/requests"), "request_id").drop(BATCH)
