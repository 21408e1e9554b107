"""Current rows per key as a stream whose state lives in Spark's state store.

Two queries read the same landed files: one appends every row to a log, the other keeps one aggregate per
key in the RocksDB state store and writes only the keys that a batch changed. So a batch costs what it
holds, however large the table has become.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.relational import latest_by
from ledgerflow.sources.landing import write_batch_log
from ledgerflow.sources.versions import path_exists

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB; the session's own setting is put back."""
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.unset(STATE_STORE) if before is None else spark.conf.set(STATE_STORE, before)


def run_keyed_stream(spark: SparkSession, landing_dir: str, state_dir: str, log_name: str, logged: Callable[[DataFrame], DataFrame],
                     current: Callable[[DataFrame], DataFrame], keys: Sequence[str], files_per_trigger: int = 1) -> DataFrame:
    """Process every landed file not yet seen, then stop; returns the current row of each key.

    ``logged`` shapes landed rows for the log; ``current`` aggregates landed rows to one row per key and
    must not depend on their order. Both queries keep their progress under ``<state_dir>/checkpoint`` and
    write each batch to a folder of its own, which a replayed batch replaces. There is no watermark, so
    late rows always count.
    """
    landed = spark.read.parquet(landing_dir)
    stream = spark.readStream.schema(landed.schema).option("maxFilesPerTrigger", files_per_trigger).parquet(landing_dir)
    changes = f"{state_dir}/changes"
    with rocksdb_state(spark):
        queries = [rows.writeStream.outputMode(mode).foreachBatch(lambda batch, n, path=path: write_batch_log(batch, path, n))
                   .option("checkpointLocation", f"{state_dir}/checkpoint/{name}").trigger(availableNow=True).start()
                   for name, rows, mode, path in (("log", logged(stream), "append", f"{state_dir}/{log_name}"),
                                                  ("current", current(stream), "update", changes))]
    for query in queries:
        query.awaitTermination()
    if not path_exists(spark, changes):
        return current(landed.limit(0))
    # A key's newest change holds its whole current row.
    return latest_by(spark.read.parquet(changes), list(keys), [F.col("batch_id")]).drop("batch_id")
