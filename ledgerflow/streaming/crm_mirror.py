"""The CRM land, log and merge cycle as a restartable stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.plans import crm
from ledgerflow.streaming.keyed import run_keyed_stream


def run_crm_mirror_stream(spark: SparkSession, landing_dir: str, state_dir: str, now: str, files_per_trigger: int = 1) -> DataFrame:
    """Process every landed extraction-log file not yet seen, then stop; return the mirror.

    Every row goes to the extraction log, and the newest version of each object stays in the state
    store by the same recency rule as in the batch load.
    """
    mirror = run_keyed_stream(
        spark, landing_dir, state_dir, "extraction_log", lambda log: crm.flatten_objects(log, now),
        lambda log: crm.merge_mirror(None, crm.mirror_candidates(crm.flatten_objects(log, now))), ["object_type", "object_id"], files_per_trigger)
    return mirror.select(*crm.MIRROR_COLUMNS)
