"""Bank pages as a restartable stream into the leg log and the current legs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.plans import bank
from ledgerflow.streaming.keyed import run_keyed_stream


def run_bank_legs_stream(spark: SparkSession, landing_dir: str, state_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Process every landed page file not yet seen, then stop; return the current legs.

    Every leg goes to the leg log, and the latest sighting of each leg key stays in the state store, so
    an older sighting that arrives later never replaces a newer state.
    """
    latest = run_keyed_stream(
        spark, landing_dir, state_dir, "leg_log", lambda pages: bank.flatten_legs(pages).select(*bank.LEG_COLUMNS),
        lambda pages: bank.latest_legs(bank.typed_legs(bank.flatten_legs(pages))), ["transaction_leg_key"], files_per_trigger)
    return bank.finish_current(latest).select(*bank.CURRENT_COLUMNS)
