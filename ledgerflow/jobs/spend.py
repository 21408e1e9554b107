"""Spend jobs: AI spend from bank payments, inferred seat charges and their report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.jobs.bank import SPEND_SINCE, current_legs
from ledgerflow.plans import bank, seats, spend
from ledgerflow.session import new_work_dir
from ledgerflow.sources.tables import Tables

# Day on which seat charges are reckoned.
CHARGES_AS_OF = "2026-12-31"


def classify_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend transactions with vendor, category, family, type, confidence, evidence and subscription kind."""
    return spend.classify_spend(bank.spend_transactions(current_legs(spark, tables_dir), SPEND_SINCE))


def written_once(classified: DataFrame) -> DataFrame:
    """Classified spend written to the shared folder, as the payer, charges and report all read it."""
    spark = classified.sparkSession
    path = f"{new_work_dir(spark, 'spend')}/classified"
    classified.write.parquet(path)
    return spark.read.parquet(path)


def _charges(spark: SparkSession, tables_dir: str, classified: DataFrame) -> DataFrame:
    snapshots = seats.member_snapshots(Tables(spark, tables_dir).seat_exports)
    history = seats.seat_history(seats.presence_grid(snapshots))
    return spend.seat_charges(history, snapshots, classified, spend.seat_payer(classified), CHARGES_AS_OF)


def seat_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One inferred charge per active AI seat and month."""
    return _charges(spark, tables_dir, written_once(classify_spend(spark, tables_dir)))


def spend_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AI spend per payment, seat payments replaced by the seats' inferred charges."""
    classified = written_once(classify_spend(spark, tables_dir))
    return spend.spend_report(classified, _charges(spark, tables_dir, classified), spend.seat_payer(classified))
