"""Writers and restartable jobs: archives, snapshot partitions, versioned mirrors and streams."""

import pytest
from pyspark.sql import functions as F
from ledgerflow.jobs import bom as bom_jobs
from ledgerflow.jobs import crm as crm_jobs
from ledgerflow.jobs import erp as erp_jobs
from ledgerflow.sources.tables import Tables
from ledgerflow.streaming.crm_mirror import run_crm_mirror_stream
from tests.helpers import normalised


def test_snapshot_rerun_replaces_only_its_week(spark, small_dir, tmp_path):
    history = str(tmp_path / "history")
    first = bom_jobs.bom_cost_snapshot_job(spark, small_dir, history)
    rows = normalised(first.collect())
    # An older week, made from one row of this week's, must survive the rerun.
    older = spark.createDataFrame(first.limit(1).collect(), first.schema).withColumn("snapshot_week", F.lit("2026-12-21").cast("date"))
    older.write.mode("append").partitionBy("snapshot_week").parquet(history)
    again = bom_jobs.bom_cost_snapshot_job(spark, small_dir, history)
    assert normalised(again.collect()) == rows
    weeks = {str(r.snapshot_week): r["count"] for r in spark.read.parquet(history).groupBy("snapshot_week").count().collect()}
    assert len(weeks) == 2 and weeks["2026-12-21"] == 1


def test_move_mirror_load_rerun_is_stable(spark, small_dir, tmp_path):
    state = str(tmp_path / "erp")
    a = erp_jobs.erp_move_mirror_load(spark, small_dir, state)
    rows = normalised(a.collect())
    b = erp_jobs.erp_move_mirror_load(spark, small_dir, state)
    assert normalised(b.collect()) == rows
    assert a.count() == Tables(spark, small_dir).erp_stock_moves.select("stock_move_id").distinct().count()


def test_crm_stream_restart_equals_batch(spark, small_dir, tmp_path):
    log = Tables(spark, small_dir).crm_object_log
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    cut = log.agg(F.expr("percentile_approx(unix_micros(extracted_at), 0.5)")).first()[0]
    early = log.filter(F.unix_micros("extracted_at") <= cut)
    late = log.filter(F.unix_micros("extracted_at") > cut)
    # later rows land first, so older versions arrive late and must not win
    late.repartition(2).write.parquet(landing + "/part=1")
    run_crm_mirror_stream(spark, landing + "/part=1", state, crm_jobs.CRM_NOW)
    early.repartition(2).write.mode("append").parquet(landing + "/part=1")
    got = run_crm_mirror_stream(spark, landing + "/part=1", state, crm_jobs.CRM_NOW)
    batch = crm_jobs.crm_object_mirror(spark, small_dir, str(tmp_path / "batch"))
    assert normalised(got.collect()) == normalised(batch.collect())


def test_warehouse_build_passes_grain_checks(spark, small_dir, tmp_path):
    from ledgerflow.jobs.build import SELECTORS, build_selector
    report = build_selector(spark, small_dir, "finance", str(tmp_path / "finance")).collect()
    assert [r.model for r in report] == [name for name, _, _ in SELECTORS["finance"]]
    assert all(r.status == "pass" for r in report)
    assert all(spark.read.parquet(str(tmp_path / "finance" / r.model)).count() == r.rows for r in report)


def test_conform(spark):
    from ledgerflow.plans.erp import conform
    # made-up ERP rows in the raw column layout
    raw = spark.createDataFrame(
        [(1, '{"en_US": "Box", "en_GB": "Box UK"}', '{"1": "2.5"}', True, 8, None),
         (2, '{"en_US": "Lid"}', None, False, None, None)],
        "id long, name string, standard_price string, active boolean, company_id long, _dlt_deleted_at timestamp")
    out = conform(raw, "product_template", tenant=True, locale_fields={"product_name": ("name", "en_GB", "en_US")},
                  company_fields={"standard_price_main": "standard_price"})
    rows = [r.asDict() for r in out.collect()]
    assert rows == [{"product_template_id": 2, "name": '{"en_US": "Lid"}', "standard_price": None, "is_active": False,
                     "company_id": None, "product_name": "Lid", "standard_price_main": None}]


def test_a_stream_batch_writes_only_the_keys_it_changes(spark, small_dir, tmp_path):
    log = Tables(spark, small_dir).crm_object_log
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    log.coalesce(1).write.parquet(landing)
    run_crm_mirror_stream(spark, landing, state, crm_jobs.CRM_NOW)
    one = log.limit(1).withColumn("updated_at", F.lit("2026-12-31T00:00:00Z"))
    one.coalesce(1).write.mode("append").parquet(landing)
    mirror = run_crm_mirror_stream(spark, landing, state, crm_jobs.CRM_NOW)
    assert [r["count"] for r in spark.read.parquet(f"{state}/changes").groupBy("batch_id").count().orderBy("batch_id").collect()] == [mirror.count(), 1]
