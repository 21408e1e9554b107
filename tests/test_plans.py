"""Laws of the business models, on hand-built rows and on the small landed tables."""

import datetime as dt
import os

from pyspark.sql import functions as F
from ledgerflow.jobs import crm as crm_jobs
from ledgerflow.jobs import erp as erp_jobs
from ledgerflow.jobs import seats as seat_jobs
from ledgerflow.operators import quality
from ledgerflow.plans import crm, revenue
from tests.helpers import normalised


def test_stock_legs_sum_to_zero_per_move(spark, small_dir):
    legs = erp_jobs.stock_move_legs(spark, os.path.join(os.path.dirname(small_dir), "odd"))
    bad = legs.groupBy("stock_move_id").agg(F.sum("quantity_signed").alias("s"), F.count("*").alias("n")) \
              .filter((F.abs(F.col("s")) > 1e-9) | (F.col("n") != 2))
    assert bad.count() == 0


def test_on_hand_independent_of_partitioning(spark, small_dir):
    a = erp_jobs.stock_on_hand(spark, small_dir)
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        b = erp_jobs.stock_on_hand(spark, small_dir)
        rows_b = sorted(tuple(r) for r in b.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    rows_a = sorted(tuple(r) for r in a.collect())
    assert [r[:2] + (round(r[2], 6),) + r[3:] for r in rows_a] == [r[:2] + (round(r[2], 6),) + r[3:] for r in rows_b]


def _licence(spark, rows):
    schema = ("licence_id string, licence_type_label string, start_date date, end_date date, blu_end_date date, "
              "currency string, amount_source double, is_excluded boolean, in_scope boolean")
    return spark.createDataFrame(rows, schema)


def test_licence_months_examples_and_conservation(spark):
    fx = spark.createDataFrame([(dt.date(2024, 1, 1), 1.1, 1.2)], "rate_date date, eur_to_usd double, chf_to_usd double")
    start, end = dt.date(2025, 1, 15), dt.date(2026, 1, 15)
    lic = _licence(spark, [("a", "Subscription", start, end, None, "USD", 1200.0, False, True),
                           ("b", "Subscription", start, end, None, "USD", 365.0, False, True),
                           ("c", "Subscription", start, None, dt.date(2025, 3, 1), "EUR", 100.0, False, True),
                           ("d", "Subscription", start, end, None, "USD", 10.0, True, True)])
    months = revenue.licence_months(lic, fx)
    a = months.filter("licence_id = 'a'").collect()
    assert len(a) == 13 and all(abs(r.monthly_rr_sheet_usd - 1200 / 13) < 1e-9 for r in a)
    b = {r.month_date: r.monthly_rr_prorated_usd for r in months.filter("licence_id = 'b'").collect()}
    assert abs(b[dt.date(2025, 1, 1)] - 17) < 1e-9 and abs(b[dt.date(2026, 1, 1)] - 14) < 1e-9
    total = {r.licence_id: r.t for r in months.groupBy("licence_id")
             .agg(F.sum("monthly_rr_prorated_usd").alias("t")).collect()}
    assert abs(total["b"] - 365) < 1e-9 and abs(total["c"] - 110) < 1e-9 and "d" not in total


def test_mirror_by_runs_equals_all_at_once(spark, small_dir):
    flat = crm_jobs.flattened(spark, small_dir)
    once = crm.merge_mirror(None, crm.mirror_candidates(flat))
    runs = [r.run_id for r in flat.select("run_id", "extracted_at").groupBy("run_id")
            .agg(F.min("extracted_at").alias("t")).orderBy("t").collect()]
    cut = runs[len(runs) // 2]
    first = flat.join(flat.filter(F.col("run_id") < cut).select("run_id").distinct(), "run_id")
    rest = flat.join(first.select("run_id").distinct(), "run_id", "left_anti")
    # the later half first, then the earlier half: late-landed older versions must not win
    stepped = crm.merge_mirror(crm.merge_mirror(None, crm.mirror_candidates(rest)), crm.mirror_candidates(first))
    assert normalised(stepped.collect()) == normalised(once.collect())


def test_edge_mirror_merge_is_idempotent(spark, small_dir):
    edges, _ = crm.flatten_edges(crm_jobs.Tables(spark, small_dir).crm_edge_pages)
    once = crm.merge_edges(None, edges)
    twice = crm.merge_edges(once, edges)
    assert normalised(once.collect()) == normalised(twice.collect())


def test_seat_versions_never_overlap(spark, data_root):
    hist = seat_jobs.seat_history(spark, os.path.join(data_root, "odd"))
    w = hist.alias("a").join(hist.alias("b"), "user_email").filter(
        (F.col("a.valid_from") < F.col("b.valid_from"))
        & (F.coalesce(F.col("a.valid_to"), F.lit("9999-12-31").cast("date")) >= F.col("b.valid_from")))
    assert w.count() == 0


def test_quality_checks_catch_planted_faults(spark):
    moves = spark.createDataFrame([(1, 2.0, True, "done"), (2, None, True, "bogus"), (3, 1.0, None, None)],
                                  "id int, quantity double, is_done boolean, state string")
    nn = {r.id: r.failed_columns for r in quality.not_null_violations(moves, ["quantity", "is_done"], ["id"]).collect()}
    assert nn == {2: "quantity", 3: "is_done"}
    assert [tuple(r) for r in quality.unaccepted_values(moves, "state", ["done"]).collect()] == [("bogus", 1)]
    codes = spark.createDataFrame([("A",), ("A",), ("a",), (None,), (None,)], "c string")
    assert [tuple(r) for r in quality.duplicate_values(codes, "c").collect()] == [("A", 2)]
    parent = spark.createDataFrame([(1,)], "pid int")
    child = spark.createDataFrame([(10, 1), (11, 2), (12, None)], "line int, pid int")
    assert [r.line for r in quality.orphans(child, "pid", parent, "pid", "warn").collect()] == [11]
    newest = spark.createDataFrame([("s1", dt.datetime(2026, 12, 31, 23)), ("s2", dt.datetime(2026, 12, 30)),
                                    ("s3", dt.datetime(2026, 12, 1))], "source string, newest_load_at timestamp")
    graded = {r.source: r.status for r in quality.freshness(newest, "2027-01-01 00:00:00", 36, 72).collect()}
    assert graded == {"s1": "ok", "s2": "warn", "s3": "error"}


def test_spend_rules_first_match_and_amounts(spark):
    from ledgerflow.plans.spend import classify_spend
    rows = [("NIMBUS AI", -25.0), ("Nimbus AI", 0.0), ("Quillwork", -300.0), ("Latticewell Cloud", -9.0), ("Mirabel Cafe", -3.0), (None, -3.0)]
    out = {(r.description, r.total_amount): r for r in classify_spend(spark.createDataFrame(rows, "description string, total_amount double")).collect()}
    seat = out[("NIMBUS AI", -25.0)]
    assert (seat.vendor, seat.category, seat.family, seat.spend_type, seat.confidence, seat.evidence, seat.subscription_kind, seat.is_ai_spend) == (
        "Nimbus AI", "assistant", "chat and agents", "seats", "certain", "vendor name", "monthly", True)
    assert (out[("Nimbus AI", 0.0)].spend_type, out[("Nimbus AI", 0.0)].subscription_kind) == ("card check", "none")
    assert out[("Quillwork", -300.0)].subscription_kind == "yearly"
    hosting = out[("Latticewell Cloud", -9.0)]
    assert (hosting.vendor, hosting.category, hosting.confidence, hosting.is_ai_spend) == (None, "hosting", "weak", False)
    for other in (out[("Mirabel Cafe", -3.0)], out[(None, -3.0)]):
        assert (other.vendor, other.category, other.spend_type, other.confidence, other.is_ai_spend) == (None, None, "purchase", None, False)


def test_nrr_split_and_unmapped_values(spark):
    rows = [("c1", "2026", "Q1", "Hardware", 100.0, True), ("c2", "2026", "Q1", "Hardware", 50.0, True),
            ("c3", "2026", "Q1", "Licence", 1200.0, True), ("c4", "2026", "Q1", "Licence", 999.0, True),
            ("c5", "2026", "Q2", "Hardware", 70.0, False), ("c6", "2026", "Q1", "licence", 1200.0, True),
            ("c7", "2026", "Q1", "Service", 30.0, True), ("c8", "2026", "Q1", None, 4.0, True)]
    com = spark.createDataFrame(rows, "commission_id string, year string, quarter string, object_type string, "
                                      "sku_revenue double, is_counted boolean")
    split = spark.createDataFrame([(1200.0, 200.0, 1000.0)], "sku_revenue double, nrr_amount double, rr_amount double")
    manual = spark.createDataFrame([(2026, "Q1", 5.0), (2026, "Q3", 9.0)], "year int, quarter string, nrr_usd double")
    got = {(r.quarter, r.product_type): (r.nrr_usd, r.rr_usd, r.units_sold)
           for r in revenue.nrr_by_quarter(com, split, manual).collect()}
    assert got == {("Q1", "Hardware"): (150.0, 0.0, 2), ("Q1", "Licence"): (405.0, 2000.0, None),
                   ("Q1", "Service"): (30.0, 0.0, 1), ("Q1", "Other"): (4.0, 0.0, 1)}
    assert [tuple(r) for r in revenue.unpriced_licence_revenue(com, split).collect()] == [(999.0, 1, 999.0)]


def test_seat_charges_months_and_report(spark):
    from ledgerflow.plans import spend
    hist = spark.createDataFrame(
        [("a@x.test", dt.date(2026, 1, 5), dt.date(2026, 2, 10), "active", True, "premium"),
         ("a@x.test", dt.date(2026, 2, 11), None, "active", True, "standard"),
         ("b@x.test", dt.date(2026, 1, 5), None, "pending", True, "standard")],
        "user_email string, valid_from date, valid_to date, member_status string, is_present boolean, seat_tier string")
    snaps = spark.createDataFrame([(dt.date(2026, 3, 2),)], "snapshot_date date")
    # made-up payer and payments for the test
    classified = spark.createDataFrame(
        [("t1", dt.date(2026, 1, 20), dt.date(2026, 1, 1), "Pat", "Nimbus AI", "seats", True, 20.0),
         ("t3", dt.date(2026, 2, 20), dt.date(2026, 2, 1), "Pat", "Nimbus AI", "seats", True, 20.0),
         ("t4", dt.date(2026, 1, 2), dt.date(2026, 1, 1), None, "Nimbus AI", "seats", True, 1.0),
         ("t2", dt.date(2026, 1, 21), dt.date(2026, 1, 1), "Lee", "Quillwork", "subscription", True, 5.0)],
        "transaction_leg_key string, transaction_date date, transaction_month date, payer string, vendor string, spend_type string, "
        "is_ai_spend boolean, amount_chf double")
    payer = spend.seat_payer(classified)
    charges = spend.seat_charges(hist, snaps, classified, payer, "2026-03-10")
    assert sorted((r.month, r.user_email, r.charge_chf, r.charged_on.day) for r in charges.collect()) == [
        (dt.date(2026, 1, 1), "a@x.test", 125.0, 16), (dt.date(2026, 2, 1), "a@x.test", 25.0, 16), (dt.date(2026, 3, 1), "a@x.test", 25.0, 16)]
    earlier = spend.seat_charges(hist, spark.createDataFrame([(dt.date(2026, 1, 2),)], "snapshot_date date"), classified, payer, "2026-02-03")
    assert [r.month for r in earlier.collect()] == [dt.date(2026, 1, 1)]
    report = spend.spend_report(classified, charges, payer).collect()
    assert sorted(r.origin_key for r in report if r.origin == "bank") == ["t2", "t4"]
    assert len(report) == 5 and len({r.row_id for r in report}) == 5 and {r.weight for r in report} == {1.0}


def test_lead_time_kpis_by_week(spark, small_dir):
    from ledgerflow.plans import sales
    from ledgerflow.sources.tables import Tables
    lt = sales.shipment_lead_times(Tables(spark, small_dir).erp_sale_orders)
    weekly = sales.lead_time_kpis(lt, "week")
    assert weekly.columns[0] == "pickup_week"
    assert weekly.agg(F.sum("orders")).first()[0] == lt.count()
