"""Sheet typing, planning inputs, aliases and redaction on small made-up rows."""

import datetime as dt

from ledgerflow.plans import people, planning


def test_clean_sheet_types_cells(spark):
    rows = [(" SKU-1 ", "12%", "y", "3.5"), ("SKU-2", "#DIV/0!", "n", ""), ("", "", "", ""), (None, None, None, None)]
    df = spark.createDataFrame(rows, "product_code string, take_rate string, is_buy string, daily_demand string")
    out = planning.clean_sheet(df, "product_code", {"take_rate": "percent", "is_buy": "flag", "daily_demand": "double"})
    got = {r.product_code: (r.take_rate, r.is_buy, r.daily_demand) for r in out.collect()}
    assert got == {"SKU-1": (0.12, True, 3.5), "SKU-2": (None, False, None)}
    assert [r.product_code for r in planning.take_rates(out).collect()] == ["SKU-1"]


def test_sourcing_quadrants_and_boundaries(spark):
    rows = [("a", 66729.06, 7.0), ("b", 70000.0, 1.0), ("c", 10.0, 9.0), ("d", 10.0, 1.0), ("e", None, 9.0)]
    df = spark.createDataFrame(rows, "product_code string, annual_spend double, complexity_score double")
    got = {r.product_code: r.sourcing_category for r in planning.sourcing_category(df).collect()}
    assert got == {"a": "strategic", "b": "leverage", "c": "bottleneck", "d": "routine"}


def test_planned_demand(spark):
    master = spark.createDataFrame([("S1", 2.0), ("S2", 0.0)], "product_code string, daily_demand double")
    prods = spark.createDataFrame([(1, " S1 ", True, True), (2, "S2", True, True)],
                                  "product_id int, product_code string, is_active boolean, is_purchasable boolean")
    r = planning.planned_demand(master, prods, "2026-12-31").collect()
    assert len(r) == 1 and r[0].weekly_demand == 14 and r[0].horizon_demand == 84
    assert r[0].week_start == dt.date(2026, 12, 28)


def test_aliases_resolve_to_canonical(spark):
    # made-up addresses for the test
    seed = spark.createDataFrame([(" Slack ", " Ann.Lee@Old.test ", "ann@new.test", "Ann")],
                                 "system string, alias_email string, canonical_email string, person string")
    aliases = people.email_aliases(seed)
    assert aliases.first().alias_key == "slack|ann.lee@old.test"
    df = spark.createDataFrame([("ANN.LEE@old.test",), ("bob@x.test ",)], "email string")
    got = sorted(r.email for r in people.resolve_alias(df, "email", aliases, "slack").collect())
    assert got == ["ann@new.test", "bob@x.test"]


def test_redact_params_ignores_key_case(spark):
    # made-up request parameters; the token values are not real credentials
    df = spark.createDataFrame([({"HAPIKEY": "abc", "limit": "100", "Token": "t"},)], "params map<string,string>")
    got = people.redact_params(df, "params").first().params
    assert got == {"HAPIKEY": "***", "limit": "100", "Token": "***"}
