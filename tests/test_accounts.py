"""Partners, users, organisations, bank accounts and expenses on small made-up rows."""

import datetime as dt

from ledgerflow.plans import orders


def test_organizations_contacts_users(spark):
    partners = spark.createDataFrame(
        [(1, "Acme", True, None, "contact", 1, 0), (2, "Ann", False, 1, "contact", 0, 0),
         (3, "Solo", False, None, "contact", 0, 0), (4, "User", False, None, "contact", 0, 0),
         (5, "Idle", False, None, "contact", 0, 0), (6, "Depot", False, 1, "delivery", 0, 0)],
        "partner_id int, partner_name string, is_company boolean, parent_partner_id int, address_type string, "
        "supplier_rank int, customer_rank int")
    users_tbl = spark.createDataFrame([(10, 4)], "user_id int, partner_id int")
    pos = spark.createDataFrame([(100, 3)], "purchase_order_id int, partner_id int")
    sos = spark.createDataFrame([(200, 2), (201, 4)], "sale_order_id int, partner_id int")
    orgs = orders.organizations(partners, users_tbl.select("partner_id"), pos, sos)
    got = {r.partner_id: (r.is_vendor, r.is_customer) for r in orgs.collect()}
    assert got == {1: (True, True), 3: (True, False)}
    assert [r.partner_id for r in orders.contacts(partners, orgs).collect()] == [2]
    assert orders.users(users_tbl, partners).first().user_name == "User"
