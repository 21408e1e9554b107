"""Seat history loaded export by export."""

import datetime as dt
import random

from pyspark.sql import functions as F

from ledgerflow.plans import seats
from tests.helpers import normalised


def test_exports_in_any_order_give_the_same_history(spark):
    rng = random.Random(3)
    days = [dt.date(2026, 1, 5) + dt.timedelta(weeks=n) for n in range(6)]
    rows = [(day, None, f"{who}@x.test", rng.choice(["user", "admin"]), "active", rng.choice(["standard", "premium"]))
            for day in days for who in ("ann", "bob", "cy", "di") if rng.random() < 0.6]
    exports = spark.createDataFrame(rows, "export_date date, member_name string, user_email string, member_role string, member_status string, seat_tier string")
    snapshots = seats.member_snapshots(exports).cache()
    order = [days[i] for i in (2, 5, 0, 3, 1, 4, 3)]  # late ones, and one loaded twice
    loaded = {order[0]}
    history = seats.seat_history(seats.presence_grid(snapshots.filter(F.col("snapshot_date") == order[0])))
    for day in order[1:]:
        later = min((d for d in loaded if d > day), default=None)
        history = seats.history_with_export(history, snapshots.filter(F.col("snapshot_date") == day), day, later)
        history = spark.createDataFrame(history.collect(), history.schema)
        loaded.add(day)
        want = seats.seat_history(seats.presence_grid(snapshots.filter(F.col("snapshot_date").isin(*loaded))))
        assert normalised(history.collect()) == normalised(want.collect()), day
