"""Change-feed merge rules on built rows."""

from datetime import datetime

from pyspark.sql import functions as F

from marketscout.operators import changes
from marketscout.schemas import LISTING_CHANGES, LISTINGS


def _t(day: int, hour: int = 0) -> datetime:
    return datetime(2024, 1, day, hour)


def _snapshot(spark, rows):
    """rows: (seq, business_id, name, extracted_at)."""
    full = [(seq, b, n, "", "City", "TX", "10001", None, None, 4.0, 5, 1, None, "Food", None, ts) for seq, b, n, ts in rows]
    return spark.createDataFrame(full, LISTINGS)


def _changes(spark, rows):
    """rows: (change_id, business_id, op, changed_at, name)."""
    full = []
    for cid, b, op, ts, name in rows:
        values = (None,) * 8 if op == "delete" else (name, "C", "TX", "10001", "Food", 3.0, 7, 0)
        full.append((cid, b, op, ts, ts, *values))
    return spark.createDataFrame(full, LISTING_CHANGES)


def test_merge_rules(spark):
    snapshot = _snapshot(
        spark,
        [
            (1, "a", "old a", _t(5)),
            (2, "a", "older a", _t(3)),  # earlier extract of the same business
            (3, "b", "b", _t(5)),
            (4, "c", "c", _t(5)),
            (5, "d", "d", _t(5)),
            (6, "e", "e", _t(5)),
        ],
    )
    feed = _changes(
        spark,
        [
            (10, "a", "update", _t(6), "new a"),
            (10, "a", "update", _t(6), "new a"),  # redelivered copy
            (11, "b", "update", _t(4), "stale b"),  # older than the snapshot: ignored
            (12, "c", "delete", _t(6), None),
            (13, "d", "delete", _t(6), None),
            (14, "d", "update", _t(7), "back d"),  # update after delete
            (15, "e", "update", _t(8), "e by 15"),
            (16, "e", "update", _t(8), "e by 16"),  # same event time: larger change id wins
            (17, "f", "insert", _t(2), "new f"),  # business only in the feed
            (18, "g", "delete", _t(2), None),  # delete of an unknown business
        ],
    )
    got = {r["business_id"]: r for r in changes.listing_upserts(snapshot, feed).collect()}
    assert sorted(got) == ["a", "b", "d", "e", "f"]
    assert got["a"]["name"] == "new a" and got["a"]["updated_at"] == _t(6) and got["a"]["stars"] == 3.0
    assert got["b"]["name"] == "b" and got["b"]["updated_at"] == _t(5)
    assert got["d"]["name"] == "back d"
    assert got["e"]["name"] == "e by 16"
    assert got["f"]["name"] == "new f" and got["f"]["is_open"] == 0


def test_late_changes_and_daily_counts(spark):
    feed = _changes(spark, [(1, "a", "update", _t(1, 1), "x"), (2, "b", "insert", _t(1, 2), "y")])
    late = feed.withColumn("arrived_at", feed["changed_at"] + F.expr("INTERVAL 25 HOURS"))
    mixed = feed.where("change_id = 1").unionByName(late.where("change_id = 2")).unionByName(late.where("change_id = 2"))
    rows = changes.late_changes(mixed).collect()
    assert [(r["change_id"], r["delay_seconds"]) for r in rows] == [(2, 25 * 3600)]
    daily = {(r["day"].isoformat(), r["op"]): (r["changes"], r["businesses"]) for r in changes.daily_changes(changes.daily_change_keys(mixed)).collect()}
    assert daily == {("2024-01-01", "update"): (1, 1), ("2024-01-01", "insert"): (1, 1)}
