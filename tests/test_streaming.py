"""Streaming jobs equal their batch counterparts, across restarts and replays."""

import os

import pytest

from marketscout.operators import changes, listings
from marketscout.operators.scoring import category_listings, load_groups, zip_category_supply
from marketscout.sources import tables
from marketscout.streaming import changes as stream_changes
from marketscout.streaming import listings as stream_listings
from marketscout.streaming.batchlog import BatchLog
from tests.conftest import data_root
from tests.test_against_sql import CASES
from tests.oracle import assert_same_rows

FOLDER = "odd"


def _arrive(df, order, path, files):
    df.repartitionByRange(files, *order).sortWithinPartitions(*order).write.mode("append").parquet(path)


def _stream(spark, path, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(path)


def _run(q):
    q.awaitTermination()
    assert q.exception() is None


def test_city_consensus_resumes_without_double_counting(spark, scratch):
    folder = os.path.join(data_root(), FOLDER)
    records = tables.listings(spark, folder)
    first = records.where("seq % 3 = 0")
    later = records.where("seq % 3 <> 0")
    _arrive(first, ["seq"], f"{scratch}/in", 2)
    state, ckpt = f"{scratch}/state", f"{scratch}/ckpt"
    _run(stream_listings.start_city_consensus(_stream(spark, f"{scratch}/in", records.schema), state, ckpt))
    partial = stream_listings.city_consensus_view(spark, state)
    assert sorted(partial.collect()) == sorted(listings.city_consensus(first).collect())
    # More files arrive; the restarted query picks up only the new ones.
    _arrive(later, ["seq"], f"{scratch}/in", 3)
    _run(stream_listings.start_city_consensus(_stream(spark, f"{scratch}/in", records.schema), state, ckpt))
    assert_same_rows(stream_listings.city_consensus_view(spark, state), folder, CASES["city_consensus"])


def test_replayed_batch_is_written_once(spark, scratch):
    log = BatchLog(f"{scratch}/log")
    df = spark.createDataFrame([(1,), (2,)], "x int")
    log.write(df, 0)
    log.write(df, 0)
    log.write(df, 1)
    assert log.read(spark, "x int").count() == 4


def test_change_feed_streams_match_batch(spark, scratch):
    folder = os.path.join(data_root(), FOLDER)
    feed = tables.listing_changes(spark, folder)
    _arrive(feed, ["arrived_at", "change_id"], f"{scratch}/in", 5)
    path = f"{scratch}/in"
    _run(stream_changes.start_listing_upserts(_stream(spark, path, feed.schema), f"{scratch}/s1", f"{scratch}/c1"))
    _run(stream_changes.start_daily_changes(_stream(spark, path, feed.schema), f"{scratch}/s2", f"{scratch}/c2"))
    _run(stream_changes.start_late_changes(_stream(spark, path, feed.schema), f"{scratch}/s3", f"{scratch}/c3"))
    upserts = stream_changes.listing_upserts_view(spark, f"{scratch}/s1", tables.listings(spark, folder))
    assert_same_rows(upserts, folder, CASES["listing_upserts"])
    batch_daily = changes.daily_changes(changes.daily_change_keys(feed))
    assert sorted(stream_changes.daily_changes_view(spark, f"{scratch}/s2").collect()) == sorted(batch_daily.collect())
    late = stream_changes.late_changes_view(spark, f"{scratch}/s3")
    assert sorted(late.collect()) == sorted(changes.late_changes(feed).collect())


def test_zip_supply_stream(spark, scratch):
    folder = os.path.join(data_root(), FOLDER)
    records = tables.listings(spark, folder)
    groups = load_groups(tables.category_groups(spark, folder))
    _arrive(records, ["seq"], f"{scratch}/in", 4)
    _run(stream_listings.start_zip_supply(_stream(spark, f"{scratch}/in", records.schema), groups, f"{scratch}/s", f"{scratch}/c"))
    got = {(r["category"], r["postal_code"]): (r["current_supply"], r["avg_success"]) for r in stream_listings.zip_supply_view(spark, f"{scratch}/s").collect()}
    clean = listings.clean_businesses(records)
    want = {(r["category"], r["postal_code"]): (r["current_supply"], r["avg_success"]) for r in zip_category_supply(category_listings(clean, groups)).collect()}
    assert got.keys() == want.keys()
    for k, (n, avg) in want.items():
        assert got[k][0] == n
        assert (avg is None and got[k][1] is None) or abs(got[k][1] - avg) <= 1e-9 * max(1.0, abs(avg))


def test_compaction_keeps_the_view(spark, scratch):
    folder = os.path.join(data_root(), FOLDER)
    records = tables.listings(spark, folder)
    _arrive(records, ["seq"], f"{scratch}/in", 5)
    state = f"{scratch}/state"
    query = stream_listings.start_city_consensus(
        _stream(spark, f"{scratch}/in", records.schema), state, f"{scratch}/ckpt", compact_every=2
    )
    _run(query)
    log = BatchLog(f"{state}/votes")
    paths = log.paths(spark)
    assert "compacted=" in paths[0] and len(paths) == 2  # base covering 4 batches, then batch 5
    assert_same_rows(stream_listings.city_consensus_view(spark, state), folder, CASES["city_consensus"])


def test_a_log_refuses_the_batches_of_another_stream(spark, scratch):
    records = tables.listings(spark, os.path.join(data_root(), FOLDER))
    _arrive(records, ["seq"], f"{scratch}/in", 1)
    for checkpoint in ("first", "second"):
        arrivals = _stream(spark, f"{scratch}/in", records.schema)
        query = stream_listings.start_city_consensus(arrivals, f"{scratch}/state", f"{scratch}/{checkpoint}")
        if checkpoint == "first":
            _run(query)
        else:
            with pytest.raises(Exception, match="batches of another stream"):
                query.awaitTermination()
