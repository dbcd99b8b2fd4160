"""One small built case per semantic rule of the cleaning and scoring jobs."""

import math

import pytest
from pyspark.sql import functions as F

from marketscout.operators import income, listings, scoring
from marketscout.operators.stats import cosine, fit_scaler, minmax_by_group
from marketscout.params import MARRIAGE_FEATURES, PROFILE_FEATURES, RATIO_FEATURES
from marketscout.schemas import LISTINGS

LISTING_COLS = [f.name for f in LISTINGS.fields]


def _listings(spark, rows):
    """rows: (seq, business_id, city, state, postal_code, categories, stars, review_count)."""
    full = []
    for seq, bid, city, state, code, cats, stars, reviews in rows:
        full.append((seq, bid, f"n{bid}", "", city, state, code, None, None, stars, reviews, 1, None, cats, None, None))
    return spark.createDataFrame(full, LISTINGS)


def test_tie_goes_to_city_seen_first_and_null_cities_do_not_vote(spark):
    df = _listings(
        spark,
        [
            (5, "a", "Zeta", "TX", "10001", None, 4.0, 1),
            (2, "b", "alpha", "TX", "10001", None, 4.0, 1),
            (9, "c", "ZETA ", "TX", "10001", None, 4.0, 1),
            (3, "d", "Alpha.", "TX", "10001", None, 4.0, 1),
            (1, "e", None, "TX", "10001", None, 4.0, 1),
            (4, "f", "...", "TX", "10001", None, 4.0, 1),
            (6, "g", "Solo", "TX", " 2134", None, 4.0, 1),
            (7, "h", "Gone", "TX", "", None, 4.0, 1),
        ],
    )
    got = {r["postal_code"]: r["city_consensus"] for r in listings.city_consensus(df).collect()}
    # ALPHA and ZETA tie 2-2; ALPHA's first vote (seq 2) is earlier. '' pads to 00000 and is dropped.
    assert got == {"10001": "ALPHA", "02134": "SOLO"}
    ties = listings.consensus_ties(df).collect()
    assert [(r["postal_code"], r["city_consensus"], r["tied_cities"], r["top_votes"]) for r in ties] == [
        ("10001", "ALPHA", 2, 2)
    ]


def test_cleaner_pads_without_stripping_and_overwrites_city(spark):
    df = _listings(
        spark,
        [
            (1, "a", "Reno", "nv ", " 89501", "Food", 4.0, 3),
            (2, "b", "Reno", "NV", "89501", None, 4.0, 3),
            (3, "c", "Boston", "ma", "2134", "a,,b,", 5.0, 0),
            (4, "d", "Nowhere", "TX", "77001", "Bars", 3.0, 1),
            (5, "e", "Place", "TX", "12345-6789", "Bars", 3.0, 1),
            (6, "f", "Far", "TX", "336021234", "Bars", 3.0, 1),
        ],
    )
    consensus = listings.city_consensus(df.where("seq <> 4"))
    rows = {r["business_id"]: r for r in listings.clean_businesses(df, consensus).collect()}
    # ' 89501' voted (stripped) but is not all digits unstripped, so it is dropped here.
    assert sorted(rows) == ["b", "c", "d", "f"]
    assert rows["b"]["city"] == "RENO" and rows["b"]["categories"] == [""]
    assert rows["c"]["postal_code"] == "02134" and rows["c"]["state"] == "MA" and rows["c"]["categories"] == ["a", "", "b", ""]
    assert rows["d"]["city"] is None  # no consensus for its code: the own city is not kept
    assert rows["f"]["postal_code"] == "336021234"


def test_null_review_count_on_a_kept_listing_fails(spark):
    df = _listings(spark, [(1, "a", "X", "TX", "10001", "Food", 4.0, None)])
    with pytest.raises(Exception, match="null review_count"):
        listings.clean_businesses(df).collect()


def _income(spark, rows):
    """rows: (zipcode, state, agi_stub, n1, n2, mars2)."""
    full = [(1, s, z, b, n1, 0.0, m2, 0.0, n2, 0.0, 0.0) for z, s, b, n1, n2, m2 in rows]
    schema = "statefips int, state string, zipcode long, agi_stub int, n1 double, mars1 double, mars2 double, mars4 double, n2 double, numdep double, a00100 double"
    return spark.createDataFrame(full, schema)


def test_income_features_average_repeats_and_fill_gaps(spark):
    df = _income(
        spark,
        [
            (2134, "MA", 1, 10.0, 20.0, 5.0),
            (2134, "MA", 1, 30.0, 40.0, 10.0),  # repeated bracket: returns averaged, population summed
            (2134, "MA", 6, 20.0, 0.0, 3.0),  # n2 = 0: ratio undefined, skipped
            (2134, "MA", None, 99.0, 7.0, 1.0),  # no bracket: population only
            (2134, None, 1, 10.0, 10.0, 1.0),  # null state dropped
            (0, "MA", 1, 10.0, 10.0, 1.0),  # state total dropped
            (99999, "MA", 1, 10.0, 10.0, 1.0),  # unallocated dropped
            (5000, "CT", 2, 0.0, 0.0, 0.0),  # no defined ratio: no feature row
        ],
    )
    rows = {r["postal_code"]: r for r in income.income_features(df).collect()}
    assert sorted(rows) == ["02134"]
    r = rows["02134"]
    assert r["ratio_under_25k"] == pytest.approx(20.0 / 40.0) and r["ratio_over_200k"] == pytest.approx(0.5)
    assert r["ratio_25k_to_50k"] == 0.0
    assert r["marriage_ratio_under_25k"] == pytest.approx((0.5 + 0.5) / 2)
    assert r["marriage_ratio_over_200k"] == 0.0
    assert r["total_individuals"] == 67.0
    pop = {x["postal_code"]: x["total_individuals"] for x in income.zip_population(df).collect()}
    assert pop == {"02134": 67.0, "05000": 0.0}


def test_all_zero_returns_give_null_shares(spark):
    df = _income(spark, [(7, "TX", 1, 0.0, 10.0, 2.0)])
    r = income.income_features(df).collect()[0]
    assert all(r[c] is None for c in RATIO_FEATURES) and r[MARRIAGE_FEATURES[0]] == pytest.approx(0.4)


def test_bracket_outside_range_fails(spark):
    df = _income(spark, [(7, "TX", 9, 1.0, 10.0, 2.0)])
    with pytest.raises(Exception, match="outside 1..6"):
        income.income_features(df).collect()


def _joined(spark, rows):
    """rows: (business_id, state, postal_code, categories list, stars, review_count)."""
    cols = ["business_id", "name", "city", "state", "stars", "review_count", "categories", "postal_code", *PROFILE_FEATURES]
    full = [(b, "n", "C", s, st, rc, cats, pc, *([0.1] * 12), 100.0) for b, s, pc, cats, st, rc in rows]
    schema = ", ".join(
        f"{c} {t}"
        for c, t in zip(cols, ["string"] * 4 + ["double", "bigint", "array<string>", "string"] + ["double"] * 13)
    )
    return spark.createDataFrame(full, schema)


def test_whole_label_matching_counts_once_per_group(spark):
    groups = [scoring.custom_group(["Restaurants", "Food"]), scoring.custom_group(["Bars", "Nightlife"])]
    joined = _joined(
        spark,
        [
            ("a", "TX", "1", ["Fast Food"], 4.0, 1),
            ("b", "TX", "1", ["restaurants"], 4.0, 1),
            ("c", "TX", "1", ["Bars", "Nightlife", "Food"], 4.0, 1),
            ("d", "TX", "1", ["Food", "Restaurants"], 4.0, 1),
        ],
    )
    got = sorted((r["business_id"], r["category"]) for r in scoring.category_listings(joined, groups).collect())
    assert got == [("c", "bars_nightlife"), ("c", "restaurants_food"), ("d", "restaurants_food")]


def test_supply_joins_by_postal_code_across_states(spark):
    groups = [scoring.custom_group(["Food"])]
    joined = _joined(spark, [("a", "TX", "1", ["Food"], 4.0, 3), ("b", "OK", "1", ["Food"], None, 3)])
    profiles = joined.select("city", "state", "postal_code", *PROFILE_FEATURES).distinct()
    supply = scoring.zip_category_supply(scoring.category_listings(joined, groups))
    rows = scoring.category_profiles(profiles, supply, groups).collect()
    assert sorted((r["state"], r["current_supply"]) for r in rows) == [("OK", 2), ("TX", 2)]
    # Null stars count as supply but not in the mean success.
    assert all(r["avg_success"] == pytest.approx(4.0 * math.log(4.0)) for r in rows)
    assert all(r["current_density"] == pytest.approx(2 / 100.0) for r in rows)


def test_threshold_is_inclusive(spark):
    df = spark.createDataFrame(
        [("c", f"{i}", "S", 1, float(v)) for i, v in enumerate([1, 2, 2, 2])],
        "category string, postal_code string, state string, current_supply long, avg_success double",
    )
    t = scoring.success_thresholds(df, 0.95)
    anchors = scoring.anchor_profiles(df, t).collect()
    assert t.collect()[0]["threshold"] == 2.0 and len(anchors) == 3


def test_constant_columns_scale_to_zero(spark):
    df = spark.createDataFrame([("g", 0.1, 5.0), ("g", 0.1, 7.0), ("g", 0.1, 9.0)], "g string, a double, b double")
    z = fit_scaler(df, ["a", "b"]).transform(df).collect()
    assert [r["z_a"] for r in z] == [0.0, 0.0, 0.0]
    assert [round(r["z_b"], 12) for r in z] == [round(-math.sqrt(1.5), 12), 0.0, round(math.sqrt(1.5), 12)]
    mm = minmax_by_group(df, "g", ["a", "b"]).collect()
    assert [r["a_norm"] for r in mm] == [0.0, 0.0, 0.0] and sorted(r["b_norm"] for r in mm) == [0.0, 0.5, 1.0]


def test_rows_of_a_category_stay_spread_over_tasks(spark):
    limits = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    before = {k: spark.conf.get(k) for k in limits}
    category = F.when(F.col("id") % 2 == 0, "bars").otherwise("food").alias("category")
    rows = spark.range(0, 800, 1, 8).select(category, F.col("id").cast("double").alias("z_a"))
    centroids = rows.groupBy("category").agg(F.avg("z_a").alias("z_a"))
    thresholds = rows.groupBy("category").agg(F.min("z_a").alias("threshold"))
    supplied = rows.select("category", F.lit(1).alias("current_supply"), F.col("z_a").alias("avg_success"))
    try:
        for k in limits:
            spark.conf.set(k, "-1")
        for joined in (
            minmax_by_group(rows, "category", ["z_a"]),
            scoring.similarity(rows, centroids, ["a"]),
            scoring.anchor_profiles(supplied, thresholds),
        ):
            tasks = joined.groupBy(F.spark_partition_id().alias("task")).count().collect()
            assert sorted(r["count"] for r in tasks) == [100] * 8
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_cosine_with_zero_vector_is_zero(spark):
    df = spark.createDataFrame([(0.0, 0.0, 1.0, 1.0), (1.0, 0.0, 2.0, 0.0), (1e-13, 0.0, 1.0, 0.0)], "a double, b double, c double, d double")
    got = [r[0] for r in df.select(cosine([F.col("a"), F.col("b")], [F.col("c"), F.col("d")])).collect()]
    assert got == [0.0, 1.0, 0.0]


def test_ranks_break_score_ties_by_postal_code_then_state(spark):
    mart = spark.createDataFrame(
        [("c", "2", "TX", 0.5), ("c", "1", "TX", 0.5), ("c", "1", "AK", 0.5), ("c", "0", "ZZ", 0.9)],
        "category string, postal_code string, state string, opportunity_score double",
    )
    got = [(r["postal_code"], r["state"], r["rank"]) for r in scoring.opportunity_ranks(mart).orderBy("rank").collect()]
    assert got == [("0", "ZZ", 1), ("1", "AK", 2), ("1", "TX", 3), ("2", "TX", 4)]


def test_income_quality_report_counts(spark):
    df = _income(
        spark,
        [
            (2134, "MA", 1, 10.0, 20.0, 5.0),
            (2134, "MA", 1, 12.0, 20.0, 5.0),  # repeated bracket 1
            (2134, "MA", 2, 0.0, 0.0, 0.0),  # zero row, undefined ratio
            (2134, "MA", None, 1.0, 1.0, 0.0),  # null bracket
            (0, "MA", 1, 5.0, 5.0, 1.0),  # state total
            (0, "MA", 1, 5.0, 5.0, 1.0),  # repeated bracket of the placeholder code
            (99999, None, 3, 1.0, 1.0, 1.0),  # null state forms its own row
        ],
    )
    got = {r["state"]: r.asDict() for r in income.income_quality_report(df).collect()}
    ma = got["MA"]
    assert (ma["rows"], ma["sentinel_rows"], ma["null_bracket_rows"], ma["zero_rows"], ma["undefined_ratio_rows"]) == (6, 2, 1, 1, 1)
    # One real code with brackets 1 and 2 present: 4 missing; repeats counted for every code.
    assert (ma["codes"], ma["missing_brackets"], ma["repeated_brackets"]) == (1, 4, 2)
    none = got[None]
    assert (none["rows"], none["sentinel_rows"], none["codes"], none["missing_brackets"]) == (1, 1, 0, 0)


def test_loss_report_and_unmatched_reasons(spark):
    from marketscout.operators import enrich

    records = _listings(
        spark,
        [
            (1, "a", "X", "TX", None, None, 4.0, 1),
            (2, "b", "X", "TX", "", None, 4.0, 1),
            (3, "c", "X", "TX", "99999", None, 4.0, 1),
            (4, "d", "X", "TX", "12345-6789", None, 4.0, 1),
            (5, "e", "X", "ok", "2134", None, 4.0, 1),  # code known under another state
            (6, "f", "X", "tx ", "77001", None, 4.0, 1),
            (7, "g", "X", None, "77001", None, 4.0, 1),  # null state matches nothing
            (8, "h", "X", "TX", "55555", None, 4.0, 1),  # code without demographics
        ],
    )
    features = spark.createDataFrame(
        [("02134", "MA", *([0.1] * 12), 10.0), ("77001", "TX", *([0.1] * 12), 10.0)],
        ["postal_code", "state", *PROFILE_FEATURES],
    )
    report = {r["reason"]: (r["records"], r["share"]) for r in enrich.listing_quality_report(records, features).collect()}
    assert report == {
        "null_postal_code": (1, 1 / 8),
        "sentinel_postal_code": (2, 2 / 8),
        "non_numeric_postal_code": (1, 1 / 8),
        "no_income_match": (3, 3 / 8),
        "kept": (1, 1 / 8),
    }
    clean = listings.clean_businesses(records)
    reasons = {r["business_id"]: r["reason"] for r in enrich.unmatched_listings(clean, features).collect()}
    assert reasons == {"e": "state_mismatch", "g": "state_mismatch", "h": "no_postal_code"}


def test_codes_in_two_states(spark):
    from marketscout.operators import enrich

    features = spark.createDataFrame(
        [
            ("02134", "MA", *([0.1] * 12), 10.0),
            ("02134", "Ma", *([0.1] * 12), 10.0),  # another state value: compared as given
            ("02134", "CT", *([0.1] * 12), 10.0),
            ("77001", "TX", *([0.1] * 12), 10.0),
            ("88888", "NM", *([0.1] * 12), 10.0),
            ("88888", "AZ", *([0.1] * 12), 10.0),
        ],
        ["postal_code", "state", *PROFILE_FEATURES],
    )
    records = _listings(spark, [(1, "a", "X", "MA", "2134", None, 4.0, 1), (2, "a", "X", "TX", "02134", None, 4.0, 1)])
    clean = listings.clean_businesses(records)
    got = {r["postal_code"]: (r["states"], r["listings"]) for r in enrich.zip_state_conflicts(features, clean).collect()}
    assert got == {"02134": (["CT", "MA", "Ma"], 2), "88888": (["AZ", "NM"], 0)}
