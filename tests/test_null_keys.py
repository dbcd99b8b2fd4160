"""The null check reports a missing review count and fails; it isn't stopped by the cleaner before that."""

import pytest

from marketscout.operators.enrich import null_key_violations
from marketscout.operators.listings import clean_businesses
from marketscout.sources.tables import listings
from pyspark.sql import functions as F

from tests.conftest import data_root


def test_null_review_count_is_counted_then_fails(spark):
    rows = listings(spark, f"{data_root()}/sf0.001").withColumn("review_count", F.lit(None).cast("bigint"))
    clean = clean_businesses(rows, require_review_count=False)
    with pytest.raises(ValueError, match=f"review_count: {clean.count()}"):
        null_key_violations(clean)
