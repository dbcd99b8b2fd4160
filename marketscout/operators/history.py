"""How markets move: monthly supply, marts before and after changes, and scores against what opened later."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketscout.functions.text import split_categories
from marketscout.operators.changes import utc_day
from marketscout.operators.listings import clean_businesses_from_kept, kept_records
from marketscout.operators.scoring import CategoryGroup, category_listings, matched_categories

PLACE = ["category", "postal_code", "state"]


def clean_snapshot(records: DataFrame) -> DataFrame:
    """Clean listings of one record per business, without a city, which no score depends on.

    A null review count is no error: it leaves the business out of the mean success alone.
    """
    kept = kept_records(records.withColumn("city", F.lit(None).cast("string")))
    return clean_businesses_from_kept(kept, require_review_count=False)


def _monthly_states(listings: DataFrame, changes: DataFrame) -> DataFrame:
    """Each business's last record or change of a month, valid from ``month`` until before ``until``."""
    values = ["is_open", "postal_code", "categories"]
    # At equal times a listing record counts more than a change.
    events = listings.select(
        "business_id", F.struct(F.col("extracted_at").alias("at"), F.lit(1).alias("kind"), F.col("seq").alias("no")).alias("when"),
        F.lit("record").alias("op"), *values,
    ).unionByName(changes.select(
        "business_id", F.struct(F.col("changed_at").alias("at"), F.lit(0).alias("kind"), F.col("change_id").alias("no")).alias("when"),
        "op", *values,
    )).where("when.at is not null")
    month = F.trunc(utc_day("when.at"), "month").alias("month")
    last = events.groupBy("business_id", month).agg(F.max_by(F.struct("op", *values), "when").alias("s"))
    until = F.lead("month").over(Window.partitionBy("business_id").orderBy("month"))
    return last.select("month", until.alias("until"), "s.*")


def supply_trend(listings: DataFrame, changes: DataFrame, groups: Sequence[CategoryGroup]) -> DataFrame:
    """Open businesses per month, category and postal code, and the change from the month before.

    A month shows what listing records and changes up to its end say.  Rows
    appear where a month or the one before has open businesses.  Businesses
    become steps up and down that add up per place, so months without news cost
    nothing until the few result rows are written out.
    """
    day = F.greatest(*(
        F.lit(df.agg(F.max(utc_day(at))).first()[0]).cast("date")
        for df, at in ((listings, "extracted_at"), (changes, "changed_at"))
    ))
    states = _monthly_states(listings, changes).where("op != 'delete' and is_open = 1")
    steps = kept_records(states).select(
        F.explode(matched_categories(split_categories("categories"), groups)).alias("category"),
        "postal_code",
        F.array(
            F.struct("month", F.lit(1).alias("step")), F.struct(F.col("until").alias("month"), F.lit(-1).alias("step"))
        ).alias("steps"),
    )
    moved = (
        steps.select("category", "postal_code", F.inline("steps"))
        .where("month is not null")
        .groupBy("category", "postal_code", "month")
        .agg(F.sum("step").alias("net_change"))
        .where("net_change != 0")
    )
    place = Window.partitionBy("category", "postal_code").orderBy("month")
    spans = moved.withColumns({
        "open_businesses": F.sum("net_change").over(place),
        "end": F.coalesce(F.add_months(F.lead("month").over(place), -1), F.trunc(day, "month")),
    })
    end = F.when(F.col("open_businesses") == 0, F.col("month")).otherwise(F.col("end"))
    months = F.explode(F.sequence("month", end, F.expr("interval 1 month")))
    return spans.withColumn("at", months).select(
        F.col("at").alias("month"),
        "category",
        "postal_code",
        "open_businesses",
        F.when(F.col("at") == F.col("month"), F.col("net_change")).otherwise(F.lit(0)).cast("bigint").alias("net_change"),
    )


def _ranked(mart: DataFrame) -> DataFrame:
    """The mart with each place's ``rank`` in its category and the number of ``places`` there, in one pass."""
    category = Window.partitionBy("category")
    order = category.orderBy(F.desc("opportunity_score"), "postal_code", "state")
    return mart.withColumns({"rank": F.row_number().over(order), "places": F.count(F.lit(1)).over(category)})


def mart_movements(old: DataFrame, new: DataFrame) -> DataFrame:
    """Supply, score and rank of every place in two marts; null where a mart lacks the place."""

    def side(mart: DataFrame, name: str) -> DataFrame:
        return _ranked(mart).select(
            *PLACE,
            F.col("current_supply").alias(f"{name}_supply"),
            F.col("opportunity_score").alias(f"{name}_score"),
            F.col("rank").alias(f"{name}_rank"),
        )

    columns = [f"{name}_{c}" for c in ("supply", "score", "rank") for name in ("old", "new")]
    return side(old, "old").join(side(new, "new"), PLACE, "full_outer").select(*PLACE, *columns)


def opportunity_backtest(mart: DataFrame, opened: DataFrame, groups: Sequence[CategoryGroup]) -> DataFrame:
    """What opened in each tenth of a category's places, best scores first.

    ``mart`` is as of a past date, ``opened`` has the clean listings of
    businesses that appeared after it.
    """
    found = category_listings(opened, groups).groupBy(*PLACE).agg(F.count(F.lit(1)).alias("n"))
    tenth = F.floor(F.lit(10) * (F.col("rank") - 1) / F.col("places")) + 1
    placed = _ranked(mart).select(*PLACE, "total_individuals", tenth.cast("int").alias("score_tenth"))
    placed = placed.join(found, PLACE, "left")
    totals = placed.groupBy("category", "score_tenth").agg(
        F.count(F.lit(1)).alias("profiles"),
        F.sum("total_individuals").alias("total_individuals"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("new_businesses"),
    )
    return totals.withColumn("new_per_1000", F.try_divide(F.col("new_businesses") * 1000.0, "total_individuals"))
