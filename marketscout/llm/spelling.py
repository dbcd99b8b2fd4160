"""Spelling variants: words that differ in one letter from a much more frequent one.

Every word gets an end mark and is written in all its rotations.  Replacing,
dropping or adding a letter changes a word in one place; in the rotation that
has this place at its end, both words begin alike.  Sorted rotations therefore
put near words side by side, whatever the place of the difference.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketscout.llm.text import FOLD, checkpointed, utf8

#: Runs of letters, once A-Z are lower-cased.
LETTERS = re.compile("[a-zÀ-ÿ]+")

#: Different words that a task counts before it passes their counts on.
COUNTED_AT_ONCE = 500_000


def word_counts(docs: DataFrame, text_column: str = "text", least_length: int = 5, least_count: int = 3) -> DataFrame:
    """``word`` and ``n`` of the words with enough letters and occurrences in all texts."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(LETTERS.findall(text.translate(FOLD).decode()))
                if len(counts) >= COUNTED_AT_ONCE:
                    yield table(counts)
                    counts.clear()
        yield table(counts)

    def table(counts: Counter[str]) -> pd.DataFrame:
        kept = [(word, n) for word, n in counts.items() if len(word) >= least_length]
        return pd.DataFrame(kept, columns=["word", "n"])

    parts = docs.select(utf8(F.col(text_column)).alias("text")).mapInPandas(counted, "word string, n bigint")
    return parts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n_near`` and ``best`` for the words of ``words`` that have others one letter away.

    ``best`` is the near word with the largest ``n``, of equal ones the first.

    A rotation without its last letter is what two words share if one letter was
    replaced, and is a whole rotation of the word that lacks the letter.  So each
    word brings its rotations both ways.  A group of equal beginnings has at most
    one member for each letter of the alphabet and one without.
    """
    length = F.length("word")
    at = F.col("at")
    before, after = F.substring("word", F.lit(1), at), F.substring("word", at + 2, length)
    letter, earlier = F.substring("word", at + 1, F.lit(1)), F.substring("word", at, F.lit(1))
    places = words.select("word", "n", F.explode(F.sequence(F.lit(0), length)).alias("at"))
    # Dropping any of several equal letters in a row gives the same word: only the first counts.
    shorter = places.where(at < length).select(
        "word", "n", F.concat(after, F.lit("$"), before).alias("begins"),
        F.when((at > 0) & (letter == earlier), 1).otherwise(2).alias("skips"),
    )
    whole = places.select(
        "word", "n", F.concat(letter, after, F.lit("$"), before).alias("begins"), F.lit(0).alias("skips")
    )
    group = Window.partitionBy("begins")
    ranked = group.orderBy(F.desc("n"), "word").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    entry, skips = F.struct((-F.col("n")).alias("minus_n"), "word"), F.col("skips")
    scanned = shorter.unionByName(whole).select(
        "word", "skips",
        F.count(F.lit(1)).over(group).alias("members"),
        F.count_if(skips == 0).over(group).alias("whole"),
        F.count_if(skips == 2).over(group).alias("droppable"),
        F.first(entry).over(ranked).alias("first"),
        F.nth_value(entry, 2).over(ranked).alias("second"),
    ).where("members > 1")
    near = (
        F.when(skips == 0, F.col("droppable"))
        .when(skips == 2, F.col("members") - 1)
        .otherwise(F.col("members") - F.col("whole") - 1)
    )
    other = F.when(F.col("first.word") == F.col("word"), F.col("second")).otherwise(F.col("first"))
    found = scanned.select("word", near.alias("near"), other.alias("other"))
    return found.groupBy("word").agg(F.sum("near").alias("n_near"), F.min("other").alias("best")).select(
        "word", "n_near", F.col("best.word").alias("best"), (-F.col("best.minus_n")).alias("best_n")
    )


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of the chain of ``form`` from word to word.

    Each pass doubles how far every word looks, so few are needed.  Chains end,
    as each form is more frequent than the word before it.
    """
    reached = checkpointed(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")))
    while not reached.where("moved").isEmpty():
        ahead = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        reached = checkpointed(reached.join(ahead, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")
        ))
    return reached.select("word", "root")


def spelling_variants(
    docs: DataFrame, text_column: str = "text", least_length: int = 5, least_count: int = 3, ratio: int = 2
) -> DataFrame:
    """Every word of the texts with the more frequent word it seems to be a variant of.

    Words are runs of Latin letters with A-Z in lower case, of at least
    ``least_length`` letters and ``least_count`` occurrences.  Returns ``word``,
    ``form`` (the most frequent word one letter away, of equal ones the first, if
    it is at least ``ratio`` times as frequent, else null), ``root`` (the end of
    the chain of forms; the word itself without one), ``n``, ``n_near`` and
    ``form_n``.  Null and empty texts hold no words; a row that occurs several
    times counts each time; a table without words gives no rows.
    """
    words = checkpointed(word_counts(docs, text_column, least_length, least_count))
    near = words.join(near_words(words), "word", "left")
    takes = F.col("best_n") >= ratio * F.col("n")
    judged = checkpointed(near.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(takes, F.col("best")).alias("form"), F.when(takes, F.col("best_n")).alias("form_n"),
    ))
    roots = last_forms(judged.where("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
