"""Stretches of text that repeat with a fixed period, as broken templates and endless menus write.

A run is a stretch of words that equal the word one period before them.  Each
of its words occurs once in every period, so a word that a segment of the text
holds fewer times than a run has periods can't be in a run: it splits the
segment.  That is repeated on the parts until nothing splits, which leaves
nothing of ordinary prose, and only what remains is searched for runs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketscout.llm.text import utf8


def dense_segments(words: np.ndarray, shortest: int, cycles: int) -> list[np.ndarray]:
    """Positions of each segment of at least ``shortest`` words that all occur ``cycles`` times in it."""
    at = np.arange(len(words))
    while len(at):
        segment = np.cumsum(np.diff(at, prepend=at[0] - 2) > 1) - 1
        _, word, counts = np.unique(segment * (words.max() + 1) + words[at], return_inverse=True, return_counts=True)
        stays = (counts[word] >= cycles) & (np.bincount(segment)[segment] >= shortest)
        if stays.all():
            return np.split(at, np.flatnonzero(np.diff(segment)) + 1)
        at = at[stays]
    return []


def runs_of(words: np.ndarray, shortest: int, cycles: int) -> list[tuple[int, int, int]]:
    """``start``, ``length`` and ``period`` of every run in numbered words.

    Looks at windows of 1, 2, 4, ... words.  Inside a run the next window that
    equals one at least a period long lies exactly one period on, and nowhere
    else does that hold for long, so neighbouring windows with the same distance
    to their next copy are a run.  Each width finds the periods above its half.
    """
    found, width, names = [], 1, words
    while len(names) > 1:
        order = np.argsort(names, kind="stable")
        ahead = np.zeros(len(names), np.int64)
        equal = names[order[1:]] == names[order[:-1]]
        ahead[order[:-1][equal]] = np.diff(order)[equal]
        starts = np.flatnonzero(np.diff(ahead, prepend=-1))
        periods, windows = ahead[starts], np.diff(starts, append=len(ahead))
        lengths = windows - 1 + width + periods
        whole = (2 * periods > width) & (periods <= width) & (lengths >= np.maximum(shortest, cycles * periods))
        found += zip(starts[whole].tolist(), lengths[whole].tolist(), periods[whole].tolist(), strict=True)
        if width * cycles >= len(words):
            break
        pairs = names[:-width].astype(np.int64) * (int(names.max()) + 1) + names[width:]
        names, width = np.unique(pairs, return_inverse=True)[1], 2 * width
    return found


def find_runs(words: list[bytes], shortest: int, cycles: int) -> list[tuple[int, int, int]]:
    """All runs of a text's words by start, then period."""
    if len(words) < shortest:
        return []
    numbers: dict[bytes, int] = {}
    numbered = np.array([numbers.setdefault(w, len(numbers)) for w in words])
    found = [
        (int(part[0]) + start, length, period)
        for part in dense_segments(numbered, shortest, cycles)
        for start, length, period in runs_of(numbered[part], shortest, cycles)
    ]
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words with single spaces, of each run only the first period."""
    if runs:
        stays = np.ones(len(words), bool)
        for start, length, period in runs:
            stays[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(stays)]
    return b" ".join(words)


def periodic_runs(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shortest: int = 24, cycles: int = 3
) -> DataFrame:
    """The runs of each document and its text without their repetitions.

    A run has its smallest period, at least ``shortest`` words and ``cycles``
    (three or more) periods, and no neighbouring word continues it.  Returns a
    row for each input row: ``doc_id``, ``runs`` (an array of ``start``,
    ``length`` and ``period``, in words) and ``text``, the remaining words with
    single spaces.  Null and empty texts have no runs and an empty text; rows
    that repeat an id, or have none, are documents of their own.
    """
    if cycles < 3:
        raise ValueError("a run needs three periods or more")

    @F.pandas_udf("runs array<struct<start:bigint,length:bigint,period:bigint>>, text string")
    def searched(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = text.split()
            runs = find_runs(words, shortest, cycles)
            rows.append((runs, collapsed(words, runs).decode()))
        return pd.DataFrame(rows, columns=["runs", "text"])

    found = searched.asNondeterministic()(utf8(F.col(text_column)))
    return docs.select(F.col(id_column).alias("doc_id"), found.alias("found")).select("doc_id", "found.*")


def strongest_run(runs: Column) -> Column:
    """The run that repeats most often, of equal ones the first and then shortest; null without runs."""
    return F.array_min(F.transform(runs, lambda r: F.struct(
        (-r["length"] / r["period"]).alias("order"), r["start"].alias("start"), r["period"].alias("period"),
        r["length"].alias("length"),
    )))
