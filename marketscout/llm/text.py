"""Text rules and table helpers that the corpus operators share.

Words are runs of characters other than the six ASCII white-space characters,
and only the letters A-Z are lower-cased, so every operator splits and folds a
text alike in Python and in Spark SQL.  A missing text counts as an empty one.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = UPPER.lower()
SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"

#: ``bytes.translate`` table that lower-cases A-Z and keeps every other byte of UTF-8.
FOLD = bytes.maketrans(UPPER.encode(), LOWER.encode())
#: Bytes that don't start a visible character: white space and UTF-8 continuation bytes.
_NOT_VISIBLE = SPACE.encode() + bytes(range(0x80, 0xC0))


def ascii_lower(text: Column) -> Column:
    return F.translate(text, UPPER, LOWER)


def utf8(text: Column) -> Column:
    """The text as UTF-8 bytes, empty where it is null."""
    return F.coalesce(text.cast("string"), F.lit("")).cast("binary")


def learns(doc_id: Column, fold: int, folds: int = 5) -> Column:
    """Whether a row may teach a model: its id's checksum doesn't fall into the held-out fold."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds != fold, F.lit(True))


def unused_name(df: DataFrame, base: str) -> str:
    """``base``, lengthened until no column of ``df`` has that name."""
    taken = {name.lower() for name in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def own_columns(df: DataFrame) -> list[Column]:
    """The columns of ``df`` for a selection from a wider table, also those with dots in their names."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in df.columns]


def checkpoint_folder(spark: SparkSession) -> str:
    """This session's folder below the one that ``spark.checkpoint.dir`` names.

    Only a session that names none, as in local trials, gets a temporary one.
    """
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(
            spark.conf.get("spark.checkpoint.dir", None) or tempfile.mkdtemp(prefix="corpus-")
        )
    return spark.sparkContext.getCheckpointDir()


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the checkpoint folder.

    A lost executor then costs no more than the steps after it.
    """
    checkpoint_folder(df.sparkSession)
    return df.checkpoint()


STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_distinct_words",
    "n_upper",
    "n_digits",
    "n_marks",
    "n_bytes",
    "n_lines",
)


def repeated_words(words: list[bytes], width: int = 5) -> int:
    """Words inside windows of ``width`` words that the text holds twice or more."""
    windows = list(zip(*(words[i:] for i in range(width)), strict=False))
    if len(set(windows)) == len(windows):
        return 0
    first: dict[tuple[bytes, ...], int] = {}
    inside = np.zeros(len(words) + 1, dtype=np.int64)
    for at, window in enumerate(windows):
        earlier = first.setdefault(window, at)
        if earlier != at:
            for start in {earlier, at}:
                inside[start] += 1
                inside[start + width] -= 1 if start + width <= len(words) else 0
    return int((np.cumsum(inside)[: len(words)] > 0).sum())


def measure(text: bytes) -> tuple[int, ...]:
    """The :data:`STATISTICS` of one UTF-8 text."""
    words, lines = text.split(), text.split(b"\n")
    filled = [line for line in lines if line.strip()]

    def count(chars: bytes) -> int:
        return len(text) - len(text.translate(None, chars))

    return (
        len(words),
        len(text.translate(None, _NOT_VISIBLE)),
        count(SYMBOLS),
        len(filled) - len(set(filled)),
        repeated_words(words),
        len(set(words)),
        count(UPPER.encode()),
        count(b"0123456789"),
        count(b"!?"),
        len(text),
        len(lines),
    )


def _measured(texts: Iterable[bytes]) -> pd.DataFrame:
    return pd.DataFrame([measure(t) for t in texts], columns=STATISTICS, dtype="int64")


_STATISTICS_TYPE = T.StructType([T.StructField(name, T.LongType()) for name in STATISTICS])


def text_statistics(text: Column) -> Column:
    """A struct of the :data:`STATISTICS` of each text, whole texts in Arrow batches."""

    @F.pandas_udf(_STATISTICS_TYPE)
    def statistics(texts: pd.Series) -> pd.DataFrame:
        return _measured(texts)

    # Optimisers copy deterministic expressions into each filter above them and run them again.
    return statistics.asNondeterministic()(utf8(text))
