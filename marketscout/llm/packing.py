"""Packing token sequences: best-fit decreasing in each partition, certified by lower bounds."""

from __future__ import annotations

import zlib
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketscout.llm.bpe import encode_bytes
from marketscout.llm.text import checkpointed, unused_name, utf8

#: Pieces that one task packs; bounds its memory whatever the size of the corpus.
PIECES_PER_TASK = 100_000


def token_pieces(text: Column, vocabulary: str, end_id: int, capacity: int) -> Column:
    """Spark column: each text's ids with ``end_id`` after them, in pieces of at most ``capacity``.

    An array of ``piece``, ``start``, ``length`` and ``ids_crc32`` (of the ids
    as little-endian unsigned 32-bit numbers).
    """
    end = int(end_id).to_bytes(4, "little")

    def cut(text: bytes) -> list[tuple[int, int, int, int]]:
        ids = encode_bytes(vocabulary, text) + end
        parts = (ids[at : at + 4 * capacity] for at in range(0, len(ids), 4 * capacity))
        return [(n, n * capacity, len(p) // 4, zlib.crc32(p)) for n, p in enumerate(parts)]

    @F.pandas_udf("array<struct<piece:int,start:bigint,length:bigint,ids_crc32:bigint>>")
    def pieces(texts: pd.Series) -> pd.Series:
        return texts.map(cut)

    return pieces(utf8(text))


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """A number of bins that no packing of ``lengths`` can do without.

    Applies dual feasible functions: each maps lengths so that whatever fits a
    bin still does, so the mapped total over the mapped capacity is a bound.
    The first kind counts lengths above ``capacity - a`` as full and drops those
    below ``a``, for every ``a``; the second rounds to multiples of ``1 / k``.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    number, total = np.cumsum(counts), np.cumsum(counts * sizes)
    a = np.arange(1, capacity // 2 + 1)
    between = total[capacity - a] - total[a - 1]
    bounds = [-(-total[-1] // capacity), *(number[-1] - number[capacity - a] - (-between // capacity))]
    for k in range(1, 33):
        steps, rest = np.divmod((k + 1) * sizes, capacity)
        mapped = np.where(rest == 0, k * sizes, steps * capacity)
        bounds.append(-(-int((counts * mapped).sum()) // (k * capacity)))
    return int(max(bounds))


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Bin and offset of each length, longest first into the fullest bin that has room; the number of bins."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, used = 0, 0  # the bits of ``rooms`` tell which amounts of room some bin has
    for at in np.argsort(-lengths, kind="stable"):
        length = int(lengths[at])
        fits = rooms >> length
        if fits:
            room = length + (fits & -fits).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            chosen, room, used = used, capacity, used + 1
        bins[at], offsets[at] = chosen, capacity - room
        left = room - length
        if left:
            with_room[left].append(chosen)
            rooms |= 1 << left
    return bins, offsets, used


def _packed(pieces: DataFrame, row: str, parts: int, attempt: int, capacity: int) -> DataFrame:
    """Deals the pieces to ``parts`` tasks and packs each; ``n_bins`` and ``bound`` repeat on its rows."""
    names = [c for c in pieces.columns if c not in ("part", "sequence_id", "offset", "n_bins", "bound")]

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "piece"], ignore_index=True)
        lengths = rows["length"].to_numpy()
        bins, offsets, used = best_fit_decreasing(lengths, capacity)
        rows["sequence_id"] = (rows["part"].to_numpy() << 32) + bins
        rows["offset"], rows["n_bins"], rows["bound"] = offsets, used, fewest_bins(lengths, capacity)
        return rows

    dealt = F.pmod(F.xxhash64(F.lit(attempt), "doc_id", "piece", "ids_crc32", row), F.lit(parts))
    rows = pieces.select(*names, (dealt + attempt * (1 << 24)).alias("part"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    schema += ", sequence_id bigint, offset bigint, n_bins bigint, bound bigint"
    return rows.groupBy("part").applyInPandas(pack, schema)


def _bins(packed: DataFrame) -> int:
    parts = packed.groupBy("part").agg(F.max("n_bins").alias("n"))
    return parts.agg(F.sum("n")).first()[0] or 0


def pack_pieces(pieces: DataFrame, capacity: int = 4096, attempts: int = 3) -> DataFrame:
    """Places pieces (``doc_id``, ``piece``, ``length``, ``ids_crc32``) into sequences of ``capacity`` tokens.

    Adds ``sequence_id`` and ``offset``.  Partitions whose number of bins equals
    its lower bound are done.  The others deal their pieces anew among
    themselves and pack again, as long as that saves a bin, at most
    ``attempts`` times.
    """
    # Rows alike in everything else are still dealt to different tasks.
    row = unused_name(pieces, "row")
    pieces = checkpointed(pieces.withColumn(row, F.monotonically_increasing_id()))
    done, packed = [], None
    for attempt in range(attempts):
        parts = max(1, ceil(pieces.count() / PIECES_PER_TASK))
        again = checkpointed(_packed(pieces, row, parts, attempt, capacity))
        if packed is not None and _bins(again) >= _bins(packed):
            break
        done.append(again.where("n_bins = bound"))
        packed = pieces = again.where("n_bins > bound")
        if parts == 1 or packed.isEmpty():
            break
    for part in done:
        packed = packed.unionByName(part)
    return packed.drop("part", "n_bins", "bound", row)


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    end_id: int = 1,
    capacity: int = 4096,
) -> DataFrame:
    """Packs whole documents into as few sequences of ``capacity`` tokens as best-fit decreasing finds.

    Returns a row for each piece: ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset``.  Only documents longer than a
    sequence are cut.  Null and empty texts hold the end token alone; rows that
    repeat an id are documents of their own.
    """
    pieces = docs.select(
        F.col(id_column).alias("doc_id"),
        F.explode(token_pieces(F.col(text_column), vocabulary, end_id, capacity)).alias("p"),
    )
    return pack_pieces(pieces.select("doc_id", "p.*"), capacity)
