"""Dropping lines that earlier documents hold, by merge joins with sorted runs of line hashes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketscout.llm.text import SPACE, ascii_lower, checkpointed, own_columns, unused_name

KEY = ["h1", "h2"]


class SeenLines:
    """The lines of all batches so far, as sorted runs of 128-bit hashes in levels.

    Each run is partitioned and sorted by hash when it is written, so a new
    batch is compared with it by a merge join that moves and sorts the batch
    alone.  ``fanout`` runs of one level merge into one of the next, which keeps
    the number of runs at the logarithm of the number of batches.
    """

    def __init__(self, fanout: int = 2):
        self._fanout = fanout
        self._levels: list[list[DataFrame]] = []

    @staticmethod
    def _run(keys: DataFrame) -> DataFrame:
        """Writes keys so that later plans know their partitions and order, which only fixed plans record."""
        conf = keys.sparkSession.conf
        partitions, adaptive = int(conf.get("spark.sql.shuffle.partitions")), conf.get("spark.sql.adaptive.enabled")
        conf.set("spark.sql.adaptive.enabled", "false")
        try:
            return checkpointed(keys.repartition(partitions, *KEY).sortWithinPartitions(*KEY))
        finally:
            conf.set("spark.sql.adaptive.enabled", adaptive)

    def add(self, lines: DataFrame) -> DataFrame:
        """Takes a batch's lines and returns those keys no earlier batch had, with their ``first`` document."""
        fresh = lines.groupBy(*KEY).agg(F.min("document").alias("first"))
        for level in self._levels:
            for run in level:
                fresh = fresh.join(run.select(*KEY).hint("merge"), KEY, "left_anti")
        fresh = self._run(fresh)
        self._store(fresh, 0)
        return fresh

    def _store(self, run: DataFrame, level: int) -> None:
        if level == len(self._levels):
            self._levels.append([])
        self._levels[level].append(run)
        if len(self._levels[level]) == self._fanout:
            merged = self._levels[level][0]
            for other in self._levels[level][1:]:
                merged = merged.unionByName(other)
            self._levels[level] = []
            self._store(self._run(merged), level + 1)


def _repeated(rows: DataFrame, shortest: int, batches: int) -> DataFrame:
    """``document``, ``version`` and the array ``dropped`` of line positions, where there are any.

    ``rows`` has ``document``, ``version`` (a hash that tells rows with one id
    apart) and ``text``.
    """
    lines = rows.select(
        "document", "version", F.posexplode(F.split(ascii_lower(F.col("text")), "\n")).alias("at", "line")
    ).withColumn("line", F.btrim("line", F.lit(SPACE)))
    lines = lines.where(F.length("line") >= shortest).select(
        "document", "version", "at", F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2")
    )
    lines = checkpointed(lines)
    cuts = lines.approxQuantile("document", [n / batches for n in range(1, batches)], 0.01)
    batch = sum((F.when(F.col("document") > cut, 1).otherwise(0) for cut in sorted(set(cuts))), F.lit(0))
    lines = lines.withColumn("batch", batch)

    seen, firsts = SeenLines(), None
    for n in range(len(set(cuts)) + 1):
        fresh = seen.add(lines.where(F.col("batch") == n)).withColumn("batch", F.lit(n))
        firsts = fresh if firsts is None else firsts.unionByName(fresh)
    # A key without a row in its own batch came before; otherwise its first document keeps it.
    known = lines.join(firsts, ["batch", *KEY], "left")
    extra = known.where(F.col("first").isNull() | (F.col("document") > F.col("first")))
    return extra.groupBy("document", "version").agg(F.collect_set("at").alias("dropped"))


def drop_repeated_lines(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shortest: int = 10,
    batches: int = 4,
    counts: bool = False,
) -> DataFrame:
    """The documents without lines that a document with a smaller id holds.

    Lines compare without white space at their ends and with A-Z in lower case;
    those of fewer than ``shortest`` characters always stay.  A document keeps
    its own repeats.  Documents go through in ``batches`` in the order of their
    ids, as daily loads would.

    Returns all columns, the text changed; ``counts`` adds ``n_lines`` (before
    dropping) and ``n_dropped``.  Null texts become empty, one empty line.  A
    null id counts as the smallest, rows that repeat an id as one document.
    """
    document, version, dropped = (unused_name(docs, n) for n in ("document", "version", "dropped"))
    text = F.coalesce(F.col(text_column), F.lit(""))
    keyed = docs.withColumns({
        document: F.coalesce(F.col(id_column).cast("bigint"), F.lit(-(1 << 63))),
        version: F.xxhash64(text),
    })
    rows = keyed.select(F.col(document).alias("document"), F.col(version).alias("version"), text.alias("text"))
    repeated = _repeated(rows, shortest, batches).select(
        F.col("document").alias(document), F.col("version").alias(version), F.col("dropped").alias(dropped)
    )
    joined = keyed.join(repeated, [document, version], "left")
    lines = F.split(text, "\n")
    stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col(dropped))
    kept = F.array_join(F.transform(stay, lambda at: F.get(lines, at)), "\n")
    columns = [
        F.when(F.col(dropped).isNull(), text).otherwise(kept).alias(c) if c == text_column else column
        for c, column in zip(docs.columns, own_columns(docs), strict=True)
    ]
    if counts:
        columns += [
            F.size(lines).cast("bigint").alias("n_lines"),
            F.coalesce(F.size(dropped), F.lit(0)).cast("bigint").alias("n_dropped"),
        ]
    return joined.select(*columns)
