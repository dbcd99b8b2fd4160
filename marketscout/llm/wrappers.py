"""Main text of web pages, by patterns that the pages of one host share.

Pages of one host come from few templates.  Their streams of blocks are aligned
one after the other with a pattern, a regular expression without alternatives:
where a page lacks a block, or has one more, the block becomes optional; where
it goes back to an earlier block, what lies between repeats; where texts differ,
the place becomes a slot.  A place whose text never changes, or that mostly
holds links, belongs to the template.  What remains is the article.

A pattern holds each kind of block once at each place, so its size depends on
the template, not on the pages.  Each task first aligns its own pages; then few
patterns at a time are aligned with each other, so the pages of a large host
never meet in one task.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import groupby
from uuid import uuid4
from zlib import crc32

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketscout.llm.markup import Block, read_page
from marketscout.llm.text import checkpoint_folder, checkpointed
from marketscout.llm.url_trust import url_host

#: Blocks that only hold others; their first content tells them apart.
CONTAINERS = frozenset("div section center table tbody tr td ul ol dl blockquote fieldset details page html body".split())

#: Pages that must agree on a text before it counts as the template's.
PAGES_TO_AGREE = 3

#: Patterns that are aligned at once, and hosts that a task holds before it passes their patterns on.
ALIGNED_AT_ONCE, HOSTS_AT_ONCE = 64, 5_000


@dataclass(slots=True)
class Pattern:
    """One place of a pattern.  ``fixed`` is the checksum of a text that is always the same, -1 for a slot."""

    kind: str
    optional: bool = False
    repeated: bool = False
    fixed: int = -1
    chars: int = 0
    linked: int = 0
    inside: list[Pattern] = field(default_factory=list)

    def packed(self) -> list:
        inner = [p.packed() for p in self.inside]
        return [self.kind, int(self.optional), int(self.repeated), self.fixed, self.chars, self.linked, inner]

    @classmethod
    def unpacked(cls, parts: list) -> Pattern:
        return cls(parts[0], bool(parts[1]), bool(parts[2]), *parts[3:6], [cls.unpacked(p) for p in parts[6]])

    def expression(self) -> str:
        """The pattern as a regular expression, with ``#`` for a slot and ``=`` for a text of the template."""
        inner = " ".join(p.expression() for p in self.inside)
        text = ("#" if self.fixed < 0 else "=") if self.kind == "#" else f"{self.kind.split(':')[0]}({inner})"
        return text + {(0, 0): "", (1, 0): "?", (0, 1): "+", (1, 1): "*"}[self.optional, self.repeated]


def kind(block: Block) -> str:
    if block.name in CONTAINERS and block.inside:
        return f"{block.name}:{block.inside[0].name}"
    return block.name


def align(pattern: Pattern, stream: list[Block] | list[Pattern], first: bool) -> None:
    """Widens ``pattern`` so that it also matches ``stream``, the blocks of a page or the places of a pattern."""
    places = pattern.inside
    at, met = -1, set()
    for item in stream:
        merged = isinstance(item, Pattern)
        name = item.kind if merged else kind(item)
        found = next((i for i, place in enumerate(places) if place.kind == name), None)
        new = found is None
        if new:
            found = at + 1
            places.insert(found, Pattern(name, optional=not first, fixed=-1))
        elif found <= at:
            for place in places[found : at + 1]:
                place.repeated = True
        place = places[found]
        if name == "#":
            text = item.fixed if merged else crc32(item.text.encode("utf-8", "replace"))
            place.fixed = text if new or place.fixed == text else -1
        if merged:
            place.optional |= item.optional
            place.repeated |= item.repeated
        place.chars += item.chars
        place.linked += item.linked
        align(place, item.inside, new)
        at = found
        met.add(name)
    for place in places:
        place.optional |= place.kind not in met


def _varies(pattern: Pattern) -> bool:
    return any(p.fixed < 0 if p.kind == "#" else _varies(p) for p in pattern.inside)


def article_text(page: Block, pattern: Pattern, pages: int) -> str:
    """The texts of a page that fill its host's article, one block a line."""
    judge_fixed = pages >= PAGES_TO_AGREE and _varies(pattern)
    kept: list[tuple[str, tuple[Pattern, ...]]] = []

    def walk(block: Block, above: tuple[Pattern, ...], always: bool) -> None:
        places = {place.kind: place for place in above[-1].inside}
        for item in block.inside:
            place = places[kind(item)]
            there = always and not place.optional and not place.repeated
            if item.name != "#":
                walk(item, (*above, place), there)
            elif 2 * place.linked <= place.chars and not (
                judge_fixed and there and place.fixed >= 0 and above[-1].kind != "h1"
            ):
                kept.append((item.text, above))

    def largest(places: list[Pattern | None]) -> Pattern | None:
        """The place with most text, of those given for each kept text."""
        chars: Counter[int] = Counter()
        by_id = {id(p): p for p in places if p is not None}
        for (text, _), place in zip(kept, places, strict=True):
            if place is not None:
                chars[id(place)] += len(text)
        return by_id[max(chars, key=chars.__getitem__)] if chars else None

    walk(page, (pattern,), True)
    for name in ("article", "main"):
        chosen = largest([next((p for p in above if p.kind == name), None) for _, above in kept])
        if chosen is not None:
            return "\n".join(text for text, above in kept if any(p is chosen for p in above))
    # Without such a mark, go into containers as long as one holds most of the text.  Titles may stand before it.
    depth = 1
    while True:
        inner = [above[depth] if len(above) > depth else None for _, above in kept]
        chosen = largest(inner)
        total = sum(len(text) for text, _ in kept)
        if chosen is None or chosen.kind.partition(":")[0] not in CONTAINERS or chosen.kind[:5] in ("ul:li", "ol:li"):
            break
        if 2 * sum(len(t) for (t, _), p in zip(kept, inner, strict=True) if p is chosen) <= total:
            break
        kept = [k for k, p in zip(kept, inner, strict=True) if p is chosen or k[1][-1].kind == "h1"]
        depth += 1
    return "\n".join(text for text, _ in kept)


_COLUMNS = ["host", "part", "pages", "pattern"]
_TYPE = "host string, part bigint, pages bigint, pattern string"


def _page_patterns(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One pattern for each host among a task's pages."""
    found: dict[str, tuple[Pattern, int]] = {}

    def table() -> pd.DataFrame:
        rows = [(host, part, n, json.dumps(p.packed())) for host, (p, n) in found.items()]
        found.clear()
        return pd.DataFrame(rows, columns=_COLUMNS)

    part = 0
    for batch in batches:
        for host, html, part in zip(batch["host"], batch["html"], batch["part"], strict=True):
            pattern, pages = found.get(host) or (Pattern("page"), 0)
            align(pattern, read_page(html).inside, not pages)
            found[host] = pattern, pages + 1
            if len(found) > HOSTS_AT_ONCE:
                yield table()
    yield table()


def _joint_patterns(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One pattern for all rows of a host and part, which follow each other."""
    rows = (row for batch in batches for row in batch.itertuples(index=False))
    for (host, part), same in groupby(rows, key=lambda r: (r.host, r.part)):
        pattern, pages = Pattern("page"), 0
        for row in same:
            align(pattern, Pattern.unpacked(json.loads(row.pattern)).inside, not pages)
            pages += row.pages
        yield pd.DataFrame([(host, part, pages, json.dumps(pattern.packed()))], columns=_COLUMNS)


def host_patterns(pages: DataFrame) -> DataFrame:
    """``host``, its number of ``pages`` and their ``pattern``, for pages with ``host`` and ``html``."""
    numbered = pages.select("host", "html", F.spark_partition_id().cast("bigint").alias("part"))
    found = checkpointed(numbered.mapInPandas(_page_patterns, _TYPE))
    parts = found.agg(F.max("part")).first()[0] or 0
    while True:
        parts //= ALIGNED_AT_ONCE
        dealt = found.withColumn("part", F.floor(F.col("part") / ALIGNED_AT_ONCE))
        together = dealt.repartition("host", "part").sortWithinPartitions("host", "part", "pattern")
        found = together.mapInPandas(_joint_patterns, _TYPE)
        if not parts:
            return found.select("host", "pages", "pattern")
        found = checkpointed(found)


@lru_cache(1_000)
def _pattern(packed: str) -> Pattern:
    return Pattern.unpacked(json.loads(packed))


def main_texts(
    pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """The article of each page without menus, notices, adverts, forms, comments and markup.

    Returns a row for each input row: ``page_id``, ``url`` and ``text``, whose
    blocks are lines.  Null and empty pages, and pages without an article, have
    an empty text.  Pages without a host in their address share one pattern.
    Repeated rows count each time and get the same text.
    """
    html = F.coalesce(F.col(html_column), F.lit(""))
    read = pages.select(
        F.col(id_column).alias("page_id"), F.col(url_column).alias("url"),
        url_host(F.col(url_column)).alias("host"), html.alias("html"),
    )
    # Written, so that Spark knows how large the patterns are and sends them to the pages if they are small.
    written = f"{checkpoint_folder(pages.sparkSession)}/patterns-{uuid4().hex}"
    host_patterns(read).write.parquet(written)
    patterns = pages.sparkSession.read.schema("host string, pages bigint, pattern string").parquet(written)

    @F.pandas_udf("string")
    def extracted(html: pd.Series, packed: pd.Series, pages: pd.Series) -> pd.Series:
        texts = [article_text(read_page(h), _pattern(p), n) for h, p, n in zip(html, packed, pages, strict=True)]
        return pd.Series(texts, dtype="object")

    text = extracted.asNondeterministic()("html", "pattern", "pages")
    return read.join(patterns, "host").select("page_id", "url", text.alias("text"))
