"""Runs of repeated words against a search through every period, on rows made up for the tests."""

import random

import pytest

from marketscout.llm.periodic_runs import find_runs, periodic_runs, strongest_run


def every_period(words, shortest=24, cycles=3):
    """Runs by comparing the words at every distance."""
    found = {}
    for period in range(1, len(words) // cycles + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(shortest, cycles * period):
                found.setdefault((start, length), period)
            start = max(end, start + 1)
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def made_words(draw):
    letters = draw.choice([1, 2, 3, 9])
    words = [b"%d" % draw.randrange(letters) for _ in range(draw.randrange(50))]
    for _ in range(draw.randrange(4)):
        words += words[-draw.randrange(1, 12) :] * draw.randrange(2, 9) + [b"%d" % draw.randrange(12)]
    return words


def test_runs_equal_a_search_through_every_period():
    draw, found = random.Random(1), 0
    for _ in range(800):
        words = made_words(draw)
        for limits in ((24, 3), (6, 4)):
            runs = find_runs(words, *limits)
            assert runs == every_period(words, *limits)
            found += len(runs)
    assert found > 500


def test_documents_lose_repetitions_only(spark):
    menu, prose = "home news\tshop ", " ".join(f"w{n}" for n in range(90))
    made = [(1, prose), (2, f"{prose} {menu * 9}end"), (2, None), (None, ""), (4, " \n"), (5, "long " * 50_000), (6, menu * 9 + "x " * 30)]
    docs = spark.createDataFrame([(i, t, "v", 1, None) for i, t in made], "doc_id bigint, text string, runs string, start int, found string")
    rows = periodic_runs(docs).withColumn("top", strongest_run("runs")).collect()
    found = [(r.doc_id, [tuple(x) for x in r.runs], r.text, r.top and (r.top.start, r.top.length, r.top.period)) for r in rows]
    assert sorted(found, key=str) == sorted([
        (1, [], prose, None),
        (2, [(90, 27, 3)], f"{prose} home news shop end", (90, 27, 3)),
        (2, [], "", None), (None, [], "", None), (4, [], "", None),
        (5, [(0, 50_000, 1)], "long", (0, 50_000, 1)),
        (6, [(0, 27, 3), (27, 30, 1)], "home news shop x", (27, 30, 1)),
    ], key=str)
    assert periodic_runs(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        periodic_runs(docs, cycles=2)
