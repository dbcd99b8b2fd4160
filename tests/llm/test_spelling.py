"""Spelling variants against a look-up of every one-letter change, on rows made up for the tests."""

import random
import re
from collections import Counter

from marketscout.llm.spelling import spelling_variants


def edits(word, letters):
    """Every text that differs from ``word`` in one letter replaced, dropped or added."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    changed = {a + b[1:] for a, b in cuts if b} | {a + x + b[k:] for a, b in cuts for x in letters for k in (0, 1) if len(b) >= k}
    return changed - {word}


def every_edit(texts, least_length=5, least_count=3, ratio=2):
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    words = {w: n for w, n in counts.items() if len(w) >= least_length and n >= least_count}
    letters = set("".join(words))
    near = {w: [v for v in edits(w, letters) if v in words] for w in words}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[word] = best if best and words[best] >= ratio * words[word] else None
    rows = []
    for word, n in words.items():
        root = word
        while form[root]:
            root = form[root]
        rows.append((word, form[word], root, n, len(near[word]), words.get(form[word])))
    return sorted(rows)


def test_variants_equal_a_look_up_of_every_change(spark):
    draw = random.Random(3)
    stems = ["aaaaa", "aabaa", "banana", "Straße", "éléphant", "letter", "better"]
    texts = [None, "", "1 2 3", "ÉLAN Élan-élan " * 4, "aaaaaa " * 40]
    for _ in range(300):
        word = draw.choice(stems)
        for _ in range(draw.choice([0, 0, 1, 1, 2, 3])):
            at = draw.randrange(len(word))
            word = word[:at] + draw.choice(["", "a", "b", "é", word[at] * 2]) + word[at + 1 :]
        texts.append(f"{word}, " * draw.choice([1, 2, 3, 5, 9, 20]))
    docs = spark.createDataFrame([(t, i, "x") for i, t in enumerate(texts)], "text string, n int, word string")
    found = spelling_variants(docs)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    expected = every_edit(texts)
    assert sorted(map(tuple, found.collect())) == expected
    assert sum(row[2] not in (row[0], row[1]) for row in expected) > 3
    assert spelling_variants(docs.limit(0)).count() == 0
