"""Scoring texts with log-bilinear language models over words and word classes.

A word's probability is that of its class, given the classes of the two words
before it, times its share of the class.  Frequent words are classes of their
own, the others go by their ending; the number of classes grows with the
training texts.  Two log-bilinear networks, fitted in numpy by noise-contrastive
estimation to all class pairs of the training texts, predict a class from the
word before it and from the one before that.  Their mixture needs a sum over
classes for each single class only, so it is normalised exactly.  Shares come
from counts of every training word.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import compress, repeat

import numpy as np
import pandas as pd
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketscout.llm.text import FOLD, checkpointed, learns, utf8

#: Classes that even the smallest corpus gets.
FEWEST_CLASSES = 64
#: Words whose counts every task holds at most.  Rarer ones get theirs by a join.
FREQUENT_WORDS = 200_000
#: Different words a task counts before it passes them on.
COUNTED_AT_ONCE = 300_000
END = b""
#: Keeps logarithms finite where a probability rounds to zero.
TINY = 1e-30


def class_count(tokens: int) -> int:
    """Classes for so many training words: their pairs grow more slowly than the words that teach them."""
    return max(FEWEST_CLASSES, round(2 * tokens ** (1 / 3)))


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` and ``c`` of the column ``text`` (UTF-8 bytes); the end of each text is the empty word."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(text.translate(FOLD).split())
                counts[END] += 1
                if len(counts) > COUNTED_AT_ONCE:
                    yield pd.DataFrame({"word": list(counts), "c": list(counts.values())})
                    counts.clear()
        yield pd.DataFrame({"word": list(counts), "c": list(counts.values())})

    counted = texts.select("text").mapInPandas(count, "word binary, c bigint")
    return counted.groupBy(F.col("word").cast("string").alias("word")).agg(F.sum("c").alias("c"))


@dataclass(frozen=True)
class Vocabulary:
    """What scoring needs to know of all training words, of bounded size."""

    tokens: int
    types: int
    frequent: dict[bytes, int]
    counts: np.ndarray
    own: dict[bytes, int]
    endings: dict[bytes, int]
    #: log10 of the smoothed number of tokens in each class
    class_sizes: np.ndarray

    def class_of(self, word: bytes) -> int:
        return self.own.get(word) or self.endings.get(word[-2:], len(self.class_sizes) - 1)


def build_vocabulary(counts: DataFrame) -> Vocabulary:
    tokens, types = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("c")).first()
    level = F.floor(F.log2("c") * 4)
    levels = sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True)
    number, least = 0, None
    for at, n in levels:
        if number + n > FREQUENT_WORDS:
            break
        number, least = number + n, at
    frequent = counts.where(level >= least).toPandas() if levels and least is not None else pd.DataFrame(
        {"word": [], "c": []}
    )
    words = [w.encode() for w in frequent["word"]]
    common = frequent.assign(word=words).query("word != @END").sort_values(["c", "word"], ascending=[False, True])
    # Class 0 is the end of a text, the last one the rare endings.
    classes = class_count(int(tokens))
    named = classes // 4
    own = {w: n for n, w in enumerate(common["word"].head(classes - 2 - named), 1)}

    # At most 65,793 endings of up to two bytes.
    ending = F.substring(F.col("word").cast("binary"), -2, 2)
    rest = counts.where((F.col("word") != "") & ~F.col("word").isin([w.decode() for w in own]))
    by_ending = rest.groupBy(ending.alias("e")).agg(F.sum("c").alias("n"), F.count("c").alias("v")).toPandas()
    by_ending = by_ending.assign(e=by_ending["e"].map(bytes)).sort_values(["n", "e"], ascending=[False, True])
    endings = {e: classes - 1 - named + n for n, e in enumerate(by_ending["e"].head(named))}

    sizes = np.full(classes, 0.5)
    known = dict(zip(words, frequent["c"], strict=True))
    sizes[0] += known.get(END, 0)
    for word, n in own.items():
        sizes[n] += known[word]
    for e, n, v in by_ending.itertuples(index=False):
        sizes[endings.get(e, classes - 1)] += n + 0.5 * v
    return Vocabulary(
        int(tokens), int(types), {w: n for n, w in enumerate(words)},
        frequent["c"].to_numpy(dtype=np.float64), own, endings, np.log10(sizes),
    )


def _encoded(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Each text as 16-bit numbers of word classes, with the sum of log10(c + 0.5) over its frequent words.

    ``rare`` has the words whose counts are still to be looked up, ``known``
    the number of the others.
    """
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        v = shared.value
        at, logs = v.frequent, np.append(np.log10(v.counts + 0.5), 0.0)
        classes = np.array([v.class_of(w) if w else 0 for w in at] + [0], dtype=np.uint16)
        end = at.get(END)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                words = text.translate(FOLD).split()
                found = np.fromiter(map(at.get, words, repeat(-1)), dtype=np.int64, count=len(words))
                sequence, missing = classes[found], found < 0
                rare = list(compress(words, missing))
                sequence[missing] = [v.class_of(w) for w in rare]
                known = len(words) - len(rare) + (end is not None)
                total = logs[found].sum() + (np.log10(0.5) if end is None else logs[end])
                rows.append((len(words) + 1, known, total, sequence.tobytes() + b"\0\0", b" ".join(rare)))
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            names = ("n_tokens", "known", "logs", "classes", "rare")
            yield batch[["row", "doc_id", "held_out"]].assign(**dict(zip(names, map(list, columns), strict=True)))

    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInPandas(
        encode,
        f"row bigint, doc_id {id_type}, held_out boolean, n_tokens bigint, known bigint, logs double, "
        "classes binary, rare binary",
    )


def _cells(sequences: Iterable[bytes], classes: int) -> tuple[np.ndarray, np.ndarray]:
    """For each token the number of its class pair with the word before it, and with the one before that."""
    padded = np.frombuffer(b"".join(b"\0" * 4 + s for s in sequences), dtype=np.uint16).astype(np.int64)
    # The two zeros in front of each text are no tokens.
    starts = np.cumsum([0] + [len(s) // 2 + 2 for s in sequences])[:-1]
    tokens = np.ones(len(padded), dtype=bool)
    tokens[starts] = tokens[starts + 1] = False
    at = np.flatnonzero(tokens)
    return padded[at - 1] * classes + padded[at], padded[at - 2] * classes + padded[at]


def class_pairs(encoded: DataFrame, classes: int) -> np.ndarray:
    """How often each class follows each other one directly, and with one word between."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((2, classes**2), dtype=np.int64)
        for batch in batches:
            for counts, cells in zip(total, _cells(batch["classes"], classes), strict=True):
                counts += np.bincount(cells, minlength=classes**2)
        cells = np.flatnonzero(total)
        yield pd.DataFrame({"cell": cells, "n": total.ravel()[cells]})

    cells = encoded.select("classes").mapInPandas(count, "cell bigint, n bigint")
    cells = cells.groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(2 * classes**2, dtype=np.float32)
    counts[cells["cell"].to_numpy(dtype=np.int64)] = cells["n"]
    return counts.reshape(2, classes, classes)


def fit_log_bilinear(
    pairs: np.ndarray, size: int = 32, noise: int = 10, steps: int = 300, rate: float = 0.05
) -> np.ndarray:
    """Probabilities of each class (columns) after each class (rows), from counts of pairs.

    The score of a class is the product of its vector with that of the context,
    plus a bias.  Noise-contrastive estimation teaches the scores to tell each
    pair from ``noise`` draws of the class frequencies.  The expected gradient
    over all pairs replaces samples.
    """
    classes, total = len(pairs), pairs.sum(dtype=np.float64)
    if not total:
        return np.full(pairs.shape, 1 / classes, dtype=np.float32)
    random = np.random.default_rng(3)
    data = (pairs / total).astype(np.float32)
    contexts = data.sum(axis=1, keepdims=True)
    share = ((pairs.sum(axis=0, dtype=np.float64) + 0.5) / (total + 0.5 * classes)).astype(np.float32)
    weights = [random.normal(0, 0.1, (classes, size)).astype(np.float32) for _ in range(2)] + [np.log(share)]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    drawn, level = contexts * (noise * share), np.log(noise * share)
    for step in range(1, steps + 1):
        context, target, bias = weights
        real = 1 / (1 + np.exp(np.minimum(level - bias - context @ target.T, 80)))
        slope = data - (data + drawn) * real
        slopes = (slope @ target, slope.T @ context, slope.sum(axis=0))
        for weight, (mean, square), g in zip(weights, moments, slopes, strict=True):
            mean += 0.1 * (g - mean)
            square += 0.001 * (g * g - square)
            weight += rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    score = weights[0] @ weights[1].T + weights[2]
    score = np.exp(score - score.max(axis=1, keepdims=True))
    return score / score.sum(axis=1, keepdims=True)


def _best_mixture(encoded: DataFrame, models: Broadcast) -> float:
    """The part of the nearer word's model that makes the training texts most probable."""
    parts = np.linspace(0.05, 0.95, 10)

    def total(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        near, far = models.value
        sums = np.zeros(len(parts))
        for batch in batches:
            one, two = _cells(batch["classes"], len(near))
            one, two = near.ravel()[one], far.ravel()[two]
            sums += [np.log(part * one + (1 - part) * two + TINY).sum(dtype=np.float64) for part in parts]
        yield pd.DataFrame({"part": parts, "logs": sums})

    sums = encoded.select("classes").mapInPandas(total, "part double, logs double").groupBy("part").agg(F.sum("logs"))
    return max((tuple(r)[::-1] for r in sums.collect()), default=(0, 0.5))[1]


def language_scores(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", fold: int = 1
) -> DataFrame:
    """log10 probability of every text, learnt from those outside the held-out fold.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and one end),
    ``n_known`` (seen in training), ``train_tokens``, ``base_score`` (smoothed
    word frequencies alone) and ``score`` (the model's), a row for each input
    row.  Null and empty texts are an end alone.  Without training texts both
    scores treat all words alike.
    """
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_column).alias("doc_id"),
        (~learns(F.col(id_column), fold)).alias("held_out"),
        utf8(F.col(text_column)).alias("text"),
    )
    counts = checkpointed(word_counts(texts.where(~F.col("held_out"))))
    vocabulary = build_vocabulary(counts)
    encoded = checkpointed(_encoded(texts, vocabulary))
    training, classes = encoded.where(~F.col("held_out")), len(vocabulary.class_sizes)
    context = docs.sparkSession.sparkContext
    models = context.broadcast([fit_log_bilinear(pairs) for pairs in class_pairs(training, classes)])
    part, sizes = _best_mixture(training, models), vocabulary.class_sizes

    @F.pandas_udf("double")
    def class_score(sequences: pd.Series) -> pd.Series:
        near, far = (m.ravel() for m in models.value)
        scores = []
        for sequence in sequences:
            one, two = _cells([sequence], classes)
            logs = np.log10(part * near[one] + (1 - part) * far[two] + TINY) - sizes[one % classes]
            scores.append(float(logs.sum(dtype=np.float64)))
        return pd.Series(scores, dtype="float64")

    rare = encoded.where(F.length("rare") > 0).select(
        "row", F.explode(F.split(F.col("rare").cast("string"), " ")).alias("word")
    )
    looked_up = rare.join(counts, "word", "left").groupBy("row").agg(
        F.count("c").alias("rare_known"),
        F.sum(F.log10(F.coalesce("c", F.lit(0)) + 0.5)).alias("rare_logs"),
    )
    logs = F.col("logs") + F.coalesce("rare_logs", F.lit(0.0))
    everything = float(np.log10(vocabulary.tokens + 0.5 * (vocabulary.types + 1)))
    return encoded.drop("rare").join(looked_up, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("bigint").alias("train_tokens"),
        (logs - F.col("n_tokens") * everything).alias("base_score"),
        (class_score("classes") + logs).alias("score"),
    )
