"""A quality classifier of weighted rules.

Shallow trees propose rules, conjunctions of limits on text statistics.  A
logistic regression with a lasso penalty keeps the few that matter, and those
become one Spark column expression that scores any text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketscout.llm.text import checkpointed, learns, own_columns, text_statistics, unused_name

#: Labelled documents the classifier learns from at most.
TRAINING_ROWS = 20_000


def features(s: Column) -> dict[str, Column]:
    """What rules may test: shares and means that don't depend on a language."""
    words, size = F.greatest(s["n_words"], F.lit(1)), F.greatest(s["n_bytes"], F.lit(1))
    return {
        "words": s["n_words"].cast("double"),
        "word_length": s["word_chars"] / words,
        "symbols": s["n_symbols"] / words,
        "marks": s["n_marks"] / words,
        "repeated_words": s["n_repeat_words"] / words,
        "distinct_words": s["n_distinct_words"] / words,
        "repeated_lines": s["n_dup_lines"] / F.greatest(s["n_lines"], F.lit(1)),
        "capitals": s["n_upper"] / size,
        "digits": s["n_digits"] / size,
    }


#: One limit of a rule: the feature, whether its value must be above the limit, the limit.
Condition = tuple[str, bool, float]


@dataclass(frozen=True)
class RuleModel:
    intercept: float
    rules: tuple[tuple[tuple[Condition, ...], float], ...]

    def score(self, s: Column) -> Column:
        """The probability of good quality, from a struct of text statistics."""
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            total = total + F.when(holds(rule, features(s)), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def holds(rule: tuple[Condition, ...], values: dict[str, Column]) -> Column:
    tests = (values[n] > limit if above else values[n] <= limit for n, above, limit in rule)
    return reduce(Column.__and__, tests)


def tree_paths(node, names: list[str], path: tuple[Condition, ...] = ()) -> set[tuple[Condition, ...]]:
    """The conjunction that leads to each node of a Spark ML tree, below its root."""
    found = {path} if path else set()
    if node.subtreeDepth() > 0:
        name, limit = names[node.split().featureIndex()], node.split().threshold()
        found |= tree_paths(node.leftChild(), names, (*path, (name, False, limit)))
        found |= tree_paths(node.rightChild(), names, (*path, (name, True, limit)))
    return found


def fit_rules(examples: DataFrame, trees: int = 12, depth: int = 3, penalty: float = 0.001) -> RuleModel:
    """Learns from ``examples`` with the statistics ``s`` and a ``label`` of 0 or 1.

    With one kind of label only, or none, the model has no rules and gives that
    kind's share (no examples: one half), drawn in a little from 0 and 1.
    """
    names = list(features(F.col("s")))
    values = examples.select(F.col("label").cast("double"), *(c.alias(n) for n, c in features(F.col("s")).items()))
    values = checkpointed(values)
    n, good = values.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if good in (0, n):
        share = (good + 0.5) / (n + 1)
        return RuleModel(float(_log_odds(share)), ())
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(values)
    forest = RandomForestClassifier(
        numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird", minInstancesPerNode=4, seed=7
    ).fit(vectors)
    proposed = sorted(set().union(*(tree_paths(t._java_obj.rootNode(), names) for t in forest.trees)))
    if not proposed:
        return RuleModel(float(_log_odds(good / n)), ())
    columns = {name: F.col(name) for name in names}
    tests = [holds(rule, columns).cast("double").alias(f"r{i}") for i, rule in enumerate(proposed)]
    fired = VectorAssembler(inputCols=[f"r{i}" for i in range(len(tests))], outputCol="features").transform(
        values.select("label", *tests)
    ).select("label", "features")
    lasso = LogisticRegression(
        elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60
    ).fit(checkpointed(fired))
    weights = ((rule, float(w)) for rule, w in zip(proposed, lasso.coefficients, strict=True))
    return RuleModel(float(lasso.intercept), tuple((rule, w) for rule, w in weights if abs(w) > 1e-6))


def _log_odds(share: float) -> float:
    from math import log

    return log(share / (1 - share))


def labelled(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, fold: int = 0) -> DataFrame:
    """Statistics ``s`` and ``label`` of labelled documents outside the held-out fold.

    Takes the ``rows`` documents whose ids hash lowest, so the choice is random
    but the same in every run.
    """
    known = labels.where(F.col("quality").isNotNull() & learns(F.col("doc_id"), fold))
    chosen = known.select("doc_id", F.col("quality").alias("label")).orderBy(F.xxhash64("doc_id")).limit(rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return texts.select("label", text_statistics(F.col("text")).alias("s"))


def quality_scores(docs: DataFrame, labels: DataFrame, limit: float = 0.3, fold: int = 0) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` for every document.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 not).  Only the text
    decides a score; null and empty texts are scored as texts without words.
    """
    model = fit_rules(labelled(docs, labels, fold=fold))
    measured = docs.select("doc_id", text_statistics(F.col("text")).alias("s"))
    scored = measured.select("doc_id", model.score(F.col("s")).alias("score"))
    return scored.select(
        "doc_id",
        (~learns(F.col("doc_id"), fold)).alias("held_out"),
        "score",
        (F.col("score") >= limit).cast("int").alias("predicted"),
    )


def keep_good_documents(docs: DataFrame, labels: DataFrame, limit: float = 0.3) -> DataFrame:
    """The documents whose score reaches ``limit``, with the columns they came with."""
    model = fit_rules(labelled(docs, labels))
    statistics = unused_name(docs, "statistics")
    measured = docs.withColumn(statistics, text_statistics(F.col("text")))
    return measured.where(model.score(F.col(statistics)) >= limit).select(*own_columns(docs))
