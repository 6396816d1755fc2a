"""Text quality scored by an ensemble of rules over statistics of the text.

Shallow trees are grown on labelled texts. Every path from a root is a rule: some statistics above, others below their
thresholds. A lasso logistic regression weighs the rules and drops most of them. What is left is compiled into one column
expression, so that texts are scored inside Spark, with no model to send or load.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesdeck.llm.tables import written

#: A condition: statistic, whether it has to be above the threshold, and the threshold.
Condition = tuple[str, bool, float]


def statistics(text: Column) -> dict[str, Column]:
    """What rules look at: shares and means, so that texts of all lengths compare. A null text counts as an empty one."""
    text = F.coalesce(text, F.lit(""))
    characters = F.length(text)
    count = lambda pattern: F.regexp_count(text, F.lit(pattern))
    without = lambda mark: characters - F.length(F.replace(text, F.lit(mark), F.lit("")))
    words = without(" ") + 1
    per = lambda part, whole: part / F.greatest(whole, F.lit(1))
    return {
        "characters": characters.cast("double"),
        "word_length": per(characters, words),
        "capitals": per(count(r"\p{Lu}"), characters),
        "digits": per(count("[0-9]"), characters),
        "symbols": per(count(r"[#$%&*+/<=>@\\^_`{|}~\[\]]"), characters),
        "doubled_marks": per(count("[!?.,][!?.,]"), words),
        "sentence_ends": per(count(r"[.!?](?!\S)"), words),
        "lines": per(without("\n"), words),
        "repeated_words": per(count(r" (\S++)(?= \1 )"), words),
    }


@dataclass(frozen=True)
class RuleModel:
    """Rules with their weights in log odds; a text that no rule holds for has the odds of `intercept`."""

    intercept: float
    rules: Mapping[tuple[Condition, ...], float]

    def score(self, values: Mapping[str, Column]) -> Column:
        """The probability of label 1, from columns with the statistics."""
        weights = [F.when(_holds(rule, values), weight).otherwise(0.0) for rule, weight in self.rules.items()]
        return 1 / (1 + F.exp(-sum(weights, F.lit(self.intercept))))


def _holds(rule: tuple[Condition, ...], values: Mapping[str, Column]) -> Column:
    return reduce(and_, (values[name] > at if above else values[name] <= at for name, above, at in rule))


def _paths(node, names: list[str], taken: tuple[Condition, ...] = ()) -> Iterator[tuple[Condition, ...]]:
    """The conditions on the way to every node below the root of a tree."""
    if taken:
        yield taken
    if node.subtreeDepth():
        split = node.split()
        name, at = names[split.featureIndex()], split.threshold()
        for above, child in ((False, node.leftChild()), (True, node.rightChild())):
            # Of several conditions on one side of a statistic, the last is the narrowest.
            yield from _paths(child, names, (*(c for c in taken if c[:2] != (name, above)), (name, above, at)))


def train(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", rows: int = 20_000, trees: int = 30, depth: int = 3, penalty: float = 0.002
) -> RuleModel:
    """Learns from about `rows` labelled documents, chosen by a hash of their ids; from all, if there are fewer.

    `labels` has the id and a label, 0 or 1; rows with a null in either, and those whose document is missing, are not used.
    Repeated rows count repeatedly. If all labels are equal, or there are none, the model has no rules and gives that
    label, or 0.5. A higher `penalty` leaves fewer rules.
    """
    labels = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")).where("id is not null and label in (0, 1)")
    share = F.lit(rows / max(labels.count(), 1))
    chosen = labels.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) / 1_000_000 < share)  # bounded by `rows`
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
    known = written(texts.select("label", *(c.alias(n) for n, c in statistics(F.col("text")).items())), "labelled_statistics")
    positive, total = known.agg(F.sum("label"), F.count("*")).first()
    if not total or positive in (0, total):
        return RuleModel(0.0 if not total else 20.0 if positive else -20.0, {})

    names = [c for c in known.columns if c != "label"]
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(known)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird", subsamplingRate=0.7, minInstancesPerNode=5, seed=0).fit(vectors)
    # The two branches at a root say the same, so one of them will do.
    rules = sorted({p for tree in forest.trees for p in _paths(tree._call_java("rootNode"), names) if len(p) > 1 or p[0][1]})
    held = F.array(*(_holds(rule, {n: F.col(n) for n in names}).cast("double") for rule in rules))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=40, tol=1e-4).fit(known.select("label", array_to_vector(held).alias("features")))
    return RuleModel(lasso.intercept, {rule: w for rule, w in zip(rules, lasso.coefficients.toArray().tolist()) if w})


def score_quality(docs: DataFrame, model: RuleModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`doc_id` and `score`, the probability that a text deserves label 1, for every row.

    Null and empty texts get a score too, that of their statistics. Repeated rows each give a row, no rows none.
    """
    values = docs.select(F.col(id_col).alias("doc_id"), *(c.alias(n) for n, c in statistics(F.col(text_col)).items()))
    return values.select("doc_id", model.score({n: F.col(n) for n in values.columns}).alias("score"))
