"""What goes with overturned denials: words of the findings, patient groups, and a model of the outcome."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel, Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewstar.functions.text import tokens

OVERTURNED, UPHELD = "overturned", "upheld"
# Texts that must hold a word for it to count.
LEAST_TEXTS = 3
# Strengths of the penalty on weights to choose from.
PENALTIES = [0.003, 0.03, 0.3]
FOLDS = 3
SEED = 5


def outcome(determination: Column | str) -> Column:
    """'overturned' or 'upheld', white space and case ignored; NULL for anything else."""
    value = F.lower(F.regexp_replace(determination, r"^\s+|\s+$", ""))
    return F.when(value.isin(OVERTURNED, UPHELD), value)


def outcome_terms(cases: DataFrame) -> DataFrame:
    """Each distinct token with the documents of either outcome that hold it, log odds ratio and z score.

    ``cases`` has ``findings`` and ``determination``. Half a document is added to every count, so words
    that one outcome never has get finite values.
    """
    docs = cases.where(F.col("findings").isNotNull()).select(outcome("determination").alias("outcome"), "findings").dropna()
    is_overturned = F.col("outcome") == OVERTURNED
    totals = docs.agg(F.count_if(is_overturned).alias("a"), F.count_if(~is_overturned).alias("b")).first()
    held = docs.select("outcome", F.explode(F.array_distinct(tokens("findings"))).alias("term")).groupBy("term").agg(
        F.count_if(is_overturned).alias("overturned_docs"), F.count_if(~is_overturned).alias("upheld_docs"))
    cells = [
        (F.col("overturned_docs") + 0.5, F.lit(totals["a"]) - F.col("overturned_docs") + 0.5),
        (F.col("upheld_docs") + 0.5, F.lit(totals["b"]) - F.col("upheld_docs") + 0.5),
    ]
    (a, without_a), (b, without_b) = cells
    log_odds = F.log(a / without_a) - F.log(b / without_b)
    spread = F.sqrt(1 / a + 1 / without_a + 1 / b + 1 / without_b)
    return held.select("term", "overturned_docs", "upheld_docs", log_odds.alias("log_odds"), (log_odds / spread).alias("z_score"))


def outcome_disparity(cases: DataFrame, groups: Sequence[str], strata: Sequence[str]) -> DataFrame:
    """Overturned cases of each group against what the shares of its strata lead one to expect.

    ``cases`` has ``determination`` and the columns of ``groups`` and ``strata``, none of them NULL.
    """
    decided = cases.withColumn("outcome", outcome("determination")).where(F.col("outcome").isNotNull())
    counted = decided.groupBy(*strata, *groups).agg(
        F.count("*").alias("reviews"), F.count_if(F.col("outcome") == OVERTURNED).alias("overturned"))
    shares = counted.groupBy(*strata).agg((F.sum("overturned") / F.sum("reviews")).alias("share"))
    expected = F.sum(F.col("reviews") * F.col("share"))
    return counted.join(shares, list(strata)).groupBy(*groups).agg(
        F.sum("reviews").alias("reviews"), F.sum("overturned").alias("overturned"), expected.alias("expected"),
    ).withColumn("ratio", F.try_divide(F.col("overturned"), F.col("expected")))


def train_outcome_model(cases: DataFrame) -> PipelineModel | None:
    """Logistic regression on the words of the findings, from cases with an outcome; None without both outcomes.

    Only whether a text holds a word counts, and words of very few texts don't. How strongly the weights are
    held down is chosen by cross-validation on the given cases.
    """
    known = cases.select(outcome("determination").alias("outcome"), tokens("findings").alias("words")).dropna()
    labelled = known.select("words", (F.col("outcome") == OVERTURNED).cast("double").alias("label"))
    if labelled.agg(F.count_distinct("label")).first()[0] < 2:
        return None
    words = Pipeline(stages=[
        HashingTF(inputCol="words", outputCol="held", numFeatures=1 << 16, binary=True),
        IDF(inputCol="held", outputCol="weighted", minDocFreq=LEAST_TEXTS),
        Normalizer(inputCol="weighted", outputCol="features"),
    ]).fit(labelled)
    features = words.transform(labelled).select("features", "label").persist()
    regression = LogisticRegression(maxIter=60)
    choice = CrossValidator(
        estimator=regression, evaluator=BinaryClassificationEvaluator(), numFolds=FOLDS, seed=SEED, parallelism=len(PENALTIES),
        estimatorParamMaps=ParamGridBuilder().addGrid(regression.regParam, PENALTIES).build()).fit(features)
    features.unpersist()
    return PipelineModel([*words.stages, choice.bestModel])


def score_outcomes(model: PipelineModel | None, cases: DataFrame) -> DataFrame:
    """Cases with findings, with ``recorded``, ``predicted`` and ``p_overturned``; the last two are NULL without a model."""
    texts = cases.where(F.col("findings").isNotNull())
    if model is None:
        scored, p = texts, F.lit(None).cast("double")
    else:
        scored, p = model.transform(texts.withColumn("words", tokens("findings"))), F.get(vector_to_array("probability"), F.lit(1))
    return scored.select(
        *cases.columns, outcome("determination").alias("recorded"),
        F.when(p >= 0.5, OVERTURNED).when(p < 0.5, UPHELD).alias("predicted"), p.alias("p_overturned"))
