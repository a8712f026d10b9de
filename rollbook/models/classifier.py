"""Train, evaluate and save the logistic regression models that score voters."""

import json
import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor

from rollbook.core import files
from rollbook.core.rows import create_literal_df

logger = logging.getLogger(__name__)

# Number of score bins used to compute the area under the ROC curve.
_NUM_SCORE_BINS = 10_000


@dataclass(frozen=True)
class EvaluationMetrics:
    """Model metrics on held-out examples. `auc` is None unless both classes are present."""

    cases: int
    positives: int
    mean_score: float | None
    auc: float | None


@dataclass(frozen=True)
class ScoringResult:
    """A trained model, its scores and its held-out metrics."""

    model: PipelineModel
    scores: DataFrame
    quality: EvaluationMetrics


def train(train_df: DataFrame, feature_cols: Sequence[str]) -> PipelineModel:
    """Fit a logistic regression to examples with a boolean `label` and a `weight`.

    One pseudo-example of weight 0.5 is added per class (Jeffreys' prior), so the model is valid
    even if a class is missing or the input is empty.
    """
    columns = [*feature_cols, "label", "weight"]
    prior_df = create_literal_df(
        train_df.sparkSession,
        [(*[0.0] * len(feature_cols), label, 0.5) for label in (0.0, 1.0)],
        ", ".join(f"{name} double" for name in columns),
    )
    numeric_df = train_df.select(
        *(col(name).cast("double") for name in columns)
    ).unionByName(prior_df)
    stages = [
        VectorAssembler(inputCols=list(feature_cols), outputCol="features"),
        LogisticRegression(weightCol="weight", regParam=1e-3, family="binomial"),
    ]
    return Pipeline(stages=stages).fit(numeric_df)


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add a `score` column with the predicted probability of the positive class."""
    scored_df = model.transform(df)
    return scored_df.select(
        *df.columns, vector_to_array(col("probability"))[1].alias("score")
    )


def evaluate(scored_df: DataFrame) -> EvaluationMetrics:
    """Evaluate `score` against `label`, using a histogram with a fixed number of bins."""
    bins = (
        scored_df.groupBy(floor(col("score") * _NUM_SCORE_BINS))
        .agg(count_if("label"), count_if(~col("label")), F.sum("score"))
        .collect()
    )
    positives = negatives = concordant_pairs = score_sum = 0
    for _, bin_positives, bin_negatives, bin_score_sum in sorted(bins):
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        positives += bin_positives
        negatives += bin_negatives
        score_sum += bin_score_sum
    total = positives + negatives
    auc = (
        concordant_pairs / (positives * negatives) if positives and negatives else None
    )
    return EvaluationMetrics(
        total, positives, score_sum / total if total else None, auc
    )


def save(result: ScoringResult, folder: str) -> None:
    """Write the model to `folder/model`, for `PipelineModel.load`, and `folder/quality.json`."""
    result.model.save(f"{folder}/model")
    metrics_json = json.dumps(asdict(result.quality))
    files.create_text_file(
        result.scores.sparkSession, f"{folder}/quality.json", metrics_json
    )
    logger.info("Saved a model to %s; held-out quality: %s", folder, metrics_json)
