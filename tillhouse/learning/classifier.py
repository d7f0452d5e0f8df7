"""Train, save and apply a binary classifier that predicts the probability that ``label`` is 1."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    FeatureHasher,
    HashingTF,
    Normalizer,
    VarianceThresholdSelector,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import union_all
from tillhouse.storage.folders import Folder, CommitLog
from tillhouse.storage.scratch import materialize, resolve_target_dir

NUM_HASHED_FEATURES = 2**12
PRIOR_STDDEV = 0.5
"""Standard deviation of the prior on the coefficients. L2 regularization weakens as the training set grows."""

MIN_FEATURE_EXAMPLES = 4
"""A feature is dropped unless its variance exceeds that of a binary feature set on this many examples."""


class Classifier:
    """A logistic regression classifier whose fitted models are saved in ``<target>/models/<name>``.

    Text features are hashed, so no vocabulary is collected and the model size is independent of the data.
    """

    def __init__(self, spark: SparkSession, name: str, target: str | None = None):
        self.spark = spark
        self.folder = Folder(
            spark, f"{resolve_target_dir(spark, target)}/models/{name}"
        )
        self._fits = CommitLog(self.folder / "_journal")

    def fit(
        self,
        examples: DataFrame,
        features: Sequence[str],
        words: str | None = None,
        weight: str = "1L",
        min_feature_examples: float = MIN_FEATURE_EXAMPLES,
    ) -> None:
        """Fit and save a model on numeric or categorical ``features`` and an optional ``words`` string array column.

        ``weight`` is a SQL expression for the number of examples a row represents. Duplicates are aggregated into
        weighted rows first, so each training iteration scans only distinct examples.
        """
        input_columns = [*features, words] if words else features
        weighted_examples = materialize(
            examples.groupBy("label", *input_columns).agg(
                F.expr(f"sum({weight}) AS _weight")
            )
        )
        num_examples = weighted_examples.agg(F.sum("_weight")).first()[0] or 0
        # Laplace smoothing: add one empty example per class so the fit is defined even if a class is missing.
        pseudo_examples = self.spark.range(2, numPartitions=1).selectExpr(
            "int(id) AS label", "1L AS _weight"
        )
        if words:
            pseudo_examples = pseudo_examples.withColumn(
                words, F.array().cast("array<string>")
            )

        reg_param = 1 / (PRIOR_STDDEV**2 * (num_examples + 2))
        model_dir = f"fit-{uuid4().hex}"
        min_variance = min_feature_examples / (num_examples + 2)
        model = _fit_pipeline(
            union_all([weighted_examples, pseudo_examples]),
            _build_feature_stages(features, words),
            reg_param,
            min_variance,
        )
        model.save((self.folder / model_dir).path)
        self._fits.add(
            len(self._fits) + 1, {"folder": model_dir, "examples": num_examples}
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add a ``score`` column using the latest saved model."""
        model = PipelineModel.load(
            (self.folder / self._fits.read(len(self._fits))["folder"]).path
        )
        return model.transform(df).select(
            *df.columns, vector_to_array("probability")[1].alias("score")
        )


def _fit_pipeline(
    examples: DataFrame,
    encoders: list[Transformer],
    reg_param: float,
    min_variance: float,
) -> PipelineModel:
    """Fit the pipeline, dropping rare features that slow convergence and would be regularized to near 0 anyway."""
    selector = VarianceThresholdSelector(
        featuresCol=encoders[-1].getOutputCol(),
        outputCol="_common",
        varianceThreshold=min_variance,
    )
    selector_model = selector.fit(PipelineModel(encoders).transform(examples))
    stages = (
        [*encoders, selector_model] if selector_model.selectedFeatures else encoders
    )
    regression = LogisticRegression(
        featuresCol=stages[-1].getOutputCol(),
        weightCol="_weight",
        regParam=reg_param,
        standardization=False,
        tol=1e-4,
    )
    return Pipeline(stages=[*stages, regression]).fit(examples)


def _build_feature_stages(
    features: Sequence[str], words: str | None
) -> list[Transformer]:
    """Build the stages that assemble the feature vector. Each row's word vector is normalized to unit length."""
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="_hashed", numFeatures=NUM_HASHED_FEATURES
    )
    if not words:
        return [hasher]
    return [
        hasher,
        HashingTF(
            inputCol=words,
            outputCol="_words",
            numFeatures=NUM_HASHED_FEATURES,
            binary=True,
        ),
        Normalizer(inputCol="_words", outputCol="_weighted"),
        VectorAssembler(inputCols=["_hashed", "_weighted"], outputCol="_features"),
    ]
