"""Logistic regression on binned features."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from shiftbill.errors import NotConvergedError
from shiftbill.frames import materialize
from shiftbill.functions.sql import alias_exprs

_WORKING_COLUMNS = ("features", "rawPrediction", "probability", "prediction")


def count_cases(
    df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> DataFrame:
    """Aggregate examples by feature bins and ``label``, with the row count as ``weight``.

    This is the only pass over the input. The output size is bounded by the number of bin combinations regardless
    of data volume, so it is sorted into a single partition to make training bit-for-bit reproducible.
    """
    counts = df.groupBy(*feature_cols, *alias_exprs(label=f"double({label_col})")).agg(
        *alias_exprs(weight="double(count(*))")
    )
    # Add a small pseudocount per class so the model can be fitted on single-class or empty input.
    pseudocounts = df.sparkSession.range(2).selectExpr(
        "double(id) AS label", "1e-3D AS weight"
    )
    train_df = counts.unionByName(pseudocounts, allowMissingColumns=True)
    return materialize(train_df.repartition(1).sortWithinPartitions(*train_df.columns))


def fit_logistic(train_df: DataFrame, max_iterations: int = 1000) -> PipelineModel:
    """Fit a logistic regression with one coefficient per feature bin on the output of ``count_cases``.

    The L2 penalty is equivalent to a standard normal prior on each coefficient, so its effect decreases as the
    sample size grows. Raises ``NotConvergedError`` if training reaches ``max_iterations``.
    """
    feature_cols = [
        column for column in train_df.columns if column not in ("label", "weight")
    ]
    hasher = FeatureHasher(
        inputCols=feature_cols,
        categoricalCols=feature_cols,
        outputCol="features",
        numFeatures=1 << 14,
    )
    reg_param = train_df.selectExpr("1 / greatest(sum(weight), 1)").first()[0]
    lr_model = LogisticRegression(
        weightCol="weight",
        regParam=reg_param,
        standardization=False,
        maxIter=max_iterations,
        tol=1e-4,
    ).fit(hasher.transform(train_df))
    if lr_model.summary.totalIterations >= max_iterations:
        raise NotConvergedError(
            f"the logistic regression has not settled after {max_iterations} iterations"
        )
    return PipelineModel([hasher, lr_model])


def with_probability(df: DataFrame, model: PipelineModel, output_col: str) -> DataFrame:
    """Add the predicted probability of the positive class as ``output_col``."""
    return (
        model.transform(df)
        .withColumn(output_col, vector_to_array("probability")[1])
        .drop(*_WORKING_COLUMNS)
    )
