"""Logistic regression on a small number of numeric feature columns."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, exp, lit


def fit_probability(
    examples: DataFrame, label_col: str, feature_cols: Sequence[str]
) -> Column:
    """Fit a model of the boolean ``label_col`` and return its probability as a column expression.

    Falls back to the smoothed positive rate unless both classes are present. ``examples`` is
    read three times, so it should be cheap to scan.
    """
    n_examples, n_positive = examples.select(count("*"), count_if(label_col)).first()
    if n_positive in (0, n_examples):
        return lit((n_positive + 1) / (n_examples + 2))
    training_df = examples.select(
        col(label_col).cast("double").alias("label"),
        array_to_vector(array(*feature_cols)).alias("features"),
    )
    model = LogisticRegression(regParam=0.01, maxIter=50, tol=1e-4).fit(training_df)
    terms = [
        col(name) * float(weight)
        for name, weight in zip(feature_cols, model.coefficients)
    ]
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
