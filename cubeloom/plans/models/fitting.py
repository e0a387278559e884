"""Fit linear models on training data and score rows with them."""

from collections.abc import Callable, Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, expr, lit, zeroifnull

from cubeloom.sources.scratch import materialize

_RIDGE = 0.01
_IRLS_ITERATIONS = 2


def predict_with_ridge_regression(
    train_df: DataFrame,
    scoring_df: DataFrame,
    features: Sequence[str],
    untrained: float,
    huber: float | None = None,
) -> DataFrame:
    """Fit a ridge regression on ``train_df`` and add its ``prediction`` to ``scoring_df``.

    ``train_df`` has ``label`` and ``weight`` columns. String and boolean features are one-hot
    encoded, with null as its own category; numeric nulls are imputed as 0. ``huber`` sets a Huber
    loss threshold: larger residuals are penalized linearly instead of quadratically, so outliers
    need not be dropped. If ``train_df`` is empty, the prediction defaults to ``untrained``.
    """
    if train_df.isEmpty():
        return scoring_df.withColumn("prediction", lit(untrained))
    encode = _fit_one_hot_encoder(train_df, features)
    train_df = materialize(encode(train_df).select("features", "label", "weight"))
    regression = LinearRegression(regParam=_RIDGE, weightCol="weight")
    model = regression.fit(train_df)
    for _ in range(_IRLS_ITERATIONS if huber else 0):
        huber_weight_sql = (
            f"weight * {huber}D / greatest(abs(label - prediction), {huber}D) AS weight"
        )
        model = regression.fit(
            model.transform(train_df).selectExpr("features", "label", huber_weight_sql)
        )
    return model.transform(encode(scoring_df)).select(*scoring_df.columns, "prediction")


def _fit_one_hot_encoder(
    train_df: DataFrame, features: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that adds a ``features`` vector, one-hot encoding the training categories."""
    dtypes = dict(train_df.dtypes)
    categorical = [name for name in features if dtypes[name] in ("string", "boolean")]
    string_cols = {
        f"_{name}_text": expr(f"nvl('=' || string({name}), 'null')")
        for name in categorical
    }
    numeric_cols = {
        f"_{name}_number": zeroifnull(name)
        for name in features
        if name not in categorical
    }
    index_cols, one_hot_cols = (
        [f"_{name}_{suffix}" for name in categorical] for suffix in ("index", "slots")
    )
    stages = [
        StringIndexer(
            inputCols=list(string_cols), outputCols=index_cols, handleInvalid="keep"
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
        VectorAssembler(inputCols=[*one_hot_cols, *numeric_cols], outputCol="features"),
    ]
    encoder = Pipeline(stages=stages).fit(
        train_df.withColumns(string_cols | numeric_cols)
    )
    return lambda df: encoder.transform(df.withColumns(string_cols | numeric_cols))


def predict_with_logistic_regression(
    train_df: DataFrame, scoring_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Fit a logistic regression and add the ``probability`` of ``label`` 1 to ``scoring_df``.

    Features must be numeric. Unless both classes occur in ``train_df``, all rows get the
    Laplace-smoothed base rate.
    """
    n_positive, n_examples = train_df.selectExpr(
        "count_if(label = 1)", "count(*)"
    ).first()
    if n_positive in (0, n_examples):
        return scoring_df.withColumn(
            "probability", lit((n_positive + 1) / (n_examples + 2))
        )
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    model = LogisticRegression(regParam=_RIDGE, tol=1e-4).fit(
        assembler.transform(train_df)
    )
    # Score with a column expression: the model object would serialize its session into every task.
    coefficients = zip(features, model.coefficients.toArray().tolist(), strict=True)
    log_odds = sum(
        (col(name) * coef for name, coef in coefficients), lit(model.intercept)
    )
    return scoring_df.withColumn("probability", 1 / (1 + exp(-log_odds)))
