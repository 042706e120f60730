"""Model-based imputation of missing income from the rest of the customer's profile."""

import logging
import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tierwise.models import features
from tierwise.operators.quantiles import compute_medians
from tierwise.plans.cleaning import customers
from tierwise.rules import DEFAULT_RULES, Rules
from tierwise.sources.storage import checkpoint

log = logging.getLogger(__name__)

_AGE = features.PROFILE_FEATURES["age"]
_WEALTH = features.PROFILE_FEATURES["wealth"]

# Income rises and then falls with age, so age is modelled as piecewise linear with a few knots.
# A zero amount means something different from a small one, so it gets an indicator feature.
FEATURES = {
    **features.PROFILE_FEATURES,
    **{f"years_from_{age}": f"abs({_AGE} - {age})" for age in (20, 35, 50, 65, 80)},
    **{
        f"has_{name}": f"int({name} > 0)"
        for name in ("wealth", "payroll_amount", "outflows")
    },
    "wealth_squared": f"pow({_WEALTH}, 2)",
}


def impute_income(sheet_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Predict every customer's income, impute the missing values, and log the test error.

    ``split`` is "fill" for rows with null income, and "train" or "test" for the others.
    """
    split = F.when(F.col("income").isNull(), "fill").otherwise(
        features.split_by_customer(rules.seed)
    )
    customers_df = customers(sheet_df, rules).withColumn("split", split)
    columns = ("sheet_row", "customer_id", "income", "split", "predicted")
    predictions_df = checkpoint(_with_prediction(customers_df).select(*columns))
    mae = compute_test_mae(predictions_df)
    log.info("mean absolute test error: %s by the model, %s by the median", *mae)
    return predictions_df.withColumn("income_filled", F.coalesce("income", "predicted"))


def compute_test_mae(predictions_df: DataFrame) -> Row:
    """Return the test mean absolute error of the ``model`` and the training ``median`` baseline."""
    median = compute_medians(predictions_df.filter("split = 'train'"), ["income"])[
        "income"
    ]
    estimates = {"model": F.col("predicted"), "median": F.lit(median)}
    mae_exprs = (
        F.avg(F.abs(F.col("income") - estimate)).alias(name)
        for name, estimate in estimates.items()
    )
    return predictions_df.filter("split = 'test'").agg(*mae_exprs).first()


def _with_prediction(df: DataFrame) -> DataFrame:
    """Add ``predicted``, the conditional median income, which minimises absolute error.

    Uses a two-part (hurdle) model. A logistic regression on all training rows estimates the
    probability of zero income, and a ridge regression on log income models the positive incomes.
    The mixture's median is 0 when that probability is at least 0.5, and otherwise a quantile of the
    positive part. Predictions are capped at the maximum income seen in training.
    """
    train_df = df.filter("split = 'train'")
    has_income = F.col("income") > 0
    positive_income = F.when(has_income, F.col("income"))
    min_income, max_income, n_zero_income = train_df.agg(
        F.min(positive_income), F.max(positive_income), F.count_if(~has_income)
    ).first()
    if max_income is None:
        return df.withColumn("predicted", F.lit(0.0))

    scored_df = df.withColumn("_none", F.lit(0.0))
    if n_zero_income:
        estimator = LogisticRegression(regParam=0.0001, maxIter=30, tol=1e-4)
        probabilities_df = features.fit(
            train_df, FEATURES, (~has_income).cast("int"), [estimator]
        ).transform(df)
        scored_df = probabilities_df.select(
            *df.columns, vector_to_array(F.col("probability"))[1].alias("_none")
        )

    positive_median, rmse = F.lit(max_income), 0.0
    if min_income < max_income:
        estimator = LinearRegression(regParam=0.001, solver="normal")
        model = features.fit(
            train_df.filter(has_income), FEATURES, F.log("income"), [estimator]
        )
        scored_df = model.transform(scored_df)
        rmse = model.stages[-1].summary.rootMeanSquaredError
        positive_median = F.least(
            F.greatest(F.exp("prediction"), F.lit(min_income)), F.lit(max_income)
        )

    # Assuming logistic residuals with this RMSE, the (0.5 - p) / (1 - p) quantile has a closed form.
    mixture_median = positive_median * F.pow(
        1 - 2 * F.col("_none"), rmse * math.sqrt(3) / math.pi
    )
    return scored_df.withColumn(
        "predicted", F.when(F.col("_none") < 0.5, mixture_median).otherwise(0.0)
    )
