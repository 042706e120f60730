"""Feature engineering and train/test splitting shared by the models."""

import math
from collections.abc import Mapping

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwise.functions.numeric import deterministic_uniform
from tierwise.operators.imputation import fill_null_sql
from tierwise.schema import AMOUNTS, SCORES
from tierwise.sources.storage import checkpoint

TEST_FRACTION = 0.25
ROWS_PER_PARTITION = 250_000

FeatureExpressions = Mapping[str, str]
"""Mapping of feature name to a SQL expression over the sheet's columns."""


def signed_log(column: str) -> str:
    """Return SQL for a log transform that compresses tails and outliers, keeping sign and order."""
    return f"signum({column}) * log1p(abs({column}))"


PROFILE_FEATURES = {
    "age": "if(age > 0 AND age <= 120, age, NULL)",
    **{
        name: signed_log(name)
        for name in ("tenure", "income_level", "wealth", *AMOUNTS)
    },
    **{
        name: signed_log(name)
        for name in ("outflows", *SCORES, "phase", "household_size")
    },
}


def split_by_customer(seed: int) -> Column:
    """Randomly assign a quarter of the customers to "test" and the rest to "train".

    All rows of a customer share a split, so duplicates cannot leak into the test set. Rows with a
    null ``customer_id`` are assigned individually.
    """
    random_value = deterministic_uniform(seed, F.coalesce("customer_id", "sheet_row"))
    return F.when(random_value < TEST_FRACTION, "test").otherwise("train")


def with_deterministic_layout(df: DataFrame) -> DataFrame:
    """Repartition, sort and checkpoint ``df`` so that its layout depends only on its contents.

    Spark ML's random numbers depend on partition and row position. Without this, the same seed
    would produce a different model on another cluster or after the input files were rearranged.
    """
    n_partitions = max(4, math.ceil(df.count() / ROWS_PER_PARTITION))
    return checkpoint(
        df.repartition(n_partitions, "sheet_row").sortWithinPartitions("sheet_row")
    )


def fit(
    train_df: DataFrame,
    feature_exprs: FeatureExpressions,
    label: Column,
    estimators: list[Estimator],
) -> PipelineModel:
    """Fit estimators on ``features`` and ``label``, and return a pipeline that accepts sheet rows.

    The feature vectors are checkpointed because the estimators make several passes over them.
    """
    stages = _build_feature_stages(train_df, feature_exprs)
    features_df = (
        PipelineModel(stages)
        .transform(train_df)
        .select("features", label.alias("label"))
    )
    return PipelineModel(
        [*stages, *Pipeline(stages=estimators).fit(checkpoint(features_df)).stages]
    )


def _build_feature_stages(
    train_df: DataFrame, feature_exprs: FeatureExpressions
) -> list[Transformer]:
    """Build the pipeline stages that assemble ``features``, imputing nulls with training means.

    The means are embedded in the stages, so they are saved with the model. Unlike ``Imputer``, this
    accepts an all-null feature and fills it with 0.
    """
    means = train_df.selectExpr(
        *(f"avg({sql})" for sql in feature_exprs.values())
    ).first()
    raw_sql = ", ".join(f"{sql} AS _raw_{name}" for name, sql in feature_exprs.items())
    columns = {
        f"_trait_{name}": fill_null_sql(f"_raw_{name}", m or 0.0)
        for name, m in zip(feature_exprs, means)
    }
    imputed_sql = ", ".join(f"{sql} AS {column}" for column, sql in columns.items())
    # The generators keep codegen output small enough to compile; see ``with_materialized_column``.
    statement = f"""SELECT *, inline(array(struct({imputed_sql})))
                    FROM (SELECT *, inline(array(struct({raw_sql}))) FROM __THIS__)"""
    return [
        SQLTransformer(statement=statement),
        VectorAssembler(inputCols=list(columns), outputCol="features"),
    ]
