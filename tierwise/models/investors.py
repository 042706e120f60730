"""Investment propensity models for young customers: training, scoring and interpretation."""

import math
from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import SQLTransformer, StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierwise.functions.numeric import ratio, threshold_flag, rank_to_tier
from tierwise.models import features
from tierwise.operators.columns import to_long
from tierwise.operators.evaluation import THRESHOLD, classification_report
from tierwise.operators.frames import label_series, create_small_df
from tierwise.operators.imputation import impute_median
from tierwise.operators.profiling import aggregate_columns
from tierwise.operators.ranking import with_global_row_number
from tierwise.plans.cleaning import is_customer
from tierwise.plans.enrichment import with_investments
from tierwise.plans.refresh import get_latest_updates
from tierwise.plans.young import filter_young, build_young_cohort
from tierwise.rules import DEFAULT_RULES, Rules
from tierwise.schema import ACCOUNTS, CARDS, FINANCING, INVESTMENTS, PROTECTION
from tierwise.sources.storage import checkpoint

MODEL_TYPES = ("logistic", "forest", "boosted")
TREE_MODEL_TYPES = ("forest", "boosted")
LABEL = "has_investment"

_OTHER_FAMILIES = {
    "n_accounts": ACCOUNTS,
    "n_cards": CARDS,
    "n_protection": PROTECTION,
    "n_financing": FINANCING,
}

# Keys and investment flags are excluded. The label is derived from those flags, so they would leak.
FEATURES = {
    **features.PROFILE_FEATURES,
    "income": features.signed_log("income"),
    "income_missing": "int(income IS NULL)",
    "sav_basic": "sav_basic",
    **{
        name: " + ".join(f"int({flag} <=> 1)" for flag in flags)
        for name, flags in _OTHER_FAMILIES.items()
    },
}

ODDS_RATIO_FEATURES = (
    "age",
    "tenure",
    "wealth",
    "income",
    "payroll_amount",
    "score_engagement",
    "score_savings",
)


def split_cohort(sheet_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the young cohort with a train/test ``split``, checkpointed for iterative training."""
    cohort_df = build_young_cohort(sheet_df, rules)
    unused_columns = (
        *INVESTMENTS,
        *(column for column, sql_type in cohort_df.dtypes if sql_type == "string"),
    )
    split_df = cohort_df.drop(*unused_columns).withColumn(
        "split", features.split_by_customer(rules.seed)
    )
    return features.with_deterministic_layout(split_df)


def train(
    cohort_df: DataFrame, model_type: str, seed: int = DEFAULT_RULES.seed
) -> PipelineModel:
    """Fit one of ``MODEL_TYPES``, including imputation and scaling, on the training split only.

    If the training set has only one class, return a constant model that predicts that class. If it
    is empty, the model predicts a probability of 0.5.
    """
    train_df = cohort_df.filter("split = 'train'")
    estimators = _build_estimators(model_type, seed)
    positive_rate = train_df.agg(F.avg(LABEL)).first()[0]
    if positive_rate in (None, 0, 1):
        probability = 0.5 if positive_rate is None else positive_rate
        constant_sql = f"SELECT *, array({1 - probability}D, {probability}D) AS _chances FROM __THIS__"
        return PipelineModel([SQLTransformer(statement=constant_sql)])
    return features.fit(train_df, FEATURES, F.col(LABEL), estimators)


def with_probability(
    df: DataFrame, model: PipelineModel, output_col: str = "probability"
) -> DataFrame:
    """Add each row's predicted probability of investing."""
    scored_df = model.transform(df)
    probabilities = F.col("_chances")
    if isinstance(scored_df.schema["_chances"].dataType, VectorUDT):
        probabilities = vector_to_array(probabilities)
    return scored_df.select(*df.columns, probabilities[1].alias(output_col))


def score_cohort(cohort_df: DataFrame, model: PipelineModel) -> DataFrame:
    """Score the whole cohort, including both training and test rows."""
    scored_df = with_probability(cohort_df, model)
    predicted = threshold_flag(F.col("probability"), THRESHOLD).alias("predicted")
    return scored_df.select(
        "sheet_row", "customer_id", LABEL, "split", "probability", predicted
    )


def compare_models(
    cohort_df: DataFrame, models: Mapping[str, PipelineModel]
) -> DataFrame:
    """Return confusion matrix counts, precision, recall, F1 and exact ROC AUC on the test set."""
    return classification_report(
        _score_test_rows(cohort_df, models), list(models), LABEL
    )


def compute_cumulative_gains(
    cohort_df: DataFrame, models: Mapping[str, PipelineModel], n_bins: int = 10
) -> DataFrame:
    """Rank the test rows by each model's score and compute the share of investors per ``decile``.

    ``cumulative_lift`` is the number of investors reached by targeting all rows through that
    decile, relative to a random sample of the same size.
    """
    model_names = list(models)
    scores_df = to_long(
        _score_test_rows(cohort_df, models), model_names, ["sheet_row", LABEL]
    )
    ranked_df = with_global_row_number(
        scores_df, ["series", F.desc("value"), "sheet_row"], "place", total="total"
    )
    n_rows = F.expr(f"total div {len(model_names)}")
    decile = rank_to_tier(F.col("place") - F.col("series") * n_rows, n_rows, n_bins)
    stats_df = ranked_df.groupBy(
        (F.col("series") * n_bins + decile - 1).alias("series")
    ).agg(
        F.count("*").alias("row_count"),
        F.sum(LABEL).alias("investors"),
        F.min("value").alias("min_probability"),
    )
    count_columns = ["row_count", "investors"]
    report_df = label_series(
        stats_df,
        product(model_names, range(1, n_bins + 1)),
        "model string, decile int",
        count_columns,
    )

    model_window = Window.partitionBy("model")
    targeted_share, cumulative_gain = (
        ratio(
            F.sum(column).over(model_window.orderBy("decile")),
            F.sum(column).over(model_window),
        )
        for column in count_columns
    )
    gain = ratio("investors", F.sum("investors").over(model_window))
    return report_df.withColumns(
        {
            "gain": gain,
            "cumulative_gain": cumulative_gain,
            "cumulative_lift": ratio(cumulative_gain, targeted_share),
        }
    )


def get_feature_importance(
    spark: SparkSession, models: Mapping[str, PipelineModel]
) -> DataFrame:
    """Rank each tree model's features by importance, their share of the total split gain."""
    importances = [
        (name, feature, float(importance))
        for name, model in models.items()
        if hasattr(model.stages[-1], "featureImportances")
        for feature, importance in zip(
            FEATURES, model.stages[-1].featureImportances.toArray(), strict=True
        )
    ]
    report_df = create_small_df(
        spark, importances, "model string, feature string, importance double"
    )
    window = Window.partitionBy("model").orderBy(F.desc("importance"), "feature")
    return report_df.withColumn("place", F.row_number().over(window))


def rank_leads(
    updates_df: DataFrame, model: PipelineModel, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rank young customers with no investments, as of their latest update, by propensity score."""
    latest_df = with_investments(filter_young(get_latest_updates(updates_df), rules))
    prospects_df = latest_df.filter(is_customer(rules)).filter(
        f"age > 0 AND {LABEL} = 0"
    )
    scored_df = with_probability(prospects_df, model).select(
        "customer_id", "update_id", "probability"
    )
    return with_global_row_number(
        scored_df, [F.desc("probability"), "customer_id"], "place"
    )


def compute_odds_ratios(cohort_df: DataFrame) -> DataFrame:
    """Compute the odds ratio of investing per standard deviation of each feature, all else equal.

    Nulls are imputed with medians. The fit minimises summed log loss plus half the squared L2 norm,
    with an unpenalised intercept. The result is empty unless both classes are present.
    """
    df = checkpoint(cohort_df.select(LABEL, *ODDS_RATIO_FEATURES))
    df = _scale_by_max_abs(impute_median(df, ODDS_RATIO_FEATURES), ODDS_RATIO_FEATURES)
    label_stats, *feature_stats = aggregate_columns(
        df,
        [LABEL, *ODDS_RATIO_FEATURES],
        n="count(*)",
        mean="avg({0})",
        spread="if(min({0}) < max({0}), stddev_pop({0}), 0)",
    ).collect()
    odds_ratios = []
    if label_stats.spread:
        standardised = (
            (
                (F.col(stats.column_name) - stats.mean) / stats.spread
                if stats.spread
                else F.lit(0.0)
            )
            for stats in feature_stats
        )
        # Spark averages the loss over the rows, so the penalty is divided by the row count too.
        estimator = LogisticRegression(
            labelCol=LABEL,
            regParam=1 / label_stats.n,
            standardization=False,
            tol=1e-13,
            maxIter=40,
        )
        model = estimator.fit(
            df.withColumn("features", array_to_vector(F.array(*standardised)))
        )
        coefficients = {
            **dict(zip(ODDS_RATIO_FEATURES, model.coefficients)),
            "intercept": model.intercept,
        }
        odds_ratios = [(name, math.exp(coef)) for name, coef in coefficients.items()]
    return create_small_df(
        cohort_df.sparkSession, odds_ratios, "feature string, odds_ratio double"
    )


def _scale_by_max_abs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Divide each column by its maximum absolute value to avoid overflow in sums and squares."""
    scales = df.agg(*(F.max(F.abs(column)) for column in columns)).first()
    return df.withColumns(
        {name: F.col(name) / (scale or 1) for name, scale in zip(columns, scales)}
    )


def _score_test_rows(
    cohort_df: DataFrame, models: Mapping[str, PipelineModel]
) -> DataFrame:
    scored_df = cohort_df.filter("split = 'test'")
    for name, model in models.items():
        scored_df = with_probability(scored_df, model, name)
    return checkpoint(scored_df.select("sheet_row", LABEL, *models))


def _build_estimators(model_type: str, seed: int) -> list[Estimator]:
    if model_type == "logistic":
        scaler = StandardScaler(
            inputCol="features", outputCol="_standardised", withMean=True
        )
        stages = [
            scaler,
            LogisticRegression(featuresCol="_standardised", regParam=0.02, tol=1e-5),
        ]
    elif model_type == "forest":
        stages = [
            RandomForestClassifier(
                numTrees=40, maxDepth=6, minInstancesPerNode=5, seed=seed
            )
        ]
    elif model_type == "boosted":
        stages = [
            GBTClassifier(
                maxIter=15, maxDepth=2, stepSize=0.3, minInstancesPerNode=10, seed=seed
            )
        ]
    else:
        raise ValueError(
            f"unknown model {model_type!r}; choose from {', '.join(MODEL_TYPES)}"
        )
    stages[-1].setProbabilityCol("_chances")
    return stages
