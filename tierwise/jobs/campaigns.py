"""Jobs for training investor models and using them to generate leads."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tierwise.models import investors
from tierwise.rules import DEFAULT_RULES, Rules
from tierwise.sources.published import Published
from tierwise.sources.tables import VersionedTable
from tierwise.tasks import run_concurrently


def train_models(
    cohort: DataFrame, model_types: Sequence[str], rules: Rules = DEFAULT_RULES
) -> dict[str, PipelineModel]:
    """Train several model types concurrently on the same train/test split of ``cohort``."""
    tasks = (
        lambda model_type=model_type: investors.train(cohort, model_type, rules.seed)
        for model_type in model_types
    )
    return dict(zip(model_types, run_concurrently(cohort.sparkSession, *tasks)))


def train_and_save(
    cohort: DataFrame, model_type: str, output: str, rules: Rules = DEFAULT_RULES
) -> PipelineModel:
    """Train a model and save it, including imputation and scaling, as ``<model_type>_model``."""
    model = investors.train(cohort, model_type, rules.seed)
    with VersionedTable(
        cohort.sparkSession, f"{output}/{model_type}_model"
    ).writing() as folder:
        model.save(folder)
    return model


def load_model(spark: SparkSession, model_type: str, output: str) -> PipelineModel:
    """Load the latest committed model of the given type."""
    committed_writes = VersionedTable(
        spark, f"{output}/{model_type}_model"
    ).current_writes()
    if not committed_writes:
        raise FileNotFoundError(f"no {model_type} model in {output}")
    return PipelineModel.load(committed_writes[-1].folder)


def publish_leads(
    updates: DataFrame, model_type: str, output: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Score updated customers with a saved model, then write and return the ``leads`` table."""
    spark = updates.sparkSession
    leads_df = investors.rank_leads(
        updates, load_model(spark, model_type, output), rules
    )
    return Published(spark, f"{output}/leads").replace(leads_df)
