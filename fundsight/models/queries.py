"""Run the models on a data directory. Model artifacts and output tables are written to a scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession

from fundsight.models import rules, success
from fundsight.plans.staging import read_staged
from fundsight.sources.dataset import read_raw
from fundsight.sources.warehouse import Warehouse


def success_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the success probability of campaigns launched since 2021, using a model trained on earlier ones."""
    return success.predict_later(Warehouse.scratch(spark), read_staged(spark, data_dir))


def live_campaign_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the success probability of live campaigns, using a saved model trained on finished ones."""
    return success.score_live(Warehouse.scratch(spark), read_raw(spark, data_dir))


def success_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the success model with yearly retraining and return the scores."""
    return success.backtest(Warehouse.scratch(spark), read_staged(spark, data_dir))


def success_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn a small set of interpretable rules that segment campaigns by success rate."""
    return rules.learn_rules(read_staged(spark, data_dir))
