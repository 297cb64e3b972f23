"""Predict at launch whether a campaign will be funded."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from fundsight.functions.columns import to_aliased_columns
from fundsight.models.evaluation import report, success_quality
from fundsight.models.periods import FIRST_TEST_DAY, ended_before, launched_since
from fundsight.models.predictors import (
    PREDICTORS,
    LaunchModel,
    learn_rates,
    predictor_cells,
)
from fundsight.models.regression import Design, Fit, fit_success
from fundsight.operators.joins import Lookup
from fundsight.plans.staging import IS_LIVE, clean, stage_campaigns
from fundsight.session import run_concurrently
from fundsight.sources.scratch import checkpoint_with_metrics
from fundsight.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

HOLDOUT_MODEL = "holdout_success_model"
HOLDOUT_TABLE = "success_predictions"
LIVE_MODEL = "success_model"
LIVE_TABLE = "live_campaign_scores"
BACKTEST_TABLE = "success_backtest"

BACKTEST_YEARS = range(2018, 2023)

# Regularization strength on the summed loss. It shrinks rare levels towards the mean and has less effect as data grows.
_PRIOR_STRENGTH = 4

# Predictions converge long before the coefficients of collinear predictors do.
_TOLERANCE = 1e-3


def train(staged: DataFrame) -> LaunchModel | None:
    """Train a success model on finished campaigns. Return None if there are none."""
    rates = learn_rates(staged)
    cells, metrics = checkpoint_with_metrics(
        predictor_cells(staged, rates), campaigns="sum(total_campaigns)"
    )
    if not metrics["campaigns"]:
        log.warning("there are no finished campaigns to learn from")
        return None
    design = Design(cells, PREDICTORS)
    return LaunchModel(
        rates, design.scorecard(_fit_model(cells, design, metrics["campaigns"]))
    )


def score(model: LaunchModel | None, campaigns: DataFrame, *kept: str) -> DataFrame:
    """Return the ``kept`` columns and success_probability of each cleaned campaign, or no rows if ``model`` is None."""
    if model is None:
        return campaigns.limit(0).selectExpr(*kept, "0D AS success_probability")
    return model.joined_to(campaigns).selectExpr(
        *kept, f"{model.scorecard.probability()} AS success_probability"
    )


def predict_later(
    warehouse: Warehouse, staged: DataFrame, first_test_day: date = FIRST_TEST_DAY
) -> DataFrame:
    """Train on campaigns that ended before ``first_test_day`` and score those launched on or after it.

    The model, holdout scores and evaluation metrics are saved to the warehouse.
    """
    model = train(staged.filter(ended_before(first_test_day)))
    if model is not None:
        model.save(warehouse, HOLDOUT_MODEL)
    test_df = staged.filter(launched_since(first_test_day))
    scores = warehouse.write(
        HOLDOUT_TABLE,
        score(model, test_df, "campaign_id", "launched_date", "is_successful"),
    )
    report(warehouse, HOLDOUT_TABLE, success_quality(scores))
    return scores


def score_live(
    warehouse: Warehouse, raw: DataFrame, *, retrain: bool = True
) -> DataFrame:
    """Score live campaigns with the saved model and write the results.

    By default, the model is first retrained on all finished campaigns.
    """
    live_df = clean(raw.filter(IS_LIVE))
    output_columns = ("campaign_id", "main_category", "goal_usd")
    if retrain:
        model = train(stage_campaigns(raw))
        if model is None:
            return warehouse.write(LIVE_TABLE, score(None, live_df, *output_columns))
        model.save(warehouse, LIVE_MODEL)
    return warehouse.write(
        LIVE_TABLE,
        score(LaunchModel.load(warehouse, LIVE_MODEL), live_df, *output_columns),
    )


def backtest(
    warehouse: Warehouse, staged: DataFrame, years: Sequence[int] = BACKTEST_YEARS
) -> DataFrame:
    """Run an expanding-window backtest and report evaluation metrics per year.

    Each year's launches are scored by a model trained on the campaigns that ended before that year.
    All years share the same three scans: one for the rates, one for the cells and one for scoring.
    """
    train_df = staged.filter(ended_before(date(max(years), 1, 1)))
    known_from = to_aliased_columns(
        known_from=f"greatest(year(launched_date), year(deadline_date), {min(years) - 1}) + 1"
    )
    rates = learn_rates(train_df)
    cells, metrics = checkpoint_with_metrics(
        predictor_cells(train_df, rates, *known_from),
        **{
            f"before_{year}": f"sum(IF(known_from <= {year}, total_campaigns, 0))"
            for year in years
        },
    )
    train_counts = {
        year: metrics[f"before_{year}"] for year in years if metrics[f"before_{year}"]
    }
    scores = warehouse.write(
        BACKTEST_TABLE, _score_by_launch_year(staged, rates, cells, train_counts)
    )
    report(warehouse, BACKTEST_TABLE, success_quality(scores, ["launch_year"]))
    return scores


def _score_by_launch_year(
    staged: DataFrame, rates: Lookup, cells: DataFrame, train_counts: dict[int, int]
) -> DataFrame:
    if not train_counts:
        return score(
            None,
            staged,
            "launch_year",
            "campaign_id",
            "0L AS training_rows",
            "is_successful",
        )
    design = Design(cells, PREDICTORS)

    def fit_for_year(year: int) -> Fit:
        return _fit_model(
            cells.filter(f"known_from <= {year}"), design, train_counts[year]
        )

    model = LaunchModel(
        rates,
        design.scorecard(
            *run_concurrently(staged.sparkSession, fit_for_year, train_counts)
        ),
    )
    years_sql, counts_sql = (
        ", ".join(f"{value}L" for value in values)
        for values in (train_counts, train_counts.values())
    )
    return (
        model.joined_to(staged.filter(f"launch_year IN ({years_sql})"))
        .selectExpr(
            "*", f"int(array_position(array({years_sql}), launch_year)) - 1 AS model_no"
        )
        .selectExpr(
            "launch_year",
            "campaign_id",
            f"get(array({counts_sql}), model_no) AS training_rows",
            "is_successful",
            f"{model.scorecard.probability('model_no')} AS success_probability",
        )
    )


def _fit_model(cells: DataFrame, design: Design, campaigns: int) -> Fit:
    return fit_success(
        cells, design, campaigns, _PRIOR_STRENGTH / campaigns, _TOLERANCE
    )
