"""Queries that fit a model and return its estimates."""

import logging
from dataclasses import asdict
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from forecourt.models import valuation
from forecourt.models.depreciation import fit_depreciation
from forecourt.models.effects import fit_effects
from forecourt.models.forecast import ForecastScore, forecast_prices, score_forecast
from forecourt.models.level_shifts import find_stable_periods
from forecourt.models.segments import segment_groups
from forecourt.models.upload_scores import score_uploads
from forecourt.operators.snapshots import usable_rows
from forecourt.queries.scenario import END_OF_FEBRUARY, RUN_DATE, split_by_arrival
from forecourt.sinks.results import export_metrics
from forecourt.sources.tables import read_table
from forecourt.workspace import new_scratch_path

log = logging.getLogger(__name__)


def depreciation_fit(
    spark: SparkSession, data_dir: str, current_year: int = RUN_DATE.year
) -> DataFrame:
    """Estimate each make's price when new and the fraction retained per year and per 10,000 km."""
    return fit_depreciation(read_table(spark, data_dir, "listings"), current_year)


def make_country_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate make and country effects on price, each controlling for the other."""
    return fit_effects(read_table(spark, data_dir, "listings"))


def price_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each group's history into periods of stable prices."""
    return find_stable_periods(read_table(spark, data_dir, "price_summary"))


def market_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster groups into five segments by price level and spread."""
    return segment_groups(read_table(spark, data_dir, "listings"))


def suspicious_upload_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank uploads by deviation from their feed's typical size, timing, composition and prices."""
    return score_uploads(
        read_table(spark, data_dir, "listings"), read_table(spark, data_dir, "uploads")
    )


def price_model(
    spark: SparkSession, data_dir: str, train_end_date: date = END_OF_FEBRUARY
) -> DataFrame:
    """Train and save a model on uploads through ``train_end_date``, then predict prices for later listings."""
    train_df, holdout_df = split_by_arrival(
        usable_rows(read_table(spark, data_dir, "listings")),
        "uploaded_at",
        [train_end_date],
    )
    model_path = new_scratch_path(spark, "valuation")
    valuation.save_valuation(valuation.fit_valuation(train_df), model_path)
    predictions = valuation.predict_prices(
        valuation.load_valuation(spark, model_path), holdout_df
    )
    _report_holdout_score(
        spark, "valuation_errors", valuation.score_valuation(predictions, train_df)
    )
    return predictions.select(
        "upload_id", "listing_id", "make", "country", "price", "predicted_price"
    )


def price_forecast(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Forecast the week ending on the run date from earlier history and report holdout metrics."""
    history = read_table(spark, data_dir, "price_summary")
    train_end_date = run_date - timedelta(days=7)
    forecast = forecast_prices(history, train_end_date)
    holdout_df = history.filter(col("ingest_date") > train_end_date)
    _report_holdout_score(
        spark, "forecast_errors", score_forecast(forecast, holdout_df)
    )
    return forecast.drop("last_price")


def _report_holdout_score(
    spark: SparkSession, name: str, score: ForecastScore | valuation.ValuationScore
) -> None:
    metrics_path = export_metrics(
        spark, asdict(score), new_scratch_path(spark, "results"), name
    )
    log.info("On held-out data: %s, kept at %s", score, metrics_path)
