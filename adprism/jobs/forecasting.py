"""Forecast each ad's ROAS and evaluate the forecasts against actuals."""

from pyspark.sql import DataFrame, SparkSession

from adprism.functions.sql import aliased_columns
from adprism.operators import evaluation
from adprism.operators.launches import forecast_launches
from adprism.settings import PRIOR_DAYS
from adprism.sources.tables import read_staged, stage_table, write_report


def forecast_launch_returns(
    spark: SparkSession, input_dir: str, output_dir: str, prior_days: int = PRIOR_DAYS
) -> DataFrame:
    """Forecast each ad's ROAS from the days before its launch, and write `launch_forecasts`.

    Reads `ad_daily` and `ads_with_copy`. The `launch_forecast_skill` report contains the Spearman correlation between
    forecast and actual ROAS for reliable ads.
    """
    ad_daily, ads = (
        read_staged(spark, input_dir, name) for name in ("ad_daily", "ads_with_copy")
    )
    forecasts = stage_table(
        forecast_launches(ad_daily, ads, prior_days), output_dir, "launch_forecasts"
    )
    eval_df = (
        forecasts.filter("reliable")
        .select(*aliased_columns(score="expected_roas", actual="roas"))
        .dropna()
    )
    correlation = evaluation.spearman(evaluation.rank_scores(eval_df, by=[]))
    write_report(
        correlation.select(*aliased_columns(ads="coalesce(n, 0)"), "spearman"),
        output_dir,
        "launch_forecast_skill",
    )
    return forecasts
