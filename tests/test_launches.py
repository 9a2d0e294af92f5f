import datetime

import pytest

from adprism.jobs.forecasting import forecast_launch_returns
from adprism.operators.launches import forecast_launches
from adprism.plans.dataset import Dataset
from adprism.sources.schemas import AD_DAILY_SCHEMA, ADS_WITH_COPY_SCHEMA
from adprism.sources.tables import create_small_df
from tests import brute_force
from tests.support import assert_same_rows, collect_by_key, read_report, to_pandas


def date_at_offset(days):
    return datetime.date(2026, 1, 1) + datetime.timedelta(days)


def test_forecast_matches_worked_example_at_each_prior_level(spark):
    launches = {
        "first": (0, None, "lamp"),
        "other": (1, "pooja", "bell"),
        "same type and text": (3, None, " lamp\n"),
        "new type": (3, "retreat", None),
        "type gone quiet": (4, None, "new"),
        "all quiet": (5, None, "lamp"),
    }
    ads = [
        {
            "ad_id": ad_id,
            "first_date": date_at_offset(day),
            "offering_type": offering_type,
            "copy_body": text,
            "has_copy": bool(text),
        }
        for ad_id, (day, offering_type, text) in launches.items()
    ]
    # These three amounts reach 1,000 only if summed without floating-point error.
    daily_rows = [
        {"ad_id": "first", "date": date_at_offset(0), "spend": spend}
        for spend in (999.8, 0.1, 0.1)
    ]
    daily_rows[0] |= {
        "impressions": 4000,
        "link_click": 40,
        "orders": 4,
        "revenue": 2000.0,
    }
    daily_rows.append(
        {
            "ad_id": "other",
            "date": date_at_offset(1),
            "spend": 3000.0,
            "impressions": 4000,
            "link_click": 120,
        }
    )

    forecasts_df = forecast_launches(
        create_small_df(spark, daily_rows, AD_DAILY_SCHEMA),
        create_small_df(spark, ads, ADS_WITH_COPY_SCHEMA),
        3,
    )
    assert collect_by_key(
        forecasts_df,
        "ad_id",
        "prior_level",
        "prior_cpm",
        "known_copy",
        "expected_ctr",
        "expected_roas",
    ) == {
        "first": ("none", None, False, None, None),
        "other": ("all", 250.0, False, 0.01, 2.0),
        "same type and text": ("offering", 250.0, True, 0.01, 2.0),
        "new type": ("all", 500.0, False, 0.02, 0.5),
        "type gone quiet": ("all", 750.0, False, 0.03, 0.0),
        "all quiet": ("none", None, True, 0.01, None),
    }


def test_forecast_reports_skill_and_does_not_leak_future_metrics(
    spark, sample_dir, folder
):
    dataset = Dataset(spark, sample_dir)
    cutoff = "DATE '2026-01-01'"
    staged_dir = dataset.stage(
        ad_daily=dataset.ad_daily, ads_with_copy=dataset.ads_with_copy
    )
    forecasts_df = forecast_launch_returns(spark, staged_dir, folder)
    rows = to_pandas(
        forecasts_df.where("reliable").selectExpr(
            "expected_roas AS score", "roas AS actual"
        )
    ).dropna()
    skill = read_report(folder, "launch_forecast_skill").values.tolist()
    assert skill == [[len(rows), pytest.approx(brute_force.spearman(rows))]]

    metrics = ("spend", "impressions", "link_click", "orders", "revenue")
    perturbed_df = dataset.ad_daily.selectExpr(
        "ad_id", "date", *(f"if(date < {cutoff}, {m}, 7777) AS {m}" for m in metrics)
    )
    forecast_dfs = forecasts_df, forecast_launches(perturbed_df, dataset.ads_with_copy)
    assert_same_rows(
        *(df.where(f"first_date <= {cutoff}").toArrow() for df in forecast_dfs)
    )
