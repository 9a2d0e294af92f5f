"""Reports on ad copy coverage and reuse. All of them read the `ads_with_copy` table."""

from pyspark.sql import DataFrame

from adprism.functions.aggregates import fraction_where, total
from adprism.functions.dates import month_label
from adprism.functions.numbers import ratio, round_ratio
from adprism.functions.sql import columns, literal, aliased_columns
from adprism.functions.text import digest
from adprism.operators.copies import ads_by_copy
from adprism.operators.copy_text import with_cue_flags
from adprism.operators.summaries import summarize


def _coverage_aggregates(scope: str, scope_filter: str) -> dict[str, str]:
    conditions = ("true", "creative_id IS NOT NULL", "has_copy")
    ads, mapped, with_copy = (
        f"count_if({scope_filter} AND {condition})" for condition in conditions
    )
    shares = {"mapped_share": ratio(mapped, ads), "copy_share": ratio(with_copy, ads)}
    return {
        "scope": literal(scope),
        "ads": ads,
        "mapped": mapped,
        "with_copy": with_copy,
        **shares,
    }


COVERAGE_AGGREGATES = [
    _coverage_aggregates("all", "true"),
    _coverage_aggregates("reliable", "reliable"),
]


def copy_coverage(ads_with_copy: DataFrame) -> DataFrame:
    """Count ads mapped to a creative and ads with text, for all ads and for reliable ads only."""
    return summarize(ads_with_copy, COVERAGE_AGGREGATES)


def monthly_copy_coverage(ads_with_copy: DataFrame) -> DataFrame:
    """Compute copy coverage by launch month, to show which cohorts are missing text."""
    by_month = ads_with_copy.groupBy(*aliased_columns(month=month_label("first_date")))
    counts = by_month.agg(
        *aliased_columns(ads="count(*)", with_copy="count_if(has_copy)")
    )
    return counts.withColumns(
        columns(pct=f"int({round_ratio('100 * with_copy', 'ads')})")
    )


def copy_reuse(ads_with_copy: DataFrame) -> DataFrame:
    """Count ads with text and their distinct bodies, and compute exact percentiles of text length across ads."""
    texts = ads_with_copy.filter("has_copy").select(
        "copy_len", *aliased_columns(body=digest("copy_body"))
    )
    per_length = texts.groupBy("copy_len").agg(
        *aliased_columns(ads="count(*)", bodies="count(DISTINCT body)")
    )
    # With one row per length, the data is small enough for the built-in exact percentile.
    percentiles = {
        f"len_p{percent}": f"percentile(copy_len, {percent / 100}, ads)"
        for percent in (10, 50, 90)
    }
    return per_length.agg(
        *aliased_columns(ads=total("ads"), bodies=total("bodies"), **percentiles)
    )


def approx_copy_reuse(ads_with_copy: DataFrame) -> DataFrame:
    """Estimate distinct bodies and median length per launch month and overall, using fixed-size sketches.

    The distinct count has a standard error under 1%, and the median has a rank error of at most 0.1%.
    """
    texts = ads_with_copy.filter("has_copy").selectExpr(
        "copy_len",
        "xxhash64(copy_body) AS body",
        f"explode(array({month_label('first_date')}, 'all')) AS month",
    )
    estimates = texts.groupBy("month").agg(
        *aliased_columns(
            ads="count(*)",
            bodies="hll_sketch_estimate(hll_sketch_agg(body, 14))",
            len_p50="double(approx_percentile(copy_len, 0.5, 1000))",
        )
    )
    default_row = ads_with_copy.sparkSession.sql(
        "SELECT 'all' AS month, 0L AS ads, 0L AS bodies, double(NULL) AS len_p50"
    )
    return (
        estimates.unionByName(default_row)
        .groupBy("month")
        .agg(
            *aliased_columns(
                ads="max(ads)", bodies="max(bodies)", len_p50="max(len_p50)"
            )
        )
    )


def within_copy_variation(ads_with_copy: DataFrame) -> DataFrame:
    """Measure CTR variation across ads with the same text, which is noise that a text model cannot explain."""
    ads = ads_by_copy(ads_with_copy).filter("ctr IS NOT NULL")
    ctr_stats = ads.groupBy(*aliased_columns(text=digest("copy_key"))).agg(
        *aliased_columns(
            first_ad_id="min(ad_id)",
            n_ads="count(*)",
            mean_ctr="avg(ctr)",
            std_ctr="if(min(ctr) = max(ctr), 0, stddev_samp(ctr))",
        )
    )
    return (
        ctr_stats.filter("n_ads >= 2")
        .drop("text")
        .withColumns(columns(cv=ratio("std_ctr", "mean_ctr")))
    )


def language_label_agreement(ads_with_copy: DataFrame) -> DataFrame:
    """For each language label parsed from ad names, compute the share of ads whose text is in Hindi script."""
    flagged = with_cue_flags(
        ads_with_copy.filter("has_copy").select("language", "copy_body"), "copy_body"
    )
    return flagged.groupBy("language").agg(
        *aliased_columns(
            ads="count(*)",
            hindi_script_ads="count_if(hindi_script)",
            hindi_script_share=fraction_where("hindi_script"),
        )
    )
