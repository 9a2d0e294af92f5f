"""Jobs for buyer segmentation, segment profiling and drift monitoring."""

from pyspark.sql import DataFrame, SparkSession

from adprism.concurrency import run_concurrently
from adprism.functions.sql import columns, literal, aliased_columns
from adprism.jobs import clustering
from adprism.models import segmentation
from adprism.models.buyer_features import BuyerScaling
from adprism.models.segment_model import SegmentModel
from adprism.models.topics import TopicModel, distinct_bodies, top_terms, topic_names
from adprism.operators import drift, segments
from adprism.operators.ad_reports import theme_whitespace
from adprism.operators.buyers import ad_topics, rollup_buyers
from adprism.operators.orders import tag_orders
from adprism.settings import RECENT_QUARTER
from adprism.sources.files import write_personas
from adprism.sources.schemas import BUYER_QUARTERS_SCHEMA, USER_SEGMENTS_SCHEMA
from adprism.sources.tables import read_staged, stage_table, write_figures, write_report
from adprism.workspace import materialize

_PERSONA_WEIGHTS = ("weight_users", "weight_revenue")


def read_inputs(spark: SparkSession, input_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read and tag the staged orders, and read the staged ads with their copy."""
    orders = tag_orders(read_staged(spark, input_dir, "orders_attributed"))
    return orders, read_staged(spark, input_dir, "ads_with_copy")


def report_topics(spark: SparkSession, model: TopicModel, output_dir: str) -> DataFrame:
    """Write all term weights to `topic_terms`, report topic names and fit metrics, and return the top terms."""
    term_weights = model.term_weights(spark)
    fit_metrics = {"iterations": model.iterations, "squared_error": model.squared_error}
    staged_terms, _, _ = run_concurrently(
        spark,
        lambda: stage_table(term_weights, output_dir, "topic_terms"),
        lambda: write_report(
            topic_names(top_terms(term_weights)), output_dir, "topics"
        ),
        lambda: write_figures(spark, output_dir, "topic_fit", **fit_metrics),
    )
    return top_terms(staged_terms)


def discover_buyer_segments(
    spark: SparkSession, input_dir: str, output_dir: str, seed: int = 0
) -> DataFrame:
    """Segment buyers by behaviour, state and the topics of their attributed ads, and write `user_segments`."""
    return fit_segments(*read_inputs(spark, input_dir), output_dir, seed)


def fit_segments(
    orders: DataFrame, ads: DataFrame, output_dir: str, seed: int = 0
) -> DataFrame:
    """Cluster the buyers in `orders`, then save their segments and the artifacts that `place_new_buyers` needs."""
    spark = ads.sparkSession
    texts = distinct_bodies(ads)
    topic_model = TopicModel.fit(texts, seed=seed)
    buyers = materialize(
        rollup_buyers(orders, ad_topics(ads, topic_model.transform(texts)))
    )
    scaler = BuyerScaling.fit(buyers)
    buyer_features = scaler.transform(buyers)
    best_clustering, trials = segmentation.discover_clusters(buyer_features, seed=seed)

    segmented_buyers = segmentation.with_cluster(
        buyer_features, best_clustering
    ).withColumns(columns(has_topics="topics IS NOT NULL"))
    user_segments = stage_table(
        segmented_buyers.select(*USER_SEGMENTS_SCHEMA), output_dir, "user_segments"
    )
    segment_model = SegmentModel(
        scaler,
        list(range(len(best_clustering.centres))),
        best_clustering.centres.tolist(),
    )
    run_concurrently(
        spark,
        lambda: stage_table(
            buyers.select(*BUYER_QUARTERS_SCHEMA), output_dir, "buyer_quarters"
        ),
        lambda: topic_model.save(spark, output_dir),
        lambda: segment_model.save(spark, output_dir),
        lambda: report_topics(spark, topic_model, output_dir),
        lambda: write_report(
            clustering.record_trials(spark, trials, output_dir),
            output_dir,
            "segment_counts",
        ),
        lambda: write_report(
            segments.build_segment_profile(user_segments), output_dir, "segment_profile"
        ),
    )
    return user_segments


def place_new_buyers(
    spark: SparkSession,
    input_dir: str,
    segments_dir: str,
    output_dir: str,
    since: str | None = None,
) -> DataFrame:
    """Assign a learned segment to each buyer not seen when the model in `segments_dir` was fitted.

    Nothing is refitted, so segment ids remain stable. The result is written to `new_buyer_segments`.
    If `since` is set, buyers whose first order on any platform predates that quarter are excluded.
    """
    orders, ads = read_inputs(spark, input_dir)
    body_topics = TopicModel.load(spark, segments_dir).transform(distinct_bodies(ads))
    buyers = rollup_buyers(orders, ad_topics(ads, body_topics))
    new_buyers = buyers.join(
        read_staged(spark, segments_dir, "user_segments"), "user_id", "left_anti"
    )
    if since is not None:
        new_buyers = new_buyers.filter(
            f"(first_quarter < {literal(since)}) IS NOT TRUE"
        )
    assignments = SegmentModel.load(spark, segments_dir).assign(new_buyers)
    result = assignments.select(
        "user_id",
        "first_quarter",
        *aliased_columns(segment="assigned_segment"),
        "distance",
    )
    return stage_table(result, output_dir, "new_buyer_segments")


def report_creative_lift(
    orders: DataFrame,
    ads_with_copy: DataFrame,
    buyers: DataFrame | None,
    output_dir: str,
) -> DataFrame:
    """Report the copy attributes that each segment converts on, as shares and as lift over the baseline."""
    lift = materialize(segments.compute_creative_lift(orders, ads_with_copy, buyers))
    write_report(
        segments.pivot_attribute_shares(lift), output_dir, "segment_attribute_shares"
    )
    write_report(lift, output_dir, "segment_attribute_lift")
    return lift


def profile_discovered_segments(
    spark: SparkSession, input_dir: str, output_dir: str, seed: int = 0
) -> DataFrame:
    """Return value and loyalty metrics for the staged `user_segments`.

    Also reports sub-segments of the two largest segments, creative lift and the acquisition mix, and
    exports the segments as a persona file for evaluating drafts.
    """
    buyers = read_staged(spark, input_dir, "user_segments")
    cohorts = _read_buyers_with_quarter(spark, input_dir)

    def report_sub_segments() -> None:
        sub_segments = stage_table(
            segmentation.split_largest_segments(buyers, seed=seed),
            output_dir,
            "sub_segments",
        )
        write_report(
            segments.build_cluster_profile(sub_segments, ["segment", "sub_segment"]),
            output_dir,
            "sub_segments",
        )

    segment_value, *_ = run_concurrently(
        spark,
        lambda: stage_table(
            segments.compute_segment_value(buyers), output_dir, "segment_value"
        ),
        report_sub_segments,
        lambda: learned_segment_personas(spark, input_dir, output_dir),
        lambda: write_report(
            segments.compute_acquisition_mix(cohorts), output_dir, "acquisition_mix"
        ),
    )
    return segment_value


def learned_segment_personas(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Export the staged `user_segments` as `measured_personas.json`, a persona panel for evaluating drafts.

    Returns the counts used to compute each persona's weights and lifts.
    """
    buyers = read_staged(spark, input_dir, "user_segments")
    lift = report_creative_lift(*read_inputs(spark, input_dir), buyers, output_dir)
    weights = {
        name: f"CAST(bround(coalesce({name}, 0), 6) AS decimal(38, 6))"
        for name in _PERSONA_WEIGHTS
    }
    personas = segments.build_measured_personas(buyers, lift).withColumns(
        columns(**weights)
    )
    write_personas(personas, output_dir, "measured_personas")
    return segments.compute_persona_metrics(buyers, lift)


def _read_buyers_with_quarter(spark: SparkSession, input_dir: str) -> DataFrame:
    quarters = read_staged(spark, input_dir, "buyer_quarters")
    return read_staged(spark, input_dir, "user_segments").join(
        quarters, "user_id", "left"
    )


def audit_segments(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Return quarterly drift against the staged `user_segments` without refitting, and report silhouette scores."""
    flagged_buyers = clustering.flag_misfit_buyers(
        materialize(_read_buyers_with_quarter(spark, input_dir))
    )
    write_report(
        segmentation.segment_silhouette(flagged_buyers),
        output_dir,
        "segment_silhouette",
    )
    return drift.drift_by_quarter(flagged_buyers)


def forecast_segment_drift(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    since: str = RECENT_QUARTER,
    k: int = 7,
    seed: int = 0,
) -> DataFrame:
    """Return quarterly drift against `k` clusters fitted on all buyers, and write distances to `buyer_fit`.

    Also reports emerging segments among outliers acquired from `since` onwards, growth trends of the
    staged segments, and themes that are underfunded relative to their return.
    """
    ads = read_staged(spark, input_dir, "ads_with_copy")
    buyers = materialize(_read_buyers_with_quarter(spark, input_dir))

    def compute_buyer_fit() -> DataFrame:
        flagged_buyers = drift.flag_misfits(
            clustering.cluster_buyers(buyers, output_dir, k, seed)
        )
        clustering.find_emerging_segments(flagged_buyers, output_dir, since, seed)
        buyer_fit = flagged_buyers.select(
            "user_id",
            "first_quarter",
            *aliased_columns(cluster="segment"),
            "distance",
            "misfit",
        )
        return stage_table(buyer_fit, output_dir, "buyer_fit")

    buyer_fit, *_ = run_concurrently(
        spark,
        compute_buyer_fit,
        lambda: write_report(
            segments.compute_acquisition_mix(buyers, "first_quarter"),
            output_dir,
            "segment_shares",
        ),
        lambda: write_report(
            segments.compute_growth_trend(buyers), output_dir, "segment_growth"
        ),
        lambda: write_report(theme_whitespace(ads), output_dir, "theme_whitespace"),
    )
    return drift.drift_by_quarter(buyer_fit)
