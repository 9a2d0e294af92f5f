"""Queries on ad copy: coverage, reuse, cues and topics."""

from pyspark.sql import DataFrame, SparkSession

from adprism.functions.sql import aliased_columns
from adprism.jobs.audience import report_topics
from adprism.models.tfidf import WORDS, Vocabulary
from adprism.models.topics import TopicModel, distinct_bodies
from adprism.operators import copy_reports, copy_text
from adprism.operators.harvest import deduplicate_log
from adprism.plans.dataset import Dataset
from adprism.sources.logs import CREATIVES
from adprism.workspace import new_run_folder


def copy_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ads that are mapped to a creative and have copy, overall and among reliable ads."""
    return copy_reports.copy_coverage(Dataset(spark, data_dir).ads_with_copy)


def monthly_copy_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of ads with copy by launch month."""
    return copy_reports.monthly_copy_coverage(Dataset(spark, data_dir).ads_with_copy)


def copy_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize copy reuse across ads and copy length."""
    return copy_reports.copy_reuse(Dataset(spark, data_dir).ads_with_copy)


def approx_copy_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct copy count and median length, per launch month and overall."""
    return copy_reports.approx_copy_reuse(Dataset(spark, data_dir).ads_with_copy)


def within_copy_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure CTR variation between ads with the same copy."""
    return copy_reports.within_copy_variation(Dataset(spark, data_dir).ads_with_copy)


def language_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between the language label in ad names and the writing script of their copy."""
    return copy_reports.language_label_agreement(Dataset(spark, data_dir).ads_with_copy)


def _read_creative_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_log(Dataset(spark, data_dir).raw("creatives"), CREATIVES).select(
        *aliased_columns(creative_id="id"), "body"
    )


def copy_structure_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract twelve structural features from each harvested creative's text."""
    return copy_text.with_structure_features(
        _read_creative_texts(spark, data_dir), "body"
    ).drop("body")


def copy_cue_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the persuasion cues in each harvested creative's text."""
    return copy_text.with_cue_flags(_read_creative_texts(spark, data_dir), "body").drop(
        "body"
    )


def copy_word_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute word TF-IDF weights for each distinct copy body, which the topic model factorizes."""
    corpus = distinct_bodies(Dataset(spark, data_dir).ads_with_copy)
    return Vocabulary.fit(corpus, WORDS).weights(corpus)


def copy_topic_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each distinct copy body's weights over the eight learned topics."""
    corpus = distinct_bodies(Dataset(spark, data_dir).ads_with_copy)
    model = TopicModel.fit(corpus)
    report_topics(spark, model, new_run_folder(spark))
    bodies = model.transform(corpus)
    topic_loadings = bodies.selectExpr(
        "body_id", "topics", "posexplode_outer(loadings) AS (topic, loading)"
    )
    return topic_loadings.select(
        "body_id", "topic", "loading", *aliased_columns(weight="topics[topic]")
    )


def topic_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight highest-weighted terms of each learned topic."""
    model = TopicModel.fit(distinct_bodies(Dataset(spark, data_dir).ads_with_copy))
    return report_topics(spark, model, new_run_folder(spark))
