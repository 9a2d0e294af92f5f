"""Queries on the copy ranker: train/test split, labels, features, backtesting and training."""

from pyspark.sql import DataFrame, SparkSession

from adprism.functions.sql import array, literal, aliased_columns
from adprism.jobs import holdout
from adprism.jobs import ranking as jobs
from adprism.models.copy_features import MetadataEncoder, TextEncoder, build_copy_corpus
from adprism.models.ranker import RankerSpec, holdout_scores
from adprism.models.tfidf import CHARACTER_NGRAMS, Vocabulary
from adprism.operators.copies import CATEGORIES, TARGETS, with_percentile_labels
from adprism.plans.dataset import Dataset
from adprism.workspace import materialize, new_run_folder


def copy_temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each copy to the train or test split by its first-seen date."""
    return Dataset(spark, data_dir).split_copies().copies


def copy_percentile_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training copies' CTR and ROAS with the percentile labels used to train the rankers."""
    train = Dataset(spark, data_dir).split_copies(*TARGETS).train
    return with_percentile_labels(train, *TARGETS).select(
        "copy_id", "ctr", "ctr_label", "roas", "roas_label"
    )


def copy_metadata_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the metadata features of each dated copy, with category levels fitted on the training set."""
    split = Dataset(spark, data_dir).split_copies("copy_key", "n_ads", *CATEGORIES)
    encoder = MetadataEncoder.fit(split.train)
    encoded = encoder.transform(split.dated)
    exploded = encoded.selectExpr(
        "copy_id", "split", "posexplode_outer(metadata) AS (place, value)"
    )
    return exploded.select(
        "copy_id",
        *aliased_columns(feature=f"{literal(list(encoder.features))}[place]"),
        "split",
        "value",
    )


def copy_char_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute character n-gram TF-IDF weights for each dated copy, with a vocabulary fitted on the training set."""
    split = Dataset(spark, data_dir).split_copies("copy_key")
    vocabulary = Vocabulary.fit(
        build_copy_corpus(split.train, split.n_train), CHARACTER_NGRAMS
    )
    return vocabulary.weights(build_copy_corpus(split.dated, split.n_dated))


def copy_text_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute up to 60 dense text features for each dated copy, from an SVD of the training set's n-grams."""
    split = Dataset(spark, data_dir).split_copies("copy_key")
    encoder = TextEncoder.fit(build_copy_corpus(split.train, split.n_train))
    encoder.save(spark, new_run_folder(spark))
    encoded = encoder.transform(build_copy_corpus(split.dated, split.n_dated))
    projected = materialize(encoded.select("copy_id", "split", "components"))

    component_norms = array(
        f"sqrt(sum(pow(components[{component}], 2)))"
        for component in range(encoder.n_components)
    )
    singular_values = (
        projected.filter("split = 'train'")
        .agg(*aliased_columns(n="count(*)", lengths=component_norms))
        .first()
        .lengths
    )
    singular_value = aliased_columns(
        singular_value=f"CAST({literal(singular_values)} AS array<double>)[component]"
    )
    exploded = projected.selectExpr(
        "copy_id", "split", "posexplode(components) AS (component, value)"
    )
    return exploded.select("copy_id", "component", "split", "value", *singular_value)


def holdout_copy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the holdout copies with a CTR ranker trained only on earlier copies."""
    split = Dataset(spark, data_dir).split_copies(
        "copy_key", "n_ads", "ctr", *CATEGORIES
    )
    return holdout_scores(split, {"score": RankerSpec()}).select(
        "copy_id", "offering_type", "ctr", "score"
    )


def backtest_copy_ranker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest CTR and ROAS ranking on the holdout set, with and without text features, against a random baseline."""
    run_dir = Dataset(spark, data_dir).stage_for_ranking()
    return jobs.backtest_copy_ranker(spark, run_dir, run_dir)


def train_copy_ranker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the production ranker on all copies and return each copy's label and score."""
    run_dir = Dataset(spark, data_dir).stage_for_ranking()
    return jobs.train_copy_ranker(spark, run_dir, f"{run_dir}/ranker")


def explain_copy_ranker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature group's permutation importance as the drop in holdout rank correlation."""
    run_dir = Dataset(spark, data_dir).stage_for_ranking()
    return holdout.explain_copy_ranker(spark, run_dir, run_dir)
