"""Check named queries: exact ones against their reference SQL, approximate ones against brute force."""

import math
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

from adprism.plans.catalog import QUERIES
from adprism.plans.sql import load_sql, find_sql_files
from tests.support import LARGE_DATA_SETTINGS, run_sql, session_settings

EXACT_QUERIES = [name for name in QUERIES if name in find_sql_files()]
APPROXIMATE_QUERIES = [name for name in QUERIES if name not in EXACT_QUERIES]


def parametrize_queries(history, *names):
    return pytest.mark.parametrize(
        ("history", "name"), [(history, name) for name in names]
    )


@pytest.fixture(scope="module")
def folders(sample_dir, awkward_dir, empty_dir):
    return {"realistic": sample_dir, "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def started(request, spark, folders):
    """Submit the selected tests' queries to a thread pool and yield their futures.

    On tables this small each query mostly waits, so running several concurrently saves time.
    """

    def run_query(history, name):
        session = spark.newSession()
        with session_settings(
            session, LARGE_DATA_SETTINGS if history == "awkward" else {}
        ):
            return QUERIES[name](session, folders[history]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["history"], case["name"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(started, history, name):
    return started[history, name].result()


@pytest.fixture
def exact(folders, history):
    """Return a function that runs a named reference SQL query on the same dataset."""
    return lambda query_name: run_sql(load_sql(query_name), folders[history])


def weight_matrix(weights, key):
    return (
        weights.to_pandas().pivot(index=key, columns="term", values="weight").fillna(0)
    )


@parametrize_queries("awkward", "score_drafts_with_model", "judge_copy_drafts")
def test_every_submitted_draft_gets_one_model_percentile(result, exact):
    rows = result.to_pandas()
    assert sorted(rows.draft_id) == sorted(
        exact("submitted_drafts")["draft_id"].to_pylist()
    )
    assert rows.ml_percentile.between(0, 100).all()
