import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from adprism.operators.ordering import (
    quantiles,
    with_row_numbers,
    running_totals,
    value_ranks,
)
from tests.support import collect_by_key, table, to_pandas

pytestmark = pytest.mark.usefixtures("as_if_large")

SCHEMA = "id int, team string, value double"


@pytest.fixture(scope="module")
def rows():
    """Return rows skewed by team (one hot key, many null keys, a few rare keys), with many tied and some null values."""
    rng = random.Random(3)
    teams = ["hot"] * 12 + [None] * 7 + list("az")
    return [
        (n, rng.choice(teams), rng.choice([0.0, 0.0, None, rng.randint(-9, 9) / 4]))
        for n in range(400)
    ]


@pytest.fixture
def expected(rows):
    return pd.DataFrame(rows, columns=["id", "team", "value"]).set_index(
        "id", drop=False
    )


def test_running_totals_continue_across_partitions(spark, rows, expected):
    totals_df = running_totals(
        table(spark, SCHEMA, rows), ["team"], [F.desc("id")], {"ids": "id"}
    )
    ids_by_team = expected[::-1].groupby("team", dropna=False)["id"]
    assert collect_by_key(totals_df, "id", "ids") == ids_by_team.cumsum().to_dict()
    assert (
        collect_by_key(totals_df, "id", "ids_overall")
        == ids_by_team.transform("sum").to_dict()
    )


def test_global_row_numbering_uses_multiple_partitions(spark, rows):
    numbered_df = with_row_numbers(table(spark, SCHEMA, rows), [], ["id"], "place")
    actual = to_pandas(numbered_df.withColumn("task", F.spark_partition_id()))
    assert (actual.place == actual.id + 1).all()
    assert actual.task.nunique() > 1


def test_tied_values_share_their_mean_rank(spark, rows, expected):
    ranks = collect_by_key(
        value_ranks(table(spark, SCHEMA, rows), [], "value"), "value", "mean_rank"
    )
    values = expected.value.dropna()
    assert ranks == dict(zip(values, values.rank(), strict=True))


def test_quantiles_interpolate_linearly(spark, rows, expected):
    probabilities = {"least": 0.0, "low": 0.1, "high": 0.9, "most": 1.0}
    actual = collect_by_key(
        quantiles(table(spark, SCHEMA, rows), ["team"], "value", **probabilities),
        "team",
        *probabilities
    )
    assert len(actual) == 4
    for team, values in expected.fillna({"team": ""}).groupby("team").value:
        assert actual[team or None] == pytest.approx(
            values.quantile(list(probabilities.values())).tolist()
        )
