"""Deterministic fixed-size sampling."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adprism.functions.sampling import seeded_uniform
from adprism.functions.sql import literal


def sample_rows(
    df: DataFrame, key: str, size: int, population: int, seed: int
) -> DataFrame:
    """Sample uniformly without replacement by taking the rows whose unique key has the lowest seeded random values.

    The result is independent of partitioning. Rows above a threshold are filtered out first, so the final sort sees
    little more than `size` rows. The margin of ten standard deviations fails with a probability below 1e-21.
    """
    random_value = seeded_uniform(seed, key)
    threshold = (size + 10 * math.sqrt(size) + 100) / max(population, 1)
    return (
        df.filter(f"{random_value} <= {literal(threshold)}")
        .orderBy(F.expr(random_value), key)
        .limit(size)
    )
