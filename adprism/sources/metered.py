"""Metrics collected while a table is written, so that reporting on it needs no second scan."""

import json

from pyspark.sql import DataFrame, Observation

from adprism.functions.aggregates import MetricRows, collect_report_rows
from adprism.functions.sql import literal, aliased_columns


class ObservedFrame:
    """A DataFrame with observed metrics, available after `frame` is written once. Task retries are not double-counted.

    Spark observations do not support distinct counts.
    """

    def __init__(self, rows: DataFrame, figures: MetricRows) -> None:
        self._observation = Observation()
        self._type = rows.selectExpr(collect_report_rows(figures)).dtypes[0][1]
        json_columns = aliased_columns(
            text=f"to_json({collect_report_rows(figures)}, map('ignoreNullFields', 'false'))"
        )
        self.frame = rows.observe(self._observation, *json_columns)

    def figures(self) -> list[dict[str, object]]:
        """Return the observed metrics, with dates as ISO strings."""
        return json.loads(self._observation.get["text"])

    def report(self) -> DataFrame:
        rows_expr = f"from_json({literal(self._observation.get['text'])}, {literal(self._type)})"
        return self.frame.sparkSession.range(1, numPartitions=1).selectExpr(
            f"inline({rows_expr})"
        )
