import numpy as np
import pyarrow as pa
import pytest

from adprism.llm import mapped
from tests.support import session_settings, table

# Synthetic values covering every byte value, line endings, malformed UTF-8, and all lengths around the padding size.
VALUES = [
    bytes(range(256)) * 300,
    b"\n\r\n",
    b"\xff\xc3",
    *(b"\0" * length for length in range(18)),
]


@pytest.mark.parametrize("values", [VALUES, []], ids=["awkward", "none"])
@pytest.mark.parametrize("mounted", [True, False])
def test_broadcast_mapped_preserves_values_and_alignment(
    spark, monkeypatch, values, mounted
):
    monkeypatch.setattr(mapped, "_is_mounted", lambda uri: mounted)
    monkeypatch.setattr(mapped, "_BYTES_PER_FILE", 1000)
    shards_df = table(
        spark, "shard int, summary binary", list(enumerate(values))
    ).repartition(3)
    broadcast = mapped.broadcast_mapped(shards_df, sum(map(len, values)))

    def read_shards(batches):
        for _ in batches:
            for shard_id, value in broadcast.open().items():
                aligned = np.frombuffer(value, np.uint64, len(value) // 8).flags.aligned
                yield pa.record_batch(
                    {
                        "number": [shard_id],
                        "value": [bytes(value)],
                        "aligned": [aligned],
                    }
                )

    rows = (
        spark.range(1, numPartitions=1)
        .mapInArrow(read_shards, "number long, value binary, aligned boolean")
        .collect()
    )
    assert sorted(map(tuple, rows)) == [
        (shard_id, value, True) for shard_id, value in enumerate(values)
    ]


@pytest.mark.parametrize("mounted", [True, False])
def test_build_mapped_builds_once_and_preserves_arrays(spark, monkeypatch, mounted):
    monkeypatch.setattr(mapped, "_is_mounted", lambda uri: mounted)
    monkeypatch.setattr(mapped, "_BYTES_PER_LINE", 100)
    values = [*VALUES, b"\n" * 303, b"x" * 1000]
    build_count = spark.sparkContext.accumulator(0)

    def build_model():
        build_count.add(1)
        return [np.frombuffer(value, np.uint8).copy() for value in values]

    with session_settings(spark, {"spark.sql.files.maxRecordsPerFile": "7"}):
        model = mapped.build_mapped(spark, build_model)
    rdd = spark.sparkContext.parallelize(range(4), 4)
    assert (
        rdd.map(lambda _: [array.tobytes() for array in model.value]).collect()
        == [values] * 4
    )
    assert build_count.value == 1
