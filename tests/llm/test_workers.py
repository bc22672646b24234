"""Tests that Python workers receive complete rows in size-limited Arrow batches."""

import pyarrow as pa

from docketry.llm.workers import map_batches, prepare_workers

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_limits_batch_size_for_long_texts(spark):
    def count_batch_chars(batches):
        for batch in batches:
            yield pa.record_batch({"chars": [sum(map(len, batch["text"].to_pylist()))]})

    texts_df = spark.range(200, numPartitions=1).selectExpr(
        "lpad(string(id), 100000, 'x') AS text"
    )
    batch_sizes = [
        row.chars
        for row in map_batches(texts_df, count_batch_chars, "chars long").collect()
    ]
    assert sum(batch_sizes) == 20_000_000 and max(batch_sizes) < 2_000_000


def test_preserves_session_batch_size_override(spark, configure):
    prepare_workers(spark)
    configure(BATCH_BYTES_CONFIG_KEY, "5000000")
    prepare_workers(spark)
    assert spark.conf.get(BATCH_BYTES_CONFIG_KEY) == "5000000"
