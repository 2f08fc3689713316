"""Arrow batches of bounded size, to and from Python workers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import SparkSession

BATCH_ROWS = 5000
BATCH_BYTES = 4 << 20
#: What a Python worker gets at once: rows of text, and bytes.
TEXT_LIMITS = {"spark.sql.execution.arrow.maxRecordsPerBatch": 1000, "spark.sql.execution.arrow.maxBytesPerBatch": 16 << 20}


def limit_text_batches(spark: SparkSession) -> None:
    """Have the session send at most 1,000 rows and about 16 MB at once to Python
    workers; a single longer text goes alone. Spark's default of 10,000 whole texts is held
    several times over, by the executor and by each of its workers. Lower settings are
    kept. The settings stay, since Spark reads them only when a query runs."""
    # The byte setting may have a unit, such as 64m; a plain number means the same in both.
    number = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    for name, limit in TEXT_LIMITS.items():
        if not 0 < number(spark.conf.get(name)) <= limit:
            spark.conf.set(name, str(limit))


def in_batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The rows in batches; a new batch begins once the last holds 5,000 rows
    or 4 MB of text and bytes."""
    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*held), schema.types)], schema=schema)

    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(x) for x in row if isinstance(x, (str, bytes)))
        if len(held) >= BATCH_ROWS or size >= BATCH_BYTES:
            yield batch()
            held, size = [], 0
    if held:
        yield batch()
