"""Stored intermediate tables."""

import pyarrow as pa
from pyspark.sql import functions as F

from caseledger.llm.tables import BATCH_BYTES, store


def test_python_steps_of_a_stored_table_get_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.record_batch([pa.array([batch.num_rows]), pa.array([batch.nbytes])], names=["n", "size"])

    before = spark.conf.get(BATCH_BYTES[0], None)
    texts = spark.range(0, 3000, 1, 1).select("id", F.repeat(F.lit("long text "), 1000).alias("text"))
    found = store(texts.mapInArrow(sizes, "n long, size long"), "sizes").collect()
    assert sum(r["n"] for r in found) == 3000
    assert max(r["size"] for r in found) < 5_000_000
    assert spark.conf.get(BATCH_BYTES[0], None) == before
