"""Session settings."""

import pyarrow as pa
from pyspark.sql import functions as F

from clickwise.session import PYTHON_BATCH_BYTES, prepare


def test_python_gets_long_texts_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.record_batch([[batch.num_rows], [batch.nbytes]], names=["n", "size"])

    texts = prepare(spark).range(0, 3000, 1, 1).select(F.repeat(F.lit("x"), 10_000).alias("text"))
    found = texts.mapInArrow(sizes, "n long, size long").collect()
    assert sum(r.n for r in found) == 3000
    assert max(r.size for r in found) < 2 * PYTHON_BATCH_BYTES
