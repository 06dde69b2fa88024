"""Streaming jobs keep what grows with the stream on disk."""

import tempfile

from filmtally import schemas
from filmtally.streaming import ratings

PROVIDER = "spark.sql.streaming.stateStore.providerClass"


def test_state_is_kept_in_rocksdb(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [(1, 1, 3.0, 100), (1, 1, 3.0, 100), (2, 1, 4.0, 200)]
    spark.createDataFrame(rows, schemas.RATINGS).write.parquet(f"{root}/clean")
    query = ratings.start_daily_counts_watermark(ratings.clean_rating_stream(spark, f"{root}/clean"), f"{root}/out", f"{root}/progress")
    query.awaitTermination()
    assert any(name.startswith("rocksdb") for name in query.lastProgress["stateOperators"][0]["customMetrics"])
    assert spark.conf.get(PROVIDER, None) is None
