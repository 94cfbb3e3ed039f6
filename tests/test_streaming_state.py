"""The streaming features keep their state on disk, and leave the session's settings as they were."""

from __future__ import annotations

import datetime as dt

from leadcast.sources.tables import SCHEMAS
from leadcast.streaming import jobs

DAY = dt.date(2024, 6, 30)


def test_state_of_the_leads_is_kept_on_disk(spark, scratch):
    folder = f"{scratch}/streaming_state"
    events = [("L1", DAY, "CALL_ANSWERED", "PHONE", dt.datetime(2024, 6, 30, 9))]
    spark.createDataFrame(events, SCHEMAS["raw_events"]).write.parquet(f"{folder}/events")
    leads = spark.createDataFrame([("L1", "OPEN", DAY - dt.timedelta(days=1), 1, "B1", "AUTO", "a")], SCHEMAS["dim_leads"])
    before = {name: spark.conf.get(name, None) for name in jobs.STATE_ON_DISK}
    stream = spark.readStream.schema(SCHEMAS["raw_events"]).parquet(f"{folder}/events")
    query = jobs.start_feat_behavioral(stream, leads, DAY, f"{folder}/table", f"{folder}/checkpoint", buckets=2)
    query.awaitTermination()
    metrics = [o["customMetrics"] for p in query.recentProgress for o in p["stateOperators"]]
    assert metrics and all(any(name.startswith("rocksdb") for name in m) for m in metrics)
    assert {name: spark.conf.get(name, None) for name in jobs.STATE_ON_DISK} == before
