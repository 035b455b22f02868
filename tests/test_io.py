"""Raw-zone CSV and serving-table round trips on rows built here.

All titles, names, ids and texts below are made up for the tests.
"""

import os
import tempfile

AWKWARD = [
    ("line\nbreak", 'say "hi"', "", None, "back\\slash\"q", " lead", "x,y", "Ünïcødé ✓", 1.5, True, 7),
    (None, None, None, None, None, None, None, None, None, None, None),
]
SCHEMA = "a string, b string, c string, d string, e string, f string, g string, h string, x double, flag boolean, n int"


def test_file_topic_publish_and_read_back(spark):
    from pyspark.sql import functions as F

    from marquee.sources.messages import Topic, publish, read_batch

    topic = Topic("t", path=os.path.join(tempfile.mkdtemp(prefix="marquee-topic-"), "t"))
    msgs = spark.createDataFrame([("a", '{"id":1}'), ("", "{}"), ("a", '{"id":2}')], "k string, v string").select(
        F.col("k").cast("binary").alias("key"), F.col("v").cast("binary").alias("value")
    )
    publish(msgs, topic, partitions=4)
    publish(msgs.limit(1), topic, partitions=4)
    back = read_batch(spark, topic)
    assert back.count() == 4
    rows = back.select(F.col("key").cast("string").alias("k"), "partition", "topic").collect()
    by_key = {}
    for r in rows:
        by_key.setdefault(r.k, set()).add(r.partition)
    assert all(len(parts) == 1 for parts in by_key.values())
    assert {r.topic for r in rows} == {"t"}
