"""The landed bodies that a sync picks."""

from __future__ import annotations

from pyspark.sql import functions as F

from folio.operators.normalize import sent_bodies

LIB = "user_or_group_prefix"


def test_each_wanted_body_comes_once(spark):
    sent = [(1, ("a", "x")), (1, ("a", "x")), (1, ("b", "y")), (2, ("a", "z")), (2, (None, "w"))]
    records = spark.createDataFrame(sent, "pull_id long, data struct<key: string, title: string>")
    wanted = spark.createDataFrame([("l", 1, "a"), ("l", 1, "b"), ("m", 2, "c")], f"{LIB} string, pull_id long, key string")
    bodies = sent_bodies(records, wanted, [F.col("data")])
    assert sorted(bodies.select(LIB, "pull_id", "key", "data.title").collect()) == [("l", 1, "a", "x"), ("l", 1, "b", "y")]
    assert "ShuffledHashJoin" in bodies._jdf.queryExecution().executedPlan().toString()


def test_bodies_are_not_sorted_to_find_many_repeated_ones(spark):
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")  # as if the repeated keys were too many to broadcast
    try:
        records = spark.createDataFrame([(1, ("a", "x")), (1, ("a", "x")), (1, ("b", "y"))], "pull_id long, data struct<key: string, title: string>")
        wanted = spark.createDataFrame([("l", 1, "a"), ("l", 1, "b")], f"{LIB} string, pull_id long, key string")
        bodies = sent_bodies(records, wanted, [F.col("data")])
        assert sorted(bodies.select("key", "data.title").collect()) == [("a", "x"), ("b", "y")]
        assert "SortMergeJoin" not in bodies._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(setting, before)


def test_bodies_are_shuffled_once(spark):
    records = spark.createDataFrame([(1, ("a", "x", "v")), (1, ("a", "x", "v")), (1, ("b", "y", "w"))], "pull_id long, data struct<key: string, title: string, note: string>")
    wanted = spark.createDataFrame([("l", 1, "a"), ("l", 1, "b")], f"{LIB} string, pull_id long, key string")
    rows = sent_bodies(records, wanted, [F.upper("data.title").alias("title"), F.col("data.note").alias("note")]).select("key", "title")
    assert sorted(rows.collect()) == [("a", "X"), ("b", "Y")]
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "ReusedExchange" in plan.split("Initial Plan")[0]
