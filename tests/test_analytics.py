import math

from pyspark.sql import functions as F

from wicketry import jobs
from wicketry.plans.context import MatchData


def _data(spark, data_root):
    return MatchData(spark, f"{data_root}/sf0.01", materialize=True)


def test_name_resolution_agrees_with_registry(spark, data_root):
    from wicketry.plans.stats import rosters
    from wicketry.operators.flatten import flatten_object
    from wicketry.functions.json import text_leaf

    d = _data(spark, data_root)
    resolved = jobs.player_name_resolution(spark, f"{data_root}/sf0.01")
    ids = flatten_object(d.raw.select("info"), "info", "$.registry.people", "player_name", "_id", keep=[]).select(
        "player_name", text_leaf("_id", "$").alias("person_id")).distinct()
    listed = rosters(d.raw, ["stg_file_name"]).select("player_name").distinct()
    j = resolved.join(ids.join(listed, "player_name"), "player_name")
    # Names sharing a key should mostly be one person (held-out registry ids).
    per_key = j.groupBy("person_key").agg(F.count_distinct("person_id").alias("ids"))
    precision = per_key.where("ids = 1").count() / per_key.count()
    per_person = j.groupBy("person_id").agg(F.count_distinct("person_key").alias("keys"))
    recall = per_person.where("keys = 1").count() / per_person.count()
    print("name resolution precision", precision, "recall", recall)
    assert precision >= 0.9 and recall >= 0.9
