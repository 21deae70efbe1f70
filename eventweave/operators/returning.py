"""How likely users are to come back within a week, learned from the week before.

At a time ``at``, a user is described by how many events they had within the last one and
two weeks, how many a week since the log begins (but for eight weeks at most), and how long
ago the latest was.  The model learns which of the
users known a week earlier came back in the week that ended at ``at``, so it never sees
what it predicts.  Learning runs on Spark over all users, one row for each.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WEEK = dt.timedelta(days=7)
LONGEST = 8 * WEEK
FEATURES = ["last_week", "last_two_weeks", "a_week", "idle"]


def activity(events: DataFrame, at: dt.datetime) -> DataFrame:
    """Per user seen before ``at``, the features at that time and whether they ``returned`` in the next week.

    ``events`` has ``user_id`` and ``event_ts``, both never NULL.
    """
    begin = max(events.agg(F.min("event_ts")).first()[0] or at - LONGEST, at - LONGEST)
    weeks = max((at - begin) / WEEK, 1)
    days = F.timestamp_diff("SECOND", F.col("event_ts"), F.lit(at).cast("timestamp_ntz")) / 86400
    past = F.col("event_ts") < F.lit(at).cast("timestamp_ntz")
    recent = past & (F.col("event_ts") >= F.lit(begin).cast("timestamp_ntz"))
    return (
        events.filter(F.col("event_ts") < F.lit(at + WEEK).cast("timestamp_ntz"))
        .groupBy("user_id")
        .agg(
            F.log1p(F.count_if(past & (days <= 7))).alias("last_week"),
            F.log1p(F.count_if(past & (days <= 14))).alias("last_two_weeks"),
            F.ln((F.count_if(recent) + 0.5) / weeks).alias("a_week"),
            F.log1p(F.min(F.when(past, days))).alias("idle"),
            F.coalesce(F.bool_or(~past), F.lit(False)).alias("returned"),
        )
        .filter(F.col("idle").isNotNull())
    )


def learn_return_model(events: DataFrame, at: dt.datetime, uri: str) -> PipelineModel:
    """Learn from the events before ``at``, and store the model in the new folder ``uri``."""
    known = events.filter(F.col("event_ts") < F.lit(at).cast("timestamp_ntz"))
    examples = activity(known, at - WEEK).select(*FEATURES, F.col("returned").cast("double").alias("label"))
    # One example of each outcome keeps the model defined on very small tables.
    both = [(0.0, 0.0, 0.0, 0.0, 1.0), (0.0, 0.0, 0.0, 3.0, 0.0)]
    examples = examples.unionByName(events.sparkSession.createDataFrame(both, examples.schema))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    regression = LogisticRegression(regParam=1e-4)
    model = PipelineModel([assembler, regression.fit(assembler.transform(examples))])
    model.save(uri)
    return model


def predict_returns(events: DataFrame, at: dt.datetime, model: PipelineModel) -> DataFrame:
    """``user_id, return_probability, returned`` for each user with an event before ``at``."""
    chance = vector_to_array("probability")[1].alias("return_probability")
    return model.transform(activity(events, at)).select("user_id", chance, "returned")
