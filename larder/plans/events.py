"""Pipeline event log queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def refresh_log(events: DataFrame, n: int = 10) -> DataFrame:
    """Latest ``n`` events that carry planning information, newest first.

    The detail fields are read by JSON path; the top ``n`` is a sorted limit,
    which Spark runs as a per-task top-k and one small merge.
    """
    details = F.col("details")
    plan = F.get_json_object(details, "$.planning_information")
    rows = events.select(
        "timestamp", "id",
        F.get_json_object(details, "$.flow_definition.output_dataset").alias("output_dataset"),
        F.get_json_object(details, "$.flow_progress.status").alias("status"),
        plan.alias("planning_information"),
    ).filter(F.col("planning_information").isNotNull())
    top = rows.orderBy(F.desc("timestamp"), F.asc("id")).limit(n)
    w = Window.orderBy(F.desc("timestamp"), F.asc("id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "timestamp",
                      "output_dataset", "status", "planning_information")
