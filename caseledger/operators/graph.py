"""Connected teams of residents linked by shared surgical cases."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseledger.operators.activity import case_rows
from caseledger.session import shared_dir


def case_membership(current: DataFrame) -> DataFrame:
    """Distinct (program, case, resident) memberships; a case is a record number and date."""
    return (
        case_rows(current)
        .where(F.col("resident").isNotNull())
        .select("program_id", F.concat_ws("|", "record_no", F.col("event_date").cast("string")).alias("case_id"), "resident")
        .distinct()
    )


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node of the undirected links (a, b); component is the least node reachable.

    Large-star and small-star steps alternate: the first ties every node's
    larger neighbours to its least one, the second its smaller neighbours.
    The links become stars after about log(n) rounds, however long a chain is.
    A round deals the links out twice, by node, and is checkpointed.  Nodes can
    be of any type with an order; links with a null end are left out.
    """
    shared_dir(links.sparkSession)
    links = links.select("a", "b").where("a <> b").checkpoint()
    least = F.min("b").over(Window.partitionBy("a"))
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.withColumn("least", F.least(least, "a")).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        # Every link now goes from a larger to a smaller node; dealt by node, repeated ones meet too.
        small = large.repartition("a").distinct().withColumn("least", least)
        links = small.select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b")).checkpoint()
        after = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            break
        before = after
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def case_sharing_components(current: DataFrame) -> DataFrame:
    """Each resident's connected team: the least resident text reachable through shared cases.

    Every member of a case is linked to its least member, so a case costs one
    link per member, never one per pair.
    """
    shared_dir(current.sparkSession)
    members = case_membership(current).select("case_id", F.struct("program_id", "resident").alias("a")).checkpoint()
    least = members.groupBy("a.program_id", "case_id").agg(F.min("a").alias("b"))
    links = members.withColumn("program_id", F.col("a.program_id")).join(least, ["program_id", "case_id"])
    teams = connected_components(links).withColumnRenamed("node", "a")
    labels = members.select("a").distinct().join(teams, "a", "left").select("a.*", F.coalesce("component", "a")["resident"].alias("component"))
    sizes = labels.groupBy("program_id", "component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, ["program_id", "component"]).select("program_id", "resident", "component", "component_size")
