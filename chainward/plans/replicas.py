"""Restore plans for databases whose replicas take turns at backups.

No single server's history then holds the whole chain.  Replicas are found by
their LSNs: a backup taken on one server depends on a full of another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainward.operators.catalog import SET_COLUMNS
from chainward.operators.loggraph import DB
from chainward.plans.restore import restore_chain
from chainward.session import materialize
from chainward.sources import distinct_copies

GROUP = ["group_server", "database_name"]


def replica_groups(sets: DataFrame) -> DataFrame:
    """``group_server`` of every database with replicas: the lowest server name among all that are linked, directly or not.

    Databases of one name are linked when a backup of one depends on a full of
    the other.  Every round, a database takes the lowest name that its
    neighbours know, then the name known to the server it now points to, so
    that long lines of replicas need few rounds.
    """
    taken = F.when(F.col("type") == "D", F.col("checkpoint_lsn"))
    marks = F.array(F.struct(F.col("database_backup_lsn").alias("lsn"), F.lit(False).alias("full")), F.struct(taken.alias("lsn"), F.lit(True).alias("full")))
    seen = sets.filter("database_name IS NOT NULL AND server_name IS NOT NULL").select(*DB, F.explode(marks).alias("_m")).select(*DB, "_m.*")
    points = seen.filter("lsn IS NOT NULL").groupBy(*DB, "lsn").agg(F.max("full").alias("full"), F.min("full").alias("only_full"))
    # All databases at one LSN are linked if one of them has a full there and one depends on it.
    shared = points.groupBy("database_name", "lsn").agg(
        F.min("server_name").alias("hub"), F.max("server_name").alias("_last"), F.max("full").alias("_full"), F.min("only_full").alias("_unused")
    )
    hubs = shared.filter("hub < _last AND _full AND NOT _unused").select("database_name", "lsn", "hub")
    links = points.join(hubs, ["database_name", "lsn"]).select("database_name", "server_name", "hub").distinct()
    both = materialize(links.unionByName(links.select("database_name", F.col("hub").alias("server_name"), F.col("server_name").alias("hub"))).distinct())
    known = materialize(both.groupBy(*DB).agg(F.least("server_name", F.min("hub")).alias("group_server")))
    while True:
        near = known.withColumnsRenamed({"server_name": "hub", "group_server": "_near"})
        lowest = both.join(near, ["database_name", "hub"]).groupBy(*DB).agg(F.min("_near").alias("_near"))
        moved = known.join(lowest, DB).withColumn("_to", F.least("group_server", "_near"))
        beyond = known.select("database_name", F.col("server_name").alias("_to"), F.col("group_server").alias("_beyond"))
        after = moved.join(beyond, ["database_name", "_to"]).withColumn("_to", F.least("_to", "_beyond"))
        step = materialize(after.select(*DB, F.col("_to").alias("group_server"), (F.col("_to") < F.col("group_server")).alias("_changed")))
        known = step.drop("_changed")
        if step.filter("_changed").isEmpty():
            return known


def replica_group_restore(sets: DataFrame, media: DataFrame) -> DataFrame:
    """The restore plan of every group of replicas, from the backups of all its servers.

    Columns as in a plan of one database, with ``group_server`` naming the
    group and ``server_name`` the server that took each backup.
    """
    own = materialize(distinct_copies(sets, "backup_sets", SET_COLUMNS))
    grouped = own.join(replica_groups(own), DB, "left").withColumn("_own", F.col("server_name"))
    grouped = materialize(grouped.withColumn("server_name", F.coalesce("group_server", "server_name")).drop("group_server"))
    plan = restore_chain(grouped.drop("_own"), media).withColumnRenamed("server_name", "group_server")
    servers = grouped.select("backup_set_id", F.col("_own").alias("server_name")).distinct()
    return plan.join(servers, "backup_set_id").select(
        *GROUP, "file_no", "restore_order", "restore_type", "device_type", "physical_file_name", "backup_set_id", "server_name"
    )
