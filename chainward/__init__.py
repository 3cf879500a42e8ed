"""chainward: restore-chain planning and guarded retention purges on Spark.

From the backup history of a whole fleet of database servers, work out which
full, differential and log backups restore each database and render the
restore statements as data; and purge old rows from large time-series tables
in bounded, key-ordered batches with a guard on recent data.
"""

__version__ = "0.1.0"
