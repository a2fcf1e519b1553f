"""Materialize intermediate tables for jobs with corpus-sized shuffles."""

from pyspark.sql import DataFrame

from fairstars.sources.scratch import Steps

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame, steps: Steps | None = None) -> DataFrame:
    """Write ``df`` to the shared scratch directory and let Spark clean up its shuffle files immediately.

    Downstream steps read the stored table, even after executor loss, so the shuffle files are no longer needed. The
    table is retained until the application ends or, if ``steps`` is given, until its ``with`` block exits.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_SETTING)
    conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return (steps or Steps())(df)
    finally:
        conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)
