"""SparkSession factory for callers that do not supply their own session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings do not affect results. DataFrame debugging is disabled because capturing the
# Python call site of every expression accounts for much of the time spent building a plan.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the SparkSession. If `master` is omitted, the spark-submit setting applies."""
    builder = SparkSession.builder.appName("filmstrata").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
