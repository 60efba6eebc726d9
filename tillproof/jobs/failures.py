"""Persist job failures to the output folder for external monitoring."""

import traceback
import uuid

from pyspark.sql import SparkSession

from tillproof.sources.filesystem import Folder


def format_error(error: BaseException) -> str:
    """Format an exception as its type name and message."""
    return f"{type(error).__name__}: {error}"


def record_failure(
    spark: SparkSession, output: str, job_name: str, error: BaseException
) -> None:
    """Write the error and its traceback to a new file under ``<output>/failures``."""
    Folder(spark, f"{output}/failures").create_json(
        f"{job_name}-{uuid.uuid4().hex[:12]}.json",
        {
            "job": job_name,
            "application": spark.sparkContext.applicationId,
            "error": format_error(error),
            "traceback": "".join(traceback.format_exception(error)),
        },
    )
