"""Validation and duplicate detection for uploaded files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.model.inputs import Inputs
from tallydock.model.uploads import content_digest, inspect_uploads, split_files
from tallydock.operators.joins import skew_aware_join
from tallydock.sources.files import materialize


def validate_uploads(uploads: DataFrame) -> DataFrame:
    """Return each file's status, well-formed and malformed line counts and, for duplicates, the first upload's id.

    Each file is read once, and its digest is shuffled instead of its content.
    """
    file_cols = ("upload_id", "feed", "digest", "status", "header_feed")
    inspected = inspect_uploads(uploads).withColumn("digest", content_digest())
    file_stats = materialize(
        split_files(inspected)
        .groupBy(*file_cols)
        .agg(
            F.expr("count_if(well_formed) AS good_lines"),
            F.expr("count_if(NOT well_formed) AS broken_lines"),
        )
    )
    duplicates = (
        file_stats.groupBy("feed", "digest")
        .agg(F.expr("min(upload_id) AS first_upload"), F.expr("count(*) AS copies"))
        .where("copies > 1")
    )
    return (
        skew_aware_join(file_stats, duplicates, ["feed", "digest"], "left")
        .withColumn("repeat_of", F.nullif("first_upload", "upload_id"))
        .select(
            "upload_id",
            "status",
            "header_feed",
            "good_lines",
            "broken_lines",
            "repeat_of",
        )
    )


def upload_audit(spark: SparkSession, source: str) -> DataFrame:
    """Report whether each upload is usable, empty or invalid for its feed, plus malformed lines and duplicates."""
    return validate_uploads(Inputs(spark, source).staged("csv_uploads"))
