"""Media upload and archive-transfer manifest jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptorium.operators import fixity as X
from scriptorium.operators import media as M
from scriptorium.plans.fixity import REQUEST_COLUMNS, REQUEST_REQUIRED
from scriptorium.plans.pages import descriptive_metadata
from scriptorium.sources import stored as S
from scriptorium.sources.sinks import write_report
from scriptorium.sources.tables import load_table


def _requests(spark, tables_dir) -> tuple[DataFrame, DataFrame]:
    files = load_table(spark, tables_dir, "stored_files")
    return S.read_catalog_table(files, "requests/", REQUEST_REQUIRED, REQUEST_COLUMNS), files


def route_media(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route of each requested PID: missing metadata, archive transfer or upload."""
    requests, _ = _requests(spark, tables_dir)
    return M.route(requests, descriptive_metadata(spark, tables_dir))


def media_upload_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolved file, route, file name and description of each upload request."""
    requests, files = _requests(spark, tables_dir)
    resolved = X.resolve_media_paths(requests, files)
    return M.upload_manifest(resolved, requests, descriptive_metadata(spark, tables_dir))


def media_filenames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upload file names (book or photograph) of the ready uploads."""
    return (media_upload_manifest(spark, tables_dir).filter(F.col("filename").isNotNull())
            .select("file", "line", "pid", "kind", "filename"))


def media_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wiki descriptions (Book or Photograph template) of the ready uploads."""
    return (media_upload_manifest(spark, tables_dir).filter(F.col("description").isNotNull())
            .select("file", "line", "pid", "kind", "description"))


def archive_transfer_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Books held by the external archive with transfer names and descriptions."""
    return M.archive_transfers(descriptive_metadata(spark, tables_dir))


def rewrite_archive_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive descriptions rewritten with PID, natural-order author and category."""
    return archive_transfer_manifest(spark, tables_dir).select("pid", "description", "rewritten")


def write_upload_manifest(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    write_report(media_upload_manifest(spark, tables_dir), out_dir, "json", order_by=["file", "line"])
