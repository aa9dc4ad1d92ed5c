"""Streaming file source for events."""

from pyspark.sql import DataFrame, SparkSession

from waypost.sources import filesystem, schemas

# Approximate bytes of Parquet per micro-batch when processing a backlog.
DEFAULT_BATCH_BYTES = 16 * 2**30


def read_event_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream existing and new Parquet files from ``path``, which may be a directory or a single file.

    Existing files are validated against the event schema before the stream starts.
    """
    fs, hadoop_path = filesystem.resolve_hadoop_path(spark, path)
    is_file = fs.isFile(hadoop_path)
    if is_file or filesystem.glob_names(spark, f"{path}/[!_.]*"):
        schemas.check_schema(spark.read.parquet(path).schema, schemas.EVENTS, path)
    if is_file:
        # The file source only accepts directories and globs, so convert the file path to a glob.
        parent_dir, separator, filename = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{filename}}}"
    limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": DEFAULT_BATCH_BYTES}
    )
    return (
        spark.readStream.schema(schemas.to_ddl(schemas.EVENTS))
        .options(**limit)
        .parquet(path)
    )
