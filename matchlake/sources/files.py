"""Load raw files as ``(file_name, body)`` rows for the JSON and CSV readers to validate."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Maximum number of files per micro-batch, so that a backlog is processed incrementally.
FILES_PER_BATCH = 10_000
SMALL_FILE_BYTES = 2**20
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per non-empty UTF-8 file at ``path``, which may be a file or a directory."""
    return _decode_content(list_files(spark, path))


def stream_files(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream files as they arrive in a directory. Streaming equivalent of ``read_files``."""
    return _decode_content(
        spark.readStream.load(
            folder,
            "binaryFile",
            _BINARY_FILE_SCHEMA,
            maxFilesPerTrigger=files_per_batch,
        )
    )


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List each non-empty file's ``path``, ``length`` and ``content``. Files are opened only to read ``content``."""
    return spark.read.load(path, "binaryFile")


def list_empty_files(spark: SparkSession, path: str) -> DataFrame:
    """List zero-byte files, which Spark includes in its file listing but silently skips on read.

    Spark's existing listing is converted to a DataFrame inside the JVM, so no file names pass through Python.
    """
    files_df = list_files(spark, path)
    jvm = spark._jvm
    uris = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        files_df._jdf.inputFiles()
    )
    string_encoder = jvm.org.apache.spark.sql.Encoders.STRING()
    uris_df = DataFrame(
        spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
    )
    names_df = uris_df.select(_file_name(F.substring_index("value", "/", -1)))
    return names_df.join(
        files_df.select(_file_name()), "file_name", "left_anti"
    ).withColumn("body", F.lit(""))


def is_avg_size_small(sizes: Column) -> Column:
    """Return an aggregate that checks whether the average file is small, so each task receives little data."""
    return F.avg(sizes) < SMALL_FILE_BYTES


def with_match_id(files_df: DataFrame) -> DataFrame:
    """Add ``match_id``, parsed from the numeric prefix of each event file name, e.g. ``1207.json``."""
    return files_df.withColumn(
        "match_id", F.regexp_extract("file_name", r"^-?\d+", 0).try_cast("bigint")
    )


def _file_name(encoded_name: Column | str = "_metadata.file_name") -> Column:
    """Decode a file name, which Spark reports URI-encoded. Defaults to the row's source file."""
    return F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B"))).alias(
        "file_name"
    )


def _decode_content(files_df: DataFrame) -> DataFrame:
    return files_df.select(_file_name(), F.col("content").cast("string").alias("body"))
