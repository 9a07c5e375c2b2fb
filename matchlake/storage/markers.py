"""Small JSON marker files stored alongside the data, on any file system that Spark can access."""

import json

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it doesn't exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def move_data_files(spark: SparkSession, source: str, target: str) -> None:
    """Move Parquet files from ``source`` into ``target``. Spark's file names are unique, so they won't collide."""
    file_system, target_dir = resolve_hadoop_path(spark, target)
    file_system.mkdirs(target_dir)
    for name in list_folder(spark, source):
        paths = (
            resolve_hadoop_path(spark, f"{parent}/{name}")[1]
            for parent in (source, target)
        )
        if name.endswith(".parquet") and not file_system.rename(*paths):
            raise OSError(f"could not move {name} from {source} to {target}")


def write(spark: SparkSession, path: str, content: dict) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(bytearray(json.dumps(content).encode()))
    finally:
        stream.close()


def read(spark: SparkSession, path: str) -> dict | None:
    """Return a marker's content, or ``None`` if it is missing or partially written."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except ValueError:
        return None
    finally:
        stream.close()
