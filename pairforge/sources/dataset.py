"""Training directories in, chat JSON lines out.

A training directory is read as the union by column name of the Parquet
files directly inside it.  An export is written beside its folder and then takes
its place, so the folder holds the latest records alone and any JSON reader can
load it; the earlier contents stay beside it under another name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException
from py4j.protocol import Py4JJavaError

from pairforge.sources.files import exists, file_system, new_folder, replace_folder

CHAT_SCHEMA = T.StructType(
    [
        T.StructField(
            "messages",
            T.ArrayType(
                T.StructType([T.StructField("role", T.StringType()), T.StructField("content", T.StringType())])
            ),
        )
    ]
)


class EmptyDatasetError(FileNotFoundError):
    """The training directory holds no Parquet file."""


def parquet_files(spark: SparkSession, directory: str) -> list[str]:
    """Parquet files directly in ``directory`` (subfolders are not read)."""
    jpath, fs = file_system(spark, directory)
    if not fs.exists(jpath):
        return []
    out = []
    for st in fs.listStatus(jpath):
        name = st.getPath().getName()
        if st.isFile() and name.endswith(".parquet") and not name.startswith(("_", ".")):
            out.append(st.getPath().toString())
    return sorted(out)


def _typed_groups(spark: SparkSession, files: list[str]) -> list[tuple[dict[str, str], list[str]]]:
    """Column types of the files, and which files have them.

    Spark merges the schemas of many files in one job.  Only where that fails,
    or where it may have widened decimals, are the files halved and tried again.
    """
    try:
        schema = spark.read.option("mergeSchema", "true").parquet(*files).schema
    except (AnalysisException, Py4JJavaError):
        if len(files) == 1:
            raise
        schema = None
    if schema is not None and (len(files) == 1 or "decimal" not in schema.simpleString()):
        return [({f.name: f.dataType.simpleString() for f in schema.fields}, files)]
    half = len(files) // 2
    return _typed_groups(spark, files[:half]) + _typed_groups(spark, files[half:])


def read_dataset(spark: SparkSession, directory: str) -> DataFrame:
    """Union by name of the directory's Parquet files; missing columns are null.

    A column whose type differs between files, if only in the precision of a
    decimal, is read as string.  Files whose types agree share one scan.
    """
    files = parquet_files(spark, directory)
    if not files:
        raise EmptyDatasetError(f"no Parquet file in {directory}")
    groups = _typed_groups(spark, files)
    types: dict[str, set[str]] = {}
    for columns, _ in groups:
        for name, kind in columns.items():
            types.setdefault(name, set()).add(kind)
    mixed = sorted(name for name, kinds in types.items() if len(kinds) > 1)
    scans: dict[tuple, list[str]] = {}
    for columns, members in groups:
        scans.setdefault(tuple(columns.get(name) for name in mixed), []).extend(members)
    united = None
    for members in scans.values():
        part = spark.read.option("mergeSchema", "true").parquet(*members)
        part = part.withColumns({c: F.col(c).cast("string") for c in mixed if c in part.columns}) if mixed else part
        united = part if united is None else united.unionByName(part, allowMissingColumns=True)
    return united


def write_jsonl(df: DataFrame, out_dir: str) -> None:
    """Write one JSON object per row into ``out_dir``, in place of its earlier contents."""
    staged = new_folder(df.sparkSession, f"{out_dir.rstrip('/')}.staged")
    df.write.json(staged)
    replace_folder(df.sparkSession, staged, out_dir)


def read_jsonl(spark: SparkSession, out_dir: str, schema: T.StructType = CHAT_SCHEMA) -> DataFrame:
    """The records in ``out_dir``; none if it doesn't exist."""
    if not exists(spark, out_dir):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).json(out_dir)
