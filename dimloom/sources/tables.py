"""Scans of the upstream tables.

Every scan names its columns explicitly, so Parquet reads only those columns
and filters placed after the scan are pushed into the reader.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.spec import CUSTOMER, TableSpec

SIZE_CAP = 16 * 1024 * 1024
INVALID_UTF8 = "invalid_utf8"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder, stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def scan_table(df: DataFrame, spec: TableSpec = CUSTOMER, keep: Sequence[str] = ("extract_id",)) -> DataFrame:
    """Full scan with an explicit column list in declared order, values untouched."""
    return df.select(*keep, *[F.col(c.name).cast(c.dtype) for c in spec.source_columns])


def scan_jdbc(
    spark: SparkSession,
    options: Mapping[str, str],
    spec: TableSpec = CUSTOMER,
    keep: Sequence[str] = ("extract_id",),
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    predicates: Sequence[str] | None = None,
) -> DataFrame:
    """Parallel JDBC read of a configured table, projected like ``scan_table``.

    ``options`` carries ``url``, ``dbtable`` and credentials from
    configuration.  The read splits either by ``partition_column`` with
    bounds (Spark issues one range query per partition; rows outside the
    bounds still land in the first or last partition) or by explicit
    ``predicates``, which must cover every row exactly once.
    """
    reader = spark.read.format("jdbc").options(**dict(options))
    if predicates:
        props = {k: v for k, v in options.items() if k not in ("url", "dbtable")}
        df = spark.read.jdbc(options["url"], options["dbtable"], predicates=list(predicates), properties=props)
    elif partition_column:
        df = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 8))
            .load()
        )
    else:
        df = reader.load()
    # Databases fold identifiers to upper case; match columns ignoring case.
    by_lower = {c.lower(): c for c in df.columns}
    cols = [F.col(by_lower[c.lower()]).alias(c) for c in keep]
    cols += [F.col(by_lower[c.name.lower()]).cast(c.dtype).alias(c.name) for c in spec.source_columns]
    return df.select(*cols)


def stored_name(columns: Sequence[str], name: str, quote: str = '"') -> str:
    """A column as its database spells it, in quotes; databases fold identifiers to one case."""
    return quote + next(c for c in columns if c.lower() == name.lower()) + quote


def ending_predicates(column: str, connections: int, endings: str = "0123456789") -> list[str]:
    """Conditions that share rows out by the last character of ``column``; each row, NULL or not, meets exactly one.

    They use nothing but LIKE, so any database can evaluate them.  Keys that end
    otherwise than expected are all read by the last condition.
    """
    def ends(part: str) -> str:
        return " OR ".join(f"{column} LIKE '%{e}'" for e in part)

    parts = [endings[i::connections - 1] for i in range(min(connections - 1, len(endings)))]
    return [f"({ends(p)})" for p in parts] + [f"({column} IS NULL OR NOT ({ends(endings)}))"] if parts else ["1 = 1"]


def jdbc_options_from_conf(spark: SparkSession, prefix: str = "spark.dimloom.jdbc.") -> dict[str, str]:
    """Reader options kept in the session configuration under ``prefix``.

    ``url``, ``user``, ``password``, ``driver``, ``schema`` and ``table`` are
    read; ``dbtable`` is ``schema.table`` when a schema is given.
    """

    def get(k: str) -> str | None:
        return spark.conf.get(prefix + k, None)

    url, table = get("url"), get("table")
    if not url or not table:
        raise RuntimeError(f"set {prefix}url and {prefix}table to read the source over JDBC")
    schema = get("schema")
    opts = {"url": url, "dbtable": f"{schema}.{table}" if schema else table}
    for k in ("user", "password", "driver", "fetchsize"):
        if get(k):
            opts[k] = get(k)
    return opts


def scan_text_files(files: DataFrame, suffix: str = ".sql", max_bytes: int = SIZE_CAP, keep: Sequence[str] = ()) -> DataFrame:
    """Keep files whose path ends with ``suffix`` (ignoring case) within the size cap, decoded as UTF-8.

    ``files`` has the shape of Spark's ``binaryFile`` source (path, length,
    content).  Bytes that are not valid UTF-8 give NULL text and the error
    ``invalid_utf8``; a leading byte-order mark and line endings are kept.
    """
    kept = files.filter(
        F.lower(F.col("path")).endswith(suffix.lower()) & (F.col("length") <= F.lit(max_bytes))
    )
    text = F.try_validate_utf8(F.col("content").cast("string"))
    return kept.select(
        "file_id",
        "path",
        text.alias("text"),
        F.when(text.isNull(), F.lit(INVALID_UTF8)).alias("error"),
        *keep,
    )


def read_binary_files(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """The files of a folder of uploads, with their content, as Spark's ``binaryFile`` source gives them.

    The source lists empty files but makes no rows for them. They are added here, without a modification time.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    filled = reader.load(path)
    # Local files are listed as file:///name and read as file:/name.
    listed = spark.createDataFrame([(unquote(name).replace("file:///", "file:/", 1),) for name in filled.inputFiles()], "path string")
    empty = listed.join(filled.select("path"), "path", "left_anti").select(
        "path", F.lit(None).cast("timestamp").alias("modificationTime"), F.lit(0).cast("bigint").alias("length"), F.lit(b"").alias("content"),
    )
    return filled.unionByName(empty).withColumn("file_id", F.xxhash64("path"))
