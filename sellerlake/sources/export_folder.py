"""List a folder of exports from file metadata and read file contents only on demand."""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlake.functions.quoting import quote_text
from sellerlake.operators.rows import create_small_df
from sellerlake.session import session_defaults
from sellerlake.storage import qualify_path

# Spark's default open cost of 4 MB limits each partition to 32 files, however small they are.
SMALL_FILES_CONF = {"spark.sql.files.openCostInBytes": str(256 * 1024)}


class ExportFolder:
    """A recursive file listing of a folder, captured at construction time.

    Spark already keeps file listings on the driver, so it is safe to collect paths here. As in
    every Spark source, names that start with a dot or an underscore are ignored.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        # Cap listing parallelism; by default, Spark starts one task per subfolder.
        parallelism = str(2 * spark.sparkContext.defaultParallelism)
        with session_defaults(
            spark,
            {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism},
        ):
            self._files = spark.read.load(
                folder, "binaryFile", recursiveFileLookup=True
            )
        self._uris = _input_files(self._files)
        self._root = qualify_path(spark, folder)

    def listing(self) -> DataFrame:
        """Return each file's ``uri``, relative ``path``, ``length`` and ``modified`` time."""
        prefix_length = len(_strip_scheme_and_host(self._root))
        paths = {
            unquote(_strip_scheme_and_host(uri))[prefix_length:] for uri in self._uris
        }
        metadata_df = self._files.selectExpr(
            "_metadata.file_path AS uri",
            f"substr(path, {len(self._root) + 1}) AS path",
            "length",
            "modificationTime AS modified",
        )
        # The scan skips empty files, so add them from the listing to ensure they are reported.
        paths_df = create_small_df(self._files.sparkSession, "path string", zip(paths))
        return (
            paths_df.join(metadata_df, "path", "full")
            .fillna(0, ["length"])
            .withColumn("uri", F.coalesce("uri", "path"))
        )

    def contents(self, selected_df: DataFrame) -> DataFrame:
        """Return ``uri`` and ``content`` for the selected listing rows without opening other files."""
        files_df = self._files.filter(
            self._is_among(selected_df.filter("length > 0").select("uri"))
        )
        empty_files_df = selected_df.filter("length = 0").select(
            "uri", F.lit(b"").alias("content")
        )
        return files_df.select(
            F.col("_metadata.file_path").alias("uri"), "content"
        ).unionByName(empty_files_df)

    def _is_among(self, selected_df: DataFrame) -> Column:
        """Build a file-pruning predicate. It is sent with every task, so use NOT IN if that list is shorter."""
        negate = 2 * selected_df.count() > len(self._uris)
        uris_df = (
            self._files.selectExpr("_metadata.file_path AS uri").subtract(selected_df)
            if negate
            else selected_df
        )
        uris = ", ".join(quote_text(row.uri) for row in uris_df.collect())
        predicate = F.expr(f"_metadata.file_path IN ({uris})" if uris else "false")
        return ~predicate if negate else predicate


def _input_files(df: DataFrame) -> list[str]:
    """Return ``df.inputFiles()`` in one JVM call instead of one per file. URIs never contain newlines."""
    uris = (
        getattr(df.sparkSession._jvm, "scala.Predef")
        .genericWrapArray(df._jdf.inputFiles())
        .mkString("\n")
    )
    return uris.split("\n") if uris else []


def _strip_scheme_and_host(uri: str) -> str:
    return re.sub(r"\A[^:/]+:(//[^/]*)?", "", uri)
