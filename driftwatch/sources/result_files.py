"""Read a directory tree of result files as a DataFrame with one row per line."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftwatch.operators.joins import lookup_join
from driftwatch.sources.files import qualify_path
from driftwatch.sources.scratch import stage

_BYTE_ORDER_MARK = "\ufeff"


def read_result_files(spark: SparkSession, root_dir: str) -> DataFrame:
    """Recursively read all files under ``root_dir`` into the ``result_lines`` schema.

    ``file_path`` is relative to ``root_dir``, ``uploaded_at`` is the file modification time, and
    ``line_no`` includes blank lines. Names starting with ``.`` or ``_`` are skipped, so they can
    be used for in-progress uploads. Large files are split across tasks.
    """
    lines = stage(
        spark.read.text(root_dir, lineSep="\n", recursiveFileLookup=True).selectExpr(
            "_metadata.file_path AS uri",
            "_metadata.file_block_start AS block",
            "_metadata.file_size",
            "_metadata.file_modification_time AS uploaded_at",
            "monotonically_increasing_id() AS place",
            "value AS body",
        )
    )
    file_window = Window.partitionBy("uri")
    line_offset = F.sum("lines").over(file_window.orderBy("block")) - F.col("lines")
    blocks = stage(
        lines.groupBy("uri", "block", "file_size")
        .agg(
            F.count("*").alias("lines"),
            F.min("place").alias("first_place"),
            F.sum(F.octet_length("body") + 1).alias("bytes"),
        )
        .select(
            "uri",
            "block",
            (line_offset - F.col("first_place") + 1).alias("shift"),
            # Spark strips a leading BOM, so infer one when the lines total less than the file size.
            (F.sum("bytes").over(file_window) < F.col("file_size")).alias("had_mark"),
        )
    )
    # The number of slashes after a URI scheme varies, so strip the root by path segment count.
    root_depth = len(
        [segment for segment in qualify_path(spark, root_dir).split("/") if segment]
    )
    relative_path = F.regexp_replace("uri", rf"\A(?:[^/]+/+){{{root_depth}}}", "")
    bom = F.when(F.expr("had_mark AND place + shift = 1"), _BYTE_ORDER_MARK).otherwise(
        ""
    )
    return lookup_join(lines, blocks, ["uri", "block"]).select(
        F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B"))).alias(
            "file_path"
        ),
        F.expr("int(place + shift) AS line_no"),
        "uploaded_at",
        F.concat(bom, "body").alias("body"),
    )
