"""Raw vendor files into frames of lines shaped like ``feed_lines``."""

from __future__ import annotations

import codecs
import io
import zipfile
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closingbell.sinks.staging import stage


def numbered_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Lines of text files as ``path, received_at, line_no, line``, numbered from 1 in each file.

    A file larger than a split is read by several tasks.  Each counts the lines
    of its blocks; the number of a line is its place in its block after the
    lines of all earlier blocks.  Lines end at ``\\n``; a carriage return before
    it stays.  The lines are written to the work folder, so that places and
    counts come from one reading of the files.
    """
    order = F.monotonically_increasing_id()  # rises along the lines of a block
    read = spark.read.text(paths, lineSep="\n").select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("_metadata.file_block_start").alias("block"), order.alias("place"), F.col("value").alias("line"),
    )
    lines = stage(read, "lines")
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        lines.groupBy("path", "block").agg(F.min("place").alias("first"), F.count("*").alias("n"))
        .select("path", "block", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    )
    return lines.join(blocks, ["path", "block"]).select("path", "received_at", (F.col("place") + F.col("shift")).cast("int").alias("line_no"), "line")


def decoded(line: Column, encoding: str) -> Column:
    """Text that was read as UTF-8 but is in a one-byte ``encoding`` such as ``windows-1252``."""
    if codecs.lookup(encoding).name == "utf-8":
        return line
    upper = bytes(range(128, 256))
    if b"\n".decode(encoding) != "\n" or len(upper.decode(encoding, "replace")) != 128:
        raise ValueError(f"{encoding} is not a one-byte encoding")
    return F.translate(F.decode(line.cast("binary"), "ISO-8859-1"), upper.decode("latin-1"), upper.decode(encoding, "replace"))


def read_feed_files(spark: SparkSession, paths: str | list[str], feed: str | None = None, encoding: str = "utf-8", files_before: int = 0) -> DataFrame:
    """Lines of text files with their file name and 1-based line number; see :func:`numbered_lines`.

    Archives among listed ``paths`` (``.zip``) are read as the files in them.
    Without a ``feed``, the folder that holds a file names it.  Line ids rise
    with the files' age and the lines in them, as they are the booking order of
    trades; ``files_before`` is the number of files read earlier.
    """
    zips = [path for path in paths if path.endswith(".zip")] if isinstance(paths, list) else []
    plain = [path for path in paths if path not in zips] if zips else paths
    read = ([numbered_lines(spark, plain)] if plain else []) + ([stage(zipped_lines(spark, zips), "zipped-lines")] if zips else [])
    lines = reduce(DataFrame.unionByName, read)
    files = lines.select("path", "received_at").distinct()
    order = files.select("path", (F.row_number().over(Window.orderBy("received_at", "path")) + files_before).alias("file_no"))
    folder, name = (F.try_element_at(F.split("path", "/"), F.lit(i)) for i in (-2, -1))
    return lines.join(order, "path").select(
        (F.shiftleft(F.col("file_no").cast("bigint"), 32) + F.col("line_no")).alias("line_id"),
        (F.lit(feed) if feed else folder).alias("feed"),
        F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))).alias("file_name"),
        "line_no",
        decoded(F.col("line"), encoding).alias("line"),
        F.col("received_at").cast("timestamp_ntz").alias("received_at"),
    )


def zipped_lines(spark: SparkSession, paths: list[str], member_prefix: str = "") -> DataFrame:
    """Lines of the files in zip archives, shaped as by :func:`numbered_lines`, as if they lay beside the archive.

    An archive cannot be split, so one task unpacks it, a member at a time.
    ``member_prefix`` keeps only members whose name starts with it.
    """

    def unpacked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, received_at, content in batch.itertuples(index=False):
                with zipfile.ZipFile(io.BytesIO(content)) as archive:
                    for member in archive.namelist():
                        name = member.split("/")[-1]
                        if name and name.startswith(member_prefix):
                            lines = archive.read(member).decode("utf-8", errors="replace").removesuffix("\n").split("\n")
                            yield pd.DataFrame({"path": path.rsplit("/", 1)[0] + "/" + name, "received_at": received_at,
                                                "line_no": pd.RangeIndex(1, len(lines) + 1).astype("int32"), "line": lines})

    archives = spark.read.format("binaryFile").load(paths).select("path", F.col("modificationTime").alias("received_at"), "content")
    return archives.mapInPandas(unpacked, "path string, received_at timestamp, line_no int, line string")
