"""The release archive: a single table that stores every raw line of every release.

Its columns are ``line_id``, ``released_on``, ``file_name`` and ``line_bytes``. A row with null
``line_bytes`` is a placeholder for an empty file, not a line.
"""

from collections.abc import Sequence
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, expr, size

from postalmanac.filesystem import FileSystem
from postalmanac.layouts import RELEASE_TABLES
from postalmanac.operators.relational import repartition_for_parallelism
from postalmanac.sinks.scratch import scratch_folder
from postalmanac.sources.lines import table_of_file
from postalmanac.sources.tables import RELEASE_LINES, read_table

RELEASE_KEY = ("released_on",)
"""The grouping key that lets a single plan process each release independently."""

# Escape sequences for characters that are not allowed in Hadoop file names.
_FILE_NAME_ESCAPES = str.maketrans({"/": "%2F", ":": "%3A", "\0": "%00"})


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RELEASE_LINES)


def complete_releases(archive: DataFrame) -> list[date]:
    """Return the dates of the releases that have a file for every table, oldest first."""
    files_df = archive.select("released_on", "file_name").distinct()
    counts_df = files_df.groupBy("released_on").agg(size(collect_set(table_of_file())))
    return sorted(
        day for day, n_tables in counts_df.collect() if n_tables == len(RELEASE_TABLES)
    )


def filter_by_releases(archive: DataFrame, release_dates: Sequence[date]) -> DataFrame:
    return archive.filter(col("released_on").isin(list(release_dates)))


def restore_releases(
    archive: DataFrame, lines_per_part: int = 500_000
) -> dict[date, str]:
    """Restore archived lines to files and return each release's folder, oldest first.

    The bytes are written unchanged. A large file is split across tasks by line ID range and
    restored as a folder of part files. Hidden files are skipped.
    """
    spark = archive.sparkSession
    root = scratch_folder(spark, "releases")
    fs = FileSystem(spark, root)
    # The prefix separates empty-file placeholders and makes any name a valid partition value.
    prefixed_df = archive.selectExpr(
        "released_on",
        "concat(if(line_bytes IS NULL, '-', '+'), file_name) AS file",
        "line_id",
        "CAST(line_bytes AS string) AS value",
    )
    (
        repartition_for_parallelism(
            prefixed_df, "released_on", "file", expr(f"line_id div {lines_per_part}")
        )
        .sortWithinPartitions("released_on", "file", "line_id")
        .drop("line_id")
        .write.partitionBy("released_on", "file")
        .text(f"{root}/parts")
    )
    folders = {}
    for partition in fs.names(f"{root}/parts"):
        day = date.fromisoformat(partition.removeprefix("released_on="))
        folders[day] = f"{root}/{day}"
        fs.make_folder(folders[day])
        partition_path = f"{root}/parts/{partition}"
        for escaped_name in {
            folder[len("file=+") :] for folder in fs.names(partition_path)
        }:
            name = unquote(escaped_name).translate(_FILE_NAME_ESCAPES)
            if name and not name.startswith("."):
                _finalize_file(
                    fs,
                    f"{partition_path}/file=+{escaped_name}",
                    f"{folders[day]}/{name}",
                )
    fs.discard(f"{root}/parts")
    return folders


def restore_oldest(archive: DataFrame, n_releases: int = 1) -> list[tuple[date, str]]:
    """Restore up to ``n_releases`` of the oldest releases, in date order."""
    oldest = (
        archive.select("released_on").distinct().orderBy("released_on").take(n_releases)
    )
    return list(
        restore_releases(
            filter_by_releases(archive, [day for (day,) in oldest])
        ).items()
    )


def _finalize_file(fs: FileSystem, parts_folder: str, path: str) -> None:
    part_files = fs.names(parts_folder)
    if not part_files:
        fs.write_text(path, "")
    elif len(part_files) == 1:
        fs.rename(f"{parts_folder}/{part_files[0]}", path)
    else:
        fs.rename(parts_folder, path)
