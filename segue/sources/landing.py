"""Write tables as input files for the jobs, each in a new scratch folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    monotonically_increasing_id,
    struct,
    to_json,
)

from segue.functions.csv_text import csv_field
from segue.kernels.named_files import write_named_files
from segue.plans.joins import broadcast_if_small
from segue.plans.ranking import add_row_numbers
from segue.plans.staging import new_scratch_path
from segue.sources.files import Folder
from segue.sources.id_csv import CsvLayout, write_in_order

LANDING_CSV_LAYOUT = CsvLayout(line_end="\n")


def create_landing_folder(files: DataFrame) -> str:
    """Create an empty folder for :func:`land_slices` and return its path."""
    folder = Folder(files.sparkSession, new_scratch_path(files.sparkSession, "slices"))
    folder.make()
    return folder.path


def land_slices(files: DataFrame, folder: str | None = None) -> str:
    """Write each row's ``json_text`` to a file named ``file_name`` from the executors."""
    output_path = folder or create_landing_folder(files)
    written_files = files.selectExpr("file_name", "json_text AS text").mapInArrow(
        lambda batches: write_named_files(batches, output_path), "file_name string"
    )
    written_files.write.format("noop").mode("append").save()
    return output_path


def land_csv(lines: DataFrame) -> str:
    """Write a headerless CSV in ``LANDING_CSV_LAYOUT``, ordered by ``line_no`` and omitting that column."""
    folder = new_scratch_path(lines.sparkSession, "lines")
    write_in_order(lines, folder, "line_no", ["* EXCEPT (line_no)"])
    return folder


def with_line_numbers(parsed: DataFrame, lines: DataFrame) -> DataFrame:
    """Restore the original ``line_no`` on rows read from ``land_csv(lines)`` by joining on file position."""
    line_numbers = add_row_numbers(lines.select("line_no"), ["line_no"], "_place")
    return (
        parsed.withColumnRenamed("line_no", "_place")
        .join(broadcast_if_small(line_numbers), "_place")
        .select(parsed.columns)
    )


def land_json(playlists: DataFrame) -> str:
    """Write playlists as JSON Lines."""
    folder = new_scratch_path(playlists.sparkSession, "playlists")
    playlists.write.json(folder)
    return folder


def land_csv_file(lines: DataFrame) -> str:
    """Like :func:`land_csv`, but write a single file with CRLF line endings, as upstream systems do."""
    fields = (
        coalesce(lines[name].cast("string"), lit(""))
        for name in lines.drop("line_no").columns
    )
    records = lines.select(
        "line_no", concat_ws(",", *map(csv_field, fields)).alias("text")
    )
    folder = new_scratch_path(lines.sparkSession, "lines")
    _write_single_file(records, "line_no").select("text").write.text(
        folder, lineSep="\r\n"
    )
    return folder


def land_json_document(playlists: DataFrame) -> str:
    """Write a single JSON object whose ``playlists`` array contains the rows ordered by pid."""
    row_json = to_json(struct("*"), {"ignoreNullFields": "false"})
    elements = playlists.select(lit(1).alias("part"), "pid", row_json.alias("text"))
    header_and_footer = playlists.sparkSession.sql(
        """VALUES (0, 0L, '{"playlists": ['), (2, 0L, ']}')"""
    )
    sorted_lines = _write_single_file(elements.union(header_and_footer), "part", "pid")
    numbered_lines = sorted_lines.withColumn("nth", monotonically_increasing_id())
    folder = new_scratch_path(playlists.sparkSession, "playlists")
    numbered_lines.selectExpr("if(part = 1 AND nth > 1, ',', '') || text").write.text(
        folder
    )
    return folder


def _write_single_file(lines: DataFrame, *sort_cols: str) -> DataFrame:
    """Repartition to one sorted partition for single-file output.

    Upstream formatting still runs in parallel; the single writer task only sorts and copies lines.
    """
    return lines.repartition(1).sortWithinPartitions(*sort_cols)
