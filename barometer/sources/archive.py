"""The CSV archive: file listings, line parsing, scans and the catalog table.

The streaming job appends headerless CSV part files of five columns.  Files
are read here from a binary listing -- what ``spark.read.format("binaryFile")``
returns for the archive folder: ``path, modificationTime, length, content`` --
so that per-file decisions (usability, name order, repeats) are column
expressions on one row per file, and lines are parsed by ``from_csv`` on the
executors.  ``register_archive_table`` exposes the same folder as a catalog
table for SQL users.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException
from pyspark.sql.window import Window

from barometer import presets, schemas

# CSV dialect of the archive: '"' quotes, backslash escapes.  An unquoted
# empty field reads as null and a quoted empty one as ''; the NUL null marker
# makes that distinction, since no archive field holds a bare NUL.
CSV_OPTIONS = {"quote": '"', "escape": "\\", "nullValue": "\u0000", "mode": "PERMISSIVE"}

# A quoted CSV field, escapes included.  Possessive, so long fields need no stack.
_QUOTED_FIELD = r'(?s:"[^"\\]*+(?:\\.[^"\\]*+)*+")'
# A line: fields between commas, from a line start on.  Lines end at '\n' alone.
_FIELD = rf"(?:{_QUOTED_FIELD})?+[^,\n]*+"
_LINE = rf"(?md)^{_FIELD}(?:,{_FIELD})*+"


def read_archive_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Binary listing of every file in the archive folder."""
    return (spark.read.format("binaryFile")
            .option("ignoreCorruptFiles", "true")
            .load(folder))


def file_name(path: Column) -> Column:
    """Name of a file after the last '/'."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def file_kind(path: Column) -> Column:
    """'hidden' for names starting with '.' or '_', 'part' for part-*.csv, else 'other'."""
    name = file_name(path)
    return (F.when(name.startswith(".") | name.startswith("_"), F.lit("hidden"))
            .when(name.rlike(r"^part-.*\.csv$"), F.lit("part"))
            .otherwise(F.lit("other")))


def file_lines(content: Column) -> Column:
    """Array of the lines of a file; a final newline ends the last line, and one within a quoted field ends none."""
    return F.when(F.length(content) == 0, F.array().cast("array<string>")).otherwise(
        F.regexp_extract_all(content.cast("string"), F.lit(_LINE), F.lit(0)))


def line_fields(line: Column) -> Column:
    """Number of CSV fields on a line, commas inside quoted fields not counting."""
    bare = F.regexp_replace(line, _QUOTED_FIELD, "")
    return F.length(bare) - F.length(F.regexp_replace(bare, ",", "")) + 1


def file_profile(files: DataFrame) -> DataFrame:
    """Per file: kind, line count, widest line and usability.

    Computed with higher-order functions on each file's own row, so profiling
    needs no shuffle however many files there are.
    """
    content = F.col("content")
    lines = file_lines(content)
    # ISO-8859-1 maps every byte to one character, so this counts newline bytes.
    bytes_text = F.decode(content, "ISO-8859-1")
    newline_count = F.length(bytes_text) - F.length(F.regexp_replace(bytes_text, "\n", ""))
    widest = F.coalesce(F.array_max(F.transform(lines, line_fields)), F.lit(0))
    kind = file_kind(F.col("path"))
    return files.select(
        "path", "modificationTime", "length", "content",
        kind.alias("kind"),
        newline_count.cast("long").alias("lines"),
        F.when(kind != "hidden", widest.cast("int")).alias("max_fields"),
    ).withColumn(
        "usable", (F.col("kind") == "part") & (F.col("length") > 0) & (F.col("max_fields") >= 5)
    )


def parse_lines(files: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One typed archive row per line of each file, duplicates kept."""
    keep = keep or []
    exploded = files.select(*keep, F.explode(file_lines(F.col("content"))).alias("line"))
    parsed = F.from_csv(F.col("line"), schemas.ARCHIVE_DDL, CSV_OPTIONS)
    return exploded.select(*keep, parsed.alias("row")).select(*keep, "row.*")


def archive_table_rows(files: DataFrame) -> DataFrame:
    """Rows the catalog table over the folder returns: every non-hidden file, every line."""
    return parse_lines(files.where(file_kind(F.col("path")) != "hidden"))


def part_file_rows(files: DataFrame) -> DataFrame:
    """Rows of usable part files: part-*.csv, non-empty, widest line of five fields or more."""
    usable = file_profile(files).where("usable")
    return parse_lines(usable)


def scan_part_files(files: DataFrame, max_files: int | None = presets.MAX_ARCHIVE_FILES,
                    newest_by: str = "path") -> DataFrame:
    """The dashboard's file branch: the last ``max_files`` part files, usable ones only.

    "Last" is by full path text by default, as the dashboard sorts names;
    part names carry a random id, so ``newest_by="modificationTime"`` picks
    the files written last instead.  The cap is applied to candidates before
    usability.  Only paths travel to pick the newest files.
    """
    if newest_by not in ("path", "modificationTime"):
        raise ValueError(f"newest_by must be 'path' or 'modificationTime', not {newest_by!r}")
    candidates = files.where(file_kind(F.col("path")) == "part")
    if max_files is not None:
        order = [F.col(newest_by).desc(), F.col("path").desc()]
        newest = candidates.select("path", "modificationTime").orderBy(*order).limit(max_files).select("path")
        candidates = candidates.join(newest, "path", "left_semi")
    return part_file_rows(candidates)


def empty_archive(spark: SparkSession) -> DataFrame:
    """Zero archive rows with the five archive columns."""
    return spark.createDataFrame([], schemas.ARCHIVE_ROW)


def register_archive_table(
    spark: SparkSession,
    folder: str,
    database: str = "weather_db",
    table: str = "weather_detail_ext",
) -> DataFrame:
    """Create the database if absent, drop and recreate the CSV table over ``folder``.

    The table is external: dropping it keeps the files.  Reads honour the
    archive's quoting and keep label case.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    spark.sql(f"DROP TABLE IF EXISTS {database}.{table}")
    options = ", ".join(f"'{k}' '{_sql_escape(v)}'" for k, v in CSV_OPTIONS.items())
    spark.sql(
        f"CREATE TABLE {database}.{table} ({schemas.ARCHIVE_DDL}) USING csv "
        f"OPTIONS ({options}) LOCATION '{_sql_escape(folder)}'"
    )
    return spark.table(f"{database}.{table}").select(*presets.ARCHIVE_COLUMNS)


def _sql_escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'").replace("\u0000", "\\u0000")


def table_location(spark: SparkSession, table: str) -> str:
    """Folder of a catalog table's files; empty for a view."""
    found = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()
    return found["data_type"] if found else ""


def _lies_in(path: str, folder: str) -> bool:
    plain = [re.sub(r"^file:/+", "/", text).rstrip("/") + "/" for text in (path, folder)]
    return plain[0].startswith(plain[1])


def read_archive(
    spark: SparkSession,
    *,
    table: str | None = "weather_db.weather_detail_ext",
    folder: str | None = None,
    files: DataFrame | None = None,
    top_k: int | None = None,
    max_files: int | None = None,
    within: str | None = None,
) -> tuple[DataFrame, str]:
    """Archive rows from the catalog table, else from the part files.

    Table errors surface lazily, so the table is probed with a one-row read;
    any error switches to the files.  An empty table is an answer, not an
    error.  All rows are read, unless the caller asks for the ``top_k`` newest
    rows of the table by CreationTime text, or the last ``max_files`` part
    files of ``folder`` (or of the listing ``files``).  With ``within``, only a
    table whose files lie in that folder is read.
    Returns the rows and the branch used, ``"table"`` or ``"files"``.
    """
    if table is not None:
        try:
            rows = None
            if within is None or _lies_in(table_location(spark, table), within):
                rows = spark.table(table).select(*presets.ARCHIVE_COLUMNS)
                rows.limit(1).collect()
        except Exception:
            # A missing table, a broken metastore or unreadable files: use the files.
            rows = None
        if rows is not None:
            if top_k is not None:
                rows = top_recent(rows, top_k).drop("rank")
            return rows, "table"
    if files is None and folder is not None:
        try:
            files = read_archive_listing(spark, folder)
            files.limit(1).collect()
        except AnalysisException:
            files = None
    if files is None:
        return empty_archive(spark), "files"
    return scan_part_files(files, max_files), "files"


def top_recent(rows: DataFrame, k: int = presets.TABLE_TOP_K) -> DataFrame:
    """The ``k`` newest rows by CreationTime text, with a 1-based rank.

    Ties order by Temperature, Humidity and CityName, all descending with
    nulls last.  Planned as a per-partition top-k and one small merge.
    """
    order = [F.col(c).desc_nulls_last() for c in ("CreationTime", "Temperature", "Humidity", "CityName")]
    ranked = rows.orderBy(*order).limit(k)
    w = F.row_number().over(Window.orderBy(*order))
    return ranked.select(w.alias("rank"), *rows.columns)
