"""Readers for the topic, the archive, API responses and the refresh log."""

from barometer.sources.archive import (
    archive_table_rows,
    file_profile,
    part_file_rows,
    read_archive,
    read_archive_listing,
    register_archive_table,
    scan_part_files,
)
from barometer.sources.tables import read_refreshes, read_responses, read_table, read_topic
from barometer.sources.topic import topic_stream

__all__ = [
    "archive_table_rows", "file_profile", "part_file_rows", "read_archive", "read_archive_listing",
    "read_refreshes", "read_responses", "read_table", "read_topic", "register_archive_table",
    "scan_part_files", "topic_stream",
]
