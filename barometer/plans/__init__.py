"""Named queries.  Each takes ``(spark, folder)``, where ``folder`` holds the
tables as Parquet (``topic_messages``, ``api_responses``, ``archive_files``,
``board_refreshes``), and returns a DataFrame."""
