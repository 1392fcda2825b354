"""Reference SQL (DuckDB dialect) stating what some queries return.

Each constant is a self-contained query over the tables registered as views
under their own names; tests compare the Spark plans with them.
"""

from __future__ import annotations


def all_queries() -> dict[str, str]:
    """Query name -> reference SQL."""
    return {name.lower(): sql for name, sql in globals().items()
            if name.isupper() and not name.startswith("_") and isinstance(sql, str)}


# Board source per refresh: unset, or '1'/'true'/'yes' lower-cased without trimming, is live.
BOARD_SOURCE_SELECT = """
SELECT refresh_id,
       CASE WHEN use_stream_flag IS NULL OR lower(use_stream_flag) IN ('1', 'true', 'yes')
            THEN 'live' ELSE 'stored' END AS source
FROM board_refreshes
"""

# Per instance: refreshes, active period and the source its latest refresh selects.
INSTANCE_USAGE = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY instance ORDER BY refreshed_at DESC, refresh_id DESC) AS rn
  FROM board_refreshes
)
SELECT instance, count(*) AS refreshes, min(refreshed_at) AS first_refresh, max(refreshed_at) AS last_refresh,
       max(CASE WHEN rn = 1 THEN
             CASE WHEN use_stream_flag IS NULL OR lower(use_stream_flag) IN ('1', 'true', 'yes')
                  THEN 'live' ELSE 'stored' END END) AS source
FROM ranked
GROUP BY instance
"""

# Runs of missing offsets strictly inside each topic partition's offset range.
OFFSET_GAPS = """
WITH held AS (SELECT DISTINCT topic, partition, "offset" FROM topic_messages),
     nxt AS (SELECT topic, partition, "offset",
                    lead("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") AS next_offset
             FROM held)
SELECT topic, partition, "offset" + 1 AS gap_from, next_offset - 1 AS gap_to,
       next_offset - "offset" - 1 AS missing
FROM nxt
WHERE next_offset - "offset" > 1
"""

# Message values sent more than once, with the earliest copy by arrival.
DUPLICATE_PAYLOADS = """
WITH m AS (
  SELECT DISTINCT partition, "offset", timestamp, value
  FROM topic_messages WHERE topic = 'weather_obs' AND value IS NOT NULL
)
SELECT arg_min(partition, (timestamp, partition, "offset")) AS first_partition,
       arg_min("offset", (timestamp, partition, "offset")) AS first_offset,
       count(*) AS copies, CAST(octet_length(value) AS INTEGER) AS value_bytes
FROM m
GROUP BY value
HAVING count(*) >= 2
"""

# Receive instants of API calls as Casablanca wall-clock text.
LOCAL_TIME_STAMP = """
SELECT DISTINCT response_id,
       strftime(timezone('Africa/Casablanca', fetched_at), '%Y-%m-%d %H:%M:%S') AS local_time
FROM api_responses
"""

_RESPONSE_OUTCOMES = """
WITH r AS (SELECT DISTINCT * FROM api_responses),
     j AS (SELECT *, CASE WHEN json_valid(body) THEN TRY_CAST(body AS JSON) END AS doc FROM r),
     o AS (
  SELECT *, CASE
      WHEN status_code IS NULL THEN 'no_response'
      WHEN status_code <> 200 THEN 'http_error'
      WHEN doc IS NULL OR json_type(doc) <> 'OBJECT' THEN 'bad_body'
      WHEN coalesce(json_type(doc, '$.name'), '') <> 'VARCHAR'
           OR coalesce(json_type(doc, '$.main'), '') <> 'OBJECT'
           OR NOT json_exists(doc, '$.main.temp') OR NOT json_exists(doc, '$.main.humidity')
        THEN 'incomplete'
      ELSE 'ok' END AS outcome
  FROM j)
"""

# Daily API calls by outcome (UTC date of the receive instant).
RESPONSE_ERROR_SUMMARY = _RESPONSE_OUTCOMES + """
SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS day, outcome, count(*) AS responses
FROM o GROUP BY ALL
"""

# Per requested city, calls that published the fixed default reading.
DEFAULT_ROWS_BY_REQUEST = _RESPONSE_OUTCOMES + """
SELECT requested_city, count(*) AS responses, count(*) FILTER (WHERE outcome <> 'ok') AS defaults,
       count(*) FILTER (WHERE outcome <> 'ok') / count(*) AS default_share
FROM o GROUP BY requested_city
"""
