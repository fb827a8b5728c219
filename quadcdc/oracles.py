"""Reference SQL (DuckDB dialect) for the jobs whose results plain SQL can state.

Each constant computes, from the base tables registered as views under their
own names, what the job of the same purpose returns; the tests compare the
two.  Jobs that decode payload text have no entry here: their reference is a
brute-force Python model in the tests.
"""

# partition_of(key): text after the first ':' up to the next '/'; null without ':'.
PARTITION_OF_KEYS = """
SELECT key,
       CASE WHEN strpos(key, ':') > 0
            THEN split_part(substr(key, strpos(key, ':') + 1), '/', 1) END AS partition
FROM (SELECT DISTINCT key FROM topic_messages)
"""

# Public URL of every distinct routable key.
PUBLIC_URL_OF_ROUTABLE_KEYS = """
WITH k AS (
  SELECT DISTINCT key,
         split_part(substr(key, strpos(key, ':') + 1), '/', 1) AS partition
  FROM topic_messages WHERE key IS NOT NULL AND strpos(key, ':') > 0
)
SELECT k.key, k.partition, s.base_url,
       CASE WHEN starts_with(k.key, 'repo:') THEN s.base_url || substr(k.key, 6) ELSE k.key END AS public_url
FROM k JOIN partition_settings s ON s.partition = k.partition
"""

# Data location of every message (distinct seq) whose key is routable.
DATA_PATH_OF_ROUTABLE_MESSAGES = """
WITH m AS (
  SELECT DISTINCT seq, key, split_part(substr(key, strpos(key, ':') + 1), '/', 1) AS partition
  FROM topic_messages WHERE key IS NOT NULL AND strpos(key, ':') > 0
)
SELECT m.seq, m.key, m.partition, s.data_path
FROM m JOIN partition_settings s ON s.partition = m.partition
"""

# Public base URL of every message (distinct seq) whose key is routable.
BASE_URL_OF_ROUTABLE_MESSAGES = """
WITH m AS (
  SELECT DISTINCT seq, key, split_part(substr(key, strpos(key, ':') + 1), '/', 1) AS partition
  FROM topic_messages WHERE key IS NOT NULL AND strpos(key, ':') > 0
)
SELECT m.seq, m.key, m.partition, s.base_url
FROM m JOIN partition_settings s ON s.partition = m.partition
"""

# First problem of each configured partition name.
PARTITION_SETTING_PROBLEMS = """
SELECT partition, any_value(data_path) AS data_path, any_value(base_url) AS base_url,
       CASE WHEN count(*) > 1 THEN 'duplicate'
            WHEN coalesce(any_value(data_path), '') = '' THEN 'missing_data_path'
            WHEN coalesce(any_value(base_url), '') = '' THEN 'missing_base_url' END AS problem
FROM partition_settings GROUP BY partition
"""

# Operation, target graph and transaction time of every change message.
CHANGE_MESSAGE_TAGS = """
SELECT DISTINCT seq, key, topic,
       CASE WHEN topic IN ('membership-add', 'containment-add') THEN 'A' ELSE 'D' END AS op,
       CASE WHEN topic LIKE 'membership-%' THEN 'http://www.w3.org/ns/ldp#PreferMembership'
            ELSE 'http://www.w3.org/ns/ldp#PreferContainment' END AS target_graph,
       ts AS tx_ts
FROM topic_messages
WHERE topic IN ('membership-add', 'membership-delete', 'containment-add', 'containment-delete')
"""

# Earliest message (by ts, then seq) of every non-null key, and its number of messages.
EARLIEST_MESSAGE_PER_KEY = """
WITH m AS (SELECT DISTINCT seq, key, value, ts FROM topic_messages WHERE key IS NOT NULL)
SELECT key, arg_min(seq, (ts, seq)) AS seq, arg_min_null(value, (ts, seq)) AS value,
       min(ts) AS ts, count(*) AS messages
FROM m GROUP BY key
"""

# Earliest message per key and one-second window aligned to the epoch.
EARLIEST_MESSAGE_PER_KEY_AND_SECOND = """
WITH m AS (SELECT DISTINCT seq, key, value, ts, time_bucket(INTERVAL 1 SECOND, ts) AS window_start
           FROM topic_messages WHERE key IS NOT NULL)
SELECT key, window_start, window_start + INTERVAL 1 SECOND AS window_end,
       arg_min(seq, (ts, seq)) AS seq, arg_min_null(value, (ts, seq)) AS value,
       min(ts) AS ts, count(*) AS messages
FROM m GROUP BY key, window_start
"""
