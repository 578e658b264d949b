"""Reference statements (DuckDB dialect) that state what several jobs return.

Each constant computes, from the source tables directly, the rows the job of the
same purpose must return; the tests run them in DuckDB and compare.
"""

# Source rows that survive a CSV round trip: empty text reads back as NULL.
DOCUMENTS_ROUND_TRIP_SQL = """
SELECT doc_id, NULLIF(text, '') AS text, NULLIF(lang, '') AS lang, NULLIF(source, '') AS source, n_chars
FROM documents
"""

EVENTS_ROUND_TRIP_SQL = """
SELECT event_id, ts, user_id, NULLIF(event_type, '') AS event_type,
       CASE WHEN isnan(value) THEN NULL ELSE value END AS value, NULLIF(props, '') AS props
FROM events
"""

PAGES_ROUND_TRIP_SQL = "SELECT page_id, NULLIF(url, '') AS url, NULLIF(html, '') AS html FROM pages"

SMALL_PARTS_SQL = "SELECT * FROM part WHERE p_size <= 10"

ORDERS_ROUND_TRIP_SQL = "SELECT * FROM orders"

ORDERS_NARROW_SQL = """
SELECT CAST(o_orderkey AS INTEGER) AS o_orderkey, o_orderstatus,
       CAST(o_totalprice AS FLOAT) AS o_totalprice, CAST(o_orderdate AS DATE) AS o_orderdate
FROM orders
"""

SUPPLIERS_RENAMED_SQL = """
SELECT s_suppkey AS id, s_name AS name, s_nationkey AS nation_id, s_acctbal AS balance FROM supplier
"""

CONVERSATIONS_ROUND_TRIP_SQL = """
SELECT conv_id, turn, NULLIF(role, '') AS role, NULLIF(text, '') AS text FROM conversations
"""

CUSTOMERS_PER_SEGMENT_SQL = """
SELECT c_mktsegment, COUNT(*) AS customers FROM customer GROUP BY c_mktsegment
"""

TABLES_LEFT_AFTER_DROP_SQL = "SELECT 'nation' AS table_name, COUNT(*) AS n_rows FROM nation"

# Frame rows as they read back from CSV: NULL, NaN and '' become NULL; tags as JSON text.
FRAME_ROWS_AS_CSV_SQL = """
SELECT frame_id, row_no, NULLIF(label, '') AS label, qty,
       CASE WHEN isnan(price) THEN NULL ELSE price END AS price, ok, seen,
       CAST(to_json(tags) AS VARCHAR) AS tags, NULLIF(amount_text, '') AS amount_text,
       NULLIF(note, '') AS note
FROM frame_rows
"""

PUSH_LOG_MERGED_SQL = "SELECT DISTINCT ON (request_id) * FROM push_requests"

_ACTIONS = """
a AS (SELECT DISTINCT ON (action_id) * FROM catalog_actions),
t AS (SELECT *, lower(trim(coalesce(db_name, 'default'))) AS db, lower(trim(table_name)) AS tbl
      FROM a WHERE action IN ('CREATE', 'DROP')),
r AS (SELECT *, row_number() OVER (PARTITION BY db, tbl ORDER BY acted_at DESC, action_id DESC) AS rn,
             count(*) OVER (PARTITION BY db, tbl) AS n FROM t),
snap AS (SELECT db AS db_name, tbl AS table_name, location, columns, acted_at AS created_at,
                n AS n_actions FROM r WHERE rn = 1 AND action = 'CREATE')
"""

CATALOG_SNAPSHOT_SQL = "WITH " + _ACTIONS + "SELECT * FROM snap"

CATALOG_HISTORY_SQL = "WITH " + _ACTIONS + """,
s AS (SELECT *, lead(acted_at) OVER (PARTITION BY db, tbl ORDER BY acted_at, action_id) AS nxt FROM t)
SELECT action_id, db AS db_name, tbl AS table_name, location, columns, acted_at AS valid_from,
       nxt AS valid_to, nxt IS NULL AS is_current
FROM s WHERE action = 'CREATE'
"""

DANGLING_TABLES_SQL = "WITH " + _ACTIONS + """,
d AS (SELECT location, acted_at FROM a WHERE action = 'DELETE_FILE'),
x AS (SELECT s.db_name, s.table_name, s.location,
             CASE WHEN EXISTS (SELECT 1 FROM d WHERE d.location = s.location AND d.acted_at > s.created_at)
                  THEN 'deleted'
                  WHEN NOT EXISTS (SELECT 1 FROM store_files f WHERE f.path = s.location) THEN 'missing'
             END AS reason
      FROM snap s)
SELECT * FROM x WHERE reason IS NOT NULL
"""

ORPHAN_FILES_SQL = "WITH " + _ACTIONS + """
SELECT f.path, f.size_bytes, f.modified_at,
       (SELECT t.db || '.' || t.tbl FROM t WHERE t.location = f.path
        ORDER BY t.acted_at DESC, t.action_id DESC LIMIT 1) AS last_table
FROM store_files f
WHERE NOT f.is_dir AND f.parent = '/FileStore/df/pushed_tables'
  AND f.path NOT IN (SELECT location FROM snap)
"""

FILE_DELETES_SQL = "WITH " + _ACTIONS + """,
d AS (SELECT location, max(acted_at) AS last_delete FROM a WHERE action = 'DELETE_FILE' GROUP BY location)
SELECT d.location, f.path IS NOT NULL AS existed, CAST(coalesce(f.size_bytes, 0) AS BIGINT) AS bytes_freed,
       f.is_dir,
       (SELECT count(*) FROM snap s WHERE s.location = d.location AND s.created_at < d.last_delete) AS n_stranded
FROM d LEFT JOIN store_files f ON f.path = d.location
"""

PUSH_OUTCOMES_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM push_requests)
SELECT user_name, CAST(requested_at AS DATE) AS day, count(*) AS n_requests,
       count(*) FILTER (WHERE reply = 'ok') AS n_ok,
       count(*) FILTER (WHERE starts_with(reply, 'error:')) AS n_errors,
       count(*) FILTER (WHERE reply IS NULL) AS n_unanswered
FROM r GROUP BY 1, 2
"""

LATE_DELIVERIES_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) *,
                  (epoch_us(logged_at) - epoch_us(requested_at)) / 1000000.0 AS lag FROM push_requests)
SELECT CAST(requested_at AS DATE) AS day, count(*) AS n_requests,
       count(*) FILTER (WHERE lag > 3600) AS n_late, max(lag) AS max_lag_seconds,
       count(*) FILTER (WHERE lag > 3600) / count(*) AS late_share
FROM r GROUP BY 1
"""

PATH_CONTENTS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM push_requests),
ok AS (SELECT path, request_id, frame_id, requested_at,
              row_number() OVER (PARTITION BY path ORDER BY requested_at DESC, request_id DESC) AS rn
       FROM r WHERE reply = 'ok'),
n AS (SELECT path, count(*) AS n_pushes FROM r GROUP BY path)
SELECT n.path, n.n_pushes, ok.request_id, ok.frame_id, ok.requested_at
FROM n LEFT JOIN ok ON ok.path = n.path AND ok.rn = 1
"""

OVERWRITES_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM push_requests),
g AS (SELECT *, (epoch_us(requested_at) - epoch_us(lag(requested_at) OVER (
                  PARTITION BY path ORDER BY requested_at, request_id))) / 1000000.0 AS gap FROM r)
SELECT path, count(*) AS n_pushes, count(DISTINCT frame_id) AS n_frames, min(requested_at) AS first_at,
       max(requested_at) AS last_at, max(gap) AS max_gap_s
FROM g GROUP BY path
"""

COLLISIONS_SQL = """
WITH t AS (SELECT DISTINCT path, db_name || '.' || table_name AS t FROM push_requests WHERE target = 'table')
SELECT path, list_sort(list(t)) AS tables, count(*) AS n_tables FROM t GROUP BY path HAVING count(*) >= 2
"""

WEEKLY_SQL_ACTIVITY_SQL = """
SELECT user_name, CAST(date_trunc('week', submitted_at) AS DATE) AS week_start, count(query_id) AS n_queries,
       count(*) FILTER (WHERE sql_text IS NULL OR regexp_matches(sql_text, '^\\s*$')) AS n_empty,
       CAST(coalesce(sum(length(sql_text)), 0) AS BIGINT) AS total_chars
FROM sql_requests GROUP BY 1, 2
"""

ANALYST_SESSIONS_SQL = """
WITH ev AS (SELECT user_name, requested_at AS ts, 1 AS is_push, request_id AS eid
            FROM (SELECT DISTINCT ON (request_id) * FROM push_requests)
            UNION ALL SELECT user_name, submitted_at, 0, query_id FROM sql_requests),
g AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL
                       OR epoch_us(ts) - epoch_us(lag(ts) OVER w) > 1800000000 THEN 1 ELSE 0 END AS st
      FROM ev WINDOW w AS (PARTITION BY user_name ORDER BY ts, is_push, eid)),
s AS (SELECT *, sum(st) OVER (PARTITION BY user_name ORDER BY ts, is_push, eid
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT user_name, min(ts) AS session_start, max(ts) AS session_end,
       CAST(sum(is_push) AS BIGINT) AS n_pushes, CAST(sum(1 - is_push) AS BIGINT) AS n_queries
FROM s GROUP BY user_name, sid
"""

FOLDER_STATUS_SQL = """
WITH f AS (SELECT path AS folder FROM store_files WHERE is_dir AND suffix(name, '.csv')),
k AS (SELECT f.folder, s.name, s.is_dir, s.size_bytes, s.modified_at FROM f LEFT JOIN store_files s
      ON s.parent = f.folder),
x AS (SELECT folder,
        count(*) FILTER (WHERE NOT is_dir AND suffix(name, '.csv')) AS n_parts,
        count(*) FILTER (WHERE NOT is_dir AND suffix(name, '.csv') AND (starts_with(name, '_')
                         OR starts_with(name, '.'))) AS n_hidden,
        count(*) FILTER (WHERE name IS NOT NULL AND NOT (NOT is_dir AND suffix(name, '.csv'))
                         AND NOT (NOT is_dir AND name = '_SUCCESS') AND NOT starts_with(name, '_started_')
                         AND NOT starts_with(name, '_committed_')) AS n_ignored,
        max(modified_at) FILTER (WHERE NOT is_dir AND name = '_SUCCESS') AS marker_at,
        CAST(coalesce(sum(size_bytes) FILTER (WHERE NOT is_dir AND suffix(name, '.csv')), 0) AS BIGINT)
          AS part_bytes
      FROM k GROUP BY folder)
SELECT x.folder,
       CASE WHEN marker_at IS NOT NULL AND n_parts > 0 THEN 'committed'
            WHEN marker_at IS NOT NULL THEN 'empty' ELSE 'incomplete' END AS status,
       n_parts, n_hidden, n_ignored, marker_at,
       (SELECT count(*) FROM k WHERE k.folder = x.folder AND NOT k.is_dir AND suffix(k.name, '.csv')
                                 AND k.modified_at > x.marker_at) AS n_late,
       part_bytes
FROM x
"""

STORE_GROWTH_SQL = """
WITH d AS (SELECT CAST(modified_at AS DATE) AS day, count(*) AS files_added,
                  CAST(sum(size_bytes) AS BIGINT) AS bytes_added FROM store_files WHERE NOT is_dir GROUP BY 1)
SELECT day, files_added, bytes_added,
       CAST(sum(bytes_added) OVER (ORDER BY day) AS BIGINT) AS cumulative_bytes FROM d
"""

LARGEST_FILES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY size_bytes DESC, path) AS INTEGER) AS rank, path, size_bytes,
       modified_at
FROM store_files WHERE NOT is_dir ORDER BY size_bytes DESC, path LIMIT 20
"""

DTYPE_MAP_SQL = """
WITH c AS (SELECT DISTINCT ON (frame_id, position) * FROM frame_columns),
m AS (SELECT *, CASE dtype WHEN 'object' THEN 'string' WHEN 'int64' THEN 'int' WHEN 'float64' THEN 'float'
                WHEN 'bool' THEN 'boolean' ELSE dtype END AS ddl_type FROM c)
SELECT frame_id, position, column_name, dtype, ddl_type, ddl_type IN ('string', 'int', 'float', 'boolean') AS ddl_valid,
  CASE dtype WHEN 'object' THEN 'string' WHEN 'string' THEN 'string' WHEN 'int64' THEN 'bigint'
    WHEN 'Int64' THEN 'bigint' WHEN 'int32' THEN 'int' WHEN 'int8' THEN 'tinyint' WHEN 'uint8' THEN 'smallint'
    WHEN 'uint64' THEN 'decimal(20,0)' WHEN 'float64' THEN 'double' WHEN 'Float64' THEN 'double'
    WHEN 'float32' THEN 'float' WHEN 'bool' THEN 'boolean' WHEN 'boolean' THEN 'boolean'
    WHEN 'datetime64[ns]' THEN 'timestamp_ntz' WHEN 'datetime64[ns, UTC]' THEN 'timestamp'
    WHEN 'timedelta64[ns]' THEN 'interval day to second' END AS storable_type
FROM m
"""

FRAME_PRECHECK_SQL = """
WITH d AS (SELECT frame_id, count(*) - 1 AS extra FROM frame_rows
           GROUP BY frame_id, row_no, label, qty, price, ok, seen, tags, amount_text, note),
rep AS (SELECT frame_id, CAST(sum(extra) AS BIGINT) AS n_repeats FROM d GROUP BY frame_id),
tok AS (SELECT ['NA','N/A','n/a','#NA','#N/A','#N/A N/A','<NA>','NULL','null','None','NaN','nan','-NaN',
                '-nan','1.#IND','-1.#IND','1.#QNAN','-1.#QNAN'] AS t)
SELECT f.frame_id, count(*) AS n_rows, any_value(rep.n_repeats) AS n_repeats,
       count(*) FILTER (WHERE isnan(price)) AS n_nan, count(*) FILTER (WHERE isinf(price)) AS n_inf,
       count(*) FILTER (WHERE qty < -2147483648 OR qty > 2147483647) AS n_wide_qty,
       count(*) FILTER (WHERE label = '' OR note = '') AS n_blank_text,
       count(*) FILTER (WHERE list_contains((SELECT t FROM tok), label)
                           OR list_contains((SELECT t FROM tok), note)) AS n_token_text
FROM frame_rows f JOIN rep USING (frame_id) GROUP BY f.frame_id
"""
