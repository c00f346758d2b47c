"""Reference SQL stating what some reports return, for cross-checks in DuckDB.

Each constant is standard SQL over the landing-zone tables registered as
views under their names; the tests compare the Spark reports with them.
"""

# Feed, file name and format of every listed path (1001 when unroutable).
ROUTE_FILES_SQL = r"""
WITH p AS (
  SELECT path, string_split(path, '/') AS seg FROM landing_files
), f AS (
  SELECT path, seg[len(seg)] AS file_name,
         CASE WHEN len(seg) > 4 THEN array_to_string(seg[4:len(seg) - 1], '_') ELSE '' END AS feed
  FROM p
), r AS (
  SELECT *, regexp_full_match(feed, '[^_]+_[^_]+_[^_]+_[^_]+') AND contains(file_name, '.') AS ok
  FROM f
)
SELECT path,
       CASE WHEN ok THEN feed END AS feed,
       file_name,
       CASE WHEN ok THEN lower(regexp_extract(regexp_replace(file_name, '(?i)\.gz$', ''), '\.([^.]*)$', 1)) END
         AS file_format,
       CASE WHEN ok THEN 0 ELSE 1001 END AS code
FROM r
"""

# Routable files whose extension differs from the feed's expected format.
CHECK_FILE_FORMAT_SQL = f"""
WITH routes AS ({ROUTE_FILES_SQL}),
fmt AS (
  SELECT substr(setting_key, 1, length(setting_key) - 7) AS feed, trim(setting_value) AS expected_format
  FROM app_settings WHERE suffix(setting_key, '_FORMAT')
)
SELECT r.path, r.feed, r.file_format, f.expected_format, 1009 AS code
FROM routes r JOIN fmt f ON r.feed = f.feed
WHERE r.code = 0 AND lower(r.file_format) <> lower(f.expected_format)
"""

# Routable files whose feed has no dictionary rows.
CHECK_DICTIONARY_DEFINED_SQL = f"""
WITH routes AS ({ROUTE_FILES_SQL})
SELECT path, feed, 1005 AS code FROM routes
WHERE code = 0 AND feed NOT IN (SELECT feed FROM data_dictionary WHERE feed IS NOT NULL)
"""

# Files and bytes per feed and arrival day.
FEED_ARRIVALS_DAILY_SQL = f"""
WITH routes AS ({ROUTE_FILES_SQL})
SELECT r.feed, CAST(f.modified_at AS DATE) AS arrival_date, count(*) AS files, sum(f.size_bytes) AS bytes
FROM landing_files f JOIN routes r USING (path)
GROUP BY 1, 2
"""

# Non-empty contents delivered under several paths.
DUPLICATE_DELIVERIES_SQL = """
SELECT etag, count(*) AS files, list_sort(list(path)) AS paths
FROM landing_files WHERE size_bytes > 0
GROUP BY etag HAVING count(*) > 1
"""

# Lines, empty lines and distinct lines per text file with its listed size.
FILE_ROW_COUNTS_SQL = """
WITH l AS (SELECT path, regexp_replace(line, '\r$', '') AS line FROM landing_lines)
SELECT l.path, count(*) AS lines, count(*) FILTER (WHERE l.line = '') AS empty_lines,
       count(DISTINCT l.line) AS distinct_lines, any_value(f.size_bytes) AS size_bytes
FROM l LEFT JOIN landing_files f USING (path)
GROUP BY l.path
"""

# Shipment rows extracted more than 72 hours after booking.
LATE_SHIPMENTS_SQL = """
SELECT shipment_id, booked_at, extracted_at,
       (epoch_us(extracted_at) - epoch_us(booked_at)) / 3600000000.0 AS lag_hours
FROM shipments
WHERE booked_at IS NOT NULL AND (epoch_us(extracted_at) - epoch_us(booked_at)) / 3600000000.0 > 72
"""

# Rows, distinct shipments and weight per carrier and booking day.
SHIPMENT_STATUS_TRANSITIONS_SQL = """
WITH extracts AS (
    SELECT DISTINCT shipment_id, status, extracted_at,
           dense_rank() OVER (PARTITION BY shipment_id ORDER BY extracted_at) AS n
    FROM shipments)
SELECT a.status AS from_status, b.status AS to_status, count(*) AS transitions,
       count(DISTINCT a.shipment_id) AS shipments
FROM extracts a JOIN extracts b ON a.shipment_id = b.shipment_id AND b.n = a.n + 1
WHERE a.status IS DISTINCT FROM b.status
GROUP BY a.status, b.status
"""

CARRIER_VOLUME_DAILY_SQL = """
SELECT carrier_code, CAST(booked_at AS DATE) AS booked_date, count(*) AS row_count,
       count(DISTINCT shipment_id) AS shipments,
       sum(weight_kg) FILTER (WHERE weight_kg IS NOT NULL AND NOT isnan(weight_kg)) AS weight_kg
FROM shipments GROUP BY 1, 2
"""

# Carrier codes in shipments that neither snapshots nor stored history know.
UNKNOWN_CARRIERS_SQL = """
SELECT carrier_code, count(*) AS row_count, count(DISTINCT shipment_id) AS shipments
FROM shipments
WHERE carrier_code IS NOT NULL
  AND carrier_code NOT IN (SELECT carrier_code FROM carrier_snapshots WHERE carrier_code IS NOT NULL
                           UNION SELECT carrier_code FROM carrier_history WHERE carrier_code IS NOT NULL)
GROUP BY carrier_code
"""

# Shipment currency labels replaced by the map's preferred code.
NORMALIZE_SHIPMENT_CURRENCY_SQL = """
SELECT s.shipment_id, s.extracted_at, s.currency,
       CASE WHEN s.currency IS NOT NULL THEN coalesce(m.preferred, s.currency) END AS currency_code,
       m.value AS currency_name
FROM shipments s LEFT JOIN currency_map m ON s.currency = m.key
"""

# Per feed: routable files, dictionary columns and expected format.
DICTIONARY_COVERAGE_SQL = f"""
WITH routes AS ({ROUTE_FILES_SQL}),
files AS (SELECT feed, count(*) AS files FROM routes WHERE code = 0 GROUP BY feed),
cols AS (SELECT feed, count(*) AS dictionary_columns FROM (SELECT DISTINCT * FROM data_dictionary) GROUP BY feed),
fmt AS (
  SELECT substr(setting_key, 1, length(setting_key) - 7) AS feed, trim(setting_value) AS expected_format
  FROM app_settings WHERE suffix(setting_key, '_FORMAT')
)
SELECT coalesce(files.feed, cols.feed) AS feed, coalesce(files, 0) AS files,
       coalesce(dictionary_columns, 0) AS dictionary_columns, fmt.expected_format
FROM files FULL OUTER JOIN cols ON files.feed = cols.feed
LEFT JOIN fmt ON fmt.feed = coalesce(files.feed, cols.feed)
"""

# Shipment rows with the configured null column added.
ADD_NULL_COLUMNS_SQL = """
SELECT shipment_id, extracted_at, CAST(NULL AS VARCHAR) AS invoice_no FROM shipments
"""

REFERENCE_SQL = {
    "route_files": ROUTE_FILES_SQL,
    "check_file_format": CHECK_FILE_FORMAT_SQL,
    "check_dictionary_defined": CHECK_DICTIONARY_DEFINED_SQL,
    "feed_arrivals_daily": FEED_ARRIVALS_DAILY_SQL,
    "duplicate_deliveries": DUPLICATE_DELIVERIES_SQL,
    "file_row_counts": FILE_ROW_COUNTS_SQL,
    "shipment_status_transitions": SHIPMENT_STATUS_TRANSITIONS_SQL,
    "late_shipments": LATE_SHIPMENTS_SQL,
    "carrier_volume_daily": CARRIER_VOLUME_DAILY_SQL,
    "unknown_carriers": UNKNOWN_CARRIERS_SQL,
    "normalize_shipment_currency": NORMALIZE_SHIPMENT_CURRENCY_SQL,
    "dictionary_coverage": DICTIONARY_COVERAGE_SQL,
    "add_null_columns": ADD_NULL_COLUMNS_SQL,
}


# -- carrier history ---------------------------------------------------------------------

def _carrier_hash(alias: str, email: str) -> str:
    """SQL for the content hash of a carrier row: business columns in name order,
    each as '<length>:<text>' or 'N' for null, concatenated and SHA-1 hashed."""
    columns = [f"{alias}.carrier_code", f"{alias}.carrier_name", email, f"{alias}.country",
               f"CAST({alias}.credit_limit AS VARCHAR)", f"{alias}.mode", f"{alias}.payment_terms"]
    pieces = [f"CASE WHEN {c} IS NULL THEN 'N' ELSE CAST(length({c}) AS VARCHAR) || ':' || {c} END"
              for c in columns]
    return "sha1(" + " || ".join(pieces) + ")"


_H = (
    "SELECT h.carrier_code, h.carrier_name, h.country, h.mode, h.payment_terms, h.credit_limit, "
    "CAST(NULL AS VARCHAR) AS contact_email, h.effective_from, h.effective_upto, "
    f"{_carrier_hash('h', 'CAST(NULL AS VARCHAR)')} AS record_hash FROM carrier_history h"
)
_S = (
    "SELECT DISTINCT s.carrier_code, s.carrier_name, s.country, s.mode, s.payment_terms, s.credit_limit, "
    f"s.contact_email, {_carrier_hash('s', 's.contact_email')} AS record_hash "
    "FROM carrier_snapshots s WHERE s.snapshot_date = DATE '2024-01-31'"
)

# The January carrier snapshot with its content hash.
RECORD_HASH_SQL = (
    "SELECT s.snapshot_date, s.carrier_code, s.carrier_name, s.country, s.mode, s.payment_terms, "
    f"s.credit_limit, s.contact_email, {_carrier_hash('s', 's.contact_email')} AS record_hash "
    "FROM carrier_snapshots s WHERE s.snapshot_date = DATE '2024-01-31'"
)

# History rows whose content the January snapshot no longer holds; open ones end on 2024-01-30.
SCD2_CLOSED_ROWS_SQL = f"""
WITH h AS ({_H}), s AS ({_S})
SELECT carrier_code, carrier_name, country, mode, payment_terms, credit_limit, contact_email, effective_from,
       coalesce(effective_upto, DATE '2024-01-30') AS effective_upto, record_hash
FROM h WHERE record_hash NOT IN (SELECT record_hash FROM s)
"""

# January snapshot rows that no open history version matches, opened on 2024-01-31.
SCD2_INSERTED_ROWS_SQL = f"""
WITH h AS ({_H}), s AS ({_S})
SELECT carrier_code, carrier_name, country, mode, payment_terms, credit_limit, contact_email,
       DATE '2024-01-31' AS effective_from, CAST(NULL AS DATE) AS effective_upto, record_hash
FROM s WHERE record_hash NOT IN (SELECT record_hash FROM h WHERE effective_upto IS NULL)
"""

# History rows, open or closed, whose content still occurs in the January snapshot.
SCD2_UNCHANGED_ROWS_SQL = f"""
WITH h AS ({_H}), s AS ({_S})
SELECT * FROM h WHERE record_hash IN (SELECT record_hash FROM s)
"""

# The history after merging the January snapshot: the three parts together.
MERGE_CARRIER_SNAPSHOT_SQL = (
    f"({SCD2_UNCHANGED_ROWS_SQL}) UNION ALL ({SCD2_CLOSED_ROWS_SQL}) UNION ALL ({SCD2_INSERTED_ROWS_SQL})"
)

# Carriers whose stored history has several open versions, overlapping validity or inverted rows.
HISTORY_INTEGRITY_SQL = """
WITH h AS (SELECT *, row_number() OVER () AS rid FROM carrier_history),
versions AS (SELECT carrier_code, count(*) AS versions FROM h GROUP BY carrier_code),
problems AS (
  SELECT carrier_code, 'multiple_open' AS problem FROM h GROUP BY carrier_code
  HAVING count(*) FILTER (WHERE effective_upto IS NULL) > 1
  UNION
  SELECT carrier_code, 'inverted' FROM h WHERE effective_upto < effective_from
  UNION
  SELECT a.carrier_code, 'overlap' FROM h a JOIN h b
    ON a.carrier_code = b.carrier_code AND a.rid < b.rid
   AND (a.effective_upto IS NULL OR a.effective_upto >= a.effective_from)
   AND (b.effective_upto IS NULL OR b.effective_upto >= b.effective_from)
   AND a.effective_from <= coalesce(b.effective_upto, DATE '9999-12-31')
   AND b.effective_from <= coalesce(a.effective_upto, DATE '9999-12-31')
)
SELECT p.carrier_code, p.problem, v.versions FROM problems p JOIN versions v USING (carrier_code)
"""

# Rows and carriers added and removed between consecutive monthly snapshots.
SNAPSHOT_CHANGES_SQL = f"""
WITH rows_ AS (
  SELECT DISTINCT s.snapshot_date, s.carrier_code, {_carrier_hash('s', 's.contact_email')} AS record_hash
  FROM carrier_snapshots s
),
dates AS (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev FROM
          (SELECT DISTINCT snapshot_date FROM rows_))
SELECT d.snapshot_date,
  (SELECT count(DISTINCT record_hash) FROM rows_ r WHERE r.snapshot_date = d.snapshot_date
     AND r.record_hash NOT IN (SELECT record_hash FROM rows_ q WHERE q.snapshot_date = d.prev)) AS rows_added,
  (SELECT count(DISTINCT record_hash) FROM rows_ r WHERE r.snapshot_date = d.prev
     AND r.record_hash NOT IN (SELECT record_hash FROM rows_ q WHERE q.snapshot_date = d.snapshot_date))
     AS rows_removed,
  (SELECT count(DISTINCT carrier_code) FROM rows_ r WHERE r.snapshot_date = d.snapshot_date
     AND r.carrier_code NOT IN (SELECT carrier_code FROM rows_ q WHERE q.snapshot_date = d.prev)) AS carriers_added,
  (SELECT count(DISTINCT carrier_code) FROM rows_ r WHERE r.snapshot_date = d.prev
     AND r.carrier_code NOT IN (SELECT carrier_code FROM rows_ q WHERE q.snapshot_date = d.snapshot_date))
     AS carriers_removed
FROM dates d WHERE d.prev IS NOT NULL
"""

# Files modified more than a week after the yyyyMMdd business date in their name.
LATE_FILES_SQL = """
WITH f AS (
  SELECT path, modified_at, regexp_extract(regexp_extract(path, '[^/]*$'), '([0-9]+)', 1) AS run
  FROM landing_files
), d AS (
  SELECT path, modified_at,
         CASE WHEN length(run) = 8 THEN CAST(try_strptime(run, '%Y%m%d') AS DATE) END AS business_date
  FROM f
)
SELECT path, business_date, modified_at, CAST(date_diff('day', business_date, CAST(modified_at AS DATE)) AS INTEGER)
       AS lag_days
FROM d WHERE business_date IS NOT NULL AND date_diff('day', business_date, CAST(modified_at AS DATE)) > 7
"""

REFERENCE_SQL.update({
    "record_hash": RECORD_HASH_SQL,
    "scd2_closed_rows": SCD2_CLOSED_ROWS_SQL,
    "scd2_inserted_rows": SCD2_INSERTED_ROWS_SQL,
    "scd2_unchanged_rows": SCD2_UNCHANGED_ROWS_SQL,
    "merge_carrier_snapshot": MERGE_CARRIER_SNAPSHOT_SQL,
    "history_integrity": HISTORY_INTEGRITY_SQL,
    "snapshot_changes": SNAPSHOT_CHANGES_SQL,
    "late_files": LATE_FILES_SQL,
})


# -- parsed CSV rows -----------------------------------------------------------------------

_FIELD = """',("(?:[^"]|"")*"|[^,]*)'"""


def _unquote(x: str, empty_is_null: bool) -> str:
    inner = f"""replace({x}[2:length({x}) - 1], '""', '"')"""
    value = f"""CASE WHEN regexp_full_match({x}, '"(?:[^"]|"")*"') THEN {inner} ELSE {x} END"""
    return f"nullif({value}, '')" if empty_is_null else value


# One row per data line and header position of every routable CSV file, values as raw text.
PARSE_LANDING_ROWS_SQL = f"""
WITH routes AS ({ROUTE_FILES_SQL}),
l AS (
  SELECT path, line_no, regexp_replace(line, '\\r$', '') AS line FROM landing_lines
  WHERE path IN (SELECT path FROM routes WHERE code = 0 AND file_format = 'csv')
),
h AS (
  SELECT path, regexp_extract_all(',' || regexp_replace(line, '^' || chr(65279), ''), {_FIELD}, 1) AS cells
  FROM l WHERE line_no = 1
),
d AS (SELECT path, line_no, regexp_extract_all(',' || line, {_FIELD}, 1) AS fields FROM l
      WHERE line_no > 1 AND line <> ''),
x AS (SELECT d.path, d.line_no, h.cells, d.fields, unnest(generate_series(1, len(h.cells))) AS i
      FROM d JOIN h USING (path))
SELECT path, line_no, CAST(i AS INTEGER) AS ordinal, {_unquote('cells[i]', False)} AS column_name,
       {_unquote('fields[i]', True)} AS value
FROM x
"""

REFERENCE_SQL["parse_landing_rows"] = PARSE_LANDING_ROWS_SQL

_CSV_CTES = f"""
routes AS ({ROUTE_FILES_SQL}),
l AS (
  SELECT path, line_no, regexp_replace(line, '\\r$', '') AS line FROM landing_lines
  WHERE path IN (SELECT path FROM routes WHERE code = 0 AND file_format = 'csv')
),
h AS (
  SELECT l.path, r.feed,
         list_transform(regexp_extract_all(',' || regexp_replace(line, '^' || chr(65279), ''), {_FIELD}, 1),
                        lambda c: {_unquote('c', False)}) AS header
  FROM l JOIN routes r USING (path) WHERE line_no = 1
),
cells AS (SELECT path, feed, header, unnest(generate_series(1, len(header))) AS ordinal FROM h)
"""

# Header cells that are empty or white space only.
CHECK_BLANK_COLUMNS_SQL = f"""
WITH {_CSV_CTES}
SELECT path, CAST(ordinal AS INTEGER) AS ordinal, 1004 AS code FROM cells
WHERE regexp_full_match(header[ordinal], '\\s*')
"""

# Header names repeated in a file, ignoring case.
CHECK_DUPLICATE_COLUMNS_SQL = f"""
WITH {_CSV_CTES}
SELECT path, lower(header[ordinal]) AS column_name, count(*) AS occurrences,
       CAST(min(ordinal) AS INTEGER) AS first_ordinal, 1008 AS code
FROM cells WHERE NOT regexp_full_match(header[ordinal], '\\s*')
GROUP BY path, lower(header[ordinal]) HAVING count(*) > 1
"""

# Distinct header layouts per feed with their file counts.
HEADER_LAYOUTS_SQL = f"""
WITH {_CSV_CTES}
SELECT feed, header, count(*) AS files FROM h GROUP BY feed, header
"""

# Data lines whose number of fields differs from the header's.
RAGGED_ROWS_SQL = f"""
WITH {_CSV_CTES}
SELECT l.path, l.line_no, CAST(len(regexp_extract_all(',' || l.line, {_FIELD}, 1)) AS INTEGER) AS fields,
       CAST(len(h.header) AS INTEGER) AS expected
FROM l JOIN h USING (path)
WHERE l.line_no > 1 AND l.line <> '' AND len(regexp_extract_all(',' || l.line, {_FIELD}, 1)) <> len(h.header)
"""

# Currency labels of shipments and landed CSV files that the map does not know.
UNMAPPED_CURRENCY_LABELS_SQL = f"""
WITH p AS ({PARSE_LANDING_ROWS_SQL}),
labels AS (
  SELECT 'shipments' AS source, currency AS label FROM shipments
  UNION ALL SELECT 'landing', value FROM p WHERE column_name = 'currency'
)
SELECT source, label, count(*) AS row_count FROM labels
WHERE label IS NOT NULL AND label NOT IN (SELECT key FROM currency_map)
GROUP BY source, label
"""

# Filled, null and distinct counts and value lengths per feed and CSV column.
PROFILE_LANDING_COLUMNS_SQL = f"""
WITH p AS ({PARSE_LANDING_ROWS_SQL}), r AS ({ROUTE_FILES_SQL})
SELECT r.feed, p.column_name, count(p.value) AS value_count, count(*) - count(p.value) AS null_count,
       count(DISTINCT p.value) AS distinct_count, CAST(min(length(p.value)) AS INTEGER) AS min_length,
       CAST(max(length(p.value)) AS INTEGER) AS max_length
FROM p JOIN r USING (path) GROUP BY r.feed, p.column_name
"""

REFERENCE_SQL.update({
    "check_blank_columns": CHECK_BLANK_COLUMNS_SQL,
    "check_duplicate_columns": CHECK_DUPLICATE_COLUMNS_SQL,
    "header_layouts": HEADER_LAYOUTS_SQL,
    "ragged_rows": RAGGED_ROWS_SQL,
    "unmapped_currency_labels": UNMAPPED_CURRENCY_LABELS_SQL,
    "profile_landing_columns": PROFILE_LANDING_COLUMNS_SQL,
})


# -- dictionary resolution and rule checks ------------------------------------------------

def _off(column: str) -> str:
    """A rule text, null when switched off."""
    return f"CASE WHEN {column} IS NULL OR lower({column}) IN ('', ' ', 'na', 'null') THEN NULL ELSE {column} END"


_CHECK_CTES = f"""
{_CSV_CTES},
p AS ({PARSE_LANDING_ROWS_SQL}),
norm AS (
  SELECT feed, column_name, CAST(ordinal AS INTEGER) AS ordinal,
    CASE WHEN lower({_off('data_type')}) IN ('number', 'text', 'date') THEN lower(data_type) END AS data_type,
    {_off('data_format')} AS data_format,
    coalesce(nullable, true) AS nullable, coalesce(is_unique, false) AS is_unique,
    string_split({_off('allowed_values')}, '|') AS allowed_values,
    string_split({_off('denied_values')}, '|') AS denied_values,
    {_off('min_value')} AS min_value, {_off('max_value')} AS max_value,
    CASE WHEN regexp_full_match(trim({_off('max_length')}), '[+-]?[0-9]+')
         THEN CAST(trim({_off('max_length')}) AS INTEGER) END AS max_length
  FROM (SELECT DISTINCT * FROM data_dictionary)
),
fmt AS (
  SELECT substr(setting_key, 1, length(setting_key) - 7) AS feed, trim(setting_value) AS expected_format
  FROM app_settings WHERE suffix(setting_key, '_FORMAT')
),
flagged AS (
  SELECT r.path FROM routes r JOIN fmt f ON r.feed = f.feed
  WHERE r.code = 0 AND lower(r.file_format) <> lower(f.expected_format)
),
checkable AS (
  SELECT path, feed, file_format FROM routes
  WHERE code = 0 AND file_format IN ('csv', 'parquet') AND feed IN (SELECT feed FROM norm)
    AND path NOT IN (SELECT path FROM flagged)
),
resolved AS (SELECT k.path, n.* FROM checkable k JOIN norm n USING (feed)),
typed_cols AS (
  SELECT column_name, data_type AS sql_type, row_number() OVER (ORDER BY ordinal_position) AS ordinal
  FROM information_schema.columns WHERE table_name = 'shipments' AND column_name <> 'source_file'
),
fcols AS (
  SELECT c.path, c.feed, CAST(c.ordinal AS INTEGER) AS ordinal, c.header[c.ordinal] AS column_name
  FROM cells c WHERE c.path IN (SELECT path FROM checkable WHERE file_format = 'csv')
    AND NOT regexp_full_match(c.header[c.ordinal], '\\s*')
  UNION ALL
  SELECT k.path, k.feed, CAST(t.ordinal AS INTEGER), t.column_name
  FROM checkable k, typed_cols t WHERE k.file_format = 'parquet'
),
firstpos AS (SELECT path, column_name, min(ordinal) AS pos FROM fcols GROUP BY path, column_name),
ruled AS (SELECT r.*, f.pos, k.file_format FROM resolved r JOIN firstpos f USING (path, column_name)
          JOIN checkable k USING (path)),
typed_text AS (SELECT source_file AS path, CAST(COLUMNS(* EXCLUDE (source_file)) AS VARCHAR) FROM shipments),
pv AS (
  SELECT * FROM typed_text UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (path))))
),
vals AS (
  SELECT r.path, r.column_name, x.value, true AS seen, true AS is_text
  FROM ruled r JOIN p x ON x.path = r.path AND x.ordinal = r.pos WHERE r.file_format = 'csv'
  UNION ALL
  SELECT r.path, r.column_name, u.value, true, t.sql_type = 'VARCHAR'
  FROM ruled r JOIN pv u ON u.path = r.path AND u.column_name = r.column_name
  JOIN typed_cols t ON t.column_name = r.column_name WHERE r.file_format = 'parquet'
),
families AS (
  SELECT column_name, CASE WHEN sql_type IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT', 'FLOAT', 'DOUBLE')
                                OR sql_type LIKE 'DECIMAL%' THEN 'number'
                           WHEN sql_type = 'VARCHAR' THEN 'text'
                           WHEN sql_type IN ('DATE', 'TIMESTAMP') THEN 'date' ELSE 'other' END AS family
  FROM typed_cols
),
rv AS (SELECT r.*, v.value, coalesce(v.seen, false) AS seen, v.is_text,
              CASE WHEN r.file_format = 'csv' THEN 'csv' ELSE f.family END AS family
       FROM ruled r LEFT JOIN vals v USING (path, column_name) LEFT JOIN families f USING (column_name))
"""

# Column rules of every checkable file, switched-off rules null, defaults filled.
RESOLVE_DICTIONARY_SQL = f"""
WITH {_CHECK_CTES}
SELECT path, feed, column_name, ordinal, data_type, data_format, nullable, is_unique, allowed_values,
       denied_values, min_value, max_value, max_length
FROM resolved
"""

# Checkable files with no data rows.
CHECK_EMPTY_FILES_SQL = f"""
WITH {_CHECK_CTES}
SELECT path, feed, 1006 AS code FROM checkable
WHERE (file_format = 'csv' AND path NOT IN (SELECT path FROM p))
   OR (file_format = 'parquet' AND path NOT IN (SELECT source_file FROM shipments))
"""

# File columns absent from the feed's dictionary.
CHECK_EXTRA_COLUMNS_SQL = f"""
WITH {_CHECK_CTES}
SELECT path, column_name, ordinal, 1002 AS code FROM fcols f
WHERE NOT EXISTS (SELECT 1 FROM norm n WHERE n.feed = f.feed AND n.column_name = f.column_name)
"""

# Dictionary columns a checkable file does not have.
CHECK_MISSING_COLUMNS_SQL = f"""
WITH {_CHECK_CTES}
SELECT path, column_name, ordinal, 1003 AS code FROM resolved r
WHERE NOT EXISTS (SELECT 1 FROM fcols f WHERE f.path = r.path AND f.column_name = r.column_name)
"""

# Values outside the allowed list, per checkable file and column.
CHECK_ALLOWED_VALUES_SQL = f"""
WITH {_CHECK_CTES}
SELECT path, column_name,
       count(*) FILTER (WHERE value IS NOT NULL AND NOT list_contains(allowed_values, value)) AS violations,
       1010 AS code
FROM rv WHERE allowed_values IS NOT NULL GROUP BY path, column_name
"""

# Values on the denied list, per checkable file and column.
CHECK_DENIED_VALUES_SQL = f"""
WITH {_CHECK_CTES}
SELECT path, column_name,
       count(*) FILTER (WHERE value IS NOT NULL AND list_contains(denied_values, value)) AS violations,
       1011 AS code
FROM rv WHERE denied_values IS NOT NULL GROUP BY path, column_name
"""

# Values longer than the limit, per checkable file and column (text values only).
CHECK_MAX_LENGTH_SQL = f"""
WITH {_CHECK_CTES}
SELECT path, column_name, count(*) FILTER (WHERE is_text AND length(value) > max_length) AS violations,
       1014 AS code
FROM rv WHERE max_length IS NOT NULL GROUP BY path, column_name
"""

# Nulls in columns declared not nullable, per checkable file.
CHECK_NOT_NULL_SQL = f"""
WITH {_CHECK_CTES}
SELECT path, column_name, count(*) FILTER (WHERE seen AND value IS NULL) AS violations, 1015 AS code
FROM rv WHERE NOT nullable GROUP BY path, column_name
"""

# Surplus copies of values in columns declared unique, per checkable file.
CHECK_UNIQUE_SQL = f"""
WITH {_CHECK_CTES}
SELECT path, column_name, count(value) - count(DISTINCT value) AS violations, 1016 AS code
FROM rv WHERE is_unique GROUP BY path, column_name
"""

REFERENCE_SQL.update({
    "resolve_dictionary": RESOLVE_DICTIONARY_SQL,
    "check_empty_files": CHECK_EMPTY_FILES_SQL,
    "check_extra_columns": CHECK_EXTRA_COLUMNS_SQL,
    "check_missing_columns": CHECK_MISSING_COLUMNS_SQL,
    "check_allowed_values": CHECK_ALLOWED_VALUES_SQL,
    "check_denied_values": CHECK_DENIED_VALUES_SQL,
    "check_max_length": CHECK_MAX_LENGTH_SQL,
    "check_not_null": CHECK_NOT_NULL_SQL,
    "check_unique": CHECK_UNIQUE_SQL,
})


# Text tests: a number, and a yyyy-MM-dd date with an optional time.
_NUM_RE = r"'[+-]?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?'"
_DATE_RE = r"'([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})(?:\.[0-9]+)?)?'"


def _num(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, {_NUM_RE}) THEN TRY_CAST({x} AS DOUBLE) END"


def _day(x: str) -> str:
    stamp = (f"try_strptime(regexp_extract({x}, {_DATE_RE}, 1) || ' ' || "
             f"coalesce(nullif(regexp_extract({x}, {_DATE_RE}, 2), ''), '00:00:00'), '%Y-%m-%d %H:%M:%S')")
    return f"CASE WHEN regexp_full_match({x}, {_DATE_RE}) THEN CAST({stamp} AS DATE) END"


def _bound_day(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) END")


def _beyond(kind: str) -> str:
    """SQL for 'the value lies beyond the min or max bound', per file format and family."""
    bound = "min_value" if kind == "min" else "max_value"
    op = "<" if kind == "min" else ">"
    return f"""CASE
      WHEN family = 'csv' AND data_type = 'number' THEN {_num('value')} {op} {_num(bound)}
      WHEN family = 'csv' AND data_type = 'date' THEN {_day('value')} {op} {_bound_day(bound)}
      WHEN family = 'number' AND data_type = 'number'
        THEN isnan(TRY_CAST(value AS DOUBLE)) OR TRY_CAST(value AS DOUBLE) {op} {_num(bound)}
      WHEN family = 'date' AND data_type = 'date'
        THEN CAST(CAST(value AS TIMESTAMP) AS DATE) {op} {_bound_day(bound)}
      ELSE false END"""


def _bound_ok(kind: str) -> str:
    bound = "min_value" if kind == "min" else "max_value"
    return (f"{bound} IS NOT NULL AND ((data_type = 'number' AND {_num(bound)} IS NOT NULL) "
            f"OR (data_type = 'date' AND {_bound_day(bound)} IS NOT NULL))")


# Values below the minimum, per checkable file and column.
CHECK_MIN_VALUE_SQL = f"""
WITH {_CHECK_CTES}
SELECT path, column_name, count(*) FILTER (WHERE coalesce({_beyond('min')}, false)) AS violations, 1012 AS code
FROM rv WHERE {_bound_ok('min')} GROUP BY path, column_name
"""

# Values above the maximum, per checkable file and column.
CHECK_MAX_VALUE_SQL = f"""
WITH {_CHECK_CTES}
SELECT path, column_name, count(*) FILTER (WHERE coalesce({_beyond('max')}, false)) AS violations, 1013 AS code
FROM rv WHERE {_bound_ok('max')} GROUP BY path, column_name
"""

# Columns whose values do not fit the declared type family.
CHECK_COLUMN_TYPES_SQL = f"""
WITH {_CHECK_CTES},
per AS (
  SELECT path, column_name, data_type, family, count(value) AS nn,
         count(*) FILTER (WHERE {_num('value')} IS NOT NULL) AS nums,
         count(*) FILTER (WHERE {_day('value')} IS NOT NULL) AS dates
  FROM rv WHERE data_type IS NOT NULL GROUP BY path, column_name, data_type, family
),
found AS (
  SELECT *, CASE WHEN family <> 'csv' THEN family WHEN nn = 0 THEN NULL WHEN nums = nn THEN 'number'
                 WHEN dates = nn THEN 'date' ELSE 'text' END AS found FROM per
)
SELECT path, column_name, data_type AS expected, found, 1007 AS code FROM found
WHERE (family = 'csv' AND data_type <> 'text' AND found IS NOT NULL AND found <> data_type)
   OR (family <> 'csv' AND found <> data_type)
"""


def _format_ok() -> str:
    regex = ("replace(replace(replace(replace(replace(replace(data_format, 'yyyy', '[0-9]{4}'), "
             "'MM', '[0-9]{2}'), 'dd', '[0-9]{2}'), 'HH', '[0-9]{2}'), 'mm', '[0-9]{2}'), 'ss', '[0-9]{2}')")
    # every letter group has a fixed width, so a group sits at the same offset in value and pattern
    def part(token: str, width: int, default: str) -> str:
        return (f"CASE WHEN strpos(data_format, '{token}') > 0 "
                f"THEN substr(value, strpos(data_format, '{token}'), {width}) ELSE '{default}' END")

    canonical = (f"{part('yyyy', 4, '2000')} || '-' || {part('MM', 2, '01')} || '-' || {part('dd', 2, '01')} || ' ' || "
                 f"{part('HH', 2, '00')} || ':' || {part('mm', 2, '00')} || ':' || {part('ss', 2, '00')}")
    return f"""CASE
      WHEN data_type = 'date' THEN regexp_full_match(value, {regex})
        AND try_strptime({canonical}, '%Y-%m-%d %H:%M:%S') IS NOT NULL
      WHEN data_type = 'number' AND data_format = '#0' THEN regexp_full_match(value, '-?[0-9]+')
      ELSE regexp_full_match(value, data_format) END"""


# Non-null values not matching the declared format (CSV values and typed text columns).
CHECK_DATA_FORMAT_SQL = f"""
WITH {_CHECK_CTES}
SELECT path, column_name,
       count(*) FILTER (WHERE value IS NOT NULL AND family IN ('csv', 'text') AND NOT ({_format_ok()}))
         AS violations,
       1017 AS code
FROM rv WHERE data_format IS NOT NULL GROUP BY path, column_name
"""

REFERENCE_SQL.update({
    "check_min_value": CHECK_MIN_VALUE_SQL,
    "check_max_value": CHECK_MAX_VALUE_SQL,
    "check_column_types": CHECK_COLUMN_TYPES_SQL,
    "check_data_format": CHECK_DATA_FORMAT_SQL,
})


# -- verdicts -------------------------------------------------------------------------------

_POSITIONS_SQL = f"WITH {_CHECK_CTES} SELECT path, column_name, pos FROM firstpos"
_ELIGIBLE_SQL = f"""
WITH {_CHECK_CTES}
SELECT path FROM checkable
WHERE path NOT IN (SELECT path FROM ({CHECK_EMPTY_FILES_SQL}))
  AND path NOT IN (SELECT path FROM ({CHECK_BLANK_COLUMNS_SQL}))
  AND path NOT IN (SELECT path FROM ({CHECK_DUPLICATE_COLUMNS_SQL}))
  AND path NOT IN (SELECT path FROM ({CHECK_EXTRA_COLUMNS_SQL}))
  AND path NOT IN (SELECT path FROM ({CHECK_MISSING_COLUMNS_SQL}))
"""

_VALUE_CHECKS = (
    (1010, CHECK_ALLOWED_VALUES_SQL), (1012, CHECK_MIN_VALUE_SQL), (1013, CHECK_MAX_VALUE_SQL),
    (1014, CHECK_MAX_LENGTH_SQL), (1011, CHECK_DENIED_VALUES_SQL), (1015, CHECK_NOT_NULL_SQL),
    (1016, CHECK_UNIQUE_SQL), (1017, CHECK_DATA_FORMAT_SQL),
)
_PRECEDENCE = (1001, 1009, 1005, 1006, 1004, 1008, 1002, 1003, 1007,
               1010, 1012, 1013, 1014, 1011, 1015, 1016, 1017)
_MESSAGES = {
    0: "file passed every check",
    1001: "path does not name a feed",
    1002: "column not in the data dictionary",
    1003: "dictionary column missing from the file",
    1004: "blank or unnamed header column",
    1005: "feed has no data dictionary",
    1006: "file has no data rows",
    1007: "column values do not fit the declared type",
    1008: "column name repeated in the header",
    1009: "file format differs from the expected format",
    1010: "value outside the allowed list",
    1011: "value on the denied list",
    1012: "value below the minimum",
    1013: "value above the maximum",
    1014: "value longer than the maximum length",
    1015: "null in a column that is not nullable",
    1016: "repeated value in a unique column",
    1017: "value does not match the declared format",
}

_value_candidates = "\nUNION ALL ".join(
    f"SELECT v.path, {code} AS code, r.ordinal AS sort_key, v.column_name FROM ({sql}) v "
    f"JOIN ({RESOLVE_DICTIONARY_SQL}) r USING (path, column_name) "
    f"WHERE v.violations > 0 AND v.path IN (SELECT path FROM eligible)"
    for code, sql in _VALUE_CHECKS
)

# The verdict of every listed file: its first failing code in precedence order, else 0.
VALIDATE_LANDING_ZONE_SQL = f"""
WITH routes AS ({ROUTE_FILES_SQL}),
eligible AS ({_ELIGIBLE_SQL}),
candidates AS (
  SELECT path, 1001 AS code, NULL::INTEGER AS sort_key, NULL::VARCHAR AS column_name FROM routes WHERE code <> 0
  UNION ALL SELECT path, 1009, NULL, NULL FROM ({CHECK_FILE_FORMAT_SQL})
  UNION ALL SELECT path, 1009, NULL, NULL FROM routes WHERE code = 0 AND file_format NOT IN ('csv', 'parquet')
  UNION ALL SELECT path, 1005, NULL, NULL FROM ({CHECK_DICTIONARY_DEFINED_SQL})
  UNION ALL SELECT path, 1006, NULL, NULL FROM ({CHECK_EMPTY_FILES_SQL})
  UNION ALL SELECT path, 1004, NULL, NULL FROM ({CHECK_BLANK_COLUMNS_SQL})
  UNION ALL SELECT path, 1008, first_ordinal, column_name FROM ({CHECK_DUPLICATE_COLUMNS_SQL})
  UNION ALL SELECT path, 1002, ordinal, column_name FROM ({CHECK_EXTRA_COLUMNS_SQL})
  UNION ALL SELECT path, 1003, ordinal, column_name FROM ({CHECK_MISSING_COLUMNS_SQL})
  UNION ALL SELECT t.path, 1007, CAST(q.pos AS INTEGER), t.column_name FROM ({CHECK_COLUMN_TYPES_SQL}) t
            JOIN ({_POSITIONS_SQL}) q USING (path, column_name)
  UNION ALL {_value_candidates}
),
ranked AS (
  SELECT path, arg_min(struct_pack(code := code, column_name := column_name),
                       [list_position({list(_PRECEDENCE)}, code), coalesce(sort_key, 0)]) AS f
  FROM candidates GROUP BY path
)
SELECT r.path, r.feed, coalesce(k.f.code, 0) AS code, k.f.column_name AS column_name,
       CASE coalesce(k.f.code, 0) {" ".join(f"WHEN {c} THEN '{m}'" for c, m in _MESSAGES.items())} END AS message
FROM routes r LEFT JOIN ranked k USING (path)
"""

REFERENCE_SQL["validate_landing_zone"] = VALIDATE_LANDING_ZONE_SQL

# Every status of every shipment with the time it held and its number of extracts.
SHIPMENT_STATUS_HISTORY_SQL = """
WITH e AS (SELECT shipment_id, extracted_at, max(status) AS status FROM shipments GROUP BY 1, 2),
m AS (SELECT *, row_number() OVER w = 1 OR status IS DISTINCT FROM lag(status) OVER w AS starts FROM e
      WINDOW w AS (PARTITION BY shipment_id ORDER BY extracted_at)),
v AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY shipment_id ORDER BY extracted_at) AS version FROM m),
g AS (SELECT shipment_id, max(status) AS status, min(extracted_at) AS valid_from, count(*) AS extracts
      FROM v GROUP BY shipment_id, version)
SELECT shipment_id, status, valid_from,
       lead(valid_from) OVER (PARTITION BY shipment_id ORDER BY valid_from) AS valid_upto, extracts
FROM g
"""

# Freight amounts in US dollars at the latest delivered rate on or before the booking day.
SHIPMENT_FREIGHT_USD_SQL = f"""
WITH c AS ({PARSE_LANDING_ROWS_SQL}),
w AS (
  SELECT path, line_no,
         first(value ORDER BY ordinal) FILTER (WHERE column_name = 'rate_date') AS rate_date,
         first(value ORDER BY ordinal) FILTER (WHERE column_name = 'currency') AS currency,
         first(value ORDER BY ordinal) FILTER (WHERE column_name = 'rate_to_usd') AS rate
  FROM c WHERE path IN (SELECT path FROM ({ROUTE_FILES_SQL}) WHERE feed = 'AMER_FIN_FX_RATES')
  GROUP BY path, line_no
),
r AS (
  SELECT coalesce(m.preferred, w.currency) AS code, TRY_CAST(w.rate_date AS DATE) AS rate_date,
         TRY_CAST(w.rate AS DOUBLE) AS rate, f.modified_at, w.path, w.line_no
  FROM w JOIN landing_files f USING (path) LEFT JOIN currency_map m ON w.currency = m.key
  WHERE w.currency IS NOT NULL AND regexp_full_match(w.rate_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
    AND regexp_full_match(w.rate, '[+-]?([0-9]+(\\.[0-9]+)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
),
best AS (
  SELECT code, rate_date, rate FROM r WHERE rate_date IS NOT NULL AND rate > 0 AND code <> 'USD'
  QUALIFY row_number() OVER (PARTITION BY code, rate_date ORDER BY modified_at DESC, path DESC, line_no DESC) = 1
),
s AS (
  SELECT shipment_id, extracted_at, coalesce(m.preferred, s.currency) AS code, freight_amount,
         CAST(booked_at AS DATE) AS booked_on
  FROM shipments s LEFT JOIN currency_map m ON s.currency = m.key
)
SELECT s.shipment_id, s.extracted_at, s.code AS currency_code, b.rate_date,
       s.freight_amount * CASE WHEN s.code = 'USD' THEN 1 ELSE b.rate END AS freight_usd
FROM s ASOF LEFT JOIN best b ON s.code = b.code AND s.booked_on >= b.rate_date
"""

_CHANGED = ("carrier_name", "country", "mode", "payment_terms", "credit_limit", "contact_email")
_cells = "\nUNION ALL ".join(
    f"SELECT DISTINCT snapshot_date, carrier_code, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM carrier_snapshots"
    for c in _CHANGED)

# Columns of each carrier whose values differ from those of the snapshot before.
CARRIER_CHANGES_BY_COLUMN_SQL = f"""
WITH cells AS ({_cells}),
sets AS (
  SELECT snapshot_date, carrier_code, column_name, bool_or(value IS NULL) AS has_null,
         coalesce(list(DISTINCT value ORDER BY value) FILTER (WHERE value IS NOT NULL), []) AS vals,
         coalesce(list(DISTINCT rtrim(value, ' ') ORDER BY rtrim(value, ' ')) FILTER (WHERE value IS NOT NULL), []) AS trimmed
  FROM cells GROUP BY ALL
),
dates AS (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev
          FROM (SELECT DISTINCT snapshot_date FROM carrier_snapshots))
SELECT n.snapshot_date, n.carrier_code, n.column_name,
       o.trimmed = n.trimmed AND o.has_null = n.has_null AS trailing_space_only, o.vals AS old_values, n.vals AS new_values
FROM sets n JOIN dates d USING (snapshot_date)
JOIN sets o ON o.snapshot_date = d.prev AND o.carrier_code = n.carrier_code AND o.column_name = n.column_name
WHERE o.vals <> n.vals OR o.has_null <> n.has_null
"""

REFERENCE_SQL.update({
    "shipment_status_history": SHIPMENT_STATUS_HISTORY_SQL,
    "shipment_freight_usd": SHIPMENT_FREIGHT_USD_SQL,
    "carrier_changes_by_column": CARRIER_CHANGES_BY_COLUMN_SQL,
})


def _business_date(path: str) -> str:
    """SQL for the date in a file's name, or null."""
    run = f"regexp_extract(string_split({path}, '/')[-1], '[0-9]+')"
    return f"CASE WHEN length({run}) = 8 THEN CAST(try_strptime({run}, '%Y%m%d') AS DATE) END"


# Runs of days for which a feed has no accepted file.
DELIVERY_GAPS_SQL = f"""
WITH v AS (SELECT feed, code, {_business_date('path')} AS day FROM ({VALIDATE_LANDING_ZONE_SQL}) WHERE feed IS NOT NULL),
f AS (SELECT feed, min(day) AS first FROM v GROUP BY feed HAVING min(day) IS NOT NULL),
c AS (SELECT feed, CAST(unnest(generate_series(first, (SELECT max(day) FROM v), INTERVAL 1 DAY)) AS DATE) AS day FROM f),
o AS (SELECT feed, day FROM c WHERE NOT EXISTS (SELECT 1 FROM v WHERE v.feed = c.feed AND v.day = c.day AND v.code = 0)),
r AS (SELECT feed, day, day - CAST(row_number() OVER (PARTITION BY feed ORDER BY day) AS INTEGER) AS run FROM o)
SELECT feed, min(day) AS gap_from, max(day) AS gap_upto,
       (SELECT count(*) FROM v WHERE v.feed = r.feed AND v.day BETWEEN min(r.day) AND max(r.day)) AS rejected_files
FROM r GROUP BY feed, run
"""

_shipment_texts = "\nUNION ALL ".join(
    f"SELECT 'GLOBAL_TMS_SHIPMENTS_DAILY', '{c}', {c} FROM shipments"
    for c in ("carrier_code", "mode", "origin_port", "dest_port", "currency", "status", "customer_ref", "remarks"))

# Columns that have at least nine tenths of their values in common with another.
FIND_COLUMN_REFERENCES_SQL = f"""
WITH c AS (
  SELECT DISTINCT * FROM (
    SELECT r.feed, p.column_name, p.value FROM ({PARSE_LANDING_ROWS_SQL}) p JOIN ({ROUTE_FILES_SQL}) r USING (path)
    WHERE NOT regexp_full_match(p.column_name, '\\s*')
    UNION ALL {_shipment_texts}
  ) WHERE value IS NOT NULL
),
n AS (SELECT feed, column_name, count(*) AS distinct_values FROM c GROUP BY ALL),
m AS (SELECT a.feed, a.column_name, b.feed AS ref_feed, b.column_name AS ref_column, count(*) AS matched_values
      FROM c a JOIN c b ON a.value = b.value AND (a.feed, a.column_name) <> (b.feed, b.column_name) GROUP BY ALL)
SELECT m.feed, m.column_name, ref_feed, ref_column, distinct_values, matched_values
FROM m JOIN n USING (feed, column_name) WHERE 10 * matched_values >= 9 * distinct_values
"""

REFERENCE_SQL.update({
    "delivery_gaps": DELIVERY_GAPS_SQL,
    "find_column_references": FIND_COLUMN_REFERENCES_SQL,
})
