"""DuckDB SQL stating the expected result of queries whose answer SQL can give
directly. Each statement reads the input tables as views named after them
(statement_rows, bankraw, clientraw, file_manifest, ...)."""

# The two statement marker rows.
_MARKERS = "('Plus Unreconciled Statement Lines', 'Total Unreconciled Statement Lines')"

STATEMENT_MARKERS = f"""
WITH g AS (SELECT DISTINCT ON (source_file, sheet, row_no) source_file, sheet, row_no, cells
           FROM statement_rows),
m AS (SELECT source_file, sheet, row_no,
             row_number() OVER (PARTITION BY source_file, sheet ORDER BY row_no) AS rn
      FROM g WHERE row_no > 1 AND cells[1] IN {_MARKERS})
SELECT s.source_file, s.sheet, count(m.row_no) AS marker_rows,
       min(CASE WHEN m.rn = 1 THEN m.row_no END) AS first_marker,
       min(CASE WHEN m.rn = 2 THEN m.row_no END) AS second_marker,
       count(m.row_no) >= 2 AS ok
FROM (SELECT DISTINCT source_file, sheet FROM g) s
LEFT JOIN m ON m.source_file = s.source_file AND m.sheet = s.sheet
GROUP BY s.source_file, s.sheet
"""

_SECTION_BOUNDS = f"""
g AS (SELECT DISTINCT ON (source_file, sheet, row_no) source_file, sheet, row_no, cells
      FROM statement_rows),
m AS (SELECT source_file, sheet, row_no,
             row_number() OVER (PARTITION BY source_file, sheet ORDER BY row_no) AS rn
      FROM g WHERE row_no > 1 AND cells[1] IN {_MARKERS}),
b AS (SELECT source_file, sheet, min(CASE WHEN rn = 1 THEN row_no END) AS lo,
             min(CASE WHEN rn = 2 THEN row_no END) AS hi
      FROM m GROUP BY source_file, sheet HAVING count(*) >= 2),
w AS (SELECT source_file, sheet, max(len(cells)) AS width FROM g GROUP BY source_file, sheet)
"""

STATEMENT_SECTIONS = f"""
WITH {_SECTION_BOUNDS}
SELECT g.source_file, g.sheet, g.row_no, g.cells
FROM g JOIN b ON g.source_file = b.source_file AND g.sheet = b.sheet
WHERE g.row_no > b.lo AND g.row_no < b.hi
"""

NAMED_STATEMENT_COLUMNS = f"""
WITH {_SECTION_BOUNDS}
SELECT g.source_file, g.sheet, g.row_no, g.cells[1] AS date, g.cells[2] AS unnamed1,
       g.cells[3] AS transaction, g.cells[4] AS amount
FROM g JOIN b ON g.source_file = b.source_file AND g.sheet = b.sheet
JOIN w ON g.source_file = w.source_file AND g.sheet = w.sheet
WHERE g.row_no > b.lo AND g.row_no < b.hi AND w.width = 4
"""

SPACERLESS_STATEMENT_COLUMNS = f"""
WITH {_SECTION_BOUNDS}
SELECT g.source_file, g.sheet, g.row_no, g.cells[1] AS date,
       g.cells[3] AS transaction, g.cells[4] AS amount
FROM g JOIN b ON g.source_file = b.source_file AND g.sheet = b.sheet
JOIN w ON g.source_file = w.source_file AND g.sheet = w.sheet
WHERE g.row_no > b.lo AND g.row_no < b.hi AND w.width = 4
"""

TABLE_ROW_COUNTS = """
SELECT 'bankraw' AS table_name, count(*) AS row_count, count(*) = 0 AS is_empty FROM bankraw
UNION ALL
SELECT 'clientraw', count(*), count(*) = 0 FROM clientraw
"""

DUPLICATE_KEYS = """
SELECT 'bankraw' AS table_name, date, description, amount, count(*) AS copies,
       list(id ORDER BY id) AS ids
FROM bankraw WHERE date IS NOT NULL AND description IS NOT NULL AND amount IS NOT NULL
GROUP BY date, description, amount HAVING count(*) > 1
UNION ALL
SELECT 'clientraw', date, description, amount, count(*), list(id ORDER BY id)
FROM clientraw WHERE date IS NOT NULL AND description IS NOT NULL AND amount IS NOT NULL
GROUP BY date, description, amount HAVING count(*) > 1
"""

HIGHEST_ID_PER_KEY_NULLS_EQUAL = """
SELECT id, date, description, amount, counterpart_coding, talos_name FROM clientraw
QUALIFY row_number() OVER (PARTITION BY date, description, amount ORDER BY id DESC) = 1
"""

CLIENT_LEDGER_ROWS = """
SELECT id, date, description, amount, counterpart_coding, talos_name FROM clientraw
"""

CLIENT_LEDGER_WITH_MONTH = """
SELECT id, date, description, amount, counterpart_coding, talos_name,
       strftime(date, '%Y-%m') AS month
FROM clientraw
"""

LEDGER_TABLE_SHAPES = """
SELECT * FROM (VALUES
  ('bankraw', ['id', 'date', 'description', 'amount'], (SELECT count(*) FROM bankraw)),
  ('bankrawstg', ['id', 'date', 'description', 'amount'], 0),
  ('clientraw', ['id', 'date', 'description', 'amount', 'counterpart_coding', 'talos_name'],
   (SELECT count(*) FROM clientraw)),
  ('clientrawstg', ['id', 'date', 'description', 'amount', 'counterpart_coding', 'talos_name'], 0),
  ('clientprocessed', ['id', 'date', 'description', 'amount', 'coding', 'entity', 'name'], 0),
  ('clientprocessedstg', ['id', 'date', 'description', 'amount', 'coding', 'entity', 'name'], 0)
) t(table_name, column_names, row_count)
"""

REPEATED_CHECKSUMS = """
SELECT checksum, count(*) AS deliveries,
       list_sort(list(DISTINCT source_file)) AS source_files,
       min(delivered_at) AS first_delivered_at, max(delivered_at) AS last_delivered_at,
       list_sort(list(DISTINCT load_no)) AS load_nos
FROM file_manifest GROUP BY checksum HAVING count(*) > 1
"""

LATE_DELIVERIES = """
WITH s AS (SELECT load_no, min(delivered_at) AS start FROM file_manifest GROUP BY load_no)
SELECT m.load_no, m.source_file, m.feed, m.delivered_at,
       (epoch_us(m.delivered_at) - epoch_us(s.start)) / 3600000000.0 AS hours_late
FROM file_manifest m JOIN s USING (load_no)
WHERE (epoch_us(m.delivered_at) - epoch_us(s.start)) / 3600000000.0 > 24
"""

_RANKED_SIDES = """
b AS (SELECT id, date, amount, description,
             row_number() OVER (PARTITION BY date, amount ORDER BY id) AS rk
      FROM bankraw WHERE amount IS NOT NULL),
c AS (SELECT id, date, amount, description,
             row_number() OVER (PARTITION BY date, amount ORDER BY id) AS rk
      FROM clientraw WHERE amount IS NOT NULL),
p AS (SELECT b.id AS bank_id, c.id AS client_id, b.date, b.amount,
             b.description AS bank_description, c.description AS client_description
      FROM b JOIN c ON b.date = c.date AND b.amount = c.amount AND b.rk = c.rk)
"""

EXACT_PAIRS = f"""
WITH {_RANKED_SIDES}
SELECT * FROM p
"""

UNPAIRED_ROWS = f"""
WITH {_RANKED_SIDES}
SELECT 'bank' AS side, id, date, description, amount FROM bankraw
WHERE id NOT IN (SELECT bank_id FROM p)
UNION ALL
SELECT 'client', id, date, description, amount FROM clientraw
WHERE id NOT IN (SELECT client_id FROM p)
"""

MONTHLY_RECONCILIATION = f"""
WITH {_RANKED_SIDES},
t AS (SELECT 'bank' AS side, date, amount, id IN (SELECT bank_id FROM p) AS matched FROM bankraw
      UNION ALL
      SELECT 'client', date, amount, id IN (SELECT client_id FROM p) FROM clientraw)
SELECT strftime(date, '%Y-%m') AS month, side, count(*) AS rows,
       count(*) FILTER (WHERE matched) AS matched_rows,
       count(*) FILTER (WHERE NOT matched) AS unmatched_rows,
       coalesce(sum(amount) FILTER (WHERE NOT matched), 0.0) AS unmatched_amount,
       count(*) FILTER (WHERE amount IS NULL) AS null_amount_rows
FROM t GROUP BY 1, 2
"""


ENTITY_AMOUNT_OUTLIERS = """
WITH r AS (SELECT id, talos_name, amount FROM clientraw
           WHERE talos_name IS NOT NULL AND amount IS NOT NULL AND isfinite(amount)),
m AS (SELECT talos_name, median(amount) AS median FROM r GROUP BY talos_name),
d AS (SELECT r.*, m.median, abs(r.amount - m.median) AS dev FROM r JOIN m USING (talos_name)),
a AS (SELECT talos_name, median(dev) AS mad FROM d GROUP BY talos_name)
SELECT d.id, d.talos_name, d.amount, d.median, a.mad FROM d JOIN a USING (talos_name)
WHERE a.mad > 0 AND d.dev > 10 * a.mad
"""

UNUSUAL_CODINGS = """
WITH r AS (SELECT nullif(talos_name, 'nan') AS entity, strftime(date, '%Y-%m') AS month, description, counterpart_coding
           FROM clientraw WHERE counterpart_coding <> 'nan'),
c AS (SELECT description, counterpart_coding, count(*) AS n FROM r GROUP BY ALL),
u AS (SELECT description, counterpart_coding, n = max(n) OVER (PARTITION BY description) AS usual FROM c)
SELECT entity, month, count(*) AS coded_rows, count(*) FILTER (NOT usual) AS drifted_rows,
       count(*) FILTER (NOT usual) / count(*) AS drift_share
FROM r JOIN u USING (description, counterpart_coding) GROUP BY entity, month
"""

ORACLE_SQL: dict[str, str] = {
    "client_coding_drift": UNUSUAL_CODINGS,
    "check_statement_markers": STATEMENT_MARKERS,
    "slice_statement_sections": STATEMENT_SECTIONS,
    "name_statement_columns": NAMED_STATEMENT_COLUMNS,
    "drop_spacer_column": SPACERLESS_STATEMENT_COLUMNS,
    "count_table_rows": TABLE_ROW_COUNTS,
    "check_unique_keys": DUPLICATE_KEYS,
    "dedup_ranked": HIGHEST_ID_PER_KEY_NULLS_EQUAL,
    "read_ledger_table": CLIENT_LEDGER_ROWS,
    "copy_ledger_table": CLIENT_LEDGER_ROWS,
    "export_ledger_by_month": CLIENT_LEDGER_WITH_MONTH,
    "ensure_ledger_tables": LEDGER_TABLE_SHAPES,
    "duplicate_deliveries_report": REPEATED_CHECKSUMS,
    "late_deliveries_report": LATE_DELIVERIES,
    "flag_unusual_amounts": ENTITY_AMOUNT_OUTLIERS,
}
