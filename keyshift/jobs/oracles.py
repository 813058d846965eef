"""SQL (DuckDB dialect) stating what each account job returns.

Each constant is one SELECT over the estate tables registered as views under their names; the
tests run it in DuckDB and compare its rows with the Spark job's output in any order. JSON
validity uses DuckDB's ``json_valid``, which is more lenient than RFC 8259 (it accepts NaN and
trailing commas); rows where that matters are listed by the tests.
"""

# Columns of replica_accounts, in declared order.
REPLICA_COLUMNS = (
    "account_id, handle, display_name, email, balance, credit_limit, is_active, avatar, "
    "settings, tags, created_at, updated_at, birth_date, region, replicated_at")

# The eu-central batch and the rows of it that break the replica's declarations.
EU_CENTRAL_OK = """
WITH b AS (SELECT account_id, handle, display_name, balance, created_at, region
           FROM accounts WHERE region = 'eu-central'),
ok AS (SELECT * FROM b WHERE NOT coalesce(account_id IS NULL OR handle IS NULL
       OR created_at IS NULL OR region IS NULL OR length(handle) > 64
       OR length(display_name) > 1024 OR length(region) > 16, false))"""

EU_CENTRAL_AS_REPLICA_ROW = (
    "ok.account_id, ok.handle, ok.display_name, NULL::VARCHAR AS email, ok.balance, "
    "NULL::DOUBLE AS credit_limit, NULL::BOOLEAN AS is_active, NULL::BLOB AS avatar, "
    "NULL::VARCHAR AS settings, NULL::VARCHAR[] AS tags, ok.created_at, "
    "NULL::TIMESTAMPTZ AS updated_at, NULL::DATE AS birth_date, ok.region, "
    "NULL::TIMESTAMPTZ AS replicated_at")

MODE_INSERT_SQL = EU_CENTRAL_OK + f"""
SELECT * FROM replica_accounts
UNION ALL
SELECT {EU_CENTRAL_AS_REPLICA_ROW} FROM ok
WHERE NOT EXISTS (SELECT 1 FROM replica_accounts r WHERE r.account_id = ok.account_id)"""

EU_CENTRAL_UPDATED_REPLICA = """
SELECT r.account_id,
  CASE WHEN ok.account_id IS NULL THEN r.handle ELSE ok.handle END AS handle,
  CASE WHEN ok.account_id IS NULL THEN r.display_name ELSE ok.display_name END AS display_name,
  r.email,
  CASE WHEN ok.account_id IS NULL THEN r.balance ELSE ok.balance END AS balance,
  r.credit_limit, r.is_active, r.avatar, r.settings, r.tags,
  CASE WHEN ok.account_id IS NULL THEN r.created_at ELSE ok.created_at END AS created_at,
  r.updated_at, r.birth_date,
  CASE WHEN ok.account_id IS NULL THEN r.region ELSE ok.region END AS region,
  r.replicated_at
FROM replica_accounts r LEFT JOIN ok ON r.account_id = ok.account_id"""

MODE_UPDATE_SQL = EU_CENTRAL_OK + EU_CENTRAL_UPDATED_REPLICA

MODE_UPSERT_SQL = EU_CENTRAL_OK + EU_CENTRAL_UPDATED_REPLICA + f"""
UNION ALL
SELECT {EU_CENTRAL_AS_REPLICA_ROW} FROM ok
WHERE NOT EXISTS (SELECT 1 FROM replica_accounts r WHERE r.account_id = ok.account_id)"""

MODE_REPLACE_SQL = EU_CENTRAL_OK + f"""
SELECT * FROM replica_accounts r
WHERE NOT EXISTS (SELECT 1 FROM ok WHERE ok.account_id = r.account_id)
UNION ALL
SELECT {EU_CENTRAL_AS_REPLICA_ROW} FROM ok"""

MODE_DELETE_SQL = """
SELECT * FROM replica_accounts r
WHERE NOT EXISTS (SELECT 1 FROM accounts a
                  WHERE a.region = 'eu-central' AND a.account_id = r.account_id)"""

EU_CENTRAL_CLASSIFIED = """
WITH b AS (SELECT account_id, handle, display_name, balance, created_at, region
           FROM accounts WHERE region = 'eu-central'),
c AS (SELECT b.account_id,
        coalesce(account_id IS NULL OR handle IS NULL OR created_at IS NULL OR region IS NULL
          OR length(handle) > 64 OR length(display_name) > 1024 OR length(region) > 16,
          false) AS bad,
        EXISTS (SELECT 1 FROM replica_accounts r WHERE r.account_id = b.account_id) AS ex
      FROM b)"""

OUTCOME_COUNTS_SQL = EU_CENTRAL_CLASSIFIED + """
SELECT 'INSERT' AS mode, CASE WHEN bad THEN 'BAD_VALUE' WHEN ex THEN 'ALREADY_EXISTS'
       ELSE 'applied' END AS outcome, count(*) AS rows FROM c GROUP BY ALL
UNION ALL
SELECT 'UPDATE', CASE WHEN bad THEN 'BAD_VALUE' WHEN NOT ex THEN 'NOT_FOUND' ELSE 'applied' END,
       count(*) FROM c GROUP BY ALL
UNION ALL
SELECT 'INSERT_OR_UPDATE', CASE WHEN bad THEN 'BAD_VALUE' ELSE 'applied' END, count(*)
FROM c GROUP BY ALL
UNION ALL
SELECT 'REPLACE', CASE WHEN bad THEN 'BAD_VALUE' ELSE 'applied' END, count(*) FROM c GROUP BY ALL
UNION ALL
SELECT 'DELETE', 'applied', count(*) FROM c GROUP BY ALL"""

REJECTED_ROWS_INSERT_SQL = EU_CENTRAL_CLASSIFIED + """
SELECT account_id, CASE WHEN bad THEN 'BAD_VALUE' ELSE 'ALREADY_EXISTS' END AS reason
FROM c WHERE bad OR ex"""

REJECTED_ROWS_UPDATE_SQL = EU_CENTRAL_CLASSIFIED + """
SELECT account_id, CASE WHEN bad THEN 'BAD_VALUE' ELSE 'NOT_FOUND' END AS reason
FROM c WHERE bad OR NOT ex"""

# Image columns of an account, in declared order.
ACCOUNT_IMAGE_COLUMNS = (
    "handle, display_name, email, balance, credit_limit, is_active, avatar, settings, tags, "
    "login_days, created_at, updated_at, birth_date, region")

SNAPSHOT_AS_OF_SQL = f"""
SELECT account_id, {ACCOUNT_IMAGE_COLUMNS} FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id
                               ORDER BY commit_ts DESC, change_seq DESC) AS rn
  FROM account_versions WHERE commit_ts <= TIMESTAMPTZ '2026-03-01 00:00:00+00')
WHERE rn = 1 AND NOT deleted"""

SNAPSHOT_CURRENT_SQL = f"""
SELECT account_id, {ACCOUNT_IMAGE_COLUMNS} FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id
                               ORDER BY commit_ts DESC, change_seq DESC) AS rn
  FROM account_versions)
WHERE rn = 1 AND NOT deleted"""

CLEAN_CHANGE_LOG_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY change_seq) AS rn FROM account_versions)
WHERE rn = 1"""

LIVE_KEYS_PER_MONTH_END_SQL = """
WITH t AS (SELECT unnest(generate_series(TIMESTAMPTZ '2025-02-01 00:00:00+00',
                                         TIMESTAMPTZ '2026-07-01 00:00:00+00',
                                         INTERVAL 1 MONTH)) AS as_of),
j AS (SELECT t.as_of, v.deleted,
        row_number() OVER (PARTITION BY t.as_of, v.account_id
                           ORDER BY v.commit_ts DESC, v.change_seq DESC) AS rn
      FROM t JOIN account_versions v ON v.commit_ts <= t.as_of),
c AS (SELECT as_of, count(*) FILTER (WHERE NOT deleted) AS live_keys,
             count(*) FILTER (WHERE deleted) AS tombstoned_keys
      FROM j WHERE rn = 1 GROUP BY as_of)
SELECT t.as_of, coalesce(c.live_keys, 0) AS live_keys,
       coalesce(c.tombstoned_keys, 0) AS tombstoned_keys
FROM t LEFT JOIN c ON t.as_of = c.as_of"""

FILTERED_PROJECTION_SQL = (
    "SELECT account_id, handle, region FROM accounts WHERE balance > 1000")

COMPUTED_COLUMNS_SQL = (
    "SELECT account_id, credit_limit * 100 AS credit_limit, 'imported' AS region, "
    "replace(email, '@example.com', '@example.org') AS email FROM accounts")

ACTIVE_EU_ACCOUNTS_SQL = (
    "SELECT account_id, region, balance FROM accounts "
    "WHERE is_active = true AND region LIKE 'eu-%'")

LEDGER_TOTALS_SQL = (
    "SELECT a.account_id, SUM(l.amount) AS balance FROM accounts a "
    "JOIN ledger_entries l ON a.account_id = l.account_id GROUP BY a.account_id")

APPROVED_KEYS = (
    "SELECT account_id FROM closure_requests "
    "WHERE lower(trim(status)) = 'approved' AND account_id IS NOT NULL")

DELETE_CLOSED_ACCOUNTS_SQL = (
    f"SELECT * FROM accounts WHERE account_id NOT IN ({APPROVED_KEYS})")

CASCADE_DELETE_LEDGER_SQL = (
    f"SELECT * FROM ledger_entries WHERE account_id NOT IN ({APPROVED_KEYS})")

PURGE_OLD_LEDGER_ENTRIES_SQL = (
    "SELECT * FROM ledger_entries WHERE posted_at >= TIMESTAMPTZ '2025-04-01 00:00:00+00'")

DELETE_KEYS_WRONG_ORDER_SQL = """
SELECT * FROM ledger_entries l
WHERE NOT EXISTS (SELECT 1 FROM ledger_entries r WHERE r.kind = 'reversal'
                  AND l.account_id = r.entry_no AND l.entry_no = r.account_id)"""

BUILD_DELETE_KEYS_SQL = (
    "SELECT account_id, entry_no, 'delete(ledger_entries{[' || account_id || ',' || entry_no "
    "|| ']})' AS rendered FROM ledger_entries WHERE kind = 'reversal'")

COPY_LEDGER_SQL = "SELECT * FROM ledger_entries"

REKEY_LEDGER_SQL = (
    "SELECT account_id, entry_no * 100 AS entry_no, amount, currency, kind, posted_at, "
    "value_date, replace(memo, 'batch', 'bulk') AS memo, ref_hash, meta, labels "
    "FROM ledger_entries")

CARRY_ARRAYS_SQL = "SELECT account_id, tags, login_days FROM accounts"

CARRY_SCALAR_TYPES_SQL = (
    "SELECT account_id, handle, display_name, email, balance, credit_limit, is_active, avatar, "
    "created_at, updated_at, birth_date, region FROM accounts")

ALL_ACCOUNTS_SQL = "SELECT * FROM accounts"

# Accounts' 14 shared columns that meet the replica's declarations.
SHARED_OK = """
WITH ok AS (SELECT account_id, handle, display_name, email, balance, credit_limit, is_active,
       avatar, settings, tags, created_at, updated_at, birth_date, region FROM accounts
  WHERE NOT coalesce(account_id IS NULL OR handle IS NULL OR created_at IS NULL
       OR region IS NULL OR length(handle) > 64 OR length(display_name) > 1024
       OR length(email) > 320 OR length(region) > 16
       OR (settings IS NOT NULL AND NOT json_valid(settings)), false))"""

COPY_ACCOUNTS_TO_REPLICA_SQL = SHARED_OK + """
SELECT ok.*, r.replicated_at FROM ok LEFT JOIN replica_accounts r
  ON r.account_id = ok.account_id
UNION ALL
SELECT * FROM replica_accounts r
WHERE NOT EXISTS (SELECT 1 FROM ok WHERE ok.account_id = r.account_id)"""

COPY_ACCOUNTS_INSERT_ONLY_SQL = SHARED_OK + """
SELECT * FROM replica_accounts
UNION ALL
SELECT ok.*, NULL::TIMESTAMPTZ AS replicated_at FROM ok
WHERE NOT EXISTS (SELECT 1 FROM replica_accounts r WHERE r.account_id = ok.account_id)"""

REPLACE_REPLICA_FROM_ACCOUNTS_SQL = """
WITH ok AS (SELECT account_id, handle, display_name, balance, is_active, settings, created_at,
       region FROM accounts
  WHERE NOT coalesce(account_id IS NULL OR handle IS NULL OR created_at IS NULL
       OR region IS NULL OR length(handle) > 64 OR length(display_name) > 1024
       OR length(region) > 16 OR (settings IS NOT NULL AND NOT json_valid(settings)), false))
SELECT * FROM replica_accounts r
WHERE NOT EXISTS (SELECT 1 FROM ok WHERE ok.account_id = r.account_id)
UNION ALL
SELECT account_id, handle, display_name, NULL::VARCHAR, balance, NULL::DOUBLE, is_active,
       NULL::BLOB, settings, NULL::VARCHAR[], created_at, NULL::TIMESTAMPTZ, NULL::DATE, region,
       NULL::TIMESTAMPTZ FROM ok"""

VERIFY_COPY_SQL = """
SELECT coalesce(a.account_id, r.account_id) AS account_id,
  CASE WHEN r.account_id IS NULL THEN 'missing' WHEN a.account_id IS NULL THEN 'orphan'
       ELSE 'different' END AS status,
  CASE WHEN a.account_id IS NULL OR r.account_id IS NULL THEN []::VARCHAR[] ELSE
  list_filter([
    CASE WHEN a.handle IS DISTINCT FROM r.handle THEN 'handle' END,
    CASE WHEN a.display_name IS DISTINCT FROM r.display_name THEN 'display_name' END,
    CASE WHEN a.email IS DISTINCT FROM r.email THEN 'email' END,
    CASE WHEN a.balance IS DISTINCT FROM r.balance THEN 'balance' END,
    CASE WHEN a.credit_limit IS DISTINCT FROM r.credit_limit THEN 'credit_limit' END,
    CASE WHEN a.is_active IS DISTINCT FROM r.is_active THEN 'is_active' END,
    CASE WHEN a.avatar IS DISTINCT FROM r.avatar THEN 'avatar' END,
    CASE WHEN a.settings IS DISTINCT FROM r.settings THEN 'settings' END,
    CASE WHEN a.tags IS DISTINCT FROM r.tags THEN 'tags' END,
    CASE WHEN a.created_at IS DISTINCT FROM r.created_at THEN 'created_at' END,
    CASE WHEN a.updated_at IS DISTINCT FROM r.updated_at THEN 'updated_at' END,
    CASE WHEN a.birth_date IS DISTINCT FROM r.birth_date THEN 'birth_date' END,
    CASE WHEN a.region IS DISTINCT FROM r.region THEN 'region' END], lambda x: x IS NOT NULL) END
  AS differing_columns
FROM accounts a FULL JOIN replica_accounts r ON a.account_id = r.account_id
WHERE a.account_id IS NULL OR r.account_id IS NULL
   OR (a.handle, a.display_name, a.email, a.balance, a.credit_limit, a.is_active, a.avatar,
       a.settings, a.tags, a.created_at, a.updated_at, a.birth_date, a.region)
      IS DISTINCT FROM
      (r.handle, r.display_name, r.email, r.balance, r.credit_limit, r.is_active, r.avatar,
       r.settings, r.tags, r.created_at, r.updated_at, r.birth_date, r.region)"""

CONVERT_IMPORT_VALUES_SQL = r"""
WITH t AS (SELECT import_id,
  regexp_replace(balance_text, '^\s+|\s+$', '', 'g') AS bt,
  lower(regexp_replace(is_active_text, '^\s+|\s+$', '', 'g')) AS act
  FROM account_imports),
c AS (SELECT import_id,
  CASE WHEN bt IS NULL OR bt = '' THEN NULL
       WHEN regexp_full_match(bt, '-?[0-9]+(\.[0-9]{1,9})?') THEN TRY_CAST(bt AS DECIMAL(38,9))
       END AS balance,
  (bt IS NULL OR bt = '' OR (regexp_full_match(bt, '-?[0-9]+(\.[0-9]{1,9})?')
       AND TRY_CAST(bt AS DECIMAL(38,9)) IS NOT NULL)) AS b_ok,
  CASE WHEN act = 'true' THEN true WHEN act = 'false' THEN false END AS is_active,
  (act IS NULL OR act IN ('true', 'false')) AS a_ok
  FROM t)
SELECT import_id, CASE WHEN b_ok THEN balance END AS balance,
       CASE WHEN a_ok THEN is_active END AS is_active,
       CASE WHEN b_ok AND a_ok THEN NULL ELSE 'BAD_VALUE' END AS error
FROM c"""

BIND_BY_NAME_SQL = """
WITH ok AS (SELECT account_id, handle, region FROM accounts WHERE region = 'ap-east'
            AND NOT coalesce(handle IS NULL OR length(handle) > 64 OR length(region) > 16,
                             false))
SELECT r.account_id, CASE WHEN ok.account_id IS NULL THEN r.handle ELSE ok.handle END AS handle,
       r.display_name, r.email, r.balance, r.credit_limit, r.is_active, r.avatar, r.settings,
       r.tags, r.created_at, r.updated_at, r.birth_date,
       CASE WHEN ok.account_id IS NULL THEN r.region ELSE ok.region END AS region,
       r.replicated_at
FROM replica_accounts r LEFT JOIN ok ON ok.account_id = r.account_id"""

CARRY_NULLS_SQL = """
SELECT r.account_id, r.handle, r.display_name,
  CASE WHEN s.account_id IS NULL THEN r.email END AS email,
  r.balance, r.credit_limit, r.is_active, r.avatar, r.settings,
  CASE WHEN s.account_id IS NULL THEN r.tags END AS tags,
  r.created_at, r.updated_at,
  CASE WHEN s.account_id IS NULL THEN r.birth_date END AS birth_date,
  r.region, r.replicated_at
FROM replica_accounts r
LEFT JOIN (SELECT account_id FROM accounts WHERE region = 'sa-east') s
  ON s.account_id = r.account_id"""

IN_PLACE_UPDATE_ONCE_SQL = (
    "SELECT * REPLACE (credit_limit * 2 AS credit_limit) FROM accounts")

BACKFILL_DISPLAY_NAMES_SQL = (
    "SELECT * REPLACE (replace(display_name, '  ', ' ') AS display_name) FROM accounts")

BACKFILL_BALANCES_FROM_LEDGER_SQL = """
SELECT a.* REPLACE (CASE WHEN t.account_id IS NULL THEN a.balance ELSE t.balance END
                    AS balance)
FROM accounts a LEFT JOIN (
  SELECT account_id, sum(amount) AS balance FROM ledger_entries GROUP BY account_id) t
  ON t.account_id = a.account_id"""

# Live state at the recovery time, with the accounts declaration (handle, created_at NOT NULL).
RECOVERY_STATE = f"""
WITH s AS (SELECT account_id, {ACCOUNT_IMAGE_COLUMNS} FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id
                               ORDER BY commit_ts DESC, change_seq DESC) AS rn
  FROM account_versions WHERE commit_ts <= TIMESTAMPTZ '2026-03-01 00:00:00+00')
  WHERE rn = 1 AND NOT deleted),
ok AS (SELECT * FROM s WHERE handle IS NOT NULL AND created_at IS NOT NULL)"""

POINT_IN_TIME_RECOVERY_SQL = RECOVERY_STATE + """
SELECT * FROM ok
UNION ALL
SELECT * FROM accounts a WHERE NOT EXISTS (SELECT 1 FROM ok WHERE ok.account_id = a.account_id)"""

RECOVER_DELETED_ACCOUNTS_SQL = RECOVERY_STATE + """
SELECT * FROM accounts
UNION ALL
SELECT * FROM ok WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = ok.account_id)"""

RECOVER_COLUMNS_AS_OF_SQL = RECOVERY_STATE + """
SELECT a.* REPLACE (CASE WHEN s.account_id IS NULL THEN a.balance ELSE s.balance END AS balance,
                    CASE WHEN s.account_id IS NULL THEN a.credit_limit ELSE s.credit_limit END
                    AS credit_limit)
FROM accounts a LEFT JOIN s ON s.account_id = a.account_id"""

ROLLBACK_TO_TIMESTAMP_SQL = RECOVERY_STATE + """
SELECT * FROM ok
UNION ALL
SELECT a.* FROM accounts a JOIN s ON s.account_id = a.account_id
WHERE NOT EXISTS (SELECT 1 FROM ok WHERE ok.account_id = a.account_id)"""

COMPETING_JOBS_SQL = """
SELECT * REPLACE (credit_limit * 2 AS credit_limit) FROM accounts WHERE account_id NOT IN (
  SELECT account_id FROM closure_requests WHERE account_id IS NOT NULL
  AND lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) = 'approved')"""

TRIMMED_HISTORY_SQL = """
WITH once AS (SELECT DISTINCT ON (change_seq) * FROM account_versions),
ranked AS (SELECT *, row_number() OVER (PARTITION BY account_id, commit_ts <= '2026-03-01'
                                        ORDER BY commit_ts DESC, change_seq DESC) AS n FROM once)
SELECT * EXCLUDE (n) FROM ranked
WHERE commit_ts > '2026-03-01' OR (n = 1 AND NOT deleted)"""

CARRY_JSON_TEXT_SQL = """
SELECT a.account_id, CASE WHEN NOT json_valid(a.settings) THEN 'BAD_VALUE'
    WHEN r.account_id IS NULL THEN 'NOT_FOUND' ELSE 'applied' END AS outcome,
    CASE outcome WHEN 'applied' THEN a.settings ELSE r.settings END AS stored_settings
FROM accounts a LEFT JOIN replica_accounts r ON a.account_id = r.account_id"""

UNKNOWN_COLUMNS_SQL = "SELECT account_id, 'UNKNOWN_COLUMN', true FROM accounts"

BAD_KEYS_SQL = """
SELECT 1, count(*), count(*), 'BAD_KEY' FROM accounts
UNION ALL SELECT 2, count(*), count(*), 'BAD_KEY' FROM ledger_entries"""

BAD_VALUES_SQL = """
SELECT account_id, 'BAD_VALUE', list_filter([
    CASE WHEN length(handle) > 64 THEN 'handle' END,
    CASE WHEN length(display_name) > 1024 THEN 'display_name' END,
    CASE WHEN length(email) > 320 THEN 'email' END,
    CASE WHEN NOT json_valid(settings) THEN 'settings' END,
    CASE WHEN length(region) > 16 THEN 'region' END], lambda x: x IS NOT NULL) AS bad_columns
FROM accounts WHERE len(bad_columns) > 0"""

MISSING_REQUIRED_SQL = "SELECT account_id, 'BAD_VALUE' FROM accounts"

EMPTY_BATCH_SQL = """
SELECT unnest(['INSERT', 'UPDATE', 'INSERT_OR_UPDATE', 'REPLACE', 'DELETE']), count(*), 0, 0, 0
FROM replica_accounts"""

RENDERED_SQL = r"""
SELECT account_id, format(
    'insert(replica_accounts{{account_id={},handle={},display_name={},balance={},created_at={}Z,region={}}})',
    account_id, replace(replace(replace(handle, '\', '\\'), chr(10), '\n'), chr(13), '\r'),
    coalesce(replace(replace(replace(display_name, '\', '\\'), chr(10), '\n'), chr(13), '\r'),
             'NULL'),
    coalesce(balance::VARCHAR, 'NULL'),
    regexp_replace(regexp_replace(strftime(created_at, '%Y-%m-%dT%H:%M:%S.%f'), '\.000000$', ''),
                   '(\.[0-9]{3})000$', '\1'), region) AS line
FROM accounts WHERE region = 'eu-central'"""

REPORT_SQL = f"SELECT line FROM ({RENDERED_SQL})"

FAILURES_SQL = f"""
SELECT line FROM ({RENDERED_SQL}) WHERE account_id IN (FROM (SELECT account_id FROM replica_accounts))
    OR account_id IN (SELECT account_id FROM accounts WHERE length(display_name) > 1024)"""

WRITTEN_TABLE_SQL = f"""
WITH b AS (SELECT region, account_id, handle, created_at FROM accounts WHERE region = 'us-west')
SELECT r.* REPLACE (coalesce(b.handle, r.handle) AS handle, coalesce(b.region, r.region) AS region,
                    coalesce(b.created_at, r.created_at) AS created_at)
FROM replica_accounts r LEFT JOIN b ON r.account_id = b.account_id
UNION ALL BY NAME
SELECT * FROM b WHERE account_id NOT IN (SELECT account_id FROM replica_accounts)"""

SCALED_BALANCE_SQL = """
SELECT account_id, balance * 100 FROM accounts WHERE region = 'eu-west'"""

ARCHIVED_SQL = """
SELECT *, TIMESTAMPTZ '2026-07-01 00:00:00+00' FROM accounts
WHERE is_active = false AND coalesce(length(display_name) <= 1024, true)
    AND coalesce(json_valid(settings), true) AND length(handle) <= 64
    AND coalesce(length(email) <= 320, true) AND coalesce(length(region) <= 16, true)"""

ERASED_CONTACTS_SQL = """
WITH closed AS (SELECT DISTINCT account_id FROM closure_requests
                WHERE lower(trim(status)) = 'approved' AND account_id IS NOT NULL)
SELECT * REPLACE (NULL AS display_name, NULL AS email, NULL AS avatar, NULL AS birth_date)
FROM accounts SEMI JOIN closed USING (account_id)
UNION ALL SELECT * FROM accounts ANTI JOIN closed USING (account_id)"""

COPY_SUMMARY_SQL = f"""
WITH found AS ({VERIFY_COPY_SQL})
SELECT status, count(*) FROM found GROUP BY status
UNION ALL
SELECT item, count(*) FROM (SELECT unnest(differing_columns) AS item FROM found) GROUP BY item"""
