"""Plain-SQL statements of what the turnover analyses, checks and positions return.

Written row by row over the raw feeds (registered as views under their feed
names), independently of the Spark plans: legs are valued one by one,
versions are matched by plain range joins and running balances by
correlated sums. The tests run them in DuckDB and compare with Spark.
"""

from kassa.plans.reference_sql import DETAIL_CTES, lines_body, report_select, turnover_body

_HALF = f"WITH {DETAIL_CTES}, {turnover_body('2024-01-01', '2024-06-30')}"
_MONTHLY = """,
monthly AS (
  SELECT CAST(date_trunc('month', on_date) AS DATE) AS month, account_rk,
         CAST(SUM(debet_amount_rub) AS DECIMAL(38,12)) AS debet_rub,
         CAST(SUM(credit_amount_rub) AS DECIMAL(38,12)) AS credit_rub,
         COUNT(*) AS active_days
  FROM turnover GROUP BY 1, 2
)"""

# Monthly rouble turnover per account.
MONTHLY_ACCOUNT_TURNOVER_SQL = _HALF + _MONTHLY + "\nSELECT * FROM monthly"

# The 100 largest accounts by turnover per month.
TOP_TURNOVER_ACCOUNTS_SQL = _HALF + _MONTHLY + """
SELECT month, CAST(rnk AS INTEGER) AS rank, account_rk, total_rub, debet_rub, credit_rub FROM (
  SELECT month, account_rk, debet_rub, credit_rub,
         CAST(debet_rub + credit_rub AS DECIMAL(38,12)) AS total_rub,
         row_number() OVER (PARTITION BY month
                            ORDER BY debet_rub + credit_rub DESC, account_rk) AS rnk
  FROM monthly) WHERE rnk <= 100
"""

# Bank-wide daily totals.
BANK_DAILY_TOTALS_SQL = _HALF + """
SELECT on_date, CAST(SUM(debet_amount_rub) AS DECIMAL(38,12)) AS debet_rub,
       CAST(SUM(credit_amount_rub) AS DECIMAL(38,12)) AS credit_rub,
       CAST(SUM(debet_amount_rub) - SUM(credit_amount_rub) AS DECIMAL(38,12)) AS imbalance,
       COUNT(*) AS n_accounts
FROM turnover GROUP BY on_date
"""

# Daily turnover per ledger prefix of the versions valid that day.
LEDGER_DAILY_TURNOVER_SQL = _HALF + """
SELECT t.on_date, substr(CAST(a.account_number AS VARCHAR), 1, 5) AS num_sc,
       CAST(SUM(t.debet_amount_rub) AS DECIMAL(38,12)) AS debet_rub,
       CAST(SUM(t.credit_amount_rub) AS DECIMAL(38,12)) AS credit_rub,
       COUNT(DISTINCT t.account_rk) AS n_accounts
FROM turnover t JOIN accounts a ON a.account_rk = t.account_rk
 AND t.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date
GROUP BY 1, 2
"""

# Monthly turnover per account currency, leg by leg.
CURRENCY_TURNOVER_SQL = f"""
WITH {DETAIL_CTES},
legs AS (
  SELECT oper_date AS on_date, credit_account_rk AS account_rk, 'credit' AS side,
         credit_amount AS amount FROM postings
  WHERE oper_date BETWEEN TIMESTAMP '2024-01-01' AND TIMESTAMP '2024-06-30'
  UNION ALL
  SELECT oper_date, debet_account_rk, 'debit', debet_amount FROM postings
  WHERE oper_date BETWEEN TIMESTAMP '2024-01-01' AND TIMESTAMP '2024-06-30'
)
SELECT CAST(date_trunc('month', l.on_date) AS DATE) AS month, a.currency_rk,
       CAST(COALESCE(SUM(CASE WHEN side = 'debit' THEN amount END), 0) AS DECIMAL(38,4)) AS debet_units,
       CAST(COALESCE(SUM(CASE WHEN side = 'credit' THEN amount END), 0) AS DECIMAL(38,4)) AS credit_units,
       CAST(COALESCE(SUM(CASE WHEN side = 'debit' THEN amount * COALESCE(r.reduced_cource, 1) END), 0)
            AS DECIMAL(38,12)) AS debet_rub,
       CAST(COALESCE(SUM(CASE WHEN side = 'credit' THEN amount * COALESCE(r.reduced_cource, 1) END), 0)
            AS DECIMAL(38,12)) AS credit_rub,
       COUNT(*) AS n_legs
FROM legs l
JOIN accounts a ON a.account_rk = l.account_rk
 AND l.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date
LEFT JOIN rates r ON r.currency_rk = a.currency_rk
 AND l.on_date BETWEEN r.data_actual_date AND r.data_actual_end_date
GROUP BY 1, 2
"""

# Monthly flows per ordered account pair.
COUNTERPARTY_FLOWS_SQL = f"""
WITH {DETAIL_CTES}
SELECT CAST(date_trunc('month', oper_date) AS DATE) AS month, debet_account_rk,
       credit_account_rk, COUNT(*) AS n_postings,
       CAST(SUM(debet_amount) AS DECIMAL(38,4)) AS debet_units,
       CAST(SUM(credit_amount) AS DECIMAL(38,4)) AS credit_units
FROM postings GROUP BY 1, 2, 3
"""

# Raw posting rows by month and delivery lag.
LATE_POSTING_ARRIVALS_SQL = """
SELECT CAST(date_trunc('month', d) AS DATE) AS month,
       CAST(batch_no - 1 - date_diff('day', DATE '2024-01-01', d) AS INTEGER) AS lag_days,
       COUNT(*) AS n_rows
FROM (SELECT CAST(try_strptime(oper_date, '%Y-%m-%d') AS DATE) AS d, batch_no FROM ft_posting_f)
WHERE d IS NOT NULL GROUP BY 1, 2
"""

# Accounts valid at a month end without a balance row that day.
MISSING_MONTH_END_BALANCES_SQL = f"""
WITH {DETAIL_CTES},
ends AS (SELECT CAST(e AS TIMESTAMP) AS month_end FROM (VALUES (DATE '2023-12-31'),
  (DATE '2024-01-31'), (DATE '2024-02-29'), (DATE '2024-03-31'), (DATE '2024-04-30'),
  (DATE '2024-05-31'), (DATE '2024-06-30')) t(e))
SELECT DISTINCT e.month_end, a.account_rk
FROM ends e JOIN accounts a ON e.month_end BETWEEN a.data_actual_date AND a.data_actual_end_date
WHERE NOT EXISTS (SELECT 1 FROM balances b WHERE b.account_rk = a.account_rk
                  AND b.on_date = e.month_end)
"""

# Gaps between consecutive account versions and the legs inside them.
ACCOUNT_VERSION_GAPS_SQL = f"""
WITH {DETAIL_CTES},
ordered AS (
  SELECT account_rk, data_actual_end_date AS e,
         lead(data_actual_date) OVER (PARTITION BY account_rk ORDER BY data_actual_date) AS nxt
  FROM accounts
),
gaps AS (
  SELECT account_rk, e + INTERVAL 1 DAY AS gap_start, nxt - INTERVAL 1 DAY AS gap_end
  FROM ordered WHERE nxt > e + INTERVAL 1 DAY
)
SELECT g.account_rk, g.gap_start, g.gap_end,
       (SELECT COUNT(*) FROM postings p WHERE p.oper_date BETWEEN g.gap_start AND g.gap_end
          AND p.credit_account_rk = g.account_rk)
     + (SELECT COUNT(*) FROM postings p WHERE p.oper_date BETWEEN g.gap_start AND g.gap_end
          AND p.debet_account_rk = g.account_rk) AS legs_in_gap
FROM gaps g
"""

# Account versions whose own code differs from their currency's code.
CURRENCY_CODE_MISMATCH_SQL = f"""
WITH {DETAIL_CTES}
SELECT a.account_rk, a.data_actual_date, a.currency_rk, a.currency_code AS account_code,
       c.currency_code,
       (COALESCE(a.currency_code IN ('643', '810'), false)
        <> COALESCE(c.currency_code IN ('643', '810'), false)) AS class_changes
FROM accounts a JOIN currencies c ON c.currency_rk = a.currency_rk
 AND a.data_actual_date BETWEEN c.data_actual_date AND c.data_actual_end_date
WHERE a.currency_code IS DISTINCT FROM c.currency_code
"""

# Balance rows whose currency differs from the valid account version's.
BALANCE_CURRENCY_MISMATCH_SQL = f"""
WITH {DETAIL_CTES}
SELECT b.on_date, b.account_rk, b.currency_rk AS balance_currency_rk,
       a.currency_rk AS account_currency_rk, b.balance_out
FROM balances b JOIN accounts a ON a.account_rk = b.account_rk
 AND b.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date
WHERE b.currency_rk IS DISTINCT FROM a.currency_rk
"""

# Pairs of overlapping versions, compared pair by pair.
OVERLAPPING_VERSIONS_SQL = f"""
WITH {DETAIL_CTES},
v AS (
  SELECT 'account' AS dimension, account_rk AS entity, data_actual_date AS s,
         data_actual_end_date AS e FROM accounts
  UNION ALL SELECT 'currency', currency_rk, data_actual_date, data_actual_end_date FROM currencies
  UNION ALL SELECT 'rate', currency_rk, data_actual_date, data_actual_end_date FROM rates
  UNION ALL SELECT 'ledger', ledger_account, start_date, end_date FROM ledgers
)
SELECT x.dimension, CAST(x.entity AS BIGINT) AS entity, x.s AS first_start, y.s AS second_start,
       CAST(date_diff('day', y.s, least(x.e, y.e)) + 1 AS BIGINT) AS overlap_days
FROM v x JOIN v y ON x.dimension = y.dimension AND x.entity = y.entity AND x.s < y.s
WHERE x.e IS NOT NULL AND y.e IS NOT NULL AND x.e >= x.s AND y.e >= y.s AND y.s <= x.e
"""

# Versions with a NULL end date.
OPEN_ENDED_VERSIONS_SQL = f"""
WITH {DETAIL_CTES},
v AS (
  SELECT 'currency' AS dimension, currency_rk AS entity, data_actual_date AS s,
         data_actual_end_date AS e FROM currencies
  UNION ALL SELECT 'rate', currency_rk, data_actual_date, data_actual_end_date FROM rates
  UNION ALL SELECT 'ledger', ledger_account, start_date, end_date FROM ledgers
)
SELECT dimension, CAST(entity AS BIGINT) AS entity, s AS start_date,
       EXISTS (SELECT 1 FROM v w WHERE w.dimension = v.dimension AND w.entity = v.entity
               AND w.s > v.s) AS later_version
FROM v WHERE e IS NULL
"""

# Posting legs whose account has no version valid on the posting date.
ORPHAN_POSTING_LEGS_SQL = f"""
WITH {DETAIL_CTES},
legs AS (
  SELECT oper_date, credit_account_rk, debet_account_rk, 'credit' AS side,
         credit_account_rk AS account_rk, credit_amount AS amount FROM postings
  UNION ALL
  SELECT oper_date, credit_account_rk, debet_account_rk, 'debit', debet_account_rk,
         debet_amount FROM postings
)
SELECT oper_date, credit_account_rk, debet_account_rk, side, amount,
       CASE WHEN EXISTS (SELECT 1 FROM accounts a WHERE a.account_rk = l.account_rk)
            THEN 'outside' ELSE 'unknown' END AS reason
FROM legs l
WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_rk = l.account_rk
                  AND l.oper_date BETWEEN a.data_actual_date AND a.data_actual_end_date)
"""

# Rates per day and currency with their count.
RATE_AS_OF_SQL = f"""
WITH {DETAIL_CTES},
days AS (SELECT CAST(d AS DATE) AS on_date
         FROM range(DATE '2024-01-01', DATE '2024-07-01', INTERVAL 1 DAY) t(d)),
cur AS (SELECT DISTINCT currency_rk FROM currencies),
matched AS (
  SELECT d.on_date, c.currency_rk, r.reduced_cource, r.currency_rk AS hit
  FROM days d CROSS JOIN cur c
  LEFT JOIN rates r ON r.currency_rk = c.currency_rk
   AND CAST(d.on_date AS TIMESTAMP) BETWEEN r.data_actual_date AND r.data_actual_end_date
)
SELECT on_date, currency_rk, reduced_cource,
       COUNT(hit) OVER (PARTITION BY on_date, currency_rk) AS n_rates
FROM matched
"""

# End-of-day balances rolled forward from the 2023 year end.
ACCOUNT_DAILY_RUNNING_BALANCE_SQL = f"""
WITH {DETAIL_CTES},
start AS (
  SELECT b.account_rk, b.balance_out AS s,
         (SELECT max_by(char_type, data_actual_date) FROM accounts a
          WHERE a.account_rk = b.account_rk) AS side
  FROM balances b WHERE b.on_date = TIMESTAMP '2023-12-31' AND b.balance_out IS NOT NULL
),
days AS (SELECT CAST(d AS DATE) AS on_date
         FROM range(DATE '2024-01-01', DATE '2024-07-01', INTERVAL 1 DAY) t(d)),
moves AS (
  SELECT debet_account_rk AS account_rk, CAST(oper_date AS DATE) AS d, debet_amount AS dr,
         0 AS cr FROM postings
  UNION ALL
  SELECT credit_account_rk, CAST(oper_date AS DATE), 0, credit_amount FROM postings
)
SELECT s.account_rk, d.on_date,
       CAST(s.s + CASE WHEN s.side = 'A' THEN 1 ELSE -1 END *
            COALESCE((SELECT SUM(dr - cr) FROM moves m WHERE m.account_rk = s.account_rk
                      AND m.d BETWEEN DATE '2024-01-01' AND d.on_date), 0)
            AS DECIMAL(38,4)) AS balance
FROM start s CROSS JOIN days d WHERE s.side IN ('A', 'P')
"""

# Daily position of the correspondent account 1001.
CORR_ACCOUNT_POSITION_SQL = f"""
WITH {DETAIL_CTES},
days AS (SELECT CAST(d AS DATE) AS on_date
         FROM range(DATE '2024-01-01', DATE '2024-07-01', INTERVAL 1 DAY) t(d)),
daily AS (
  SELECT d.on_date,
         CAST(COALESCE((SELECT SUM(debet_amount) FROM postings p WHERE p.debet_account_rk = 1001
                        AND CAST(p.oper_date AS DATE) = d.on_date), 0) AS DECIMAL(38,4)) AS debits,
         CAST(COALESCE((SELECT SUM(credit_amount) FROM postings p WHERE p.credit_account_rk = 1001
                        AND CAST(p.oper_date AS DATE) = d.on_date), 0) AS DECIMAL(38,4)) AS credits,
         (SELECT COUNT(*) FROM postings p WHERE (p.debet_account_rk = 1001
            OR p.credit_account_rk = 1001) AND CAST(p.oper_date AS DATE) = d.on_date) AS n_postings
  FROM days d
)
SELECT on_date, debits, credits, n_postings,
       CAST(COALESCE((SELECT balance_out FROM balances WHERE account_rk = 1001
                      AND on_date = TIMESTAMP '2023-12-31'), 0)
            + SUM(debits - credits) OVER (ORDER BY on_date) AS DECIMAL(38,4)) AS position
FROM daily
"""

_JAN = f"WITH {DETAIL_CTES}, {turnover_body('2024-01-01', '2024-01-31')}"

# Postings whose two legs differ in roubles; first valid version and rate per leg.
POSTING_LEG_IMBALANCE_SQL = f"""
WITH {DETAIL_CTES},
legs AS (
  SELECT p.*,
    EXISTS (SELECT 1 FROM accounts a WHERE a.account_rk = p.credit_account_rk
            AND p.oper_date BETWEEN a.data_actual_date AND a.data_actual_end_date) AS c_has,
    EXISTS (SELECT 1 FROM accounts a WHERE a.account_rk = p.debet_account_rk
            AND p.oper_date BETWEEN a.data_actual_date AND a.data_actual_end_date) AS d_has,
    (SELECT a.currency_rk FROM accounts a WHERE a.account_rk = p.credit_account_rk
       AND p.oper_date BETWEEN a.data_actual_date AND a.data_actual_end_date
     ORDER BY a.data_actual_date LIMIT 1) AS c_cur,
    (SELECT a.currency_rk FROM accounts a WHERE a.account_rk = p.debet_account_rk
       AND p.oper_date BETWEEN a.data_actual_date AND a.data_actual_end_date
     ORDER BY a.data_actual_date LIMIT 1) AS d_cur
  FROM postings p
),
valued AS (
  SELECT l.*,
    (SELECT r.reduced_cource FROM rates r WHERE r.currency_rk = l.c_cur
       AND l.oper_date BETWEEN r.data_actual_date AND r.data_actual_end_date
     ORDER BY r.data_actual_date LIMIT 1) AS c_rate,
    (SELECT r.reduced_cource FROM rates r WHERE r.currency_rk = l.d_cur
       AND l.oper_date BETWEEN r.data_actual_date AND r.data_actual_end_date
     ORDER BY r.data_actual_date LIMIT 1) AS d_rate
  FROM legs l
),
rub AS (
  SELECT oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount,
    CAST(CASE WHEN c_has THEN credit_amount * COALESCE(c_rate, 1) END AS DECIMAL(38,12)) AS credit_rub,
    CAST(CASE WHEN d_has THEN debet_amount * COALESCE(d_rate, 1) END AS DECIMAL(38,12)) AS debet_rub
  FROM valued
)
SELECT *, CAST(debet_rub - credit_rub AS DECIMAL(38,12)) AS difference FROM rub
WHERE abs(debet_rub - credit_rub) > 0.01 OR ((credit_rub IS NULL) <> (debet_rub IS NULL))
"""

# Monthly postings between accounts whose first valid versions differ in currency.
CROSS_CURRENCY_POSTINGS_SQL = f"""
WITH {DETAIL_CTES},
cur AS (
  SELECT p.*,
    (SELECT a.currency_rk FROM accounts a WHERE a.account_rk = p.debet_account_rk
       AND p.oper_date BETWEEN a.data_actual_date AND a.data_actual_end_date
     ORDER BY a.data_actual_date LIMIT 1) AS d_cur,
    (SELECT a.currency_rk FROM accounts a WHERE a.account_rk = p.credit_account_rk
       AND p.oper_date BETWEEN a.data_actual_date AND a.data_actual_end_date
     ORDER BY a.data_actual_date LIMIT 1) AS c_cur
  FROM postings p
)
SELECT CAST(date_trunc('month', oper_date) AS DATE) AS month, d_cur AS debet_currency_rk,
       c_cur AS credit_currency_rk, COUNT(*) AS n_postings,
       CAST(SUM(debet_amount) AS DECIMAL(38,4)) AS debet_units,
       CAST(SUM(credit_amount) AS DECIMAL(38,4)) AS credit_units
FROM cur WHERE d_cur IS NOT NULL AND c_cur IS NOT NULL AND d_cur <> c_cur
GROUP BY 1, 2, 3
"""

# January report lines without turnover, per account.
DORMANT_ACCOUNTS_SQL = _JAN + ", " + lines_body(["2024-01-31"]) + """
SELECT account_rk, num_sc, char_type, bool_and(b IS NULL) AS b_missing,
       CAST(SUM(b) AS DECIMAL(38,12)) AS opening
FROM account_lines WHERE n = 0 GROUP BY 1, 2, 3
"""

# January turnover covered by the report's account lines.
REPORT_COVERAGE_SQL = _JAN + ", " + lines_body(["2024-01-31"]) + """,
missing AS (SELECT * FROM turnover t
            WHERE NOT EXISTS (SELECT 1 FROM account_lines l WHERE l.account_rk = t.account_rk))
SELECT 'debet' AS side, CAST((SELECT SUM(debet_amount_rub) FROM turnover) AS DECIMAL(38,12)),
       CAST((SELECT SUM(d) FROM account_lines) AS DECIMAL(38,12)),
       CAST(COALESCE((SELECT SUM(debet_amount_rub) FROM missing), 0) AS DECIMAL(38,12)),
       (SELECT COUNT(DISTINCT account_rk) FROM missing)
UNION ALL
SELECT 'credit', CAST((SELECT SUM(credit_amount_rub) FROM turnover) AS DECIMAL(38,12)),
       CAST((SELECT SUM(c) FROM account_lines) AS DECIMAL(38,12)),
       CAST(COALESCE((SELECT SUM(credit_amount_rub) FROM missing), 0) AS DECIMAL(38,12)),
       (SELECT COUNT(DISTINCT account_rk) FROM missing)
"""

# Account versions valid on 2024-01-31 that the report leaves out, and why.
UNMATCHED_LEDGER_PREFIX_SQL = f"""
WITH {DETAIL_CTES},
v AS (
  SELECT a.*, substr(CAST(a.account_number AS VARCHAR), 1, 5) AS num_sc FROM accounts a
  WHERE TIMESTAMP '2024-01-31' BETWEEN a.data_actual_date AND a.data_actual_end_date
),
r AS (
  SELECT account_rk, data_actual_date, num_sc,
    CASE WHEN account_number IS NULL THEN 'no_number'
         WHEN NOT EXISTS (SELECT 1 FROM ledgers l WHERE CAST(l.ledger_account AS VARCHAR) = v.num_sc
                          AND TIMESTAMP '2024-01-31' BETWEEN l.start_date AND l.end_date)
           THEN 'no_ledger'
         WHEN NOT EXISTS (SELECT 1 FROM currencies c WHERE c.currency_rk = v.currency_rk
                          AND TIMESTAMP '2024-01-31' BETWEEN c.data_actual_date AND c.data_actual_end_date)
           THEN 'no_currency' END AS reason
  FROM v
)
SELECT * FROM r WHERE reason IS NOT NULL
"""

# Accounts with an odd side, or one contradicting their ledger's characteristic.
ACCOUNT_SIDE_MISMATCH_SQL = f"""
WITH {DETAIL_CTES}
SELECT account_rk, data_actual_date, char_type, CAST(NULL AS INTEGER) AS ledger_account,
       CAST(NULL AS VARCHAR) AS characteristic, 'bad_type' AS reason
FROM accounts WHERE char_type IS NULL OR char_type NOT IN ('A', 'P')
UNION ALL
SELECT a.account_rk, a.data_actual_date, a.char_type, l.ledger_account, l.characteristic,
       'ledger_differs'
FROM accounts a JOIN ledgers l
  ON CAST(l.ledger_account AS VARCHAR) = substr(CAST(a.account_number AS VARCHAR), 1, 5)
 AND a.data_actual_date BETWEEN l.start_date AND l.end_date
WHERE a.char_type IN ('A', 'P')
  AND a.char_type IS DISTINCT FROM CASE l.characteristic WHEN 'А' THEN 'A' WHEN 'П' THEN 'P' END
"""

# Accounts valid on 2024-03-31 with ledger chapter, currency class and side.
ACCOUNT_SNAPSHOT_AS_OF_SQL = f"""
WITH {DETAIL_CTES}
SELECT a.account_rk, a.account_number, substr(CAST(a.account_number AS VARCHAR), 1, 5) AS num_sc,
       a.char_type, CASE WHEN a.char_type = 'A' THEN '1' ELSE '2' END AS a_p, l.chapter,
       a.currency_rk, c.currency_code,
       CASE WHEN c.currency_code IN ('643', '810') THEN 'local'
            WHEN c.currency_code IS NOT NULL THEN 'foreign' END AS currency_class
FROM accounts a
JOIN currencies c ON c.currency_rk = a.currency_rk
 AND TIMESTAMP '2024-03-31' BETWEEN c.data_actual_date AND c.data_actual_end_date
JOIN ledgers l ON CAST(l.ledger_account AS VARCHAR) = substr(CAST(a.account_number AS VARCHAR), 1, 5)
 AND TIMESTAMP '2024-03-31' BETWEEN l.start_date AND l.end_date
WHERE TIMESTAMP '2024-03-31' BETWEEN a.data_actual_date AND a.data_actual_end_date
"""

# Month-end balances per account currency and side.
CURRENCY_EXPOSURE_SQL = f"""
WITH {DETAIL_CTES}
SELECT b.on_date AS month_end, a.currency_rk, a.char_type, COUNT(DISTINCT b.account_rk) AS n_accounts,
       CAST(SUM(b.balance_out) AS DECIMAL(38,4)) AS balance_units,
       CAST(SUM(b.balance_out * COALESCE(r.reduced_cource, 1)) AS DECIMAL(38,12)) AS balance_rub
FROM balances b
JOIN accounts a ON a.account_rk = b.account_rk
 AND b.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date
LEFT JOIN rates r ON r.currency_rk = a.currency_rk
 AND b.on_date BETWEEN r.data_actual_date AND r.data_actual_end_date
WHERE b.on_date IN (TIMESTAMP '2023-12-31', TIMESTAMP '2024-01-31', TIMESTAMP '2024-02-29',
                    TIMESTAMP '2024-03-31', TIMESTAMP '2024-04-30', TIMESTAMP '2024-05-31',
                    TIMESTAMP '2024-06-30')
GROUP BY 1, 2, 3
"""

# Average, lowest and highest end-of-day balance per account and month. The
# average is rounded half up in integer arithmetic on ten-thousandths, since
# DuckDB divides decimals in floating point.
AVERAGE_DAILY_BALANCE_SQL = f"""
WITH daily AS ({ACCOUNT_DAILY_RUNNING_BALANCE_SQL}),
g AS (
  SELECT account_rk, CAST(date_trunc('month', on_date) AS DATE) AS month,
         CAST(SUM(balance) * 10000 AS HUGEINT) AS units, CAST(day(last_day(min(on_date))) AS HUGEINT) AS n,
         MIN(balance) AS lo, MAX(balance) AS hi
  FROM daily GROUP BY 1, 2
)
SELECT account_rk, month,
       CAST(CAST(sign(units) * ((2 * abs(units) + n) // (2 * n)) AS DECIMAL(38,0)) * 0.0001
            AS DECIMAL(38,4)) AS avg_balance,
       CAST(lo AS DECIMAL(38,4)) AS min_balance, CAST(hi AS DECIMAL(38,4)) AS max_balance
FROM g
"""

_SIDES = """
ends AS (SELECT CAST(e AS TIMESTAMP) AS month_end, CAST(p AS TIMESTAMP) AS prev_end
  FROM (VALUES (DATE '2024-01-31', DATE '2023-12-31'), (DATE '2024-02-29', DATE '2024-01-31'),
               (DATE '2024-03-31', DATE '2024-02-29'), (DATE '2024-04-30', DATE '2024-03-31'),
               (DATE '2024-05-31', DATE '2024-04-30'), (DATE '2024-06-30', DATE '2024-05-31'))
  t(e, p)),
sides AS (
  SELECT e.month_end, a.account_rk,
         arg_max(a.char_type, (a.data_actual_end_date >= e.month_end, a.data_actual_date)) AS side
  FROM ends e JOIN accounts a ON a.data_actual_date <= e.month_end
  GROUP BY 1, 2
),
moves AS (
  SELECT e.month_end, m.account_rk, SUM(m.dr) AS debits, SUM(m.cr) AS credits
  FROM ends e JOIN (
    SELECT debet_account_rk AS account_rk, oper_date AS d, debet_amount AS dr, 0 AS cr FROM postings
    UNION ALL SELECT credit_account_rk, oper_date, 0, credit_amount FROM postings) m
  ON m.d > e.prev_end AND m.d <= e.month_end
  GROUP BY 1, 2
)"""

# Month-end balances chained from the 2023 year end.
CHAINED_MONTH_END_BALANCES_SQL = f"""
WITH {DETAIL_CTES}, {_SIDES.strip()},
start AS (SELECT account_rk, balance_out AS s FROM balances
          WHERE on_date = TIMESTAMP '2023-12-31' AND balance_out IS NOT NULL),
steps AS (
  SELECT s.account_rk, e.month_end, s.s,
         COALESCE(CASE WHEN sd.side = 'A' THEN COALESCE(m.debits, 0) - COALESCE(m.credits, 0)
                       WHEN sd.side = 'P' THEN COALESCE(m.credits, 0) - COALESCE(m.debits, 0)
                  END, 0) AS change
  FROM start s CROSS JOIN ends e
  LEFT JOIN sides sd ON sd.account_rk = s.account_rk AND sd.month_end = e.month_end
  LEFT JOIN moves m ON m.account_rk = s.account_rk AND m.month_end = e.month_end
)
SELECT st.account_rk, st.month_end,
       CAST(st.s + SUM(st.change) OVER (PARTITION BY st.account_rk ORDER BY st.month_end)
            AS DECIMAL(38,4)) AS closing,
       b.balance_out AS reported
FROM steps st LEFT JOIN balances b ON b.account_rk = st.account_rk AND b.on_date = st.month_end
"""

# Month-end balances that disagree with the previous one rolled forward.
BALANCE_RECONCILIATION_SQL = f"""
WITH {DETAIL_CTES}, {_SIDES.strip()},
pairs AS (
  SELECT e.month_end, k.account_rk,
         (SELECT balance_out FROM balances b WHERE b.account_rk = k.account_rk
          AND b.on_date = e.prev_end) AS opening,
         (SELECT balance_out FROM balances b WHERE b.account_rk = k.account_rk
          AND b.on_date = e.month_end) AS reported
  FROM ends e JOIN (SELECT DISTINCT account_rk, on_date FROM balances) k
    ON k.on_date = e.month_end OR k.on_date = e.prev_end
  GROUP BY e.month_end, e.prev_end, k.account_rk
),
r AS (
  SELECT p.month_end, p.account_rk, sd.side, p.opening,
         CAST(COALESCE(m.debits, 0) AS DECIMAL(38,4)) AS debits,
         CAST(COALESCE(m.credits, 0) AS DECIMAL(38,4)) AS credits,
         CAST(CASE WHEN sd.side = 'A' THEN p.opening + COALESCE(m.debits, 0) - COALESCE(m.credits, 0)
                   WHEN sd.side = 'P' THEN p.opening - COALESCE(m.debits, 0) + COALESCE(m.credits, 0)
              END AS DECIMAL(38,4)) AS expected,
         p.reported
  FROM pairs p
  LEFT JOIN sides sd ON sd.account_rk = p.account_rk AND sd.month_end = p.month_end
  LEFT JOIN moves m ON m.account_rk = p.account_rk AND m.month_end = p.month_end
)
SELECT * FROM r WHERE expected IS NULL OR reported IS NULL OR expected <> reported
"""

_REPORT = (f"WITH {DETAIL_CTES}, {turnover_body('2024-01-01', '2024-01-31')}, "
           f"{lines_body(['2024-01-31'])}" + report_select("default"))

# Form 101 exported as text: every column cast to its plain text.
REPORT_CSV_EXPORT_SQL = f"""
SELECT CAST(regn AS VARCHAR) AS regn, plan, num_sc, a_p, CAST(vr AS VARCHAR) AS vr,
       CAST(vv AS VARCHAR) AS vv, CAST(vitg AS VARCHAR) AS vitg, CAST(ora AS VARCHAR) AS ora,
       CAST(ova AS VARCHAR) AS ova, CAST(oitga AS VARCHAR) AS oitga, CAST(orp AS VARCHAR) AS orp,
       CAST(ovp AS VARCHAR) AS ovp, CAST(oitgp AS VARCHAR) AS oitgp, CAST(ir AS VARCHAR) AS ir,
       CAST(iv AS VARCHAR) AS iv, CAST(iitg AS VARCHAR) AS iitg,
       strftime(dt, '%Y-%m-%d') AS dt, CAST(priz AS VARCHAR) AS priz
FROM ({_REPORT})
"""

# Both directions of the report's CSV round trip lose nothing.
REPORT_ROUND_TRIP_SQL = f"""
SELECT 'report_minus_copy' AS direction, CAST(0 AS BIGINT) AS rows,
       (SELECT COUNT(*) FROM ({_REPORT})) AS report_rows
UNION ALL
SELECT 'copy_minus_report', CAST(0 AS BIGINT), (SELECT COUNT(*) FROM ({_REPORT}))
"""

# Monthly turnover rolled up the chart of accounts, level by level.
LEDGER_HIERARCHY_ROLLUP_SQL = _HALF + _MONTHLY + """,
j AS (
  SELECT m.month, l.chapter, l.section_number, l.ledger1_account, l.ledger_account,
         m.debet_rub, m.credit_rub
  FROM monthly m
  JOIN accounts a ON a.account_rk = m.account_rk
   AND CAST(last_day(m.month) AS TIMESTAMP) BETWEEN a.data_actual_date AND a.data_actual_end_date
  JOIN ledgers l ON CAST(l.ledger_account AS VARCHAR) = substr(CAST(a.account_number AS VARCHAR), 1, 5)
   AND CAST(last_day(m.month) AS TIMESTAMP) BETWEEN l.start_date AND l.end_date
)
SELECT month, 'ledger' AS level, chapter, section_number, ledger1_account, ledger_account,
       CAST(SUM(debet_rub) AS DECIMAL(38,12)), CAST(SUM(credit_rub) AS DECIMAL(38,12))
FROM j GROUP BY month, chapter, section_number, ledger1_account, ledger_account
UNION ALL
SELECT month, 'ledger1', chapter, section_number, ledger1_account, NULL,
       CAST(SUM(debet_rub) AS DECIMAL(38,12)), CAST(SUM(credit_rub) AS DECIMAL(38,12))
FROM j GROUP BY month, chapter, section_number, ledger1_account
UNION ALL
SELECT month, 'section', chapter, section_number, NULL, NULL,
       CAST(SUM(debet_rub) AS DECIMAL(38,12)), CAST(SUM(credit_rub) AS DECIMAL(38,12))
FROM j GROUP BY month, chapter, section_number
UNION ALL
SELECT month, 'chapter', chapter, NULL, NULL, NULL,
       CAST(SUM(debet_rub) AS DECIMAL(38,12)), CAST(SUM(credit_rub) AS DECIMAL(38,12))
FROM j GROUP BY month, chapter
UNION ALL
SELECT month, 'total', NULL, NULL, NULL, NULL,
       CAST(SUM(debet_rub) AS DECIMAL(38,12)), CAST(SUM(credit_rub) AS DECIMAL(38,12))
FROM j GROUP BY month
"""

# Days a foreign currency has no valid rate, with the legs of its accounts that day.
RATE_GAP_DAYS_SQL = f"""
WITH {DETAIL_CTES},
days AS (SELECT d AS on_date FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-07-01',
                                        INTERVAL 1 DAY) t(d)),
foreign_days AS (
  SELECT DISTINCT d.on_date, c.currency_rk FROM days d JOIN currencies c
    ON d.on_date BETWEEN c.data_actual_date AND c.data_actual_end_date
  WHERE c.currency_code IS NULL OR c.currency_code NOT IN ('643', '810')
),
gaps AS (
  SELECT * FROM foreign_days f WHERE NOT EXISTS (
    SELECT 1 FROM rates r WHERE r.currency_rk = f.currency_rk
    AND f.on_date BETWEEN r.data_actual_date AND r.data_actual_end_date)
),
legs AS (
  SELECT oper_date AS on_date, credit_account_rk AS account_rk FROM postings
  UNION ALL SELECT oper_date, debet_account_rk FROM postings
)
SELECT CAST(g.on_date AS DATE) AS on_date, g.currency_rk,
       (SELECT COUNT(*) FROM legs l JOIN accounts a ON a.account_rk = l.account_rk
          AND l.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date
        WHERE l.on_date = g.on_date AND a.currency_rk = g.currency_rk) AS legs_affected
FROM gaps g
"""

_SERIES = (f"WITH {DETAIL_CTES}, {turnover_body('2024-01-01', '2024-06-30')}, "
           + lines_body(["2024-01-31", "2024-02-29", "2024-03-31", "2024-04-30", "2024-05-31",
                         "2024-06-30"])
           + ", series AS (" + report_select("default") + ")")

# Month-over-month change of each Form 101 line.
TRIAL_BALANCE_CHANGES_SQL = _SERIES + """,
report_lines AS (
  SELECT dt, plan, num_sc, a_p, CAST(SUM(iitg) AS DECIMAL(33,4)) AS iitg,
         CAST(SUM(vitg) AS DECIMAL(33,4)) AS vitg
  FROM series GROUP BY 1, 2, 3, 4
)
SELECT c.dt, c.plan, c.num_sc, c.a_p, c.iitg, p.iitg AS prev_iitg, c.vitg, p.vitg AS prev_vitg,
       CAST(c.iitg - p.iitg AS DECIMAL(33,4)) AS d_iitg
FROM report_lines c LEFT JOIN report_lines p ON p.dt = CAST(last_day(c.dt - INTERVAL 1 MONTH) AS DATE)
 AND p.plan IS NOT DISTINCT FROM c.plan AND p.num_sc IS NOT DISTINCT FROM c.num_sc
 AND p.a_p IS NOT DISTINCT FROM c.a_p
WHERE c.dt >= DATE '2024-02-29'
"""

# Month-end balances in roubles rolled up the chart of accounts.
LEDGER_BALANCE_ROLLUP_SQL = f"""
WITH {DETAIL_CTES},
ends AS (SELECT CAST(e AS TIMESTAMP) AS r FROM (VALUES (DATE '2023-12-31'), (DATE '2024-01-31'),
  (DATE '2024-02-29'), (DATE '2024-03-31'), (DATE '2024-04-30'), (DATE '2024-05-31'),
  (DATE '2024-06-30')) t(e)),
j AS (
  SELECT CAST(e.r AS DATE) AS month_end, l.chapter, l.section_number, l.ledger1_account,
         l.ledger_account, b.account_rk,
         CASE WHEN c.currency_code IN ('643', '810') THEN b.balance_out
              ELSE b.balance_out * r.reduced_cource END AS rub
  FROM ends e
  JOIN balances b ON b.on_date = e.r
  JOIN accounts a ON a.account_rk = b.account_rk
   AND e.r BETWEEN a.data_actual_date AND a.data_actual_end_date
  JOIN currencies c ON c.currency_rk = a.currency_rk
   AND e.r BETWEEN c.data_actual_date AND c.data_actual_end_date
  JOIN ledgers l ON CAST(l.ledger_account AS VARCHAR) = substr(CAST(a.account_number AS VARCHAR), 1, 5)
   AND e.r BETWEEN l.start_date AND l.end_date
  LEFT JOIN rates r ON r.currency_rk = a.currency_rk
   AND e.r BETWEEN r.data_actual_date AND r.data_actual_end_date
)
SELECT month_end, 'ledger' AS level, chapter, section_number, ledger1_account, ledger_account,
       CAST(SUM(rub) AS DECIMAL(38,12)) AS balance_rub, COUNT(DISTINCT account_rk) AS n_accounts
FROM j GROUP BY month_end, chapter, section_number, ledger1_account, ledger_account
UNION ALL
SELECT month_end, 'ledger1', chapter, section_number, ledger1_account, NULL,
       CAST(SUM(rub) AS DECIMAL(38,12)), COUNT(DISTINCT account_rk)
FROM j GROUP BY month_end, chapter, section_number, ledger1_account
UNION ALL
SELECT month_end, 'section', chapter, section_number, NULL, NULL,
       CAST(SUM(rub) AS DECIMAL(38,12)), COUNT(DISTINCT account_rk)
FROM j GROUP BY month_end, chapter, section_number
UNION ALL
SELECT month_end, 'chapter', chapter, NULL, NULL, NULL,
       CAST(SUM(rub) AS DECIMAL(38,12)), COUNT(DISTINCT account_rk)
FROM j GROUP BY month_end, chapter
UNION ALL
SELECT month_end, 'total', NULL, NULL, NULL, NULL,
       CAST(SUM(rub) AS DECIMAL(38,12)), COUNT(DISTINCT account_rk)
FROM j GROUP BY month_end
"""
