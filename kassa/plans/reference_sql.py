"""Plain-SQL statements of what the main queries return.

Each constant is a standalone query over the raw feeds, registered as views
under their feed names, written row by row and independently of the Spark
plans (window ranking instead of aggregation, a row-level Form 101). The
tests run them in DuckDB and compare with the Spark results.
"""

# Detail tables: required-column filter, per-key choice by id as text
# (NULL id first among dimension rows), then typing of the kept row.
POSTINGS_DETAIL_SQL = """
SELECT strptime(oper_date, '%Y-%m-%d') AS oper_date,
       CAST(CAST(credit_account_rk AS DECIMAL(38,10)) AS BIGINT) AS credit_account_rk,
       CAST(CAST(debet_account_rk AS DECIMAL(38,10)) AS BIGINT) AS debet_account_rk,
       CAST(credit_amount AS DECIMAL(19,4)) AS credit_amount,
       CAST(debet_amount AS DECIMAL(19,4)) AS debet_amount
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY oper_date, credit_account_rk, debet_account_rk
           ORDER BY id DESC NULLS FIRST, batch_no DESC,
                    credit_amount DESC NULLS FIRST, debet_amount DESC NULLS FIRST) AS rn
  FROM ft_posting_f
  WHERE id IS NOT NULL AND oper_date IS NOT NULL AND credit_account_rk IS NOT NULL
    AND debet_account_rk IS NOT NULL AND credit_amount IS NOT NULL
    AND debet_amount IS NOT NULL
) WHERE rn = 1
"""

BALANCES_DETAIL_SQL = """
SELECT strptime(on_date, '%d.%m.%Y') AS on_date,
       CAST(CAST(account_rk AS DECIMAL(38,10)) AS BIGINT) AS account_rk,
       CAST(CAST(currency_rk AS DECIMAL(38,10)) AS BIGINT) AS currency_rk,
       CAST(balance_out AS DECIMAL(19,4)) AS balance_out
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY on_date, account_rk
           ORDER BY id DESC NULLS FIRST, batch_no DESC,
                    currency_rk DESC NULLS FIRST, balance_out DESC NULLS FIRST) AS rn
  FROM ft_balance_f
  WHERE id IS NOT NULL AND on_date IS NOT NULL AND account_rk IS NOT NULL
) WHERE rn = 1
"""

ACCOUNTS_DETAIL_SQL = """
SELECT strptime(data_actual_date, '%Y-%m-%d') AS data_actual_date,
       strptime(data_actual_end_date, '%Y-%m-%d') AS data_actual_end_date,
       CAST(CAST(account_rk AS DECIMAL(38,10)) AS BIGINT) AS account_rk,
       CAST(account_number AS DECIMAL(20,0)) AS account_number,
       substr(char_type, 1, 1) AS char_type,
       CAST(CAST(currency_rk AS DECIMAL(38,10)) AS BIGINT) AS currency_rk,
       substr(currency_code, 1, 3) AS currency_code
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY data_actual_date, account_rk
           ORDER BY id DESC NULLS FIRST, batch_no DESC,
                    data_actual_end_date DESC NULLS FIRST, account_number DESC NULLS FIRST,
                    char_type DESC NULLS FIRST, currency_rk DESC NULLS FIRST,
                    currency_code DESC NULLS FIRST) AS rn
  FROM md_account_d
  WHERE data_actual_date IS NOT NULL AND data_actual_end_date IS NOT NULL
    AND account_rk IS NOT NULL AND char_type IS NOT NULL AND currency_rk IS NOT NULL
    AND currency_code IS NOT NULL
) WHERE rn = 1
"""

CURRENCIES_DETAIL_SQL = """
SELECT CAST(CAST(currency_rk AS DECIMAL(38,10)) AS BIGINT) AS currency_rk,
       strptime(data_actual_date, '%Y-%m-%d') AS data_actual_date,
       strptime(data_actual_end_date, '%Y-%m-%d') AS data_actual_end_date,
       substr(currency_code, 1, 3) AS currency_code,
       substr(code_iso_char, 1, 3) AS code_iso_char
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY currency_rk, data_actual_date
           ORDER BY id DESC NULLS FIRST, batch_no DESC,
                    data_actual_end_date DESC NULLS FIRST, currency_code DESC NULLS FIRST,
                    code_iso_char DESC NULLS FIRST) AS rn
  FROM md_currency_d
  WHERE currency_rk IS NOT NULL AND data_actual_date IS NOT NULL
) WHERE rn = 1
"""

RATES_DETAIL_SQL = """
SELECT strptime(data_actual_date, '%Y-%m-%d') AS data_actual_date,
       strptime(data_actual_end_date, '%Y-%m-%d') AS data_actual_end_date,
       CAST(CAST(currency_rk AS DECIMAL(38,10)) AS BIGINT) AS currency_rk,
       CAST(reduced_cource AS DECIMAL(16,8)) AS reduced_cource,
       substr(code_iso_num, 1, 3) AS code_iso_num
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY data_actual_date, currency_rk
           ORDER BY id DESC NULLS FIRST, batch_no DESC,
                    data_actual_end_date DESC NULLS FIRST, reduced_cource DESC NULLS FIRST,
                    code_iso_num DESC NULLS FIRST) AS rn
  FROM md_exchange_rate_d
  WHERE data_actual_date IS NOT NULL AND currency_rk IS NOT NULL
) WHERE rn = 1
"""

LEDGERS_DETAIL_SQL = """
SELECT rpad(chapter, 1, ' ') AS chapter,
       substr(chapter_name, 1, 16) AS chapter_name,
       CAST(section_number AS INTEGER) AS section_number,
       substr(section_name, 1, 22) AS section_name,
       substr(subsection_name, 1, 21) AS subsection_name,
       CAST(ledger1_account AS INTEGER) AS ledger1_account,
       substr(ledger1_account_name, 1, 47) AS ledger1_account_name,
       CAST(ledger_account AS INTEGER) AS ledger_account,
       substr(ledger_account_name, 1, 153) AS ledger_account_name,
       rpad(characteristic, 1, ' ') AS characteristic,
       CAST(is_resident AS INTEGER) AS is_resident,
       CAST(is_reserve AS INTEGER) AS is_reserve,
       CAST(is_reserved AS INTEGER) AS is_reserved,
       CAST(is_loan AS INTEGER) AS is_loan,
       CAST(is_reserved_assets AS INTEGER) AS is_reserved_assets,
       CAST(is_overdue AS INTEGER) AS is_overdue,
       CAST(is_interest AS INTEGER) AS is_interest,
       substr(pair_account, 1, 5) AS pair_account,
       strptime(start_date, '%Y-%m-%d') AS start_date,
       strptime(end_date, '%Y-%m-%d') AS end_date,
       CAST(is_rub_only AS INTEGER) AS is_rub_only,
       substr(min_term, 1, 1) AS min_term,
       substr(min_term_measure, 1, 1) AS min_term_measure,
       substr(max_term, 1, 1) AS max_term,
       substr(max_term_measure, 1, 1) AS max_term_measure,
       substr(ledger_acc_full_name_translit, 1, 1) AS ledger_acc_full_name_translit,
       substr(is_revaluation, 1, 1) AS is_revaluation,
       substr(is_correct, 1, 1) AS is_correct
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY ledger_account, start_date
           ORDER BY id DESC NULLS FIRST, batch_no DESC,
                    chapter DESC NULLS FIRST, chapter_name DESC NULLS FIRST,
                    section_number DESC NULLS FIRST, section_name DESC NULLS FIRST,
                    subsection_name DESC NULLS FIRST, ledger1_account DESC NULLS FIRST,
                    ledger1_account_name DESC NULLS FIRST, ledger_account_name DESC NULLS FIRST,
                    characteristic DESC NULLS FIRST, is_resident DESC NULLS FIRST,
                    is_reserve DESC NULLS FIRST, is_reserved DESC NULLS FIRST,
                    is_loan DESC NULLS FIRST, is_reserved_assets DESC NULLS FIRST,
                    is_overdue DESC NULLS FIRST, is_interest DESC NULLS FIRST,
                    pair_account DESC NULLS FIRST, end_date DESC NULLS FIRST,
                    is_rub_only DESC NULLS FIRST, min_term DESC NULLS FIRST,
                    min_term_measure DESC NULLS FIRST, max_term DESC NULLS FIRST,
                    max_term_measure DESC NULLS FIRST,
                    ledger_acc_full_name_translit DESC NULLS FIRST,
                    is_revaluation DESC NULLS FIRST, is_correct DESC NULLS FIRST) AS rn
  FROM md_ledger_account_s
  WHERE ledger_account IS NOT NULL AND start_date IS NOT NULL
) WHERE rn = 1
"""

DETAIL_CTES = f"""
postings AS ({POSTINGS_DETAIL_SQL}),
balances AS ({BALANCES_DETAIL_SQL}),
accounts AS ({ACCOUNTS_DETAIL_SQL}),
currencies AS ({CURRENCIES_DETAIL_SQL}),
rates AS ({RATES_DETAIL_SQL}),
ledgers AS ({LEDGERS_DETAIL_SQL})
"""


def turnover_body(first: str, last: str) -> str:
    """Turnover leg by leg: every leg joined to its versions and rates."""
    return f"""
legs AS (
  SELECT oper_date AS on_date, credit_account_rk AS account_rk,
         credit_amount AS credit_amount, CAST(NULL AS DECIMAL(19,4)) AS debet_amount
  FROM postings WHERE oper_date BETWEEN TIMESTAMP '{first}' AND TIMESTAMP '{last}'
  UNION ALL
  SELECT oper_date, debet_account_rk, CAST(NULL AS DECIMAL(19,4)), debet_amount
  FROM postings WHERE oper_date BETWEEN TIMESTAMP '{first}' AND TIMESTAMP '{last}'
),
valued AS (
  SELECT l.on_date, l.account_rk,
         l.credit_amount * COALESCE(r.reduced_cource, 1) AS credit_rub,
         l.debet_amount * COALESCE(r.reduced_cource, 1) AS debet_rub
  FROM legs l
  JOIN accounts a ON a.account_rk = l.account_rk
   AND l.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date
  LEFT JOIN rates r ON r.currency_rk = a.currency_rk
   AND l.on_date BETWEEN r.data_actual_date AND r.data_actual_end_date
),
turnover AS (
  SELECT on_date, account_rk,
         CAST(COALESCE(SUM(credit_rub), 0) AS DECIMAL(38,12)) AS credit_amount_rub,
         CAST(COALESCE(SUM(debet_rub), 0) AS DECIMAL(38,12)) AS debet_amount_rub
  FROM valued GROUP BY on_date, account_rk
)"""


TURNOVER_SELECT = """
SELECT on_date, account_rk,
       credit_amount_rub,
       CAST(credit_amount_rub * 0.001 AS DECIMAL(38,15)) AS credit_amount_rub_ths,
       debet_amount_rub,
       CAST(debet_amount_rub * 0.001 AS DECIMAL(38,15)) AS debet_amount_rub_ths
FROM turnover
"""

# Daily account turnover in roubles for January 2024.
ACCOUNT_TURNOVER_SQL = (
    f"WITH {DETAIL_CTES}, {turnover_body('2024-01-01', '2024-01-31')}"
    + TURNOVER_SELECT)

# The same calculation over the whole half-year.
TURNOVER_HALF_YEAR_SQL = (
    f"WITH {DETAIL_CTES}, {turnover_body('2024-01-01', '2024-06-30')}"
    + TURNOVER_SELECT)

# The same calculation from 2024-02-10 to 2024-04-05.
TURNOVER_FOR_PERIOD_SQL = (
    f"WITH {DETAIL_CTES}, {turnover_body('2024-02-10', '2024-04-05')} "
    "SELECT on_date, account_rk, CAST(credit_amount_rub * 0.001 AS DECIMAL(38,15)) AS credit_amount_rub_ths,\n"
    "       credit_amount_rub, CAST(debet_amount_rub * 0.001 AS DECIMAL(38,15)) AS debet_amount_rub_ths,\n"
    "       debet_amount_rub FROM turnover ORDER BY on_date, account_rk")


def lines_body(report_dates: list[str]) -> str:
    """Form 101 account lines, row by row, for each report date."""
    dates = ", ".join(f"(DATE '{d}')" for d in report_dates)
    return f"""
report_days AS (
  SELECT CAST(d AS TIMESTAMP) AS r,
         CAST(date_trunc('month', d) AS TIMESTAMP) AS month_first,
         CAST(last_day(d) AS TIMESTAMP) AS month_last,
         CAST(date_trunc('month', d) - INTERVAL 1 DAY AS TIMESTAMP) AS prev_end
  FROM (VALUES {dates}) t(d)
),
mart AS (
  SELECT on_date, account_rk, credit_amount_rub, debet_amount_rub FROM turnover
),
lines AS (
  SELECT rd.r AS report_day, a.account_rk, l.chapter AS plan,
         substr(CAST(a.account_number AS VARCHAR), 1, 5) AS num_sc,
         a.char_type, c.currency_code,
         CAST(CASE WHEN c.currency_code IN ('643', '810') THEN b.balance_out
                   ELSE b.balance_out * r.reduced_cource END AS DECIMAL(38,12)) AS b,
         (SELECT COUNT(*) FROM mart m WHERE m.account_rk = a.account_rk
            AND m.on_date BETWEEN rd.month_first AND rd.month_last) AS n,
         (SELECT COALESCE(SUM(m.debet_amount_rub), 0) FROM mart m
            WHERE m.account_rk = a.account_rk
            AND m.on_date BETWEEN rd.month_first AND rd.month_last) AS d,
         (SELECT COALESCE(SUM(m.credit_amount_rub), 0) FROM mart m
            WHERE m.account_rk = a.account_rk
            AND m.on_date BETWEEN rd.month_first AND rd.month_last) AS c
  FROM report_days rd
  JOIN accounts a ON rd.r BETWEEN a.data_actual_date AND a.data_actual_end_date
  JOIN currencies c ON c.currency_rk = a.currency_rk
   AND rd.r BETWEEN c.data_actual_date AND c.data_actual_end_date
  JOIN ledgers l ON CAST(l.ledger_account AS VARCHAR) = substr(CAST(a.account_number AS VARCHAR), 1, 5)
   AND rd.r BETWEEN l.start_date AND l.end_date
  LEFT JOIN rates r ON r.currency_rk = a.currency_rk
   AND rd.r BETWEEN r.data_actual_date AND r.data_actual_end_date
  LEFT JOIN balances b ON b.account_rk = a.account_rk AND b.on_date = rd.prev_end
),
account_lines AS (
  SELECT report_day, account_rk, plan, num_sc, char_type, currency_code, b, n,
         CAST(d AS DECIMAL(38,12)) AS d, CAST(c AS DECIMAL(38,12)) AS c,
         CAST(b * GREATEST(n, 1) AS DECIMAL(38,12)) AS open_default,
         CAST(CASE WHEN n = 0 THEN NULL
                   WHEN char_type = 'A' THEN n * b + d - c
                   WHEN char_type = 'P' THEN n * b - d + c END AS DECIMAL(38,12)) AS close_default,
         b AS open_corrected,
         CAST(CASE WHEN char_type = 'A' THEN COALESCE(b, 0) + d - c
                   WHEN char_type = 'P' THEN COALESCE(b, 0) - d + c END AS DECIMAL(38,12))
           AS close_corrected
  FROM lines
)"""


def report_select(mode: str) -> str:
    o, cl = f"open_{mode}", f"close_{mode}"
    loc = "currency_code IN ('643', '810')"
    fgn = "currency_code NOT IN ('643', '810')"

    def units(expr: str, zero: bool) -> str:
        r = f"CAST(round_even(({expr}) * 0.001, 0) AS DECIMAL(16,0))"
        return f"COALESCE({r}, 0)" if zero else r

    def total(expr: str, zero: bool) -> str:
        r = f"CAST(round(({expr}) * 0.001, 4) AS DECIMAL(33,4))"
        return f"COALESCE({r}, 0)" if zero else r

    def part(col: str, cond: str) -> str:
        return f"SUM(CASE WHEN {cond} THEN {col} ELSE 0 END)"

    return f"""
SELECT CAST(1481 AS DECIMAL(4,0)) AS regn, plan, num_sc,
       CASE WHEN char_type = 'A' THEN '1' ELSE '2' END AS a_p,
       {units(part(o, loc), False)} AS vr, {units(part(o, fgn), False)} AS vv,
       {total(f'SUM({o})', False)} AS vitg,
       {units(part('d', loc), True)} AS ora, {units(part('d', fgn), True)} AS ova,
       {total('SUM(d)', True)} AS oitga,
       {units(part('c', loc), True)} AS orp, {units(part('c', fgn), True)} AS ovp,
       {total('SUM(c)', True)} AS oitgp,
       {units(part(cl, loc), True)} AS ir, {units(part(cl, fgn), True)} AS iv,
       CAST({units(part(cl, loc), True)} + {units(part(cl, fgn), True)} AS DECIMAL(33,4)) AS iitg,
       CAST(report_day AS DATE) AS dt, CAST(1 AS DECIMAL(1,0)) AS priz
FROM account_lines
GROUP BY report_day, plan, num_sc, char_type
"""


_JANUARY = ["2024-01-31"]
_HALF_YEAR = ["2024-01-31", "2024-02-29", "2024-03-31", "2024-04-30", "2024-05-31",
              "2024-06-30"]

# Per-account Form 101 lines for 2024-01-31.
TRIAL_BALANCE_ACCOUNT_LINES_SQL = (
    f"WITH {DETAIL_CTES}, {turnover_body('2024-01-01', '2024-01-31')}, "
    f"{lines_body(_JANUARY)}\n"
    "SELECT account_rk, plan, num_sc, char_type, currency_code, b, n, d, c, open_default,\n"
    "       close_default, open_corrected, close_corrected FROM account_lines")

# Form 101 for 2024-01-31, default counting.
TRIAL_BALANCE_SQL = (
    f"WITH {DETAIL_CTES}, {turnover_body('2024-01-01', '2024-01-31')}, "
    f"{lines_body(_JANUARY)}" + report_select("default"))

# Form 101 for 2024-01-31, corrected counting.
TRIAL_BALANCE_CORRECTED_SQL = (
    f"WITH {DETAIL_CTES}, {turnover_body('2024-01-01', '2024-01-31')}, "
    f"{lines_body(_JANUARY)}" + report_select("corrected"))

# Form 101 for each month end of the half-year, from the half-year mart.
TRIAL_BALANCE_SERIES_SQL = (
    f"WITH {DETAIL_CTES}, {turnover_body('2024-01-01', '2024-06-30')}, "
    f"{lines_body(_HALF_YEAR)}" + report_select("default"))

# Form 101 for a date inside a month, from the half-year mart.
TRIAL_BALANCE_MID_MONTH_SQL = (
    f"WITH {DETAIL_CTES}, {turnover_body('2024-01-01', '2024-06-30')}, "
    f"{lines_body(['2024-03-15'])}" + report_select("default"))
