"""Plain-SQL statements of what the raw feed profiles return.

Written over the raw feeds (registered as views under their feed names) with
window ranking and plain counts, independently of the Spark plans. The
per-feed statements are spelled out from the feed specs, so the column lists
and rules stay those of the loads.
"""

from kassa.tables import FEEDS, LOAD_ORDER, POSTINGS, FeedSpec


def _order(spec: FeedSpec) -> str:
    cols = ", ".join(f"{c} DESC NULLS FIRST" for c in spec.non_key)
    return f"id DESC NULLS FIRST, batch_no DESC, {cols}"


def _filter(spec: FeedSpec) -> str:
    return " AND ".join(f"{c} IS NOT NULL" for c in spec.required)


def _types_ok(spec: FeedSpec) -> str:
    checks = []
    for c in spec.columns:
        n = c.name
        if c.kind == "date_iso":
            checks.append(f"({n} IS NULL OR try_strptime({n}, '%Y-%m-%d') IS NOT NULL)")
        elif c.kind == "date_dmy":
            checks.append(f"({n} IS NULL OR try_strptime({n}, '%d.%m.%Y') IS NOT NULL)")
        elif c.kind == "key":
            d = f"TRY_CAST({n} AS DECIMAL(38,10))"
            checks.append(f"({n} IS NULL OR ({d} IS NOT NULL AND {d} = floor({d})"
                          f" AND {d} BETWEEN -9223372036854775808 AND 9223372036854775807))")
        elif c.kind == "int":
            checks.append(f"({n} IS NULL OR TRY_CAST({n} AS INTEGER) IS NOT NULL)")
        elif c.kind in ("money", "rate", "number"):
            t = {"money": "DECIMAL(19,4)", "rate": "DECIMAL(16,8)", "number": "DECIMAL(20,0)"}[c.kind]
            checks.append(f"({n} IS NULL OR TRY_CAST({n} AS {t}) IS NOT NULL)")
    return " AND ".join(checks) or "true"


def _quality(spec: FeedSpec) -> str:
    key = ", ".join(spec.key)
    all_cols = ", ".join(["id", *spec.column_names, "batch_no"])
    return f"""
SELECT '{spec.name}' AS table_name,
  (SELECT COUNT(*) FROM {spec.name}) AS total_rows,
  (SELECT COUNT(*) FROM {spec.name} WHERE NOT ({_filter(spec)})) AS dropped_null,
  (SELECT COUNT(*) FROM {spec.name}) - (SELECT COUNT(*) FROM (SELECT DISTINCT {all_cols}
                                                              FROM {spec.name})) AS exact_repeats,
  (SELECT COUNT(*) FROM ranked_{spec.name} WHERE rn > 1) AS superseded,
  (SELECT COUNT(*) FROM ranked_{spec.name} WHERE rn = 1) AS kept,
  (SELECT COUNT(*) FROM ranked_{spec.name} WHERE rn = 1 AND NOT ({_types_ok(spec)}))
    AS unparseable_kept,
  (SELECT COUNT(*) FROM (SELECT {key} FROM ranked_{spec.name} GROUP BY {key}
                         HAVING COUNT(*) > 1)) AS key_groups_multi,
  (SELECT COUNT(*) FROM {spec.name} WHERE id IS NULL) AS null_id"""


def _ranked(spec: FeedSpec) -> str:
    key = ", ".join(spec.key)
    return (f"ranked_{spec.name} AS (SELECT *, row_number() OVER (PARTITION BY {key} "
            f"ORDER BY {_order(spec)}) AS rn FROM {spec.name} WHERE {_filter(spec)})")


def _disagreements(spec: FeedSpec) -> str:
    key = ", ".join(spec.key)
    rest = ", ".join(f"{c} DESC NULLS FIRST" for c in spec.non_key)
    same = " AND ".join(f"t.{c} IS NOT DISTINCT FROM n.{c}" for c in ["id", "batch_no", *spec.non_key])
    join = " AND ".join(f"t.{k} = n.{k}" for k in spec.key)
    return f"""
SELECT '{spec.name}' AS table_name, concat_ws('|', {", ".join(f"t.{k}" for k in spec.key)}) AS key_text,
       t.id AS text_win_id, n.id AS numeric_win_id
FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY id DESC, batch_no DESC, {rest}) AS r
      FROM {spec.name} WHERE {_filter(spec)} AND regexp_full_match(id, '[0-9]+')) t
JOIN (SELECT *, row_number() OVER (PARTITION BY {key}
                                   ORDER BY CAST(id AS DECIMAL(38,0)) DESC, batch_no DESC, {rest}) AS r
      FROM {spec.name} WHERE {_filter(spec)} AND regexp_full_match(id, '[0-9]+')) n
  ON {join} AND t.r = 1 AND n.r = 1
WHERE NOT ({same})"""


# Per feed: rows dropped, repeated, superseded, kept and kept but untypeable.
STAGING_QUALITY_REPORT_SQL = (
    "WITH " + ",\n".join(_ranked(FEEDS[n]) for n in LOAD_ORDER) + "\n"
    + "\nUNION ALL".join(_quality(FEEDS[n]) for n in LOAD_ORDER))

# Raw keys whose winner differs between text and numeric id order.
ID_ORDER_DISAGREEMENTS_SQL = "\nUNION ALL".join(_disagreements(FEEDS[n]) for n in LOAD_ORDER)

# Every filtered raw posting row that lost the per-key choice, beside the winner.
SUPERSEDED_STAGING_ROWS_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER w AS rn,
         first_value(id) OVER w AS win_id, first_value(batch_no) OVER w AS win_batch_no,
         first_value(credit_amount) OVER w AS win_credit_amount,
         first_value(debet_amount) OVER w AS win_debet_amount
  FROM ft_posting_f WHERE {_filter(POSTINGS)}
  WINDOW w AS (PARTITION BY oper_date, credit_account_rk, debet_account_rk
               ORDER BY {_order(POSTINGS)}
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
SELECT oper_date, credit_account_rk, debet_account_rk, id, batch_no, credit_amount, debet_amount,
       win_id, win_batch_no, win_credit_amount, win_debet_amount,
       credit_amount = win_credit_amount AND debet_amount = win_debet_amount AS same_values
FROM r WHERE rn > 1
"""

# Raw posting keys with several distinct amount pairs, and the debit amount lost.
POSTING_KEY_COLLISIONS_SQL = f"""
WITH f AS (SELECT * FROM ft_posting_f WHERE {_filter(POSTINGS)}),
kept AS (
  SELECT oper_date, credit_account_rk, debet_account_rk, debet_amount FROM (
    SELECT *, row_number() OVER (PARTITION BY oper_date, credit_account_rk, debet_account_rk
                                 ORDER BY {_order(POSTINGS)}) AS rn FROM f) WHERE rn = 1
),
pairs AS (SELECT DISTINCT oper_date, credit_account_rk, debet_account_rk, credit_amount,
                          debet_amount FROM f),
g AS (
  SELECT p.oper_date, p.credit_account_rk, p.debet_account_rk, COUNT(*) AS n_distinct,
         SUM(TRY_CAST(p.debet_amount AS DECIMAL(19,4))) AS all_debet
  FROM pairs p GROUP BY 1, 2, 3 HAVING COUNT(*) >= 2
)
SELECT g.oper_date, g.credit_account_rk, g.debet_account_rk,
       (SELECT COUNT(*) FROM f WHERE f.oper_date = g.oper_date
          AND f.credit_account_rk = g.credit_account_rk
          AND f.debet_account_rk = g.debet_account_rk) AS n_rows,
       g.n_distinct,
       CAST(g.all_debet - TRY_CAST(k.debet_amount AS DECIMAL(19,4)) AS DECIMAL(38,4)) AS lost_debet
FROM g JOIN kept k ON k.oper_date = g.oper_date AND k.credit_account_rk = g.credit_account_rk
 AND k.debet_account_rk = g.debet_account_rk
"""


def _detail_sql(spec: FeedSpec) -> str:
    from kassa.plans import reference_sql

    return {
        "ft_posting_f": reference_sql.POSTINGS_DETAIL_SQL,
        "ft_balance_f": reference_sql.BALANCES_DETAIL_SQL,
        "md_account_d": reference_sql.ACCOUNTS_DETAIL_SQL,
        "md_currency_d": reference_sql.CURRENCIES_DETAIL_SQL,
        "md_exchange_rate_d": reference_sql.RATES_DETAIL_SQL,
        "md_ledger_account_s": reference_sql.LEDGERS_DETAIL_SQL,
    }[spec.name]


def _violations(spec: FeedSpec) -> str:
    key = ", ".join(spec.key)
    key_null = " OR ".join(f"{k} IS NULL" for k in spec.key)
    not_null = " OR ".join(f"{c} IS NULL" for c in spec.not_null) or "false"
    too_long = " OR ".join(f"length({c}) > {n}" for c, n in spec.length_limits.items()) or "false"
    d = f"({_detail_sql(spec)})"
    return f"""
SELECT '{spec.name}' AS table_name, 'key_null' AS rule,
       CAST((SELECT COUNT(*) FROM {d} WHERE {key_null}) AS BIGINT) AS violations
UNION ALL SELECT '{spec.name}', 'key_duplicate',
       CAST(COALESCE((SELECT SUM(n) FROM (SELECT COUNT(*) AS n FROM {d} GROUP BY {key}
                                          HAVING COUNT(*) > 1)), 0) AS BIGINT)
UNION ALL SELECT '{spec.name}', 'not_null',
       CAST((SELECT COUNT(*) FROM {d} WHERE {not_null}) AS BIGINT)
UNION ALL SELECT '{spec.name}', 'too_long',
       CAST((SELECT COUNT(*) FROM {d} WHERE {too_long}) AS BIGINT)"""


# Rule violations of the six detail tables, as the loads build them.
DETAIL_CONSTRAINT_CHECK_SQL = "\nUNION ALL".join(_violations(FEEDS[n]) for n in LOAD_ORDER)

# Rows staged per feed from its files: every raw row.
STAGING_CSV_LOAD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, COUNT(*) AS rows_loaded FROM {n}" for n in LOAD_ORDER)

# Detail tables after a stopped run and two reruns: those of one clean load.
LOAD_RERUN_IDEMPOTENT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, COUNT(*) AS row_count, true AS rows_equal "
    f"FROM ({_detail_sql(FEEDS[n])})" for n in LOAD_ORDER)

# The ledger feed after a CP866 round trip: the raw feed itself.
FEED_TRANSCODE_CP866_SQL = "SELECT * FROM md_ledger_account_s"
