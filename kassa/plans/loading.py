"""Load jobs: stage raw feeds, then cleanse and upsert them into the detail layer.

Every step is logged with its outcome and never raises: a failed step is
recorded with a NULL row count and its error, and later steps still run. A
detail load writes its whole result to a new table version and publishes it
only when complete, so a failure leaves the detail table as it was.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kassa.config import configure, new_namespace, new_warehouse_root
from kassa.operators.cleanse import clean_feed, upsert_by_key
from kassa.operators.temporal import side_by_side
from kassa.sources.feeds import read_raw
from kassa.sources.files import claim, names_in
from kassa.sources.table_csv import rows_apart
from kassa.sources.warehouse import LogEntry, Warehouse, count_while_writing, now
from kassa.tables import FEEDS, LOAD_ORDER, FeedSpec


def error_text(exc: BaseException) -> str:
    """The whole text of an error, for the audit row."""
    return str(exc).strip() or type(exc).__name__


def require_finished(entries: list[LogEntry]) -> None:
    """Raise if a step failed, naming every failed step and its error."""
    failed = [f"{e.table_name}: {e.error_message}" for e in entries if e.error_message is not None]
    if failed:
        raise RuntimeError("steps failed: " + "; ".join(failed))


def open_warehouse(spark: SparkSession, label: str,
                   only: tuple[tuple[str, str], ...] | None = None) -> Warehouse:
    """A new, empty warehouse for one job run, with its layer tables created.

    ``only`` limits the tables created (a one-feed load needs three).
    """
    configure(spark)
    wh = Warehouse(spark, new_warehouse_root(spark, label), new_namespace(label))
    wh.create_tables(only)
    return wh


def stage_rows(wh: Warehouse, spec: FeedSpec, rows: DataFrame, reload: bool = False,
               file_path: str | None = None) -> LogEntry:
    """Write all-text rows into a feed's staging table.

    Appends by default; ``reload`` replaces the staged rows, all or nothing.
    """
    start = now()
    try:
        staged, obs = count_while_writing(
            rows.select(*[F.col(c).cast(t) for c, t in
                          zip(spec.staging_schema.fieldNames(),
                              [f.dataType for f in spec.staging_schema.fields])]))
        if reload:
            wh.publish("source", spec.name, staged)
        else:
            wh.append("source", spec.name, staged)
        entry = LogEntry(f"source.{spec.name}", start, now(), "Loading finished",
                         file_path, int(obs.get["rows"]))
    except Exception as exc:
        entry = LogEntry(f"source.{spec.name}", start, now(), "Loading failed",
                         file_path, None, error_text(exc))
    wh.log([entry])
    return entry


def row_rule_counts(spec: FeedSpec) -> list:
    """Aggregates counting rows that break a detail table's row-level rules.

    They ride on the write as observed metrics, so checking costs no extra
    pass. Key uniqueness needs no such check: the keys come out of one
    aggregation on the typed key and an anti join, so they are unique by
    construction (the full four-rule check is ``detail_constraint_check``).
    """
    def any_of(conds):
        out = F.lit(False)
        for c in conds:
            out = out | c
        return out

    return [
        F.count_if(any_of([F.col(k).isNull() for k in spec.key])).alias("key_null"),
        F.count_if(any_of([F.col(c).isNull() for c in spec.not_null])).alias("not_null"),
        F.count_if(any_of([F.coalesce(F.length(c) > n, F.lit(False))
                           for c, n in spec.length_limits.items()])).alias("too_long"),
    ]


class StopRequested(Exception):
    """Raised by a stop hook to abandon a step before it publishes."""


def run_detail_load(wh: Warehouse, spec: FeedSpec,
                    stop_before_publish: bool = False) -> LogEntry:
    """Cleanse the staged feed and upsert it into its detail table.

    The row count is the number of keys inserted plus keys updated. The new
    table version is published only if no row breaks a row-level rule;
    ``stop_before_publish`` abandons the step after writing, as a job stopped
    at that point would, to show the old version stays in place.
    """
    start = now()
    try:
        batch = clean_feed(wh.table("source", spec.name), spec)
        merged = upsert_by_key(wh.table("ds", spec.name), batch, spec, flag="__new")
        obs = Observation()
        observed = merged.observe(obs, F.count_if(F.col("__new")).alias("rows"),
                                  *row_rule_counts(spec))

        def check(location: str) -> None:
            found = {k: v for k, v in obs.get.items() if k != "rows" and v}
            if found:
                raise ValueError(f"{spec.name}: rule violations {found}; not published")
            if stop_before_publish:
                raise StopRequested(f"{spec.name}: stopped before publishing {location}")

        wh.publish("ds", spec.name, observed.drop("__new"), check=check)
        entry = LogEntry(f"ds.{spec.name}", start, now(), "Update finished",
                         None, int(obs.get["rows"]))
    except Exception as exc:
        entry = LogEntry(f"ds.{spec.name}", start, now(), "Update failed",
                         None, None, error_text(exc))
    wh.log([entry])
    return entry


def load_warehouse(wh: Warehouse, raw: dict[str, DataFrame],
                   feeds: tuple[str, ...] = LOAD_ORDER, parallel: bool = True) -> list[LogEntry]:
    """Stage each raw feed, then run the detail loads, continuing past failures.

    The feeds are independent, so with ``parallel`` the six stagings run as
    concurrent Spark jobs, and then the six detail loads do; the scheduler
    fills the cluster with the small dimension loads while the posting load
    runs. Every step still logs its own audit row and never raises.
    """
    def each(step, names):
        if not parallel:
            return [step(name) for name in names]
        with ThreadPoolExecutor(max_workers=len(names)) as pool:
            return list(pool.map(step, names))

    entries = each(lambda name: stage_rows(wh, FEEDS[name], raw[name]), feeds)
    entries += each(lambda name: run_detail_load(wh, FEEDS[name]), feeds)
    return entries


def fingerprint(rows: DataFrame) -> str:
    """A text that is equal for equal rows, in whatever order and however often they are read."""
    first, second = (F.xxhash64(F.lit(seed), *rows.columns).cast("decimal(38,0)") for seed in (1, 2))
    return "-".join(str(value or 0) for value in rows.agg(F.count("*"), F.sum(first), F.sum(second)).first())


def load_changed_feeds(wh: Warehouse, raw: dict[str, DataFrame]) -> list[LogEntry]:
    """Reload the feeds whose rows differ from those loaded last, and upsert them.

    A feed counts as loaded once its detail load has finished, so after a stop or a
    failure the same call goes on with the rest. Returns the steps taken.
    """
    def load(name: str) -> list[LogEntry]:
        folder = f"{wh.root}/loaded/{name}"
        done, now_at = names_in(wh.spark, folder), fingerprint(raw[name])
        if done and done[-1].partition("_")[2] == now_at:
            return []
        entries = [stage_rows(wh, FEEDS[name], raw[name], reload=True)]
        if entries[0].error_message is None:
            entries.append(run_detail_load(wh, FEEDS[name]))
        if entries[-1].error_message is None:
            claim(wh.spark, f"{folder}/{len(done):010d}_{now_at}")
        return entries

    with ThreadPoolExecutor(max_workers=len(raw)) as pool:
        return [entry for entries in pool.map(load, raw) for entry in entries]


def raw_feeds(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {name: read_raw(spark, source_dir, spec) for name, spec in FEEDS.items()}


# -- jobs over a folder of raw feeds ------------------------------------------------

def load_one_feed(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Stage one whole raw feed into an empty warehouse and load its detail table."""
    wh = open_warehouse(spark, name, (("source", name), ("ds", name), ("logs", "logs")))
    spec = FEEDS[name]
    stage_rows(wh, spec, read_raw(spark, source_dir, spec))
    entry = run_detail_load(wh, spec)
    if entry.status != "Update finished":
        raise RuntimeError(f"{name} load failed: {entry.error_message}")
    return wh.table("ds", name)


def load_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed, deduplicated posting detail table from the whole posting feed."""
    return load_one_feed(spark, source_dir, "ft_posting_f")


def load_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed, deduplicated balance detail table from the whole balance feed."""
    return load_one_feed(spark, source_dir, "ft_balance_f")


def load_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed account-version dimension from the whole account feed."""
    return load_one_feed(spark, source_dir, "md_account_d")


def load_currencies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed currency-version dimension from the whole currency feed."""
    return load_one_feed(spark, source_dir, "md_currency_d")


def load_exchange_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed exchange-rate dimension from the whole rate feed."""
    return load_one_feed(spark, source_dir, "md_exchange_rate_d")


def load_ledger_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed chart-of-accounts dimension from the whole ledger feed."""
    return load_one_feed(spark, source_dir, "md_ledger_account_s")


def warehouse_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The full load into empty targets: six stagings, six detail loads.

    Returns the audit rows of the twelve steps.
    """
    wh = open_warehouse(spark, "warehouse")
    load_warehouse(wh, raw_feeds(spark, source_dir))
    return wh.logs().select("table_name", "status", "rows_count", "error_message",
                            "start_time", "end_time")


# -- reloads and restarts ----------------------------------------------------------

# Deliveries up to this batch make the first balance load of the reload job.
FIRST_BALANCE_BATCHES = 120


def balance_feed_reload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the balance deliveries up to batch 120, then reload the whole feed.

    The reload empties and refills staging, then upserts again: changed rows
    are updated in place and no key is duplicated.
    """
    wh = open_warehouse(spark, "reload")
    spec = FEEDS["ft_balance_f"]
    raw = read_raw(spark, source_dir, spec)
    stage_rows(wh, spec, raw.where(F.col("batch_no") <= FIRST_BALANCE_BATCHES))
    run_detail_load(wh, spec)
    stage_rows(wh, spec, raw, reload=True)
    entry = run_detail_load(wh, spec)
    if entry.status != "Update finished":
        raise RuntimeError(f"balance reload failed: {entry.error_message}")
    return wh.table("ds", spec.name)


def load_rerun_idempotent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rerun the detail loads after a stop and compare with one clean run.

    The posting load is stopped once after writing but before publishing;
    then all six loads run again from the start, and once more. Each final
    detail table is compared, as a multiset, with a single clean load.
    """
    raw = raw_feeds(spark, source_dir)
    clean = open_warehouse(spark, "clean")
    load_warehouse(clean, raw)
    wh = open_warehouse(spark, "rerun")
    for name in LOAD_ORDER:
        stage_rows(wh, FEEDS[name], raw[name])
    for name in LOAD_ORDER:
        run_detail_load(wh, FEEDS[name], stop_before_publish=(name == "ft_posting_f"))
        if name == "ft_posting_f":
            break
    for _ in range(2):
        for name in LOAD_ORDER:
            run_detail_load(wh, FEEDS[name])
    metrics = None
    for name in LOAD_ORDER:
        once, again = clean.table("ds", name), wh.table("ds", name)
        compared = side_by_side(once.agg(F.count(F.lit(1)).alias("row_count")), rows_apart(once, again)).select(
            F.lit(name).alias("table_name"), "row_count", ((F.col("missing") == 0) & (F.col("extra") == 0)).alias("rows_equal"))
        metrics = compared if metrics is None else metrics.unionByName(compared)
    return metrics
