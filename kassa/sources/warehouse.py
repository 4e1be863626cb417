"""The warehouse: four layers of catalog tables over Parquet, plus an audit log.

Layers are catalog databases: ``source`` (all-text staging), ``ds`` (typed
detail), ``dm`` (marts) and ``logs``. Each table is an external Parquet
table whose location is one *version directory* under the warehouse root.

Replacing a table's rows is all-or-nothing: the new rows are written to a
fresh version directory while readers still see the old one, and only a
complete write is published by repointing the table (``ALTER TABLE ... SET
LOCATION``). A failed or interrupted write leaves the table as it was, so a
load can simply be rerun. Old version directories stay, as readers may still
use them, until ``remove_old_versions`` is called.
"""

from __future__ import annotations

import datetime as dt
import threading
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kassa.sources.files import claim, file_system, names_in, norm_path
from kassa.tables import FEEDS, LOG_SCHEMA, REPORT_SCHEMA, TURNOVER_SCHEMA

LAYERS = ("source", "ds", "dm", "logs")
# Log ids that a writer claims at a time.
LOG_IDS = 1_000_000


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def table_schemas() -> dict[tuple[str, str], T.StructType]:
    """Every warehouse table and its schema, keyed by (layer, name)."""
    schemas: dict[tuple[str, str], T.StructType] = {}
    for spec in FEEDS.values():
        schemas[("source", spec.name)] = spec.staging_schema
        schemas[("ds", spec.name)] = spec.detail_schema
    schemas[("dm", "dm_account_turnover_f")] = TURNOVER_SCHEMA
    schemas[("dm", "dm_f101_round_f")] = REPORT_SCHEMA
    schemas[("dm", "dm_f101_round_f_v2")] = REPORT_SCHEMA
    schemas[("logs", "logs")] = LOG_SCHEMA
    return schemas


@dataclass
class LogEntry:
    """One audit row: a step attempt and its outcome."""

    table_name: str
    start_time: dt.datetime
    end_time: dt.datetime
    status: str
    file_path: str | None = None
    rows_count: int | None = None
    error_message: str | None = None


def now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


class Warehouse:
    """Catalog tables of one warehouse rooted at ``root``.

    ``namespace`` prefixes the catalog database names, so that several
    warehouses can live in one catalog; log rows name tables by layer and
    table only (``ds.ft_posting_f``).
    """

    def __init__(self, spark: SparkSession, root: str, namespace: str = "kassa"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.namespace = namespace
        self._next_log_id: int | None = None
        self._made: dict[tuple[str, str], list[str]] = {}
        # Steps may run in parallel threads; audit rows are appended one
        # write at a time so their ids stay unique and appends never overlap.
        self._log_lock = threading.Lock()

    # -- names and locations -------------------------------------------------
    def database(self, layer: str) -> str:
        return f"{self.namespace}_{layer}"

    def qualified(self, layer: str, name: str) -> str:
        return f"`{self.database(layer)}`.`{name}`"

    def _new_location(self, layer: str, name: str) -> str:
        stamp = now().strftime("%Y%m%dT%H%M%S%f")
        return f"{self.root}/{layer}/{name}/v{stamp}-{uuid.uuid4().hex[:8]}"

    # -- layer tables ----------------------------------------------------------
    def create_tables(self, only: Iterable[tuple[str, str]] | None = None) -> None:
        """Create the four layers and their tables where absent.

        ``only`` limits creation to the given (layer, name) tables.
        """
        wanted = None if only is None else set(only)
        for layer in LAYERS:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database(layer)}` "
                           f"LOCATION '{self.root}/{layer}'")
        for (layer, name), schema in table_schemas().items():
            if wanted is not None and (layer, name) not in wanted:
                continue
            if not self.exists(layer, name):
                self.spark.sql(
                    f"CREATE TABLE {self.qualified(layer, name)} ({_ddl(schema)}) "
                    f"USING parquet LOCATION '{self._new_location(layer, name)}'")

    def exists(self, layer: str, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database(layer)}.{name}")

    def location(self, layer: str, name: str) -> str:
        """The version directory a table currently points at."""
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(layer, name)}").collect()
        return next(r["data_type"] for r in rows if r["col_name"] == "Location")

    def table(self, layer: str, name: str) -> DataFrame:
        return self.spark.table(self.qualified(layer, name))

    def reset(self, layer: str, name: str) -> None:
        """Empty a table by pointing it at a fresh, empty version."""
        schema = table_schemas()[(layer, name)]
        self.publish(layer, name, self.spark.createDataFrame([], schema))

    # -- writes ------------------------------------------------------------------
    def publish(self, layer: str, name: str, rows: DataFrame,
                check: Callable[[str], None] | None = None) -> str:
        """Replace a table's rows with ``rows``, all or nothing.

        ``rows`` is written to a new version directory; any failure while it
        is computed or written raises before the table is touched. ``check``,
        when given, is called with the written location and may raise to
        stop publication (a failed validation, a stopped job). The table is
        then repointed and its cached file listing refreshed.
        """
        schema = table_schemas()[(layer, name)]
        location = self._new_location(layer, name)
        rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]) \
            .write.mode("errorifexists").parquet(location)
        self._made.setdefault((layer, name), []).append(location)
        if check is not None:
            check(location)
        self.spark.sql(f"ALTER TABLE {self.qualified(layer, name)} SET LOCATION '{location}'")
        self.spark.catalog.refreshTable(self.qualified(layer, name))
        return location

    def remove_old_versions(self, layer: str, name: str, keep: int = 1) -> int:
        """Delete versions of a table that this object wrote, but for the current one and the last ``keep`` before it.

        Readers that started longer ago lose their files. Versions that other jobs
        wrote stay. Returns the number deleted.
        """
        current = norm_path(self.location(layer, name))
        made = self._made.get((layer, name), [])
        older = [location for location in made if norm_path(location) != current]
        gone = older[:max(len(older) - keep, 0)]
        for location in gone:
            path, fs = file_system(self.spark, location)
            fs.delete(path, True)
        self._made[(layer, name)] = [location for location in made if location not in gone]
        return len(gone)

    def append(self, layer: str, name: str, rows: DataFrame) -> None:
        """Append rows to a table, matching columns by name (mart fill)."""
        schema = table_schemas()[(layer, name)]
        rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]) \
            .write.insertInto(self.qualified(layer, name))
        self.spark.catalog.refreshTable(self.qualified(layer, name))

    # -- audit log -----------------------------------------------------------------
    def log(self, entries: Iterable[LogEntry]) -> None:
        """Append audit rows in one write; ids ascend, and no other writer gets the same."""
        entries = list(entries)
        if not entries:
            return
        with self._log_lock:
            self._append_log(entries)

    def _append_log(self, entries: list[LogEntry]) -> None:
        rows = []
        for e in entries:
            if self._next_log_id is None or self._next_log_id % LOG_IDS == 0:
                self._next_log_id = self._claimed_ids()
            rows.append((self._next_log_id, e.table_name, e.start_time, e.end_time,
                         e.status, e.file_path, e.rows_count, e.error_message))
            self._next_log_id += 1
        self.append("logs", "logs", self.spark.createDataFrame(rows, LOG_SCHEMA))

    def _claimed_ids(self) -> int:
        """The first of the next ``LOG_IDS`` ids that no writer has claimed."""
        folder = f"{self.root}/log_ids"
        taken = [int(name) for name in names_in(self.spark, folder) if name.isdigit()]
        number = max(taken, default=-1) + 1
        while not claim(self.spark, f"{folder}/{number:010d}"):
            number += 1
        return number * LOG_IDS + 1

    def logs(self) -> DataFrame:
        return self.table("logs", "logs")


def count_while_writing(df: DataFrame, flag: str | None = None) -> tuple[DataFrame, Observation]:
    """Attach an observation that counts rows (or rows where ``flag`` holds) as
    ``df`` is written, so no second pass is needed for the audit row count."""
    obs = Observation()
    metric = F.count(F.lit(1)) if flag is None else F.count_if(F.col(flag))
    return df.observe(obs, metric.alias("rows")), obs
