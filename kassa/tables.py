"""Table specifications for the four warehouse layers.

A feed arrives as an all-text staging table (``source`` layer). Its detail
table (``ds`` layer) is typed, keyed and deduplicated. Every load is driven by
one :class:`FeedSpec`: the column order, how each column is typed, which
columns form the key, which must be present, and which are written only on
insert.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class Column:
    """One feed column and the rule that types it.

    ``kind`` is one of ``date_iso`` (year-month-day text), ``date_dmy``
    (day.month.year text), ``key`` (whole number as bigint), ``int``,
    ``money`` (decimal(19,4)), ``rate`` (decimal(16,8)), ``number``
    (decimal(20,0)), ``text`` (cut to ``length`` characters) and ``char``
    (cut or space-padded to exactly ``length`` characters).
    """

    name: str
    kind: str
    length: int | None = None

    @property
    def data_type(self) -> T.DataType:
        return {
            "date_iso": T.TimestampNTZType(),
            "date_dmy": T.TimestampNTZType(),
            "key": T.LongType(),
            "int": T.IntegerType(),
            "money": T.DecimalType(19, 4),
            "rate": T.DecimalType(16, 8),
            "number": T.DecimalType(20, 0),
            "text": T.StringType(),
            "char": T.StringType(),
        }[self.kind]


@dataclass(frozen=True)
class FeedSpec:
    """A raw feed and the detail table it is loaded into."""

    name: str
    columns: tuple[Column, ...]
    key: tuple[str, ...]
    required: tuple[str, ...]
    insert_only: tuple[str, ...] = field(default_factory=tuple)
    not_null: tuple[str, ...] = field(default_factory=tuple)

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def non_key(self) -> list[str]:
        return [c.name for c in self.columns if c.name not in self.key]

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    @property
    def key_date(self) -> str:
        """The date column of the key, which tells the row's month."""
        return next(c.name for c in self.columns if c.name in self.key and c.kind.startswith("date"))

    @property
    def staging_schema(self) -> T.StructType:
        """The all-text staging table: ``id``, the feed columns, ``batch_no``."""
        fields = [T.StructField("id", T.StringType())]
        fields += [T.StructField(c.name, T.StringType()) for c in self.columns]
        fields.append(T.StructField("batch_no", T.LongType()))
        return T.StructType(fields)

    @property
    def detail_schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.data_type) for c in self.columns])

    @property
    def id_required(self) -> bool:
        return "id" in self.required

    @property
    def length_limits(self) -> dict[str, int]:
        return {c.name: c.length for c in self.columns if c.length is not None}


POSTINGS = FeedSpec(
    name="ft_posting_f",
    columns=(
        Column("oper_date", "date_iso"),
        Column("credit_account_rk", "key"),
        Column("debet_account_rk", "key"),
        Column("credit_amount", "money"),
        Column("debet_amount", "money"),
    ),
    key=("oper_date", "credit_account_rk", "debet_account_rk"),
    required=("id", "oper_date", "credit_account_rk", "debet_account_rk",
              "credit_amount", "debet_amount"),
)

BALANCES = FeedSpec(
    name="ft_balance_f",
    columns=(
        Column("on_date", "date_dmy"),
        Column("account_rk", "key"),
        Column("currency_rk", "key"),
        Column("balance_out", "money"),
    ),
    key=("on_date", "account_rk"),
    required=("id", "on_date", "account_rk"),
)

ACCOUNTS = FeedSpec(
    name="md_account_d",
    columns=(
        Column("data_actual_date", "date_iso"),
        Column("data_actual_end_date", "date_iso"),
        Column("account_rk", "key"),
        Column("account_number", "number"),
        Column("char_type", "text", 1),
        Column("currency_rk", "key"),
        Column("currency_code", "text", 3),
    ),
    key=("data_actual_date", "account_rk"),
    required=("data_actual_date", "data_actual_end_date", "account_rk",
              "char_type", "currency_rk", "currency_code"),
    not_null=("data_actual_end_date", "char_type", "currency_rk", "currency_code"),
)

CURRENCIES = FeedSpec(
    name="md_currency_d",
    columns=(
        Column("currency_rk", "key"),
        Column("data_actual_date", "date_iso"),
        Column("data_actual_end_date", "date_iso"),
        Column("currency_code", "text", 3),
        Column("code_iso_char", "text", 3),
    ),
    key=("currency_rk", "data_actual_date"),
    required=("currency_rk", "data_actual_date"),
)

EXCHANGE_RATES = FeedSpec(
    name="md_exchange_rate_d",
    columns=(
        Column("data_actual_date", "date_iso"),
        Column("data_actual_end_date", "date_iso"),
        Column("currency_rk", "key"),
        Column("reduced_cource", "rate"),
        Column("code_iso_num", "text", 3),
    ),
    key=("data_actual_date", "currency_rk"),
    required=("data_actual_date", "currency_rk"),
)

LEDGER_ACCOUNTS = FeedSpec(
    name="md_ledger_account_s",
    columns=(
        Column("chapter", "char", 1),
        Column("chapter_name", "text", 16),
        Column("section_number", "int"),
        Column("section_name", "text", 22),
        Column("subsection_name", "text", 21),
        Column("ledger1_account", "int"),
        Column("ledger1_account_name", "text", 47),
        Column("ledger_account", "int"),
        Column("ledger_account_name", "text", 153),
        Column("characteristic", "char", 1),
        Column("is_resident", "int"),
        Column("is_reserve", "int"),
        Column("is_reserved", "int"),
        Column("is_loan", "int"),
        Column("is_reserved_assets", "int"),
        Column("is_overdue", "int"),
        Column("is_interest", "int"),
        Column("pair_account", "text", 5),
        Column("start_date", "date_iso"),
        Column("end_date", "date_iso"),
        Column("is_rub_only", "int"),
        Column("min_term", "text", 1),
        Column("min_term_measure", "text", 1),
        Column("max_term", "text", 1),
        Column("max_term_measure", "text", 1),
        Column("ledger_acc_full_name_translit", "text", 1),
        Column("is_revaluation", "text", 1),
        Column("is_correct", "text", 1),
    ),
    key=("ledger_account", "start_date"),
    required=("ledger_account", "start_date"),
    insert_only=("ledger_account_name",),
)

FEEDS: dict[str, FeedSpec] = {
    s.name: s
    for s in (POSTINGS, BALANCES, ACCOUNTS, CURRENCIES, EXCHANGE_RATES, LEDGER_ACCOUNTS)
}

# Feeds in the order the full load stages and upserts them.
LOAD_ORDER = ("ft_balance_f", "ft_posting_f", "md_account_d", "md_currency_d",
              "md_exchange_rate_d", "md_ledger_account_s")

# Mart and log schemas.
TURNOVER_SCHEMA = T.StructType([
    T.StructField("on_date", T.TimestampNTZType()),
    T.StructField("account_rk", T.LongType()),
    T.StructField("credit_amount_rub", T.DecimalType(38, 12)),
    T.StructField("credit_amount_rub_ths", T.DecimalType(38, 15)),
    T.StructField("debet_amount_rub", T.DecimalType(38, 12)),
    T.StructField("debet_amount_rub_ths", T.DecimalType(38, 15)),
])

_UNITS = T.DecimalType(16, 0)
_TOTAL = T.DecimalType(33, 4)
REPORT_SCHEMA = T.StructType([
    T.StructField("regn", T.DecimalType(4, 0)),
    T.StructField("plan", T.StringType()),
    T.StructField("num_sc", T.StringType()),
    T.StructField("a_p", T.StringType()),
    T.StructField("vr", _UNITS),
    T.StructField("vv", _UNITS),
    T.StructField("vitg", _TOTAL),
    T.StructField("ora", _UNITS),
    T.StructField("ova", _UNITS),
    T.StructField("oitga", _TOTAL),
    T.StructField("orp", _UNITS),
    T.StructField("ovp", _UNITS),
    T.StructField("oitgp", _TOTAL),
    T.StructField("ir", _UNITS),
    T.StructField("iv", _UNITS),
    T.StructField("iitg", _TOTAL),
    T.StructField("dt", T.DateType()),
    T.StructField("priz", T.DecimalType(1, 0)),
])

# Length limits of the report table's text columns, checked on import.
REPORT_TEXT_LIMITS = {"plan": 1, "num_sc": 5, "a_p": 1}

LOG_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("start_time", T.TimestampNTZType()),
    T.StructField("end_time", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("rows_count", T.LongType()),
    T.StructField("error_message", T.StringType()),
])
