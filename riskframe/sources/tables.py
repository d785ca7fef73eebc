"""The eight credit tables: declared schemas, readers and the ingest step.

Every table is one Parquet dataset named after the table (``bureau.parquet``)
inside a folder that callers pass in. The declared schema lists the columns
the jobs rely on and their Spark types; files may carry more columns, which
pass through untouched.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Declared columns of each table, in file order, as (name, Spark SQL type).
_FLAG_DOCUMENTS = [(f"FLAG_DOCUMENT_{i}", "int") for i in range(2, 22)]

_APPLICATION_COMMON = [
    ("NAME_CONTRACT_TYPE", "string"),
    ("CODE_GENDER", "string"),
    ("FLAG_OWN_CAR", "string"),
    ("FLAG_OWN_REALTY", "string"),
    ("CNT_CHILDREN", "bigint"),
    ("AMT_INCOME_TOTAL", "double"),
    ("AMT_CREDIT", "double"),
    ("AMT_ANNUITY", "double"),
    ("AMT_GOODS_PRICE", "double"),
    ("NAME_TYPE_SUITE", "string"),
    ("NAME_INCOME_TYPE", "string"),
    ("NAME_EDUCATION_TYPE", "string"),
    ("NAME_FAMILY_STATUS", "string"),
    ("NAME_HOUSING_TYPE", "string"),
    ("DAYS_BIRTH", "bigint"),
    ("DAYS_EMPLOYED", "bigint"),
    ("DAYS_REGISTRATION", "double"),
    ("DAYS_ID_PUBLISH", "bigint"),
    ("OCCUPATION_TYPE", "string"),
    ("CNT_FAM_MEMBERS", "double"),
    ("WEEKDAY_APPR_PROCESS_START", "string"),
    ("ORGANIZATION_TYPE", "string"),
    ("EXT_SOURCE_1", "double"),
    ("EXT_SOURCE_2", "double"),
    ("EXT_SOURCE_3", "double"),
    ("YEARS_BEGINEXPLUATATION_MEDI", "double"),
    ("FLOORSMAX_MEDI", "double"),
    ("DAYS_LAST_PHONE_CHANGE", "double"),
    *_FLAG_DOCUMENTS,
    ("AMT_REQ_CREDIT_BUREAU_DAY", "double"),
    ("AMT_REQ_CREDIT_BUREAU_YEAR", "double"),
]

SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "application_train": [("SK_ID_CURR", "bigint"), ("TARGET", "int"), *_APPLICATION_COMMON],
    "application_test": [("SK_ID_CURR", "bigint"), *_APPLICATION_COMMON],
    "bureau": [
        ("SK_ID_CURR", "bigint"),
        ("SK_ID_BUREAU", "bigint"),
        ("CREDIT_ACTIVE", "string"),
        ("CREDIT_CURRENCY", "string"),
        ("DAYS_CREDIT", "bigint"),
        ("CREDIT_DAY_OVERDUE", "bigint"),
        ("DAYS_CREDIT_ENDDATE", "double"),
        ("DAYS_ENDDATE_FACT", "double"),
        ("AMT_CREDIT_MAX_OVERDUE", "double"),
        ("CNT_CREDIT_PROLONG", "bigint"),
        ("AMT_CREDIT_SUM", "double"),
        ("AMT_CREDIT_SUM_DEBT", "double"),
        ("AMT_CREDIT_SUM_LIMIT", "double"),
        ("AMT_CREDIT_SUM_OVERDUE", "double"),
        ("CREDIT_TYPE", "string"),
        ("DAYS_CREDIT_UPDATE", "bigint"),
        ("AMT_ANNUITY", "double"),
    ],
    "bureau_balance": [
        ("SK_ID_BUREAU", "bigint"),
        ("MONTHS_BALANCE", "bigint"),
        ("STATUS", "string"),
    ],
    "previous_application": [
        ("SK_ID_PREV", "bigint"),
        ("SK_ID_CURR", "bigint"),
        ("NAME_CONTRACT_TYPE", "string"),
        ("AMT_ANNUITY", "double"),
        ("AMT_APPLICATION", "double"),
        ("AMT_CREDIT", "double"),
        ("AMT_DOWN_PAYMENT", "double"),
        ("AMT_GOODS_PRICE", "double"),
        ("NAME_CASH_LOAN_PURPOSE", "string"),
        ("NAME_CONTRACT_STATUS", "string"),
        ("DAYS_DECISION", "bigint"),
        ("NAME_PAYMENT_TYPE", "string"),
        ("CODE_REJECT_REASON", "string"),
        ("NAME_CLIENT_TYPE", "string"),
        ("CHANNEL_TYPE", "string"),
        ("CNT_PAYMENT", "double"),
        ("NAME_YIELD_GROUP", "string"),
        ("DAYS_FIRST_DRAWING", "double"),
        ("DAYS_FIRST_DUE", "double"),
        ("DAYS_LAST_DUE", "double"),
        ("DAYS_TERMINATION", "double"),
        ("NFLAG_INSURED_ON_APPROVAL", "double"),
    ],
    "pos_cash_balance": [
        ("SK_ID_PREV", "bigint"),
        ("SK_ID_CURR", "bigint"),
        ("MONTHS_BALANCE", "bigint"),
        ("CNT_INSTALMENT", "double"),
        ("CNT_INSTALMENT_FUTURE", "double"),
        ("NAME_CONTRACT_STATUS", "string"),
        ("SK_DPD", "bigint"),
        ("SK_DPD_DEF", "bigint"),
    ],
    "credit_card_balance": [
        ("SK_ID_PREV", "bigint"),
        ("SK_ID_CURR", "bigint"),
        ("MONTHS_BALANCE", "bigint"),
        ("AMT_BALANCE", "double"),
        ("AMT_CREDIT_LIMIT_ACTUAL", "double"),
        ("AMT_DRAWINGS_ATM_CURRENT", "double"),
        ("AMT_DRAWINGS_CURRENT", "double"),
        ("AMT_INST_MIN_REGULARITY", "double"),
        ("AMT_PAYMENT_CURRENT", "double"),
        ("AMT_RECEIVABLE_PRINCIPAL", "double"),
        ("AMT_RECIVABLE", "double"),
        ("AMT_TOTAL_RECEIVABLE", "double"),
        ("CNT_DRAWINGS_CURRENT", "bigint"),
        ("NAME_CONTRACT_STATUS", "string"),
        ("SK_DPD", "bigint"),
        ("SK_DPD_DEF", "bigint"),
    ],
    "installments_payments": [
        ("SK_ID_PREV", "bigint"),
        ("SK_ID_CURR", "bigint"),
        ("NUM_INSTALMENT_VERSION", "double"),
        ("NUM_INSTALMENT_NUMBER", "bigint"),
        ("DAYS_INSTALMENT", "double"),
        ("DAYS_ENTRY_PAYMENT", "double"),
        ("AMT_INSTALMENT", "double"),
        ("AMT_PAYMENT", "double"),
    ],
}

CREDIT_TABLES = tuple(SCHEMAS)
HISTORY_TABLES = (
    "bureau",
    "bureau_balance",
    "previous_application",
    "pos_cash_balance",
    "credit_card_balance",
    "installments_payments",
)


def table_path(folder: str, name: str, ext: str = "parquet") -> str:
    return f"{folder.rstrip('/')}/{name}.{ext}"


def read_parquet(spark: SparkSession, path: str, columns: Iterable[str] | None = None) -> DataFrame:
    """Load one Parquet table; with ``columns`` only those are scanned."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns is not None else df


def read_table(spark: SparkSession, folder: str, name: str, columns: Iterable[str] | None = None) -> DataFrame:
    return read_parquet(spark, table_path(folder, name), columns)


def read_tables(spark: SparkSession, folder: str, names: Iterable[str] = CREDIT_TABLES) -> dict[str, DataFrame]:
    """Catalog of lazily read tables keyed by table name."""
    return {n: read_table(spark, folder, n) for n in names}


def read_csv(spark: SparkSession, path: str, schema: list[tuple[str, str]] | None = None) -> DataFrame:
    """Read delimited text with a header.

    With a declared schema, every field is read as text and cast to its
    declared type, so empty fields and the literal ``NaN`` become NULL;
    undeclared columns pass through as text. Without one, types are inferred.
    """
    if schema is None:
        return spark.read.csv(path, header=True, inferSchema=True, escape='"')
    raw = spark.read.csv(path, header=True, inferSchema=False, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    declared = dict(schema)
    cols = []
    for name in raw.columns:
        c = F.col(f"`{name}`")
        cleaned = F.when(c.isin("", "NaN"), F.lit(None)).otherwise(c)
        if name in declared and declared[name] != "string":
            cols.append(cleaned.cast(declared[name]).alias(name))
        else:
            cols.append(cleaned.alias(name))
    return raw.select(*cols)


def check_columns(name: str, df: DataFrame, schema: list[tuple[str, str]] | None = None) -> None:
    """Raise if a declared column of table ``name`` is missing from ``df``."""
    have = set(df.columns)
    for col, _ in schema if schema is not None else SCHEMAS[name]:
        if col not in have:
            raise ValueError(f"table {name}: declared column {col} is missing")


def hadoop_path(spark: SparkSession, path: str):
    """``(FileSystem, Path)`` of the cluster's file system for ``path`` (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_path(spark, path)
    return bool(fs.exists(p))


def table_stamp(spark: SparkSession, folder: str, name: str) -> tuple[str, int, int]:
    """(path, bytes, time of the last change) of a table's files."""
    fs, p = hadoop_path(spark, table_path(folder, name))
    return fs.makeQualified(p).toString(), fs.getContentSummary(p).getLength(), fs.getFileStatus(p).getModificationTime()


def load_tables(
    spark: SparkSession,
    folder: str,
    names: Iterable[str] = CREDIT_TABLES,
    copy_folder: str | None = None,
) -> dict[str, DataFrame]:
    """Load tables, preferring columnar copies and making them when missing.

    Per table: an existing ``NAME.parquet`` (in ``folder`` or ``copy_folder``)
    is used as it is. Otherwise ``NAME.csv`` is read with the declared types
    and written once as Parquet to ``copy_folder`` (default ``folder``); the
    copy is staged under a fresh name and renamed into place, so a run that
    stops half way leaves no partial copy under the final name. A table with
    neither file raises ``FileNotFoundError``.
    """
    copy_folder = copy_folder or folder
    out: dict[str, DataFrame] = {}
    for name in names:
        schema = SCHEMAS.get(name)
        copies = [table_path(folder, name), table_path(copy_folder, name)]
        existing = next((p for p in copies if path_exists(spark, p)), None)
        if existing is None:
            csv = table_path(folder, name, "csv")
            if not path_exists(spark, csv):
                raise FileNotFoundError(f"table {name}: neither {copies[-1]} nor {csv} exists")
            df = read_csv(spark, csv, schema)
            if schema is not None:
                check_columns(name, df, schema)
            target = table_path(copy_folder, name)
            staging = f"{target}.staging-{uuid.uuid4().hex}"
            df.write.parquet(staging)
            fs, src = hadoop_path(spark, staging)
            _, dst = hadoop_path(spark, target)
            if not fs.exists(dst):
                fs.rename(src, dst)
            existing = target
        df = read_parquet(spark, existing)
        if schema is not None:
            check_columns(name, df, schema)
        out[name] = df
    return out
