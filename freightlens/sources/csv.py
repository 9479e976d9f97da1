"""Reading and writing tables as CSV folders.

Format: UTF-8, comma separated, a header line per file, LF line ends.  NULL
is an empty unquoted field and the empty string is a quoted empty field
(``""``); fields holding a comma, quote or line break are quoted with inner
quotes doubled.  Leading and trailing spaces are kept byte for byte.

Files are read with every column as text and bound to the declared schema
by header name, never by position, and never with schema inference.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freightlens.schemas import LOAD_TIME, TableSpec

# A NULL marker that cannot occur in data: unquoted empty fields read as NULL
# through it, while quoted empty fields stay ''.
NULL_MARKER = "\u0000\u0001null\u0001\u0000"

INTEGER_FLOAT = r"^(-?[0-9]+)\.0$"

# A file with quoted line breaks is read by one task, so files stay this small.
MAX_RECORDS_PER_FILE = 1_000_000


def read_csv_text(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Every column of a CSV folder as text, named by the header.

    ``multiline`` allows quoted line breaks; each file is then read by one
    task, so large inputs should come as many files.
    """
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("multiLine", multiline)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", NULL_MARKER)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def repair_integer_text(df: DataFrame, columns: list[str]) -> DataFrame:
    """Turn integers written as floats (``181.0``, ``-7.0``) back into integer text.

    Only an optional minus, digits and exactly ``.0`` are rewritten; ``1.05``,
    ``1.00`` and other text are left alone.
    """
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: repair_integer(F.col(c)) for c in present}) if present else df


def repair_integer(text: Column) -> Column:
    shaped = text.rlike(INTEGER_FLOAT) & ~text.contains("\n")
    return F.when(shaped, F.regexp_replace(text, INTEGER_FLOAT, "$1")).otherwise(text)


def default_value(value: object, dtype: T.DataType) -> Column:
    if value == LOAD_TIME:
        return F.localtimestamp().cast(dtype)
    return F.lit(value).cast(dtype)


def apply_defaults(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add the declared columns missing from ``df`` with their default, or NULL.

    Columns present keep their values, explicit NULLs included; the result
    has the declared columns in declared order (extra columns are dropped).
    """
    return df.select(*declared_columns(df, spec))


def declared_columns(df: DataFrame, spec: TableSpec) -> list[Column]:
    """The declared columns in order: present ones as they are, absent ones defaulted."""
    cols = []
    for name, dtype in spec.columns:
        if name in df.columns:
            cols.append(F.col(name))
        else:
            cols.append(default_value(spec.defaults.get(name), dtype).alias(name))
    return cols


def typed_columns(text: DataFrame, spec: TableSpec) -> dict[str, Column]:
    """Declared-type values of each text column present (malformed values become NULL)."""
    out = {}
    for name, dtype in spec.columns:
        if name in text.columns:
            out[name] = F.col(name) if isinstance(dtype, T.StringType) else F.col(name).try_cast(dtype)
    return out


def bind(text: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast text columns to the declared types by name, then default the absent ones."""
    typed = text.select(*[c.alias(n) for n, c in typed_columns(text, spec).items()])
    return apply_defaults(typed, spec)


def read_csv_table(spark: SparkSession, path: str, spec: TableSpec, repair: bool = True) -> DataFrame:
    """A CSV folder as a typed table in declared column order, bound by header name."""
    text = read_csv_text(spark, path)
    if repair:
        text = repair_integer_text(text, spec.integer_columns())
    return bind(text, spec)


def as_text(df: DataFrame) -> DataFrame:
    """Every column cast to its canonical text form (dates ``yyyy-MM-dd``, plain decimals)."""
    return df.select(*[F.col(f.name).cast("string").alias(f.name) for f in df.schema.fields])


def write_csv_table(df: DataFrame, path: str, mode: str = "overwrite", max_records_per_file: int = MAX_RECORDS_PER_FILE) -> None:
    """Write ``df`` as a CSV folder in the format described above.

    ``mode='append'`` adds files next to existing ones.  Values are written
    in their canonical text form, which :func:`read_csv_table` reads back to
    the same typed values, microseconds included.
    """
    writer = (
        as_text(df)
        .write.mode(mode)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("lineSep", "\n")
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("maxRecordsPerFile", int(max_records_per_file))
    )
    writer.csv(path)
