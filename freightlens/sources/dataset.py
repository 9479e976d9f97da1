"""Full loads and exports of the nine-table dataset as CSV folders.

Each table lives in a CSV folder named after its report name (the orders
table in ``orders``); the typed dataset folder holds one snapshot table per
stored name, readable with :class:`freightlens.tables.Tables`.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freightlens import schemas
from freightlens.schemas import TableSpec, max_length
from freightlens.session import fresh_dir, parallel
from freightlens.sources.csv import default_value, read_csv_text, repair_integer_text, typed_columns, write_csv_table
from freightlens.tables import replace_table

LOADED = "LOADED"
REJECTED = "REJECTED"

NUMBER = r"^[+-]?[0-9]+$"
DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def _fault(text: Column | None, value: Column, dtype: T.DataType, required: bool, limit: int | None) -> Column:
    """The one kind of fault a value has, or NULL."""
    kind = F.when(F.lit(required) & value.isNull(), "null")
    if limit is not None:
        kind = kind.when(F.length(value) > limit, "length")
    if text is None:
        return kind
    number = text.rlike(DECIMAL if isinstance(dtype, T.DecimalType) else NUMBER) & F.lit(isinstance(dtype, T.NumericType))
    return F.when(text.isNotNull() & value.isNull(), F.when(number, "precision").otherwise("type")).otherwise(kind)


def staged_rows(text: DataFrame, spec: TableSpec) -> DataFrame:
    """The declared columns, typed, with each row's ``_faults`` and its number of ``_copies``.

    ``_faults`` lists ``(column_name, kind)``: text that isn't a value of the
    type (``type``), numbers too large for it (``precision``), missing required
    values (``null``) and texts over the limit (``length``).  Identical rows of
    a message feed become one with their number of copies.
    """
    text = repair_integer_text(text.select(*[c for c in spec.column_names if c in text.columns]), spec.integer_columns())
    if spec.repeats:
        text = text.groupBy(*text.columns).agg(F.count(F.lit(1)).alias("_copies"))
    else:
        text = text.withColumn("_copies", F.lit(1).cast("long"))
    typed = typed_columns(text, spec)
    faults = []
    for name, dtype in spec.columns:
        source = F.col(name) if name in typed else None
        value = typed.get(name, default_value(spec.defaults.get(name), dtype))
        limit = max_length(spec, name) if isinstance(dtype, T.StringType) else None
        faults.append(F.struct(F.lit(name).alias("column_name"), _fault(source, value, dtype, name in spec.required, limit).alias("kind")))
    values = [typed.get(name, default_value(spec.defaults.get(name), dtype)).alias(name) for name, dtype in spec.columns]
    return text.select(*values, "_copies", F.filter(F.array(*faults), lambda f: f["kind"].isNotNull()).alias("_faults"))


def violations(staged: DataFrame, spec: TableSpec) -> DataFrame:
    """``table_name, column_name, kind, violations`` of staged rows; ``key`` counts rows beyond the first of a key."""
    per_value = staged.select(F.explode("_faults").alias("f")).groupBy("f.column_name", "f.kind").agg(F.count(F.lit(1)).alias("violations"))
    per_key = staged.filter(F.col(spec.key).isNotNull()).groupBy(spec.key).agg((F.count(F.lit(1)) - 1).alias("n"))
    surplus = per_key.agg(F.sum("n").alias("violations")).filter("violations > 0")
    keys = surplus.select(F.lit(spec.key).alias("column_name"), F.lit("key").alias("kind"), "violations")
    return per_value.unionByName(keys).select(F.lit(spec.report_name).alias("table_name"), "column_name", "kind", "violations")


def staged_folder(spark: SparkSession, source_dir: str, spec: TableSpec) -> DataFrame | None:
    """:func:`staged_rows` of a CSV folder, or None if the folder is missing."""
    try:
        text = read_csv_text(spark, f"{source_dir.rstrip('/')}/{spec.report_name}")
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return staged_rows(text, spec)


def load_violations(spark: SparkSession, source_dir: str, specs: tuple[TableSpec, ...] = schemas.TABLES) -> DataFrame:
    """Why :func:`load_dataset` would reject tables: violations by table, column and kind."""

    def parse(spec: TableSpec) -> DataFrame | None:
        """Parsed once and kept, since values and keys are counted apart."""
        staged, folder = staged_folder(spark, source_dir, spec), fresh_dir(spark, f"staged-{spec.name}")
        if staged is None:
            return None
        staged.write.parquet(folder)
        return spark.read.parquet(folder)

    staged = parallel(spark, [lambda s=s: parse(s) for s in specs])
    found = spark.createDataFrame([], "table_name string, column_name string, kind string, violations bigint")
    for spec, rows in zip(specs, staged):
        if rows is not None:
            found = found.unionByName(violations(rows, spec))
    return found


def load_dataset(spark: SparkSession, source_dir: str, target_dir: str, specs: tuple[TableSpec, ...] = schemas.TABLES) -> DataFrame:
    """Full refresh of the typed dataset from CSV folders.

    Per table: read by header, repair integer text, default absent columns,
    reduce repeated messages to one, check constraints; a table with any
    violation is ``REJECTED`` and the previous one stays, otherwise it replaces
    that in one step and is ``LOADED``.  A missing folder loads an empty table.
    A table is written once: faults are counted as its rows pass, and readers get
    them only if there was none and the written keys are unique.
    Returns ``table_name, rows_read, rows_loaded, status`` per table plus a
    ``TOTAL`` row.
    """

    def one(spec: TableSpec) -> tuple:
        staged = staged_folder(spark, source_dir, spec)
        if staged is None:
            replace_table(spark.createDataFrame([], spec.schema), target_dir, spec.name)
            return (spec.report_name, 0, 0, LOADED)
        seen = Observation()
        counted = staged.observe(seen, F.count(F.lit(1)).alias("rows"), F.sum("_copies").alias("read"), F.count_if(F.size("_faults") > 0).alias("faulty"))

        def sound(written: DataFrame) -> bool:
            keys = written.select(spec.key).filter(F.col(spec.key).isNotNull())
            return not seen.get["faulty"] and keys.groupBy(spec.key).count().filter("count > 1").isEmpty()

        loaded = replace_table(counted.select(*spec.column_names), target_dir, spec.name, accept=sound)
        rows, read = seen.get["rows"], seen.get["read"] or 0
        return (spec.report_name, read, rows, LOADED) if loaded else (spec.report_name, read, 0, REJECTED)

    results = parallel(spark, [lambda s=s: one(s) for s in specs])
    total = ("TOTAL", sum(r[1] for r in results), sum(r[2] for r in results), None)
    return spark.createDataFrame(results + [total], "table_name string, rows_read bigint, rows_loaded bigint, status string")


def export_dataset(tables: dict[str, DataFrame], out_dir: str, specs: tuple[TableSpec, ...] = schemas.TABLES) -> DataFrame:
    """Write each table as a CSV folder (overwrite) and report rows written per folder."""
    spark = next(iter(tables.values())).sparkSession

    def one(spec: TableSpec) -> tuple:
        df = tables[spec.name]
        write_csv_table(df, f"{out_dir.rstrip('/')}/{spec.report_name}", mode="overwrite")
        return (spec.report_name, int(df.count()))

    results = parallel(spark, [lambda s=s: one(s) for s in specs if s.name in tables])
    return spark.createDataFrame(results, "table_name string, rows_written bigint")
