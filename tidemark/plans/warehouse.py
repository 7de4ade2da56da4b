"""Star-schema load: constraint checks, set-aside rows, repeatable full refresh.

The warehouse is a folder of Parquet tables (``dim_customers``, ``dim_products``,
``fact_orders``, ``fact_payments``, ``fact_events``) plus the issue log (``dq_issues``, JSON
Lines) and the ``violations`` table. A run:

1. creates any missing table empty, with its fixed schema;
2. reads and cleans the five exports, and stages the cleaned tables and the issue log as
   Parquet in a run folder under the shared checkpoint root, which fixes their content and
   cuts the lineage before the many reads that follow;
3. writes the issue log, replacing the previous one;
4. checks the constraints on the staged tables before any warehouse table is touched;
5. in strict mode stops on any violation; otherwise sets violating rows aside, with the
   orders and payments that depend on them, and overwrites the five tables.

Every write is an overwrite of deterministic content, so running again on the same input,
or restarting after a stop anywhere (between writes or inside one), ends with the same
tables and no doubled or mixed rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.quality import CLEAN_SCHEMAS, ISSUE_SCHEMA, clean_bundle

MONEY = "decimal(10,2)"
MONEY_LIMIT = "99999999.99"

WAREHOUSE_SCHEMAS = {
    "dim_customers": "customer_id bigint, full_name string, email string, phone string, "
                     "city string, created_at timestamp_ntz",
    "dim_products": f"product_id bigint, product_name string, category string, price {MONEY}, "
                    "currency string, is_active boolean",
    "fact_orders": f"order_id bigint, customer_id bigint, product_id bigint, quantity bigint, "
                   f"unit_price {MONEY}, amount {MONEY}, currency string, "
                   "order_timestamp timestamp_ntz, status string",
    "fact_payments": f"payment_id bigint, order_id bigint, payment_method string, "
                     f"amount {MONEY}, currency string, payment_timestamp timestamp_ntz",
    "fact_events": "event_id string, customer_id string, event_type string, "
                   "event_timestamp timestamp_ntz, product_id string",
}
VIOLATION_SCHEMA = "table_name string, row_key string, rule string"

# Cleaned source -> warehouse table.
TABLE_OF = {"customers": "dim_customers", "products": "dim_products", "orders": "fact_orders",
            "payments": "fact_payments", "events": "fact_events"}

# Primary key, foreign keys (column, parent table) and money columns per constrained table.
CONSTRAINTS = {
    "dim_customers": ("customer_id", [], []),
    "dim_products": ("product_id", [], ["price"]),
    "fact_orders": ("order_id", [("customer_id", "dim_customers"), ("product_id", "dim_products")],
                    ["unit_price", "amount"]),
    "fact_payments": ("payment_id", [("order_id", "fact_orders")], ["amount"]),
}

NULL_KEY = "null key"
DUPLICATE_KEY = "duplicate key"
MISSING_PARENT = "missing parent"
MONEY_OVERFLOW = "money overflow"
PARENT_SET_ASIDE = "parent set aside"


class ConstraintViolation(RuntimeError):
    """Raised by a strict load when the cleaned bundle breaks a warehouse constraint."""


def money_overflow(columns: list[str]) -> Column:
    """Whether any of the columns holds more than the warehouse's money type can."""
    over = F.lit(False)
    for c in columns:
        over = over | F.coalesce(F.abs(F.col(c)) > F.lit(MONEY_LIMIT).cast("decimal(38,2)"), F.lit(False))
    return over


def by_table(cleaned: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Re-key a cleaned bundle by warehouse table name."""
    return {TABLE_OF[k]: v for k, v in cleaned.items()}


def check_star_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (row, broken rule) over the constrained tables.

    Keys must be present and unique, non-NULL foreign keys must resolve, and money must fit
    ``decimal(10,2)``. A row breaking two rules gives two rows; a duplicated key gives one
    row per copy.
    """
    out = []
    for table, (key, parents, money) in CONSTRAINTS.items():
        df = tables[table]
        row_key = F.col(key).cast("string").alias("row_key")
        out.append(df.where(F.col(key).isNull())
                   .select(F.lit(table).alias("table_name"), row_key, F.lit(NULL_KEY).alias("rule")))
        repeated = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("copies")) \
            .where(F.col("copies") > 1).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        out.append(repeated.select(F.lit(table).alias("table_name"), row_key,
                                   F.lit(DUPLICATE_KEY).alias("rule")))
        if parents:
            missing = F.lit(False)
            probe = df
            for i, (fk, parent) in enumerate(parents):
                parent_key = CONSTRAINTS[parent][0]
                keys = tables[parent].where(F.col(parent_key).isNotNull()) \
                    .select(F.col(parent_key).alias(f"__pk{i}"), F.lit(True).alias(f"__hit{i}")) \
                    .dropDuplicates([f"__pk{i}"])
                probe = probe.join(keys, probe[fk] == keys[f"__pk{i}"], "left")
                missing = missing | (F.col(fk).isNotNull() & F.col(f"__hit{i}").isNull())
            out.append(probe.where(missing).select(F.lit(table).alias("table_name"), row_key,
                                                   F.lit(MISSING_PARENT).alias("rule")))
        if money:
            out.append(df.where(money_overflow(money)).select(F.lit(table).alias("table_name"), row_key,
                                             F.lit(MONEY_OVERFLOW).alias("rule")))
    result = out[0]
    for f in out[1:]:
        result = result.unionByName(f)
    return result


def set_aside(tables: dict[str, DataFrame], violations: DataFrame,
              materialize: Callable[[DataFrame, str], DataFrame] = lambda df, name: df
              ) -> tuple[dict[str, DataFrame], DataFrame]:
    """Split off violating rows and the orders and payments that depend on them.

    The kept orders are read several times; ``materialize`` may store them once.
    Returns the loadable tables (money narrowed to ``decimal(10,2)``) and all violations,
    cascaded rows included with the rule 'parent set aside'.
    """
    def bad_keys(table: str, name: str) -> DataFrame:
        return (violations.where((F.col("table_name") == table) & F.col("row_key").isNotNull())
                .select(F.col("row_key").cast("bigint").alias(name)).distinct())

    customers = tables["dim_customers"]
    products = tables["dim_products"]
    orders = tables["fact_orders"]
    payments = tables["fact_payments"]
    aside_customers = bad_keys("dim_customers", "customer_id")
    aside_products = bad_keys("dim_products", "product_id")

    ok_customers = customers.where(F.col("customer_id").isNotNull()) \
        .join(aside_customers, "customer_id", "left_anti")
    ok_products = products.where(F.col("product_id").isNotNull()) \
        .join(aside_products, "product_id", "left_anti")

    own_ok_orders = orders.where(F.col("order_id").isNotNull()) \
        .join(bad_keys("fact_orders", "order_id"), "order_id", "left_anti")
    ok_orders = materialize(own_ok_orders.join(aside_customers, "customer_id", "left_anti")
                            .join(aside_products, "product_id", "left_anti"), "kept_orders")
    cascaded_orders = own_ok_orders.join(ok_orders.select("order_id"), "order_id", "left_anti")

    own_ok_payments = payments.where(F.col("payment_id").isNotNull()) \
        .join(bad_keys("fact_payments", "payment_id"), "payment_id", "left_anti")
    ok_payments = own_ok_payments.join(ok_orders.select("order_id"), "order_id", "left_semi")
    cascaded_payments = own_ok_payments.join(ok_orders.select("order_id"), "order_id", "left_anti")

    cascaded = cascaded_orders.select(
        F.lit("fact_orders").alias("table_name"), F.col("order_id").cast("string").alias("row_key"),
        F.lit(PARENT_SET_ASIDE).alias("rule"),
    ).unionByName(cascaded_payments.select(
        F.lit("fact_payments").alias("table_name"),
        F.col("payment_id").cast("string").alias("row_key"), F.lit(PARENT_SET_ASIDE).alias("rule")))

    loadable = {
        "dim_customers": ok_customers,
        "dim_products": ok_products,
        "fact_orders": ok_orders,
        "fact_payments": ok_payments,
        "fact_events": tables["fact_events"],
    }
    loadable = {t: conform(df, t) for t, df in loadable.items()}
    return loadable, violations.unionByName(cascaded)


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select and cast a frame to its warehouse table's schema."""
    fields = [f.strip().split(" ", 1) for f in WAREHOUSE_SCHEMAS[table].split(", ")]
    return df.select(*[F.col(name).cast(dtype).alias(name) for name, dtype in fields])


def column_names(schema: str) -> list[str]:
    return [f.split(" ")[0] for f in schema.split(", ")]


def warehouse_frames(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The five warehouse tables a full refresh would load, as lazy DataFrames."""
    cleaned, _ = clean_bundle(raw)
    tables = by_table(cleaned)
    loadable, _ = set_aside(tables, check_star_constraints(tables))
    return loadable


# Writing ---------------------------------------------------------------------------------

def table_location(target: str, table: str) -> str:
    return f"{target.rstrip('/')}/{table}"


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists and holds a committed write."""
    return _exists(spark, path) and _exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def create_star_schema(spark: SparkSession, target: str) -> None:
    """Create every warehouse table that does not exist yet, empty, with its schema."""
    schemas = dict(WAREHOUSE_SCHEMAS)
    schemas["violations"] = VIOLATION_SCHEMA
    for table, schema in schemas.items():
        path = table_location(target, table)
        if not _exists(spark, path):
            spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    log_path = table_location(target, "dq_issues")
    if not _exists(spark, log_path):
        spark.createDataFrame([], ISSUE_SCHEMA).write.mode("ignore").json(log_path)


def load_table(df: DataFrame, path: str, mode: str = "append") -> None:
    """Load rows into the stored table at ``path``, creating it if it is missing.

    ``append`` adds the rows, ``replace`` leaves only them, and ``fail`` refuses with an error when
    the table exists. Appended columns are matched by name and must be those of the table; their
    values must fit its types. Rows are not checked for repeats.
    """
    modes = {"append": "append", "replace": "overwrite", "fail": "errorifexists"}
    if mode not in modes:
        raise ValueError(f"unknown load mode {mode!r}; use one of {', '.join(modes)}")
    if mode == "append" and table_exists(df.sparkSession, path):
        stored = df.sparkSession.read.parquet(path).schema
        if set(stored.names) != set(df.columns):
            raise ValueError(f"columns {sorted(df.columns)} do not match those of the table, "
                             f"{sorted(stored.names)}")
        df = df.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in stored])
    df.write.mode(modes[mode]).parquet(path)


def write_issue_log(issues: DataFrame, path: str) -> None:
    """Replace the issue log with UTF-8 JSON Lines; non-ASCII text stays readable."""
    issues.write.mode("overwrite").option("encoding", "UTF-8").option("ignoreNullFields", "false") \
        .json(path)


def read_issue_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ISSUE_SCHEMA).option("encoding", "UTF-8").json(path).select(*ISSUE_SCHEMA.names)


def read_staged_issues(spark: SparkSession, run_dir: str) -> DataFrame:
    """The issue log a run staged."""
    return spark.read.schema(ISSUE_SCHEMA).parquet(f"{run_dir}/issues")


def read_staged_clean(spark: SparkSession, run_dir: str) -> dict[str, DataFrame]:
    """The cleaned tables a run staged, keyed by source name."""
    return {s: spark.read.schema(schema).parquet(f"{run_dir}/clean_{s}")
            for s, schema in CLEAN_SCHEMAS.items()}


def read_warehouse(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """The five loaded tables, whether one refresh or a row of batches loaded them."""
    return {t: spark.read.schema(s).parquet(table_location(target, t)).select(*column_names(s))
            for t, s in WAREHOUSE_SCHEMAS.items()}


def stage(df: DataFrame, path: str, resume: bool = False) -> DataFrame:
    """Write a frame to the run folder and read it back, fixing its content.

    With ``resume``, a frame an earlier attempt already committed at ``path`` is read back
    instead of being computed again.
    """
    spark = df.sparkSession
    if not (resume and table_exists(spark, path)):
        df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def run_etl(spark: SparkSession, raw: dict[str, DataFrame], target: str, run_dir: str,
            strict: bool = False,
            after_write: Callable[[str], None] | None = None,
            resume: bool = False) -> DataFrame:
    """Full refresh of the warehouse at ``target`` from the raw exports.

    ``run_dir`` is a folder for this run's staged tables, on storage every executor can
    reach. ``after_write`` is called with each table name once its write has finished (a
    hook for progress reporting). Returns one row per written table with its row count.
    In strict mode any constraint violation raises :class:`ConstraintViolation` after the
    issue log and the violations are written, and no warehouse table is changed.

    ``resume`` restarts a stopped run on the same input in the same ``run_dir``: frames the
    stopped attempt committed there are read back instead of recomputed, and every
    warehouse table is written again, so the result equals one uninterrupted run.
    """
    create_star_schema(spark, target)
    cleaned, issues = clean_bundle(
        raw, materialize=lambda df, name: stage(df, f"{run_dir}/{name}", resume))
    staged = {TABLE_OF[s]: stage(df.select(*[c.split(" ")[0] for c in CLEAN_SCHEMAS[s].split(", ")]),
                                 f"{run_dir}/clean_{s}", resume)
              for s, df in cleaned.items()}
    issues = stage(issues, f"{run_dir}/issues", resume)
    write_issue_log(issues, table_location(target, "dq_issues"))
    _notify(after_write, "dq_issues")

    violations = stage(check_star_constraints(staged), f"{run_dir}/violations", resume)
    if strict:
        violations.write.mode("overwrite").parquet(table_location(target, "violations"))
        _notify(after_write, "violations")
        if violations.limit(1).count() > 0:
            raise ConstraintViolation("cleaned bundle breaks warehouse constraints; "
                                      f"see {table_location(target, 'violations')}")
        loadable = {t: conform(df, t) for t, df in staged.items()}
        all_violations = violations
    else:
        loadable, all_violations = set_aside(
            staged, violations, materialize=lambda df, name: stage(df, f"{run_dir}/{name}", resume))
        all_violations.write.mode("overwrite").parquet(table_location(target, "violations"))
        _notify(after_write, "violations")

    for table, df in loadable.items():
        df.write.mode("overwrite").parquet(table_location(target, table))
        _notify(after_write, table)
    return load_counts(spark, target)


def load_counts(spark: SparkSession, target: str) -> DataFrame:
    """Row count of every table a run writes, read back from the warehouse."""
    frames = []
    for table, df in read_warehouse(spark, target).items():
        frames.append(df.groupBy().count().select(F.lit(table).alias("table_name"),
                                                  F.col("count").alias("row_count")))
    frames.append(read_issue_log(spark, table_location(target, "dq_issues")).groupBy().count()
                  .select(F.lit("dq_issues").alias("table_name"), F.col("count").alias("row_count")))
    frames.append(spark.read.schema(VIOLATION_SCHEMA).parquet(table_location(target, "violations"))
                  .groupBy().count()
                  .select(F.lit("violations").alias("table_name"), F.col("count").alias("row_count")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _notify(hook, table: str) -> None:
    if hook is not None:
        hook(table)


# Stage hand-off and run reporting ------------------------------------------------------------

JSON_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def write_json_records(df: DataFrame, path: str) -> None:
    """Save a table as JSON records: ISO timestamps to the microsecond, decimals as
    exact text, NULL as null."""
    as_text = df.select(*(F.col(name).cast("string").alias(name) if kind.startswith("decimal")
                          else F.col(name) for name, kind in df.dtypes))
    (as_text.write.mode("overwrite").option("timestampNTZFormat", JSON_TIMESTAMP)
     .option("ignoreNullFields", "false").option("encoding", "UTF-8").json(path))


def read_json_records(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read JSON records back with a fixed schema (never an inferred one)."""
    return (spark.read.schema(schema).option("timestampNTZFormat", JSON_TIMESTAMP)
            .option("encoding", "UTF-8").json(path))


def json_handoff(spark: SparkSession, cleaned: dict[str, DataFrame], folder: str) -> DataFrame:
    """Hand the cleaned tables over as JSON and verify that nothing was lost.

    Each table is fixed as Parquet, written as JSON records and read back with its
    cleaner's schema. Both are counted per distinct row in one grouping, which compares them as
    bags of rows.
    One row per table: ``table_name, rows_written, rows_read, identical``.
    """
    out = None
    for source, df in cleaned.items():
        table = TABLE_OF[source]
        schema = CLEAN_SCHEMAS[source]
        cols = [c.split(" ")[0] for c in schema.split(", ")]
        written = stage(df.select(*cols), f"{folder}/{table}-parquet")
        write_json_records(written, f"{folder}/{table}-json")
        back = read_json_records(spark, f"{folder}/{table}-json", schema)

        sides = written.select("*", F.lit(1).alias("__w"), F.lit(0).alias("__r")).unionByName(
            back.select("*", F.lit(0).alias("__w"), F.lit(1).alias("__r")))
        row = sides.groupBy(*cols).agg(F.sum("__w").alias("__w"), F.sum("__r").alias("__r")).agg(
            F.coalesce(F.sum("__w"), F.lit(0)).alias("rows_written"),
            F.coalesce(F.sum("__r"), F.lit(0)).alias("rows_read"),
            (F.count_if(F.col("__w") != F.col("__r")) == 0).alias("identical")) \
            .select(F.lit(table).alias("table_name"), "rows_written", "rows_read", "identical")
        out = row if out is None else out.unionByName(row)
    return out


def stage_row_counts(raw: dict[str, DataFrame], run_dir: str, target: str) -> DataFrame:
    """Rows per source when read, after cleaning, as loaded, and issues logged.

    ``run_dir`` and ``target`` are the run folder and warehouse of a finished
    :func:`run_etl`, whose staged clean tables and loaded tables are counted.
    """
    spark = next(iter(raw.values())).sparkSession
    issues = read_issue_log(spark, table_location(target, "dq_issues")) \
        .groupBy("source").agg(F.count(F.lit(1)).alias("issue_count"))
    out = None
    for source, df in raw.items():
        clean = spark.read.parquet(f"{run_dir}/clean_{source}")
        loaded = spark.read.parquet(table_location(target, TABLE_OF[source]))
        row = (df.groupBy().count().select(F.lit(source).alias("source"),
                                           F.col("count").alias("read_rows"))
               .join(clean.groupBy().count().select(F.lit(source).alias("source"),
                                                    F.col("count").alias("clean_rows")), "source")
               .join(loaded.groupBy().count().select(F.lit(source).alias("source"),
                                                     F.col("count").alias("loaded_rows")), "source"))
        out = row if out is None else out.unionByName(row)
    return out.join(issues, "source", "left").select(
        "source", "read_rows", "clean_rows", "loaded_rows",
        F.coalesce(F.col("issue_count"), F.lit(0)).cast("bigint").alias("issue_count"))
