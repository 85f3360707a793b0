"""Loading raw tables and rebuilding every published layer in dependency order.

``extract_load`` resolves and validates all four sources before writing any of them,
stores each as a new version of ``raw.<name>`` and compares rows read with rows stored.
``full_refresh`` then rebuilds the bronze views, silver tables, star schema and marts.
Each layer is built from the published tables of the layer below, so every table is
computed once and lineage is cut at each publication. The tables of a layer are written
to new version folders first and the catalog switches to them once all are complete, so
a failed step leaves its whole layer at the previous versions, and a rerun converges to
the same result as one clean run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from dataclasses import dataclass
from functools import reduce
from typing import TypeVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from retailstar.config import DEFAULT_PARAMS, SOURCE_COLUMNS, Params
from retailstar.layers import Layers
from retailstar.plans.contracts import gold_data_tests, silver_data_tests
from retailstar.plans.profile import column_profile
from retailstar.sources.catalog import publish_view, register_table, write_version
from retailstar.sources.mixed import read_mixed_sources
from retailstar.sources.raw import check_files, failure_text, read_sources
from retailstar.sources.refresh_log import record_refresh
from retailstar.sources.workspace import new_run_id

LOAD_COLUMNS = "table_name string, rows_read bigint, rows_stored bigint"
# Tables of one layer built at the same time.
DEFAULT_THREADS = 4
REFRESH_COLUMNS = "table_name string, layer string, rows bigint"
GUARD_COLUMNS = (
    "table_name string, column_name string, check_name string, failures bigint, rows bigint, within_limit boolean, published boolean"
)

# Published tables: (layer, namespace, table name, attribute of ``Layers``), in build order.
SILVER_TABLES = (
    ("silver", "silver", "silver_clientes", "silver_clientes"),
    ("silver", "silver", "silver_vendas", "silver_vendas"),
    ("silver", "silver", "silver_produtos", "silver_produtos"),
    ("silver", "silver", "silver_preco_competidores", "silver_preco_competidores"),
)
GOLD_TABLES = (
    ("gold", "gold", "gold_dim_clientes", "dim_clientes"),
    ("gold", "gold", "gold_dim_produtos", "dim_produtos"),
    ("gold", "gold", "gold_dim_datas", "dim_datas"),
    ("gold", "gold", "gold_dim_concorrentes", "dim_concorrentes"),
    ("gold", "gold", "gold_fct_vendas", "fct_vendas"),
    ("gold", "gold", "gold_fct_precos_competidores", "fct_precos"),
)
MART_TABLES = (
    ("mart", "gold_sales", "gold_sales_vendas_temporais", "vendas_temporais"),
    ("mart", "gold_cs", "gold_customer_success_clientes_segmentacao", "clientes_segmentacao"),
    ("mart", "gold_pricing", "gold_pricing_precos_competitividade", "precos_competitividade"),
)
BRONZE_VIEWS = {
    "vendas": "bronze_vendas",
    "clientes": "bronze_clientes",
    "produtos": "bronze_produtos",
    "preco_competidores": "bronze_preco_competidores",
}


#: Tags stored with every published table and view, by layer.
LAYER_TAGS = {"bronze": "bronze,raw", "silver": "silver,cleaned", "gold": "gold,dimensional", "mart": "gold,mart,kpi,metrics"}
TAGS_PROPERTY = "retailstar.tags"


class LoadError(RuntimeError):
    """Rows stored differ from rows read."""


class RefreshError(RuntimeError):
    """A refresh step failed; ``table`` names it."""

    def __init__(self, table: str, cause: BaseException):
        super().__init__(f"refresh stopped at table '{table}': {type(cause).__name__}: {cause}")
        self.table = table


def bronze_select_sql(table: str, source: str) -> str:
    """The bronze view text: the documented columns of ``source`` in contract order."""
    cols = ", ".join(f"`{c}`" for c in SOURCE_COLUMNS[table])
    return f"SELECT {cols} FROM {source}"


def store_raw(sources: Mapping[str, DataFrame], secrets: Iterable[str] = ()) -> list[tuple[str, int, int]]:
    """Store each resolved source unchanged (extra columns kept, no index column) as a
    new version of ``raw.<name>``, several at once; return ``(name, rows read, rows
    stored)``. The raw tables switch to the new versions only after all are complete, so
    a failure replaces none of them."""
    written = write_raw(sources, secrets)
    register_raw(sources, written)
    return [(name, rows_read, rows_stored) for name, _, rows_read, rows_stored in written]


def write_raw(sources: Mapping[str, DataFrame], secrets: Iterable[str] = ()) -> list[tuple[str, str, int, int]]:
    """Write the new versions of :func:`store_raw` without switching to them: ``(name, location, rows read, rows stored)``."""
    secrets = tuple(secrets)

    def store(item):
        name, df = item
        obs = Observation(f"load_{name}")
        try:
            location = write_version(df, "raw", name, observation=obs)
            rows_read = int(obs.get["rows"])
            rows_stored = df.sparkSession.read.schema(df.schema).parquet(location).count()
        except Exception as exc:
            raise LoadError(f"source table '{name}': storing failed: {failure_text(exc, secrets)}") from None
        if rows_read != rows_stored:
            raise LoadError(f"source table '{name}': read {rows_read} rows but stored {rows_stored}")
        return name, location, rows_read, rows_stored

    with ThreadPoolExecutor(max_workers=DEFAULT_THREADS) as pool:
        return list(pool.map(store, sources.items()))


def register_raw(sources: Mapping[str, DataFrame], written: Iterable[tuple[str, str, int, int]]) -> None:
    """Switch the raw tables to versions written by :func:`write_raw`."""
    for name, location, _, _ in written:
        register_table(sources[name].sparkSession, "raw", name, location, sources[name].schema)


def read_checked(spark: SparkSession, root: str, names: Iterable[str], options: Mapping[str, str] | None, secrets: tuple[str, ...]) -> dict[str, DataFrame]:
    """The named sources, once every file of them is known to have the documented columns."""
    sources = read_sources(spark, root, names, options, secrets)
    with ThreadPoolExecutor(max_workers=DEFAULT_THREADS) as pool:
        list(pool.map(lambda name: check_files(sources[name], name, options, secrets), sources.keys() & SOURCE_COLUMNS.keys()))
    return sources


def extract_load(
    spark: SparkSession,
    root: str,
    names: Iterable[str] = tuple(SOURCE_COLUMNS),
    options: Mapping[str, str] | None = None,
    secrets: Iterable[str] = (),
) -> DataFrame:
    """Read the raw sources, validate all of them, then replace the stored raw tables.

    Returns one row per source: ``table_name, rows_read, rows_stored``. A missing or
    malformed source, also one with a single file that is unreadable or lacks a documented
    column, fails before anything is written, naming the table."""
    secrets = tuple(secrets)
    return spark.createDataFrame(store_raw(read_checked(spark, root, names, options, secrets), secrets), LOAD_COLUMNS)


def load_mixed_types(spark: SparkSession, root: str) -> DataFrame:
    """Store the four sources with one documented type per column as ``typed.<name>``, whatever types their files
    have, replacing earlier tables together, and profile every stored column."""
    sources = read_mixed_sources(spark, root)
    written = {name: write_version(df, "typed", name) for name, df in sources.items()}
    stored = {name: register_table(spark, "typed", name, location, sources[name].schema) for name, location in written.items()}
    profiles = [column_profile(table, name, SOURCE_COLUMNS[name]) for name, table in stored.items()]
    return reduce(DataFrame.unionByName, profiles).drop("blanks")


StepHook = Callable[[str], None]
T = TypeVar("T")


def _step(name: str, on_step: StepHook | None, build: Callable[[], T]) -> T:
    try:
        if on_step is not None:
            on_step(name)
        return build()
    except RefreshError:
        raise
    except Exception as exc:
        raise RefreshError(name, exc) from exc


@dataclass(frozen=True)
class Written:
    """A complete new version of a table that readers don't see yet."""

    layer: str
    namespace: str
    name: str
    attribute: str
    location: str
    schema: StructType
    rows: int


def write_layer(layers: Layers, tables, on_step: StepHook | None = None, threads: int = DEFAULT_THREADS) -> list[Written]:
    """Write new versions of the tables of one layer. They depend only on lower layers, so up to
    ``threads`` of them are written at once (Spark runs jobs from several driver threads
    concurrently). A failure names its table and ends the writes of the others, which could not be published without it."""
    context, tag = layers.spark.sparkContext, f"layer-{new_run_id()}"

    def build(item):
        context.addJobTag(tag)
        layer, namespace, name, attr = item
        obs = Observation(f"publish_{name}")

        def write():
            plan = getattr(layers, attr)
            return write_version(plan, namespace, name, observation=obs), plan.schema

        location, schema = _step(name, on_step, write)
        return Written(layer, namespace, name, attr, location, schema, int(obs.get["rows"]))

    with ThreadPoolExecutor(max_workers=max(1, threads)) as pool:
        tasks = [pool.submit(build, item) for item in tables]
        ended, running = wait(tasks, return_when=FIRST_EXCEPTION)
        failed = [task for task in tasks if task in ended and task.exception()]
        while failed and running:  # again and again, as a table may be between two jobs
            for task in running:
                task.cancel()
            context.cancelJobsWithTag(tag)
            running = wait(running, timeout=0.2).not_done
        return [task.result() for task in failed or tasks]


def register_written(spark: SparkSession, table: Written) -> DataFrame:
    """Switch a published table to its new version."""
    return _step(table.name, None, lambda: register_table(spark, table.namespace, table.name, table.location, table.schema))


def _publish_layers(
    layers: Layers, tables, on_step: StepHook | None, listing: list, threads: int = DEFAULT_THREADS
) -> list[Written]:
    """Publish the tables of one layer. The catalog switches to the new versions, in order, only after all are
    complete; a failure leaves the whole layer as it was."""
    written = write_layer(layers, tables, on_step, threads)
    for table in written:
        # Later layers read the published table, not the plan that produced it.
        setattr(layers, table.attribute, register_written(layers.spark, table))
        listing.append((table.name, table.layer, table.rows))
    return written


def publish_silver(
    spark: SparkSession,
    bronze: Mapping[str, DataFrame],
    params: Params = DEFAULT_PARAMS,
    run_time: dt.datetime | None = None,
    on_step: StepHook | None = None,
    listing: list | None = None,
) -> Layers:
    """Build and publish the four silver tables from bronze data; the returned layers
    read the published silver tables."""
    layers = Layers(spark, "", params, run_time, raw=dict(bronze))
    _publish_layers(layers, SILVER_TABLES, on_step, listing if listing is not None else [])
    return layers


def store_tags(spark: SparkSession, prefix: str = "") -> None:
    """Store the tags of its layer with every published table and view, where :func:`retailstar.published.data_dictionary` reads them."""
    tables = [("bronze", "bronze", view) for view in BRONZE_VIEWS.values()] + [t[:3] for t in SILVER_TABLES + GOLD_TABLES + MART_TABLES]
    for layer, namespace, name in tables:
        kind = "VIEW" if spark.catalog.getTable(f"{prefix}{namespace}.{name}").tableType == "VIEW" else "TABLE"
        spark.sql(f"ALTER {kind} `{prefix}{namespace}`.`{name}` SET TBLPROPERTIES ('{TAGS_PROPERTY}'='{LAYER_TAGS[layer]}')")


def full_refresh(
    spark: SparkSession,
    root: str,
    params: Params = DEFAULT_PARAMS,
    on_step: StepHook | None = None,
) -> DataFrame:
    """Load the raw tables and rebuild bronze, silver, the star schema and the marts.

    Returns one row per published table: ``table_name, layer, rows``. A failing step
    stops the run with a :class:`RefreshError` naming the table; later tables are not
    built. ``on_step`` is called with each table name before it is built."""
    run_time = dt.datetime.now(dt.timezone.utc)
    listing: list[tuple[str, str, int]] = []
    loaded = _step("raw", on_step, lambda: extract_load(spark, root))
    raw_rows = {r["table_name"]: r["rows_stored"] for r in loaded.collect()}

    bronze: dict[str, DataFrame] = {}
    for table, view in BRONZE_VIEWS.items():
        bronze[table] = _step(
            view, on_step, lambda: publish_view(spark, "bronze", view, bronze_select_sql(table, f"raw.`{table}`"))
        )
        listing.append((view, "bronze", raw_rows[table]))

    layers = Layers(spark, "", params, run_time, raw=bronze)
    written = [t for tables in (SILVER_TABLES, GOLD_TABLES, MART_TABLES) for t in _publish_layers(layers, tables, on_step, listing)]
    store_tags(spark)
    record_refresh(spark, run_time, {t.name: t.location for t in written})
    return spark.createDataFrame(listing, REFRESH_COLUMNS)


def guarded_refresh(spark: SparkSession, root: str, params: Params = DEFAULT_PARAMS, percent: int = 5) -> DataFrame:
    """A full refresh that is published only if its tables pass the declared data checks.

    All tables are built and checked before any is published. If a check has more failures than ``percent`` of
    its table's rows, the delivery is refused: every published table, raw ones included, stays as it was, and the call
    returns as usual. One row per check: ``table_name``, ``column_name``, ``check_name``, ``failures``, ``rows`` of the checked
    table, ``within_limit`` and ``published``, which is the same for all."""
    run_time = dt.datetime.now(dt.timezone.utc)
    sources = read_checked(spark, root, tuple(SOURCE_COLUMNS), None, ())
    raw = write_raw(sources)
    stored = {name: spark.read.schema(sources[name].schema).parquet(location) for name, location, _, _ in raw}
    layers = Layers(spark, "", params, run_time, raw={name: df.select(*SOURCE_COLUMNS[name]) for name, df in stored.items()})
    written: list[Written] = []
    for tables in (SILVER_TABLES, GOLD_TABLES, MART_TABLES):
        for table in write_layer(layers, tables):
            setattr(layers, table.attribute, spark.read.schema(table.schema).parquet(table.location))
            written.append(table)

    built, rows = {t.name: getattr(layers, t.attribute) for t in written}, {t.name: t.rows for t in written}
    failures = silver_data_tests(built).unionByName(gold_data_tests(built)).collect()  # one row for each declared check
    report = [(*f, rows[f.table_name], 100 * f.failures <= percent * rows[f.table_name]) for f in failures]
    accepted = all(within for *_, within in report)
    if accepted:
        register_raw(sources, raw)
        for name, view in BRONZE_VIEWS.items():
            publish_view(spark, "bronze", view, bronze_select_sql(name, f"raw.`{name}`"))
        for table in written:
            register_written(spark, table)
        store_tags(spark)
        record_refresh(spark, run_time, {t.name: t.location for t in written})
    return spark.createDataFrame([(*line, accepted) for line in report], GUARD_COLUMNS)


def published(spark: SparkSession, tables) -> dict[str, DataFrame]:
    """Published tables by name (as listed in ``tables``)."""
    return {name: spark.table(f"{ns}.{name}") for _, ns, name, _ in tables}


def run_silver_data_tests(spark: SparkSession, root: str, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Publish the silver tables from the sources in ``root``, then check them."""
    raw = read_sources(spark, root)
    bronze = {t: raw[t].select(*SOURCE_COLUMNS[t]) for t in raw}
    publish_silver(spark, bronze, params)
    return silver_data_tests(published(spark, SILVER_TABLES))


def run_gold_data_tests(spark: SparkSession, root: str, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Publish silver, the star schema and the marts from ``root``, then check them."""
    raw = read_sources(spark, root)
    bronze = {t: raw[t].select(*SOURCE_COLUMNS[t]) for t in raw}
    layers = publish_silver(spark, bronze, params)
    listing: list = []
    _publish_layers(layers, GOLD_TABLES, None, listing)
    _publish_layers(layers, MART_TABLES, None, listing)
    return gold_data_tests(published(spark, GOLD_TABLES + MART_TABLES))
