"""The warehouse load: extract, build, resolve, validate and publish.

One run reads the ten extracts, builds the three dimensions with dense keys,
stages 15 shifted copies of every transaction, resolves the staged natural keys
against the written dimensions, writes the fact and the rejected rows beside
them as one new version, validates that version and only then publishes it.
A failure at any point leaves the previously published version current.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from centinela.functions import expressions as X
from centinela.operators import dimensions as D
from centinela.operators import ordering as O
from centinela.operators import quality as Q
from centinela.operators.staging import (Augmentation, assemble_transactions, check_stride,
                                         stage_fact)
from centinela.session import written
from centinela.sources import warehouse_store as store
from centinela.sources.extracts import read_source_extracts

FACT_COLUMNS = ("transaccion_key", "transaction_id", "cliente_key", "comercio_key", "tiempo_key",
                "monto", "anomaly_score", "categoria", "es_fraude", "tarjeta_simulada_hash")
LOADED_COLUMNS = ("transaction_id", "customer_id", "merchant_id", "fecha_completa", "monto",
                  "anomaly_score", "categoria", "es_fraude", "tarjeta_simulada_hash")


@dataclass
class PreparedLoad:
    """One load as prepared for writing: keyed dimensions and the key-resolved staged rows."""

    customers: DataFrame  # dim_clientes with the balance still unrounded
    merchants: DataFrame
    times: DataFrame
    resolved: DataFrame  # staged rows with the three surrogate keys (NULL when unresolved)

    def fact(self) -> DataFrame:
        """Resolved rows in fact layout, unrounded, with a distinct key per row."""
        return fact_rows(self.resolved, typed=False)

    def typed_tables(self) -> dict[str, DataFrame]:
        return {"dim_clientes": D.type_customers(self.customers),
                "dim_comercios": self.merchants,
                "dim_tiempo": self.times,
                "fact_transacciones": fact_rows(self.resolved, typed=True)}

    def raw_tables(self) -> dict[str, DataFrame]:
        return {"dim_clientes": self.customers, "dim_comercios": self.merchants,
                "dim_tiempo": self.times, "fact_transacciones": self.fact()}


def assembled_with_keys(src: dict[str, DataFrame], customers: DataFrame,
                        merchants: DataFrame) -> DataFrame:
    """The assembled rows with their customer and merchant keys (NULL when unresolved), written once.

    Neither key depends on the copy, so both are looked up before the copies are made: the time
    dimension, the checks, the fact and the rejected rows all start from these rows, without moving a
    copy again. Customers are looked up last and always by a sort-merge join. It leaves the rows of one
    customer together, which keeps the files and later sums over customers small, so the rows needn't
    move once more to be written. Merchants that prove few at run time are broadcast. Adaptive
    execution splits the partitions of hot customers or merchants.
    """
    keys = (customers.select("cliente_key", F.col("customer_id").try_cast("long")
                             .alias("customerid")),
            merchants.select("comercio_key", F.col("merchant_id").try_cast("long")
                             .alias("merchantid")))
    return written(assemble_transactions(src).join(keys[1], "merchantid", "left")
                   .join(keys[0].hint("merge"), "customerid", "left"), "keyed")


def staged_with_keys(src: dict[str, DataFrame], aug: Augmentation,
                     assembled: DataFrame) -> DataFrame:
    """The staged copies of the keyed rows. The time key follows from the timestamp."""
    return stage_fact(src, aug, assembled=assembled).withColumn(
        "tiempo_key", X.time_key("fecha_completa"))


_UNRESOLVED = "cliente_key IS NULL OR comercio_key IS NULL OR fecha_completa IS NULL"


def loadable(staged: DataFrame) -> DataFrame:
    """The staged rows that belong in the fact. Every staged timestamp is in the time dimension."""
    return staged.where(f"NOT ({_UNRESOLVED})")


def fact_rows(resolved: DataFrame, typed: bool = True) -> DataFrame:
    """The fact layout of the resolved rows, with a distinct positive key per row.

    The key is ``monotonically_increasing_id() + 1``: distinct and positive in
    one evaluation; the written table is what fixes it.
    """
    rows = loadable(resolved)
    money = X.round_money("monto") if typed else F.col("monto")
    score = X.round_score("anomaly_score") if typed else F.col("anomaly_score")
    return rows.select(
        (F.monotonically_increasing_id() + F.lit(1)).alias("transaccion_key"),
        F.col("transaction_id").cast("string").alias("transaction_id"),
        "cliente_key", "comercio_key", "tiempo_key",
        money.alias("monto"), score.alias("anomaly_score"),
        "categoria", "es_fraude", "tarjeta_simulada_hash",
    )


def reject_rows(staged: DataFrame) -> DataFrame:
    """Staged rows left out of the fact, with the reason flags."""
    return staged.where(_UNRESOLVED).select(
        "transaction_id", "customer_id", "merchant_id", "fecha_completa",
        F.col("cliente_key").isNull().alias("sin_cliente"),
        F.col("comercio_key").isNull().alias("sin_comercio"),
        F.col("fecha_completa").isNull().alias("sin_tiempo"),
    )


def prepare_load(src: dict[str, DataFrame], aug: Augmentation = Augmentation()) -> PreparedLoad:
    """Builds the keyed dimensions (materialised once each) and the lazy resolved rows."""
    check_stride(src["records"], aug)
    customers = written(D.keyed_customers(src), "customers")
    merchants = written(D.build_merchant_dimension(src), "merchants")
    assembled = assembled_with_keys(src, customers, merchants)
    times = written(D.build_time_dimension(src, aug, assembled), "times")
    return PreparedLoad(customers, merchants, times, staged_with_keys(src, aug, assembled))


_WRITTEN_CHECKS = ("not_null", "unique", "foreign_keys")


def _assert_bounds(customers: DataFrame, merchants: DataFrame, staged: DataFrame) -> None:
    """Fails on values too large for the warehouse while they are still unrounded."""
    Q.assert_valid(Q.validation_summary({
        "dim_clientes": customers, "dim_comercios": merchants,
        "fact_transacciones": loadable(staged)}, ("bounds",)))


def load_warehouse(spark: SparkSession, src: dict[str, DataFrame], root: str,
                   aug: Augmentation = Augmentation(),
                   progress: Callable[[str], None] | None = None) -> DataFrame:
    """Runs one full load into a new version under ``root`` and publishes it.

    Returns the row counts: ``tabla`` in dim_clientes, dim_comercios, dim_tiempo,
    fact_staged, fact_transacciones and rechazos, and ``filas``. If any integrity
    check fails, nothing is published and ``ValidationError`` is raised.
    ``progress`` is called with the name of each finished step.
    """
    note = progress or (lambda _step: None)
    parent = store.current_version(spark, root)
    check_stride(src["records"], aug)
    version = store.new_version_id()

    customers = D.keyed_customers(src)
    merchants = D.build_merchant_dimension(src)
    assembled = assembled_with_keys(src, customers, merchants)
    times = D.build_time_dimension(src, aug, assembled)
    staged = staged_with_keys(src, aug, assembled)
    _assert_bounds(customers, merchants, staged)
    for name, df in (("dim_clientes", D.type_customers(customers)), ("dim_comercios", merchants),
                     ("dim_tiempo", times)):
        store.write_table(df, root, version, name)
        note(f"wrote {name}")

    fact = fact_rows(staged)
    fact_obs, rej_obs = Observation("fact"), Observation("rejects")
    store.write_table(fact.observe(fact_obs, F.count(F.lit(1)).alias("n")),
                      root, version, "fact_transacciones")
    note("wrote fact_transacciones")
    store.write_table(reject_rows(staged).observe(rej_obs, F.count(F.lit(1)).alias("n")),
                      root, version, store.REJECTS_TABLE)
    note("wrote rechazos")

    loaded = store.read_version(spark, root, version)
    Q.assert_valid(Q.validation_summary(loaded.tables(), _WRITTEN_CHECKS))
    note("validated")
    store.publish(spark, root, version, parent)
    note("published")

    fact_n = int(fact_obs.get["n"])
    rej_n = int(rej_obs.get["n"])
    dims = store.table_counts({k: v for k, v in loaded.tables().items()
                               if k != "fact_transacciones"}).collect()
    counts = [(r["tabla"], int(r["filas"])) for r in dims] + [
        ("fact_staged", fact_n + rej_n), ("fact_transacciones", fact_n), ("rechazos", rej_n)]
    schema = T.StructType([T.StructField("tabla", T.StringType(), False),
                           T.StructField("filas", T.LongType(), False)])
    return spark.createDataFrame(counts, schema)


def run_fraud_warehouse_load(spark: SparkSession, source_dir: str, root: str,
                             aug: Augmentation = Augmentation(),
                             progress: Callable[[str], None] | None = None,
                             fmt: str = "parquet") -> DataFrame:
    """Entry point: reads the ten extracts under ``source_dir`` and loads ``root``.

    ``fmt`` is the format of the extracts: 'parquet' or 'csv'.
    """
    return load_warehouse(spark, read_source_extracts(spark, source_dir, fmt), root, aug, progress)


def loaded_rows(wh: store.Warehouse) -> DataFrame:
    """The written fact read back through its surrogate keys, in natural keys."""
    f = wh.fact_transacciones
    return (f.join(wh.dim_clientes.select("cliente_key", "customer_id"), "cliente_key")
            .join(wh.dim_comercios.select("comercio_key", "merchant_id"), "comercio_key")
            .withColumn("fecha_completa", X.key_time("tiempo_key"))
            .select(*LOADED_COLUMNS))


def dimension_keys(wh: store.Warehouse) -> DataFrame:
    """Surrogate and natural key pairs of the three written dimensions.

    ``natural`` is the customer or merchant id, or the timestamp written as
    'yyyy-MM-dd HH:mm:ss'.
    """
    return (wh.dim_clientes.select(F.lit("dim_clientes").alias("dimension"),
                                   F.col("cliente_key").alias("clave"),
                                   F.col("customer_id").alias("natural"))
            .unionByName(wh.dim_comercios.select(F.lit("dim_comercios").alias("dimension"),
                                                 F.col("comercio_key").alias("clave"),
                                                 F.col("merchant_id").alias("natural")))
            .unionByName(wh.dim_tiempo.select(
                F.lit("dim_tiempo").alias("dimension"), F.col("tiempo_key").alias("clave"),
                F.date_format("fecha_completa", "yyyy-MM-dd HH:mm:ss").alias("natural"))))


_MEMBERS = (("dim_clientes", "cliente_key", "customer_id"),
            ("dim_comercios", "comercio_key", "merchant_id"))


def _same_keys(a: DataFrame, b: DataFrame, key: str, natural: str) -> bool:
    """Whether both dimensions give every natural id the same surrogate key."""
    other = b.select(F.col(natural).alias("_natural"), F.col(key).alias("_key"))
    return a.select(natural, key).join(
        other, F.col(natural) == F.col("_natural"), "full_outer").where(
        ~F.col(key).eqNullSafe(F.col("_key"))).isEmpty()


def comparable_rows(a: store.Warehouse, b: store.Warehouse
                    ) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """The tables of both, with surrogate keys replaced by values that mean the same in both.

    customer_id and merchant_id of the fact hold the natural ids. Where both warehouses key all
    members alike they hold the surrogate keys, which are equal exactly if the natural ids are and
    need no join.
    """
    shared = [natural for dim, key, natural in _MEMBERS
              if _same_keys(a.tables()[dim], b.tables()[dim], key, natural)]

    def rows(wh: store.Warehouse) -> dict[str, DataFrame]:
        fact = wh.fact_transacciones.withColumn("fecha_completa", X.key_time("tiempo_key"))
        for dim, key, natural in _MEMBERS:
            fact = (fact.withColumn(natural, F.col(key)) if natural in shared
                    else fact.join(wh.tables()[dim].select(key, natural), key, "left"))
        return {"dim_clientes": wh.dim_clientes.drop("cliente_key"),
                "dim_comercios": wh.dim_comercios.drop("comercio_key"),
                "dim_tiempo": wh.dim_tiempo.drop("tiempo_key"),
                "fact_transacciones": fact.drop("transaccion_key", "cliente_key", "comercio_key",
                                                "tiempo_key")}

    return rows(a), rows(b)


def multiset_comparison(a: DataFrame, b: DataFrame) -> DataFrame:
    """One row: ``filas`` (rows of ``a``) and ``igual`` (same rows as ``b``, with multiplicity).

    Compares the number of rows and two independent sums of 64-bit row hashes, NULLs comparing equal, so
    no row moves. Different rows would give equal sums once in about 2^128 comparisons.
    """
    cols = [x for c in a.columns for x in (F.col(c), F.col(c).isNull())]

    def digest(df: DataFrame, name: str) -> DataFrame:
        sums = [F.sum(F.xxhash64(F.lit(seed), *cols).cast("decimal(20,0)")) for seed in (1, 2)]
        return df.agg(F.count(F.lit(1)).alias("_n"), F.struct(F.count(F.lit(1)), *sums).alias(name))

    return digest(a, "_a").crossJoin(digest(b, "_b").drop("_n")).select(
        F.col("_n").alias("filas"), F.col("_a").eqNullSafe(F.col("_b")).alias("igual"))


def compare_with(candidate: store.Warehouse, reference: store.Warehouse) -> DataFrame:
    """Per table: ``filas`` of the candidate and ``igual`` against the reference, by natural keys."""
    cand, ref = comparable_rows(candidate, reference)
    parts = [multiset_comparison(cand[name], ref[name])
             .select(F.lit(name).alias("tabla"), "filas", "igual")
             for name in ("dim_clientes", "dim_comercios", "dim_tiempo", "fact_transacciones")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _unseen(src: dict[str, DataFrame], names: tuple[str, ...], column: str, existing: DataFrame,
            natural: str) -> dict[str, DataFrame]:
    """The extracts, those in ``names`` cut to members that ``existing`` lacks.

    The ids are compared alone and the missing ones written, so while they are few, the
    planner broadcasts them and the extracts' other columns don't move.
    """
    known = existing.select(F.col(natural).try_cast("long").alias(column))
    missing = written(src[names[0]].select(column).join(known, column, "left_anti"), "unseen")
    ids = missing.select(F.col(column).alias("_unseen"))
    return {**src, **{name: src[name].join(
        ids, F.col(column).eqNullSafe(F.col("_unseen")), "left_semi") for name in names}}


def _new_members(fresh: DataFrame, existing: DataFrame, natural: str, key: str) -> DataFrame:
    """The rows of new members as dimension rows, keyed above the current maximum."""
    top = existing.agg(F.coalesce(F.max(key), F.lit(0)).alias("m")).first()["m"]
    keyed = O.assign_surrogate_keys(fresh.drop(key), [natural], key)
    return keyed.withColumn(key, F.col(key) + F.lit(int(top))).select(*existing.columns)


def _loaded_id_range(current: store.Warehouse, aug: Augmentation) -> DataFrame:
    """The smallest and largest base transaction id of all loaded and rejected rows."""
    ids = current.fact_transacciones.select(F.col("transaction_id").cast("long").alias("id"))
    if current.rechazos is not None:
        ids = ids.unionByName(current.rechazos.select(F.col("transaction_id").alias("id")))
    last_copy = F.lit((aug.copies - 1) * aug.stride)
    return ids.agg(F.array(F.min("id"), F.max("id") - last_copy).alias("ends")).select(
        F.explode("ends").alias("transactionid"))


def merge_warehouse_batch(spark: SparkSession, src: dict[str, DataFrame], root: str,
                          aug: Augmentation = Augmentation(),
                          progress: Callable[[str], None] | None = None) -> str:
    """Merges a later batch of transactions into the current version and publishes the result.

    Unseen customers, merchants and timestamps get keys above the current
    maxima; existing rows and keys are untouched. The new version reuses every
    previous part and adds one part per table holding only the batch's rows,
    so nothing already loaded is rewritten. The new rows are validated before publishing; ids of
    the batch must lie within one stride of all loaded ones.
    """
    note = progress or (lambda _step: None)
    current = store.read_version(spark, root)
    check_stride(src["records"].select("transactionid").unionByName(
        _loaded_id_range(current, aug)), aug)
    version = store.new_version_id()

    new_customers = _new_members(
        D.customer_rows(_unseen(src, ("customer", "activity", "suspicious"), "customerid",
                                current.dim_clientes, "customer_id")).drop("customerid"),
        current.dim_clientes, "customer_id", "cliente_key")
    new_merchants = _new_members(
        D.build_merchant_dimension(_unseen(src, ("merchant",), "merchantid",
                                           current.dim_comercios, "merchant_id")),
        current.dim_comercios, "merchant_id", "comercio_key")
    assembled = assembled_with_keys(
        src, *(old.select(*pair).unionByName(new.select(*pair)) for old, new, pair in (
            (current.dim_clientes, new_customers, ("cliente_key", "customer_id")),
            (current.dim_comercios, new_merchants, ("comercio_key", "merchant_id")))))
    new_times = D.build_time_dimension(src, aug, assembled).join(
        current.dim_tiempo.select("tiempo_key"), "tiempo_key", "left_anti")
    staged = staged_with_keys(src, aug, assembled)
    _assert_bounds(new_customers, new_merchants, staged)
    for name, df in (("dim_clientes", D.type_customers(new_customers)),
                     ("dim_comercios", new_merchants), ("dim_tiempo", new_times)):
        store.write_table(df, root, version, name)
        note(f"wrote {name}")

    top = current.fact_transacciones.agg(
        F.coalesce(F.max("transaccion_key"), F.lit(0)).alias("m")).first()["m"]
    fact = fact_rows(staged).withColumn(
        "transaccion_key", F.col("transaccion_key") + F.lit(int(top)))
    store.write_table(fact, root, version, "fact_transacciones")
    store.write_table(reject_rows(staged), root, version, store.REJECTS_TABLE)
    note("wrote fact_transacciones")

    parts = {name: list(current.parts.get(name, [])) + [f"v={version}/{name}"]
             for name in [*store.WAREHOUSE_TABLES, store.REJECTS_TABLE]}
    candidate = store.read_parts(spark, root, parts, version)
    new_fact = store.read_table(spark, root, version, "fact_transacciones")
    Q.assert_valid(Q.validation_summary(
        {**candidate.tables(), "fact_transacciones": new_fact}, _WRITTEN_CHECKS))
    note("validated")
    store.publish(spark, root, version, current.version, parts)
    note("published")
    return version
