"""Groups of customers and merchants with unusually many frauds among them.

A member's level is the largest n for which it belongs to a group whose members all have at least n
frauds with other members. Taking members away one after another would need as many steps as there are
members. Instead everyone starts from their number of frauds and lowers it to what their partners'
numbers support, all at once, until nothing changes.

All levels are then grouped in one search for connected members, in which a fraud between two members
occurs once for every level that both reach. Hot merchants are no single task's work: frauds are added
up per pair first and per partner level next, before a merchant's own rows come together.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from centinela.operators.graph import connected_components
from centinela.session import written

# A member of a level as one number: level, kind and id have digits of their own.
_LEVEL, _KIND, _LOWEST_ID = 10 ** 21, 10 ** 20, -2 ** 63


def _supported(pairs: DataFrame, own: str, partner: str, levels: DataFrame) -> DataFrame:
    """The largest number of frauds that each ``own`` has with partners of at least that level."""
    by_level = pairs.join(levels, partner).groupBy(own, "level").agg(F.sum("n").alias("n"))
    at_least = F.sum("n").over(Window.partitionBy(own).orderBy(F.col("level").desc()))
    return by_level.select(own, F.least("level", at_least).alias("level")).groupBy(own).agg(
        F.max("level").alias("level"))


def _member(level: Column, kind: int, member: str) -> Column:
    return (level.cast("decimal(15,0)") * F.lit(Decimal(_LEVEL)) + F.col(member).cast("decimal(20,0)")
            + F.lit(Decimal(kind * _KIND - _LOWEST_ID))).cast("decimal(38,0)")


def fraud_dense_groups(purchases: DataFrame) -> DataFrame:
    """tipo, id, fraudes, nivel and grupo for every customer and merchant with a fraud.

    ``purchases`` has customer_id, merchant_id and es_fraude, a row per purchase; those without
    customer or merchant take no part. nivel is the density of the densest group around a member;
    grupo is the smallest customer id that can be reached from it through frauds between members whose
    nivel is at least its own. So the rows with nivel >= n are all groups that dense.
    """
    pairs = written(purchases.where(
        "es_fraude = 1 AND customer_id IS NOT NULL AND merchant_id IS NOT NULL").groupBy(
        F.col("customer_id").cast("long").alias("cliente"),
        F.col("merchant_id").cast("long").alias("comercio")).agg(
        F.count(F.lit(1)).alias("n")), "fraud-pairs")
    frauds = {kind: pairs.groupBy(kind).agg(F.sum("n").alias("level"))
              for kind in ("cliente", "comercio")}
    customers, merchants, before = frauds["cliente"], frauds["comercio"], None
    while True:
        merchants = written(_supported(pairs, "comercio", "cliente", customers), "levels")
        customers = written(_supported(pairs, "cliente", "comercio", merchants), "levels")
        total = customers.agg(F.sum("level")).first()[0]
        if total == before:  # levels never rise, so an equal sum means that none has changed
            break
        before = total

    # Different levels are few: n of them take at least n * n / 4 frauds.
    levels = [r[0] for r in customers.union(merchants).select("level").distinct().collect()]
    both = pairs.join(customers.withColumnRenamed("level", "a"), "cliente").join(
        merchants.withColumnRenamed("level", "b"), "comercio")
    reached = F.filter(F.lit(levels).cast("array<bigint>"), lambda n: n <= F.least("a", "b"))
    level = F.col("level")
    components = connected_components(both.select(
        "cliente", "comercio", F.explode(reached).alias("level")).select(
        _member(level, 0, "cliente").alias("a"), _member(level, 1, "comercio").alias("b")))
    first = (F.col("component") % F.lit(Decimal(_LEVEL)) + F.lit(Decimal(_LOWEST_ID))).cast("long")
    members = None
    for kind, own in enumerate((customers, merchants)):
        tipo = ("cliente", "comercio")[kind]
        rows = (own.join(frauds[tipo].withColumnRenamed("level", "fraudes"), tipo)
                .withColumn("node", _member(level, kind, tipo)).join(components, "node")
                .select(F.lit(tipo).alias("tipo"), F.col(tipo).alias("id"), "fraudes",
                        level.alias("nivel"), first.alias("grupo")))
        members = rows if members is None else members.union(rows)
    return members
