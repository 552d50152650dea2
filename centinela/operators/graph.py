"""The customer-merchant graph: fraud rings and risk propagation.

Both algorithms iterate joins and aggregates over edge tables. Every message
is combined map-side per node before it is shuffled, so a merchant with a
very large number of customers costs one partial row per task. Lineage is cut
with a reliable checkpoint every iteration, so a lost executor never replays
earlier iterations.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centinela.session import checkpoint_dir, shuffle_partitions, written


def fraud_edges(rows: DataFrame) -> DataFrame:
    """Distinct (customer, merchant) pairs of confirmed-fraud rows with both ids."""
    return (rows.where((F.col("es_fraude") == 1) & F.col("customer_id").isNotNull()
                       & F.col("merchant_id").isNotNull())
            .select("customer_id", "merchant_id").distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest reachable node of every node that has an edge: ``node, component``.

    ``edges`` has two columns of ids, in either direction; loops, repeats and nulls are ignored.
    Alternates two steps until nothing changes: every node hands its larger neighbours to its
    smallest one, then its smaller neighbours too. Paths shrink geometrically, so the rounds grow
    with the logarithm of the longest path. No node's neighbours are ever gathered in one place.
    """
    a, b = edges.columns
    low, high = F.least(a, b).alias("low"), F.greatest(a, b).alias("high")
    links = written(edges.where(F.col(a) != F.col(b)).select(high, low).distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("high"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))
                          ).first()
        if state == before:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                links.select("low", "low").distinct())
        before = state
        both = links.union(links.select("low", "high"))
        least = both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("least"))
        handed = (both.withColumnRenamed("high", "node").where("low > node")
                  .join(least.withColumnRenamed("high", "node"), "node")
                  .select(F.col("low").alias("high"), F.col("least").alias("low")).distinct())
        least = handed.groupBy("high").agg(F.min("low").alias("least"))
        links = written(
            handed.join(least, "high").where("low != least").select("low", "least")
            .union(least).toDF("high", "low").distinct(), "links")


def fraud_rings(rows: DataFrame) -> DataFrame:
    """Connected components of the customer-merchant fraud graph.

    Customers of one merchant are linked through the smallest customer id there, which keeps
    the components and needs one edge per customer and merchant. Returns one row per customer
    with an edge: ``customer_id, anillo`` (smallest customer id of its component), ``clientes``
    and ``comercios`` (the component's sizes).
    """
    edges = written(fraud_edges(rows), "fraud-edges")
    merchants = edges.groupBy("merchant_id").agg(F.min("customer_id").alias("first_id"))
    components = connected_components(
        edges.join(merchants, "merchant_id").select("customer_id", "first_id"))
    ring = F.coalesce("component", "customer_id").alias("anillo")
    labels = (edges.select("customer_id").distinct()
              .join(components, F.col("customer_id") == F.col("node"), "left")
              .select("customer_id", ring))
    merchant_rings = merchants.join(
        components, F.col("first_id") == F.col("node"), "left").select(
        F.coalesce("component", "first_id").alias("anillo"))
    customers = labels.groupBy("anillo").agg(F.count(F.lit(1)).alias("clientes"))
    shops = merchant_rings.groupBy("anillo").agg(F.count(F.lit(1)).alias("comercios"))
    return (labels.join(customers, "anillo").join(shops, "anillo")
            .select("customer_id", "anillo", "clientes", "comercios"))


def risk_propagation(rows: DataFrame, iterations: int = 10, restart: float = 0.3) -> DataFrame:
    """Random walk with restart from confirmed fraud over the customer-merchant graph.

    Edges are weighted by the number of purchases between a customer and a
    merchant. Every node's direct fraud share (its fraud rows over all fraud
    rows) is the restart distribution; each iteration moves risk from
    customers to merchants and back in proportion to edge weights. Returns
    ``tipo`` ('cliente' or 'comercio'), ``id``, ``fraudes`` and ``riesgo``.
    """
    checkpoint_dir(rows.sparkSession)
    kept = rows.where(F.col("customer_id").isNotNull() & F.col("merchant_id").isNotNull())
    edges = kept.groupBy("customer_id", "merchant_id").agg(
        F.count(F.lit(1)).alias("w"), F.count_if(F.col("es_fraude") == 1).alias("f"))
    c_deg = edges.groupBy("customer_id").agg(F.sum("w").alias("c_deg"), F.sum("f").alias("c_f"))
    m_deg = edges.groupBy("merchant_id").agg(F.sum("w").alias("m_deg"), F.sum("f").alias("m_f"))
    total_f = edges.agg(F.sum("f").alias("t")).first()["t"] or 0
    norm = float(total_f) if total_f else 1.0
    edges = written(
        edges.join(c_deg, "customer_id").join(m_deg, "merchant_id")
        .select("customer_id", "merchant_id", (F.col("w") / F.col("c_deg")).alias("to_m"),
                (F.col("w") / F.col("m_deg")).alias("to_c")), "edges")
    # Kept once by each end, the edges stay where they are while the iterations move the risks to them.
    n = shuffle_partitions(rows.sparkSession)
    by_customer = edges.drop("to_c").repartition(n, "customer_id").persist(StorageLevel.DISK_ONLY)
    by_merchant = edges.drop("to_m").repartition(n, "merchant_id").persist(StorageLevel.DISK_ONLY)
    c_seed = c_deg.select("customer_id", (F.col("c_f") / F.lit(norm)).alias("seed"), "c_f")
    m_seed = m_deg.select("merchant_id", (F.col("m_f") / F.lit(norm)).alias("seed"), "m_f")
    c_risk = c_seed.select("customer_id", F.col("seed").alias("r")).checkpoint(eager=True)
    m_risk = m_seed.select("merchant_id", F.col("seed").alias("r")).checkpoint(eager=True)
    a = F.lit(restart)
    for _ in range(iterations):
        to_m = (by_customer.join(c_risk, "customer_id")
                .groupBy("merchant_id").agg(F.sum(F.col("r") * F.col("to_m")).alias("inflow")))
        to_c = (by_merchant.join(m_risk, "merchant_id")
                .groupBy("customer_id").agg(F.sum(F.col("r") * F.col("to_c")).alias("inflow")))
        m_risk = (m_seed.join(to_m, "merchant_id", "left")
                  .select("merchant_id", (a * F.col("seed") + (F.lit(1.0) - a)
                                          * F.coalesce("inflow", F.lit(0.0))).alias("r"))
                  ).checkpoint(eager=True)
        c_risk = (c_seed.join(to_c, "customer_id", "left")
                  .select("customer_id", (a * F.col("seed") + (F.lit(1.0) - a)
                                          * F.coalesce("inflow", F.lit(0.0))).alias("r"))
                  ).checkpoint(eager=True)
    by_customer.unpersist()
    by_merchant.unpersist()
    customers = c_risk.join(c_seed, "customer_id").select(
        F.lit("cliente").alias("tipo"), F.col("customer_id").alias("id"),
        F.col("c_f").cast("long").alias("fraudes"), F.col("r").alias("riesgo"))
    merchants = m_risk.join(m_seed, "merchant_id").select(
        F.lit("comercio").alias("tipo"), F.col("merchant_id").alias("id"),
        F.col("m_f").cast("long").alias("fraudes"), F.col("r").alias("riesgo"))
    return customers.unionByName(merchants)
