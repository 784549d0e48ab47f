"""Who is linked to whom: customer-vehicle clusters and customer name spellings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioscope.config import COUNTER_FOLIO
from folioscope.functions.amounts import is_blank
from folioscope.functions.text import name_key
from folioscope.session import stored


def _node(kind: str, col: str) -> F.Column:
    return F.concat(F.lit(kind + ":"), F.col(col))


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node either has a single edge, to its smaller node, or only edges from larger ones."""
    ends = F.array(F.struct(F.col("src").alias("node"), F.col("dst").alias("low")),
                   F.struct(F.col("dst").alias("node"), F.lit(None).alias("low")))
    nodes = edges.select(F.inline(ends)).groupBy("node").agg(F.count("low").alias("up"), F.count("node").alias("all"))
    return nodes.filter((F.col("up") > 0) & (F.col("all") > 1)).count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of an undirected graph with the smallest node of its component.

    ``edges`` has columns ``src`` and ``dst`` of one orderable type.  Alternates
    the large-star and small-star steps (Kiveris et al., "Connected Components in
    MapReduce and Beyond", 2014) until only stars are left, which takes a logarithmic
    number of rounds.  Every edge is kept once, from its larger to its smaller
    node.  Returns ``node``, ``component``; edges from a node to itself, or with
    a NULL end, are ignored.
    """
    current = stored(edges.filter(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct(), "edges")
    while not _are_stars(current):
        # Large star: all larger neighbours of a node link to the smallest node around it.
        around = stored(current.unionByName(current.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
                        .groupBy("src").agg(F.least(F.min("dst"), F.first("src")).alias("low"))
                        .select(F.col("src").alias("dst"), "low"), "around")
        large = current.join(around, "dst").select("src", F.col("low").alias("dst")).distinct()
        # Small star: a node and its smaller neighbours link to the smallest of them.
        large = stored(large, "edges")
        low = stored(large.groupBy("src").agg(F.min("dst").alias("low")), "around")
        current = stored(
            large.join(low, "src").filter(F.col("dst") != F.col("low"))
            .select(F.col("dst").alias("src"), F.col("low").alias("dst"))
            .unionByName(low.select("src", F.col("low").alias("dst"))).distinct(), "edges")
    roots = current.select(F.col("dst").alias("node")).distinct()
    return current.select(F.col("src").alias("node"), F.col("dst").alias("component")).unionByName(
        roots.withColumn("component", F.col("node")))


def customer_vehicle_links(core: DataFrame, exclude_folio: str = COUNTER_FOLIO) -> DataFrame:
    """Customers and vehicles linked through shared lines, grouped into connected clusters.

    A node is a non-blank customer or vehicle name; an edge joins the two on
    one line (counter sales excluded).  ``cluster`` names the component by its
    smallest ``kind:name``; ``size`` counts its nodes.
    """
    lines = core.filter(~is_blank("cliente") & ~is_blank("vehiculo")
                        & F.coalesce(F.col("folio") != exclude_folio, F.lit(True)))
    edges = lines.select(_node("cliente", "cliente").alias("src"), _node("vehiculo", "vehiculo").alias("dst")).distinct()
    labels = connected_components(edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    kind = F.substring_index(F.col("node"), ":", 1)
    return labels.join(sizes, "component").select(
        kind.alias("kind"),
        F.expr("substring(node, length(substring_index(node, ':', 1)) + 2)").alias("name"),
        F.col("component").alias("cluster"),
        F.col("size").cast("bigint"),
    )


def customer_name_groups(core: DataFrame) -> DataFrame:
    """Customer name spellings that differ only in case, accents or spacing.

    The ledger is read once, into its distinct (name, order) pairs.  Names are
    stored with their spelling keys: as part of one plan, Spark would move the test
    for empty keys, and with it the key's Python code, down to every ledger line.
    """
    pairs = stored(core.filter(F.col("cliente").isNotNull()).groupBy("cliente", "folio")
                   .agg(F.count(F.lit(1)).alias("lines")), "name-orders")
    names = stored(pairs.groupBy("cliente").agg(F.sum("lines").alias("lines"))
                   .withColumn("name_key", name_key("cliente")), "name-keys").filter(F.col("name_key") != "")
    groups = (
        names.groupBy("name_key")
        .agg(F.sort_array(F.collect_list("cliente")).alias("spellings"), F.sum("lines").alias("lines"))
        .filter(F.size("spellings") >= 2)
    )
    orders = (
        pairs.filter(F.col("folio").isNotNull()).join(names.select("cliente", "name_key"), "cliente")
        .select("name_key", "folio").distinct()
        .groupBy("name_key").agg(F.count(F.lit(1)).alias("orders"))
    )
    return groups.join(orders, "name_key", "left").select(
        "name_key", "spellings", F.col("lines").cast("bigint"), F.coalesce(F.col("orders"), F.lit(0)).alias("orders"))


# Reference SQL (DuckDB dialect) over a ``ledger_core`` table.
CUSTOMER_NAME_GROUPS_SQL = r"""
WITH n AS (
  SELECT cliente, count(*) AS lines,
         regexp_replace(regexp_replace(lower(strip_accents(cliente)), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'),
                        '[\s\p{Z}]+', ' ', 'g') AS name_key
  FROM ledger_core WHERE cliente IS NOT NULL GROUP BY cliente),
g AS (SELECT name_key, list_sort(list(cliente)) AS spellings, sum(lines) AS lines FROM n
      WHERE name_key <> '' GROUP BY name_key HAVING count(*) >= 2),
o AS (SELECT n.name_key, count(DISTINCT l.folio) AS orders FROM ledger_core l JOIN n USING (cliente)
      WHERE l.folio IS NOT NULL GROUP BY n.name_key)
SELECT g.name_key, g.spellings, CAST(g.lines AS BIGINT) AS lines, coalesce(o.orders, 0) AS orders
FROM g LEFT JOIN o USING (name_key)
"""
