"""Approximate and graph operators against exact answers computed independently."""

import math
from collections import Counter, defaultdict

import duckdb
import pytest

from folioscope.operators import graph, sketches
from folioscope.sources.tables import ledger_core

DATASETS = ["sf0.001", "odd"]


def _duck(folder):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW ledger_core AS SELECT * FROM read_parquet('{folder}/ledger_core.parquet')")
    return con


PART_SALE = "upper(concepto) = 'REFACCION' AND upper(movimiento) = 'VENTA' AND descripcion IS NOT NULL"


@pytest.mark.parametrize("dataset", DATASETS)
def test_quantiles_are_item_amounts_within_rank_tolerance(spark, data_dir, dataset):
    folder = f"{data_dir}/{dataset}"
    got = sketches.item_price_quantiles_approx(ledger_core(spark, folder)).collect()
    amounts = defaultdict(list)
    for name, monto in _duck(folder).execute(
            f"SELECT descripcion, monto FROM ledger_core WHERE {PART_SALE} AND monto IS NOT NULL").fetchall():
        amounts[name].append(monto)
    assert {r["descripcion"] for r in got} == set(amounts)
    for r in got:
        values = sorted(amounts[r["descripcion"]])
        n = len(values)
        assert r["lines"] == n
        tolerance = max(1, math.floor(0.01 * n))
        for q, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            target = math.ceil(q * n)
            allowed = values[max(0, target - 1 - tolerance): min(n, target + tolerance)]
            assert allowed[0] <= r[col] <= allowed[-1]


@pytest.mark.parametrize("dataset", DATASETS)
def test_distinct_customers_close_to_exact(spark, data_dir, dataset):
    folder = f"{data_dir}/{dataset}"
    got = {(r["mecanico"], r["month"]): r for r in
           sketches.distinct_customers_approx(ledger_core(spark, folder)).collect()}
    exact = _duck(folder).execute(
        "SELECT mecanico, CAST(date_trunc('month', fecha) AS DATE), count(*), count(DISTINCT cliente) "
        "FROM ledger_core WHERE mecanico IS NOT NULL AND cliente IS NOT NULL AND fecha IS NOT NULL "
        "GROUP BY 1, 2").fetchall()
    assert len(got) == len(exact)
    close = 0
    for mech, month, lines, customers in exact:
        r = got[(mech, month)]
        assert r["lines"] == lines
        assert r["customers"] <= lines
        close += abs(r["customers"] - customers) <= 0.05 * customers
    assert close >= 0.95 * len(exact)


@pytest.mark.parametrize("dataset", DATASETS)
def test_heavy_hitters_bounds(spark, data_dir, dataset):
    folder = f"{data_dir}/{dataset}"
    got = {r["descripcion"]: r["est_lines"] for r in
           sketches.frequent_items_approx(ledger_core(spark, folder)).collect()}
    exact = dict(_duck(folder).execute(
        f"SELECT descripcion, count(*) FROM ledger_core WHERE {PART_SALE} GROUP BY 1").fetchall())
    total = sum(exact.values())
    for name, count in exact.items():
        if count > 0.001 * total:
            assert name in got
        if count < 0.0005 * total:
            assert name not in got
    for name, est in got.items():
        assert abs(est - exact[name]) <= 0.0005 * total


def test_heavy_hitter_summary_keeps_bound_on_skewed_input(spark):
    # Made-up names: one name holds a third of the lines, the rest are spread thin.
    rows = [("hot",)] * 3000 + [(f"item{i % 2500}",) for i in range(6000)]
    df = spark.createDataFrame(rows, "descripcion string").repartition(7)
    out = df.mapInPandas(sketches._misra_gries(50), "descripcion string, n long")
    merged = {r[0]: r[1] for r in out.groupBy("descripcion").sum("n").collect()}
    assert merged[None] == 9000
    assert 3000 - 9000 / 51 <= merged["hot"] <= 3000


def _components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for node in list(parent):
        groups[find(node)].append(node)
    return {node: (min(members), len(members)) for members in groups.values() for node in members}


@pytest.mark.parametrize("dataset", DATASETS)
def test_customer_vehicle_links_match_union_find(spark, data_dir, dataset):
    folder = f"{data_dir}/{dataset}"
    edges = _duck(folder).execute(
        "SELECT DISTINCT 'cliente:' || cliente, 'vehiculo:' || vehiculo FROM ledger_core "
        "WHERE regexp_replace(cliente, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g') <> '' "
        "AND regexp_replace(vehiculo, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g') <> '' "
        "AND coalesce(folio <> 'MOSTRADOR', true)").fetchall()
    want = _components(edges)
    got = graph.customer_vehicle_links(ledger_core(spark, folder)).collect()
    assert len(got) == len(want)
    for r in got:
        assert (r["cluster"], r["size"]) == want[f"{r['kind']}:{r['name']}"]


def test_components_on_a_long_chain(spark):
    # A path graph needs many label-propagation steps; star contraction needs few.
    edges = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(60)] + [("x1", "x2")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r["node"]: r["component"] for r in graph.connected_components(df).collect()}
    assert set(got) == {f"n{i:03d}" for i in range(61)} | {"x1", "x2"}
    assert {got[f"n{i:03d}"] for i in range(61)} == {"n000"}
    assert got["x2"] == "x1"
    assert Counter(got.values()) == Counter({"n000": 61, "x1": 2})
