"""Stored models: fault checks, tree text, rules and routing."""
from canopy.operators.tree import route

NODE_SCHEMA = (
    "model_id string, node_id string, parent_id string, depth int, edge_attribute string, "
    "edge_value string, split_attribute string, gain double, prediction string, n_rows bigint"
)


def _nodes(spark, rows):
    return spark.createDataFrame(rows, NODE_SCHEMA)


def test_routing_stops_when_no_child_matches(spark):
    nodes = _nodes(spark, [
        ("m", "r", None, 0, None, None, "product_category", 0.1, None, 3),
        ("m", "r.00", "r", 1, "product_category", "Toys", None, None, "Helpful", 3),
    ]).drop("model_id")
    rows = spark.createDataFrame([("1", "Toys"), ("2", "toys"), ("3", None)], "review_id string, product_category string")
    got = {r["review_id"]: (r["leaf_id"], r["prediction"]) for r in
           route(rows, nodes, ["product_category"]).collect()}
    assert got == {"1": ("r.00", "Helpful"), "2": ("r", "unknown"), "3": ("r", "unknown")}
