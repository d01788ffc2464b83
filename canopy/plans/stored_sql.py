"""Check SQL (DuckDB dialect) for the stored-model checks."""

CHECK_MODELS_SQL = """
WITH nodes AS (SELECT DISTINCT * FROM tree_nodes),
domains(attribute, value) AS (
  VALUES ('star_rating', 'low'), ('star_rating', 'high'),
         ('review_length', 'short'), ('review_length', 'long'),
         ('vine', 'true'), ('vine', 'false'),
         ('verified_purchase', 'true'), ('verified_purchase', 'false'),
         ('product_category', 'Toys'), ('product_category', 'Camera'), ('product_category', 'Books'),
         ('product_category', 'Kitchen'), ('product_category', 'Video Games'),
         ('product_category', 'Apparel')
)
SELECT DISTINCT * FROM (
  SELECT m.model_id, 'r' AS node_id, 'no_root' AS problem, CAST(NULL AS VARCHAR) AS value
  FROM (SELECT DISTINCT model_id FROM nodes) m
  WHERE NOT EXISTS (SELECT 1 FROM nodes n WHERE n.model_id = m.model_id AND n.node_id = 'r')
  UNION ALL
  SELECT c.model_id, c.node_id, 'orphan', NULL FROM nodes c
  WHERE c.parent_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM nodes p WHERE p.model_id = c.model_id AND p.node_id = c.parent_id)
  UNION ALL
  SELECT n.model_id, n.node_id, 'missing_child', d.value
  FROM nodes n JOIN domains d ON d.attribute = n.split_attribute
  WHERE NOT EXISTS (SELECT 1 FROM nodes c WHERE c.model_id = n.model_id AND c.parent_id = n.node_id
                    AND c.edge_value = d.value)
  UNION ALL
  SELECT model_id, node_id, 'mixed_node', NULL FROM nodes
  WHERE (split_attribute IS NULL) = (prediction IS NULL)
)
"""
