"""Check SQL (DuckDB dialect) for the document gain ranking."""

GAIN_RANKING_DOCUMENTS_SQL = r"""
WITH rows AS (
  SELECT coalesce(d.lang, '(null)') AS lang, coalesce(d.source, '(null)') AS source,
    CASE WHEN length(regexp_replace(coalesce(d.text, ''), '[\x{10000}-\x{10FFFF}]', 'xx', 'g')) < 200
         THEN 'short' ELSE 'long' END AS length_bin,
    CAST(l.quality AS VARCHAR) AS quality
  FROM documents d JOIN labels l USING (doc_id) WHERE l.quality IS NOT NULL
),
attrs(attribute, position) AS (VALUES ('lang', 0), ('source', 1), ('length_bin', 2)),
long AS (
  SELECT 'lang' AS attribute, lang AS value, quality FROM rows
  UNION ALL SELECT 'source', source, quality FROM rows
  UNION ALL SELECT 'length_bin', length_bin, quality FROM rows
),
cells AS (SELECT attribute, value, quality, count(*)::DOUBLE AS n FROM long GROUP BY ALL),
total AS (SELECT count(*)::DOUBLE AS n_total FROM rows),
labels_h AS (
  SELECT sum(-(n / (SELECT n_total FROM total)) * log2(n / (SELECT n_total FROM total))) AS h
  FROM (SELECT quality, count(*)::DOUBLE AS n FROM rows GROUP BY ALL)
),
per_value AS (SELECT attribute, value, sum(n) AS n_a FROM cells GROUP BY ALL),
terms AS (
  SELECT c.attribute, c.value, p.n_a,
    sum(-(c.n / (SELECT n_total FROM total)) * log2(c.n / (SELECT n_total FROM total))) AS jt,
    sum(-(c.n / p.n_a) * log2(c.n / p.n_a)) AS st
  FROM cells c JOIN per_value p USING (attribute, value) GROUP BY ALL
),
g AS (
  SELECT attribute, count(*) AS n_values,
    (SELECT h FROM labels_h) - sum(n_a / (SELECT n_total FROM total) * jt) AS gain_joint,
    (SELECT h FROM labels_h) - sum(n_a / (SELECT n_total FROM total) * st) AS gain_shannon
  FROM terms GROUP BY ALL
)
SELECT a.attribute, CAST(coalesce(g.n_values, 0) AS INTEGER) AS n_values,
  coalesce(g.gain_joint, 0.0) AS gain_joint, coalesce(g.gain_shannon, 0.0) AS gain_shannon,
  CAST(row_number() OVER (ORDER BY round(coalesce(g.gain_joint, 0.0), 12) DESC, a.position) AS INTEGER)
    AS rank_joint
FROM attrs a LEFT JOIN g USING (attribute)
"""
