"""Check SQL (DuckDB dialect) for the review queries.

Each constant states, over the ``reviews`` table, what the query of the same
purpose in ``canopy.plans`` returns. They serve as independent checks of the
Spark plans: the parsing rules are restated with DuckDB functions (RE2
patterns, ``TRY_CAST``, code-point counting with supplementary characters
counted twice).
"""

PARSED = r"""
WITH raw AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(star_rating), '[+-]?[0-9]+')
         THEN TRY_CAST(trim(star_rating) AS INTEGER) END AS rating_int,
    CASE WHEN regexp_full_match(trim(helpful_votes), '[+-]?[0-9]+')
         THEN TRY_CAST(trim(helpful_votes) AS INTEGER) END AS votes_int,
    CAST(length(regexp_replace(coalesce(review_body, ''), '[\x{10000}-\x{10FFFF}]', 'xx', 'g'))
         AS INTEGER) AS body_length
  FROM reviews
),
parsed AS (
  SELECT review_id, received_at, product_id, product_category, review_date,
    lower(regexp_replace(product_category, '^\s+|\s+$', '', 'g')) AS category,
    substr(md5('12345:' || review_id), 1, 8) < 'cccccccd' AS is_train,
    CASE WHEN rating_int < 3 THEN 'low' ELSE 'high' END AS star_rating,
    CASE WHEN body_length < 200 THEN 'short' ELSE 'long' END AS review_length,
    coalesce(vine = 'Y', false) AS vine,
    coalesce(verified_purchase = 'Y', false) AS verified_purchase,
    CASE WHEN votes_int > 0 THEN 'Helpful' ELSE 'Not Helpful' END AS helpful_vote
  FROM raw WHERE rating_int IS NOT NULL AND votes_int IS NOT NULL
),
feature_list(attribute, position) AS (
  VALUES ('star_rating', 0), ('review_length', 1), ('vine', 2), ('verified_purchase', 3)
),
attribute_list(attribute, position) AS (
  VALUES ('star_rating', 0), ('review_length', 1), ('vine', 2), ('verified_purchase', 3),
         ('helpful_vote', 4)
),
long_features AS (
  SELECT review_id, category, is_train, helpful_vote, 'star_rating' AS attribute, star_rating AS value FROM parsed
  UNION ALL SELECT review_id, category, is_train, helpful_vote, 'review_length', review_length FROM parsed
  UNION ALL SELECT review_id, category, is_train, helpful_vote, 'vine', CAST(vine AS VARCHAR) FROM parsed
  UNION ALL SELECT review_id, category, is_train, helpful_vote, 'verified_purchase',
                   CAST(verified_purchase AS VARCHAR) FROM parsed
),
long_attributes AS (
  SELECT attribute, value FROM long_features
  UNION ALL SELECT 'helpful_vote', helpful_vote FROM parsed
)
"""

# Gains per (group, attribute) from cells; ``{group}`` is a column list prefix
# ('' for the whole table, 'category,' per category).
GAINS = r"""
, cells AS (
  SELECT {group} attribute, value, helpful_vote, count(*)::DOUBLE AS n FROM long_features
  {where} GROUP BY ALL
),
totals AS (SELECT {group} attribute, sum(n) AS n_total FROM cells GROUP BY ALL),
label_h AS (
  SELECT {group} attribute, sum(-(l.n / t.n_total) * log2(l.n / t.n_total)) AS h
  FROM (SELECT {group} attribute, helpful_vote, sum(n) AS n FROM cells GROUP BY ALL) l
  JOIN totals t USING ({group} attribute) GROUP BY ALL
),
per_value AS (
  SELECT {group} attribute, value, sum(n) AS n_a FROM cells GROUP BY ALL
),
terms AS (
  SELECT {group} c.attribute, c.value, p.n_a, t.n_total,
    sum(-(c.n / t.n_total) * log2(c.n / t.n_total)) AS joint_term,
    sum(-(c.n / p.n_a) * log2(c.n / p.n_a)) AS shannon_term
  FROM cells c JOIN per_value p USING ({group} attribute, value) JOIN totals t USING ({group} attribute)
  GROUP BY ALL
),
splits AS (
  SELECT {group} attribute, max(n_total) AS n_rows,
    sum(n_a / n_total * joint_term) AS split_joint,
    sum(n_a / n_total * shannon_term) AS split_shannon
  FROM terms GROUP BY ALL
),
gains AS (
  SELECT {group} s.attribute, CAST(s.n_rows AS BIGINT) AS n_rows, h.h AS label_entropy,
    s.split_joint, s.split_shannon,
    h.h - s.split_joint AS gain_joint, h.h - s.split_shannon AS gain_shannon
  FROM splits s JOIN label_h h USING ({group} attribute)
)
"""

WHOLE_TABLE_GAINS = PARSED + GAINS.format(group="", where="")

PARSE_REVIEWS_SQL = PARSED + """
SELECT review_id, star_rating, review_length, vine, verified_purchase, helpful_vote FROM parsed
"""

VALIDATE_REVIEWS_SQL = PARSED + """
SELECT review_id, received_at,
  CASE WHEN rating_int IS NULL THEN 'bad_star_rating' ELSE 'bad_helpful_votes' END AS reason, star_rating, helpful_votes
FROM raw WHERE rating_int IS NULL OR votes_int IS NULL
"""

BIN_STAR_RATING_SQL = PARSED + """
SELECT review_id, star_rating, rating_int AS rating,
  CASE WHEN rating_int < 3 THEN 'low' WHEN rating_int >= 3 THEN 'high' END AS star_bin
FROM raw
"""

BIN_REVIEW_LENGTH_SQL = PARSED + """
SELECT review_id, body_length, CASE WHEN body_length < 200 THEN 'short' ELSE 'long' END AS length_bin
FROM raw
"""

LABEL_HELPFUL_SQL = PARSED + """
SELECT review_id, votes_int AS votes,
  CASE WHEN votes_int > 0 THEN 'Helpful' WHEN votes_int <= 0 THEN 'Not Helpful' END AS helpful_vote
FROM raw
"""

YN_FLAGS_SQL = PARSED + """
SELECT review_id, coalesce(vine = 'Y', false) AS vine_flag, coalesce(verified_purchase = 'Y', false) AS verified_flag
FROM raw
"""

SELECT_ATTRIBUTE_SQL = PARSED + """
SELECT review_id, attribute, value FROM long_features
UNION ALL SELECT review_id, 'helpful_vote', helpful_vote FROM parsed
"""

ATTRIBUTE_DOMAINS_SQL = PARSED + """
, domains(attribute, value, ordinal) AS (
  VALUES ('star_rating', 'low', 0), ('star_rating', 'high', 1),
         ('review_length', 'short', 0), ('review_length', 'long', 1),
         ('vine', 'true', 0), ('vine', 'false', 1),
         ('verified_purchase', 'true', 0), ('verified_purchase', 'false', 1),
         ('helpful_vote', 'Helpful', 0), ('helpful_vote', 'Not Helpful', 1)
)
SELECT d.attribute, d.value, d.ordinal, CAST(coalesce(c.n, 0) AS BIGINT) AS n_rows
FROM domains d LEFT JOIN (SELECT attribute, value, count(*) AS n FROM long_attributes GROUP BY ALL) c
  USING (attribute, value)
"""

BRANCH_FILTER_SQL = PARSED + """
SELECT review_id, review_length AS branch_value,
  CASE review_length WHEN 'short' THEN 0 WHEN 'long' THEN 1 END AS branch_ordinal
FROM parsed
"""

DROP_NULL_ROWS_SQL = PARSE_REVIEWS_SQL

PREVIEW_SQL = PARSED + """
SELECT CAST(row_number() OVER (ORDER BY review_id, star_rating, review_length, vine,
                                  verified_purchase, helpful_vote) AS INTEGER) AS pos,
  review_id, star_rating, review_length, vine, verified_purchase, helpful_vote
FROM parsed
ORDER BY review_id, star_rating, review_length, vine, verified_purchase, helpful_vote
LIMIT 50
"""

ROW_COUNT_SQL = PARSED + """
SELECT count(*) FILTER (WHERE rating_int IS NOT NULL AND votes_int IS NOT NULL) AS n_rows,
  count(*) FILTER (WHERE rating_int IS NULL OR votes_int IS NULL) AS n_bad
FROM raw
"""

VALUE_COUNTS_SQL = PARSED + """
SELECT attribute, value, count(*) AS n_rows FROM long_attributes GROUP BY ALL
"""

CONTINGENCY_COUNTS_SQL = PARSED + """
SELECT attribute, value, helpful_vote, count(*) AS n_rows FROM long_features GROUP BY ALL
"""

MARGINAL_COUNTS_SQL = PARSED + """
SELECT attribute, value, count(*) AS n_rows,
  count(*) FILTER (WHERE helpful_vote = 'Helpful') AS n_helpful,
  count(*) FILTER (WHERE helpful_vote = 'Not Helpful') AS n_not_helpful
FROM long_features GROUP BY ALL
"""

ENTROPY_SQL = PARSED + """
, counts AS (SELECT attribute, value, count(*)::DOUBLE AS n FROM long_attributes GROUP BY ALL),
per_attr AS (
  SELECT attribute, sum(-(n / t) * log2(n / t)) AS entropy, count(*) AS n_values
  FROM (SELECT *, sum(n) OVER (PARTITION BY attribute) AS t FROM counts) GROUP BY ALL
)
SELECT a.attribute, coalesce(p.entropy, 0.0) AS entropy, CAST(coalesce(p.n_values, 0) AS INTEGER) AS n_values
FROM attribute_list a LEFT JOIN per_attr p USING (attribute)
"""

GROUP_ENTROPY_SQL = WHOLE_TABLE_GAINS + """
SELECT attribute, value, CAST(n_a AS BIGINT) AS n_rows, joint_term AS group_entropy FROM terms
"""

JOIN_GROUP_STATS_SQL = WHOLE_TABLE_GAINS + """
SELECT attribute, value, joint_term AS group_entropy, CAST(n_a AS BIGINT) AS n_rows,
  joint_term * n_a / n_total AS weighted_entropy
FROM terms
"""

SPLIT_ENTROPY_SQL = WHOLE_TABLE_GAINS + """
SELECT f.attribute, coalesce(g.split_joint, 0.0) AS split_entropy
FROM feature_list f LEFT JOIN gains g USING (attribute)
"""

INFORMATION_GAIN_SQL = WHOLE_TABLE_GAINS + """
SELECT f.attribute, coalesce(g.gain_joint, 0.0) AS gain, coalesce(g.label_entropy, 0.0) AS label_entropy
FROM feature_list f LEFT JOIN gains g USING (attribute)
"""

INFORMATION_GAIN_SHANNON_SQL = WHOLE_TABLE_GAINS + """
SELECT f.attribute, coalesce(g.gain_shannon, 0.0) AS gain, coalesce(g.label_entropy, 0.0) AS label_entropy
FROM feature_list f LEFT JOIN gains g USING (attribute)
"""

GAIN_RANKING_SQL = WHOLE_TABLE_GAINS + """
, g AS (
  SELECT f.attribute, f.position, coalesce(g.gain_joint, 0.0) AS gain_joint,
    coalesce(g.gain_shannon, 0.0) AS gain_shannon
  FROM feature_list f LEFT JOIN gains g USING (attribute)
)
SELECT attribute, gain_joint, gain_shannon,
  CAST(row_number() OVER (ORDER BY round(gain_joint, 12) DESC, position) AS INTEGER) AS rank_joint,
  CAST(row_number() OVER (ORDER BY round(gain_shannon, 12) DESC, position) AS INTEGER) AS rank_shannon
FROM g
"""

MOST_COMMON_VALUE_SQL = PARSED + """
, counts AS (SELECT attribute, value, count(*) AS n FROM long_attributes GROUP BY ALL),
top AS (
  SELECT attribute, value, n,
    row_number() OVER (PARTITION BY attribute ORDER BY n DESC, value) AS r
  FROM counts
)
SELECT a.attribute, coalesce(t.value, 'unknown') AS mode, CAST(coalesce(t.n, 0) AS BIGINT) AS n_rows
FROM attribute_list a LEFT JOIN (SELECT * FROM top WHERE r = 1) t USING (attribute)
"""

PROFILE_REVIEWS_SQL = WHOLE_TABLE_GAINS + """
, vc AS (SELECT attribute, value, count(*)::DOUBLE AS n FROM long_attributes GROUP BY ALL),
ent AS (
  SELECT attribute, sum(-(n / t) * log2(n / t)) AS e
  FROM (SELECT *, sum(n) OVER (PARTITION BY attribute) AS t FROM vc) GROUP BY ALL
)
SELECT (SELECT count(*) FROM parsed) AS n_rows,
  coalesce((SELECT e FROM ent WHERE attribute = 'review_length'), 0.0) AS length_entropy,
  coalesce((SELECT e FROM ent WHERE attribute = 'helpful_vote'), 0.0) AS label_entropy,
  coalesce((SELECT gain_joint FROM gains WHERE attribute = 'review_length'), 0.0) AS length_gain,
  coalesce((SELECT value FROM vc WHERE attribute = 'star_rating' ORDER BY n DESC, value LIMIT 1),
           'unknown') AS star_mode
"""

TRAIN_TEST_SPLIT_SQL = PARSED + """
SELECT review_id, is_train FROM parsed
"""

SPLIT_BALANCE_SQL = PARSED + """
SELECT category, CASE WHEN is_train THEN 'train' ELSE 'test' END AS side, count(*) AS n_rows,
  count(*) FILTER (WHERE helpful_vote = 'Helpful') AS n_helpful,
  count(*) FILTER (WHERE helpful_vote = 'Helpful') / count(*) AS helpful_share
FROM parsed GROUP BY ALL
"""

ENTROPY_BY_CATEGORY_SQL = PARSED + """
, c AS (
  SELECT category, count(*)::DOUBLE AS n,
    count(*) FILTER (WHERE helpful_vote = 'Helpful')::DOUBLE AS h
  FROM parsed GROUP BY ALL
)
SELECT category, CAST(n AS BIGINT) AS n_rows, CAST(h AS BIGINT) AS n_helpful,
  coalesce(CASE WHEN h > 0 THEN -(h / n) * log2(h / n) END, 0.0)
  + coalesce(CASE WHEN n - h > 0 THEN -((n - h) / n) * log2((n - h) / n) END, 0.0) AS label_entropy,
  CASE WHEN h >= n - h THEN 'Helpful' ELSE 'Not Helpful' END AS majority
FROM c
"""

GAIN_BY_CATEGORY_SQL = PARSED + GAINS.format(group="category,", where="") + """
SELECT category, attribute, n_rows, gain_joint, gain_shannon FROM gains
"""

MODE_BY_PRODUCT_SQL = PARSED + """
SELECT product_id, count(*) AS n_rows,
  CASE WHEN count(*) FILTER (WHERE star_rating = 'high') >= count(*) FILTER (WHERE star_rating = 'low')
       THEN 'high' ELSE 'low' END AS star_mode,
  CASE WHEN count(*) FILTER (WHERE helpful_vote = 'Helpful')
            >= count(*) FILTER (WHERE helpful_vote = 'Not Helpful')
       THEN 'Helpful' ELSE 'Not Helpful' END AS helpful_mode,
  count(*) FILTER (WHERE helpful_vote = 'Helpful') AS n_helpful
FROM parsed GROUP BY ALL
"""

LEAF_DECISION_SQL = PARSED + """
, c AS (
  SELECT category, count(*) AS n, count(DISTINCT helpful_vote) AS k,
    count(*) FILTER (WHERE helpful_vote = 'Helpful') AS h
  FROM parsed WHERE is_train GROUP BY ALL
)
SELECT category, n AS n_rows, CAST(k AS INTEGER) AS n_labels,
  CASE WHEN h >= n - h THEN 'Helpful' ELSE 'Not Helpful' END AS majority,
  (n < 500 OR k <= 1) AS is_leaf
FROM c
"""

BEST_SPLIT_SQL = PARSED + GAINS.format(group="category,", where="WHERE is_train") + """
, ranked AS (
  SELECT g.category, g.attribute, g.gain_joint, g.n_rows,
    row_number() OVER (PARTITION BY g.category ORDER BY round(g.gain_joint, 12) DESC, f.position) AS r
  FROM gains g JOIN feature_list f USING (attribute)
)
SELECT category, attribute AS best_attribute, gain_joint AS gain, n_rows FROM ranked WHERE r = 1
"""

DUPLICATE_REVIEWS_SQL = """
WITH d AS (SELECT DISTINCT * FROM reviews)
SELECT r.review_id, count(*) AS n_rows, count(DISTINCT r.received_at) AS n_versions,
  count(*) - (SELECT count(*) FROM d WHERE d.review_id = r.review_id) AS n_copies,
  min(r.received_at) AS first_received, max(r.received_at) AS last_received
FROM reviews r GROUP BY r.review_id HAVING count(*) > 1
"""

UPSERT_REVIEWS_SQL = """
SELECT DISTINCT * FROM reviews r
WHERE received_at = (SELECT max(received_at) FROM reviews x WHERE x.review_id = r.review_id)
"""

TOP_BY_COUNT_SQL = """
WITH c AS (SELECT product_id, count(DISTINCT review_id) AS n_reviews FROM reviews GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY n_reviews DESC, product_id) AS INTEGER) AS rank,
  product_id, n_reviews
FROM c ORDER BY n_reviews DESC, product_id LIMIT 10
"""

LOAD_REVIEW_FEATURES_SQL = PARSED + """
SELECT review_id, received_at, star_rating, review_length, vine, verified_purchase, helpful_vote
FROM parsed
"""

STREAMING_DEDUPE_REVIEWS_SQL = "SELECT DISTINCT * FROM reviews"

STREAMING_INFORMATION_GAIN_SQL = WHOLE_TABLE_GAINS + """
SELECT f.attribute, coalesce(g.gain_joint, 0.0) AS gain, coalesce(g.label_entropy, 0.0) AS label_entropy,
  (SELECT count(*) FROM parsed) AS n_rows
FROM feature_list f LEFT JOIN gains g USING (attribute)
"""

STREAMING_DAILY_LABEL_COUNTS_SQL = PARSED + """
SELECT CAST(try_strptime(review_date, '%Y-%m-%d') AS DATE) AS review_day, helpful_vote, count(*) AS n_rows
FROM parsed
WHERE regexp_full_match(review_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND try_strptime(review_date, '%Y-%m-%d') IS NOT NULL
GROUP BY ALL
"""

FEATURE_COMBINATIONS_SQL = PARSED + """
SELECT star_rating, review_length, vine, verified_purchase, count(*) AS n_rows,
  count(*) FILTER (WHERE helpful_vote = 'Helpful') AS n_helpful,
  count(*) FILTER (WHERE helpful_vote = 'Helpful') / count(*) AS helpful_share
FROM parsed GROUP BY ALL
"""

DAILY_LABEL_COUNTS_SQL = STREAMING_DAILY_LABEL_COUNTS_SQL
