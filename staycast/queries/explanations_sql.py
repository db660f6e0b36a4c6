"""DuckDB reference SQL for the explanation queries."""

from staycast.queries.common_sql import boosted_scores, encoded, tree_leaves

# Compute exact Shapley values by enumerating coalitions, each a bitmask over a tree's distinct
# features. ``own`` is the customer's leaf, and ``leaf`` is any leaf the traversal may reach.
TREE_CONTRIBUTIONS = f"""
WITH trees AS (
    SELECT *, list_sort(list_distinct(level_features)) AS players, len(level_features) AS depth
    FROM model_trees),
walks AS (
    SELECT *, unnest(range(1 << depth)) AS leaf FROM (
        SELECT *, unnest(range(1 << depth)) AS own FROM (
            SELECT *, unnest(range(1 << len(players))) AS coalition FROM trees))),
worths AS MATERIALIZED (
    SELECT tree_id, players, own, coalition, sum(leaf_values[leaf + 1] * list_product([
        CASE WHEN (coalition >> (list_position(players, level_features[depth - up]) - 1)) & 1 = 1
            THEN (((leaf >> up) & 1) = ((own >> up) & 1))::DOUBLE
            ELSE list_sum(leaf_weights[((leaf >> up) << up) + 1 : ((leaf >> up) + 1) << up])
                / list_sum(leaf_weights[((leaf >> (up + 1)) << (up + 1)) + 1
                    : ((leaf >> (up + 1)) + 1) << (up + 1)]) END
        FOR up IN range(depth)])) AS worth
    FROM walks GROUP BY tree_id, players, own, coalition),
shares AS (
    SELECT before.tree_id, before.own AS leaf, feature,
        sum((after.worth - before.worth) * gamma(members + 1) * gamma(seats - members)
            / gamma(seats + 1)) AS share
    FROM (SELECT *, unnest(players) AS feature, 1 << unnest(range(len(players))) AS newcomer,
            bit_count(coalition) AS members, len(players) AS seats FROM worths) before
    JOIN worths after ON (after.tree_id, after.own, after.coalition)
        = (before.tree_id, before.own, before.coalition + newcomer)
    WHERE before.coalition & newcomer = 0 GROUP BY ALL),
sums AS (
    SELECT customerid, feature, sum(share) AS contribution
    FROM {tree_leaves("holdout_subscribers")} JOIN shares USING (tree_id, leaf) GROUP BY ALL)
SELECT customerid, feature, coalesce(contribution, 0) AS contribution,
    (SELECT intercept FROM model_metadata WHERE model_name = 'boosted')
        + (SELECT sum(worth) FROM worths WHERE own = 0 AND coalition = 0) AS base_value
FROM {encoded("holdout_subscribers")} LEFT JOIN sums USING (customerid, feature)
"""

LINEAR_CONTRIBUTIONS = f"""
SELECT customerid, feature, coefficient * (x - background) AS contribution,
    (SELECT intercept FROM model_metadata WHERE model_name = 'linear')
        + sum(coefficient * background) OVER (PARTITION BY customerid) AS base_value
FROM (SELECT *, avg(x) OVER (PARTITION BY feature) AS background
    FROM {encoded("holdout_subscribers")})
JOIN model_features USING (feature)
"""

GLOBAL_CONTRIBUTIONS = f"""
SELECT *, row_number() OVER (PARTITION BY model_name
    ORDER BY round(mean_abs_contribution, 9) DESC, feature)::INT AS place
FROM (SELECT model_name, feature, avg(abs(contribution)) AS mean_abs_contribution
    FROM (SELECT 'boosted' AS model_name, * FROM ({TREE_CONTRIBUTIONS})
        UNION ALL SELECT 'linear', * FROM ({LINEAR_CONTRIBUTIONS}))
    GROUP BY ALL)
"""

TOP_CHURN_REASONS = f"""
SELECT customerid, row_number() OVER (PARTITION BY customerid
        ORDER BY round(contribution, 9) DESC, input_name)::INT AS place,
    input_name, contribution, churn_probability
FROM (SELECT customerid, input_name, sum(contribution) AS contribution
    FROM ({TREE_CONTRIBUTIONS}) JOIN model_features USING (feature) GROUP BY ALL)
JOIN {boosted_scores("holdout_subscribers")} USING (customerid)
WHERE churn_prediction = 1 AND contribution > 1e-9
QUALIFY place <= 3
"""
