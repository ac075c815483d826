"""DuckDB reference queries for the engagement analysis."""

from itertools import combinations

from tillbook.plans.sql import half_even, build_histogram_sql

POST_ENGAGEMENT_CTE = f"""
WITH p AS (
    SELECT *, {half_even("100 * (likes::BIGINT + comments + shares)", "reach")} AS engagement_rate FROM social_posts)"""

ENGAGEMENT_BY_DIMENSION = f"""{POST_ENGAGEMENT_CTE}
SELECT dimension, label, count(*) AS posts, avg(engagement_rate)::DOUBLE AS avg_eng, avg(reach) AS avg_reach
FROM (UNPIVOT p ON platform, post_type INTO NAME dimension VALUE label) GROUP BY dimension, label"""

DAY_HOUR_MATRIX = f"""{POST_ENGAGEMENT_CTE}
SELECT dayname(DATE '2023-12-31' + day::INT) AS day_posted, day::INT AS day_number,
       {", ".join(f"(avg(engagement_rate) FILTER (hour(posted_at) = {hour}))::DOUBLE AS h{hour}" for hour in range(24))}
FROM range(1, 8) week(day) LEFT JOIN p ON isodow(posted_at) = day GROUP BY day"""

TOP_PERFORMERS = f"""{POST_ENGAGEMENT_CTE},
labelled AS (
    SELECT unnest(['platform', 'post_type', 'day', 'hour']) AS dimension,
           unnest([platform, post_type, dayname(posted_at), hour(posted_at)::VARCHAR]) AS best_value, engagement_rate
    FROM p WHERE engagement_rate IS NOT NULL)
SELECT dimension, best_value, sum(100 * engagement_rate) / (100 * count(*)) AS avg_engagement, count(*) AS posts
FROM labelled WHERE best_value IS NOT NULL GROUP BY dimension, best_value
QUALIFY row_number() OVER (
    PARTITION BY dimension
    ORDER BY avg_engagement DESC, if(dimension = 'hour', lpad(best_value, 2, '0'), best_value)) = 1"""

CORRELATIONS = POST_ENGAGEMENT_CTE + " UNION ALL".join(
    f"""
SELECT '{a}' AS col_a, '{b}' AS col_b, count(*) AS pairs,
       if(count(DISTINCT {a}) > 1 AND count(DISTINCT {b}) > 1, corr({a}, {b}), NULL) AS corr
FROM p WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
    for b, a in combinations(
        ["reach", "impressions", "likes", "comments", "shares", "engagement_rate"], 2
    )
)

HISTOGRAMS = f"""
SELECT label AS metric, bin, lower_edge, upper_edge, n AS posts
FROM ({build_histogram_sql("UNPIVOT social_posts ON likes, shares, comments INTO NAME label VALUE v", 40)})"""
