"""Platform scoring in DuckDB SQL."""

from tillbook.plans.social.sql import POST_ENGAGEMENT_CTE
from tillbook.plans.sql import half_even


def _ratio_or_zero_sql(numerator: str, denominator: str) -> str:
    return f"coalesce({half_even(numerator, denominator)}, 0)::DOUBLE"


def _mean_sql(column: str) -> str:
    return _ratio_or_zero_sql(f"sum({column}::DECIMAL(22,2))", "count(*)")


def _min_max_scale_sql(column: str, window: str = "()") -> str:
    cents = f"round(100 * {column})"
    min_expr = f"min({cents}) OVER {window}"
    max_expr = f"max({cents}) OVER {window}"
    return f"coalesce(({cents} - {min_expr}) / nullif({max_expr} - {min_expr}, 0), 0)"


MONTHLY_METRICS = f"""
WITH filled AS (
    SELECT platform, posted_at, coalesce(COLUMNS(* EXCLUDE (platform, post_type, posted_at)), 0) FROM social_posts),
months AS (
    SELECT platform, date_trunc('month', posted_at)::DATE AS month, count(*) AS posts, sum(reach)::BIGINT AS reach,
           sum(impressions)::BIGINT AS impressions, sum(likes::BIGINT + comments + shares)::BIGINT AS engagements,
           sum(followers_gained)::BIGINT AS followers_gained, sum(ad_spend)::DECIMAL(22,2) AS ad_spend,
           sum(ad_clicks)::BIGINT AS ad_clicks, sum(conversions)::BIGINT AS conversions,
           sum(revenue)::DECIMAL(22,2) AS revenue
    FROM filled WHERE platform IS NOT NULL GROUP BY ALL)
SELECT *, {_ratio_or_zero_sql("100 * engagements", "reach")} AS engagement_rate, {_ratio_or_zero_sql("revenue", "ad_spend")} AS roas,
       {_ratio_or_zero_sql("1000 * ad_spend", "impressions")} AS cpm, {_ratio_or_zero_sql("ad_spend", "greatest(ad_clicks, 1)")} AS cpc,
       {_ratio_or_zero_sql("ad_spend", "greatest(conversions, 1)")} AS cost_per_conversion
FROM months"""

SUMMARY = f"""
SELECT *, {_ratio_or_zero_sql("total_reach", "total_spend")} AS reach_per_dollar,
       {_ratio_or_zero_sql("total_engagements", "total_spend")} AS engagement_per_dollar,
       {_ratio_or_zero_sql("total_followers", "total_spend")} AS follower_per_dollar,
       ['green', 'amber', 'red'][1 + (avg_cpm >= 8)::INT + (avg_cpm >= 12)::INT] AS cpm_band
FROM (SELECT platform, sum(reach)::BIGINT AS total_reach, sum(engagements)::BIGINT AS total_engagements,
             sum(followers_gained)::BIGINT AS total_followers, sum(ad_spend)::DECIMAL(22,2) AS total_spend,
             sum(revenue)::DECIMAL(22,2) AS total_revenue, sum(conversions)::BIGINT AS total_conversions,
             {_mean_sql("engagement_rate")} AS avg_eng_rate, {_mean_sql("roas")} AS avg_roas, {_mean_sql("cpm")} AS avg_cpm,
             {_mean_sql("cpc")} AS avg_cpc, {_mean_sql("cost_per_conversion")} AS avg_cpc_conv
      FROM ({MONTHLY_METRICS}) GROUP BY platform)"""

_SCORES_CTE = f"""
WITH weighted AS (
    SELECT *, 250 * {_min_max_scale_sql("avg_eng_rate")} + 200 * {_min_max_scale_sql("total_reach")} + 200 * {_min_max_scale_sql("avg_roas")}
              + 150 * {_min_max_scale_sql("reach_per_dollar")} + 100 * {_min_max_scale_sql("engagement_per_dollar")}
              + 100 * {_min_max_scale_sql("total_followers")} AS thousandths
    FROM ({SUMMARY})),
scores AS (SELECT *, round_even(round(thousandths, 9), 0) / 100 AS platform_score FROM weighted)"""

BUDGET = f"""{_SCORES_CTE}
SELECT platform, platform_score, row_number() OVER (ORDER BY platform_score DESC, platform)::INT AS rank,
       {half_even("100 * platform_score", "sum(platform_score) OVER ()", 1)}::DOUBLE AS budget_allocation_pct,
       round(500 * budget_allocation_pct) AS recommended_budget
FROM scores"""

RADAR = f"""{_SCORES_CTE},
figures AS (
    SELECT platform, platform_score,
           unnest(['avg_eng_rate', 'total_reach', 'avg_roas', 'reach_per_dollar', 'follower_per_dollar',
                   'platform_score']) AS metric,
           unnest([avg_eng_rate, total_reach, avg_roas, reach_per_dollar, follower_per_dollar, platform_score]) AS value
    FROM scores)
SELECT platform, metric, value, {_min_max_scale_sql("value", "(PARTITION BY metric)")} AS scaled,
       row_number() OVER (PARTITION BY metric ORDER BY value DESC, platform_score DESC, platform) = 1 AS is_winner
FROM figures"""

CONTENT_ENGAGEMENT = f"""{POST_ENGAGEMENT_CTE}
SELECT platform, post_type, count(*) AS posts, {_mean_sql("engagement_rate")} AS avg_engagement_rate
FROM p WHERE platform IS NOT NULL AND post_type IS NOT NULL AND engagement_rate IS NOT NULL GROUP BY 1, 2"""
