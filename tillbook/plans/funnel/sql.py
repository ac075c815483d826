"""Funnel analysis in DuckDB SQL. A visit's depth is the last stage it reached without skipping one."""

from tillbook.plans.sql import half_even

_VISITS_CTE = """
WITH v AS (
    SELECT *, list_position([product_view IS NOT DISTINCT FROM 1, add_to_cart IS NOT DISTINCT FROM 1,
                             checkout IS NOT DISTINCT FROM 1, purchase IS NOT DISTINCT FROM 1, false], false) AS depth
    FROM funnel_visits)"""
_STAGES = """unnest(['Visit', 'Product View', 'Add to Cart', 'Checkout', 'Purchase']) AS stage,
             unnest([1, 2, 3, 4, 5]) AS stage_order"""
_VISIT_AND_PURCHASE_COUNTS = (
    "count(*) AS visits, count(*) FILTER (depth = 5) AS purchases"
)


def _conversion_rate_sql(denominator: str) -> str:
    return half_even("100 * purchases", denominator) + "::DOUBLE"


SUMMARY = f"""{_VISITS_CTE},
reached AS (
    SELECT *, (SELECT count(*) FROM v WHERE depth >= stage_order) AS users,
           (SELECT count(*) FROM v WHERE depth = stage_order - 1) AS lost
    FROM (SELECT {_STAGES}))
SELECT stage, stage_order, users, {half_even("100 * users", "SELECT count(*) FROM v", 1)}::DOUBLE AS pct_of_visits,
       if(stage_order = 1, 100, {half_even("100 * users", "users + lost", 1)})::DOUBLE AS step_conversion,
       lost AS drop_off_users,
       if(stage_order > 1, ['red', 'amber', 'green'][1 + (step_conversion >= 30)::INT + (step_conversion >= 50)::INT],
          NULL) AS step_band,
       stage = (SELECT stage FROM reached WHERE stage_order > 1
                ORDER BY lost DESC, stage_order LIMIT 1) AS is_biggest_loss
FROM reached"""

CONVERSION_BY_CHANNEL = f"""{_VISITS_CTE}
SELECT *, {_conversion_rate_sql("visits")} AS overall_conv_pct, {_conversion_rate_sql("cart_adds")} AS cart_conv_pct,
       row_number() OVER (ORDER BY overall_conv_pct DESC, channel)::INT AS rank
FROM (SELECT channel, {_VISIT_AND_PURCHASE_COUNTS}, count(*) FILTER (depth >= 3) AS cart_adds
      FROM v WHERE channel IS NOT NULL GROUP BY ALL)"""

CONVERSION_BY_DEVICE = f"""{_VISITS_CTE}
SELECT *, {_conversion_rate_sql("visits")} AS overall_conv_pct, {_conversion_rate_sql("checkouts")} AS checkout_to_purchase,
       row_number() OVER (ORDER BY overall_conv_pct DESC, device) = 1 AS is_best
FROM (SELECT device, {_VISIT_AND_PURCHASE_COUNTS}, count(*) FILTER (depth >= 3) AS cart_adds, count(*) FILTER (depth >= 4) AS checkouts
      FROM v WHERE device IS NOT NULL GROUP BY ALL)"""

MONTHLY_CONVERSION = f"""{_VISITS_CTE}
SELECT *, {_conversion_rate_sql("visits")} AS conv_pct, avg(conv_pct) OVER () AS avg_conv_pct
FROM (SELECT strftime(visit_date, '%Y-%m') AS month, {_VISIT_AND_PURCHASE_COUNTS} FROM v GROUP BY ALL)"""

DAILY_CONVERSION_BY_CHANNEL = f"""{_VISITS_CTE}
SELECT *, {_conversion_rate_sql("visits")} AS conv_pct
FROM (SELECT visit_date, channel, count(*) AS visits, count(*) FILTER (depth >= 2) AS product_views,
             count(*) FILTER (depth >= 3) AS cart_adds, count(*) FILTER (depth >= 4) AS checkouts,
             count(*) FILTER (depth = 5) AS purchases
      FROM v WHERE channel IS NOT NULL GROUP BY ALL)"""

STAGE_RETENTION = f"""{_VISITS_CTE},
labelled AS (SELECT unnest(['channel', 'device']) AS dimension, unnest([channel, device]) AS label, depth FROM v)
SELECT dimension, label, stage, stage_order, count(*) FILTER (depth >= stage_order) AS users,
       100 * users / count(*) AS pct_of_visits
FROM (SELECT *, {_STAGES} FROM labelled WHERE label IS NOT NULL) GROUP BY dimension, label, stage, stage_order"""

CONVERSION_BY_CHANNEL_AND_DEVICE = f"""{_VISITS_CTE}
SELECT channel, device, {_VISIT_AND_PURCHASE_COUNTS}, 100 * purchases / visits AS conv_pct
FROM v WHERE channel IS NOT NULL AND device IS NOT NULL GROUP BY channel, device"""

FINDINGS = f"""
WITH stages AS ({SUMMARY}), channels AS ({CONVERSION_BY_CHANNEL}), devices AS ({CONVERSION_BY_DEVICE})
SELECT origin.stage || ' to ' || step.stage AS biggest_loss_step, step.drop_off_users AS users_lost,
       (SELECT channel FROM channels ORDER BY rank LIMIT 1) AS best_channel,
       (SELECT channel FROM channels ORDER BY rank DESC LIMIT 1) AS worst_channel,
       (SELECT device FROM devices WHERE is_best) AS best_device
FROM stages step JOIN stages origin ON origin.stage_order + 1 = step.stage_order WHERE step.is_biggest_loss"""
