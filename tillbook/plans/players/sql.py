"""Player features and market value statistics in DuckDB SQL."""

from tillbook.plans.sql import half_even, build_histogram_sql


def _label_encode_sql(column: str) -> str:
    return f"if({column} IS NULL, NULL, dense_rank() OVER (ORDER BY {column} NULLS LAST) - 1)::INT"


def _per_match_sql(column: str) -> str:
    return half_even(column, "if(appearances < 1, 1, appearances)")


def _determinant_sql(*columns: tuple[str, str, str]) -> str:
    (a, d, g), (b, e, h), (c, f, i) = columns
    return f"({a} * ({e} * {i} - {f} * {h}) - {b} * ({d} * {i} - {f} * {g}) + {c} * ({d} * {h} - {e} * {g}))"


FEATURES = f"""
SELECT player_id, {_label_encode_sql('"position"')} AS pos_enc, {_label_encode_sql("league")} AS league_enc, {_label_encode_sql("nationality")} AS nat_enc,
       {_label_encode_sql("preferred_foot")} AS foot_enc, age::BIGINT * age AS age_squared,
       goals::BIGINT + assists AS goal_contribution,
       {_per_match_sql("goals")}::DOUBLE AS goals_per_90, {_per_match_sql("assists")}::DOUBLE AS assists_per_90,
       ({_per_match_sql("goals")} + {_per_match_sql("assists")})::DOUBLE AS contribution_per_90,
       if(age BETWEEN 23 AND 28, 1, 0) AS prime_age
FROM players"""

LEAGUE_SUMMARY = f"""
SELECT league, count(*) AS players, sum(market_value_m)::DECIMAL(22,2) AS total_value,
       {half_even("sum(market_value_m)", "count(*)")} AS avg_value, min(cents) / 100 AS min_value,
       quantile_cont(cents, 0.25) / 100 AS q1, median(cents) / 100 AS median, quantile_cont(cents, 0.75) / 100 AS q3,
       max(cents) / 100 AS max_value
FROM (SELECT *, (100 * market_value_m)::DOUBLE AS cents FROM players)
WHERE league IS NOT NULL AND cents IS NOT NULL GROUP BY league"""

VALUE_HISTOGRAM = f"""
SELECT bin, lower_edge, upper_edge, n AS players, (SELECT avg(market_value_m)::DOUBLE FROM players) AS mean_value,
       (SELECT median(market_value_m::DOUBLE) FROM players) AS median_value
FROM ({build_histogram_sql("SELECT 1 AS label, market_value_m AS v FROM players", 40)})"""

# Solve the normal equations with Cramer's rule, using integer arithmetic for the determinants.
_A = ("x0", "x1", "x2")
_B = ("x1", "x2", "x3")
_C = ("x2", "x3", "x4")
_Y = ("y0", "y1", "y2")
_DIVISOR = f"nullif(100 * {_determinant_sql(_A, _B, _C)}, 0)"

AGE_TREND = f"""
WITH sums AS (
    SELECT count(*) AS x0, sum(x) AS x1, sum(x * x) AS x2, sum(x * x * x) AS x3, sum(x * x * x * x) AS x4,
           sum(y) AS y0, sum(x * y) AS y1, sum(x * x * y) AS y2
    FROM (SELECT age::HUGEINT AS x, (100 * market_value_m)::HUGEINT AS y FROM players) WHERE x + y IS NOT NULL)
SELECT x0 AS players, {_determinant_sql(_Y, _B, _C)} / {_DIVISOR} AS c0, {_determinant_sql(_A, _Y, _C)} / {_DIVISOR} AS c1,
       {_determinant_sql(_A, _B, _Y)} / {_DIVISOR} AS c2
FROM sums"""
