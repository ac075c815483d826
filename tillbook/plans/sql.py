"""SQL fragments for the DuckDB reference queries that tests compare job output against.

DuckDB divides decimals as doubles, so exact rounding is implemented with integer arithmetic.
"""


def _round_scaled_quotient(
    numerator: str, divisor: str, places: int, ties_to_even: bool
) -> str:
    int_numerator = f"(({numerator})::DECIMAL(30,4) * 10000)::HUGEINT * {10**places}"
    int_divisor = f"nullif((({divisor})::DECIMAL(30,4) * 10000)::HUGEINT, 0)"
    abs_half_up = (
        f"(2 * abs({int_numerator}) + abs({int_divisor})) // (2 * abs({int_divisor}))"
    )
    tie_correction = (
        f"(2 * abs({int_numerator}) % (4 * abs({int_divisor})) = abs({int_divisor}))::INT"
        if ties_to_even
        else "0"
    )
    return f"(sign({int_numerator}) * sign({int_divisor}) * ({abs_half_up} - {tie_correction}))"


def half_up(numerator: str, divisor: str = "1", places: int = 2) -> str:
    """Build SQL for decimal division, with ties rounded away from zero."""
    scaled_quotient = _round_scaled_quotient(
        numerator, divisor, places, ties_to_even=False
    )
    return f"({scaled_quotient}::DECIMAL(28,0) * {10**-places})::DECIMAL(22,{places})"


def half_even(numerator: str, divisor: str = "1", places: int = 2) -> str:
    """Build SQL for decimal division, with ties rounded to even (banker's rounding)."""
    scaled_quotient = _round_scaled_quotient(
        numerator, divisor, places, ties_to_even=True
    )
    return f"({scaled_quotient}::DECIMAL(28,0) * {10**-places})::DECIMAL(22,{places})"


def build_rolling_avg_rate_sql(numerator: str, denominator: str, order: str) -> str:
    """Build SQL for a trailing three-row average percentage, using a common denominator and rounding half up."""
    numerators = [
        f"lag({numerator}, {offset}, 0) OVER (ORDER BY {order})::HUGEINT"
        for offset in range(3)
    ]
    denominators = [
        f"lag({denominator}, {offset}, 1) OVER (ORDER BY {order})::HUGEINT"
        for offset in range(3)
    ]
    terms = [
        " * ".join([numerators[i], *denominators[:i], *denominators[i + 1 :]])
        for i in range(3)
    ]
    row_count = f"least(row_number() OVER (ORDER BY {order}), 3)"
    return (
        half_up(f"100 * ({' + '.join(terms)})", " * ".join([row_count, *denominators]))
        + "::DOUBLE"
    )


def build_histogram_sql(source_query: str, bins: int) -> str:
    """Build SQL for an equal-width histogram per label from a query with columns ``label`` and ``v``.

    The result has the label, bin number, lower and upper edges, and count ``n``.
    """
    return f"""
WITH cents AS (SELECT label, (v::DECIMAL(20,2) * 100)::HUGEINT AS c FROM ({source_query}) WHERE v IS NOT NULL),
spans AS (
    SELECT label, min(c) - 50 * (min(c) = max(c))::INT AS lo, max(c) + 50 * (min(c) = max(c))::INT AS hi
    FROM cents GROUP BY label),
edges AS (
    SELECT label, bin::INT AS bin, lo * {bins} + (hi - lo) * (bin - 1) AS below, lo * {bins} + (hi - lo) * bin AS above
    FROM (SELECT *, unnest(range(1, {bins} + 1)) AS bin FROM spans))
SELECT e.label, bin, below / {100 * bins} AS lower_edge, above / {100 * bins} AS upper_edge, count(c) AS n
FROM edges e LEFT JOIN cents
    ON cents.label = e.label AND c * {bins} >= below AND c * {bins} < above + (bin = {bins})::INT
GROUP BY ALL"""
