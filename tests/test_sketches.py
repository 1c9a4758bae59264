"""Test that sketch estimates stay within their stated error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from clientela.queries import analytics, sql
from tests.support import connect_duckdb, tuples

pytestmark = pytest.mark.parametrize("data", ["medium", "awkward", "empty"])


def exact(data_dir, query):
    return connect_duckdb(data_dir).sql(sql.with_shared_ctes(query)).fetchall()


def test_approx_active_customers(spark, data_dirs, data):
    customers_by_month = dict(
        exact(
            data_dirs[data],
            """SELECT year(day) * 12 + month(day), list(customer_code)
            FROM purchases WHERE day IS NOT NULL GROUP BY 1""",
        )
    )
    estimates = tuples(analytics.approx_active_customers(spark, data_dirs[data]))
    assert len(estimates) == len(customers_by_month)
    for month, purchase_count, *approx_counts in estimates:
        month_index = month.year * 12 + month.month
        assert purchase_count == len(customers_by_month[month_index])
        for approx_count, window in zip(approx_counts, (1, 12), strict=True):
            exact_count = len(
                {
                    code
                    for lag in range(window)
                    for code in customers_by_month.get(month_index - lag, [])
                }
            )
            assert abs(approx_count - exact_count) <= max(2, 0.05 * exact_count)


def test_approx_amount_quantiles(spark, data_dirs, data):
    rows = exact(
        data_dirs[data],
        """SELECT coalesce(year::VARCHAR, 'none'), is_return, list(amount::DOUBLE ORDER BY amount)
        FROM sales_lines GROUP BY 1, 2""",
    )
    amounts_by_group = {(year, is_return): amounts for year, is_return, amounts in rows}
    estimates = tuples(analytics.approx_amount_quantiles(spark, data_dirs[data]))
    assert len(estimates) == len(amounts_by_group)
    for year, is_return, count, *quantiles in estimates:
        amounts = amounts_by_group[year, is_return]
        assert count == len(amounts) and quantiles == sorted(quantiles)
        for value, probability in zip(quantiles, (0.5, 0.9, 0.99), strict=True):
            min_rank = bisect_left(amounts, value) + 1
            max_rank = bisect_right(amounts, value)
            tolerance = 0.005 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


@pytest.mark.parametrize("share", [0.001, 0.01])
def test_approx_frequent_purchases(spark, data_dirs, data, share):
    rows = exact(
        data_dirs[data],
        """SELECT customer_code, item_code, count(*)
        FROM purchases WHERE item_code <> '' GROUP BY ALL""",
    )
    exact_counts = {(customer, item): count for customer, item, count in rows}
    total = sum(exact_counts.values())
    estimates = tuples(
        analytics.approx_frequent_purchases(spark, data_dirs[data], share)
    )
    assert {pair for pair in exact_counts if exact_counts[pair] >= share * total} <= {
        row[:2] for row in estimates
    }
    for customer, item, approx_count, reported_total in estimates:
        assert reported_total == total
        assert exact_counts[customer, item] >= share * total / 2
        assert abs(approx_count - exact_counts[customer, item]) <= share * total / 2
