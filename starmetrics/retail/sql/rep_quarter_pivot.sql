WITH cells AS (
    SELECT rep_name, year * 10 + quarter AS period, sum(revenue) AS revenue, {margin} AS margin
    FROM {wide_sales}
    GROUP BY ALL
)
SELECT
    rep_name,
    "20231_revenue" AS revenue_2023_q1, "20231_margin" AS margin_2023_q1,
    "20232_revenue" AS revenue_2023_q2, "20232_margin" AS margin_2023_q2,
    "20233_revenue" AS revenue_2023_q3, "20233_margin" AS margin_2023_q3,
    "20234_revenue" AS revenue_2023_q4, "20234_margin" AS margin_2023_q4,
    "20241_revenue" AS revenue_2024_q1, "20241_margin" AS margin_2024_q1,
    "20242_revenue" AS revenue_2024_q2, "20242_margin" AS margin_2024_q2,
    "20243_revenue" AS revenue_2024_q3, "20243_margin" AS margin_2024_q3,
    "20244_revenue" AS revenue_2024_q4, "20244_margin" AS margin_2024_q4,
    "20251_revenue" AS revenue_2025_q1, "20251_margin" AS margin_2025_q1,
    "20252_revenue" AS revenue_2025_q2, "20252_margin" AS margin_2025_q2,
    "20253_revenue" AS revenue_2025_q3, "20253_margin" AS margin_2025_q3,
    "20254_revenue" AS revenue_2025_q4, "20254_margin" AS margin_2025_q4
FROM cells PIVOT (
    max(revenue) AS revenue, max(margin) AS margin
    FOR period IN (20231, 20232, 20233, 20234, 20241, 20242, 20243, 20244, 20251, 20252, 20253, 20254)
    GROUP BY rep_name
)
