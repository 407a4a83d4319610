SELECT DISTINCT
    order_id,
    coalesce([5, 3, 2][list_position([order_id % n FOR n IN [7, 5, 3]], 0)], 1) AS quantity,
    coalesce([0.20, 0.15, 0.10, 0.05][list_position([order_id % n FOR n IN [10, 7, 4, 3]], 0)], 0)
        ::DECIMAL(2, 2) AS discount_pct,
    coalesce(
        ['Cancelled', 'Pending', 'Refunded'][list_position([order_id % n FOR n IN [25, 15, 40]], 0)], 'Completed'
    ) AS order_status
FROM fact_sales
