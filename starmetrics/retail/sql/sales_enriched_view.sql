SELECT
    order_id, order_date, order_status, quantity, revenue, cost, profit, product_name, product_category,
    product_type, list_price, rep_name, territory, rep_title, customer_name, customer_segment, region, city,
    state, month_name, quarter, year, day_of_week
FROM {wide_sales}
