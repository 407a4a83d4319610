WITH products AS (
    SELECT
        later, product_category,
        coalesce(sum(revenue) FILTER (year < later), 0) AS was,
        coalesce(sum(revenue) FILTER (year = later), 0) AS now,
        sum(quantity) FILTER (year < later)::BIGINT AS units_was,
        sum(quantity) FILTER (year = later)::BIGINT AS units_now
    FROM (SELECT *, unnest([year, year + 1]) AS later FROM {wide_sales})
    WHERE later IN (2024, 2025)
    GROUP BY later, product_category, product_id
), explained AS (
    SELECT
        *,
        (100 * was)::HUGEINT * (units_now - units_was) AS cents,
        CASE WHEN units_was > 0 AND units_now > 0 THEN
            (sign(cents) * ((2 * abs(cents) + units_was) // (2 * units_was)))::DECIMAL(30, 0) * 0.01
        END AS volume
    FROM products
)
SELECT
    later AS year, product_category, sum(was) AS prior_revenue, coalesce(sum(volume), 0) AS volume_effect,
    coalesce(sum(now - was - volume), 0) AS price_effect,
    sum(now) - prior_revenue - volume_effect - price_effect AS range_effect, sum(now) AS total_revenue
FROM explained
GROUP BY later, product_category
