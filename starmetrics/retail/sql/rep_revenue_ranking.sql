SELECT rep_name, sum(revenue) AS total_revenue, rank() OVER (ORDER BY sum(revenue) DESC NULLS LAST) AS position
FROM {wide_sales}
WHERE year = 2024
GROUP BY rep_name
ORDER BY position
