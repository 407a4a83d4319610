-- Whole numbers are divided, so that a half is exactly a half in floating point.
round(100000000 * sum(profit) / nullif(100 * sum(revenue), 0))::DECIMAL(32, 0) * 0.000001
