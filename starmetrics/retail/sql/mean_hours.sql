(round(1000000 * sum(resolution_hours) / count(resolution_hours))::DECIMAL(18, 0) * 0.000001)::DECIMAL(8, 6)
