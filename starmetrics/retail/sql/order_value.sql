sign(sum(revenue)) * ((abs(200000000 * sum(revenue))::HUGEINT + count(*)) // nullif(2 * count(*), 0))
    ::DECIMAL(30, 0) * 0.00000001
