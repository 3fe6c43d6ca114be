SELECT round_even(sum(round_even(temperature * 100, 0)) / count(temperature) / 10, 0) / 10 AS avg_temperature,
       CASE WHEN count(temperature) >= 2 THEN (CASE WHEN 4 * (count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT)) > (2 * (CASE WHEN (floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 100)::DOUBLE))::HUGEINT + 1) * (floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 100)::DOUBLE))::HUGEINT + 1) * (count(temperature)::HUGEINT * (count(temperature) - 1) * 100) <= (count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT)) THEN floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 100)::DOUBLE))::HUGEINT + 1 WHEN floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 100)::DOUBLE))::HUGEINT * floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 100)::DOUBLE))::HUGEINT * (count(temperature)::HUGEINT * (count(temperature) - 1) * 100) > (count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT)) THEN floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 100)::DOUBLE))::HUGEINT - 1 ELSE floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 100)::DOUBLE))::HUGEINT END) + 1) * (2 * (CASE WHEN (floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 100)::DOUBLE))::HUGEINT + 1) * (floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 100)::DOUBLE))::HUGEINT + 1) * (count(temperature)::HUGEINT * (count(temperature) - 1) * 100) <= (count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT)) THEN floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 100)::DOUBLE))::HUGEINT + 1 WHEN floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 100)::DOUBLE))::HUGEINT * floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 100)::DOUBLE))::HUGEINT * (count(temperature)::HUGEINT * (count(temperature) - 1) * 100) > (count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT)) THEN floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 100)::DOUBLE))::HUGEINT - 1 ELSE floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 100)::DOUBLE))::HUGEINT END) + 1) * (count(temperature)::HUGEINT * (count(temperature) - 1) * 100) THEN (CASE WHEN (floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 100)::DOUBLE))::HUGEINT + 1) * (floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 100)::DOUBLE))::HUGEINT + 1) * (count(temperature)::HUGEINT * (count(temperature) - 1) * 100) <= (count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT)) THEN floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 100)::DOUBLE))::HUGEINT + 1 WHEN floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 100)::DOUBLE))::HUGEINT * floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 100)::DOUBLE))::HUGEINT * (count(temperature)::HUGEINT * (count(temperature) - 1) * 100) > (count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT)) THEN floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 100)::DOUBLE))::HUGEINT - 1 ELSE floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 100)::DOUBLE))::HUGEINT END) + 1 WHEN 4 * (count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT)) = (2 * (CASE WHEN (floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 100)::DOUBLE))::HUGEINT + 1) * (floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 100)::DOUBLE))::HUGEINT + 1) * (count(temperature)::HUGEINT * (count(temperature) - 1) * 100) <= (count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT)) THEN floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 100)::DOUBLE))::HUGEINT + 1 WHEN floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 100)::DOUBLE))::HUGEINT * floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 100)::DOUBLE))::HUGEINT * (count(temperature)::HUGEINT * (count(temperature) - 1) * 100) > (count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT)) THEN floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 100)::DOUBLE))::HUGEINT - 1 ELSE floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 100)::DOUBLE))::HUGEINT END) + 1) * (2 * (CASE WHEN (floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 100)::DOUBLE))::HUGEINT + 1) * (floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 100)::DOUBLE))::HUGEINT + 1) * (count(temperature)::HUGEINT * (count(temperature) - 1) * 100) <= (count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT)) THEN floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 100)::DOUBLE))::HUGEINT + 1 WHEN floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 100)::DOUBLE))::HUGEINT * floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 100)::DOUBLE))::HUGEINT * (count(temperature)::HUGEINT * (count(temperature) - 1) * 100) > (count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT)) THEN floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 100)::DOUBLE))::HUGEINT - 1 ELSE floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 100)::DOUBLE))::HUGEINT END) + 1) * (count(temperature)::HUGEINT * (count(temperature) - 1) * 100) AND (CASE WHEN (floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 100)::DOUBLE))::HUGEINT + 1) * (floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 100)::DOUBLE))::HUGEINT + 1) * (count(temperature)::HUGEINT * (count(temperature) - 1) * 100) <= (count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT)) THEN floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 100)::DOUBLE))::HUGEINT + 1 WHEN floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 100)::DOUBLE))::HUGEINT * floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 100)::DOUBLE))::HUGEINT * (count(temperature)::HUGEINT * (count(temperature) - 1) * 100) > (count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT)) THEN floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 100)::DOUBLE))::HUGEINT - 1 ELSE floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 100)::DOUBLE))::HUGEINT END) % 2 = 1 THEN (CASE WHEN (floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 100)::DOUBLE))::HUGEINT + 1) * (floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 100)::DOUBLE))::HUGEINT + 1) * (count(temperature)::HUGEINT * (count(temperature) - 1) * 100) <= (count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT)) THEN floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 100)::DOUBLE))::HUGEINT + 1 WHEN floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 100)::DOUBLE))::HUGEINT * floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 100)::DOUBLE))::HUGEINT * (count(temperature)::HUGEINT * (count(temperature) - 1) * 100) > (count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT)) THEN floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 100)::DOUBLE))::HUGEINT - 1 ELSE floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 100)::DOUBLE))::HUGEINT END) + 1 ELSE (CASE WHEN (floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 100)::DOUBLE))::HUGEINT + 1) * (floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 100)::DOUBLE))::HUGEINT + 1) * (count(temperature)::HUGEINT * (count(temperature) - 1) * 100) <= (count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT)) THEN floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 100)::DOUBLE))::HUGEINT + 1 WHEN floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 100)::DOUBLE))::HUGEINT * floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 100)::DOUBLE))::HUGEINT * (count(temperature)::HUGEINT * (count(temperature) - 1) * 100) > (count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT)) THEN floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 100)::DOUBLE))::HUGEINT - 1 ELSE floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 100)::DOUBLE))::HUGEINT END) END)::DOUBLE / 10 END AS std_temperature,
       round_even(sum(round_even(humidity * 100, 0)) / count(humidity) / 10, 0) / 10 AS avg_humidity,
       CASE WHEN count(humidity) >= 2 THEN (CASE WHEN 4 * (count(humidity)::HUGEINT * sum(round_even(humidity * 100, 0)::HUGEINT * round_even(humidity * 100, 0)::HUGEINT) - sum(round_even(humidity * 100, 0)::HUGEINT) * sum(round_even(humidity * 100, 0)::HUGEINT)) > (2 * (CASE WHEN (floor(sqrt((count(humidity)::HUGEINT * sum(round_even(humidity * 100, 0)::HUGEINT * round_even(humidity * 100, 0)::HUGEINT) - sum(round_even(humidity * 100, 0)::HUGEINT) * sum(round_even(humidity * 100, 0)::HUGEINT))::DOUBLE / (count(humidity)::HUGEINT * (count(humidity) - 1) * 100)::DOUBLE))::HUGEINT + 1) * (floor(sqrt((count(humidity)::HUGEINT * sum(round_even(humidity * 100, 0)::HUGEINT * round_even(humidity * 100, 0)::HUGEINT) - sum(round_even(humidity * 100, 0)::HUGEINT) * sum(round_even(humidity * 100, 0)::HUGEINT))::DOUBLE / (count(humidity)::HUGEINT * (count(humidity) - 1) * 100)::DOUBLE))::HUGEINT + 1) * (count(humidity)::HUGEINT * (count(humidity) - 1) * 100) <= (count(humidity)::HUGEINT * sum(round_even(humidity * 100, 0)::HUGEINT * round_even(humidity * 100, 0)::HUGEINT) - sum(round_even(humidity * 100, 0)::HUGEINT) * sum(round_even(humidity * 100, 0)::HUGEINT)) THEN floor(sqrt((count(humidity)::HUGEINT * sum(round_even(humidity * 100, 0)::HUGEINT * round_even(humidity * 100, 0)::HUGEINT) - sum(round_even(humidity * 100, 0)::HUGEINT) * sum(round_even(humidity * 100, 0)::HUGEINT))::DOUBLE / (count(humidity)::HUGEINT * (count(humidity) - 1) * 100)::DOUBLE))::HUGEINT + 1 WHEN floor(sqrt((count(humidity)::HUGEINT * sum(round_even(humidity * 100, 0)::HUGEINT * round_even(humidity * 100, 0)::HUGEINT) - sum(round_even(humidity * 100, 0)::HUGEINT) * sum(round_even(humidity * 100, 0)::HUGEINT))::DOUBLE / (count(humidity)::HUGEINT * (count(humidity) - 1) * 100)::DOUBLE))::HUGEINT * floor(sqrt((count(humidity)::HUGEINT * sum(round_even(humidity * 100, 0)::HUGEINT * round_even(humidity * 100, 0)::HUGEINT) - sum(round_even(humidity * 100, 0)::HUGEINT) * sum(round_even(humidity * 100, 0)::HUGEINT))::DOUBLE / (count(humidity)::HUGEINT * (count(humidity) - 1) * 100)::DOUBLE))::HUGEINT * (count(humidity)::HUGEINT * (count(humidity) - 1) * 100) > (count(humidity)::HUGEINT * sum(round_even(humidity * 100, 0)::HUGEINT * round_even(humidity * 100, 0)::HUGEINT) - sum(round_even(humidity * 100, 0)::HUGEINT) * sum(round_even(humidity * 100, 0)::HUGEINT)) THEN floor(sqrt((count(humidity)::HUGEINT * sum(round_even(humidity * 100, 0)::HUGEINT * round_even(humidity * 100, 0)::HUGEINT) - sum(round_even(humidity * 100, 0)::HUGEINT) * sum(round_even(humidity * 100, 0)::HUGEINT))::DOUBLE / (count(humidity)::HUGEINT * (count(humidity) - 1) * 100)::DOUBLE))::HUGEINT - 1 ELSE floor(sqrt((count(humidity)::HUGEINT * sum(round_even(humidity * 100, 0)::HUGEINT * round_even(humidity * 100, 0)::HUGEINT) - sum(round_even(humidity * 100, 0)::HUGEINT) * sum(round_even(humidity * 100, 0)::HUGEINT))::DOUBLE / (count(humidity)::HUGEINT * (count(humidity) - 1) * 100)::DOUBLE))::HUGEINT END) + 1) * (2 * (CASE WHEN (floor(sqrt((count(humidity)::HUGEINT * sum(round_even(humidity * 100, 0)::HUGEINT * round_even(humidity * 100, 0)::HUGEINT) - sum(round_even(humidity * 100, 0)::HUGEINT) * sum(round_even(humidity * 100, 0)::HUGEINT))::DOUBLE / (count(humidity)::HUGEINT * (count(humidity) - 1) * 100)::DOUBLE))::HUGEINT + 1) * (floor(sqrt((count(humidity)::HUGEINT * sum(round_even(humidity * 100, 0)::HUGEINT * round_even(humidity * 100, 0)::HUGEINT) - sum(round_even(humidity * 100, 0)::HUGEINT) * sum(round_even(humidity * 100, 0)::HUGEINT))::DOUBLE / (count(humidity)::HUGEINT * (count(humidity) - 1) * 100)::DOUBLE))::HUGEINT + 1) * (count(humidity)::HUGEINT * (count(humidity) - 1) * 100) <= (count(humidity)::HUGEINT * sum(round_even(humidity * 100, 0)::HUGEINT * round_even(humidity * 100, 0)::HUGEINT) - sum(round_even(humidity * 100, 0)::HUGEINT) * sum(round_even(humidity * 100, 0)::HUGEINT)) THEN floor(sqrt((count(humidity)::HUGEINT * sum(round_even(humidity * 100, 0)::HUGEINT * round_even(humidity * 100, 0)::HUGEINT) - sum(round_even(humidity * 100, 0)::HUGEINT) * sum(round_even(humidity * 100, 0)::HUGEINT))::DOUBLE / (count(humidity)::HUGEINT * (count(humidity) - 1) * 100)::DOUBLE))::HUGEINT + 1 WHEN floor(sqrt((count(humidity)::HUGEINT * sum(round_even(humidity * 100, 0)::HUGEINT * round_even(humidity * 100, 0)::HUGEINT) - sum(round_even(humidity * 100, 0)::HUGEINT) * sum(round_even(humidity * 100, 0)::HUGEINT))::DOUBLE / (count(humidity)::HUGEINT * (count(humidity) - 1) * 100)::DOUBLE))::HUGEINT * floor(sqrt((count(humidity)::HUGEINT * sum(round_even(humidity * 100, 0)::HUGEINT * round_even(humidity * 100, 0)::HUGEINT) - sum(round_even(humidity * 100, 0)::HUGEINT) * sum(round_even(humidity * 100, 0)::HUGEINT))::DOUBLE / (count(humidity)::HUGEINT * (count(humidity) - 1) * 100)::DOUBLE))::HUGEINT * (count(humidity)::HUGEINT * (count(humidity) - 1) * 100) > (count(humidity)::HUGEINT * sum(round_even(humidity * 100, 0)::HUGEINT * round_even(humidity * 100, 0)::HUGEINT) - sum(round_even(humidity * 100, 0)::HUGEINT) * sum(round_even(humidity * 100, 0)::HUGEINT)) THEN floor(sqrt((count(humidity)::HUGEINT * sum(round_even(humidity * 100, 0)::HUGEINT * round_even(humidity * 100, 0)::HUGEINT) - sum(round_even(humidity * 100, 0)::HUGEINT) * sum(round_even(humidity * 100, 0)::HUGEINT))::DOUBLE / (count(humidity)::HUGEINT * (count(humidity) - 1) * 100)::DOUBLE))::HUGEINT - 1 ELSE floor(sqrt((count(humidity)::HUGEINT * sum(round_even(humidity * 100, 0)::HUGEINT * round_even(humidity * 100, 0)::HUGEINT) - sum(round_even(humidity * 100, 0)::HUGEINT) * sum(round_even(humidity * 100, 0)::HUGEINT))::DOUBLE / (count(humidity)::HUGEINT * (count(humidity) - 1) * 100)::DOUBLE))::HUGEINT END) + 1) * (count(humidity)::HUGEINT * (count(humidity) - 1) * 100) THEN (CASE WHEN (floor(sqrt((count(humidity)::HUGEINT * sum(round_even(humidity * 100, 0)::HUGEINT * round_even(humidity * 100, 0)::HUGEINT) - sum(round_even(humidity * 100, 0)::HUGEINT) * sum(round_even(humidity * 100, 0)::HUGEINT))::DOUBLE / (count(humidity)::HUGEINT * (count(humidity) - 1) * 100)::DOUBLE))::HUGEINT + 1) * (floor(sqrt((count(humidity)::HUGEINT * sum(round_even(humidity * 100, 0)::HUGEINT * round_even(humidity * 100, 0)::HUGEINT) - sum(round_even(humidity * 100, 0)::HUGEINT) * sum(round_even(humidity * 100, 0)::HUGEINT))::DOUBLE / (count(humidity)::HUGEINT * (count(humidity) - 1) * 100)::DOUBLE))::HUGEINT + 1) * (count(humidity)::HUGEINT * (count(humidity) - 1) * 100) <= (count(humidity)::HUGEINT * sum(round_even(humidity * 100, 0)::HUGEINT * round_even(humidity * 100, 0)::HUGEINT) - sum(round_even(humidity * 100, 0)::HUGEINT) * sum(round_even(humidity * 100, 0)::HUGEINT)) THEN floor(sqrt((count(humidity)::HUGEINT * sum(round_even(humidity * 100, 0)::HUGEINT * round_even(humidity * 100, 0)::HUGEINT) - sum(round_even(humidity * 100, 0)::HUGEINT) * sum(round_even(humidity * 100, 0)::HUGEINT))::DOUBLE / (count(humidity)::HUGEINT * (count(humidity) - 1) * 100)::DOUBLE))::HUGEINT + 1 WHEN floor(sqrt((count(humidity)::HUGEINT * sum(round_even(humidity * 100, 0)::HUGEINT * round_even(humidity * 100, 0)::HUGEINT) - sum(round_even(humidity * 100, 0)::HUGEINT) * sum(round_even(humidity * 100, 0)::HUGEINT))::DOUBLE / (count(humidity)::HUGEINT * (count(humidity) - 1) * 100)::DOUBLE))::HUGEINT * floor(sqrt((count(humidity)::HUGEINT * sum(round_even(humidity * 100, 0)::HUGEINT * round_even(humidity * 100, 0)::HUGEINT) - sum(round_even(humidity * 100, 0)::HUGEINT) * sum(round_even(humidity * 100, 0)::HUGEINT))::DOUBLE / (count(humidity)::HUGEINT * (count(humidity) - 1) * 100)::DOUBLE))::HUGEINT * (count(humidity)::HUGEINT * (count(humidity) - 1) * 100) > (count(humidity)::HUGEINT * sum(round_even(humidity * 100, 0)::HUGEINT * round_even(humidity * 100, 0)::HUGEINT) - sum(round_even(humidity * 100, 0)::HUGEINT) * sum(round_even(humidity * 100, 0)::HUGEINT)) THEN floor(sqrt((count(humidity)::HUGEINT * sum(round_even(humidity * 100, 0)::HUGEINT * round_even(humidity * 100, 0)::HUGEINT) - sum(round_even(humidity * 100, 0)::HUGEINT) * sum(round_even(humidity * 100, 0)::HUGEINT))::DOUBLE / (count(humidity)::HUGEINT * (count(humidity) - 1) * 100)::DOUBLE))::HUGEINT - 1 ELSE floor(sqrt((count(humidity)::HUGEINT * sum(round_even(humidity * 100, 0)::HUGEINT * round_even(humidity * 100, 0)::HUGEINT) - sum(round_even(humidity * 100, 0)::HUGEINT) * sum(round_even(humidity * 100, 0)::HUGEINT))::DOUBLE / (count(humidity)::HUGEINT * (count(humidity) - 1) * 100)::DOUBLE))::HUGEINT END) + 1 WHEN 4 * (count(humidity)::HUGEINT * sum(round_even(humidity * 100, 0)::HUGEINT * round_even(humidity * 100, 0)::HUGEINT) - sum(round_even(humidity * 100, 0)::HUGEINT) * sum(round_even(humidity * 100, 0)::HUGEINT)) = (2 * (CASE WHEN (floor(sqrt((count(humidity)::HUGEINT * sum(round_even(humidity * 100, 0)::HUGEINT * round_even(humidity * 100, 0)::HUGEINT) - sum(round_even(humidity * 100, 0)::HUGEINT) * sum(round_even(humidity * 100, 0)::HUGEINT))::DOUBLE / (count(humidity)::HUGEINT * (count(humidity) - 1) * 100)::DOUBLE))::HUGEINT + 1) * (floor(sqrt((count(humidity)::HUGEINT * sum(round_even(humidity * 100, 0)::HUGEINT * round_even(humidity * 100, 0)::HUGEINT) - sum(round_even(humidity * 100, 0)::HUGEINT) * sum(round_even(humidity * 100, 0)::HUGEINT))::DOUBLE / (count(humidity)::HUGEINT * (count(humidity) - 1) * 100)::DOUBLE))::HUGEINT + 1) * (count(humidity)::HUGEINT * (count(humidity) - 1) * 100) <= (count(humidity)::HUGEINT * sum(round_even(humidity * 100, 0)::HUGEINT * round_even(humidity * 100, 0)::HUGEINT) - sum(round_even(humidity * 100, 0)::HUGEINT) * sum(round_even(humidity * 100, 0)::HUGEINT)) THEN floor(sqrt((count(humidity)::HUGEINT * sum(round_even(humidity * 100, 0)::HUGEINT * round_even(humidity * 100, 0)::HUGEINT) - sum(round_even(humidity * 100, 0)::HUGEINT) * sum(round_even(humidity * 100, 0)::HUGEINT))::DOUBLE / (count(humidity)::HUGEINT * (count(humidity) - 1) * 100)::DOUBLE))::HUGEINT + 1 WHEN floor(sqrt((count(humidity)::HUGEINT * sum(round_even(humidity * 100, 0)::HUGEINT * round_even(humidity * 100, 0)::HUGEINT) - sum(round_even(humidity * 100, 0)::HUGEINT) * sum(round_even(humidity * 100, 0)::HUGEINT))::DOUBLE / (count(humidity)::HUGEINT * (count(humidity) - 1) * 100)::DOUBLE))::HUGEINT * floor(sqrt((count(humidity)::HUGEINT * sum(round_even(humidity * 100, 0)::HUGEINT * round_even(humidity * 100, 0)::HUGEINT) - sum(round_even(humidity * 100, 0)::HUGEINT) * sum(round_even(humidity * 100, 0)::HUGEINT))::DOUBLE / (count(humidity)::HUGEINT * (count(humidity) - 1) * 100)::DOUBLE))::HUGEINT * (count(humidity)::HUGEINT * (count(humidity) - 1) * 100) > (count(humidity)::HUGEINT * sum(round_even(humidity * 100, 0)::HUGEINT * round_even(humidity * 100, 0)::HUGEINT) - sum(round_even(humidity * 100, 0)::HUGEINT) * sum(round_even(humidity * 100, 0)::HUGEINT)) THEN floor(sqrt((count(humidity)::HUGEINT * sum(round_even(humidity * 100, 0)::HUGEINT * round_even(humidity * 100, 0)::HUGEINT) - sum(round_even(humidity * 100, 0)::HUGEINT) * sum(round_even(humidity * 100, 0)::HUGEINT))::DOUBLE / (count(humidity)::HUGEINT * (count(humidity) - 1) * 100)::DOUBLE))::HUGEINT - 1 ELSE floor(sqrt((count(humidity)::HUGEINT * sum(round_even(humidity * 100, 0)::HUGEINT * round_even(humidity * 100, 0)::HUGEINT) - sum(round_even(humidity * 100, 0)::HUGEINT) * sum(round_even(humidity * 100, 0)::HUGEINT))::DOUBLE / (count(humidity)::HUGEINT * (count(humidity) - 1) * 100)::DOUBLE))::HUGEINT END) + 1) * (2 * (CASE WHEN (floor(sqrt((count(humidity)::HUGEINT * sum(round_even(humidity * 100, 0)::HUGEINT * round_even(humidity * 100, 0)::HUGEINT) - sum(round_even(humidity * 100, 0)::HUGEINT) * sum(round_even(humidity * 100, 0)::HUGEINT))::DOUBLE / (count(humidity)::HUGEINT * (count(humidity) - 1) * 100)::DOUBLE))::HUGEINT + 1) * (floor(sqrt((count(humidity)::HUGEINT * sum(round_even(humidity * 100, 0)::HUGEINT * round_even(humidity * 100, 0)::HUGEINT) - sum(round_even(humidity * 100, 0)::HUGEINT) * sum(round_even(humidity * 100, 0)::HUGEINT))::DOUBLE / (count(humidity)::HUGEINT * (count(humidity) - 1) * 100)::DOUBLE))::HUGEINT + 1) * (count(humidity)::HUGEINT * (count(humidity) - 1) * 100) <= (count(humidity)::HUGEINT * sum(round_even(humidity * 100, 0)::HUGEINT * round_even(humidity * 100, 0)::HUGEINT) - sum(round_even(humidity * 100, 0)::HUGEINT) * sum(round_even(humidity * 100, 0)::HUGEINT)) THEN floor(sqrt((count(humidity)::HUGEINT * sum(round_even(humidity * 100, 0)::HUGEINT * round_even(humidity * 100, 0)::HUGEINT) - sum(round_even(humidity * 100, 0)::HUGEINT) * sum(round_even(humidity * 100, 0)::HUGEINT))::DOUBLE / (count(humidity)::HUGEINT * (count(humidity) - 1) * 100)::DOUBLE))::HUGEINT + 1 WHEN floor(sqrt((count(humidity)::HUGEINT * sum(round_even(humidity * 100, 0)::HUGEINT * round_even(humidity * 100, 0)::HUGEINT) - sum(round_even(humidity * 100, 0)::HUGEINT) * sum(round_even(humidity * 100, 0)::HUGEINT))::DOUBLE / (count(humidity)::HUGEINT * (count(humidity) - 1) * 100)::DOUBLE))::HUGEINT * floor(sqrt((count(humidity)::HUGEINT * sum(round_even(humidity * 100, 0)::HUGEINT * round_even(humidity * 100, 0)::HUGEINT) - sum(round_even(humidity * 100, 0)::HUGEINT) * sum(round_even(humidity * 100, 0)::HUGEINT))::DOUBLE / (count(humidity)::HUGEINT * (count(humidity) - 1) * 100)::DOUBLE))::HUGEINT * (count(humidity)::HUGEINT * (count(humidity) - 1) * 100) > (count(humidity)::HUGEINT * sum(round_even(humidity * 100, 0)::HUGEINT * round_even(humidity * 100, 0)::HUGEINT) - sum(round_even(humidity * 100, 0)::HUGEINT) * sum(round_even(humidity * 100, 0)::HUGEINT)) THEN floor(sqrt((count(humidity)::HUGEINT * sum(round_even(humidity * 100, 0)::HUGEINT * round_even(humidity * 100, 0)::HUGEINT) - sum(round_even(humidity * 100, 0)::HUGEINT) * sum(round_even(humidity * 100, 0)::HUGEINT))::DOUBLE / (count(humidity)::HUGEINT * (count(humidity) - 1) * 100)::DOUBLE))::HUGEINT - 1 ELSE floor(sqrt((count(humidity)::HUGEINT * sum(round_even(humidity * 100, 0)::HUGEINT * round_even(humidity * 100, 0)::HUGEINT) - sum(round_even(humidity * 100, 0)::HUGEINT) * sum(round_even(humidity * 100, 0)::HUGEINT))::DOUBLE / (count(humidity)::HUGEINT * (count(humidity) - 1) * 100)::DOUBLE))::HUGEINT END) + 1) * (count(humidity)::HUGEINT * (count(humidity) - 1) * 100) AND (CASE WHEN (floor(sqrt((count(humidity)::HUGEINT * sum(round_even(humidity * 100, 0)::HUGEINT * round_even(humidity * 100, 0)::HUGEINT) - sum(round_even(humidity * 100, 0)::HUGEINT) * sum(round_even(humidity * 100, 0)::HUGEINT))::DOUBLE / (count(humidity)::HUGEINT * (count(humidity) - 1) * 100)::DOUBLE))::HUGEINT + 1) * (floor(sqrt((count(humidity)::HUGEINT * sum(round_even(humidity * 100, 0)::HUGEINT * round_even(humidity * 100, 0)::HUGEINT) - sum(round_even(humidity * 100, 0)::HUGEINT) * sum(round_even(humidity * 100, 0)::HUGEINT))::DOUBLE / (count(humidity)::HUGEINT * (count(humidity) - 1) * 100)::DOUBLE))::HUGEINT + 1) * (count(humidity)::HUGEINT * (count(humidity) - 1) * 100) <= (count(humidity)::HUGEINT * sum(round_even(humidity * 100, 0)::HUGEINT * round_even(humidity * 100, 0)::HUGEINT) - sum(round_even(humidity * 100, 0)::HUGEINT) * sum(round_even(humidity * 100, 0)::HUGEINT)) THEN floor(sqrt((count(humidity)::HUGEINT * sum(round_even(humidity * 100, 0)::HUGEINT * round_even(humidity * 100, 0)::HUGEINT) - sum(round_even(humidity * 100, 0)::HUGEINT) * sum(round_even(humidity * 100, 0)::HUGEINT))::DOUBLE / (count(humidity)::HUGEINT * (count(humidity) - 1) * 100)::DOUBLE))::HUGEINT + 1 WHEN floor(sqrt((count(humidity)::HUGEINT * sum(round_even(humidity * 100, 0)::HUGEINT * round_even(humidity * 100, 0)::HUGEINT) - sum(round_even(humidity * 100, 0)::HUGEINT) * sum(round_even(humidity * 100, 0)::HUGEINT))::DOUBLE / (count(humidity)::HUGEINT * (count(humidity) - 1) * 100)::DOUBLE))::HUGEINT * floor(sqrt((count(humidity)::HUGEINT * sum(round_even(humidity * 100, 0)::HUGEINT * round_even(humidity * 100, 0)::HUGEINT) - sum(round_even(humidity * 100, 0)::HUGEINT) * sum(round_even(humidity * 100, 0)::HUGEINT))::DOUBLE / (count(humidity)::HUGEINT * (count(humidity) - 1) * 100)::DOUBLE))::HUGEINT * (count(humidity)::HUGEINT * (count(humidity) - 1) * 100) > (count(humidity)::HUGEINT * sum(round_even(humidity * 100, 0)::HUGEINT * round_even(humidity * 100, 0)::HUGEINT) - sum(round_even(humidity * 100, 0)::HUGEINT) * sum(round_even(humidity * 100, 0)::HUGEINT)) THEN floor(sqrt((count(humidity)::HUGEINT * sum(round_even(humidity * 100, 0)::HUGEINT * round_even(humidity * 100, 0)::HUGEINT) - sum(round_even(humidity * 100, 0)::HUGEINT) * sum(round_even(humidity * 100, 0)::HUGEINT))::DOUBLE / (count(humidity)::HUGEINT * (count(humidity) - 1) * 100)::DOUBLE))::HUGEINT - 1 ELSE floor(sqrt((count(humidity)::HUGEINT * sum(round_even(humidity * 100, 0)::HUGEINT * round_even(humidity * 100, 0)::HUGEINT) - sum(round_even(humidity * 100, 0)::HUGEINT) * sum(round_even(humidity * 100, 0)::HUGEINT))::DOUBLE / (count(humidity)::HUGEINT * (count(humidity) - 1) * 100)::DOUBLE))::HUGEINT END) % 2 = 1 THEN (CASE WHEN (floor(sqrt((count(humidity)::HUGEINT * sum(round_even(humidity * 100, 0)::HUGEINT * round_even(humidity * 100, 0)::HUGEINT) - sum(round_even(humidity * 100, 0)::HUGEINT) * sum(round_even(humidity * 100, 0)::HUGEINT))::DOUBLE / (count(humidity)::HUGEINT * (count(humidity) - 1) * 100)::DOUBLE))::HUGEINT + 1) * (floor(sqrt((count(humidity)::HUGEINT * sum(round_even(humidity * 100, 0)::HUGEINT * round_even(humidity * 100, 0)::HUGEINT) - sum(round_even(humidity * 100, 0)::HUGEINT) * sum(round_even(humidity * 100, 0)::HUGEINT))::DOUBLE / (count(humidity)::HUGEINT * (count(humidity) - 1) * 100)::DOUBLE))::HUGEINT + 1) * (count(humidity)::HUGEINT * (count(humidity) - 1) * 100) <= (count(humidity)::HUGEINT * sum(round_even(humidity * 100, 0)::HUGEINT * round_even(humidity * 100, 0)::HUGEINT) - sum(round_even(humidity * 100, 0)::HUGEINT) * sum(round_even(humidity * 100, 0)::HUGEINT)) THEN floor(sqrt((count(humidity)::HUGEINT * sum(round_even(humidity * 100, 0)::HUGEINT * round_even(humidity * 100, 0)::HUGEINT) - sum(round_even(humidity * 100, 0)::HUGEINT) * sum(round_even(humidity * 100, 0)::HUGEINT))::DOUBLE / (count(humidity)::HUGEINT * (count(humidity) - 1) * 100)::DOUBLE))::HUGEINT + 1 WHEN floor(sqrt((count(humidity)::HUGEINT * sum(round_even(humidity * 100, 0)::HUGEINT * round_even(humidity * 100, 0)::HUGEINT) - sum(round_even(humidity * 100, 0)::HUGEINT) * sum(round_even(humidity * 100, 0)::HUGEINT))::DOUBLE / (count(humidity)::HUGEINT * (count(humidity) - 1) * 100)::DOUBLE))::HUGEINT * floor(sqrt((count(humidity)::HUGEINT * sum(round_even(humidity * 100, 0)::HUGEINT * round_even(humidity * 100, 0)::HUGEINT) - sum(round_even(humidity * 100, 0)::HUGEINT) * sum(round_even(humidity * 100, 0)::HUGEINT))::DOUBLE / (count(humidity)::HUGEINT * (count(humidity) - 1) * 100)::DOUBLE))::HUGEINT * (count(humidity)::HUGEINT * (count(humidity) - 1) * 100) > (count(humidity)::HUGEINT * sum(round_even(humidity * 100, 0)::HUGEINT * round_even(humidity * 100, 0)::HUGEINT) - sum(round_even(humidity * 100, 0)::HUGEINT) * sum(round_even(humidity * 100, 0)::HUGEINT)) THEN floor(sqrt((count(humidity)::HUGEINT * sum(round_even(humidity * 100, 0)::HUGEINT * round_even(humidity * 100, 0)::HUGEINT) - sum(round_even(humidity * 100, 0)::HUGEINT) * sum(round_even(humidity * 100, 0)::HUGEINT))::DOUBLE / (count(humidity)::HUGEINT * (count(humidity) - 1) * 100)::DOUBLE))::HUGEINT - 1 ELSE floor(sqrt((count(humidity)::HUGEINT * sum(round_even(humidity * 100, 0)::HUGEINT * round_even(humidity * 100, 0)::HUGEINT) - sum(round_even(humidity * 100, 0)::HUGEINT) * sum(round_even(humidity * 100, 0)::HUGEINT))::DOUBLE / (count(humidity)::HUGEINT * (count(humidity) - 1) * 100)::DOUBLE))::HUGEINT END) + 1 ELSE (CASE WHEN (floor(sqrt((count(humidity)::HUGEINT * sum(round_even(humidity * 100, 0)::HUGEINT * round_even(humidity * 100, 0)::HUGEINT) - sum(round_even(humidity * 100, 0)::HUGEINT) * sum(round_even(humidity * 100, 0)::HUGEINT))::DOUBLE / (count(humidity)::HUGEINT * (count(humidity) - 1) * 100)::DOUBLE))::HUGEINT + 1) * (floor(sqrt((count(humidity)::HUGEINT * sum(round_even(humidity * 100, 0)::HUGEINT * round_even(humidity * 100, 0)::HUGEINT) - sum(round_even(humidity * 100, 0)::HUGEINT) * sum(round_even(humidity * 100, 0)::HUGEINT))::DOUBLE / (count(humidity)::HUGEINT * (count(humidity) - 1) * 100)::DOUBLE))::HUGEINT + 1) * (count(humidity)::HUGEINT * (count(humidity) - 1) * 100) <= (count(humidity)::HUGEINT * sum(round_even(humidity * 100, 0)::HUGEINT * round_even(humidity * 100, 0)::HUGEINT) - sum(round_even(humidity * 100, 0)::HUGEINT) * sum(round_even(humidity * 100, 0)::HUGEINT)) THEN floor(sqrt((count(humidity)::HUGEINT * sum(round_even(humidity * 100, 0)::HUGEINT * round_even(humidity * 100, 0)::HUGEINT) - sum(round_even(humidity * 100, 0)::HUGEINT) * sum(round_even(humidity * 100, 0)::HUGEINT))::DOUBLE / (count(humidity)::HUGEINT * (count(humidity) - 1) * 100)::DOUBLE))::HUGEINT + 1 WHEN floor(sqrt((count(humidity)::HUGEINT * sum(round_even(humidity * 100, 0)::HUGEINT * round_even(humidity * 100, 0)::HUGEINT) - sum(round_even(humidity * 100, 0)::HUGEINT) * sum(round_even(humidity * 100, 0)::HUGEINT))::DOUBLE / (count(humidity)::HUGEINT * (count(humidity) - 1) * 100)::DOUBLE))::HUGEINT * floor(sqrt((count(humidity)::HUGEINT * sum(round_even(humidity * 100, 0)::HUGEINT * round_even(humidity * 100, 0)::HUGEINT) - sum(round_even(humidity * 100, 0)::HUGEINT) * sum(round_even(humidity * 100, 0)::HUGEINT))::DOUBLE / (count(humidity)::HUGEINT * (count(humidity) - 1) * 100)::DOUBLE))::HUGEINT * (count(humidity)::HUGEINT * (count(humidity) - 1) * 100) > (count(humidity)::HUGEINT * sum(round_even(humidity * 100, 0)::HUGEINT * round_even(humidity * 100, 0)::HUGEINT) - sum(round_even(humidity * 100, 0)::HUGEINT) * sum(round_even(humidity * 100, 0)::HUGEINT)) THEN floor(sqrt((count(humidity)::HUGEINT * sum(round_even(humidity * 100, 0)::HUGEINT * round_even(humidity * 100, 0)::HUGEINT) - sum(round_even(humidity * 100, 0)::HUGEINT) * sum(round_even(humidity * 100, 0)::HUGEINT))::DOUBLE / (count(humidity)::HUGEINT * (count(humidity) - 1) * 100)::DOUBLE))::HUGEINT - 1 ELSE floor(sqrt((count(humidity)::HUGEINT * sum(round_even(humidity * 100, 0)::HUGEINT * round_even(humidity * 100, 0)::HUGEINT) - sum(round_even(humidity * 100, 0)::HUGEINT) * sum(round_even(humidity * 100, 0)::HUGEINT))::DOUBLE / (count(humidity)::HUGEINT * (count(humidity) - 1) * 100)::DOUBLE))::HUGEINT END) END)::DOUBLE / 10 END AS std_humidity,
       round_even(sum(co2_ppm) / count(co2_ppm), 0)::DOUBLE AS avg_co2,
       CASE WHEN avg(co2_ppm) < 1000 THEN 'Good' ELSE 'High' END AS co2_label,
       count(*) FILTER (WHERE alert_status = 'WARNING') AS warning_count
FROM bronze
