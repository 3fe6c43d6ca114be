SELECT room_id, strftime(timestamp, '%Y%m%d%H')::BIGINT AS time_key,
       CASE WHEN count(temperature) > 0 THEN round_even(sum(round_even(temperature * 100, 0)) / count(temperature), 0) / 100 END AS temperature_mean, min(temperature) AS temperature_min,
       max(temperature) AS temperature_max,
       CASE WHEN count(temperature) >= 2 THEN (CASE WHEN 4 * (count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT)) > (2 * (CASE WHEN (floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 1)::DOUBLE))::HUGEINT + 1) * (floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 1)::DOUBLE))::HUGEINT + 1) * (count(temperature)::HUGEINT * (count(temperature) - 1) * 1) <= (count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT)) THEN floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 1)::DOUBLE))::HUGEINT + 1 WHEN floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 1)::DOUBLE))::HUGEINT * floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 1)::DOUBLE))::HUGEINT * (count(temperature)::HUGEINT * (count(temperature) - 1) * 1) > (count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT)) THEN floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 1)::DOUBLE))::HUGEINT - 1 ELSE floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 1)::DOUBLE))::HUGEINT END) + 1) * (2 * (CASE WHEN (floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 1)::DOUBLE))::HUGEINT + 1) * (floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 1)::DOUBLE))::HUGEINT + 1) * (count(temperature)::HUGEINT * (count(temperature) - 1) * 1) <= (count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT)) THEN floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 1)::DOUBLE))::HUGEINT + 1 WHEN floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 1)::DOUBLE))::HUGEINT * floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 1)::DOUBLE))::HUGEINT * (count(temperature)::HUGEINT * (count(temperature) - 1) * 1) > (count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT)) THEN floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 1)::DOUBLE))::HUGEINT - 1 ELSE floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 1)::DOUBLE))::HUGEINT END) + 1) * (count(temperature)::HUGEINT * (count(temperature) - 1) * 1) THEN (CASE WHEN (floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 1)::DOUBLE))::HUGEINT + 1) * (floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 1)::DOUBLE))::HUGEINT + 1) * (count(temperature)::HUGEINT * (count(temperature) - 1) * 1) <= (count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT)) THEN floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 1)::DOUBLE))::HUGEINT + 1 WHEN floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 1)::DOUBLE))::HUGEINT * floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 1)::DOUBLE))::HUGEINT * (count(temperature)::HUGEINT * (count(temperature) - 1) * 1) > (count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT)) THEN floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 1)::DOUBLE))::HUGEINT - 1 ELSE floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 1)::DOUBLE))::HUGEINT END) + 1 WHEN 4 * (count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT)) = (2 * (CASE WHEN (floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 1)::DOUBLE))::HUGEINT + 1) * (floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 1)::DOUBLE))::HUGEINT + 1) * (count(temperature)::HUGEINT * (count(temperature) - 1) * 1) <= (count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT)) THEN floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 1)::DOUBLE))::HUGEINT + 1 WHEN floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 1)::DOUBLE))::HUGEINT * floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 1)::DOUBLE))::HUGEINT * (count(temperature)::HUGEINT * (count(temperature) - 1) * 1) > (count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT)) THEN floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 1)::DOUBLE))::HUGEINT - 1 ELSE floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 1)::DOUBLE))::HUGEINT END) + 1) * (2 * (CASE WHEN (floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 1)::DOUBLE))::HUGEINT + 1) * (floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 1)::DOUBLE))::HUGEINT + 1) * (count(temperature)::HUGEINT * (count(temperature) - 1) * 1) <= (count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT)) THEN floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 1)::DOUBLE))::HUGEINT + 1 WHEN floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 1)::DOUBLE))::HUGEINT * floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 1)::DOUBLE))::HUGEINT * (count(temperature)::HUGEINT * (count(temperature) - 1) * 1) > (count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT)) THEN floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 1)::DOUBLE))::HUGEINT - 1 ELSE floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 1)::DOUBLE))::HUGEINT END) + 1) * (count(temperature)::HUGEINT * (count(temperature) - 1) * 1) AND (CASE WHEN (floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 1)::DOUBLE))::HUGEINT + 1) * (floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 1)::DOUBLE))::HUGEINT + 1) * (count(temperature)::HUGEINT * (count(temperature) - 1) * 1) <= (count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT)) THEN floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 1)::DOUBLE))::HUGEINT + 1 WHEN floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 1)::DOUBLE))::HUGEINT * floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 1)::DOUBLE))::HUGEINT * (count(temperature)::HUGEINT * (count(temperature) - 1) * 1) > (count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT)) THEN floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 1)::DOUBLE))::HUGEINT - 1 ELSE floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 1)::DOUBLE))::HUGEINT END) % 2 = 1 THEN (CASE WHEN (floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 1)::DOUBLE))::HUGEINT + 1) * (floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 1)::DOUBLE))::HUGEINT + 1) * (count(temperature)::HUGEINT * (count(temperature) - 1) * 1) <= (count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT)) THEN floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 1)::DOUBLE))::HUGEINT + 1 WHEN floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 1)::DOUBLE))::HUGEINT * floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 1)::DOUBLE))::HUGEINT * (count(temperature)::HUGEINT * (count(temperature) - 1) * 1) > (count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT)) THEN floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 1)::DOUBLE))::HUGEINT - 1 ELSE floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 1)::DOUBLE))::HUGEINT END) + 1 ELSE (CASE WHEN (floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 1)::DOUBLE))::HUGEINT + 1) * (floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 1)::DOUBLE))::HUGEINT + 1) * (count(temperature)::HUGEINT * (count(temperature) - 1) * 1) <= (count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT)) THEN floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 1)::DOUBLE))::HUGEINT + 1 WHEN floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 1)::DOUBLE))::HUGEINT * floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 1)::DOUBLE))::HUGEINT * (count(temperature)::HUGEINT * (count(temperature) - 1) * 1) > (count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT)) THEN floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 1)::DOUBLE))::HUGEINT - 1 ELSE floor(sqrt((count(temperature)::HUGEINT * sum(round_even(temperature * 100, 0)::HUGEINT * round_even(temperature * 100, 0)::HUGEINT) - sum(round_even(temperature * 100, 0)::HUGEINT) * sum(round_even(temperature * 100, 0)::HUGEINT))::DOUBLE / (count(temperature)::HUGEINT * (count(temperature) - 1) * 1)::DOUBLE))::HUGEINT END) END)::DOUBLE / 100 END AS temperature_std,
       CASE WHEN count(humidity) > 0 THEN round_even(sum(round_even(humidity * 100, 0)) / count(humidity), 0) / 100 END AS humidity_mean, min(humidity) AS humidity_min, max(humidity) AS humidity_max,
       CASE WHEN count(co2_ppm) > 0 THEN round_even(sum(round_even(co2_ppm * 100, 0)) / count(co2_ppm), 0) / 100 END AS co2_ppm_mean, max(co2_ppm) AS co2_ppm_max,
       CASE WHEN count(occupancy_count) > 0 THEN round_even(sum(round_even(occupancy_count * 100, 0)) / count(occupancy_count), 0) / 100 END AS occupancy_count_mean, max(occupancy_count) AS occupancy_count_max,
       CASE WHEN count(energy_efficiency) > 0 THEN round_even(sum(round_even(energy_efficiency * 100, 0)) / count(energy_efficiency), 0) / 100 END AS energy_efficiency_mean
FROM keyed WHERE room_id IS NOT NULL GROUP BY 1, 2
