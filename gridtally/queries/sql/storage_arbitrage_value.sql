-- cash0 to cash4 are the best balances with that many units in store; null is out of reach.
WITH RECURSIVE schedule AS (
    SELECT location_name, market_date, list(price::DOUBLE ORDER BY window_start) AS ahead, count(*) AS priced_hours,
        0::DOUBLE AS cash0, NULL::DOUBLE AS cash1, NULL::DOUBLE AS cash2, NULL::DOUBLE AS cash3, NULL::DOUBLE AS cash4
    FROM hourly_prices
    GROUP BY location_name, market_date
    UNION ALL
    SELECT location_name, market_date, ahead[2:], priced_hours,
        greatest(cash0, cash1 + 0.85 * ahead[1]),
        greatest(cash1, cash2 + 0.85 * ahead[1], cash0 - ahead[1]),
        greatest(cash2, cash3 + 0.85 * ahead[1], cash1 - ahead[1]),
        greatest(cash3, cash4 + 0.85 * ahead[1], cash2 - ahead[1]),
        greatest(cash4, cash3 - ahead[1])
    FROM schedule
    WHERE len(ahead) > 0
)
SELECT location_name, market_date, priced_hours, cash0 AS best_profit FROM schedule WHERE len(ahead) = 0
