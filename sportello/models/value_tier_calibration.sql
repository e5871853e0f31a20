WITH RECURSIVE holders AS (
    SELECT cliente_id, log10(aum::DOUBLE) AS x,
           CASE WHEN aum >= 500000 THEN 'HIGH_VALUE' WHEN aum >= 100000 THEN 'MID_VALUE'
                WHEN aum >= 10000 THEN 'MASS_AFFLUENT' ELSE 'MASS' END AS value_tier
    FROM clienti
    WHERE aum > 0
), members (iteration, cliente_id, x, tier) AS (
    SELECT 0, cliente_id, x, value_tier FROM holders
    UNION ALL
    SELECT iteration + 1, cliente_id, x, first(tier ORDER BY abs(x - centre), centre)
    FROM holders, (SELECT iteration, tier, avg(x) AS centre FROM members GROUP BY ALL)
    WHERE iteration < 10
    GROUP BY iteration, cliente_id, x
)
SELECT cliente_id, value_tier, tier AS tier_calibrato,
       pow(10, avg(x) OVER (PARTITION BY tier)) AS aum_tipico
FROM holders JOIN members USING (cliente_id, x)
WHERE iteration = 10
