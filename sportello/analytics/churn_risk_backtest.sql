WITH filed AS (
    SELECT cliente_id, count(*) AS complaints,
           count(*) FILTER (priorita IN ('ALTA', 'URGENTE')) AS grave
    FROM reclami
    GROUP BY cliente_id
), labelled AS (
    SELECT aum, stato = 'CHIUSO' AS churned,
           CASE WHEN aum >= 500000 THEN 'HIGH_VALUE' WHEN aum >= 100000 THEN 'MID_VALUE'
                WHEN aum >= 10000 THEN 'MASS_AFFLUENT' ELSE 'MASS' END AS value_tier,
           CASE WHEN grave >= 2 THEN 'HIGH' WHEN complaints >= 3 THEN 'MEDIUM'
                WHEN complaints >= 1 THEN 'LOW' ELSE 'NONE' END AS churn_risk_reclami,
           avg(churned::INTEGER) OVER (PARTITION BY value_tier) AS tier_rate
    FROM clienti LEFT JOIN filed USING (cliente_id)
    WHERE stato IS NOT NULL
)
SELECT value_tier, churn_risk_reclami, count(*) AS num_clienti,
       count(*) FILTER (churned) AS num_churned, num_churned / num_clienti AS churn_rate,
       churn_rate / nullif(tier_rate, 0) AS lift,
       coalesce(sum(aum) FILTER (churned), 0) AS aum_perso
FROM labelled
GROUP BY value_tier, churn_risk_reclami, tier_rate
