WITH activity AS (
    SELECT cliente_id, count(*) AS n, max(data_operazione) AS latest
    FROM movimenti JOIN conti USING (conto_id)
    WHERE data_operazione >= DATE '2023-08-30'
    GROUP BY cliente_id
), filed AS (
    SELECT cliente_id, count(*) AS complaints,
           count(*) FILTER (priorita IN ('ALTA', 'URGENTE')) AS grave
    FROM reclami
    GROUP BY cliente_id
), labelled AS (
    SELECT segmento, stato, aum,
           CASE WHEN aum >= 500000 THEN 'HIGH_VALUE' WHEN aum >= 100000 THEN 'MID_VALUE'
                WHEN aum >= 10000 THEN 'MASS_AFFLUENT' ELSE 'MASS' END AS value_tier,
           CASE WHEN grave >= 2 THEN 'HIGH' WHEN complaints >= 3 THEN 'MEDIUM'
                WHEN complaints >= 1 THEN 'LOW' ELSE 'NONE' END AS churn_risk_reclami,
           CASE WHEN latest IS NULL THEN 'DORMANT'
                WHEN latest < DATE '2024-02-29' THEN 'INATTIVO'
                WHEN n >= 50 THEN 'MOLTO_ATTIVO' WHEN n >= 10 THEN 'ATTIVO'
                ELSE 'POCO_ATTIVO' END AS engagement_status
    FROM clienti LEFT JOIN activity USING (cliente_id) LEFT JOIN filed USING (cliente_id)
)
SELECT grouping(segmento, value_tier, churn_risk_reclami, engagement_status) AS livello,
       segmento, value_tier, churn_risk_reclami, engagement_status, count(*) AS num_clienti,
       count(*) FILTER (stato = 'CHIUSO') AS num_churned, sum(aum) AS aum_totale
FROM labelled
GROUP BY CUBE (segmento, value_tier, churn_risk_reclami, engagement_status)
HAVING num_clienti > 0
