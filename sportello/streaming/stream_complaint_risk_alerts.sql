WITH filed AS (
    SELECT cliente_id, list(data_apertura ORDER BY data_apertura NULLS LAST) AS dates,
           coalesce(list(data_apertura ORDER BY data_apertura NULLS LAST)
               FILTER (priorita IN ('ALTA', 'URGENTE')), []) AS grave
    FROM reclami
    GROUP BY cliente_id
)
SELECT cliente_id, CASE WHEN len(grave) >= 2 THEN 'HIGH' ELSE 'MEDIUM' END AS churn_risk_reclami,
       len(dates) AS num_reclami_totali, len(grave) AS num_reclami_priorita_alta,
       CASE WHEN len(grave) >= 2 THEN grave[2] ELSE dates[3] END AS data_soglia, aum
FROM filed JOIN clienti USING (cliente_id)
WHERE len(grave) >= 2 OR len(dates) >= 3
