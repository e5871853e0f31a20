WITH activity AS (
    SELECT cliente_id, max(data_operazione) AS latest
    FROM movimenti JOIN conti USING (conto_id)
    GROUP BY cliente_id
), filed AS (
    SELECT cliente_id, count(*) AS complaints,
           count(*) FILTER (priorita IN ('ALTA', 'URGENTE')) AS grave
    FROM reclami
    GROUP BY cliente_id
), valuable AS (
    SELECT *, coalesce(complaints >= 3 OR grave >= 2, false) AS complains,
           coalesce(latest < DATE '2024-02-29', true) AS quiet
    FROM clienti LEFT JOIN activity USING (cliente_id) LEFT JOIN filed USING (cliente_id)
    WHERE aum >= 100000 AND stato <> 'CHIUSO'
)
SELECT regione, row_number() OVER (PARTITION BY regione ORDER BY aum DESC, cliente_id) AS posizione,
       cliente_id, aum,
       CASE WHEN NOT quiet THEN 'RECLAMI' WHEN complains THEN 'ENTRAMBI'
            ELSE 'INATTIVITA' END AS motivo,
       coalesce(complaints, 0) AS num_reclami_totali, latest AS data_ultimo_movimento
FROM valuable
WHERE complains OR quiet
QUALIFY posizione <= 20
