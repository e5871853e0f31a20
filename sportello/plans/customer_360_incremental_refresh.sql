WITH last_change AS (
    SELECT DISTINCT ON (cliente_id) *
    FROM clienti_variazioni
    WHERE variato_il >= TIMESTAMP '2024-08-31'
    ORDER BY variato_il DESC, variazione_id DESC
), register AS (
    SELECT * FROM clienti ANTI JOIN last_change USING (cliente_id)
    UNION ALL
    SELECT * EXCLUDE (variazione_id, variato_il, operazione)
    FROM last_change WHERE operazione <> 'D'
), activity AS (
    SELECT cliente_id, count(*) AS n, max(data_operazione) AS latest
    FROM movimenti JOIN conti USING (conto_id)
    WHERE data_operazione >= DATE '2023-08-30'
    GROUP BY cliente_id
)
SELECT cliente_id, c.segmento, aum, p.nome AS pacchetto_nome,
       CASE WHEN aum >= 500000 THEN 'HIGH_VALUE' WHEN aum >= 100000 THEN 'MID_VALUE'
            WHEN aum >= 10000 THEN 'MASS_AFFLUENT' ELSE 'MASS' END AS value_tier,
       n AS num_movimenti_12m,
       CASE WHEN latest IS NULL THEN 'DORMANT'
            WHEN latest < DATE '2024-02-29' THEN 'INATTIVO'
            WHEN n >= 50 THEN 'MOLTO_ATTIVO' WHEN n >= 10 THEN 'ATTIVO'
            ELSE 'POCO_ATTIVO' END AS engagement_status,
       (SELECT count(*) FROM reclami r WHERE r.cliente_id = c.cliente_id) AS num_reclami_totali
FROM register c LEFT JOIN pacchetti p USING (pacchetto_id) LEFT JOIN activity USING (cliente_id)
