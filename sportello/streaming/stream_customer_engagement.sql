WITH recent AS (
    SELECT cliente_id, m.*
    FROM movimenti m JOIN conti USING (conto_id)
    WHERE data_operazione >= DATE '2023-08-30' AND cliente_id IS NOT NULL
), favourite AS (
    SELECT DISTINCT ON (cliente_id) cliente_id, categoria AS categoria_spesa_top
    FROM recent
    WHERE stato = 'COMPLETATO' AND importo < 0
    GROUP BY cliente_id, categoria
    ORDER BY sum(importo), categoria NULLS LAST
)
SELECT cliente_id, count(*) AS num_movimenti_12m, sum(importo) AS saldo_netto_12m,
       max(data_operazione) AS data_ultimo_movimento, categoria_spesa_top,
       CASE WHEN data_ultimo_movimento < DATE '2024-02-29' THEN 'INATTIVO'
            WHEN count(*) >= 50 THEN 'MOLTO_ATTIVO' WHEN count(*) >= 10 THEN 'ATTIVO'
            ELSE 'POCO_ATTIVO' END AS engagement_status
FROM recent LEFT JOIN favourite USING (cliente_id)
GROUP BY cliente_id, categoria_spesa_top
