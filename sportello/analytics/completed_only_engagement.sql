WITH activity AS (
    SELECT cliente_id, count(*) AS n, sum(importo) AS net, max(data_operazione) AS latest,
           count(*) FILTER (m.stato = 'COMPLETATO') AS n_done,
           sum(importo) FILTER (m.stato = 'COMPLETATO') AS net_done,
           max(data_operazione) FILTER (m.stato = 'COMPLETATO') AS latest_done
    FROM movimenti m JOIN conti USING (conto_id)
    WHERE data_operazione >= DATE '2023-08-30'
    GROUP BY cliente_id
)
SELECT cliente_id, coalesce(n, 0) AS num_movimenti_12m, net AS saldo_netto_12m,
       CASE WHEN latest IS NULL THEN 'DORMANT'
            WHEN latest < DATE '2024-02-29' THEN 'INATTIVO'
            WHEN n >= 50 THEN 'MOLTO_ATTIVO' WHEN n >= 10 THEN 'ATTIVO'
            ELSE 'POCO_ATTIVO' END AS engagement_status,
       coalesce(n_done, 0) AS num_completati_12m, net_done AS saldo_completato_12m,
       CASE WHEN latest_done IS NULL THEN 'DORMANT'
            WHEN latest_done < DATE '2024-02-29' THEN 'INATTIVO'
            WHEN n_done >= 50 THEN 'MOLTO_ATTIVO' WHEN n_done >= 10 THEN 'ATTIVO'
            ELSE 'POCO_ATTIVO' END AS engagement_completato
FROM clienti LEFT JOIN activity USING (cliente_id)
