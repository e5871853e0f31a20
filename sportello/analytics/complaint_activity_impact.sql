WITH complaint_days AS (
    SELECT cliente_id, data_apertura AS data_reclamo, count(*) AS num_reclami,
           coalesce(bool_or(esito = 'ACCETTATO'), false) AS accolto
    FROM reclami
    WHERE cliente_id IS NOT NULL AND data_apertura IS NOT NULL
    GROUP BY ALL
), completed AS (
    SELECT cliente_id, data_operazione, importo
    FROM movimenti m JOIN conti USING (conto_id)
    WHERE m.stato = 'COMPLETATO'
), pairs AS (
    SELECT *, data_reclamo - data_operazione BETWEEN 1 AND 90 AS earlier,
           data_operazione - data_reclamo BETWEEN 1 AND 90 AS later
    FROM complaint_days LEFT JOIN completed USING (cliente_id)
)
SELECT cliente_id, data_reclamo, num_reclami, accolto,
       count(*) FILTER (earlier) AS num_prima, count(*) FILTER (later) AS num_dopo,
       coalesce(sum(importo) FILTER (earlier), 0) AS flusso_prima,
       coalesce(sum(importo) FILTER (later), 0) AS flusso_dopo,
       DATE '2024-08-30' - data_reclamo >= 90 AS periodo_completo
FROM pairs
GROUP BY cliente_id, data_reclamo, num_reclami, accolto
