SELECT reclamo_id, cliente_id, data_reclamo, count(*) AS num_rifiutati,
       coalesce(sum(importo), 0) AS tot_rifiutato, max(data_operazione) AS data_ultimo_rifiuto
FROM (SELECT DISTINCT reclamo_id, cliente_id, data_apertura AS data_reclamo FROM reclami)
JOIN conti USING (cliente_id)
JOIN movimenti m USING (conto_id)
WHERE m.stato = 'RIFIUTATO' AND data_reclamo - data_operazione BETWEEN 0 AND 7
GROUP BY ALL
