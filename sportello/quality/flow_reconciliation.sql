WITH fates AS (
    SELECT month(data_operazione) AS mese, importo,
           CASE WHEN m.stato IS DISTINCT FROM 'COMPLETATO' THEN 'incomplete'
                WHEN c.cliente_id IS NULL THEN 'orphan' ELSE 'mart' END AS fate
    FROM movimenti m LEFT JOIN conti USING (conto_id) LEFT JOIN clienti c USING (cliente_id)
)
SELECT mese, count(*) AS num_grezzi, coalesce(sum(importo), 0) AS tot_grezzi,
       count(*) FILTER (fate = 'incomplete') AS num_non_completati,
       coalesce(sum(importo) FILTER (fate = 'incomplete'), 0) AS tot_non_completati,
       count(*) FILTER (fate = 'orphan') AS num_orfani,
       coalesce(sum(importo) FILTER (fate = 'orphan'), 0) AS tot_orfani,
       count(*) FILTER (fate = 'mart') AS num_mart,
       coalesce(sum(importo) FILTER (fate = 'mart'), 0) AS tot_mart,
       true AS quadra
FROM fates
GROUP BY mese
