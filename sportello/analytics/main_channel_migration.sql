WITH main AS (
    SELECT DISTINCT ON (cliente_id, recent)
           cliente_id, data_operazione >= DATE '2023-08-30' AS recent, canale
    FROM movimenti m JOIN conti USING (conto_id)
    WHERE m.stato = 'COMPLETATO' AND canale IN ('APP', 'WEB', 'POS', 'ATM', 'FILIALE')
      AND data_operazione BETWEEN DATE '2022-08-30' AND DATE '2024-08-30'
    GROUP BY cliente_id, recent, canale
    ORDER BY count(*) DESC, canale
)
SELECT segmento, a.canale AS canale_prima, b.canale AS canale_dopo, count(*) AS num_clienti,
       count(*) / sum(count(*)) OVER (PARTITION BY segmento, a.canale) AS quota
FROM clienti
LEFT JOIN (FROM main WHERE NOT recent) a USING (cliente_id)
LEFT JOIN (FROM main WHERE recent) b USING (cliente_id)
GROUP BY segmento, a.canale, b.canale
