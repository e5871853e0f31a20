WITH taken AS (
    SELECT segmento, date_trunc('month', data_operazione)::DATE AS mese, cliente_id, importo
    FROM movimenti m JOIN conti USING (conto_id) JOIN clienti USING (cliente_id)
    WHERE m.stato = 'COMPLETATO' AND data_operazione IS NOT NULL
), calendar AS (
    SELECT segmento,
           unnest((SELECT generate_series(min(mese), max(mese), INTERVAL 1 MONTH) FROM taken))::DATE
               AS mese
    FROM (SELECT DISTINCT segmento FROM taken)
), series AS (
    SELECT c.segmento, c.mese, count(cliente_id) AS num_movimenti,
           count(DISTINCT cliente_id) AS num_clienti_attivi,
           sum(greatest(importo, 0)) AS tot_entrate, sum(least(importo, 0)) AS tot_uscite,
           coalesce(sum(importo), 0) AS flusso_netto
    FROM calendar c
    LEFT JOIN taken t ON t.mese = c.mese AND t.segmento IS NOT DISTINCT FROM c.segmento
    GROUP BY c.segmento, c.mese
)
SELECT *, sum(flusso_netto) OVER months AS flusso_cumulato,
       avg(flusso_netto) OVER (months ROWS 2 PRECEDING) AS flusso_medio_3m,
       num_movimenti / nullif(lag(num_movimenti, 12) OVER months, 0) AS rapporto_annuo
FROM series
WINDOW months AS (PARTITION BY segmento ORDER BY mese)
