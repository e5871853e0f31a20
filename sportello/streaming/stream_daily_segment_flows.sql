SELECT data_operazione AS giorno, segmento, count(*) AS num_movimenti,
       count(DISTINCT cliente_id) AS num_clienti_attivi,
       sum(greatest(importo, 0)) AS tot_entrate, sum(least(importo, 0)) AS tot_uscite,
       sum(importo) AS flusso_netto,
       count(*) FILTER (canale IN ('APP', 'WEB')) / count(*) AS pct_digitale
FROM movimenti m JOIN conti USING (conto_id) JOIN clienti USING (cliente_id)
WHERE m.stato = 'COMPLETATO' AND data_operazione IS NOT NULL
GROUP BY giorno, segmento
