SELECT date_trunc('month', data_operazione)::DATE AS mese, segmento,
       count(*) AS num_movimenti,
       count(DISTINCT cliente_id) AS num_clienti_attivi,
       sum(greatest(importo, 0)) AS tot_entrate,
       sum(least(importo, 0)) AS tot_uscite,
       sum(importo) AS flusso_netto,
       count(*) FILTER (registrato_il >= TIMESTAMP '2024-07-15') AS num_nuovi
FROM movimenti m JOIN conti USING (conto_id) JOIN clienti USING (cliente_id)
WHERE m.stato = 'COMPLETATO'
GROUP BY mese, segmento
