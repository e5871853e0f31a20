-- Every column of the mart but its load time.
SELECT month(data_operazione) AS mese, segmento,
       count(*) AS num_movimenti,
       count(DISTINCT cliente_id) AS num_clienti_attivi,
       sum(greatest(importo, 0)) AS tot_entrate,
       sum(least(importo, 0)) AS tot_uscite,
       sum(importo) AS flusso_netto,
       avg(importo) AS importo_medio,
       avg(abs(importo)) AS valore_assoluto_medio,
       count(*) FILTER (tipo_operazione = 'ACCREDITO_STIPENDIO') AS num_stipendi,
       count(*) FILTER (tipo_operazione = 'PAGAMENTO_CARTA') AS num_pag_carta,
       count(*) FILTER (tipo_operazione = 'BONIFICO_IN') AS num_bonifici_in,
       count(*) FILTER (tipo_operazione = 'BONIFICO_OUT') AS num_bonifici_out,
       count(*) FILTER (tipo_operazione = 'PRELIEVO') AS num_prelievi,
       count(*) FILTER (canale = 'APP') AS num_ops_app,
       count(*) FILTER (canale = 'WEB') AS num_ops_web,
       count(*) FILTER (canale = 'POS') AS num_ops_pos,
       count(*) FILTER (canale = 'ATM') AS num_ops_atm,
       count(*) FILTER (canale = 'FILIALE') AS num_ops_filiale,
       (num_ops_app + num_ops_web) / num_movimenti AS pct_digitale
FROM movimenti m JOIN conti USING (conto_id) JOIN clienti USING (cliente_id)
WHERE m.stato = 'COMPLETATO'
GROUP BY mese, segmento
