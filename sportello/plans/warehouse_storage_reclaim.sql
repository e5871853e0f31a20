SELECT date_trunc('month', data_operazione)::DATE AS mese, count(*) AS num_movimenti,
       count(DISTINCT cliente_id) AS num_clienti_attivi, sum(importo) AS flusso_netto,
       count(*) AS num_righe_su_disco
FROM movimenti m JOIN conti USING (conto_id) JOIN clienti USING (cliente_id)
WHERE m.stato = 'COMPLETATO'
GROUP BY mese
