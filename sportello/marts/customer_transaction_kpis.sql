WITH recent AS (
    SELECT cliente_id, data_operazione, importo,
           tipo_operazione = 'ACCREDITO_STIPENDIO' AS salary,
           tipo_operazione = 'PAGAMENTO_CARTA' AS card,
           categoria = 'INVESTMENT' AS investment
    FROM movimenti JOIN conti USING (conto_id)
    WHERE data_operazione >= DATE '2023-08-30'
)
SELECT cliente_id,
       count(*) AS num_movimenti_12m,
       sum(greatest(importo, 0)) AS tot_entrate_12m,
       sum(least(importo, 0)) AS tot_uscite_12m,
       sum(importo) AS saldo_netto_12m,
       avg(importo) AS importo_medio,
       count(*) FILTER (salary) AS num_stipendi,
       sum(CASE WHEN salary THEN importo ELSE 0 END) AS tot_stipendi,
       count(*) FILTER (card) AS num_pag_carta,
       count(*) FILTER (investment) AS num_investimenti,
       -sum(CASE WHEN investment THEN importo ELSE 0 END) AS tot_investimenti,
       max(data_operazione) AS data_ultimo_movimento
FROM recent
GROUP BY cliente_id
