WITH recent AS (
    SELECT cliente_id, tipo_operazione, categoria, importo
    FROM movimenti m JOIN conti USING (conto_id)
    WHERE m.stato = 'COMPLETATO' AND data_operazione >= DATE '2023-08-30'
), balances AS (
    SELECT cliente_id, sum(saldo) AS saldo_totale FROM conti GROUP BY cliente_id
)
SELECT cliente_id, segmento, saldo_totale, count(*) AS num_stipendi,
       coalesce(sum(importo), 0) AS tot_stipendi
FROM clienti
JOIN balances USING (cliente_id)
JOIN recent USING (cliente_id)
ANTI JOIN (FROM recent WHERE categoria = 'INVESTMENT') USING (cliente_id)
ANTI JOIN (FROM reclami WHERE stato IN ('APERTO', 'IN_LAVORAZIONE')) USING (cliente_id)
WHERE stato <> 'CHIUSO' AND saldo_totale >= 10000 AND tipo_operazione = 'ACCREDITO_STIPENDIO'
GROUP BY ALL
