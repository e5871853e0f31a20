-- An account's transfers out stay unpaired as far as they outnumber the other accounts' transfers
-- in; so do all transfers out as far as they outnumber all transfers in.
WITH taken AS (
    SELECT cliente_id, m.*
    FROM movimenti m JOIN conti USING (conto_id)
    WHERE m.stato = 'COMPLETATO' AND data_operazione >= DATE '2023-08-30' AND cliente_id IS NOT NULL
), legs AS (
    SELECT cliente_id, data_operazione, abs(importo) AS size,
           count(*) FILTER (tipo_operazione = 'BONIFICO_OUT' AND importo < 0) AS sent,
           count(*) FILTER (tipo_operazione = 'BONIFICO_IN' AND importo > 0) AS received,
           sum(received) OVER (PARTITION BY cliente_id, data_operazione, size) - received
               AS received_elsewhere
    FROM taken
    GROUP BY cliente_id, data_operazione, size, conto_id
), matched AS (
    SELECT cliente_id, size,
           (sum(sent) - greatest(0, sum(sent - received), max(sent - received_elsewhere)))::BIGINT
               AS pairs
    FROM legs
    GROUP BY cliente_id, data_operazione, size
), own AS (
    SELECT cliente_id, sum(pairs)::BIGINT AS num_giroconti, sum(pairs * size) AS tot_giroconti
    FROM matched
    WHERE pairs > 0
    GROUP BY cliente_id
)
SELECT cliente_id, num_giroconti, tot_giroconti,
       sum(greatest(importo, 0)) - tot_giroconti AS tot_entrate_nette,
       sum(least(importo, 0)) + tot_giroconti AS tot_uscite_nette
FROM own JOIN taken USING (cliente_id)
GROUP BY cliente_id, num_giroconti, tot_giroconti
