WITH payments AS (
    SELECT *, registrato_il - lag(registrato_il) OVER (PARTITION BY conto_id ORDER BY registrato_il)
               AS pause
    FROM movimenti
    WHERE tipo_operazione = 'PAGAMENTO_CARTA' AND conto_id IS NOT NULL
), numbered AS (
    SELECT *, sum(coalesce(pause > INTERVAL 600 SECOND, true)::INTEGER) OVER (
        PARTITION BY conto_id ORDER BY registrato_il, pause DESC NULLS FIRST
        ROWS UNBOUNDED PRECEDING
    ) AS burst
    FROM payments
)
SELECT conto_id, min(registrato_il) AS inizio, max(registrato_il) AS fine,
       count(*) AS num_pagamenti, count(*) FILTER (stato = 'RIFIUTATO') AS num_rifiutati,
       coalesce(sum(importo), 0) AS tot_importo
FROM numbered
GROUP BY conto_id, burst
HAVING num_pagamenti >= 3
