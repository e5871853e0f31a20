WITH paid AS (
    SELECT cliente_id, date_trunc('month', data_operazione)::DATE AS mese, sum(importo) AS amount
    FROM movimenti m JOIN conti USING (conto_id)
    WHERE m.stato = 'COMPLETATO' AND tipo_operazione = 'ACCREDITO_STIPENDIO' AND importo > 0
      AND data_operazione <= DATE '2024-07-31' AND cliente_id IS NOT NULL
    GROUP BY cliente_id, mese
), steps AS (
    SELECT *, date_diff('month', lag(mese) OVER (PARTITION BY cliente_id ORDER BY mese), mese)
               AS step
    FROM paid
), numbered AS (
    SELECT *, count(*) FILTER (step > 1) OVER (PARTITION BY cliente_id ORDER BY mese) AS run
    FROM steps
)
SELECT cliente_id, min(mese) AS primo_mese, max(mese) AS ultimo_mese, count(*) AS num_mesi,
       sum(amount) AS tot_stipendi,
       lead(min(mese)) OVER (PARTITION BY cliente_id ORDER BY run) AS mese_ripresa
FROM numbered
GROUP BY cliente_id, run
QUALIFY num_mesi >= 3 AND ultimo_mese <= DATE '2024-05-01'
    AND coalesce(mese_ripresa >= ultimo_mese + INTERVAL 3 MONTH, true)
