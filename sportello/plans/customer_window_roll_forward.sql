WITH runs (run, first_day, recorded_before) AS (
    VALUES ('old', DATE '2023-07-30', TIMESTAMP '2024-07-31'),
           ('new', DATE '2023-08-30', TIMESTAMP 'infinity')
), measures AS (
    SELECT run, cliente_id, count(*) AS n, sum(greatest(importo, 0)) AS credits,
           sum(least(importo, 0)) AS debits, max(data_operazione) AS latest
    FROM movimenti JOIN conti USING (conto_id)
    JOIN runs ON data_operazione >= first_day AND registrato_il < recorded_before
    WHERE cliente_id IS NOT NULL
    GROUP BY run, cliente_id
)
SELECT cliente_id,
       CASE WHEN a.n IS NULL THEN 'INSERT' WHEN b.n IS NULL THEN 'DELETE'
            ELSE 'UPDATE' END AS azione,
       b.n AS num_movimenti_12m, b.credits AS tot_entrate_12m, b.debits AS tot_uscite_12m,
       b.latest AS data_ultimo_movimento
FROM (FROM measures WHERE run = 'old') a
FULL JOIN (FROM measures WHERE run = 'new') b USING (cliente_id)
WHERE (a.n, a.credits, a.debits, a.latest) IS DISTINCT FROM (b.n, b.credits, b.debits, b.latest)
