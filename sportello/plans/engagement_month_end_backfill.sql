WITH snapshots AS (
    SELECT last_day(range) AS data_snapshot
    FROM range(DATE '2023-08-01', DATE '2024-08-01', INTERVAL 1 MONTH)
), activity AS (
    SELECT data_snapshot, c.cliente_id, count(movimento_id) AS n, sum(importo) AS net,
           max(data_operazione) AS latest
    FROM clienti c
    JOIN snapshots ON coalesce(c.data_apertura <= data_snapshot, true)
    LEFT JOIN (movimenti JOIN conti a USING (conto_id))
           ON a.cliente_id = c.cliente_id
          AND data_operazione BETWEEN data_snapshot - INTERVAL 12 MONTH AND data_snapshot
    GROUP BY data_snapshot, c.cliente_id
)
SELECT data_snapshot, cliente_id, n AS num_movimenti_12m, net AS saldo_netto_12m,
       latest AS data_ultimo_movimento,
       CASE WHEN latest IS NULL THEN 'DORMANT'
            WHEN latest < data_snapshot - INTERVAL 6 MONTH THEN 'INATTIVO'
            WHEN n >= 50 THEN 'MOLTO_ATTIVO' WHEN n >= 10 THEN 'ATTIVO'
            ELSE 'POCO_ATTIVO' END AS engagement_status
FROM activity
