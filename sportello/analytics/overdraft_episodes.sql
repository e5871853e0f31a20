WITH account_days AS (
    SELECT *, unnest(generate_series(DATE '2023-08-30', DATE '2024-08-30', INTERVAL 1 DAY))::DATE
               AS giorno
    FROM conti
    WHERE saldo IS NOT NULL
), moves AS (
    SELECT conto_id, data_operazione AS giorno, sum(importo) AS net
    FROM movimenti
    WHERE stato = 'COMPLETATO'
    GROUP BY ALL
), closings AS (
    SELECT *, saldo - coalesce(sum(net) OVER later, 0) AS balance
    FROM account_days LEFT JOIN moves USING (conto_id, giorno)
    WINDOW later AS (
        PARTITION BY conto_id ORDER BY giorno ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
    )
), beyond AS (
    SELECT *, -balance - coalesce(fido_accordato, 0) AS excess,
           giorno - (row_number() OVER (PARTITION BY conto_id ORDER BY giorno))::INTEGER AS episode
    FROM closings
    WHERE excess > 0
)
SELECT conto_id, cliente_id, min(giorno) AS data_inizio, max(giorno) AS data_fine,
       count(*) AS num_giorni, max(excess) AS sconfino_massimo,
       data_fine = DATE '2024-08-30' AS in_corso
FROM beyond
GROUP BY conto_id, cliente_id, episode
