WITH account_days AS (
    SELECT *, unnest(generate_series(DATE '2023-08-01', DATE '2024-08-30', INTERVAL 1 DAY))::DATE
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
)
SELECT conto_id, date_trunc('month', giorno)::DATE AS mese,
       arg_max(balance, giorno) AS saldo_fine_mese, min(balance) AS saldo_minimo,
       avg(balance) AS giacenza_media, count(*) FILTER (balance < 0) AS giorni_in_rosso
FROM closings
WHERE giorno <= DATE '2024-07-31'
GROUP BY conto_id, mese
