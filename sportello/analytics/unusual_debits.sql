WITH debits AS (
    SELECT *, count(*) OVER history AS n, -sum(importo) OVER history AS spent
    FROM movimenti
    WHERE stato = 'COMPLETATO' AND importo < 0
      AND conto_id IS NOT NULL AND data_operazione IS NOT NULL
    WINDOW history AS (
        PARTITION BY conto_id ORDER BY data_operazione
        RANGE BETWEEN INTERVAL 90 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
)
SELECT movimento_id, conto_id, data_operazione, importo, n AS num_precedenti,
       spent / n AS spesa_media
FROM debits
WHERE n >= 10 AND -importo * n > 10 * spent
