WITH placed AS (
    SELECT canale, stato,
           time_bucket(INTERVAL 6 HOUR, registrato_il) - to_hours(unnest([0, 6, 12, 18])) AS inizio
    FROM movimenti
)
SELECT inizio, inizio + INTERVAL 24 HOUR AS fine, canale, count(*) AS num_movimenti,
       count(*) FILTER (stato = 'RIFIUTATO') AS num_rifiutati,
       num_rifiutati / num_movimenti AS tasso_rifiuto
FROM placed
GROUP BY inizio, canale
