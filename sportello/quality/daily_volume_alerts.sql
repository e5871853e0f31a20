WITH delivered AS (
    SELECT nullif(upper(trim(canale, ' ')), '') AS channel, registrato_il::DATE AS day, count(*) AS n
    FROM movimenti
    WHERE day <= DATE '2024-08-30'
    GROUP BY channel, day
), calendar AS (
    SELECT channel AS canale,
           unnest(generate_series(min(day), DATE '2024-08-30', INTERVAL 1 DAY))::DATE AS giorno
    FROM delivered
    GROUP BY channel
), compared AS (
    SELECT giorno, canale, coalesce(n, 0) AS num_movimenti,
           CASE WHEN canale = 'SISTEMA'
                THEN if(count(*) OVER months = 3, median(num_movimenti) OVER months, NULL)
                ELSE if(count(*) OVER weeks = 8, median(num_movimenti) OVER weeks, NULL)
           END AS num_attesi
    FROM calendar LEFT JOIN delivered ON canale IS NOT DISTINCT FROM channel AND giorno = day
    WINDOW weeks AS (
        PARTITION BY canale, dayofweek(giorno) ORDER BY giorno
        ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING
    ), months AS (
        PARTITION BY canale, day(giorno) ORDER BY giorno ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING
    )
)
SELECT *, CASE WHEN abs(num_movimenti - num_attesi) <= 4 * sqrt(num_attesi + 1) THEN 'OK'
               WHEN num_movimenti < num_attesi / 2 THEN 'LOW'
               WHEN num_movimenti > num_attesi * 2 THEN 'HIGH'
               WHEN num_attesi IS NOT NULL THEN 'OK' END AS verdetto
FROM compared
