WITH reach AS (
    SELECT segmento, cliente_id, canale, data_operazione, unnest(range(30))::INTEGER AS age
    FROM movimenti m JOIN conti USING (conto_id) JOIN clienti USING (cliente_id)
    WHERE m.stato = 'COMPLETATO'
), calendar AS (
    SELECT segmento,
           unnest(generate_series(DATE '2023-08-30', DATE '2024-08-30', INTERVAL 1 DAY))::DATE
               AS giorno
    FROM (SELECT DISTINCT segmento FROM clienti)
)
SELECT giorno, c.segmento,
       count(DISTINCT cliente_id) FILTER (age < 1) AS attivi_1g,
       count(DISTINCT cliente_id) FILTER (age < 7) AS attivi_7g,
       count(DISTINCT cliente_id) AS attivi_30g,
       count(DISTINCT cliente_id) FILTER (canale IN ('APP', 'WEB')) AS digitali_30g
FROM calendar c
LEFT JOIN reach r ON data_operazione + age = giorno AND r.segmento IS NOT DISTINCT FROM c.segmento
GROUP BY giorno, c.segmento
