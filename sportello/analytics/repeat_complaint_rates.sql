WITH settled AS (
    SELECT esito, priorita, EXISTS (
        FROM reclami other
        WHERE other.cliente_id = r.cliente_id AND other.reclamo_id <> r.reclamo_id
          AND other.data_apertura - r.data_apertura BETWEEN 1 AND 30
    ) AS recurs
    FROM reclami r
    WHERE stato = 'CHIUSO' AND cliente_id IS NOT NULL AND data_apertura <= DATE '2024-07-31'
)
SELECT esito, priorita, count(*) AS num_chiusi, count(*) FILTER (recurs) AS num_ripetuti,
       num_ripetuti / num_chiusi AS tasso_ripetizione
FROM settled
GROUP BY esito, priorita
