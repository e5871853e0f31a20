WITH lives AS (
    SELECT first(operazione ORDER BY variato_il, variazione_id) AS first_operation,
           first(pacchetto_id ORDER BY variato_il, variazione_id) AS pacchetto_id,
           min(variato_il) FILTER (operazione = 'D' OR stato = 'CHIUSO') AS left_at,
           date_diff('month', min(variato_il), coalesce(left_at, TIMESTAMP '2024-08-30')) AS mesi
    FROM clienti_variazioni
    WHERE variato_il < TIMESTAMP '2024-08-31'
    GROUP BY cliente_id
    HAVING first_operation = 'I'
), steps AS (
    SELECT pacchetto_id, mesi,
           (SELECT count(*) FROM lives other
            WHERE other.pacchetto_id IS NOT DISTINCT FROM l.pacchetto_id AND other.mesi >= l.mesi)
               AS num_a_rischio,
           count(left_at) AS num_usciti, count(*) - count(left_at) AS num_rimasti
    FROM lives l
    GROUP BY pacchetto_id, mesi
)
SELECT *, product(1 - num_usciti / num_a_rischio) OVER (PARTITION BY pacchetto_id ORDER BY mesi)
           AS sopravvivenza
FROM steps
