WITH versions AS (
    SELECT *, 1 = row_number() OVER (
        PARTITION BY movimento_id
        ORDER BY registrato_il DESC, stato NULLS LAST, importo NULLS LAST, conto_id NULLS LAST,
                 data_operazione NULLS LAST
    ) AS latest
    FROM movimenti
)
SELECT date_trunc('month', data_operazione)::DATE AS mese,
       count(*) AS num_grezzi, coalesce(sum(importo), 0) AS tot_grezzi,
       count(*) FILTER (latest) AS num_correnti,
       coalesce(sum(importo) FILTER (latest), 0) AS tot_correnti,
       count(*) FILTER (NOT latest) AS num_in_eccesso,
       coalesce(sum(importo) FILTER (NOT latest), 0) AS tot_in_eccesso
FROM versions
WHERE stato = 'COMPLETATO'
GROUP BY mese
