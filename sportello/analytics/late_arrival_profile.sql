WITH delays AS (
    SELECT date_trunc('month', data_operazione)::DATE AS mese, canale, importo,
           registrato_il::DATE - data_operazione AS delay,
           date_trunc('month', registrato_il) > mese AS after_closing
    FROM movimenti
    WHERE stato = 'COMPLETATO' AND data_operazione IS NOT NULL
)
SELECT mese, canale,
       count(*) FILTER (delay < 0) AS num_anticipati,
       count(*) FILTER (delay = 0) AS num_in_giornata,
       count(*) FILTER (delay BETWEEN 1 AND 7) AS num_entro_7g,
       count(*) FILTER (delay BETWEEN 8 AND 30) AS num_entro_30g,
       count(*) FILTER (delay > 30) AS num_oltre_30g,
       max(delay) AS ritardo_massimo,
       count(*) FILTER (after_closing) AS num_dopo_chiusura,
       coalesce(sum(importo) FILTER (after_closing), 0) AS flusso_dopo_chiusura
FROM delays
GROUP BY mese, canale
