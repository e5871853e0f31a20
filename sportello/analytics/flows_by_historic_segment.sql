WITH day_ends AS (
    SELECT DISTINCT ON (cliente_id, since) cliente_id, variato_il::DATE AS since, segmento
    FROM clienti_variazioni
    WHERE operazione <> 'D'
    ORDER BY variato_il DESC, variazione_id DESC
), restated AS (
    SELECT data_operazione, importo, c.cliente_id, c.segmento AS today,
           CASE WHEN since IS NULL THEN c.segmento ELSE d.segmento END AS segmento
    FROM movimenti m JOIN conti USING (conto_id) JOIN clienti c USING (cliente_id)
    ASOF LEFT JOIN day_ends d ON d.cliente_id = c.cliente_id AND data_operazione >= since
    WHERE m.stato = 'COMPLETATO' AND data_operazione IS NOT NULL
)
SELECT date_trunc('month', data_operazione)::DATE AS mese, segmento, count(*) AS num_movimenti,
       count(DISTINCT cliente_id) AS num_clienti_attivi, sum(importo) AS flusso_netto,
       count(*) FILTER (segmento IS DISTINCT FROM today) AS num_riattribuiti
FROM restated
GROUP BY mese, segmento
