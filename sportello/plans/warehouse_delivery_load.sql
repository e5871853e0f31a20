WITH lines AS (
    SELECT [nullif(trim(piece, ' '), '') FOR piece IN string_split(riga, ';')] AS f
    FROM movimenti_tracciato
), transactions AS (
    SELECT conto_id, data_operazione, importo, stato FROM movimenti
    UNION ALL
    SELECT try_cast(f[2] AS BIGINT), try_cast(f[3] AS DATE), try_cast(f[7] AS DECIMAL(18, 2)), f[8]
    FROM lines
    WHERE len(f) = 8 AND regexp_full_match(concat(f[1], ';', f[2]), '[0-9]{1,18};[0-9]{1,18}')
        AND (f[3] IS NULL OR regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             AND f[3] >= '1900' AND try_cast(f[3] AS DATE) IS NOT NULL)
        AND (f[7] IS NULL OR regexp_full_match(f[7], '-?[0-9]{1,16}(\.[0-9]{1,2})?'))
), last_change AS (
    SELECT DISTINCT ON (cliente_id) *
    FROM clienti_variazioni
    WHERE variato_il >= TIMESTAMP '2024-08-31'
    ORDER BY variato_il DESC, variazione_id DESC
), register AS (
    SELECT cliente_id, segmento FROM clienti ANTI JOIN last_change USING (cliente_id)
    UNION ALL
    SELECT cliente_id, segmento FROM last_change WHERE operazione <> 'D'
)
SELECT month(data_operazione) AS mese, segmento, count(*) AS num_movimenti,
       count(DISTINCT cliente_id) AS num_clienti_attivi, sum(importo) AS flusso_netto
FROM transactions t JOIN conti USING (conto_id) JOIN register USING (cliente_id)
WHERE t.stato = 'COMPLETATO'
GROUP BY mese, segmento
