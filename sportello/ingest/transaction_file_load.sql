WITH pieces AS (
    SELECT *, [nullif(trim(piece, ' '), '') FOR piece IN string_split(riga, ';')] AS f
    FROM movimenti_tracciato
), judged AS (
    SELECT riga_id, nome_file,
           CASE WHEN coalesce(trim(riga, ' '), '') = '' THEN 'EMPTY'
                WHEN len(f) <> 8 THEN 'FIELD_COUNT'
                WHEN f[1] = 'movimento_id' THEN 'HEADER'
                WHEN NOT regexp_full_match(concat(f[1], ';', f[2]), '[0-9]{1,18};[0-9]{1,18}')
                    THEN 'BAD_ID'
                WHEN NOT regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR f[3] < '1900'
                    OR (f[3] IS NOT NULL AND try_cast(f[3] AS DATE) IS NULL) THEN 'BAD_DATE'
                WHEN NOT regexp_full_match(f[7], '-?[0-9]{1,16}(\.[0-9]{1,2})?') THEN 'BAD_AMOUNT'
                ELSE 'OK' END AS verdetto,
           CASE WHEN verdetto = 'OK' THEN f END AS good
    FROM pieces
)
SELECT riga_id, nome_file, verdetto, good[1]::BIGINT AS movimento_id, good[2]::BIGINT AS conto_id,
       good[3]::DATE AS data_operazione, good[4] AS tipo_operazione, good[5] AS categoria,
       good[6] AS canale, good[7]::DECIMAL(18, 2) AS importo, good[8] AS stato
FROM judged
