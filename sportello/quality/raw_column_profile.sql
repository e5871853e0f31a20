-- Wrapping each value in a list keeps the nulls through the unpivot.
WITH cells AS (
    SELECT 'clienti' AS tabella, * FROM (UNPIVOT clienti ON [COLUMNS(*)::VARCHAR])
    UNION ALL
    SELECT 'conti' AS tabella, * FROM (UNPIVOT conti ON [COLUMNS(*)::VARCHAR])
    UNION ALL
    SELECT 'movimenti' AS tabella, * FROM (UNPIVOT movimenti ON [COLUMNS(*)::VARCHAR])
    UNION ALL
    SELECT 'reclami' AS tabella, * FROM (UNPIVOT reclami ON [COLUMNS(*)::VARCHAR])
    UNION ALL
    SELECT 'pacchetti' AS tabella, * FROM (UNPIVOT pacchetti ON [COLUMNS(*)::VARCHAR])
), frequencies AS (
    SELECT tabella, name AS colonna, value[1] AS content, count(*) AS n FROM cells GROUP BY ALL
), names AS (
    SELECT table_name AS tabella, column_name AS colonna
    FROM information_schema.columns
    WHERE table_name IN ('clienti', 'conti', 'movimenti', 'reclami', 'pacchetti')
)
SELECT tabella, colonna,
       coalesce(sum(n), 0)::BIGINT AS num_righe,
       coalesce(sum(n) FILTER (content IS NULL), 0)::BIGINT AS num_nulli,
       count(content) AS num_distinti,
       coalesce(max(n) FILTER (content IS NOT NULL), 0) AS frequenza_massima,
       count(content) FILTER (n = 1) AS num_unici
FROM names LEFT JOIN frequencies USING (tabella, colonna)
GROUP BY tabella, colonna
