WITH cells AS (
    SELECT 'clienti' AS tabella, name, value FROM (UNPIVOT clienti ON stato, segmento)
    UNION ALL
    SELECT 'conti', 'stato', stato FROM conti
    UNION ALL
    SELECT 'movimenti', name, value
    FROM (UNPIVOT movimenti ON tipo_operazione, categoria, canale, stato)
    UNION ALL
    SELECT 'reclami', name, value FROM (UNPIVOT reclami ON stato, priorita, esito)
), spellings AS (
    SELECT tabella, name AS colonna, value AS valore, count(*) AS num_righe FROM cells GROUP BY ALL
)
SELECT variant.*, upper(trim(variant.valore, ' ')) AS codice,
       coalesce(proper.num_righe, 0) AS num_righe_codice
FROM spellings variant LEFT JOIN spellings proper
    ON (proper.tabella, proper.colonna) = (variant.tabella, variant.colonna)
    AND proper.valore = upper(trim(variant.valore, ' '))
WHERE variant.valore <> upper(trim(variant.valore, ' '))
