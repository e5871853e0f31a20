WITH last_change AS (
    SELECT DISTINCT ON (cliente_id) *
    FROM clienti_variazioni
    WHERE variato_il >= TIMESTAMP '2024-08-31'
    ORDER BY variato_il DESC, variazione_id DESC
)
SELECT * FROM clienti ANTI JOIN last_change USING (cliente_id)
UNION ALL
SELECT * EXCLUDE (variazione_id, variato_il, operazione) FROM last_change WHERE operazione <> 'D'
