WITH erased AS (
    SELECT cliente_id AS erased_id
    FROM clienti_variazioni
    GROUP BY cliente_id
    HAVING last(operazione ORDER BY variato_il, variazione_id) = 'D'
), owned_rows AS (
    SELECT 'clienti' AS name, cliente_id FROM clienti
    UNION ALL SELECT 'dm_cliente_360', cliente_id FROM clienti
    UNION ALL SELECT 'conti', cliente_id FROM conti
    UNION ALL SELECT 'reclami', cliente_id FROM reclami
    UNION ALL SELECT 'clienti_variazioni', cliente_id FROM clienti_variazioni
    UNION ALL SELECT 'movimenti', cliente_id FROM movimenti LEFT JOIN conti USING (conto_id)
    UNION ALL
    SELECT 'stg_movimenti_arricchiti', cliente_id
    FROM movimenti m JOIN conti USING (conto_id) JOIN clienti USING (cliente_id)
    WHERE m.stato = 'COMPLETATO'
), names AS (
    SELECT unnest(['clienti', 'conti', 'movimenti', 'reclami', 'clienti_variazioni',
                   'dm_cliente_360', 'stg_movimenti_arricchiti']) AS tbl
)
SELECT tbl, count(name) AS num_prima, count(name) - count(erased_id) AS num_dopo,
       count(DISTINCT erased_id) AS num_clienti_cancellati
FROM names LEFT JOIN owned_rows ON name = tbl LEFT JOIN erased ON erased_id = cliente_id
GROUP BY tbl
