-- Wrapping a value in a list makes null count as a distinct value.
WITH recent AS (
    SELECT cliente_id, m.stato = 'COMPLETATO' AND importo < 0 AS spend
    FROM movimenti m JOIN conti USING (conto_id)
    WHERE data_operazione >= DATE '2023-08-30'
)
SELECT 'stg_cliente_conti' AS tbl, count(DISTINCT [cliente_id]) AS num_righe FROM conti
UNION ALL SELECT 'stg_cliente_movimenti', count(DISTINCT [cliente_id]) FROM recent
UNION ALL SELECT 'stg_cliente_reclami', count(DISTINCT [cliente_id]) FROM reclami
UNION ALL SELECT 'stg_cliente_categoria_spesa', count(DISTINCT [cliente_id]) FROM recent WHERE spend
UNION ALL SELECT 'dm_cliente_360', count(*) FROM clienti
