SELECT movimento_id, m.conto_id, a.cliente_id, data_operazione, importo, m.stato, registrato_il,
       CASE WHEN m.conto_id IS NULL THEN 'NO_ACCOUNT_ID'
            WHEN a.conto_id IS NULL THEN 'UNKNOWN_ACCOUNT'
            WHEN a.cliente_id IS NULL THEN 'NO_OWNER'
            ELSE 'UNKNOWN_OWNER' END AS motivo
FROM movimenti m LEFT JOIN conti a USING (conto_id) LEFT JOIN clienti c USING (cliente_id)
WHERE c.cliente_id IS NULL
