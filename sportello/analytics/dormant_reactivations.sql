WITH taken AS (
    SELECT cliente_id, data_operazione
    FROM movimenti JOIN conti USING (conto_id)
    WHERE data_operazione <= DATE '2024-08-30' AND cliente_id IS NOT NULL
), comebacks AS (
    SELECT cliente_id, data_operazione AS data_ritorno,
           lag(data_operazione) OVER (PARTITION BY cliente_id ORDER BY data_operazione)
               AS data_precedente
    FROM (SELECT DISTINCT * FROM taken)
    QUALIFY data_precedente < data_ritorno - INTERVAL 6 MONTH
)
SELECT cliente_id, data_ritorno, data_precedente,
       data_ritorno - data_precedente AS giorni_inattivi, count(*) AS num_movimenti_90g
FROM comebacks JOIN taken USING (cliente_id)
WHERE data_operazione - data_ritorno BETWEEN 0 AND 89
GROUP BY ALL
