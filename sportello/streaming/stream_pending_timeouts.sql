WITH waits AS (
    SELECT movimento_id, min(registrato_il) AS in_attesa_dal
    FROM movimenti
    WHERE stato = 'IN_ATTESA'
    GROUP BY movimento_id
)
SELECT movimento_id, in_attesa_dal, in_attesa_dal + INTERVAL 72 HOUR AS scadenza,
       min(registrato_il) FILTER (stato <> 'IN_ATTESA' AND registrato_il >= in_attesa_dal)
           AS risolto_il
FROM waits JOIN movimenti USING (movimento_id)
GROUP BY movimento_id, in_attesa_dal
HAVING risolto_il > scadenza
    OR risolto_il IS NULL AND scadenza < (SELECT max(registrato_il) FROM movimenti)
