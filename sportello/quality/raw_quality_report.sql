WITH counts AS (
    SELECT 'clienti' AS tabella, count(*) AS num_righe,
           count(*) FILTER (c.pacchetto_id IS DISTINCT FROM p.pacchetto_id) AS UNKNOWN_PACKAGE,
           count(*) FILTER (data_nascita > data_apertura) AS BORN_AFTER_OPENING
    FROM clienti c LEFT JOIN pacchetti p USING (pacchetto_id)
    UNION ALL BY NAME
    SELECT 'conti' AS tabella, count(*) AS num_righe,
           count(*) - count(c.cliente_id) AS NO_CUSTOMER,
           count(*) FILTER (a.stato = 'ATTIVO' AND c.stato = 'CHIUSO') AS ACTIVE_OF_CLOSED
    FROM conti a LEFT JOIN clienti c USING (cliente_id)
    UNION ALL BY NAME
    SELECT 'movimenti' AS tabella, count(*) AS num_righe,
           count(*) - count(DISTINCT movimento_id) AS REPEATED_ID,
           count(*) - count(a.conto_id) AS NO_ACCOUNT,
           count(*) FILTER (data_operazione IS NULL OR importo IS NULL OR m.stato IS NULL)
               AS MISSING_VALUE,
           count(*) FILTER (data_operazione > DATE '2024-08-30') AS FUTURE_DATE,
           count(*) FILTER (data_operazione < data_apertura) AS BEFORE_OPENING,
           count(*) FILTER (
               importo > 0 AND tipo_operazione IN ('PRELIEVO', 'BONIFICO_OUT')
               OR importo < 0 AND tipo_operazione IN ('ACCREDITO_STIPENDIO', 'BONIFICO_IN')
           ) AS WRONG_SIGN
    FROM movimenti m LEFT JOIN conti a USING (conto_id)
    UNION ALL BY NAME
    SELECT 'reclami' AS tabella, count(*) AS num_righe,
           count(*) - count(DISTINCT reclamo_id) AS REPEATED_ID,
           count(*) - count(c.cliente_id) AS NO_CUSTOMER,
           count(*) FILTER (soddisfazione NOT BETWEEN 1 AND 5) AS SCORE_RANGE,
           count(*) FILTER (esito = 'ACCETTATO' AND r.stato IS DISTINCT FROM 'CHIUSO')
               AS ACCEPTED_NOT_CLOSED
    FROM reclami r LEFT JOIN clienti c USING (cliente_id)
)
SELECT tabella, regola, num_righe, num_violazioni
FROM (
    UNPIVOT counts ON COLUMNS(* EXCLUDE (tabella, num_righe)) INTO NAME regola VALUE num_violazioni
)
