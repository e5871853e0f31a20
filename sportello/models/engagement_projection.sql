WITH RECURSIVE activity AS (
    SELECT c.cliente_id, segmento, giorno, count(movimento_id) AS n, max(data_operazione) AS latest
    FROM (SELECT *, unnest([DATE '2024-06-30', DATE '2024-07-31']) AS giorno FROM clienti) c
    LEFT JOIN (movimenti JOIN conti a USING (conto_id))
           ON a.cliente_id = c.cliente_id
          AND data_operazione BETWEEN giorno - INTERVAL 12 MONTH AND giorno
    GROUP BY ALL
), labelled AS (
    SELECT *, CASE WHEN latest IS NULL THEN 'DORMANT'
                   WHEN latest < giorno - INTERVAL 6 MONTH THEN 'INATTIVO'
                   WHEN n >= 50 THEN 'MOLTO_ATTIVO' WHEN n >= 10 THEN 'ATTIVO'
                   ELSE 'POCO_ATTIVO' END AS status
    FROM activity
), moves AS (
    -- Wrapping the segment in a list lets a null one join.
    SELECT [segmento] AS segment, arg_min(status, giorno) AS june, arg_max(status, giorno) AS july
    FROM labelled
    GROUP BY cliente_id, segmento
), rates AS (
    SELECT segment, june AS status, july,
           count(*) / sum(count(*)) OVER (PARTITION BY segment, june) AS rate
    FROM moves
    GROUP BY segment, june, july
), path (segment, passo, status, expected) AS (
    SELECT segment, 0::BIGINT, july, count(*)::DOUBLE FROM moves GROUP BY segment, july
    UNION ALL
    SELECT segment, passo + 1, coalesce(july, status), sum(expected * coalesce(rate, 1))
    FROM path LEFT JOIN rates USING (segment, status)
    WHERE passo < 12
    GROUP BY ALL
), grid AS (
    SELECT *, unnest(['DORMANT', 'INATTIVO', 'MOLTO_ATTIVO', 'ATTIVO', 'POCO_ATTIVO']) AS status
    FROM (SELECT DISTINCT segment, passo FROM path)
)
SELECT segment[1] AS segmento, passo, status AS engagement_status,
       coalesce(expected, 0) AS clienti_attesi
FROM grid LEFT JOIN path USING (segment, passo, status)
