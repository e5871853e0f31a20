WITH raw AS (
    SELECT 'clienti' AS tabella, cliente_id AS id, [stato, segmento] AS codes, aum AS amount,
           NULL::TIMESTAMP AS recorded
    FROM clienti
    UNION ALL
    SELECT 'conti', conto_id, [stato], saldo, NULL FROM conti
    UNION ALL
    SELECT 'movimenti', movimento_id, [stato, tipo_operazione, categoria, canale], importo,
           registrato_il
    FROM movimenti
    UNION ALL
    SELECT 'reclami', reclamo_id, [stato, priorita, esito], rimborso_importo, NULL FROM reclami
    UNION ALL
    SELECT 'pacchetti', pacchetto_id, [NULL, segmento], canone_mensile, NULL FROM pacchetti
), uniform AS (
    SELECT *, [nullif(upper(trim(code, ' ')), '') FOR code IN codes] AS proper FROM raw
), ranked AS (
    SELECT *, 1 = row_number() OVER (
        PARTITION BY tabella, id
        ORDER BY recorded DESC,
                 if(tabella = 'reclami',
                    list_position(['CHIUSO', 'IN_LAVORAZIONE', 'APERTO'], proper[1]), 0) NULLS LAST,
                 proper[1] NULLS LAST, amount NULLS LAST
    ) AS kept
    FROM uniform
)
SELECT tabella, proper[1] AS stato, count(*) AS num_lette,
       count(*) FILTER (proper IS DISTINCT FROM codes) AS num_corrette,
       count(*) FILTER (kept) AS num_scritte,
       coalesce(sum(amount) FILTER (kept), 0) AS tot_scritto
FROM ranked
GROUP BY tabella, proper[1]
