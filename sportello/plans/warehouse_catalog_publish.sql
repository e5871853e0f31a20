WITH transactions AS (
    SELECT unnest(if(registrato_il >= TIMESTAMP '2024-08-01', [2], [1, 2])) AS edition,
           m.*, segmento
    FROM movimenti m JOIN conti USING (conto_id) JOIN clienti USING (cliente_id)
), complaints AS (
    SELECT unnest(if(r.data_apertura >= DATE '2024-08-01', [2], [1, 2])) AS edition, r.*
    FROM reclami r JOIN clienti USING (cliente_id) JOIN pacchetti USING (pacchetto_id)
), editions AS (
    SELECT unnest([1, 2])::BIGINT AS edizione
)
SELECT edizione, 'dm_cliente_360' AS tbl, (SELECT count(*) FROM clienti) AS num_righe,
       count(edition) AS conteggio, coalesce(sum(importo), 0) AS totale
FROM editions LEFT JOIN transactions ON edition = edizione AND data_operazione >= DATE '2023-08-30'
GROUP BY edizione
UNION ALL
SELECT edizione, 'dm_movimenti_mensili_segmento',
       count(DISTINCT (month(data_operazione), segmento)) FILTER (edition IS NOT NULL),
       count(edition), coalesce(sum(importo), 0)
FROM editions LEFT JOIN transactions ON edition = edizione AND stato = 'COMPLETATO'
GROUP BY edizione
UNION ALL
SELECT edizione, 'dm_pacchetto_performance', (SELECT count(*) FROM pacchetti),
       count(edition), coalesce(sum(rimborso_importo), 0)
FROM editions LEFT JOIN complaints ON edition = edizione
GROUP BY edizione
