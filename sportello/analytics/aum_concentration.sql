WITH ranked AS (
    SELECT segmento, aum, count(*) OVER (PARTITION BY segmento) AS n,
           row_number() OVER (PARTITION BY segmento ORDER BY aum DESC) AS place
    FROM clienti
    WHERE aum > 0
)
SELECT segmento, n AS num_clienti, sum(aum) AS aum_totale,
       sum(aum) FILTER (place <= ceil(n / 100)) / aum_totale AS quota_top_1,
       sum(aum) FILTER (place <= ceil(n / 10)) / aum_totale AS quota_top_10,
       sum((n + 1 - 2 * place) * aum) / aum_totale / n AS gini
FROM ranked
GROUP BY segmento, n
