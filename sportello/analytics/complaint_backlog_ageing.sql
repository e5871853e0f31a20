WITH pending AS (
    SELECT pacchetto_id, priorita, aum, DATE '2024-08-30' - r.data_apertura AS age,
           row_number() OVER (PARTITION BY cliente_id, priorita) = 1 AS first_of_customer
    FROM reclami r
    ANTI JOIN (FROM reclami WHERE stato = 'CHIUSO') USING (reclamo_id)
    LEFT JOIN clienti USING (cliente_id)
    WHERE r.stato IN ('APERTO', 'IN_LAVORAZIONE')
)
SELECT pacchetto_id, priorita, count(*) AS num_pendenti,
       count(*) FILTER (age <= 30) AS num_entro_30g,
       count(*) FILTER (age BETWEEN 31 AND 90) AS num_entro_90g,
       count(*) FILTER (age > 90) AS num_oltre_90g,
       max(age) AS giorni_massimi,
       coalesce(sum(aum) FILTER (first_of_customer), 0) AS aum_in_attesa
FROM pending
GROUP BY pacchetto_id, priorita
