-- Every column of the mart but its load time.
SELECT pacchetto_id, nome AS pacchetto_nome, segmento, canone_mensile, cashback_pct, data_lancio,
       date_diff('month', data_lancio, DATE '2024-08-30') AS mesi_sul_mercato,
       holders AS num_clienti_totali, staying AS num_clienti_attivi, gone AS num_clienti_churned,
       gone / nullif(holders, 0) AS churn_rate,
       coalesce(assets, 0) AS aum_totale, coalesce(mean_assets, 0) AS aum_medio,
       coalesce(mean_score, 0) AS score_credito_medio,
       nullif(holders, 0) * canone_mensile AS revenue_mensile_stimata,
       12 * revenue_mensile_stimata AS revenue_annua_stimata,
       complaints AS num_reclami, grave AS num_reclami_critici,
       complaints / nullif(holders, 0) AS reclami_per_cliente,
       coalesce(refunds, 0) AS tot_rimborsi_erogati, satisfaction AS soddisfazione_media,
       accepted / nullif(settled, 0) AS tasso_accoglimento,
       CASE WHEN staying >= 30 AND satisfaction >= 3.5 THEN 'STAR' WHEN staying >= 15 THEN 'GROWING'
            WHEN staying >= 5 THEN 'NICHE' ELSE 'UNDERPERFORMING' END AS performance_tier
FROM pacchetti p,
LATERAL (
    SELECT count(*) AS holders, count(nullif(stato, 'CHIUSO')) AS staying,
           count(*) FILTER (stato = 'CHIUSO') AS gone,
           sum(aum) AS assets, avg(aum) AS mean_assets, avg(score_credito) AS mean_score
    FROM clienti c
    WHERE c.pacchetto_id = p.pacchetto_id
),
LATERAL (
    SELECT count(*) AS complaints, count(*) FILTER (priorita IN ('ALTA', 'URGENTE')) AS grave,
           count(*) FILTER (esito = 'ACCETTATO') AS accepted,
           count(*) FILTER (r.stato = 'CHIUSO') AS settled,
           sum(rimborso_importo) AS refunds, avg(soddisfazione) AS satisfaction
    FROM reclami r JOIN clienti c USING (cliente_id)
    WHERE c.pacchetto_id = p.pacchetto_id
)
