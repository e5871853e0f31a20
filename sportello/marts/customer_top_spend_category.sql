SELECT DISTINCT ON (cliente_id) cliente_id, categoria AS categoria_top, -sum(importo) AS tot_speso
FROM movimenti m JOIN conti USING (conto_id)
WHERE m.stato = 'COMPLETATO' AND importo < 0 AND data_operazione >= DATE '2023-08-30'
GROUP BY cliente_id, categoria
ORDER BY tot_speso DESC, categoria NULLS LAST
