SELECT DISTINCT ON (movimento_id) *
FROM movimenti
ORDER BY registrato_il DESC, stato NULLS LAST, importo NULLS LAST, conto_id NULLS LAST,
         data_operazione NULLS LAST, tipo_operazione NULLS LAST, categoria NULLS LAST,
         canale NULLS LAST
