FROM detail_rows QUALIFY rank() OVER (PARTITION BY filial, data ORDER BY extracted_at DESC NULLS LAST) = 1
