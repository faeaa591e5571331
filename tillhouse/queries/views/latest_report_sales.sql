FROM report_sales WHERE filial IS NOT NULL
QUALIFY rank() OVER (PARTITION BY filial, data_venda
                     ORDER BY batch_date DESC, modified_at DESC, object_key DESC) = 1
