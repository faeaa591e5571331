SELECT *, quantile_disc(rate_bp, 0.5) OVER (PARTITION BY filial, vendedor) AS usual_bp
FROM (
    SELECT filial, vendedor, data_venda, numero_venda, amount AS valor_total, seller_share AS comissao_vendedor,
           (scaled // cents - (scaled % cents < 0)::INT)::DECIMAL(38, 0) AS rate_bp
    FROM (
        SELECT *, (seller_share::DECIMAL(38, 2) * 1000000)::HUGEINT AS scaled,
               (amount::DECIMAL(38, 2) * 100)::HUGEINT AS cents
        FROM seller_history WHERE amount > 0 AND seller_share IS NOT NULL
    )
)
QUALIFY abs(rate_bp - usual_bp) > 50
