-- The corridors ranked by volume.
-- uses: corridor_totals
SELECT format('{} → {}', sender_country, receiver_country) AS corridor, transaction_count,
       total_volume, avg_transaction_amount, total_fx_revenue::DECIMAL(38,2) AS fx_revenue,
       if(total_volume <> 0, 3, NULL)::DECIMAL(38,2) AS fx_revenue_rate_pct, first_transaction,
       last_transaction, rank() OVER by_volume AS corridor_rank
FROM corridor_totals
WINDOW by_volume AS (ORDER BY total_volume DESC NULLS FIRST)
