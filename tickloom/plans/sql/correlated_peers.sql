SELECT symbol,
       row_number() OVER (PARTITION BY symbol ORDER BY round(correlation, 6) DESC, peer_symbol)::INT
           AS peer_rank,
       peer_symbol, correlation, shared_hours
FROM correlations
QUALIFY peer_rank <= 5
