WITH RECURSIVE links AS MATERIALIZED (
    SELECT symbol, peer_symbol FROM correlations WHERE round(correlation, 6) >= 0.75
), reach AS (
    SELECT DISTINCT symbol, symbol AS member FROM prices WHERE price > 0
    UNION
    SELECT r.symbol, l.peer_symbol FROM reach r JOIN links l ON l.symbol = r.member
)
SELECT symbol, min(member) AS group_symbol, count(*) AS group_size FROM reach GROUP BY symbol
