SELECT seq, seq AS id, symbol, event_time, volume, strftime(event_time, '%Y_%m_%d') AS part_key
FROM volumes
