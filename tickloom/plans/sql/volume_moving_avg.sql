SELECT seq, symbol, event_time, volume, history_avg AS trading_volume_moving_avg
FROM averaged_volumes
