-- uses: loaded_records
SELECT * EXCLUDE (file_path, landed_at, malformed),
    strftime(make_timestamp(epoch_us(landed_at)), '%Y-%m-%d') AS sample_date
FROM loaded_records
