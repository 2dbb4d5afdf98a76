-- uses: history_quotes
SELECT ticker, position, open, high, low, close,
    CASE WHEN whole >= 1e9 THEN ' ###,###,###' WHEN whole <= -1e9 THEN '-###,###,###'
        ELSE lpad(format('{:,}', whole::BIGINT), 12, ' ') END AS volume_text,
    strftime(date, '%d/%m/%Y') AS date_text
FROM (SELECT *, round_even(exact_volume, 0) AS whole FROM history_quotes WHERE position <= 5)
