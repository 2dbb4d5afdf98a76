-- uses: statement_responses
WITH offered AS (
    SELECT DISTINCT 'companies' AS table_name, ingest_seq, symbol AS ticker, '' AS period,
        length(organ_name) > 300 OR length(icb_name3) > 200 AS has_long_name, false AS is_out_of_range
    FROM listing
    UNION SELECT 'daily_prices', ingest_seq, ticker, time::DATE::VARCHAR, false, false FROM price_feed
    UNION SELECT 'quarterly', ingest_seq, ticker, year || 'Q' || quarter, false,
        year NOT BETWEEN 2019 AND 2025 OR quarter NOT BETWEEN 1 AND 4
    FROM statement_payloads
    WHERE report_type = 2 AND ingest_seq IN (SELECT ingest_seq FROM statement_responses WHERE usable)
), judged AS (
    SELECT *, CASE
        WHEN ticker IS NULL OR period IS NULL THEN 'required'
        WHEN length(ticker) > 10 OR has_long_name THEN 'too_long'
        WHEN is_out_of_range THEN 'out_of_range'
    END AS broken
    FROM offered
), stored_before AS (
    SELECT 'companies' AS table_name, ticker, '' AS period, true AS is_stored FROM companies
    UNION SELECT 'daily_prices', ticker, date::VARCHAR, true FROM daily_prices
), enlarged AS (
    SELECT ticker FROM companies UNION SELECT ticker FROM judged WHERE table_name = 'companies' AND broken IS NULL
)
SELECT table_name, ingest_seq, ticker, CASE
    WHEN broken IS NOT NULL THEN broken
    WHEN ticker NOT IN (FROM enlarged) THEN 'foreign_key'
    WHEN is_stored OR ingest_seq > min(ingest_seq) OVER (PARTITION BY table_name, ticker, period, broken) THEN 'duplicate'
    ELSE 'inserted'
END AS outcome
FROM judged LEFT JOIN stored_before USING (table_name, ticker, period)
