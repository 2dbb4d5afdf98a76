-- uses: annual_response_values
SELECT ticker, report_type, position, year, label, occurrence, value FROM annual_response_values WHERE newest
