-- uses: stream_year_end_close
SELECT ticker, year, date, close FROM stream_year_end_close WHERE finished
