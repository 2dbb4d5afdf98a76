-- The landed quotes that have a valid day, with typed fields and both volume keys.
-- uses: landed_quotes
SELECT ingest_seq, position, ticker, request, try_cast(split_part(quote ->> 'date', 'T', 1) AS DATE) AS date,
    numbers[1]::DOUBLE AS open, numbers[2]::DOUBLE AS high, numbers[3]::DOUBLE AS low, numbers[4]::DOUBLE AS close,
    try_cast(round(numbers[5]::DOUBLE) AS BIGINT) AS volume,
    try_cast(round(numbers[6]::DOUBLE) AS BIGINT) AS catch_up_volume, numbers[5]::DOUBLE AS exact_volume, quote
FROM (
    SELECT *, [
        if(regexp_full_match(field, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*'), field, NULL)
        FOR field IN (quote ->> ['priceOpen', 'priceHigh', 'priceLow', 'priceClose', 'totalVolume', 'volume'])
    ] AS numbers
    FROM landed_quotes
)
WHERE strftime(date, '%Y-%m-%d') = split_part(quote ->> 'date', 'T', 1)
