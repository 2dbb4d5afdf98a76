-- The first quote of each same-day poll, if it has all five keys.
-- uses: typed_quotes
SELECT * FROM typed_quotes
WHERE request = 'today' AND position = 1
    AND list_has_all(json_keys(quote), ['priceOpen', 'priceHigh', 'priceLow', 'priceClose', 'totalVolume'])
