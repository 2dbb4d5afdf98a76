-- uses: valuation_ratios, vendor_means
SELECT ticker, year, metric, computed, value AS supplied, computed / value AS quotient
FROM (FROM valuation_ratios UNPIVOT (computed FOR metric IN (eps, bvps, pe, pb, ps)))
JOIN vendor_means USING (ticker, year, metric)
WHERE isfinite(computed) AND isfinite(value) AND value <> 0
