"""DataFrame transformations. Each operator processes all companies at once.

A feed can be heavily skewed towards one ticker, so operators reduce it to its keys with a partial aggregation before
joining or windowing by ticker. After that, a ticker's row count is bounded by the calendar or the size of one response.
"""
