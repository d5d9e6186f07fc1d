"""DataFrame transformations.

Windows and arrays are limited to a single series, which has at most one row per date. Keys prone to
skew (file, country, coordinates, date) are partially aggregated before the shuffle.
"""
