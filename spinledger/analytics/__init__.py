"""Reports, implemented as DataFrame transformations.

Unless documented otherwise, each function takes raw plays, includes duplicate rows and
zero-duration plays, compares strings exactly, buckets by UTC, and breaks ties by code point with
nulls first.
"""
