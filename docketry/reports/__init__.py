"""Reports on the curated table, the star schema and the raw version history.

Reports pre-aggregate cases into counts before applying joins and window functions. The size of
those aggregates depends on dimension cardinality and the date range, not on the number of cases.
"""
