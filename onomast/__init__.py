"""onomast: Spark-native analytics for delimited first-name records.

Records look like ``firstname;gender;origin;version`` where gender and origin
are comma lists. The library reads raw landed lines, cleans them into typed
columnar tables with array columns, and answers frequency, list-size and
percentage questions under two reading rules:

* the *line* rules, which tokenize raw text lines directly, and
* the *table* rules, which first load lines into a clean table with arrays.

Everything is expressed with DataFrame operations so Catalyst plans the
scans, partial aggregations and shuffles.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
