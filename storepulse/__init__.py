"""storepulse: real-time shop analytics on Spark.

The library turns app logs (startups and in-app events) and the shop
database's change feed into the tables and reports a shop team watches:
daily and hourly active devices, new devices, gross order value, coupon-abuse
alerts, a wide sale table and a keyword search over it with buyer age and
gender shares.

Layout:

- ``functions``: column expressions (local time, money, phone masking,
  tokens, shares).
- ``operators``: pure ``DataFrame -> DataFrame`` transformations, shared by
  batch runs and streaming micro-batches.
- ``sources``: table and feed readers, keyed table sinks.
- ``streaming``: the long-running jobs as Structured Streaming queries.
- ``plans``: ready-made queries taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
