"""fxvault: exchange-rate collection and Data Vault warehousing on Spark.

Raw HTTP responses (HTML pages of cash exchanges, XML documents of banks) are
parsed into staged quotes and fixings, loaded incrementally into hash-keyed
hubs, a link and a satellite, checked for integrity and served as one flat
rate history. Everything runs as DataFrame, SQL or Structured Streaming jobs.
"""

__version__ = "0.1.0"
