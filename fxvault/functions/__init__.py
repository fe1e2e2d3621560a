"""Column expressions shared by the jobs: keys, numbers, dates, HTML and XML."""

from fxvault.functions.dates import effective_date, quote_date, request_date_text
from fxvault.functions.keys import hash_key, timestamp_text
from fxvault.functions.numbers import comma_decimal, fits_vault_rate, plain_decimal, vault_rate

__all__ = [
    "comma_decimal",
    "effective_date",
    "fits_vault_rate",
    "hash_key",
    "plain_decimal",
    "quote_date",
    "request_date_text",
    "timestamp_text",
    "vault_rate",
]
