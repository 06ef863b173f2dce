"""Portfolio performance, attribution and ledger processing as Spark jobs.

The package turns a brokerage transaction ledger and a daily price history into
holdings, returns, contributions, benchmark attribution and risk metrics for all
accounts at once, and validates and applies ledger uploads and edits.

Layout:
    sources/    typed table readers, CSV upload validation, JSON price history
    functions/  reusable column expressions (text checks, numeric parsing, money)
    operators/  DataFrame -> DataFrame analytics (positions, performance, ...)
    plans/      runnable jobs: read tables from a folder, run operators, write
    streaming/  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
