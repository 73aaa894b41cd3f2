"""ledgerloom: ledger preparation for reconciliation, as Spark jobs.

Bank statements and client ledgers arrive as workbook sheets (decoded to cell
grids) or CSV exports. The library cuts out statement sections, normalises
headers, coerces dates, amounts and text into fixed schemas, checks
constraints, loads deliveries file by file with keep-newest deduplication and
id renumbering, publishes every load all or nothing, and reconciles the two
ledgers.
"""

__version__ = "0.1.0"
