"""tickwise: a PySpark engine for daily stock-market data.

It lands price and company responses from a market-data API, upserts them into
raw tables, checks their quality, builds a company dimension and a daily
sector fact, and offers screens, returns, OHLCV bars, technical indicators and
signals as DataFrame operators that handle every symbol at once.

Layout:

- ``tickwise.sources``   readers of landed tables, CSV seeds, payloads and requests
- ``tickwise.functions`` column expressions shared by the operators
- ``tickwise.operators`` DataFrame -> DataFrame operators (staging, marts,
  indicators, screens, quality checks, ingest, ticks, history)
- ``tickwise.sinks``     writers: upserts, snapshots, audit, layer publishing
- ``tickwise.plans``     ready-made jobs of (spark, tables_dir) that read the raw
  tables of a store and run the operators end to end
- ``tickwise.streaming`` Structured Streaming forms of ingest, bars and indicators
"""

__version__ = "0.1.0"
