"""ledgerflow: warehouse data work for ERP, CRM, bank and roster data, written as Spark DataFrame plans.

Layout:

- ``functions``: column expressions (time parsing, money forms, text normalisation, hashes).
- ``operators``: reusable DataFrame -> DataFrame building blocks (latest-per-key, as-of joins,
  month expansion, change capture merges, graph walks, data-quality checks).
- ``sources``: landed-data readers and writers (table folders, raw JSONL archives, seeds, sheets,
  snapshot partitions, schema evolution) and payload flattening.
- ``plans``: the business models composed from operators (ERP, BOM, sales, CRM, bank, revenue,
  seats, spend).
- ``streaming``: restartable Structured Streaming versions of the incremental loads.
- ``jobs``: entry points taking ``(spark, tables_dir)`` that read the landed tables and run one model.
"""

__version__ = "0.1.0"
