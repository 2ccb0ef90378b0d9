"""Retail order analytics on Spark.

Landed order events, customer and product deliveries and a string-typed order
export become an order fact, a raw archive, a quarantine, a Silver/Gold layer,
a modelled sales fact and sales marts, with data-quality checks and
reconciliation -- all as DataFrame plans.

Subpackages:
  sources    -- reading the landed tables and lines, writing lake layers and reports
  functions  -- column expressions: money, ratios, text casts, validation rules
  operators  -- DataFrame -> DataFrame building blocks (dedup, dimensions, marts, checks)
  plans      -- end-to-end jobs (incremental warehouse load, also as a stream, medallion refresh, model build)
  llm        -- operators that turn raw texts into training data
"""
