"""tidemark: warehouse-style ETL and analytics on Spark DataFrames.

Loads landed CSV lines and JSON documents into typed tables, flattens nested
JSON, derives business columns, answers workforce and sales questions,
rebuilds a table's past states from its change log, and keeps a product
dimension current with a streaming type 1 merge.
"""
