"""Corpus preparation: extraction, deduplication, filtering, mixing and tokenizing of texts.

Every operator takes and returns DataFrames and works on whole tables; each module
also has a job ``(spark, data_dir) -> DataFrame`` that applies its operator to a table.
"""
