"""Operators that turn crawled text into training data: filters, duplicate removal, mixing and token files.

Each module holds one operator over a table of documents or pages and a job
``(spark, tables_dir)`` that applies it to a whole table.
"""
