"""shopflow: e-commerce clickstream reports and ad-click streams on Spark.

Batch reports over visit logs (filters, session profiles, category rankings)
and streaming jobs over ad-click logs (parsing, blacklisting, daily totals,
top ads per area, hourly trends), plus a seeded running token count.
All transforms take and return DataFrames.
"""
