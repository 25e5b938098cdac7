"""Data products: cleaners, reconciliation views, panels, rules and checks.

Product functions take DataFrames and return a DataFrame. Each module also
offers ``*_job(spark, data_dir)`` entry points that read the raw exports of a
folder and run one product end to end.
"""
