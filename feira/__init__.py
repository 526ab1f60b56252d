"""feira: marketplace analytics and recommendation jobs written as Spark DataFrame functions.

The package turns raw marketplace extracts (orders, lines, payments, reviews,
customers, products) into a curated order-line fact, business reports, review
sentiment, popularity/sentiment/ALS recommendations and serving tables.

Layout:
    functions/  column expressions (parsing, rounding, text folding, sentiment)
    sources/    readers and writers (Parquet tables, raw CSV, snapshots)
    operators/  DataFrame -> DataFrame jobs (cleaning, reports, recommenders, ALS)
    plans/      whole pipelines composed from operators (publish, evaluate, run all)
    streaming/  Structured Streaming versions of incremental reports
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
