"""DataFrame -> DataFrame jobs: cleaning, reports, sentiment, recommenders, factorization, serving, checks."""
