"""Whole jobs composed from operators: fact build, recommender evaluation and publication, reports, run-all."""
