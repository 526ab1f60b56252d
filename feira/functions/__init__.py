"""Column-level helpers: parsing raw text, half-up rounding, text folding and lexicon scoring."""
