"""DataFrame operators: games, cleaning, enrichment, profiling, documents and ratings."""
