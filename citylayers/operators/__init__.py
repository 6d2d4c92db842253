"""DataFrame-to-DataFrame operators: cleaning, counting, ranking, reshaping and analytics."""
