"""DataFrame-to-DataFrame operators: cleaning, features, statistics and reshaping."""
